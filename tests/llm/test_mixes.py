"""Source mixes, ranked search and conversation repair against brute force.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import heapq
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from halfstar.llm import conversations, mixing, ranking

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


# ------------------------------------------------------------- mixes

def _targets(spark, sizes, weights, share):
    size = spark.createDataFrame(sizes.items(), "source string, source_size long")
    weight = spark.createDataFrame(weights.items(), "source string, weight int")
    return {r.source: r.target for r in mixing.source_targets(size, weight, share).collect()}


def brute_targets(sizes, weights, share):
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: 2.0 * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("share", [0.3, 1.5, 1.9])
def test_targets_equal_repeated_resharing(spark, share):
    rng = random.Random(2)
    sizes = {f"s{i}": rng.randrange(5000) for i in range(20)} | {None: 70, "empty": 0}
    weights = {s: 3 - i % 3 for i, s in enumerate(sizes)}
    found = _targets(spark, sizes, weights, share)
    assert found == pytest.approx(brute_targets(sizes, weights, share))


def test_quotas_are_those_of_the_highest_quotients(spark):
    targets = {"a": 9000.0, "b": 4100.0, "c": 700.0, "d": 0.0}
    rows = mixing.shard_quotas(spark.createDataFrame(targets.items(), "source string, target double"), 5, 100).collect()
    quota = collections.defaultdict(int)
    for shard in range(5):
        for r in rows:
            quota[r.source] += r.quota if r.shard == shard else 0
        queue = [(-t, 0, s) for s, t in targets.items() if t]
        heapq.heapify(queue)
        given = collections.Counter()
        for _ in range(sum(quota.values())):
            _, n, s = heapq.heappop(queue)
            given[s] += 1
            heapq.heappush(queue, (-targets[s] / (2 * n + 3), n + 1, s))
        assert given == {s: n for s, n in quota.items() if n}


def test_mix_keeps_targets_and_limits(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_TO_SORT", 20)
    rng = random.Random(4)
    rows = [(i, "a" if i % 3 else None if i % 2 else "b", " ".join("w" * rng.randrange(60))) for i in range(400)]
    rows += [(1, "a", "same id, other text"), (2, "a", "twice"), (2, "a", "twice"), (None, "b", None), (401, "c", "")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn(
        "size", F.lit("a column of the same name"))
    weights = spark.createDataFrame([("a", 1), ("b", 5), (None, 2), ("c", 1)], "source string, weight int")
    found = mixing.mix_sources(documents.repartition(7), weights, 1.5, block=16, shard_blocks=100)
    again = mixing.mix_sources(documents.repartition(3), weights, 1.5, block=16, shard_blocks=100)
    got = found.collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again.collect())) and len(got) == len(rows)
    taken, shards = collections.Counter(), collections.Counter()
    for r in got:
        assert r.taken == sum(s["last"] - s["first"] for s in r.spans) <= 2 * r["size"]
        taken[r.source] += r.taken
        for s in r.spans:
            shards[r.source, s.shard] += s["last"] - s["first"]
    target = {r.source: r.target for r in got}
    assert all(abs(taken[s] - target[s]) <= 8 for s in target)
    targets = spark.createDataFrame(target.items(), "source string, target double")
    n_shards = math.ceil(sum(target.values()) / 1600)
    for r in mixing.shard_quotas(targets, n_shards, 16).collect():
        assert abs(shards[r.source, r.shard] - 16 * r.quota) < 16  # the last use may end within a block


# ------------------------------------------------------------- ranked search

def brute_ranking(rows, items):
    counts = [(i, collections.Counter(re.findall(TERM, re.sub("[A-Z]", lambda c: c[0].lower(), t or "")))) for i, t in rows]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    for item, text in items:
        terms = set(re.findall(TERM, re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score:
                scores.append((-score, i))
        yield from ((item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:50], 1))


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ITEMS", 7)
    monkeypatch.setattr(ranking, "DOCUMENTS", 30)
    rng = random.Random(8)
    vocabulary = [f"Wörd{i}" for i in range(12)] + [f"x{i}" for i in range(300)]

    def text(n):
        return " ".join(rng.choices(vocabulary, [9] * 12 + [1] * 300, k=n)).replace("x1", "X1-")

    rows = [(i, text(rng.choice([2, 30, 200]))) for i in range(250)]
    rows += [(300 + i, rows[0][1]) for i in range(60)] + [(400, None), (401, ""), (402, "?!")]
    items = [(i, text(12)) for i in range(20)] + [(90, None), (91, "unheard of"), (92, rows[0][1])]
    found = ranking.rank_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(6),
                                   spark.createDataFrame(items + items[:3], "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(brute_ranking(rows, items))


def test_ranking_without_terms(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "."), (2, None)], "item_id long, text string")
    assert ranking.rank_documents(documents, items).collect() == []
    assert ranking.rank_documents(documents.limit(0), documents.toDF("item_id", "text")).collect() == []


def test_shared_sums_are_computed_once():
    items = [{1, 2, 3, 4}, {1, 2, 3, 9}, {3, 4}, {7}]
    plan = ranking.plan_sums(items)
    assert len(plan.sums) + sum(len(p) - 1 for p in plan.parts) < sum(len(i) - 1 for i in items)


# ------------------------------------------------------------- conversations

def brute_edits(turns: str) -> tuple[int, str]:
    """The cheapest edits of a conversation given by its letters, by trying states in order of cost."""
    kinds = [divmod(ord(c) - 65, 4) for c in turns]
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (i, roles[-2:], len(roles) > 1) in done:
            continue
        done.add((i, roles[-2:], len(roles) > 1))
        steps = [(5, "I", i, r) for r in "ua"]
        if i < len(kinds):
            role, fault = kinds[i]
            steps.append((2, "D", i + 1, ""))
            if fault not in (1, 2):
                extra = 5 if fault else 0
                steps += [(extra, "K", i + 1, "sua-"[role]), (1 + extra, "R", i + 1, "u"), (1 + extra, "R", i + 1, "a")]
        for price, edit, j, r in steps:
            if re.fullmatch("s?(ua)*u?", roles + r):
                heapq.heappush(queue, (cost + price, edits + edit, j, roles + r))


def test_edits_equal_a_search_in_order_of_cost(monkeypatch):
    for turns in itertools.chain.from_iterable(itertools.product("AEIMHLFK", repeat=n) for n in range(5)):
        assert conversations.cheapest_edits("".join(turns)) == brute_edits("".join(turns))
    rng = random.Random(6)
    for part in (12, 3):  # long conversations are searched in parts
        monkeypatch.setattr(conversations, "PART", part)
        for _ in range(150):
            turns = "".join(rng.choices("AEIMHLFK", [1, 9, 9, 1, 1, 1, 1, 1], k=rng.randrange(5, 40)))
            assert conversations.cheapest_edits(turns) == brute_edits(turns)


def brute_report(rows):
    """rows of one conversation in order: (turn, role, text)."""
    seen, letters, counts = set(), "", collections.Counter()
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = 1 if not words else 2 if (role, text) in seen else 0 if words[-1] in ".!?" else 3
        seen.add((role, text))
        counts[fault] += 1
        letters += chr(65 + 4 * ("sua".find(role[:1]) if role[:1] and role[:1] in "sua" else 3) + fault)
    cost, edits = brute_edits(letters)
    left, i, previous = [], 0, ""
    for e in edits:
        _, role, text = rows[min(i, len(rows) - 1)] if rows else (0, "", "")
        other = "assistant" if previous == "u" else "user"
        if e != "D":
            left.append((role if e == "K" else other, "" if e == "I" else text))
            previous = left[-1][0][0]
        i += e != "I"
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    roles = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return gaps, counts[1], counts[2], counts[3], illegal, cost, edits, digest


def test_reports_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TURNS", 8)
    rng = random.Random(9)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 50 if conv % 9 == 0 else 8)):
            role = ("user", "assistant")[turn % 2] if rng.random() < .8 else rng.choice(["system", "user", "tool", ""])
            text = rng.choice(["Yes.", "One two. ", "cut off", " \n", "Why?\t", "no.\nmore", "é"]) + str(turn) * (rng.random() < .7)
            rows += [(conv, turn * 2 if turn > 3 else turn, role, text)] * (1 + (rng.random() < .1))
    rows += [(70, None, "user", "No number."), (70, 0, "assistant", "Fine."), (71, None, "user", ""), (None, 4, "user", "Who?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(99,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}
    of = collections.defaultdict(list)
    for conv, *turn in rows:
        of[conv].append(turn)
    assert found == {c: brute_report(t) for c, t in of.items()} | {99: (0,) * 6 + ("", hashlib.sha256().hexdigest())}


def test_null_roles_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 0, None, None), (1, 1, None, "Hm.")], schema)
    row = conversations.repair_report(turns, turns).first()
    assert (row.blank, row.illegal, row.edits) == (1, 1, "DD")
    assert conversations.repair_report(turns.limit(0), turns.limit(0)).collect() == []

"""Near copies of documents by order min-hash and banded alignment.

A sketch hashes all runs of five words, each labelled with how often it has occurred in
the text so far, takes the two least and keeps them in text order. Texts that agree in
one of several sketches are candidates. They are verified by aligning their runs: the
similarity is the number of runs matched in the same order, divided by the number of
different runs of both, and has to reach 0.8.

A sketch that very many texts share, such as one from a common template, is worked off
in two steps. The texts are first linked within small parts of the group, which unites
most true copies at little cost. Texts that are still in different classes are then
indexed by the fifth of their runs that fewest texts hold. Similar texts always share one
of these, so no pair is left out, while texts with just the template in common don't meet.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components
from halfstar.llm.tables import map_batches
from halfstar.llm.words import _STEP, mix, slices, split_words
from halfstar.session import new_run_dir, stage

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 12
BLOCK = 200  # texts compared with each other in one group at first
SIDE = 1000  # texts on each side when blocks of a larger group are compared
PACK = 500   # rows of groups that a task works off at once, about
FREQUENT_RUNS = 2**20  # runs whose frequency every task knows, at most

_SEEDS = np.random.default_rng(2019).integers(0, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_runs(texts: list[bytes]) -> list[np.ndarray]:
    """For each text the codes of its word runs in order, repeats told apart by their number."""
    words = split_words(texts)
    start, code = words.runs(SHINGLE)
    text = words.text[start]
    key = code ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    new = np.append(True, np.diff(key[order]) != 0) if len(order) else np.zeros(0, dtype=bool)
    place = np.arange(len(order))
    times = np.empty(len(order), dtype=np.uint64)
    times[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.split(mix(code + times * _STEP), np.searchsorted(text, np.arange(1, len(texts))))


def sketch(runs: np.ndarray) -> np.ndarray:
    """The order min-hash sketches of a text; none for a text without a full run."""
    if not len(runs):
        return np.zeros(0, dtype=np.int64)
    if len(runs) > 1:
        least = np.sort(np.argpartition(runs * _SEEDS[:, None], 1, axis=1)[:, :2], axis=1)
    else:
        least = np.zeros((SKETCHES, 2), dtype=int)
    return mix((runs[least[:, 0]] * _STEP + runs[least[:, 1]]) ^ _SEEDS).view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two texts' labelled runs under the best alignment within the band.

    Runs are distinct within a text, so the best alignment is the longest increasing
    chain of matches. A chain that reaches SIMILARITY leaves few runs unmatched and so
    never strays further from the diagonal than the band.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (len(a) + len(b)) * (1 - SIMILARITY) / (1 + SIMILARITY)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if len(j) and (np.diff(j) < 0).any():
        chain: list[int] = []
        for x in j.tolist():
            at = bisect_left(chain, x)
            chain[at:at + 1] = [x]
        j = chain
    return len(j) / max(len(a) + len(b) - len(j), 1)


def link(runs: list[np.ndarray], classes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all texts of a group which are similar, directly or in steps.

    Texts with the same entry in classes are connected already.
    """
    size = np.array([len(r) for r in runs])
    code, which = np.unique(np.concatenate(runs), return_inverse=True)
    text = np.repeat(np.arange(len(runs)), size)
    common = np.bincount(which) > 1
    column = (np.cumsum(common) - 1)[which]
    text, column = text[common[which]], column[common[which]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((len(runs), len(runs)), dtype=np.float32)
    step = 4096
    for begin in range(0, int(common.sum()), step):
        a, b = np.searchsorted(column, [begin, begin + step])
        holds = np.zeros((len(runs), step), dtype=np.float32)
        holds[text[a:b], column[a:b] - begin] = 1
        shared += holds @ holds.T
    least = SIMILARITY / (1 + SIMILARITY) * (size[:, None] + size)
    i, j = np.nonzero(np.triu((shared >= least - 1e-3) & (classes[:, None] != classes), 1))
    _, first, own = np.unique(classes, return_index=True, return_inverse=True)
    parent = first[own].tolist()

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for k in np.argsort(-shared[i, j], kind="stable"):
        a, b = int(i[k]), int(j[k])
        if root(a) != root(b) and aligned(runs[a], runs[b]) >= SIMILARITY:
            parent[root(b)] = root(a)
            links.append((a, b))
    return links


def _shared(keyed: DataFrame, key: str, useful: str = "true") -> DataFrame:
    """The keys that several texts share, one of those shared by the same texts: key, n.

    keyed has a row for each text (node) and key; useful is a condition on a key's rows.
    """
    sums = keyed.groupBy(key).agg(F.count("*").alias("n"), F.min("node").alias("least"), F.expr(useful).alias("useful"),
                                  F.sum(F.xxhash64("node") % (1 << 40)).alias("sum")).filter("n > 1 AND useful")
    return sums.groupBy("n", "least", "sum").agg(F.min(key).alias(key)).select(key, "n")


def _groups(sketches: DataFrame, buckets: DataFrame) -> DataFrame:
    """Groups of texts to compare first: group, node.

    Texts that share a sketch form a group; groups with the same members are one. A
    group of more than BLOCK texts is split by the texts' next sketch if that is common
    too, and where that is not enough by chance. One of its texts, another for each sketch, joins all
    parts, so that copies in different parts are mostly connected.
    """
    rows = sketches.select("node", F.posexplode("sketches").alias("s", "sketch"),
                           "sketches").withColumn("next", F.expr(f"sketches[(s + 1) % {SKETCHES}]")).drop("sketches")
    small = rows.join(buckets.filter(F.col("n") <= BLOCK), "sketch").select(
        F.col("sketch").alias("group"), "node")
    large = rows.join(buckets.filter(F.col("n") > BLOCK), "sketch")
    hubs = large.groupBy("sketch").agg(F.min_by("node", F.xxhash64("node", "s")).alias("hub"))
    sizes = large.groupBy("sketch", "next").agg(F.count("*").alias("n_next"))
    large = large.join(sizes, ["sketch", "next"])
    common = F.col("n_next") >= BLOCK // 4
    parts = F.ceil(F.when(common, F.col("n_next")).otherwise(F.col("n")) / BLOCK)
    large = large.withColumn("group", F.xxhash64("sketch", F.when(common, F.col("next")), F.pmod(
        F.xxhash64("node", "s"), parts)))
    hubs = large.select("group", "sketch").distinct().join(hubs, "sketch").select("group", "hub")
    return small.union(large.select("group", "node")).union(hubs).distinct()


def rare_runs(runs: np.ndarray, common: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, int]:
    """The runs by which all near copies of a text can be found, and how many of them lead.

    With all runs in one order, similar texts share one near its beginning: among the first
    fifth of the longer text's runs and the first ninth of the shorter one's, the leading
    ones. The order starts with runs that few texts hold, so what comes from a template or
    a frequent passage is hardly ever among them. common has the frequent runs, sorted,
    and times the number of texts that hold each.
    """
    n = np.zeros(len(runs), dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, runs), len(common) - 1)
        n = np.where(common[at] == runs, times[at], 0)
    reach, leading = (len(runs) - math.ceil(share * len(runs) - 1e-6) + 1
                      for share in (SIMILARITY, 2 * SIMILARITY / (1 + SIMILARITY)))
    return runs[np.lexsort((runs, n))[:reach]], leading


def _block_pairs(members: DataFrame) -> DataFrame:
    """Groups that bring together all texts of a run in different classes.

    members has run, node and class. A class of SIDE texts or more fills blocks
    of its own, which needn't be compared with each other; smaller ones share blocks.
    Every other pair of blocks is a group: group, node, class.
    """
    sizes = members.groupBy("run", "class").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("whole", F.when(F.col("n") >= SIDE, F.col("class")))
    sides = sizes.groupBy("run", "whole").agg(F.ceil(F.sum("n") / SIDE).alias("sides"), F.count("*").alias("classes"))
    blocks = sides.groupBy("run").agg(
        F.sum("classes").alias("classes"), F.collect_list(F.struct("whole", "sides")).alias("blocks")).filter("classes > 1")
    blocks = blocks.select("run", F.expr("""flatten(transform(blocks, b -> transform(
        sequence(0L, b.sides - 1), k -> struct(b.whole AS whole, k AS k))))""").alias("blocks"))
    placed = (members.join(sizes.select("run", "class", "whole"), ["run", "class"]).join(blocks, "run")
              .withColumn("sides", F.expr("size(filter(blocks, b -> b.whole <=> whole))"))
              .withColumn("own", F.struct("whole", F.expr(
                  "pmod(xxhash64(if(whole IS NULL, class, node)), sides)").cast("long").alias("k"))))
    others = F.expr("filter(blocks, b -> if(size(blocks) = 1, true, b != own AND (whole IS NULL OR NOT b.whole <=> whole)))")
    return placed.withColumn("other", F.explode(others)).select(
        F.xxhash64("run", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node", "class")


def near_copy_classes(documents: DataFrame) -> DataFrame:
    """Classes of documents that are exact or near copies: doc_id, class_id, class_size.

    Returns one row for each row of documents; class_id is the least doc_id of the
    class. Texts are linked from a similarity of 0.8 on, and classes hold all that is
    connected by links. Texts of fewer than five words have exact copies only. Null and
    empty texts are no copies of anything and stand alone. Rows without a doc_id take
    part; a class of such rows only has a null class_id.
    """
    folder = new_run_dir(documents.sparkSession, "near-copies")
    alone = F.xxhash64(F.monotonically_increasing_id())
    rows = documents.select("doc_id", "text", F.when(F.length("text") > 0, F.xxhash64("text")).otherwise(alone).alias("node"))

    def sketch_batch(batch: pa.RecordBatch):
        for begin, texts in slices(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].slice(begin, len(texts)) for c in ("doc_id", "node")),
                 pa.array([sketch(r) for r in labelled_runs(texts)], pa.list_(pa.int64()))],
                ["doc_id", "node", "sketches"])

    sketched = stage(map_batches(rows, sketch_batch, "doc_id long, node long, sketches array<long>"),
                     f"{folder}/sketches")
    distinct = sketched.groupBy("node").agg(F.first("sketches").alias("sketches"))
    buckets = stage(_shared(distinct.select("node", F.explode("sketches").alias("sketch")), "sketch"), f"{folder}/buckets")
    groups = stage(_groups(distinct, buckets), f"{folder}/groups")
    wanted = stage(groups.select("node").distinct(), f"{folder}/wanted")
    texts = documents.select(F.xxhash64("text").alias("node"), "text").join(
        wanted.hint("merge"), "node", "left_semi")  # the same plan at every size: wanted grows with the documents
    texts = stage(texts.groupBy("node").agg(F.first("text").alias("text")), f"{folder}/texts")

    def verify(table: pa.Table) -> pa.Table:
        _, first, text = np.unique(np.asarray(table["node"]), return_index=True, return_inverse=True)
        runs = labelled_runs([t.encode() for t in table["text"].take(pa.array(first)).to_pylist()])
        classes, group = np.asarray(table["class"]), np.asarray(table["group"])
        order = np.argsort(group, kind="stable")
        links = []
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(rows) > 1:
                links += [(classes[rows[a]], classes[rows[b]]) for a, b in link([runs[t] for t in text[rows]], classes[rows])]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    def united(groups: DataFrame) -> DataFrame:
        """The classes that similar texts of a group connect: class, united. Groups are dealt to packs."""
        pack = F.pmod(F.xxhash64("group"), F.lit(groups.count() // PACK + 1)).alias("pack")
        whole = groups.join(texts, "node").select(pack, "group", "node", "class", "text")
        return connected_components(whole.groupBy("pack").applyInArrow(verify, "a long, b long")).select(
            F.col("node").alias("class"), F.col("component").alias("united"))

    def unite(table: DataFrame, classes: DataFrame) -> DataFrame:
        return table.join(classes, "class", "left").withColumn("class", F.coalesce("united", "class")).drop("united")

    first = united(groups.withColumn("class", F.col("node")))
    joined = unite(sketched.select("doc_id", "node", F.col("node").alias("class")), first)
    large = buckets.filter(F.col("n") > BLOCK).select("sketch")
    if not large.isEmpty():
        members = distinct.select("node", F.col("node").alias("class"), F.explode("sketches").alias("sketch"))
        members = stage(unite(members.join(large, "sketch"), first), f"{folder}/members")
        open_groups = members.groupBy("sketch").agg((F.min("class") != F.max("class")).alias("open")).filter("open")
        members = stage(members.join(open_groups, "sketch", "left_semi").select("node", "class").distinct(),
                        f"{folder}/open")
        members = members.join(texts, "node")

        def runs_of(batch: pa.RecordBatch):
            for _, part in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(labelled_runs(part)).view(np.int64))], ["run"])

        frequency = stage(map_batches(members.select("text"), runs_of, "run long").groupBy("run").agg(
            F.count("*").alias("n")).filter(F.col("n") > BLOCK), f"{folder}/frequent")
        frequency = frequency.orderBy(F.desc("n"), "run").limit(FREQUENT_RUNS).toPandas().sort_values("run")
        common, times = frequency["run"].to_numpy(np.int64), frequency["n"].to_numpy(np.int64)

        def rare(batch: pa.RecordBatch):
            for begin, part in slices(batch["text"]):
                found = [rare_runs(r.view(np.int64), common, times) for r in labelled_runs(part)]
                text = np.repeat(np.arange(len(part)), [len(r) for r, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([r for r, _ in found])),
                     pa.array(np.concatenate([np.arange(len(r)) < leading for r, leading in found])),
                     *(batch[c].slice(begin, len(part)).take(pa.array(text)) for c in ("node", "class"))],
                    ["run", "leads", "node", "class"])

        index = stage(map_batches(members.select("node", "class", "text"), rare,
                                  "run long, leads boolean, node long, class long"), f"{folder}/index")
        useful = stage(_shared(index, "run", "min(class) != max(class) AND max(leads)"), f"{folder}/useful")
        found = index.join(useful, "run")
        groups = found.filter(F.col("n") <= BLOCK).select(F.col("run").alias("group"), "node", "class").union(
            _block_pairs(found.filter(F.col("n") > BLOCK).select("run", "node", "class")))
        joined = unite(joined, united(stage(groups, f"{folder}/rest")))
    classes = joined.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return joined.join(classes, "class").select("doc_id", "class_id", "class_size")

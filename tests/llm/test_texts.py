"""Text operators against brute force, round trips and held-out rows, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import random
import re
import time

import numpy as np
import pytest

from halfstar.llm import bpe, html, lattice, leaks, nearcopies, quality, shards, substrings, toxicity, urls

DOCS = "doc_id long, text string, lang string, n_words string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    base = prose(rng, 120)
    edited = base.split()
    edited[60] = "other"
    out = [(i, prose(rng, rng.choice([3, 40, 90]))) for i in range(60)]
    out += [(60, base), (61, base), (62, " ".join(edited)), (63, prose(rng, 30) + "\n" + base[:300]),
            (64, None), (65, ""), (66, "  \n\t"), (67, "é" * 5000), (68, "a b " * 3000), (67, "same id"),
            (None, "no id at all"), (70, "twice the same row"), (70, "twice the same row")]
    return [(i, t, "en" if (i or 0) % 3 else None, "clash") for i, t in out]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header>
      <nav><a href=x>Menu</a></nav><article><h1>Head &amp; line</h1><p>One  <b>bold</b> text, here.<br>More
      <p>Two.<script>var a = "</p>";</script><div class="ad">Buy!</div></article>
      <div id="comments"><p>A long comment, which says nothing. Really.</p></div><footer>(c)</footer>"""
    assert html.main_text(page) == "Head & line\n\nOne bold text, here. More\n\nTwo."
    assert [html.main_text(x) for x in (None, "", "<", "<p>")] == ["", "", "<", ""]


def test_main_text_without_an_article_element():
    links = "".join(f"<li><a href=/{i}>Link</a></li>" for i in range(20))
    page = f"<body><ul>{links}</ul><div><p>A long text, with marks. It goes on, and on.</p><p>Short.</p></div>"
    assert html.main_text(page) == "A long text, with marks. It goes on, and on.\n\nShort."


def test_main_text_beside_teasers_marked_as_articles():
    teasers = "".join(f"<article><h2><a href=/{i}>Story {i}</a></h2><p>Read more.</p></article>" for i in range(6))
    text = [f"Paragraph {i} is long, and it has marks. It goes on, and on, for quite a while." for i in range(4)]
    page = f"<body><div>{''.join(f'<p>{t}</p>' for t in text)}</div><section>{teasers}</section>"
    found = html.main_text(page)
    assert found.startswith("\n\n".join(text)) and "Story 3" not in found


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><article>{}</article>', '<body class="no-ads"><main id="search-results">{}</main>',
    '<article><p title="the hidden gem">{}</p></article>', "<article><p title=Bob's>{}</p></article>",
    '<div class="with-sidebar">{}</div>', "<article hiddenish>{}</article><p hidden>No text.</p>"])
def test_names_about_the_page_keep_the_text(page):
    assert html.main_text(page.format("It's a text, with marks. It goes on.")) == "It's a text, with marks. It goes on."


def test_short_parts_of_an_article_stay():
    long = "A long paragraph, with marks. It goes on, and on, for quite a while, and then some. " * 5
    short = ["<ul>" + "".join(f"<li>Item {i}</li>" for i in range(5)) + "</ul>", "<table><tr><td>Cell</td></tr></table>",
             "<h2><a href=x>Linked</a></h2>", "<blockquote>So it is.</blockquote>"]
    found = html.main_text(f"<nav>Menu</nav><article><p>{long}</p>{''.join(short)}<p>{long}</p></article>").split("\n\n")
    assert found == [long.strip(), *(f"Item {i}" for i in range(5)), "Cell", "Linked", "So it is.", long.strip()]


@pytest.mark.parametrize("part", ["<a x ", "<div>", "<p title='", '<b x="', "</i>", "<li><ul>", "<!-- ", "<title>", "< ", "&amp"])
def test_broken_markup_takes_little_time(part):
    start = time.perf_counter()
    html.main_text(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 5


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é"), (1, "u", "<p>é"), (None, None, None)],
                                  "page_id long, url string, html string")
    assert sorted(map(tuple, html.extract_pages(pages).collect()), key=str) == [
        (1, "u", "é", 1), (1, "u", "é", 1), (None, None, "", 0)]


def brute_repeats(rows, n=20):
    seen, out = {}, {}
    for doc, text in sorted({(i or 0, t) for i, t, *_ in rows}, key=lambda r: (r[0], r[1] or "")):
        w = words(text)
        gone = [False] * len(w)
        for j in range(len(w) - n + 1):
            if tuple(w[j:j + n]) in seen:
                gone[j:j + n] = [True] * n
            seen[tuple(w[j:j + n])] = True
        out[doc, len(w)] = (sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    return out


def test_repeats_equal_brute_force(documents, rows, monkeypatch):
    monkeypatch.setattr(substrings, "GROUP_BYTES", 5000)  # several groups
    found = substrings.remove_repeats(documents)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed", "lang"]
    found = found.collect()
    expected = brute_repeats(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_removed, r.text) == expected[r.doc_id or 0, r.n_words]


def test_window_codes_travel_whole():
    codes = np.array([5, 5 + 2**40, 5 + 2**63], dtype=np.uint64)
    entries = np.ones(1, dtype=substrings._ENTRY)
    assert substrings._unpack(substrings._pack(entries, codes))[1].tolist() == codes.tolist()


def test_windows_around_a_frequent_passage_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(substrings, "GROUP_BYTES", 200_000)  # up to 5000 windows may share a prefix
    rng = random.Random(23)
    passage = prose(rng, 15)  # shorter than a window, so all windows around it differ
    texts = [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(7000)]
    data = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    crowded = substrings.crowded_prefixes(data, sum(map(len, texts)))
    assert len(crowded)
    found = substrings.split_words([t.encode() for t in texts])
    start, _ = found.runs(substrings.WINDOW)
    largest = [np.unique(substrings.choose_prefixes(found, start, known), return_counts=True)[1].max()
               for known in (crowded[:0], crowded)]
    assert largest[0] > 5000 >= largest[1]


def test_near_copies_share_a_class(documents):
    found = nearcopies.near_copy_classes(documents).collect()
    of = {r.doc_id: r.class_id for r in found if r.doc_id not in (67, None)}
    assert (of[60], of[61], of[62]) == (60, 60, 60)
    assert all(of[i] == i for i in of if i not in (61, 62))
    assert len(found) == documents.count()


def test_a_large_group_of_near_copies_stays_one_class(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "BLOCK", 10)
    rng = random.Random(3)
    base = prose(rng, 300).split()
    texts = []
    for i in range(90):
        copy = list(base)
        copy[rng.randrange(300)] = f"x{i}"
        texts.append((i, " ".join(copy)))
    found = nearcopies.near_copy_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_near_copies_are_found_among_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "BLOCK", 10)
    monkeypatch.setattr(nearcopies, "SIDE", 40)
    rng = random.Random(5)
    template, texts = prose(rng, 170), []
    for _ in range(150):
        own = prose(rng, 30, 10**6)
        texts += [f"{template} {own}", f"{template} {own.rsplit(' ', 12)[0]} {prose(rng, 12, 10**6)}"]
    runs = nearcopies.labelled_runs([t.encode() for t in texts])
    assert nearcopies.aligned(runs[0], runs[1]) > 0.8 > nearcopies.aligned(runs[0], runs[2])
    found = nearcopies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.class_id, r.class_size) for r in found.collect()} == {
        i: (i - i % 2, 2) for i in range(300)}


def test_alignment_follows_the_order():
    a = np.arange(100, dtype=np.uint64)
    assert nearcopies.aligned(a, a) == 1
    assert nearcopies.aligned(a, np.concatenate([a[50:], a[:50]])) < 0.4


def test_shards_fit_the_limit(documents, spark):
    limit = 8000
    found = shards.assign_shards(documents, limit).collect()
    assert len(found) == documents.count()
    sizes, members = collections.Counter(), collections.Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
        members[r.shard] += 1
    assert all(sizes[r.shard] == r.shard_bytes for r in found)
    assert all(size <= limit or members[s] == 1 for s, size in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard within another
    assert shards.assign_shards(documents.limit(0)).count() == 0
    one = shards.assign_shards(spark.createDataFrame([(1, "a")], "doc_id long, text string")).first()
    assert (one.shard, one.shard_bytes) == ("all", 1)


def test_repeated_rows_are_split_over_shards(spark):
    rows = [(1, "x" * 100)] * 1000 + [(i, "y" * 50) for i in range(2, 40)] + [(50, "z" * 9000), (None, None)]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5000).collect()
    members = collections.Counter(r.shard for r in found)
    assert len(found) == len(rows) and sum(r.n_bytes for r in found) == sum(len(t or "") for _, t in rows)
    assert all(r.shard_bytes <= 5000 or members[r.shard] == 1 for r in found)


def test_tokens_follow_the_ranks():
    import base64
    import os

    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    own, rng = bpe.ByteBpe(bpe.read_vocabulary()), random.Random(29)
    parts = [*" \n。、，！？：；」』）ぁゖァヺー゛・一龥鿿日本語", "」。", "don't", "'s", "x1", "２", "e\u0301", "\u3000", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["日本語の文章。" * 5000, "漢字" * 20_000, "QUJD" * 50_000]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
    assert max(map(len, own._known)) <= bpe.KEPT_LENGTH


def test_tokens_equal_the_whole_text_encoding():
    from tokenizers import Tokenizer

    definition = bpe.read_vocabulary()
    own, plain = bpe.ByteBpe(definition), Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "B1", "'s", "é", "\x1c", "\x85", "　", "<|endoftext|>", "!?", "日本", "\U0001f600"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        ids = own.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text.encode()
    ids = own.encode(["né 日本"])[0]
    assert "".join(own.decode_parts(ids[i:i + 4] for i in range(0, len(ids), 4))) == "né 日本"
    offsets = own.offsets(ids)
    assert offsets[0].tolist() == [0, 1] and offsets[-1][1] == 5 and (offsets[:, 0] < offsets[:, 1]).all()


def test_encoded_documents_decode_to_their_text(documents, rows):
    found = bpe.encode_documents(documents, bpe.read_vocabulary(), with_offsets=True).collect()
    assert sorted(bytes(r.decoded) for r in found) == sorted((t or "").encode() for _, t, *_ in rows)
    assert all(len(r.offsets) * 4 == len(r.ids) for r in found)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(11)
    texts = []
    for i in range(600):  # made-up insults mark the toxic texts
        w = prose(rng, 60).split()
        if i % 4 == 0:
            w[10:10] = rng.sample(["nitwit", "dimwit", "blockhead", "numbskull"], 2)
        texts.append((i, " ".join(w), int(i % 4 == 0)))
    data = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(data.drop("toxic"), data.filter("doc_id < 400").select("doc_id", "toxic"))
    held_out = toxicity.score_documents(data.filter("doc_id >= 400"), model).join(data, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in held_out) > 0.95 * len(held_out)


def test_toxicity_without_examples(documents, spark):
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    found = toxicity.score_documents(documents, model).collect()
    assert len(found) == documents.count() and {r.score for r in found} == {0.5}


def test_quality_measures_equal_brute_force(documents, rows):
    found = {(r.doc_id, r.n_words): r for r in quality.measure(documents).collect()}
    for doc, text, *_ in rows:
        w = words(text)
        windows = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = found[doc, len(w)]
        assert (r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_cutoffs_are_proven():
    assert math.isclose(quality.binomial_tail(1, 3, 0.5), 0.5)
    assert quality.strictest_cutoff([3, 2, 1], [0, 0, 40], 1000, 0.01, 0.01) == 2
    assert quality.strictest_cutoff([3, 2, 1], [0, 0, 0], 50, 0.01, 0.01) == math.inf  # too few to tell


def test_rules_reject_junk_and_keep_good_texts(spark):
    rng = random.Random(2)
    texts = [(i, prose(rng, 50) if i % 5 else "## ".join(prose(rng, 50).split()), "en", int(i % 5 > 0))
             for i in range(4000)]
    data = spark.createDataFrame(texts, "doc_id long, text string, lang string, quality int")
    measured = quality.measure(data)
    judged = quality.judge(measured, quality.fit_cutoffs(measured, data.select("doc_id", "quality")))
    kept = {r.doc_id: r.kept for r in judged.select("doc_id", "kept").collect()}
    assert all(kept[i] == bool(q) for i, _, _, q in texts)


def test_url_lists_by_time(spark):
    changes = spark.sql("""SELECT domain, timestamp(at) AS changed_at, listed FROM VALUES
        ('Bad.example', '2024-01-10', true), ('bad.example', '2024-02-10', false),
        ('bad.example', '2024-02-10', false), ('x.bad.example', '2024-03-01', true),
        (NULL, '2024-01-01', true), ('late.example', NULL, true) t(domain, at, listed)""")
    captures = spark.sql("""SELECT url, timestamp(at) AS fetched_at, 'old' AS host FROM VALUES
        ('http://www.bad.example/a', '2024-01-09'), ('http://www.bad.example/a', '2024-01-10'),
        ('http://www.bad.example/a', '2024-02-10'), ('https://X.bad.example:80/', '2024-03-02'),
        ('http://notbad.example/', '2024-01-15'), ('not a url', '2024-01-15'), (NULL, '2024-01-15'),
        ('http://bad.example', NULL) t(url, at)""")
    found = urls.judge_captures(captures, changes).collect()
    assert len(found) == 8
    assert sorted((str(r.fetched_at)[:10], r.listed_domain) for r in found if r.blocked) == [
        ("2024-01-10", "bad.example"), ("2024-03-02", "x.bad.example")]
    assert urls.judge_captures(captures, changes.limit(0)).filter("blocked").count() == 0


def test_hosts_of_invalid_addresses_are_judged(spark):
    changes = spark.sql("SELECT 'bad.example' AS domain, timestamp('2024-01-01') AS changed_at, true AS listed")
    blocked = ["http://bad.example/a b", "http://bad.example/a|b", "http://bad.example?q=[1]{2}", "http://bad.example/%",
               "http://my_shop.bad.example/", "http://me:pw@bad.example:80#x", "//bad.example/"]
    passed = ["http://good.example/http://bad.example/", "http://good.example?@bad.example", "bad.example", "http:///", None]
    captures = spark.createDataFrame([(u,) for u in blocked + passed], "url string").selectExpr(
        "url", "timestamp('2024-02-01') AS fetched_at")
    found = urls.judge_captures(captures, changes).collect()
    assert {r.url for r in found if r.blocked} == set(blocked)
    assert {r.host for r in found if not r.blocked} == {"good.example", None}


def test_leaks_are_found_and_others_not(spark, documents):
    rng = random.Random(13)
    items = [(i, prose(rng, n)) for i, n in enumerate([5, 8, 11, 14, 23, 40, 60, 150])]
    near = items[6][1].split()
    near[0], near[-1] = "changed", "too"
    leaky = [(1000 + i, f"{prose(rng, 37)} {t.upper()}, {prose(rng, 20)}") for i, t in items]
    leaky.append((2000, prose(rng, 9) + " " + " ".join(near)))
    benchmark = spark.createDataFrame([*items, (50, "too short"), (51, None)], "item_id long, text string")
    found = leaks.find_leaks(documents.select("doc_id", "text").union(
        spark.createDataFrame(leaky, "doc_id long, text string")), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000 + i, i) for i, _ in items} | {(2000, 6)}
    assert leaks.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_items_without_an_id_are_found(spark):
    text = prose(random.Random(19), 30)
    documents = spark.createDataFrame([(1, f"so {text} on"), (2, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, text)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(documents, benchmark).collect()] == [(1, None)]
    assert [r.doc_id for r in leaks.without_leaks(documents, benchmark).collect()] == [2]


def test_edited_long_items_are_found():
    rng = random.Random(17)
    items = [(i, prose(rng, 60 + 2 * i)) for i in range(120)]
    index, texts = leaks.ItemIndex(items), []
    for i, text in items:
        edited = text.split()
        n = (len(edited) - 4) // 9 - 4  # words replaced in the middle at a similarity of 0.8
        begin = (len(edited) - n) // 2
        edited[begin:begin + n] = [f"new{k}" for k in range(n)]
        texts.append(f"{prose(rng, 30 + i % 7)} {' '.join(edited)} {prose(rng, 30)}".encode())
    assert {(i, i) for i, _ in items} <= set(index.find(texts))


def test_word_model_equals_direct_count(documents, rows, monkeypatch):
    monkeypatch.setattr(lattice, "SHARED_WORDS", 50)  # most words are joined
    tokens = [[w.lower() for w in words(t)] + [None] for _, t, *_ in rows]
    counts = collections.Counter(t for text in tokens for t in text)
    n, v = sum(counts.values()), len(counts)
    found = lattice.score_documents(documents, documents, lattice.read_pieces()).collect()
    direct = [sum(math.log10((counts[t] + .1) / (n + .1 * (v + 1))) for t in text) for text in tokens]
    assert np.allclose(sorted(r.base_score for r in found), sorted(direct))
    assert all(r.n_known == r.n_tokens and r.train_tokens == n and r.score < 0 for r in found)


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab"]
    model = lattice.PieceModel(pieces, np.arange(1.0, 7.0))
    p = dict(zip(pieces, np.exp(model.log)))
    expected = p[b" ab"] + p[b" a"] * p[b"b"] + p[b" "] * (p[b"ab"] + p[b"a"] * p[b"b"])
    word = np.frombuffer(b" ab", dtype=np.uint8)[None]
    assert np.allclose(np.exp(model.log_probability(word)), expected)
    assert math.isclose(model.expected_uses(word, np.ones(1))[5], p[b" ab"] / expected)


def test_long_words_are_priced_alike_in_little_time(monkeypatch):
    rng = np.random.default_rng(31)
    pieces = [b" ", b"a", b"b", b"c", b" a", b"ab", b"abc", b"ca", b"bca"]
    model = lattice.PieceModel(pieces, np.arange(1.0, 10.0))
    words = np.concatenate([np.full((3, 1), 32), rng.integers(97, 100, (3, 240))], axis=1).astype(np.uint8)
    expected = model.log_probability(words), model.expected_uses(words, np.array([1.0, 2.0, 3.0]))
    monkeypatch.setattr(lattice, "LONG_WORD", 10)
    monkeypatch.setattr(lattice, "_LONG_STEP", 7)
    assert np.allclose(model.log_probability(words), expected[0])
    assert np.allclose(model.expected_uses(words, np.array([1.0, 2.0, 3.0])), expected[1])
    monkeypatch.undo()
    model = lattice.PieceModel(lattice.read_pieces(), 1.0 / np.arange(50, 50 + len(lattice.read_pieces())))
    start = time.perf_counter()
    assert model.log_probability(rng.integers(48, 123, (1, 1_000_000)).astype(np.uint8))[0] < -1e6
    assert time.perf_counter() - start < 20

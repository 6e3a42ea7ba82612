"""Quality rules with cutoffs that bound how many good documents they reject.

Each rule compares one measure of a text with a cutoff. Labelled good documents
decide the cutoffs: per stratum and measure, cutoffs are tested from the loosest to
the strictest, and the strictest one is taken for which an exact binomial test shows
that it rejects at most its share of good documents. Testing in a fixed order needs no
correction within a measure; over measures and strata the error level is divided by
their number. A stratum with too few labelled documents to prove any cutoff keeps
every document that passes the base rule.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import map_batches
from halfstar.llm.words import per_text, slices, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

FALSE_REJECTION = 0.02  # share of a stratum's good documents that all rules may reject
ERROR_LEVEL = 0.05      # probability that any stratum exceeds that share

# Cutoffs of each measure from the loosest to the strictest; a text is rejected above.
CUTOFFS = {
    "symbols_per_word": [2 ** (-k / 2) for k in range(-4, 17)],
    "exclamations_per_word": [2 ** (-k / 2) for k in range(-2, 15)],
    "capital_share": [0.9 - 0.05 * k for k in range(18)],
    "bars_per_word": [2 ** (-k / 2) for k in range(-2, 15)],
    "duplicate_line_share": [0.9 - 0.05 * k for k in range(18)],
    "stuttered_share": [0.9 - 0.05 * k for k in range(18)],
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANK = b" \t\n\v\f\r"

MEASURES = """doc_id long, stratum string, n_words long, word_chars long, n_symbols long,
    n_dup_lines long, n_repeat_words long, base_failed boolean, """ + ", ".join(
    f"{m} double" for m in CUTOFFS)


def _repeated_words(words) -> np.ndarray:
    """Words of each text that lie in a window occurring twice or more in that text."""
    start, code = words.runs(REPEAT_WINDOW)
    order = np.lexsort((code, words.text[start]))
    same = ((np.diff(code[order]) == 0) & (np.diff(words.text[start[order]]) == 0)
            if len(order) else np.zeros(0, dtype=bool))
    repeated = start[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else start
    edge = np.zeros(len(words.code) + 1, dtype=np.int64)
    np.add.at(edge, repeated, 1)
    np.add.at(edge, repeated + REPEAT_WINDOW, -1)
    return per_text(np.cumsum(edge[:-1]) > 0, words.first)


def measure(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measure every text; a null text counts as empty, a null stratum as 'unknown'."""
    def of_slice(texts: list[bytes]) -> dict[str, np.ndarray]:
        words = split_words(texts)
        data, begin = words.data, words.begin
        count = lambda flag: per_text(flag, begin)
        n = words.counts()
        lines = [[line for line in t.split(b"\n") if line.strip(_BLANK)] for t in texts]
        n_lines = np.array([len(x) for x in lines])
        blank = np.isin(data, list(_BLANK))
        out = {"n_words": n, "word_chars": count(((data & 0xC0) != 0x80) & ~blank),
               "n_symbols": count(_SYMBOLS[data]),
               "n_dup_lines": n_lines - np.array([len(set(x)) for x in lines]),
               "n_repeat_words": _repeated_words(words)}
        out["base_failed"] = (n < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
        some = np.maximum(n, 1)
        again = np.diff(words.code, prepend=np.uint64(0)) == 0
        again[words.first[:-1][n > 0]] = False  # the first word of a text repeats nothing
        stuttered = per_text(again, words.first)
        capitals, smalls = (count((data >= a) & (data < a + 26)) for a in (65, 97))
        return out | {
            "symbols_per_word": out["n_symbols"] / some,
            "exclamations_per_word": count(data == ord("!")) / some,
            "capital_share": capitals / np.maximum(capitals + smalls, 1),
            "bars_per_word": count(data == ord("|")) / some,
            "duplicate_line_share": out["n_dup_lines"] / np.maximum(n_lines, 1),
            "stuttered_share": stuttered / some}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [of_slice(texts) for _, texts in slices(batch["text"])]
        names = list(parts[0]) if parts else []
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["stratum"],
             *(pa.array(np.concatenate([p[k] for p in parts])) for k in names)],
            ["doc_id", "stratum", *names]) if parts else []

    rows = documents.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("unknown"))
                            .alias("stratum"), "text")
    return map_batches(rows, work, MEASURES)


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most k successes in n draws."""
    if k >= n:
        return 1.0
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
           + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in log))


def strictest_cutoff(cutoffs: list[float], rejected: list[int], n: int,
                     share: float, level: float) -> float:
    """The last cutoff, loosest first, up to which every one provably keeps to share."""
    chosen = math.inf
    for cutoff, k in zip(cutoffs, rejected):
        if k > share * n or binomial_tail(k, n, share) > level:
            break
        chosen = cutoff
    return chosen


def fit_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per stratum with labelled good documents: a cutoff for each measure.

    A document labelled more than once counts as good only if all its labels say so.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
    counts = (measured.filter("NOT base_failed").join(good, "doc_id", "left_semi")
              .groupBy("stratum").agg(F.count("*").alias("n"), *(
                  F.array(*(F.count_if(F.col(m) > c) for c in cutoffs)).alias(m)
                  for m, cutoffs in CUTOFFS.items())))
    share = FALSE_REJECTION / len(CUTOFFS)
    tests = len(CUTOFFS)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.to_pylist()
        return pa.RecordBatch.from_arrays(
            [batch["stratum"]] + [pa.array([strictest_cutoff(
                c, r[m], r["n"], share, ERROR_LEVEL / (tests * r["strata"])) for r in rows],
                pa.float64()) for m, c in CUTOFFS.items()],
            ["stratum", *(f"most_{m}" for m in CUTOFFS)])

    strata = counts.agg(F.count("*").alias("strata"))
    return map_batches(counts.crossJoin(F.broadcast(strata)), work,
                       "stratum string, " + ", ".join(f"most_{m} double" for m in CUTOFFS))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add kept: whether a document passes the base rule and all cutoffs of its stratum."""
    passes = ~F.col("base_failed")
    for m in CUTOFFS:
        passes &= F.col(m) <= F.coalesce(F.col(f"most_{m}"), F.lit(math.inf))
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", passes).drop(
        *(f"most_{m}" for m in CUTOFFS))

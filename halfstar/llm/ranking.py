"""Ranked search of all documents for many items at once, sharing partial sums.

A document's score for an item is a sum over the item's terms. Items share many sets of
terms, so these are mined first: the pair of columns that most items add up becomes a
column of its own, again and again, which gives a graph of sums. For a block of documents
every column is then computed once, and an item adds the few columns that are left of it.

    w     = floor(1000 * ln((2N + 2) / (2df + 1)))
    m     = 50 + 50 * n * N div L
    score = sum of w * (1000000000 * tf div (1000 * tf + 20 * m))

N counts the documents with a term, L all their terms, n one document's; df counts the
documents that hold the term and tf its occurrences in the document.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.tables import map_batches
from halfstar.llm.words import LETTERS_ONLY, slices, split_words
from halfstar.session import new_run_dir, ship_package, stage

TOP = 50
ITEMS = 500      # items whose sums are planned and computed together
DOCUMENTS = 512  # documents scored together

_NO_ID = 2**63 - 1


@dataclass(frozen=True)
class SumPlan:
    """The graph of sums of a block of items.

    Columns are numbered: first one for each entry of terms, then one for each entry of
    sums, which adds two earlier columns. parts lists the columns that each item adds.
    """

    terms: np.ndarray
    sums: list[tuple[int, int]]
    parts: list[list[int]]


def plan_sums(items: list[set[int]]) -> SumPlan:
    """Find the sums that several items share."""
    terms = np.array(sorted(set().union(*items)), dtype=np.int64)
    column = {t: i for i, t in enumerate(terms.tolist())}
    left = [{column[t] for t in item} for item in items]
    sums: list[tuple[int, int]] = []
    shared = True
    while shared:
        shared = False
        counts = Counter(pair for item in left for pair in combinations(sorted(item), 2))
        holders = defaultdict(list)
        for i, item in enumerate(left):
            for c in item:
                holders[c].append(i)
        for (a, b), n in counts.most_common():
            if n < 2:
                break
            users = [i for i in holders[a] if a in left[i] and b in left[i]]
            if len(users) > 1:
                for i in users:
                    left[i] -= {a, b}
                    left[i].add(len(terms) + len(sums))
                sums.append((a, b))
                shared = True
    return SumPlan(terms, sums, [sorted(item) for item in left])


def evaluate(plan: SumPlan, values: np.ndarray) -> Iterator[np.ndarray]:
    """The sum of each item in turn; values has a row per term and a column per document."""
    columns = np.concatenate([values, np.empty((len(plan.sums), values.shape[1]), dtype=values.dtype)])
    for i, (a, b) in enumerate(plan.sums, len(plan.terms)):
        np.add(columns[a], columns[b], out=columns[i])
    for part in plan.parts:
        yield columns[part].sum(axis=0)


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Occurrences of known terms: doc_id, n (all its terms), terms and times.

    vocabulary holds the sorted codes of the terms; terms has their places in it.
    """
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for begin, texts in slices(batch["text"]):
            found = split_words(texts, LETTERS_ONLY)
            at = np.minimum(np.searchsorted(vocabulary, found.code), len(vocabulary) - 1)
            known = vocabulary[at] == found.code
            key, times = np.unique(found.text[known] * len(vocabulary) + at[known], return_counts=True)
            text, term = np.divmod(key, len(vocabulary))
            offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(begin, len(texts)), pa.array(found.counts(), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])

    return map_batches(documents.select("doc_id", "text"), count,
                       "doc_id long, n long, terms array<int>, times array<int>")


class _Best:
    """The highest scores seen so far, equal ones by ascending document id."""

    def __init__(self, size: int):
        self.size = size
        self.score = self.doc = np.zeros(0, dtype=np.int64)

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        least = self.score[-1] if len(self.score) == self.size else 1
        new = np.flatnonzero(score >= least)
        if len(new):
            score, doc = np.append(self.score, score[new]), np.append(self.doc, doc[new])
            order = np.lexsort((doc, -score))[:self.size]
            self.score, self.doc = score[order], doc[order]


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The top documents for every item: item_id, rank, doc_id, score.

    documents has doc_id and text, items has item_id and text. Terms are runs of letters
    and digits, with A-Z lowered and everything outside ASCII counted as a letter. Only
    scores above 0 are listed, equal ones by ascending doc_id, those without an id last.
    Null texts have no terms. Repeated rows of documents are ranked one by one; repeated
    rows of items are one item, and an id with several texts gets a ranking for each.

    The items are a query set held in memory, with 8 bytes per different term in each task.
    Documents are read and split into words once; each task keeps its own top documents.
    """
    spark = documents.sparkSession
    asked = sorted(items.select("item_id", "text").distinct().collect(), key=repr)
    found = split_words([(r.text or "").encode() for r in asked], LETTERS_ONLY)
    vocabulary, term = np.unique(found.code, return_inverse=True)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)],
                                  f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    if not len(vocabulary):
        return names.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                     F.lit(0).cast("long").alias("score"))
    wanted = [set(t.tolist()) for t in np.split(term, found.first[1:-1])]
    plans = [plan_sums(wanted[i:i + ITEMS]) for i in range(0, len(wanted), ITEMS)]

    counted = stage(count_terms(documents, vocabulary), f"{new_run_dir(spark, 'ranking')}/terms").filter("n > 0")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), dtype=np.int64)
    for at, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[at] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in wanted]
        for whole in batches:
            for begin in range(0, whole.num_rows, DOCUMENTS):
                batch = whole.slice(begin, DOCUMENTS)
                doc = np.asarray(batch["doc_id"].fill_null(_NO_ID))
                m = np.array([50 + 50 * n * n_docs // n_terms for n in batch["n"].to_pylist()], dtype=np.int64)
                text = np.repeat(np.arange(len(doc)), np.asarray(batch["terms"].value_lengths()))
                terms = np.asarray(batch["terms"].flatten())
                times = np.asarray(batch["times"].flatten()).astype(np.int64)
                value = weight[terms] * (1_000_000_000 * times // (1000 * times + 20 * m[text]))
                for number, plan in enumerate(plans):
                    at = np.minimum(np.searchsorted(plan.terms, terms), len(plan.terms) - 1)
                    own = plan.terms[at] == terms
                    values = np.zeros((len(plan.terms), len(doc)), dtype=np.int64)
                    values[at[own], text[own]] = value[own]
                    for item, score in enumerate(evaluate(plan, values), number * ITEMS):
                        best[item].add(score, doc)
        for item, kept in enumerate(best):
            if len(kept.doc):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(kept.doc), item), pa.int32()),
                     pa.array(kept.doc, mask=kept.doc == _NO_ID), pa.array(kept.score)], ["item", "doc_id", "score"])

    ship_package(spark)
    found = counted.mapInArrow(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(
        names, "item").select("item_id", "rank", "doc_id", "score")

"""From raw documents to training tokens: five stages, each over all that the last one kept.

Rows are told apart by doc_id. Rows without one pass the filters, since no verdict can
name them; rows that share one share its verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import jobs, leaks, nearcopies, substrings
from halfstar.llm.tables import load
from halfstar.session import new_run_dir, stage


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    return documents.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def drop_low_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return _without(documents, jobs.quality_of(documents, load(spark, data_dir, "labels")).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each class of exact and near copies."""
    copies = nearcopies.near_copy_classes(documents).filter("doc_id != class_id")
    return _without(documents, copies).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier; documents of which no word is left are dropped."""
    cut = substrings.remove_repeats(documents, keep_spaces=True).filter("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(
        documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.without_leaks(documents, load(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts and check them by decoding."""
    return jobs.token_digests(documents)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared folder."""
    folder = new_run_dir(spark, "corpus")
    documents = load(spark, data_dir, "documents")
    for number, (_, apply) in enumerate(STAGES):
        documents = stage(apply(spark, documents, data_dir), f"{folder}/{number}")
    return documents

"""Ready-to-run jobs over the text tables, each (spark, data_dir) -> DataFrame.

Texts and token ids are reported as digests, so results stay small enough to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm import bpe, html, lattice, leaks, mixing, nearcopies, quality, ranking, shards, substrings, toxicity
from halfstar.llm.tables import load
from halfstar.session import new_run_dir, stage


def _fold(folds: int) -> F.Column:
    """A document's part in a split that only its id decides."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html.extract_pages(load(spark, data_dir, "pages"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return substrings.remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of exact and near copies that every document belongs to."""
    return nearcopies.near_copy_classes(load(spark, data_dir, "documents"))


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard for every document, none over the byte limit."""
    return shards.assign_shards(load(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again."""
    return token_digests(load(spark, data_dir, "documents"))


def token_digests(documents: DataFrame) -> DataFrame:
    coded = bpe.encode_documents(documents, bpe.read_vocabulary())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out for tests."""
    documents = load(spark, data_dir, "documents")
    model = toxicity.fit(documents, load(spark, data_dir, "labels").filter(_fold(3) != 1))
    return toxicity.score_documents(documents, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_of(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def quality_of(documents: DataFrame, labels: DataFrame) -> DataFrame:
    folder = new_run_dir(documents.sparkSession, "quality")
    measured = stage(quality.measure(documents), f"{folder}/measures")
    return quality.judge(measured, quality.fit_cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leaks.find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a subword and a word model.

    A tenth of the documents is held out from learning.
    """
    documents = load(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    scored = lattice.score_documents(documents, documents.filter(~held_out), lattice.read_pieces())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix takes that is half as large again as all documents.

    The sources weigh 3, 1, 2 and so on by name. No document is used more than twice.
    """
    documents = load(spark, data_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    weights = documents.select("source").distinct().select(
        "source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place % 3 + 1).cast("int")).alias("weight"))
    return mixing.mix_sources(documents, weights, share=1.5).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.rank_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))

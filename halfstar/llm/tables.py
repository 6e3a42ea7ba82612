"""Readers of the text tables, and what the jobs over them share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import ship_package, table_path

WORD_SPACE = r"[\x20\x09-\x0D]"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply work to each Arrow batch of df; it returns one batch or yields several."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = work(batch)
            if isinstance(done, pa.RecordBatch):
                yield done
            else:
                yield from done

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def row_key(text: str = "text", doc_id: str = "doc_id") -> F.Column:
    """A 64-bit key of a document row; rows with the same id and text share it."""
    return F.xxhash64(doc_id, text)

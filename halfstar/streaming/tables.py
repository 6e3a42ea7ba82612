"""Exactly-once result tables for foreachBatch sinks.

A ChangeLogTable stores each micro-batch's output rows under its own folder,
keyed by the micro-batch id, and marks the batch committed afterwards. A batch
re-run after a failure overwrites its own folder with the same rows (Structured
Streaming replays an uncommitted batch with the same data), so writes are
idempotent. Reading the table takes, for each key, the row of the newest
committed batch: an upsert without rewriting older batches, and an append-only
log underneath. A table whose batches each hold only what they add (counts, sums,
first and latest rows) is merged from the whole log instead; its state is then the
log itself, on storage, and no executor has to hold it in memory. Keys compare null-safely, because grouping treats nulls as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import batch_numbers, path_exists, touch

BATCH_COL = "_batch"


class ChangeLogTable:
    """Keyed result table fed by micro-batches; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _data(self, batch_id: int) -> str:
        return f"{self.root}/data/batch_id={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/batch_id={batch_id}"

    def committed(self) -> list[int]:
        return batch_numbers(self.spark, f"{self.root}/_commits")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """foreachBatch function: store this batch's changed rows, then commit."""
        if path_exists(self.spark, self._marker(batch_id)):
            return
        rows.withColumn(BATCH_COL, F.lit(int(batch_id))).write.mode("overwrite").parquet(
            self._data(batch_id))
        touch(self.spark, self._marker(batch_id))

    def log(self) -> DataFrame | None:
        """Every committed row with its batch id (the append-only log)."""
        done = self.committed()
        if not done:
            return None
        return self.spark.read.parquet(*[self._data(b) for b in done])

    def before(self, batch_id: int) -> DataFrame | None:
        """The log of the batches before batch_id, which a repeated batch sees as the first time."""
        done = [b for b in self.committed() if b < batch_id]
        return self.spark.read.parquet(*[self._data(b) for b in done]) if done else None

    def merged(self, *columns: Column) -> DataFrame | None:
        """The table put together from what the batches add: per key, these aggregates over the log."""
        log = self.log()
        return None if log is None else log.groupBy(*self.keys).agg(*columns)

    def read(self) -> DataFrame | None:
        """The current table: per key, the row from the newest committed batch."""
        log = self.log()
        if log is None:
            return None
        values = [c for c in log.columns if c not in self.keys and c != BATCH_COL]
        newest = F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in values])).alias("_w")
        return (log.groupBy(*self.keys).agg(newest)
                .select(*self.keys, *[F.col(f"_w.{c}").alias(c) for c in values]))

"""Structured Streaming jobs over arriving rating rows and rating feed files.

Each start_* function takes a streaming DataFrame, a result folder and a
checkpoint folder on shared storage, and returns the running StreamingQuery. The
result tables are ChangeLogTables written from foreachBatch, so a query stopped
and restarted on the same checkpoint neither loses nor repeats rows; the read_*
functions return the current result.

Rows arrive in ingested_at order; the exact-copy filter looks back as far as copies may
be apart. What the jobs know of hours, users and movies lies in their tables, not in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.ratings import is_half_star
from halfstar.functions.time import utc_date
from halfstar.operators.cleaning import is_valid_rating_row, latest_key, latest_per_pair, unpack_latest
from halfstar.plans.feeds import RatingFeed
from halfstar.session import new_run_dir, stage
from halfstar.sources.lines import parse_rating_lines
from halfstar.sources.tables import MOVIE_RATINGS_SCHEMA, RATING_LINES_SCHEMA
from halfstar.streaming.tables import BATCH_COL, ChangeLogTable

ALL_COLS = ["user_id", "movie_id", "rating", "ts", "ingested_at"]
# Rows of one arrival instant may straddle two micro-batches; exact copies share
# ingested_at, so this delay is enough to see every copy of a row.
COPY_DELAY = "10 minutes"
_MICROS_PER_DAY = 86_400_000_000


def rating_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Rating rows arriving as Parquet files in folder, oldest file first."""
    return (spark.readStream.schema(MOVIE_RATINGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Rating feed lines (line_id, batch_id, line) arriving as Parquet files."""
    return (spark.readStream.schema(RATING_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def _start(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _distinct_copies(batch: DataFrame, batch_id: int, recent: ChangeLogTable) -> DataFrame:
    """The batch's rows without exact copies (equal in all five columns), also of earlier batches.

    recent keeps the last rows of each batch, as far back as copies may still follow.
    """
    rows = batch.select(*ALL_COLS).distinct()
    first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    recent.write(rows.where(F.col("ingested_at") >= F.lit(last) - F.expr(f"INTERVAL {COPY_DELAY}")), batch_id)
    earlier = recent.before(batch_id)
    if earlier is None or first is None:
        return rows
    seen = earlier.where(F.col("ingested_at") >= F.lit(first)).select(*[F.col(c).alias(f"_{c}") for c in ALL_COLS])
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ALL_COLS))
    return rows.join(seen, same, "left_anti")


# ---------------------------------------------------------------- daily counts

def start_daily_rating_counts(stream: DataFrame, result: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Per UTC day of ts: n and mean rating of rows that arrived in time, and the
    number that came more than three days after their day ended.

    Counted rows have a ts and a half-star rating; exact copies count once. Each
    micro-batch appends its own counts to the result log.
    """
    table = ChangeLogTable(stream.sparkSession, result, ["day"])
    recent = ChangeLogTable(stream.sparkSession, f"{result}/recent", ALL_COLS)
    deadline = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(_MICROS_PER_DAY)) \
        + F.lit(4 * _MICROS_PER_DAY)
    on_time = F.unix_micros("ingested_at") < deadline

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _distinct_copies(batch, batch_id, recent).where(
            F.col("ts").isNotNull() & F.coalesce(is_half_star(F.col("rating")), F.lit(False)))
        table.write(rows.groupBy(utc_date(F.col("ts")).alias("day")).agg(
            F.count_if(on_time).alias("n"),
            F.sum(F.when(on_time, F.col("rating"))).alias("rating_sum"),
            F.count_if(~on_time).alias("n_dropped_late")), batch_id)

    return _start(stream, write, checkpoint, available_now)


def read_daily_rating_counts(spark: SparkSession, result: str) -> DataFrame:
    t = ChangeLogTable(spark, result, ["day"]).merged(
        *[F.sum(c).alias(c) for c in ("n", "rating_sum", "n_dropped_late")])
    return t.where(F.col("n") > 0).select(
        "day", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"), "n_dropped_late")


# ---------------------------------------------------------------- arrival monitor

LATENESS_COUNTS = ("n_rows", "n_null_ts", "n_late", "n_invalid_rating")


def start_ingest_lateness(stream: DataFrame, result: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per UTC hour of ingested_at: rows, rows without ts, rows over a day late,
    rows with an invalid rating. Each micro-batch appends its own counts to the result
    log; read_ingest_lateness adds up those of an hour that several have seen."""
    table = ChangeLogTable(stream.sparkSession, result, ["hour"])
    late = F.col("ts").isNotNull() & (
        F.unix_micros("ingested_at") - F.unix_micros("ts") > F.lit(_MICROS_PER_DAY))
    invalid = ~F.coalesce(is_half_star(F.col("rating")), F.lit(False))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.groupBy(F.window("ingested_at", "1 hour").alias("w"))
                    .agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_if(F.col("ts").isNull()).alias("n_null_ts"),
                         F.count_if(late).alias("n_late"),
                         F.count_if(invalid).alias("n_invalid_rating"))
                    .select(F.col("w.start").alias("hour"), *LATENESS_COUNTS), batch_id)

    return _start(stream, write, checkpoint, available_now)


def read_ingest_lateness(spark: SparkSession, result: str) -> DataFrame:
    return ChangeLogTable(spark, result, ["hour"]).merged(*[F.sum(c).alias(c) for c in LATENESS_COUNTS])


# ---------------------------------------------------------------- de-duplication

DEDUPE_KEYS = ["user_id", "movie_id", "rating", "ts"]


def start_dedupe_ratings(stream: DataFrame, result: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """One row per distinct (user_id, movie_id, rating, ts) with its first arrival
    and number of copies. The result is an append-only log, to which each micro-batch
    adds the ratings it brought; read_dedupe_ratings puts those of a rating together."""
    table = ChangeLogTable(stream.sparkSession, result, DEDUPE_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.groupBy(*DEDUPE_KEYS).agg(
            F.min("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("copies")), batch_id)

    return _start(stream, write, checkpoint, available_now)


def read_dedupe_ratings(spark: SparkSession, result: str) -> DataFrame:
    return ChangeLogTable(spark, result, DEDUPE_KEYS).merged(
        F.min("ingested_at").alias("ingested_at"), F.sum("copies").alias("copies"))


# ---------------------------------------------------------------- latest rating

PAIR = ["user_id", "movie_id"]


def start_latest_ratings(stream: DataFrame, result: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Current rating per (user_id, movie_id): latest ts, ties to the higher
    rating; a late row with an older ts never replaces a newer one. Each micro-batch
    upserts its own latest rating of a pair, which counts unless another batch has a newer one."""
    table = ChangeLogTable(stream.sparkSession, result, PAIR)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(latest_per_pair(batch.where(is_valid_rating_row())), batch_id)

    return _start(stream, write, checkpoint, available_now)


def read_latest_ratings(spark: SparkSession, result: str) -> DataFrame:
    log = ChangeLogTable(spark, result, PAIR).log()
    return None if log is None else latest_per_pair(log)


# ---------------------------------------------------------------- feed file ingestion

def start_ingest_rating_lines(lines: DataFrame, root: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Parse each micro-batch of feed lines into the feed folder at root, invalid
    lines to its quarantine; RatingFeed.merged gives the merged rating table."""
    spark = lines.sparkSession
    feed = RatingFeed(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch)
        feed.write_batch(parsed.valid, parsed.quarantine, batch_id)

    writer = (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested_ratings(spark: SparkSession, root: str, history: DataFrame) -> DataFrame:
    """History merged with every committed feed micro-batch, latest rating per pair."""
    feed = RatingFeed(spark, root)
    return feed.merged(history, feed.log.all()).select("user_id", "movie_id", "rating", "ts")


# ---------------------------------------------------------------- movie effects

def start_item_effects(stream: DataFrame, result: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Movie rating sums over the current ratings, maintained as rows arrive.

    The ratings of each pair are kept as packed keys (see latest_key) in a log beside the
    result; a replaced rating is taken out of its movie's sum when a newer one wins. Each
    micro-batch appends its per-movie changes to the result log; read_item_effects adds
    them up and turns them into regularized effects.
    """
    table = ChangeLogTable(stream.sparkSession, result, ["movie_id"])
    held = ChangeLogTable(stream.sparkSession, f"{result}/ratings", PAIR)

    def stars(key: str) -> Column:
        return F.coalesce(unpack_latest(F.col(key))["rating"], F.lit(0.0))

    def write(batch: DataFrame, batch_id: int) -> None:
        held.write(batch.where(is_valid_rating_row()).groupBy(*PAIR).agg(
            F.max(latest_key(F.col("ts"), F.col("rating"))).alias("key")), batch_id)
        new = F.col(BATCH_COL) == batch_id
        pairs = held.log().where(F.col(BATCH_COL) <= batch_id).groupBy(*PAIR).agg(
            F.max(F.when(new, F.col("key"))).alias("key"), F.max(F.when(~new, F.col("key"))).alias("old"))
        table.write(pairs.where("key > old OR old IS NULL").groupBy("movie_id").agg(
            F.sum(stars("key") - stars("old")).alias("ds"), F.count_if(F.col("old").isNull()).alias("dn")), batch_id)

    return _start(stream, write, checkpoint, available_now)


def read_item_effects(spark: SparkSession, result: str, lam: float = 4.0) -> DataFrame:
    """movie_id, n_i, b_i from the summed per-batch changes."""
    from halfstar.plans.feeds import effects_from_sums

    log = ChangeLogTable(spark, result, ["movie_id"]).log()
    sums = log.groupBy("movie_id").agg(F.sum("ds").alias("s"), F.sum("dn").alias("n"))
    return effects_from_sums(sums, lam)


# ---------------------------------------------------------------- prequential RMSE

def start_prequential_rmse(stream: DataFrame, root: str, checkpoint: str, lam: float = 4.0,
                           c: float = -0.3, bounds: tuple[float, float] = (0.0, 5.0),
                           available_now: bool = True) -> StreamingQuery:
    """Score each micro-batch with the bias model fitted on every earlier batch.

    For batch K the model (mu, movie and user effects at lam, interaction c,
    clamped) is fitted on the current ratings of batches before K; the batch's
    current ratings are scored, and their squared errors are recorded with the
    batch. Pairs the model has not seen count as unscored. read_prequential_rmse
    gives per-batch and running RMSE.
    """
    from halfstar.operators import effects

    spark = stream.sparkSession
    seen = ChangeLogTable(spark, f"{root}/seen", PAIR)
    metrics = ChangeLogTable(spark, f"{root}/metrics", ["batch"])

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id in metrics.committed():
            return
        # Rows first: a batch repeated after a stop finds them, and its model leaves them out.
        seen.write(latest_per_pair(batch.where(is_valid_rating_row())), batch_id)
        rows = seen.log().where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        prior = seen.before(batch_id)
        if prior is None or prior.isEmpty():
            stats = rows.agg(F.count(F.lit(1)).alias("n_rows"),
                             F.lit(0).cast("long").alias("n_scored"),
                             F.lit(0.0).alias("sse"))
        else:
            # A late, older rating doesn't replace the current one. The fit reads its rows twice.
            current = stage(latest_per_pair(prior), f"{new_run_dir(spark, 'prequential')}/ratings")
            model = effects.fit(current, lam)
            scored = effects.predict(rows, model, c=c, bounds=bounds)
            err = F.pow(F.col("rating") - F.col("prediction"), 2)
            stats = scored.agg(F.count(F.lit(1)).alias("n_rows"),
                               F.count("prediction").alias("n_scored"),
                               F.coalesce(F.sum(err), F.lit(0.0)).alias("sse"))
        metrics.write(stats.withColumn("batch", F.lit(int(batch_id))), batch_id)

    writer = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_prequential_rmse(spark: SparkSession, root: str) -> DataFrame:
    """batch, n_rows, n_scored, rmse of the batch and running rmse up to it."""
    from pyspark.sql import Window

    m = ChangeLogTable(spark, f"{root}/metrics", ["batch"]).read()
    # one row per micro-batch: a small table
    upto = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "batch", "n_rows", "n_scored",
        F.sqrt(F.try_divide(F.col("sse"), F.col("n_scored"))).alias("rmse"),
        F.sqrt(F.try_divide(F.sum("sse").over(upto), F.sum("n_scored").over(upto)))
        .alias("running_rmse"))

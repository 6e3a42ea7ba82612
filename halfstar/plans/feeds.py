"""Weekly feed merges: catalog changes and new rating lines, restartable per batch.

Each feed keeps its state under one root folder on shared storage:

    <root>/batches/batch_id=K   data the batch contributed
    <root>/_commits/batch_id=K  written last; a batch with a marker is done

and beside them the tables it maintains. The outcome is that of applying the batches in
batch_id order, also when one arrives late. A batch with a commit marker is skipped, so
re-running it changes nothing, and a restart resumes with the batches without a marker
(a half-written batch is simply written again).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.operators.cleaning import KEYS, is_valid_rating_row, latest_key, unpack_latest
from halfstar.session import batch_numbers, new_run_dir, path_exists, stage, touch
from halfstar.sources.lines import parse_movie_lines, parse_rating_lines


class BatchLog:
    """Commit markers of a feed folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/batch_id={batch_id}"

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self.marker(batch_id))

    def commit(self, batch_id: int) -> None:
        touch(self.spark, self.marker(batch_id))

    def all(self) -> list[int]:
        """Every committed batch, in order."""
        return batch_numbers(self.spark, f"{self.root}/_commits")

    def committed(self, batch_ids: list[int]) -> list[int]:
        return [b for b in batch_ids if self.is_committed(b)]


def batch_ids(lines: DataFrame) -> list[int]:
    """The feed's batch ids in order (one small aggregate)."""
    return sorted(r[0] for r in lines.select("batch_id").distinct().collect())


def write_batches(rows: DataFrame, path: str) -> None:
    """Write rows as batch_id partitions of path, replacing only those that rows has."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


# ---------------------------------------------------------------- catalog

class CatalogFeed:
    """Movie catalog kept current by catalog change lines, whatever order the batches arrive in.

    For each movie the newest valid line wins (highest batch, then highest line id); it
    replaces the catalog row or adds a movie. Every catalog row keeps the batch and line
    that set it, so a late batch only sets rows that no newer batch has set, and merging a
    batch once more changes nothing. The folder holds

        batches/batch_id=K     the winning line of each movie in the batch
        quarantine/batch_id=K  lines without a usable movie id
        catalog/N              the catalog after run N; the last one with a marker counts

    A batch is committed after the catalog that includes it. A run that stops before is
    repeated by the next one for these batches only.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.root = self.log.root
        self.runs = BatchLog(spark, f"{self.root}/catalog")
        self.base = catalog.select("movie_id", "title", "genres", F.lit(None).cast("int").alias("batch_id"),
                                   F.lit(None).cast("long").alias("line_id"))

    def _last_run(self) -> int:
        run = 0
        while self.runs.is_committed(run + 1):
            run += 1
        return run

    def _state(self) -> DataFrame:
        run = self._last_run()
        return self.spark.read.parquet(f"{self.runs.root}/{run}") if run else self.base

    def current(self) -> DataFrame:
        """The catalog after all runs so far: movie_id, title, genres and updated, true if a line set the row."""
        return self._state().select("movie_id", "title", "genres", F.col("batch_id").isNotNull().alias("updated"))

    def changes(self, ids: list[int] | None = None) -> DataFrame:
        """The winning line of each movie per batch: movie_id, title, genres, batch_id, line_id.

        ids names the batches; without it all committed ones are meant.
        """
        ids, path = self.log.all() if ids is None else ids, f"{self.root}/batches"
        if not ids or not path_exists(self.spark, path):
            return self.base.limit(0)
        return self.spark.read.schema(self.base.schema).parquet(path).where(F.col("batch_id").isin(ids)).select(
            self.base.columns)

    def run(self, lines: DataFrame) -> DataFrame:
        """Merge the batches among lines that aren't committed yet and return the catalog."""
        pending = [b for b in batch_ids(lines) if not self.log.is_committed(b)]
        if pending:
            parsed = parse_movie_lines(lines.where(F.col("batch_id").isin(pending)))
            newest = parsed.valid.groupBy("movie_id", "batch_id").agg(
                F.max(F.struct("line_id", "title", "genres")).alias("w")).select(
                "movie_id", "w.title", "w.genres", "batch_id", "w.line_id")
            write_batches(newest, f"{self.root}/batches")
            write_batches(parsed.quarantine, f"{self.root}/quarantine")
            run = self._last_run() + 1
            setter = F.struct("batch_id", "line_id", "title", "genres")  # a catalog row without one comes first
            self._state().unionByName(self.changes(pending)).groupBy("movie_id").agg(F.max(setter).alias("w")).select(
                "movie_id", "w.title", "w.genres", "w.batch_id", "w.line_id").write.mode("overwrite").parquet(
                f"{self.runs.root}/{run}")
            self.runs.commit(run)
            for b in pending:
                self.log.commit(b)
        return self.current()


def catalog_versions(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each movie's title and genres, with the batches it was valid for.

    catalog holds the first versions, changes one line per movie and batch (batch_id). A
    line opens a version if title or genres differ from the version before, null and ''
    counting as different. Returns movie_id, version (from 1), title, genres, from_batch
    (null for the catalog's row) and to_batch (null for the current version).
    """
    columns = ["movie_id", "title", "genres"]
    rows = catalog.select(*columns, F.lit(None).cast("int").alias("from_batch")).union(
        changes.select(*columns, "batch_id"))
    in_turn = Window.partitionBy("movie_id").orderBy("from_batch")  # without a batch first
    said = F.struct("title", "genres")
    opened = rows.withColumn("before", F.lag(said).over(in_turn)).where(
        F.col("before").isNull() | ~said.eqNullSafe(F.col("before")))
    return opened.select("movie_id", F.row_number().over(in_turn).alias("version"), "title", "genres", "from_batch",
                         F.lead("from_batch").over(in_turn).alias("to_batch"))


# ---------------------------------------------------------------- ratings

def history_candidates(ratings: DataFrame) -> DataFrame:
    """Valid history rows as merge candidates (user_id, movie_id, rating, ts, from_feed)."""
    return (ratings.where(is_valid_rating_row())
            .select("user_id", "movie_id", "rating", "ts", F.lit(False).alias("from_feed")))


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per pair: latest ts, ties to the higher rating; from_feed if the
    winning (ts, rating) occurs among feed rows."""
    w = F.max(latest_key(F.col("ts"), F.col("rating"), F.col("from_feed"))).alias("w")
    parts = unpack_latest(F.col("w"), 1)
    return (candidates.groupBy("user_id", "movie_id").agg(w)
            .select("user_id", "movie_id", parts["rating"].alias("rating"),
                    parts["ts"].alias("ts"), parts["flag0"].alias("from_feed")))


_LINES = "line_id long, user_id long, movie_id long, rating double, ts timestamp, batch_id int"
_REJECTED = "line_id long, line string, reason string, batch_id int"


def rating_changes(current: DataFrame, batches: DataFrame) -> DataFrame:
    """What feed batches change, one row for each rating that a pair takes on in turn.

    current holds the history's rating per pair, batches the feed's valid ratings with
    their batch_id. Only pairs that the feed names are returned: user_id, movie_id,
    rating, ts, batch_id (null: from the history), replaces (whether the pair had a
    rating before) and until, the batch that replaces the rating (null: none).
    """
    pair = ["user_id", "movie_id"]
    key = latest_key(F.col("ts"), F.col("rating"))
    news = batches.groupBy(*pair, "batch_id").agg(F.max(key).alias("key"))
    met = current.join(news.select(*pair).distinct(), pair, "left_semi").select(
        *pair, F.lit(None).cast("int").alias("batch_id"), key.alias("key"))
    in_turn = Window.partitionBy(*pair).orderBy("batch_id")  # the history, without an id, first
    before = F.max("key").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    parts = unpack_latest(F.col("key"))
    return (met.union(news).withColumn("before", before).where("before IS NULL OR key > before")
            .select(*pair, parts["rating"].alias("rating"), parts["ts"].alias("ts"), "batch_id",
                    F.col("before").isNotNull().alias("replaces"), F.lead("batch_id").over(in_turn).alias("until")))


class RatingFeed:
    """Rating feed batches appended to the history, merged to the latest rating per pair.

    Each batch writes only its own valid lines (and its quarantine), so a weekly
    batch costs a pass over that batch, not over the history. The merge of the
    history with every committed batch is one aggregate on the pair key; taking the
    latest (ts, rating) is associative and commutative, so it equals applying the
    batches one after another in batch_id order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.root = self.log.root

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batches/batch_id={batch_id}"

    def write_batch(self, valid: DataFrame, quarantine: DataFrame, batch_id: int) -> None:
        """Store one batch's parsed lines (without a batch_id column), then commit."""
        if self.log.is_committed(batch_id):
            return
        quarantine.drop("batch_id").write.mode("overwrite").parquet(
            f"{self.root}/quarantine/batch_id={batch_id}")
        valid.drop("batch_id").write.mode("overwrite").parquet(self.batch_path(batch_id))
        self.log.commit(batch_id)

    def run(self, lines: DataFrame) -> list[int]:
        """Parse every uncommitted batch in one pass, then commit them in batch order.

        The batches are written as batch_id partitions, replacing only the
        partitions of this run, so a run that stopped before its commits is
        simply repeated.
        """
        ids = batch_ids(lines)
        pending = [b for b in ids if not self.log.is_committed(b)]
        if pending:
            parsed = parse_rating_lines(lines.where(F.col("batch_id").isin(pending)))
            write_batches(parsed.valid, f"{self.root}/batches")
            write_batches(parsed.quarantine, f"{self.root}/quarantine")
            for b in pending:
                self.log.commit(b)
        return ids

    def _read(self, folder: str, schema: str, ids: list[int]) -> DataFrame:
        """Stored rows of the committed batches among ids; none if no batch has any."""
        path, done = f"{self.root}/{folder}", self.log.committed(ids)
        if not done or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col("batch_id").isin(done))

    def feed_rows(self, ids: list[int]) -> DataFrame:
        """The valid ratings of the committed batches."""
        return self._read("batches", _LINES, ids)

    def merged(self, history: DataFrame, ids: list[int]) -> DataFrame:
        cands = history_candidates(history)
        return merge_latest(cands.unionByName(self.feed_rows(ids).select(
            "user_id", "movie_id", "rating", "ts", F.lit(True).alias("from_feed"))))

    def history_log(self, current: DataFrame, ids: list[int]) -> DataFrame:
        """Per batch: lines, invalid lines, pairs added and replaced, and ratings after it."""
        valid, invalid = self.feed_rows(ids), self._read("quarantine", _REJECTED, ids)
        lines = valid.select("batch_id", F.lit(0).alias("bad")).union(
            invalid.select("batch_id", F.lit(1).alias("bad"))).groupBy("batch_id").agg(
            F.count("*").alias("n_lines"), F.sum("bad").alias("n_invalid"))
        changes = rating_changes(current, valid).where("batch_id IS NOT NULL").groupBy("batch_id").agg(
            F.count_if(~F.col("replaces")).alias("n_added"), F.count_if("replaces").alias("n_replaced"))
        so_far = F.sum("n_added").over(Window.orderBy("batch_id"))  # one row per batch
        return lines.join(changes, "batch_id", "left").fillna(0, ["n_added", "n_replaced"]).withColumn(
            "n_ratings", F.lit(current.count()) + so_far)


# ---------------------------------------------------------------- maintained ratings

class RatingTable:
    """The current rating of every user and movie, kept up to date without moving the history.

        history/N              the history's ratings in N hash buckets of the pair, written once
        updates/batch_id=K     the pairs that batch K changed, with their new and old rating

    Spark joins a bucketed table with new ratings in place: only these are shuffled, or
    broadcast if they are few. So a batch reads the history but neither sorts it between
    executors nor writes it again. The latest rating wins in any order of application;
    a batch is committed after its updates, and a run that stopped before is repeated.
    Ratings are held as packed keys (see latest_key) with a last bit for the feed.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        self.spark = spark
        self.feed = RatingFeed(spark, root)
        self.root = f"{self.feed.root}/table"
        self.log = BatchLog(spark, self.root)
        self._history = history

    def history(self) -> DataFrame:
        """The history's current ratings (user_id, movie_id, key), stored on first use."""
        stored = BatchLog(self.spark, f"{self.root}/history")
        done = stored.all()
        buckets = done[0] if done else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{self.root}/history/{buckets}"
        name = "ratings_" + hashlib.sha256(path.encode()).hexdigest()[:24]
        if not done:
            key = F.max(latest_key(F.col("ts"), F.col("rating"), F.col("from_feed"))).alias("key")
            history_candidates(self._history).groupBy(*KEYS).agg(key).write.bucketBy(
                buckets, *KEYS).option("path", path).mode("overwrite").saveAsTable(name)
            stored.commit(buckets)
        elif not self.spark.catalog.tableExists(name):  # stored by an earlier session
            self.spark.sql(f"CREATE TABLE {name} (user_id BIGINT, movie_id BIGINT, key BIGINT) USING parquet "
                           f"CLUSTERED BY (user_id, movie_id) INTO {buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def updates(self) -> DataFrame:
        """What the committed batches changed: user_id, movie_id, key, before and batch_id."""
        path, done = f"{self.root}/updates", self.log.all()
        schema = "user_id long, movie_id long, key long, before long, batch_id int"
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(
            F.col("batch_id").isin(done) & F.col("key").isNotNull())

    def run(self, lines: DataFrame) -> None:
        """Apply the batches among lines that aren't committed yet, all in one pass."""
        pending = [b for b in self.feed.run(lines) if not self.log.is_committed(b)]
        if not pending:
            return
        key = latest_key(F.col("ts"), F.col("rating"), F.lit(True)).alias("key")
        news = self.feed.feed_rows(pending).select(*KEYS, key, "batch_id")
        news = stage(news.groupBy(*KEYS, "batch_id").agg(F.max("key").alias("key")),
                     f"{new_run_dir(self.spark, 'feed_news')}/ratings")
        named = news.select(*KEYS).distinct()
        held = self.history().join(named, [*KEYS], "left_semi").select(*KEYS, "key").union(
            self.updates().join(named, [*KEYS], "left_semi").select(*KEYS, "key"))
        held = held.groupBy(*KEYS).agg(F.max("key").alias("key")).select(*KEYS, F.lit(None).cast("int").alias("batch_id"), "key")
        in_turn = Window.partitionBy(*KEYS).orderBy("batch_id")  # what is held, without an id, first
        before = F.max("key").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
        wins = held.union(news).withColumn("before", before).where(
            "batch_id IS NOT NULL AND (before IS NULL OR key > before)").select(*KEYS, "key", "before", "batch_id")
        # An empty row for each batch, so that a repeated run replaces all that a stopped one wrote.
        marks = self.spark.createDataFrame([(None, None, None, None, b) for b in pending],
                                           "user_id long, movie_id long, key long, before long, batch_id int")
        write_batches(wins.union(marks), f"{self.root}/updates")
        for b in pending:
            self.log.commit(b)

    def current(self) -> DataFrame:
        """user_id, movie_id, rating, ts and from_feed, whether a feed line has the winning rating."""
        changed = self.updates().groupBy(*KEYS).agg(F.max("key").alias("key"))
        rows = self.history().join(changed.select(*KEYS), [*KEYS], "left_anti").select(*KEYS, "key").union(changed)
        parts = unpack_latest(F.col("key"), 1)
        return rows.select(*KEYS, parts["rating"].alias("rating"), parts["ts"].alias("ts"),
                           parts["flag0"].alias("from_feed"))

    def movie_effects(self, lam: float = 4.0) -> DataFrame:
        """Regularized movie effects over the current ratings: movie_id, n_i, b_i.

        The history's sums are added up once; every batch contributes what it changed.
        """
        path, sums = f"{self.root}/sums", BatchLog(self.spark, f"{self.root}/sums")

        def stars(column: str) -> F.Column:
            return F.coalesce(unpack_latest(F.col(column), 1)["rating"], F.lit(0.0))

        if not sums.is_committed(0):
            self.history().groupBy("movie_id").agg(F.sum(stars("key")).alias("s"), F.count("*").alias("n")).write.mode(
                "overwrite").parquet(f"{path}/history")
            sums.commit(0)
        changes = self.updates().groupBy("movie_id").agg(
            F.sum(stars("key") - stars("before")).alias("s"), F.count_if(F.col("before").isNull()).alias("n"))
        return effects_from_sums(self.spark.read.parquet(f"{path}/history").union(changes).groupBy("movie_id").agg(
            F.sum("s").alias("s"), F.sum("n").alias("n")), lam)


def effects_from_sums(sums: DataFrame, lam: float) -> DataFrame:
    """movie_id, n_i, b_i = (s - n * mu) / (n + lam), mu = total s / total n."""
    tot = sums.agg(F.sum("s"), F.sum("n")).first()
    mu = float(tot[0]) / float(tot[1])
    return sums.where(F.col("n") > 0).select(
        "movie_id", F.col("n").alias("n_i"),
        ((F.col("s") - F.col("n") * F.lit(mu)) / (F.col("n") + F.lit(float(lam)))).alias("b_i"))

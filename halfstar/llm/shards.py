"""Even shards by extendible hashing.

Every row has a 64-bit hash. A directory maps the first bits of the hash to shards: one
shard at first, and each shard over the byte limit is split in two by the next bit, and
only those, until all fit. Sizes are summed per hash prefix before any splitting, so
the work on the directory depends on the number of shards and not of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import new_run_dir, stage

SHARD_BYTES = 64_000_000
MORE_BITS = 5  # bits beyond the even split that one pass looks at


def _prefix(bits: int | F.Column) -> F.Column:
    """The first bits of hash as a number; a shift by 64 would shift by none."""
    bits = F.lit(bits)
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col("hash"), (64 - bits).cast("int")))


def _split(sizes: DataFrame, done: int, bits: int, limit: int) -> DataFrame:
    """All prefixes of done to done + bits bits that the splitting reaches.

    sizes has hash, n_bytes and n_hashes (1 for a single hash, which no bit can split).
    """
    deepest = done + bits
    fine = sizes.groupBy(_prefix(deepest).alias("fine")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_hashes"))
    levels = fine.select(F.explode(F.sequence(F.lit(done), F.lit(deepest))).alias("depth"), "*").withColumn(
        "prefix", F.expr(f"shiftright(fine, {deepest} - depth)"))
    sums = levels.groupBy("depth", "prefix").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("n_hashes").alias("n_hashes")).withColumn(
        "fits", (F.col("n_bytes") <= limit) | (F.col("n_hashes") == 1))
    split = sums.filter("NOT fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    below = sums.withColumn("parent", F.expr("shiftright(prefix, 1)")).join(
        split, ["depth", "parent"], "left_semi").select("depth", "prefix", "n_bytes", "fits")
    return below.union(sums.filter(F.col("depth") == done).select("depth", "prefix", "n_bytes", "fits"))


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document: doc_id, n_bytes, shard and shard_bytes.

    shard is the hash prefix in binary digits ('all' if one shard holds everything).
    n_bytes is the text's size in UTF-8; a null text has none. No shard exceeds limit
    unless it holds a single document that does. Rows equal in doc_id and text have one
    hash and stay together, unless they exceed limit; then each gets a hash of its own.
    """
    folder = new_run_dir(documents.sparkSession, "shards")
    rows = stage(documents.select("doc_id", F.xxhash64("doc_id", "text").alias("hash"), F.coalesce(
        F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("place")),
        f"{folder}/rows")
    repeated = stage(rows.groupBy("hash").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")).filter(
        (F.col("n") > 1) & (F.col("n_bytes") > limit)).select("hash", F.lit(True).alias("apart")), f"{folder}/repeated")
    rows = rows.join(repeated, "hash", "left").withColumn(
        "hash", F.when(F.col("apart"), F.xxhash64("hash", "place")).otherwise(F.col("hash"))).drop("apart", "place")
    sizes = rows.groupBy("hash").agg(F.sum("n_bytes").alias("n_bytes"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    done, bits = 0, max(0, math.ceil(math.log2(max(total / limit, 1)))) + MORE_BITS
    rows = rows.withColumns({"shard": F.lit(None).cast("string"), "shard_bytes": F.lit(None).cast("long")})
    while True:
        bits = min(bits, 64 - done)
        reached = stage(_split(sizes, done, bits, limit), f"{folder}/depth-{done + bits}")
        shards = reached.filter("fits")
        # the directory: every value of the deepest prefix points to its shard
        depth = shards.agg(F.max("depth")).first()[0]
        if depth is not None:
            directory = shards.select(
                F.explode(F.expr(f"sequence(shiftleft(prefix, {depth} - depth), "
                                 f"shiftleft(prefix + 1, {depth} - depth) - 1)")).alias("entry"),
                F.when(F.col("depth") == 0, "all").otherwise(
                    F.expr("lpad(bin(prefix), depth, '0')")).alias("found"), F.col("n_bytes").alias("found_bytes"))
            rows = rows.join(directory, _prefix(depth) == directory.entry, "left").select(
                "doc_id", "hash", "n_bytes", F.coalesce("shard", "found").alias("shard"),
                F.coalesce("shard_bytes", "found_bytes").alias("shard_bytes"))
        done += bits
        left = reached.filter(F.col("depth") == done).filter("NOT fits").select(F.col("prefix").alias("open"))
        if done == 64 or left.isEmpty():
            return rows.drop("hash")
        sizes = sizes.join(left, _prefix(done) == left.open, "left_semi")
        bits = MORE_BITS

"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words. The mix is built from blocks of equally many
words. The blocks are given to the sources by highest quotients: after a source has
received a blocks, its quotient is target / (2a + 1). Shards are consecutive ranges of
these quotients, so each shard has a whole number of blocks of every source, and every
run of shards from the first on keeps the weights as closely as whole blocks can.

A source fills its blocks from its documents in an order that the seed decides. When all
its documents are used it starts over, up to a set number of times.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import new_run_dir, stage

BLOCK = 128               # words in a block
SHARD_BLOCKS = 8192       # blocks in a shard, about
REPEATS = 2               # how often a document can be used
ROWS_TO_SORT = 100_000    # documents put in order together

_HASH_BITS = 62


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int = REPEATS) -> DataFrame:
    """Add weight and target to sizes (source, source_size), one row per source.

    All sources together get share times their size, divided by weight. No target is above
    repeats times the source's size; what is cut off goes to the others by weight. A source
    without a weight gets nothing.
    """
    weighed = sizes.join(weights.select(F.col("source").alias("of"), "weight"),
                         F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0, "weight")
    # Sources whose limit is low for their weight reach it first. One is at its limit if
    # all that come later could have as much for their weight as it has.
    limit = F.col("source_size") * repeats
    by_limit = Window.orderBy("level", "source")
    level = F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(F.lit(math.inf))
    whole = Window.partitionBy()
    ranked = weighed.withColumn("level", level).withColumn("total", share * F.sum("source_size").over(whole))
    full = F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("full", (F.col("weight") > 0) & (
        F.coalesce(full, F.lit(0)) + F.col("level") * rest <= F.col("total")))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(whole), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    target = F.when(F.col("full"), limit.cast("double")).when(F.col("weight") > 0, F.least(
        limit.cast("double"), left * F.col("weight") / open_weight)).otherwise(F.lit(0.0))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def shard_quotas(targets: DataFrame, shards: int, block: int = BLOCK) -> DataFrame:
    """Blocks of each source in each shard: source, shard, first (its first block), quota.

    A block's quotient is at least a fraction of the highest one exactly if its number plus
    a half is within the same fraction of the target, which gives the numbers directly.
    """
    def before(shard: F.Column) -> F.Column:
        return F.greatest(F.ceil(F.col("target") * shard / (shards * block) - 0.5), F.lit(0))

    parts = targets.select("source", "target", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    return parts.select("source", "shard", before(F.col("shard")).alias("first"),
                        (before(F.col("shard") + 1) - before(F.col("shard"))).alias("quota"))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = REPEATS,
                block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS, seed: int = 1) -> DataFrame:
    """Which words of every document the mix takes, for documents with doc_id, source and text.

    weights has source and weight. Returns one row per document row: doc_id, source, size
    (its words), source_size, target (its source's), taken (words taken, repeats counted)
    and spans, a list of shard, block (its number within the source), first and last (the
    range of words, the last one excluded). A null text has no words, a null source is a
    source like any other, and rows with the same id are separate documents. An empty
    table gives an empty result. The same seed gives the same mix.

    Documents are placed by a hash, in ranges small enough to sort; only the ranges' sizes
    are summed up per source, so a source with most of the rows is spread over many tasks.
    """
    folder = new_run_dir(documents.sparkSession, "mix")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS)
    sized = stage(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
        .alias("size"), place.alias("place")), f"{folder}/sizes")
    ranges = max(0, math.ceil(math.log2(max(sized.count(), 1) / ROWS_TO_SORT)))
    sized = sized.withColumn("range", F.shiftright("place", _HASH_BITS - ranges))

    sums = stage(sized.groupBy("source", "range").agg(F.sum("size").alias("words")), f"{folder}/ranges")
    targets = stage(source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share,
                                   repeats), f"{folder}/targets")
    shards = max(1, math.ceil((targets.agg(F.sum("target")).first()[0] or 0) / (block * shard_blocks)))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("range").alias("part"),
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    placed = sized.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
    before = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size")
    placed = placed.withColumn("start", F.col("start") + F.sum("size").over(
        before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).drop("of", "part")
    placed = placed.join(targets.select(F.col("source").alias("of"), "source_size", "target"),
                         F.col("source").eqNullSafe(F.col("of"))).drop("of")

    # Words of the source's blocks, and the document's own range in each use of the source.
    filled = f"least(greatest(ceil(target / {block} - 0.5), 0) * {block}, source_size * {repeats})"
    uses = F.expr(f"""transform(sequence(0, {repeats - 1}), k -> struct(
        k * source_size + start AS begin,
        least(k * source_size + start + size, {filled}) AS end))""")
    placed = placed.withColumn("uses", F.filter(uses, lambda u: u["end"] > u["begin"]))
    spans = F.expr(f"""flatten(transform(uses, u -> transform(sequence(u.begin div {block}, (u.end - 1) div {block}),
        b -> struct(cast(floor((b + 0.5) * {block} / target * {shards}) AS int) AS shard, b AS block,
                    greatest(b * {block}, u.begin) - u.begin AS first,
                    least((b + 1) * {block}, u.end) - u.begin AS last))))""")
    return placed.select("doc_id", "source", "size", "source_size", "target", F.expr(
        "aggregate(uses, 0L, (n, u) -> n + u.end - u.begin)").alias("taken"), spans.alias("spans"))

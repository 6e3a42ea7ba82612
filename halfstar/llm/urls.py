"""Filtering of web captures by dated lists of domains.

A list changes over time: a domain is entered, removed and entered again. The changes
become intervals in which the entry is in force, and every capture is judged by the
entries in force when it was fetched, for its host and all domains above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# The host after the scheme and a user name; addresses needn't be valid otherwise.
_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which a domain is listed: domain, since and until (null: open).

    changes has domain, changed_at and listed (false: removed). Of several changes of a
    domain at one time, an entry prevails over a removal; repeated changes are one.
    Changes without a domain or a time are left out.
    """
    domain = F.lower(F.trim("domain"))
    times = (changes.select(domain.alias("domain"), "changed_at", F.coalesce("listed", F.lit(False)).alias("listed"))
             .filter("domain != '' AND changed_at IS NOT NULL")
             .groupBy("domain", "changed_at").agg(F.bool_or("listed").alias("listed")))
    later = F.lead("changed_at").over(Window.partitionBy("domain").orderBy("changed_at"))
    return times.withColumn("until", later).filter("listed").select(
        "domain", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add host, listed_domain and blocked to the captures (columns url, fetched_at).

    listed_domain is the longest listed domain at or above the host that was in force at
    fetched_at, and blocked tells whether there is one. A capture without a readable
    host or without a time is not blocked. Columns of captures with the names of the
    added ones are replaced. Repeated captures each get their row.

    Hosts are matched with the list once each. A capture then only looks up its host, so
    a host with very many captures costs a skewed join that Spark splits.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract("url", _HOST, 1)), r"\.$", "")
    captures = captures.drop("host", "listed_domain", "blocked").withColumn("host", F.nullif(host, F.lit("")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), "."))
    hosts = captures.select("host").filter("host != ''").distinct()
    entries = (hosts.select("host", F.explode(above).alias("domain"))
               .join(validity_intervals(changes), "domain")
               .groupBy("host").agg(F.collect_list(F.struct(
                   F.length("domain").alias("size"), "domain", "since", "until")).alias("entries")))
    in_force = F.filter("entries", lambda e: (e.since <= F.col("fetched_at")) & (
        e.until.isNull() | (F.col("fetched_at") < e.until)))
    return (captures.join(entries, "host", "left")
            .withColumn("listed_domain", F.array_max(in_force).getField("domain"))
            .withColumn("blocked", F.col("listed_domain").isNotNull()).drop("entries"))

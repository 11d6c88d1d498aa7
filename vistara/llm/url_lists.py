"""Filtering web captures by host lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host_of(url):
    """Lower-case host of a URL column, without port or login; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the times during which each verdict holds.

    ``entries`` has ``domain``, ``listed_at`` and ``action`` ('block', 'allow' or 'remove').
    An entry holds until the next one for its domain; 'remove' ends it. Of
    entries for one domain at the same time, 'block' wins over 'remove' and
    that over 'allow'. Entries without domain or time are ignored.
    """
    strictness = F.when(F.col("action") == "block", 2).when(F.col("action") == "remove", 1).otherwise(0)
    one_each = (
        entries.filter(F.col("domain").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin("block", "allow", "remove"))
        .groupBy(F.lower(F.trim("domain")).alias("domain"), "listed_at")
        .agg(F.max_by("action", strictness).alias("action"))
    )
    by_time = Window.partitionBy("domain").orderBy("listed_at")
    return one_each.select(
        "domain", "action", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(by_time).alias("valid_to")
    ).filter(F.col("action") != "remove")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to each capture the list entry in force for it when it was fetched.

    ``captures`` has ``url`` and ``fetched_at``. An entry covers its domain and all
    hosts below it; the most specific one in force decides. Adds ``blocked``, and
    ``matched_domain`` and ``listed_at`` of the entry. Captures without a
    readable host or a fetch time match nothing and are not blocked; all rows are kept.

    Captures are first reduced to distinct hosts and times, so a host with many pages is
    looked up once per time and not once per page.
    """
    results = ["blocked", "matched_domain", "listed_at"]
    captures = captures.drop(*results).withColumn("_host", host_of(F.col("url")))
    looked_up = captures.select("_host", "fetched_at").filter(F.col("_host").isNotNull() & F.col("fetched_at").isNotNull()).distinct()
    labels = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    matches = (
        looked_up.select("_host", "fetched_at", F.explode(suffixes).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .filter((F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
        .groupBy("_host", "fetched_at")
        .agg(F.max_by(F.struct("action", "domain", "valid_from"), F.length("domain")).alias("_entry"))
    )
    return captures.join(matches, ["_host", "fetched_at"], "left").select(
        *[c for c in captures.columns if c != "_host"],
        F.coalesce(F.col("_entry.action") == "block", F.lit(False)).alias("blocked"),
        F.col("_entry.domain").alias("matched_domain"),
        F.col("_entry.valid_from").alias("listed_at"),
    )

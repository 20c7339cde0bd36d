"""URL filter lists applied as they stood when each page was fetched.

A list is a log of dated entries: a pattern is added, taken off, perhaps added again. The log becomes
validity intervals, cut at month ends, so that a capture joins the intervals of its own month by equality and the
exact moment is compared only within them. A host with very many captures is then an ordinary skewed join, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scheme, user, host, port and path of an address.
_ADDRESS = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)(?::[0-9]*)?([^?#\s]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, since, until): when each pattern was on the list; until is null while it still is.

    ``entries`` has pattern, listed_at and listed (false: taken off). Of entries for one moment the addition
    wins. Patterns ignore letter case and a final slash or dot; rows with a null in these columns are left out.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"[/.]+$", "")
    log = entries.select(pattern.alias("pattern"), F.col("listed_at").cast("timestamp").alias("since"), "listed").dropna()
    log = log.where("pattern <> ''").groupBy("pattern", "since").agg(F.max("listed").alias("listed"))
    ordered = Window.partitionBy("pattern").orderBy("since")
    changes = log.withColumn("before", F.lag("listed", 1, False).over(ordered)).where("listed <> before")
    return changes.withColumn("until", F.lead("since").over(ordered)).where("listed").select("pattern", "since", "until")


def _patterns_of(url: Column) -> Column:
    """All patterns that cover an address: its host and parent domains, and the host with each leading part of the path."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _ADDRESS, 1)), F.lit("."))
    labels, steps = F.split(host, r"\."), F.filter(F.split(F.lower(F.regexp_extract(url, _ADDRESS, 2)), "/"), lambda x: x != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.slice(F.sequence(F.lit(0), F.size(steps)), 2, F.greatest(F.size(steps), F.lit(1))),
                        lambda i: F.concat_ws("/", host, F.slice(steps, 1, i)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, ...) with blocked and blocked_by, the longest pattern active at the fetch.

    An entry holds from its moment on, up to but not including the moment it is taken off. A domain covers its
    subdomains, a path everything below it. Null and malformed addresses and captures without a time are not blocked. All
    rows return, repeated ones too; columns named blocked or blocked_by are replaced.
    """
    captures = captures.drop("blocked", "blocked_by")
    latest = captures.agg(F.max(F.col("fetched_at").cast("timestamp"))).first()[0]
    months = validity_intervals(entries).where(F.col("since") <= F.lit(latest).cast("timestamp")).select(
        "*", F.explode(F.sequence(F.trunc("since", "month"), F.trunc(F.least(
            F.coalesce("until", F.lit(latest)), F.lit(latest)), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    seen = captures.select(F.col("url").alias("seen_url"), F.col("fetched_at").cast("timestamp").alias("seen_at")).dropna().distinct()
    asked = seen.select("*", F.trunc("seen_at", "month").alias("month"), F.explode(_patterns_of(F.col("seen_url"))).alias("pattern"))
    hits = asked.join(months, ["pattern", "month"]).where("since <= seen_at AND (until IS NULL OR seen_at < until)")
    found = hits.groupBy("seen_url", "seen_at").agg(
        F.max(F.struct(F.length("pattern").alias("size"), "pattern"))["pattern"].alias("blocked_by"))
    joined = captures.join(found, (captures["url"] == found["seen_url"]) & (
        captures["fetched_at"].cast("timestamp") == found["seen_at"]), "left")
    return joined.select(*(captures[c] for c in captures.columns), F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by")

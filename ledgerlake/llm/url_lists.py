"""Filter page captures by dated URL lists.

A list is kept as entries with the day from which they hold: a host or the
start of a URL is listed, and may later be taken off again.  The entries of a
target become validity intervals, and every capture is judged by those that
were valid when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import packed_rows, with_columns
from ledgerlake.operators.sizing import bounded_broadcast


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and a final dot; null where there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def listed_targets(url: Column) -> Column:
    """What a list may name to match a URL: its host, the domains above it, and host with leading folders."""
    parts = F.split(host_of(url), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda at: F.array_join(F.slice(parts, at, F.size(parts)), ".")
    )
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*(/[^?#]*)", 1)
    folders = F.filter(F.split(path, "/"), lambda name: name != "")
    below = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(folders)), lambda n: n > 0),
        lambda n: F.concat(host_of(url), F.lit("/"), F.array_join(F.slice(folders, 1, n), "/")),
    )
    return F.when(host_of(url).isNotNull(), F.array_distinct(F.concat(domains, below)))


def listed_name(target: Column) -> Column:
    """A list's target as ``listed_targets`` names it: the host in lower case, folders as they are, no slash at the end."""
    host = F.rtrim(F.lower(F.regexp_extract(target, r"^([^/]*)", 1)), F.lit("."))
    folders = F.regexp_replace(F.regexp_replace(target, r"^[^/]*", ""), "/+", "/")
    return F.concat(host, F.rtrim(folders, F.lit("/")))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (target, category, valid_from, valid_to) of dated entries (target, category, since, listed).

    An entry holds until the next one of the same target and category; the
    end is exclusive and null while it still holds.  Of entries with the same
    date, one that lists wins.  Entries without target or date count nowhere.
    Letter case matters in folders, but not in hosts.
    """
    known = entries.where("target is not null and since is not null")
    known = known.groupBy(listed_name(F.col("target")).alias("target"), "category", "since").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("target", "category").orderBy("since")
    held = known.withColumn("valid_to", F.lead("since").over(following))
    return held.where("listed").select("target", "category", F.col("since").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at) with ``categories``: those that listed the URL when it was fetched.

    The column is an empty array for captures that no valid entry matches, and
    for those without a URL, a host or a time.  All rows and columns stay.
    """
    keyed = captures.select(
        packed_rows(captures).alias("row"), F.col("url").alias("url"), F.col("fetched_at").alias("fetched_at")
    )
    # Each distinct URL and time is judged once.
    asked = keyed.select("url", "fetched_at").where("fetched_at is not null").distinct()
    asked = asked.select("url", "fetched_at", F.explode(listed_targets(F.col("url"))).alias("target"))
    intervals = bounded_broadcast(validity(entries))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    found = asked.join(intervals, "target").where(valid).groupBy("url", "fetched_at").agg(
        F.array_sort(F.collect_set("category")).alias("found")
    )
    judged = keyed.join(found, ["url", "fetched_at"], "left")
    return with_columns(judged, "row", {"categories": F.coalesce("found", F.array().cast("array<string>"))})

"""Judges captured pages by the filter lists that were in force when they were fetched.

List entries are dated: a domain is put on a list on one day and may be taken off on another.
They become validity intervals. A capture matches the intervals of its host and of
each parent domain that were open at its fetch time.

Hosts repeat far more often than they differ, so the intervals are looked up once for
each host. The captures then join their host's intervals. They are dealt out by host and share, so
that a host with very many captures is spread over tasks; only hosts on a list have intervals to repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


SHARES = 64
"""Parts into which the captures of a host are dealt."""


def host_of(url: Column) -> Column:
    """The host of a web address in lower case; null without one."""
    host = F.lower(F.regexp_extract(url, HOST, 1))
    return F.when(host != "", F.rtrim(host, F.lit(".")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each domain is on each list: ``list_name``, ``domain``, ``since``, ``until`` (null: still listed).

    ``entries`` holds ``list_name``, ``domain``, ``changed_at`` and ``listed``, true when the domain
    is put on the list and false when it is taken off. Of entries for the same time a removal
    counts. Entries with a null are ignored.
    """
    domain = F.trim(F.lower("domain"), F.lit(". "))
    changes = entries.select("list_name", domain.alias("domain"), "changed_at", "listed").dropna()
    changes = changes.groupBy("list_name", "domain", "changed_at").agg(F.min("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("list_name", "domain").orderBy("changed_at"))
    return (
        changes.withColumn("until", following)
        .where("listed")
        .select("list_name", "domain", F.col("changed_at").alias("since"), "until")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """For each row of ``captures`` (``page_id``, ``url``, ``fetched_at``): the lists it was on when it was fetched.

    Returns ``page_id``, ``fetched_at``, ``host``, ``lists`` (names, sorted) and ``blocked``, whether there are any.
    An interval holds from its first moment up to, not including, its last. A capture without a
    host or a fetch time is on no list. Repeated rows are judged each time. An empty ``captures`` table gives
    no rows, and without entries no capture is on a list. Other columns are not read.
    """
    share = F.pmod(F.xxhash64("page_id", "url", "fetched_at"), F.lit(SHARES)).cast("int").alias("share")
    captures = captures.select("page_id", "fetched_at", host_of(F.col("url")).alias("host"), share)
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat_ws(".", F.slice(labels, k, F.size(labels))))
    hosts = captures.where("host is not null").select("host").distinct().withColumn("domain", F.explode(parents))
    interval = F.struct("list_name", "since", "until")
    matched = hosts.join(validity_intervals(entries), "domain").groupBy("host")
    matched = matched.agg(F.collect_set(interval).alias("intervals"))
    matched = matched.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    time = F.col("fetched_at")
    in_force = F.filter("intervals", lambda x: (x["since"] <= time) & (x["until"].isNull() | (time < x["until"])))
    lists = F.array_sort(F.array_distinct(F.transform(in_force, lambda x: x["list_name"])))
    lists = F.coalesce(lists, F.array().cast("array<string>"))
    judged = captures.join(matched, ["host", "share"], "left").select("page_id", "fetched_at", "host", lists.alias("lists"))
    return judged.withColumn("blocked", F.size("lists") > 0)

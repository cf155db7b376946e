"""Judge captures by the block-list entries that were active when they were fetched.

A block list changes: entries are added, removed and added again.  The dated changes of an
entry become validity intervals, and each capture is held against the entries of its host,
of the domains above it and of its own address at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals in which an entry is active.

    ``changes`` has ``entry`` (a domain, or a full URL), ``changed_at`` and ``listed`` (true
    when added, false when removed).  Returns ``entry``, ``active_from`` and ``active_to``,
    which is exclusive and null while the entry stays.  Of changes at one moment, an
    addition counts.  Rows with nulls are left out, and repeated changes change nothing.
    """
    known = changes.dropna(subset=["entry", "changed_at", "listed"])
    known = known.groupBy(F.lower(F.trim("entry")).alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    in_time = Window.partitionBy("entry").orderBy("changed_at")
    turns = known.withColumn("before", F.lag("listed").over(in_time)).where("listed <> coalesce(before, false)")
    spans = turns.withColumn("active_to", F.lead("changed_at").over(in_time)).where("listed")
    return spans.select("entry", F.col("changed_at").alias("active_from"), "active_to")


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Mark the captures whose URL was on the list at fetch time.

    ``captures`` has ``url`` and ``fetched_at``.  Its columns stay, except that ``host``,
    ``blocked`` and ``blocked_by`` (the active entries, sorted) are set here.  A domain entry
    holds for the domain and all hosts below it, an entry with ``://`` for that URL alone,
    without regard to case.  Captures without a URL or fetch time are not blocked.

    Entries are first matched to the distinct hosts and listed URLs, so each capture meets
    one short row of intervals, however many captures a host has.
    """
    captures = captures.drop("host", "blocked", "blocked_by").withColumn("host", host_of(F.col("url")))
    spans = validity_intervals(changes)
    listed = F.collect_list(F.struct("active_from", "active_to", "entry"))
    domains = spans.where(~F.col("entry").contains("://"))
    hosts = captures.select("host").where("host IS NOT NULL").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    by_host = hosts.withColumn("entry", F.explode(above)).join(domains, "entry").groupBy("host").agg(listed.alias("_domains"))
    by_url = spans.where(F.col("entry").contains("://")).groupBy(F.col("entry").alias("_url")).agg(listed.alias("_urls"))

    def active(column: str) -> Column:
        at = F.col("fetched_at")
        hit = F.filter(column, lambda s: (s["active_from"] <= at) & (s["active_to"].isNull() | (at < s["active_to"])))
        return F.coalesce(F.transform(hit, lambda s: s["entry"]), F.array().cast("array<string>"))

    judged = captures.withColumn("_url", F.lower(F.trim("url"))).join(by_host, "host", "left").join(by_url, "_url", "left")
    judged = judged.withColumn("blocked_by", F.array_sort(F.array_union(active("_domains"), active("_urls"))))
    return judged.withColumn("blocked", F.size("blocked_by") > 0).select(*captures.columns, "blocked", "blocked_by")

"""Filtering page captures by dated domain lists, as the lists stood when a page was fetched.

In DataFrame operations only. List changes become validity intervals, and every capture is
evaluated against the intervals of its host and the domains above it at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage


def url_host(url: str = "url") -> Column:
    """The lower-case host of an absolute URL without user, port or final dot; null if there is none.

    An IPv6 address keeps its brackets.
    """
    host = F.regexp_extract(F.col(url), r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]/?#\s]*\]|[^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def host_domains(host: str = "host") -> Column:
    """The host and every domain above it: a.b.c, b.c, c."""
    labels = F.split(F.col(host), r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def list_intervals(changes: DataFrame) -> DataFrame:
    """Turn list changes into intervals ``list_name``, ``domain``, ``valid_from``, ``valid_until``.

    ``changes`` has ``list_name``, ``domain``, ``action`` (``add`` or ``remove``) and ``changed_at``.
    An entry is active from an addition up to, but not at, the next removal, or without end
    (null). Repeated additions and removals change nothing; of changes at the same time, the
    removal counts. Changes without a list, domain, time or known action are ignored.
    """
    known = changes.where("action in ('add', 'remove')").select(
        "list_name", F.lower("domain").alias("domain"), "changed_at", (F.col("action") == "add").alias("active")
    ).dropna().groupBy("list_name", "domain", "changed_at").agg(F.min("active").alias("active"))
    entry = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    turns = known.withColumn("before", F.lag("active", 1, False).over(entry)).where("active != before")
    return turns.withColumn("valid_until", F.lead("changed_at").over(entry)).where("active").select(
        "list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_until"
    )


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``host``, ``lists`` (names of the lists that held it at ``fetched_at``) and ``listed``.

    ``captures`` has ``url`` and ``fetched_at``. Lists are looked up once per host, not per page;
    the captures then meet one row per host, so a host with very many pages can be split over
    tasks. A null or relative URL, or a null fetch time, is never listed. Every capture is
    returned, repeats included; columns already named like the new ones are replaced.
    """
    pages = captures.drop("host", "lists", "listed").withColumn("host", url_host())
    hosts = pages.where("host is not null").select("host").distinct()
    intervals = list_intervals(changes)
    active = hosts.withColumn("domain", F.explode(host_domains())).join(intervals, "domain")
    history = cut_lineage(
        active.groupBy("host").agg(F.collect_set(F.struct("list_name", "valid_from", "valid_until")).alias("__history"))
        .withColumnRenamed("host", "__host")
    )
    held = F.filter("__history", lambda e: (e["valid_from"] <= F.col("fetched_at")) & (e["valid_until"].isNull() | (F.col("fetched_at") < e["valid_until"])))
    lists = F.array_sort(F.array_distinct(F.transform(held, lambda e: e["list_name"])))
    return pages.join(history, F.col("host") == F.col("__host"), "left").withColumn(
        "lists", F.coalesce(lists, F.array().cast("array<string>"))
    ).withColumn("listed", F.size("lists") > 0).drop("__host", "__history")

"""URL filtering by dated list entries, in DataFrame functions alone.

A filter list changes over time: each dated entry sets what holds for a host and
everything below it until the next entry for the same host.  Entries become
validity intervals, and an as-of join judges every capture by the entries active
when it was fetched, so a crawl is filtered as it would have been on the day.  The
most specific host decides.

Intervals and captures meet by host and month.  A capture so sees only the
entries of its month, however long a host's history is.

Defined results: a capture without a URL, with one that has no host, or without a
fetch time is not judged (``listed`` is false, the rest null).  Of several entries
for one host and instant the one whose verdict sorts last holds.  Repeated
captures are judged once and give a row each.  Entries without a host or date are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.bind import let

ALLOW, BLOCK, CLEAR = "allow", "block", "clear"
MOST_LABELS = 127


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host, verdict, valid_from, valid_to`` from dated ``entries`` (host, verdict, dated); the last one is open.

    ``clear`` ends what was set before and starts nothing.
    """
    dated = entries.where("host is not null and dated is not null")
    dated = dated.groupBy(F.rtrim(F.lower(F.trim("host")), F.lit(".")).alias("host"), "dated").agg(F.max("verdict").alias("verdict"))
    following = F.lead("dated").over(Window.partitionBy("host").orderBy("dated"))
    return dated.select("host", "verdict", F.col("dated").alias("valid_from"), following.alias("valid_to")).where(F.col("verdict") != CLEAR)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, listed, entry_host, verdict, kept`` for each of ``captures`` (page_id, url, fetched_at)."""
    captures = captures.select("page_id", "url", "fetched_at")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    # A host with a final dot is the same host.  No listed host has more labels than a host can have.
    labels = F.slice(F.reverse(F.split(F.rtrim(host, F.lit(".")), r"\.")), 1, MOST_LABELS)
    hosts = let(labels, lambda last: F.transform(F.sequence(F.lit(1), F.size(last)), lambda i: F.array_join(F.reverse(F.slice(last, 1, i)), ".")))
    keyed = captures.distinct().select("*", F.date_trunc("month", "fetched_at").alias("month"), F.explode_outer(hosts).alias("host"))

    last = captures.agg(F.max("fetched_at").alias("last_fetch"))
    # One row, so the join only adds a constant.
    spans = validity_intervals(entries).join(F.broadcast(last)).where(F.col("valid_from") <= F.col("last_fetch"))
    first_month = F.date_trunc("month", "valid_from")
    last_month = F.date_trunc("month", F.least("valid_to", "last_fetch"))
    active = spans.select(
        F.col("host").alias("entry_host"),
        "verdict",
        "valid_from",
        "valid_to",
        F.explode(F.sequence(first_month, last_month, F.expr("interval 1 month"))).alias("entry_month"),
    ).checkpoint()

    same = (keyed["host"] == active["entry_host"]) & (keyed["month"] == active["entry_month"])
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = F.when(F.col("entry_host").isNotNull(), F.struct(F.length("entry_host").alias("specific"), "entry_host", "verdict"))
    judged = keyed.join(active, same & in_force, "left").groupBy("page_id", "url", "fetched_at").agg(F.max(found).alias("found"))
    one, verdict = captures.alias("one"), judged.alias("judged")
    alike = [F.col(f"one.{c}").eqNullSafe(F.col(f"judged.{c}")) for c in captures.columns]
    return one.join(verdict, alike).select(
        "one.*",
        F.col("found").isNotNull().alias("listed"),
        "found.entry_host",
        "found.verdict",
        (F.coalesce("found.verdict", F.lit(ALLOW)) != BLOCK).alias("kept"),
    )

"""Panel refresh: recompute the dashboard tables as new points arrive.

Each micro-batch (every 10 seconds by default) appends its points to the bucket
and recomputes the room panels and the history panel over the 30 minutes before
``as_of``, the greatest point time written so far.  It rewrites no day and reads only
the days of these 30 minutes; run ``compact_days`` on the bucket now and then.  An idle
source runs no batch, so every result row carries the ``as_of`` it was computed for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators.series import time_range
from thermoflow.plans.panels import history_panel, room_panels
from thermoflow.schemas import POINT_COLUMNS
from thermoflow.sinks.bucket import append_points, bucket_marks, ensure_bucket_table, last_writes

PANEL_SPAN = dt.timedelta(minutes=30)


def refresh_panels(bucket: DataFrame, as_of: dt.datetime, span: dt.timedelta = PANEL_SPAN) -> tuple[DataFrame, DataFrame]:
    """The room panels and the history panel over ``[as_of - span, as_of)``."""
    start = as_of - span
    stamp = F.lit(as_of).cast("timestamp")
    return (
        room_panels(bucket, start, as_of).withColumn("as_of", stamp),
        history_panel(bucket, start, as_of).withColumn("as_of", stamp),
    )


class PanelRefresher:
    """``foreachBatch`` function: append the batch's points to the bucket table, then refresh panels."""

    def __init__(self, bucket_table: str, out: str, span: dt.timedelta = PANEL_SPAN, location: str | None = None):
        self.bucket_table = bucket_table
        self.out = out
        self.span = span
        self.location = location

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_bucket_table(spark, self.bucket_table, self.location)
        append_points(batch.select(*POINT_COLUMNS), self.bucket_table)
        _, latest_ns = bucket_marks(spark, self.bucket_table)
        if latest_ns < 0:
            return
        as_of = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=latest_ns // 1000)
        recent = time_range(spark.table(self.bucket_table), as_of - self.span, as_of)
        rooms, history = refresh_panels(last_writes(recent.select(*POINT_COLUMNS)), as_of, self.span)
        rooms.write.mode("overwrite").parquet(f"{self.out}/room_stat_panels/batch={batch_id}")
        history.write.mode("overwrite").parquet(f"{self.out}/temperatures_over_time/batch={batch_id}")


def start_panel_refresh(
    points_stream: DataFrame,
    bucket_table: str,
    checkpoint: str,
    out: str,
    trigger: dict | None = None,
    location: str | None = None,
):
    """Start the refresh stream; by default it triggers every 10 seconds."""
    writer = PanelRefresher(bucket_table, out, location=location)
    query = points_stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    query = query.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return query.start()


def latest_panels(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The most recent refresh of panel table ``name``."""
    tables = spark.read.parquet(f"{out}/{name}")
    return tables.where(F.col("batch") == tables.select(F.max("batch")).scalar()).drop("batch")

"""Loading, exporting and expiring the point bucket, and the battery forecast from its points.

Query functions take ``(spark, folder)`` and read ``metric_lines`` and
``point_store`` from ``folder``.  ``run_line_protocol_load`` and
``run_retention`` are the jobs that maintain a bucket table in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators.reports import battery_forecast
from thermoflow.schemas import POINT_COLUMNS
from thermoflow.sinks import bucket as B
from thermoflow.sources.line_protocol import parse_lines, points_from_lines, rejected_lines
from thermoflow.sources.tables import read_table, spread_for_parsing

UTC = dt.timezone.utc
RETENTION_NOW = dt.datetime(2026, 3, 15, tzinfo=UTC)
RETENTION = dt.timedelta(days=7)
LOADED_COLUMNS = ["measurement", "series", "field", "time_ns", "tags", "value", "time", "day"]


def parsed_metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(spread_for_parsing(read_table(spark, folder, "metric_lines")))


def ingest_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """One row per numeric field of every accepted line-protocol line."""
    return points_from_lines(parsed_metric_lines(spark, folder)).select(
        "file", "line_no", "measurement", "tags", "series", "field", "value", "time_ns", "time"
    )


def rejected_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected line-protocol lines with their reason."""
    return rejected_lines(parsed_metric_lines(spark, folder))


def line_protocol_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The bucket after loading the line-protocol files, last write per point winning."""
    stored = read_table(spark, folder, "point_store")
    loaded = points_from_lines(parsed_metric_lines(spark, folder))
    return B.bucket_after_load(stored, loaded).select(*LOADED_COLUMNS)


def export_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Every bucket point as a line-protocol line."""
    return B.line_protocol(read_table(spark, folder, "point_store"))


def retention_job(
    spark: SparkSession, folder: str, now: dt.datetime = RETENTION_NOW, retention: dt.timedelta = RETENTION
) -> DataFrame:
    """The bucket after retention: points with ``time_ns >= now - retention``."""
    return B.retained(read_table(spark, folder, "point_store"), now - retention).select(*POINT_COLUMNS)


def battery_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """The days until each sensor's battery runs empty."""
    return battery_forecast(read_table(spark, folder, "point_store"))


def run_line_protocol_load(spark: SparkSession, lines: DataFrame, table: str, quarantine_path: str) -> int:
    """Load landed line-protocol lines into the bucket table ``table``.

    Rejected lines go to ``quarantine_path`` with their reason; only the day
    partitions that received points are rewritten.  Returns that day count.
    """
    parsed = parse_lines(lines).persist()
    try:
        rejected_lines(parsed).write.mode("append").parquet(quarantine_path)
        return B.load_points(spark, points_from_lines(parsed), table)
    finally:
        parsed.unpersist()


def run_retention(
    spark: SparkSession, table: str, now: dt.datetime, retention: dt.timedelta = RETENTION
) -> dict:
    """Expire points of the bucket table older than ``now - retention``."""
    return B.apply_retention(spark, table, now, retention)

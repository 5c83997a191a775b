"""Dashboard queries over the point bucket ``point_store``.

Each query function takes ``(spark, folder)`` and uses the panel parameters of
the temperature dashboard: the panels look at the 30 minutes before the end of
the recorded span, the history query at the whole span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import series as S
from thermoflow.schemas import POINT_COLUMNS
from thermoflow.sources.tables import read_table

UTC = dt.timezone.utc
TEMPERATURE = "temp_sensor_reading"
PANEL_STOP = dt.datetime(2026, 3, 15, tzinfo=UTC)
PANEL_START = PANEL_STOP - dt.timedelta(minutes=30)
SPAN_START = dt.datetime(2026, 3, 1, tzinfo=UTC)
ROOM_SENSORS = ["27", "34"]


def points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_store")


def time_range(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 3, 7, tzinfo=UTC),
    stop: dt.datetime = dt.datetime(2026, 3, 8, 12, tzinfo=UTC),
) -> DataFrame:
    """Bucket points inside ``[start, stop)`` with the bounds attached."""
    return S.time_range(points(spark, folder), start, stop).select(*POINT_COLUMNS, "range_start", "range_stop")


def filter_tags(spark: SparkSession, folder: str, measurement: str = TEMPERATURE, tags: dict | None = None) -> DataFrame:
    """Points of one measurement whose tags equal every given value."""
    tags = tags or {"type": "27", "host": "27"}
    return S.filter_tags(S.filter_measurement(points(spark, folder), measurement), tags).select(*POINT_COLUMNS)


def filter_tags_any(spark: SparkSession, folder: str, allowed: dict | None = None) -> DataFrame:
    """Points of any measurement whose type and host each take an allowed value."""
    allowed = allowed or {"type": ROOM_SENSORS, "host": ROOM_SENSORS}
    return S.filter_tags_any(points(spark, folder), allowed).select(*POINT_COLUMNS)


def classify_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature point with its panel colour."""
    temps = S.filter_measurement(points(spark, folder), TEMPERATURE)
    return S.classify_thresholds(temps).select("series", "field", "time_ns", "value", "color")


def downsample_mean(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = SPAN_START,
    stop: dt.datetime = PANEL_STOP,
    every_seconds: int = 3600,
) -> DataFrame:
    """Hourly means of every temperature series over the whole span."""
    temps = S.time_range(S.filter_measurement(points(spark, folder), TEMPERATURE), start, stop)
    return S.downsample_mean(temps, every_seconds, stop, ["series", "field"])


def last_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-null value of every series in the bucket."""
    return S.last_not_null(points(spark, folder), S.SERIES_KEYS, "time_ns").select(
        *S.SERIES_KEYS, "time_ns", "value"
    )


def room_panels(points_df: DataFrame, start: dt.datetime, stop: dt.datetime, every_seconds: int = 60) -> DataFrame:
    """Current value and colour of the two room panels (sensors 27 and 34).

    Per panel: the points of its sensor (``type`` and ``host`` both equal to the
    sensor id), downsampled by mean, then the latest window of each series.
    Both panels come from one scan; the panel is a column.
    """
    recent = S.time_range(S.filter_measurement(points_df, TEMPERATURE), start, stop)
    type_tag = F.try_element_at(F.col("tags"), F.lit("type"))
    host_tag = F.try_element_at(F.col("tags"), F.lit("host"))
    panels = recent.where(type_tag.isin(ROOM_SENSORS) & (type_tag == host_tag)).withColumn("panel", type_tag)
    means = S.downsample_mean(panels, every_seconds, stop, ["panel", "series", "field"])
    latest = S.last_not_null(means, ["panel", "series", "field"], "time")
    return latest.select("panel", "series", "field", "time", "value", F.coalesce(S.threshold_color(F.col("value")), F.lit("green")).alias("color"))


def history_panel(points_df: DataFrame, start: dt.datetime, stop: dt.datetime, every_seconds: int = 60) -> DataFrame:
    """Per-window means of the sensor 27 and 34 temperature series for the history panel."""
    temps = S.filter_tags_any(
        S.time_range(S.filter_measurement(points_df, TEMPERATURE), start, stop),
        {"type": ROOM_SENSORS, "host": ROOM_SENSORS},
    )
    means = S.downsample_mean(temps, every_seconds, stop, ["series", "field"])
    return S.name_result(means, "mean")


def room_stat_panels(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = PANEL_START,
    stop: dt.datetime = PANEL_STOP,
    every_seconds: int = 60,
) -> DataFrame:
    """Current temperature and colour of the room panels over the last 30 minutes."""
    return room_panels(points(spark, folder), start, stop, every_seconds)


def temperatures_over_time(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = PANEL_START,
    stop: dt.datetime = PANEL_STOP,
    every_seconds: int = 60,
) -> DataFrame:
    """Per-minute means of the sensor 27 and 34 temperature series over the last 30 minutes."""
    return history_panel(points(spark, folder), start, stop, every_seconds)


def gauge_means(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 3, 14, tzinfo=UTC),
    stop: dt.datetime = PANEL_STOP,
    every_seconds: int = 600,
) -> DataFrame:
    """10-minute means of every gauge series of sensors 27 and 34, across measurements."""
    gauges = S.filter_tags_any(
        S.filter_tags(S.time_range(points(spark, folder), start, stop), {"metric_type": "gauge"}),
        {"type": ROOM_SENSORS, "host": ROOM_SENSORS},
    )
    return S.name_result(S.downsample_mean(gauges, every_seconds, stop), "mean")

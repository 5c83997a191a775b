"""Dashboard operators over the point bucket.

A bucket row is one field of one point: ``measurement, tags, series, field,
value, time, time_ns, seq, day``.  A series is the set of points sharing
measurement, tag set (``series`` is its canonical text) and field.

Range filters compare nanosecond times exactly and also restrict the derived
``time`` and ``day`` columns, so that Parquet statistics and day partitions prune
the scan; the extra predicates never change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.schemas import TAG_COLUMNS

SERIES_KEYS = ["measurement", "series", "field"]

# Dashboard thresholds for a temperature panel: green below 80, red from 80.
THRESHOLD_STEPS = [(None, "green"), (80.0, "red")]


def epoch_ns(instant: dt.datetime) -> int:
    """Nanoseconds since the epoch of a timezone-aware datetime."""
    if instant.tzinfo is None:
        raise ValueError("give timezone-aware instants")
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1_000


def _ts_literal(ns: int) -> Column:
    return F.timestamp_micros(F.lit(ns // 1_000))


def time_range(points: DataFrame, start: dt.datetime, stop: dt.datetime) -> DataFrame:
    """Points with ``start <= time_ns < stop``, plus ``range_start`` and ``range_stop``."""
    start_ns, stop_ns = epoch_ns(start), epoch_ns(stop)
    day_lo = start.astimezone(dt.timezone.utc).date()
    day_hi = stop.astimezone(dt.timezone.utc).date()
    pruned = points.where(
        (F.col("day") >= F.lit(day_lo))
        & (F.col("day") <= F.lit(day_hi))
        & (F.col("time") >= _ts_literal(start_ns))
        & (F.col("time") <= _ts_literal(stop_ns))
    )
    return pruned.where((F.col("time_ns") >= F.lit(start_ns)) & (F.col("time_ns") < F.lit(stop_ns))).withColumns(
        {"range_start": _ts_literal(start_ns), "range_stop": _ts_literal(stop_ns)}
    )


def _tag(points: DataFrame, key: str) -> Column:
    """A tag's text, from its own column where the table has one."""
    return F.col(key) if key in TAG_COLUMNS and key in points.columns else F.try_element_at("tags", F.lit(key))


def filter_measurement(points: DataFrame, measurement: str) -> DataFrame:
    return points.where(F.col("measurement") == measurement)


def filter_tags(points: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Points whose tags hold every given key with exactly the given text."""
    condition = F.lit(True)
    for key, value in tags.items():
        condition = condition & (_tag(points, key) == F.lit(value))
    return points.where(condition)


def filter_tags_any(points: DataFrame, allowed: dict[str, list[str]]) -> DataFrame:
    """Points whose tags each take one of their allowed values; a missing tag never matches."""
    condition = F.lit(True)
    for key, values in allowed.items():
        condition = condition & _tag(points, key).isin(values)
    return points.where(condition)


def name_result(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("result", F.lit(name))


def threshold_color(value: Column, steps: list[tuple[float | None, str]] = THRESHOLD_STEPS) -> Column:
    """Colour of a value under absolute threshold steps (each step's bound is inclusive).

    NaN has no colour.  Display bounds of a panel do not filter anything.
    """
    ordered = sorted(steps, key=lambda s: float("-inf") if s[0] is None else s[0])
    color = F.lit(ordered[0][1])
    for bound, name in ordered[1:]:
        color = F.when(value >= F.lit(bound), F.lit(name)).otherwise(color)
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string")).otherwise(color)


def classify_thresholds(points: DataFrame, steps: list[tuple[float | None, str]] = THRESHOLD_STEPS) -> DataFrame:
    return points.withColumn("color", threshold_color(F.col("value"), steps))


def downsample_mean(
    points: DataFrame,
    every_seconds: int,
    stop: dt.datetime,
    keys: list[str] = SERIES_KEYS,
) -> DataFrame:
    """Mean per series and epoch-aligned window of ``every_seconds``.

    The stamp ``time`` is the window end, clipped to ``stop``; windows without
    points give no row.  Apply ``time_range`` first.
    """
    every_us = every_seconds * 1_000_000
    micros = F.unix_micros("time")
    window_end_us = micros - F.pmod(micros, F.lit(every_us)) + F.lit(every_us)
    stop_us = epoch_ns(stop) // 1_000
    return (
        points.withColumn("_end_us", window_end_us)
        .groupBy(*keys, "_end_us")
        .agg(F.avg("value").alias("value"))
        .select(*keys, F.timestamp_micros(F.least(F.col("_end_us"), F.lit(stop_us))).alias("time"), "value")
    )


def last_not_null(df: DataFrame, keys: list[str], time_col: str, value_col: str = "value") -> DataFrame:
    """Per key, the latest row whose value is not null: its time and value."""
    present = df.where(F.col(value_col).isNotNull())
    return present.groupBy(*keys).agg(
        F.max(time_col).alias(time_col), F.max_by(value_col, time_col).alias(value_col)
    )

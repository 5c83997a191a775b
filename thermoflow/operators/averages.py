"""Per-sensor averages over tumbling event-time windows.

Readings are grouped on both ``name`` and ``sensorId`` (a renamed sensor starts a
new group) and on an epoch-aligned, half-open window of ``datetimeMs``.  An
average carries the event time of the reading that *arrived* last, where arrival
order is ``(timestamp, partition, offset)`` of the topic records.

The aggregation runs in two levels so that Spark can combine rows map-side with
fixed-width hash aggregation buffers:

1. per group and topic partition: sum, count, and the reading of that partition
   that arrived last;
2. per group: the partials are added, and the last arrival is the partial with
   the greatest ``(append millisecond, partition)``, packed into one long.

Sums and counts are kept until the end, so averages are never averaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.ordered_log import DEFAULT_BUCKET_WIDTH, with_prior_max

WINDOW_SECONDS = 600

GROUP_KEYS = ["name", "sensorId", "window_start"]


def window_start(time_col: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding each instant."""
    micros = F.unix_micros(F.col(time_col) if isinstance(time_col, str) else time_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def shift_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def arrival_key(timestamp: Column, tie: Column) -> Column:
    """Arrival order as one number, which aggregates in place: append time, then ``tie`` (any long from 0 on)."""
    return F.unix_micros(timestamp).cast("decimal(19,0)") * F.lit("1e19").cast("decimal(20,0)") + tie.cast("decimal(19,0)")


def with_window(readings: DataFrame, seconds: int = WINDOW_SECONDS, time_col: str = "datetimeMs") -> DataFrame:
    return readings.withColumn("window_start", window_start(time_col, seconds))


def partition_partials(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Partial aggregates per group and topic partition.

    Columns: name, sensorId, window_start, partition, total (double sum), n,
    last_time (datetimeMs of the record appended last), last_append
    (that record's append time) and end_time (datetimeMs at the highest offset,
    which is another record if append times go back within the partition).
    """
    return (
        with_window(readings, seconds)
        .groupBy(*GROUP_KEYS, "partition")
        .agg(
            F.sum(F.col("temperature").cast("double")).alias("total"),
            F.count(F.lit(1)).alias("n"),
            F.max_by("datetimeMs", arrival_key(F.col("timestamp"), F.col("offset"))).alias("last_time"),
            F.max("timestamp").alias("last_append"),
            F.max_by("datetimeMs", "offset").alias("end_time"),
        )
    )


def merge_by_arrival(partials: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Whole-window averages from partition partials.

    Columns: name, sensorId, window_start, window_end, n, mean (double) and
    last_time (event time of the last arrival).
    """
    return (
        partials.groupBy(*GROUP_KEYS)
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("_total"),
            F.max_by("last_time", arrival_key(F.col("last_append"), F.col("partition"))).alias("last_time"),
        )
        .select(
            *GROUP_KEYS,
            shift_seconds(F.col("window_start"), seconds).alias("window_end"),
            "n",
            (F.col("_total") / F.col("n")).alias("mean"),
            "last_time",
        )
    )


def window_averages(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Mean per (name, sensorId, window) of valid topic readings, keeping every reading.

    ``readings`` needs name, sensorId, temperature, datetimeMs and the record
    columns timestamp, partition and offset.
    """
    return merge_by_arrival(partition_partials(readings, seconds), seconds)


def merge_partials_left_first(partials: DataFrame) -> DataFrame:
    """Merge partition partials the way a pairwise merge keeps its left side.

    Sums and counts add; the kept ``last_time`` is the lowest partition's at its highest offset,
    as when partials are merged in ascending partition order and each merge keeps
    the left accumulator's key and time.
    """
    return partials.groupBy(*GROUP_KEYS).agg(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).cast("float").alias("temperature"),
        F.min_by("end_time", "partition").alias("last_time"),
    )


def to_average_records(averages: DataFrame) -> DataFrame:
    """The published average record: name, sensorId, mean narrowed to float, last arrival time."""
    return averages.select(
        "name",
        "sensorId",
        "window_start",
        F.col("mean").cast("float").alias("temperature"),
        F.col("last_time").alias("datetimeMs"),
    )


def window_averages_float32(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window means with a single-precision running sum taken in arrival order.

    Reproduces an accumulator that adds each temperature to a float (rounding
    after every step) and divides by the count in double at the end, then
    narrows to float.  The fold needs the whole ordered group, so each
    (sensor, window) cell is gathered once; a cell is bounded by one sensor's
    readings in one window, not by the size of the topic.
    """
    cell = F.array_sort(
        F.collect_list(
            F.struct("timestamp", "partition", "offset", F.col("temperature").cast("float").alias("t"), "datetimeMs")
        )
    )
    return (
        with_window(readings, seconds)
        .groupBy(*GROUP_KEYS)
        .agg(cell.alias("_cell"))
        .select(
            *GROUP_KEYS,
            F.size("_cell").cast("long").alias("n"),
            F.aggregate("_cell", F.lit(0.0).cast("float"), lambda acc, x: (acc + x["t"]).cast("float")).alias("_sum"),
            F.element_at("_cell", -1)["datetimeMs"].alias("last_time"),
        )
        .select(
            *GROUP_KEYS,
            "n",
            (F.col("_sum").cast("double") / F.col("n")).cast("float").alias("temperature"),
            "last_time",
        )
    )


def flag_late(readings: DataFrame, seconds: int = WINDOW_SECONDS, bucket_width: int | None = None) -> DataFrame:
    """Add ``watermark`` and ``late`` to valid topic readings.

    ``watermark`` is the greatest ``datetimeMs`` among earlier readings (lower
    offset) of the same topic partition; a reading is late when that watermark
    has reached the end of the reading's window, i.e. a zero-delay watermark
    had already closed the window when it arrived.
    """
    flagged = with_prior_max(
        with_window(readings, seconds),
        ["partition"],
        "offset",
        "datetimeMs",
        "watermark",
        bucket_width or DEFAULT_BUCKET_WIDTH,
    )
    window_end = shift_seconds(F.col("window_start"), seconds)
    return flagged.withColumn("late", F.coalesce(F.col("watermark") >= window_end, F.lit(False)))


def closed_windows(averages: DataFrame, readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Keep averages whose window a zero-delay watermark has closed.

    A window is closed once any reading carries an event time at or after its
    end; the greatest event time is a single scalar aggregate.
    """
    high = readings.select(F.max("datetimeMs")).scalar()
    return averages.where(shift_seconds(F.col("window_start"), seconds) <= high)


def restated_windows(flagged: DataFrame) -> DataFrame:
    """Windows that late readings arrived for: the average without them, and the one over all readings.

    ``flagged`` comes from ``flag_late``.  Columns: name, sensorId, window_start,
    published (null when every reading was late), late (how many were),
    temperature and datetimeMs of the last arrival.
    """
    value = F.col("temperature").cast("double")
    partials = flagged.groupBy(*GROUP_KEYS, "partition").agg(
        F.sum(value).alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(~F.col("late"), value)).alias("timely_total"),
        F.count_if("late").alias("late"),
        F.max_by("datetimeMs", arrival_key(F.col("timestamp"), F.col("offset"))).alias("last_time"),
        F.max("timestamp").alias("last_append"),
    )
    merged = partials.groupBy(*GROUP_KEYS).agg(
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
        F.sum("timely_total").alias("timely_total"),
        F.sum("late").alias("late"),
        F.max_by("last_time", arrival_key(F.col("last_append"), F.col("partition"))).alias("datetimeMs"),
    )
    timely = F.nullif(F.col("n") - F.col("late"), F.lit(0))
    return merged.where("late > 0").select(
        *GROUP_KEYS,
        (F.col("timely_total") / timely).cast("float").alias("published"),
        "late",
        (F.col("total") / F.col("n")).cast("float").alias("temperature"),
        "datetimeMs",
    )

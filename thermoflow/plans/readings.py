"""Jobs over the reading topic: decoding, window averages, lateness, change flags.

Every function named like a query takes ``(spark, folder)``, reads the topic
dump ``reading_records`` and the registry ``schema_versions`` from ``folder``,
and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import averages as avg
from thermoflow.operators import reports
from thermoflow.operators.changes import flag_changes as flag_changes_op
from thermoflow.operators.ordered_log import DEFAULT_BUCKET_WIDTH, consecutive_pairs
from thermoflow.operators.series import filter_measurement
from thermoflow.sinks.bucket import append_points, bucket_marks, ensure_bucket_table
from thermoflow.sinks.topic import encode_records as encode_op
from thermoflow.sinks.topic import publish_batch
from thermoflow.sources.tables import read_table, spread_for_parsing
from thermoflow.sources.topic import AVERAGE_SCHEMA_ID, AVERAGE_TOPIC, READING_SCHEMA_ID, decode_readings as decode_op
from thermoflow.sources.topic import valid_readings

IDLE_TIMEOUT_SECONDS = 10


def decoded_topic(spark: SparkSession, folder: str) -> DataFrame:
    records = spread_for_parsing(read_table(spark, folder, "reading_records"))
    return decode_op(records, read_table(spark, folder, "schema_versions"))


def topic_readings(spark: SparkSession, folder: str, shared: bool = False) -> DataFrame:
    """Valid readings with the record columns needed for arrival order.

    With ``shared`` the decoded readings are checkpointed, for
    jobs that read them in several branches: decoding is the costly step, and
    the branches prune different columns, so Spark could not share one scan.
    Every call decodes the files as they are then.
    """
    readings = valid_readings(decoded_topic(spark, folder)).select(
        "partition", "offset", "timestamp", "schema_id", "name", "sensorId", "temperature", "datetimeMs"
    )
    return readings.checkpoint() if shared else readings


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record with its decoded fields or the reason it cannot be decoded."""
    return decoded_topic(spark, folder).select(
        "partition", "offset", "schema_id", "name", "sensorId", "temperature", "datetimeMs", "reject_reason"
    )


def window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Batch 10-minute averages of all valid readings, late ones and open windows included."""
    return avg.window_averages(topic_readings(spark, folder))


def window_average_float32(spark: SparkSession, folder: str) -> DataFrame:
    """Window averages with a single-precision running sum in arrival order."""
    return avg.window_averages_float32(topic_readings(spark, folder))


def merge_partial_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition partial averages merged into whole-window averages."""
    partials = avg.partition_partials(topic_readings(spark, folder))
    return avg.merge_partials_left_first(partials).select(
        "name", "sensorId", "window_start", "n", "temperature", "last_time"
    )


def late_readings(spark: SparkSession, folder: str, bucket_width: int | None = None) -> DataFrame:
    """Readings whose window a zero-delay watermark of their partition had already closed."""
    flagged = avg.flag_late(topic_readings(spark, folder, shared=True), bucket_width=bucket_width)
    return flagged.where("late").select(
        "partition", "offset", "name", "sensorId", "datetimeMs", "window_start", "watermark"
    )


def sensor_averages(readings: DataFrame, seconds: int = avg.WINDOW_SECONDS, bucket_width: int | None = None) -> DataFrame:
    """The average job's result over a batch of valid readings.

    Late readings are dropped, each remaining group is averaged, and only
    windows that the greatest event time has closed are emitted.
    """
    flagged = avg.flag_late(readings, seconds, bucket_width)
    averages = avg.to_average_records(avg.window_averages(flagged.where(~F.col("late")), seconds))
    # The clock comes from the same clustered rows, so the input is not read again.
    return avg.closed_windows(averages, flagged, seconds)


def sensor_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Topic to closed 10-minute averages: name, sensorId, window_start, temperature, datetimeMs."""
    return sensor_averages(topic_readings(spark, folder, shared=True)).select(
        "name", "sensorId", "window_start", "temperature", "datetimeMs"
    )


def flag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid reading with ``changed``: differs from the sensor's previous reading."""
    flagged = flag_changes_op(
        topic_readings(spark, folder, shared=True), ["sensorId"], "timestamp", ["partition", "offset"], "temperature"
    )
    return flagged.select("partition", "offset", "sensorId", "temperature", "changed")


def idle_partitions(
    spark: SparkSession, folder: str, timeout_seconds: int = IDLE_TIMEOUT_SECONDS, bucket_width: int | None = None
) -> DataFrame:
    """Spells longer than the idle timeout between consecutive records of a topic partition."""
    records = read_table(spark, folder, "reading_records")
    pairs = consecutive_pairs(records, ["partition"], "offset", "timestamp", bucket_width or DEFAULT_BUCKET_WIDTH)
    gap_micros = F.unix_micros("next_value") - F.unix_micros("prev_value")
    return pairs.where(gap_micros > timeout_seconds * 1_000_000).select(
        "partition",
        F.col("prev_value").alias("idle_from"),
        F.col("next_value").alias("idle_until"),
        (F.unix_millis("next_value") - F.unix_millis("prev_value")).alias("gap_ms"),
    )


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reading records encoded again as framed Avro under schema id 1."""
    readings = topic_readings(spark, folder).where(F.col("schema_id") == READING_SCHEMA_ID)
    return encode_op(readings, READING_SCHEMA_ID).select("partition", "offset", "value")


def encode_average_records(spark: SparkSession, folder: str) -> DataFrame:
    """The average job's rows encoded as framed Avro under schema id 2."""
    return encode_op(sensor_averages(topic_readings(spark, folder, shared=True)), AVERAGE_SCHEMA_ID).select(
        "name", "sensorId", "window_start", "value"
    )


def daily_sensor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's coldest, warmest and mean temperature and its too hot readings, by UTC day."""
    return reports.daily_sensor_report(topic_readings(spark, folder))


def restate_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Published averages that readings arrived too late for, with their corrected values."""
    return avg.restated_windows(avg.flag_late(topic_readings(spark, folder, shared=True)))


def publish_restated_averages(spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None) -> None:
    """Send the corrected averages to the average topic (Parquet under ``out`` without Kafka servers)."""
    framed = encode_op(restate_averages_job(spark, folder), AVERAGE_SCHEMA_ID)
    publish_batch(framed, AVERAGE_TOPIC, bootstrap_servers, f"{out}/topic/{AVERAGE_TOPIC}")


def gauge_points(spark: SparkSession, folder: str) -> DataFrame:
    return filter_measurement(read_table(spark, folder, "point_store"), "temp_sensor_reading").where("field = 'value'")


def backfill_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Points that the bucket lacks where gauges were lost, from the readings that the topic still holds."""
    found = reports.missing_points(topic_readings(spark, folder, shared=True), gauge_points(spark, folder))
    return found.select("measurement", "series", "field", "time_ns", "value")


def run_backfill(spark: SparkSession, readings: DataFrame, table: str) -> int:
    """Add the missing points to the bucket table; returns their number, 0 if run again."""
    ensure_bucket_table(spark, table)
    stored = filter_measurement(spark.table(table), "temp_sensor_reading").where("field = 'value'")
    last_seq, _ = bucket_marks(spark, table)
    missing = reports.missing_points(readings, stored).withColumn("seq", last_seq + 1 + F.monotonically_increasing_id()).checkpoint()
    count = missing.count()
    if count:
        append_points(missing, table)
    return count


def reconcile_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Window averages of the topic and of the bucket side by side, to find where one of them lost data."""
    return reports.compare_averages(topic_readings(spark, folder), gauge_points(spark, folder))

"""The device ingest path: landed poll responses to readings, gauges and logs.

Query functions take ``(spark, folder)`` and read ``device_polls`` from
``folder``.  ``run_sensor_ingest`` is the job that also writes every output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.temperature import to_fahrenheit as fahrenheit
from thermoflow.functions.text import two_decimals
from thermoflow.operators.averages import window_start
from thermoflow.operators.changes import flag_changes
from thermoflow.operators.polls import mark_skipped
from thermoflow.operators.polls import select_sensors as select_sensors_op
from thermoflow.operators.reports import outages, temperature_spikes
from thermoflow.sinks.statsd import gauge_lines
from thermoflow.sinks.topic import encode_records, publish_batch
from thermoflow.sources.device import distinct_polls, parse_responses, usable
from thermoflow.sources.tables import read_table, spread_for_parsing
from thermoflow.sources.topic import READING_SCHEMA_ID, READING_TOPIC

PANEL_SENSORS = [27, 34]
GAUGE_INTERVAL_SECONDS = 10
PANEL_WINDOW_SECONDS = 300
# Why a poll gives no reading although its response was good.
NO_FAILURES = ["no_reading", "skipped_in_cycle"]


def parsed_polls(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_polls(parse_responses(spread_for_parsing(read_table(spark, folder, "device_polls"))))


def ingest_device_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct poll with its raw temperature and, if unusable, the reason."""
    return parsed_polls(spark, folder).select(
        "seq", "device", "cycle", "sensor_id", "polled_at", "status", "raw", "has_key", "reject_reason"
    )


def to_fahrenheit(spark: SparkSession, folder: str) -> DataFrame:
    """Usable polls (accepted, temperature neither null nor 0) converted to Fahrenheit."""
    polls = parsed_polls(spark, folder)
    return polls.where(usable(polls)).select("seq", "sensor_id", "raw", fahrenheit(F.col("raw")).alias("temperature"))


def cut_poll_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct poll marked bad and/or skipped by the poll-cycle rule."""
    return mark_skipped(parsed_polls(spark, folder)).select("seq", "device", "cycle", "sensor_id", "bad", "skipped")


def select_sensors(spark: SparkSession, folder: str, sensor_ids: list[int] | None = None) -> DataFrame:
    """Landed polls of the panel sensors, each with its place in the sensor list."""
    polls = read_table(spark, folder, "device_polls").select("seq", "device", "cycle", "sensor_id")
    return select_sensors_op(polls, sensor_ids or PANEL_SENSORS)


def ingest_readings(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings and the quarantine from parsed, distinct polls.

    Returns ``(readings, quarantine)``.  A reading is published for every poll
    that is usable and not skipped by the cycle rule; ``changed`` compares it
    with the previous reading of the same device and sensor in poll order.
    The quarantine lists every other poll with its reason: the response's
    reject reason, ``no_reading`` for a null or zero temperature, or
    ``skipped_in_cycle``.
    """
    # Readings and quarantine both come from the marked polls, and the change
    # flags read the readings in two branches; parse and mark them once.
    marked = mark_skipped(polls).checkpoint()
    flagged = flag_changes(reading_rows(marked), ["device", "sensor_id"], "polled_at", ["seq"], "temperature")
    return flagged, quarantine_rows(marked)


def reading_rows(marked: DataFrame) -> DataFrame:
    """The readings of polls that are neither bad nor skipped."""
    return marked.where(~F.col("bad") & ~F.col("skipped")).select(
        "seq",
        "device",
        "cycle",
        "sensor_id",
        F.col("sensor_id").cast("string").alias("name"),
        fahrenheit(F.col("raw")).alias("temperature"),
        F.date_trunc("millisecond", F.col("polled_at")).alias("datetimeMs"),
        "polled_at",
    )


def quarantine_rows(marked: DataFrame) -> DataFrame:
    """The other polls, each with its reason."""
    return marked.where(F.col("bad") | F.col("skipped")).select(
        "seq",
        "device",
        "cycle",
        "sensor_id",
        "polled_at",
        "status",
        F.coalesce(
            F.col("reject_reason"),
            F.when(F.col("bad"), F.lit("no_reading")),
            F.lit("skipped_in_cycle"),
        ).alias("reason"),
    )


def topic_records(readings: DataFrame) -> DataFrame:
    """Readings as records of the reading topic."""
    temperature = F.col("temperature").cast("float").alias("temperature")
    return readings.select("name", F.col("sensor_id").alias("sensorId"), temperature, "datetimeMs")


def sensor_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    readings, _ = ingest_readings(parsed_polls(spark, folder))
    return readings


def sensor_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct poll that publishes no reading, with the reason."""
    _, quarantine = ingest_readings(parsed_polls(spark, folder))
    return quarantine


def sensor_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Published readings: seq, device, sensor_id, name, temperature (°F), datetimeMs, changed."""
    return sensor_ingest_readings(spark, folder).select(
        "seq", "device", "sensor_id", "name", "temperature", "datetimeMs", "changed"
    )


def stopped_devices(quarantine: DataFrame) -> DataFrame:
    """``device, polled_at, seq, reason`` of each device's first failed response; a null or zero temperature is no failure."""
    failed = quarantine.where(~F.col("reason").isin(NO_FAILURES))
    first = F.min(F.struct("polled_at", "seq", "reason")).alias("first")
    return failed.groupBy("device").agg(first).select("device", "first.*")


def before_failure(readings: DataFrame, stopped: DataFrame) -> DataFrame:
    """The readings that a device gave before its first failed response, for pollers that end with it."""
    ends = stopped.select("device", F.struct("polled_at", "seq").alias("end"))
    in_time = F.col("end").isNull() | (F.struct("polled_at", "seq") < F.col("end"))
    return readings.join(ends, "device", "left").where(in_time).drop("end")


def sensor_ingest_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Published readings if the first failed response of a device ends its ingest."""
    readings, quarantine = ingest_readings(parsed_polls(spark, folder))
    return before_failure(readings, stopped_devices(quarantine)).select(
        "seq", "device", "sensor_id", "name", "temperature", "datetimeMs", "changed"
    )


def export_statsd_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """The StatsD gauge lines of every published reading."""
    return gauge_lines(sensor_ingest_readings(spark, folder))


def audit_lines(readings: DataFrame) -> DataFrame:
    """The poller's two log lines per reading: a status line and a send line."""
    when_text = F.date_format(F.to_utc_timestamp("datetimeMs", F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    temp_text = two_decimals(F.col("temperature"))
    status = F.concat(
        F.when(F.col("changed"), F.lit("Temp changed! ")).otherwise(F.lit("")),
        F.lit("Date: "),
        when_text,
        F.lit(" Temp: "),
        temp_text,
    )
    send = F.concat(
        F.lit("Date: "),
        when_text,
        F.lit(" Send metric: sensor.reading,type="),
        F.col("sensor_id").cast("string"),
        F.lit(" : "),
        temp_text,
    )
    return readings.select(
        "seq",
        F.inline(
            F.array(
                F.struct(F.lit("status").alias("kind"), status.alias("text")),
                F.struct(F.lit("send").alias("kind"), send.alias("text")),
            )
        ),
    )


def reading_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Status and send log lines for each published reading."""
    return audit_lines(sensor_ingest_readings(spark, folder))


def panel_means_from_readings(
    readings: DataFrame,
    interval_seconds: int = GAUGE_INTERVAL_SECONDS,
    window_seconds: int = PANEL_WINDOW_SECONDS,
) -> DataFrame:
    """Readings through the gauge collector and a panel's downsampling.

    Per sensor and collection interval the gauge keeps the reading last in
    ``(datetimeMs, seq)`` order, stamped at the interval end; the stamped
    points are averaged per sensor and panel window (half-open on the stamp).
    Intervals nest inside panel windows, so all three aggregation steps run on
    one clustering by ``(sensor_id, panel window)``: a single shuffle.
    """
    stamped = readings.select(
        "sensor_id",
        "seq",
        "temperature",
        "datetimeMs",
        F.timestamp_micros(
            F.unix_micros(window_start("datetimeMs", interval_seconds)) + F.lit(interval_seconds * 1_000_000)
        ).alias("stamp"),
    ).withColumn("panel_window", window_start("stamp", window_seconds))
    clustered = stamped.repartition("sensor_id", "panel_window")
    last_per_instant = clustered.groupBy("sensor_id", "panel_window", "stamp", "datetimeMs").agg(
        F.max_by("temperature", "seq").alias("temperature")
    )
    gauges = last_per_instant.groupBy("sensor_id", "panel_window", "stamp").agg(
        F.max_by("temperature", "datetimeMs").alias("value")
    )
    return gauges.groupBy("sensor_id", "panel_window").agg(F.avg("value").alias("value")).select(
        "sensor_id",
        F.timestamp_micros(F.unix_micros("panel_window") + F.lit(window_seconds * 1_000_000)).alias("time"),
        "value",
    )


def device_to_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Device readings followed to 5-minute panel means per sensor."""
    return panel_means_from_readings(sensor_ingest_readings(spark, folder))


def run_sensor_ingest(
    spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None, fail_fast: bool = False
) -> dict:
    """Run the ingest job and write all of its outputs under ``out``.

    Writes ``quarantine`` (rejected, dropped and skipped polls with a reason),
    the reading topic (Kafka when ``bootstrap_servers`` is given, else Parquet
    under ``topic/sensor-reading``), ``statsd`` gauge lines and ``audit`` log
    lines.  The readings are persisted once and shared by all writers.

    With ``fail_fast`` a device's first failed response ends its ingest: only the
    readings before it go out, and ``stopped`` reports it.
    """
    readings, quarantine = ingest_readings(parsed_polls(spark, folder))
    if fail_fast:
        stopped = stopped_devices(quarantine).checkpoint()
        stopped.write.mode("overwrite").parquet(f"{out}/stopped")
        readings = before_failure(readings, stopped)
    readings = readings.persist()
    try:
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
        framed = encode_records(topic_records(readings), READING_SCHEMA_ID)
        publish_batch(framed, READING_TOPIC, bootstrap_servers, f"{out}/topic/{READING_TOPIC}")
        gauge_lines(readings).write.mode("overwrite").parquet(f"{out}/statsd")
        audit_lines(readings).write.mode("overwrite").parquet(f"{out}/audit")
        counts = {"readings": readings.count()}
    finally:
        readings.unpersist()
    return counts


def recover_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Good temperatures that the poller didn't publish: readings of exactly 0 °C, and polls skipped after a bad one."""
    polls = mark_skipped(parsed_polls(spark, folder))
    lost = polls.where(F.col("reject_reason").isNull() & F.col("raw").isNotNull() & (F.col("bad") | F.col("skipped")))
    return lost.select(
        "seq",
        "device",
        "sensor_id",
        F.col("sensor_id").cast("string").alias("name"),
        fahrenheit(F.col("raw")).alias("temperature"),
        F.date_trunc("millisecond", "polled_at").alias("datetimeMs"),
        F.when(F.col("raw") == 0, "zero").otherwise("skipped").alias("cause"),
    )


def publish_recovered_readings(spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None) -> None:
    """Send the recovered readings to the reading topic (Parquet under ``out`` without Kafka servers)."""
    recovered = topic_records(recover_readings_job(spark, folder))
    publish_batch(encode_records(recovered, READING_SCHEMA_ID), READING_TOPIC, bootstrap_servers, f"{out}/topic/{READING_TOPIC}")


def sensor_outage_report(spark: SparkSession, folder: str) -> DataFrame:
    """When each sensor gave no usable temperature, for how many polls and why."""
    return outages(parsed_polls(spark, folder))


def temperature_spike_report(spark: SparkSession, folder: str) -> DataFrame:
    """Polls whose temperature is far from those of the same sensor around them, with the value expected there."""
    return temperature_spikes(parsed_polls(spark, folder))

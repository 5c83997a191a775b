"""Reading topics: the Kafka source, topic dumps, and decoding framed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.avro import decode_frames

READING_TOPIC = "sensor-reading"
AVERAGE_TOPIC = "sensor-reading-avg"
LOG_TOPIC = "destination"

# Schema ids the registry assigns to the two record subjects.
READING_SCHEMA_ID = 1
AVERAGE_SCHEMA_ID = 2

DECODED_COLUMNS = ["schema_id", "name", "sensorId", "temperature", "datetimeMs", "reject_reason"]


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = READING_TOPIC,
    starting_offsets: str = "latest",
    group_id_prefix: str = "thermoflow",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic from its latest offsets, delivering the source's columns.

    ``max_offsets_per_trigger`` bounds a micro-batch; ``min_partitions`` lets
    the source split a busy topic partition's offset range over several tasks,
    so decoding is not held to one task per topic partition.  Needs the
    spark-sql-kafka package on the cluster.  Offline, any stream with the same
    columns (for example a Parquet folder of topic dumps) can stand in.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("groupIdPrefix", group_id_prefix)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def known_schema_ids(registry: DataFrame) -> DataFrame:
    """Distinct schema ids of a registry table, marked as known."""
    return registry.select("schema_id").distinct().withColumn("_known_schema", F.lit(True))


def decode_readings(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode framed reading records, naming the reason for each undecodable one.

    Keeps every input column and adds ``schema_id``, ``name``, ``sensorId``,
    ``temperature``, ``datetimeMs`` and ``reject_reason``.  Checks run in order
    and the first failure wins: ``null_value``, ``short_frame`` (under 5 bytes),
    ``bad_magic`` (byte 0 not zero), ``unknown_schema`` (header id absent from
    the registry) and ``bad_body`` (not exactly one Avro record of the reading
    layout).  Rejected records have null fields; ``schema_id`` is null for the
    first three reasons.

    The registry is a handful of rows; Spark joins it by broadcast when its
    measured size is under the broadcast threshold, and by shuffle otherwise.
    """
    decoded = decode_frames(records).join(known_schema_ids(registry), "schema_id", "left")
    reason = (
        F.when(F.col("failure").isin("null_value", "short_frame", "bad_magic"), F.col("failure"))
        .when(F.col("_known_schema").isNull(), F.lit("unknown_schema"))
        .otherwise(F.col("failure"))
    )
    decoded = decoded.withColumn("reject_reason", reason)
    valid = F.col("reject_reason").isNull()
    decoded = decoded.withColumns({c: F.when(valid, F.col(c)) for c in ["name", "sensorId", "temperature", "datetimeMs"]})
    return decoded.drop("failure", "_known_schema")


def valid_readings(decoded: DataFrame) -> DataFrame:
    """The decoded records that carry a reading."""
    return decoded.where(F.col("reject_reason").isNull())

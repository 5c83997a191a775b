"""Publishing records to topics: framing, and the Kafka or offline Parquet writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.avro import encode_frame


def encode_records(records: DataFrame, schema_id: int) -> DataFrame:
    """Add ``value``: the registry-framed Avro bytes of each row's four record fields."""
    return records.withColumn(
        "value",
        encode_frame(F.lit(schema_id), F.col("name"), F.col("sensorId"), F.col("temperature"), F.col("datetimeMs")),
    )


def to_topic_rows(framed: DataFrame, topic: str) -> DataFrame:
    """Kafka sink rows: a null key (records are not keyed), the value and the topic."""
    return framed.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))


def publish_batch(framed: DataFrame, topic: str, bootstrap_servers: str | None = None, path: str | None = None) -> None:
    """Write framed records to ``topic`` on Kafka, or append them as Parquet under ``path``.

    The Kafka sink guarantees at-least-once delivery; the Parquet form is the
    offline stand-in with the same columns.
    """
    rows = to_topic_rows(framed, topic)
    if bootstrap_servers:
        rows.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    elif path:
        rows.write.mode("append").parquet(path)
    else:
        raise ValueError("give bootstrap_servers or path")

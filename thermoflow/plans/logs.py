"""Archiving the JSON log topic: tag each document and file it under a daily index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import parse_json_object, utc_day
from thermoflow.sources.tables import read_table

INDEX_PREFIX = "video-metrics-"
# Tags every archived document gets; the last one marks a document that is not a JSON object.
SOURCE_TAGS = ["log", "kafka_source"]
PARSE_FAILURE_TAG = "_jsonparsefailure"
DOCUMENT_TYPE = "log"


def tag_documents(records: DataFrame, index_prefix: str = INDEX_PREFIX) -> DataFrame:
    """One archived document per record with a value.

    ``doc`` is the value as UTF-8 text, with invalid bytes replaced; ``parsed`` tells whether it is a JSON
    object; ``index`` is the prefix plus the record's UTC append day as
    ``yyyy.MM.dd``.  The record's topic, partition and offset stay with it.
    """
    doc = F.make_valid_utf8(F.col("value").cast("string"))
    with_doc = records.where(F.col("value").isNotNull()).withColumn("doc", doc)
    parsed = parse_json_object(F.col("doc")).isNotNull()
    tags = F.when(parsed, F.array(*[F.lit(t) for t in SOURCE_TAGS])).otherwise(
        F.array(*[F.lit(t) for t in SOURCE_TAGS + [PARSE_FAILURE_TAG]])
    )
    return with_doc.select(
        "topic",
        "partition",
        "offset",
        F.concat(F.lit(index_prefix), F.date_format(utc_day(F.col("timestamp")), "yyyy.MM.dd")).alias("index"),
        F.lit(DOCUMENT_TYPE).alias("type"),
        tags.alias("tags"),
        parsed.alias("parsed"),
        "doc",
    )


def log_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archived documents of the log topic dump."""
    return tag_documents(read_table(spark, folder, "log_records")).select(
        "partition", "offset", "index", "type", "tags", "parsed", "doc"
    )


def run_log_archive(records: DataFrame, out: str) -> None:
    """Write each document under the folder of its daily index (``index=<name>``)."""
    tag_documents(records).write.mode("append").partitionBy("index").parquet(out)


def stream_log_archive(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """The archive as a stream: documents are appended to their index folders as they arrive.

    The file sink commits each micro-batch once, so a restart from
    ``checkpoint`` neither loses nor repeats documents.
    """
    writer = (
        tag_documents(records)
        .writeStream.format("parquet")
        .partitionBy("index")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

"""Bulk replay of JSON-lines reading files into the reading topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.sinks.topic import encode_records, publish_batch
from thermoflow.sources.replay import parse_replay_lines
from thermoflow.sources.tables import read_table, spread_for_parsing
from thermoflow.sources.topic import READING_SCHEMA_ID, READING_TOPIC

READING_COLUMNS = ["file", "line_no", "name", "sensorId", "temperature", "datetimeMs"]


def replay_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The valid readings of the replay files, as they are published."""
    parsed = parse_replay_lines(spread_for_parsing(read_table(spark, folder, "replay_lines")))
    return parsed.where(F.col("reject_reason").isNull()).select(*READING_COLUMNS)


def replay_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replay lines that cannot be published, with the reason (bad_json, missing_field, bad_type)."""
    parsed = parse_replay_lines(spread_for_parsing(read_table(spark, folder, "replay_lines")))
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "file", "line_no", "line", F.col("reject_reason").alias("reason")
    )


def read_jsonl_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed JSON-lines files as ``file, line_no, line`` rows, read as plain text (no schema inference).

    Line numbers are 1-based per file.  Large files are read in several splits; a
    line's number is its place in its split after the lines of the splits before.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),  # ascends by one from line to line of a split
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(starts, ["file", "split"]).select("file", number.alias("line_no"), "line")


def run_replay(
    spark: SparkSession, lines: DataFrame, out: str, bootstrap_servers: str | None = None
) -> None:
    """Replay landed lines: quarantine rejects, publish valid readings with schema id 1 and a null key."""
    parsed = parse_replay_lines(lines).persist()
    try:
        parsed.where(F.col("reject_reason").isNotNull()).select(
            "file", "line_no", "line", F.col("reject_reason").alias("reason")
        ).write.mode("overwrite").parquet(f"{out}/quarantine")
        valid = parsed.where(F.col("reject_reason").isNull())
        publish_batch(encode_records(valid, READING_SCHEMA_ID), READING_TOPIC, bootstrap_servers, f"{out}/topic/{READING_TOPIC}")
    finally:
        parsed.unpersist()

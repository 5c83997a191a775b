"""One history of all readings, from the reading topic and from replay files.

``run_reading_history`` keeps it as a table with a row per reading written, under the
reading's UTC day.  ``reading_history`` makes one temperature per sensor and instant of
them: the one written last.  Topic records count as written before replay files, whatever
the order in which they are loaded, so loads can be repeated, split and reordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import utc_day
from thermoflow.plans.readings import decoded_topic
from thermoflow.sinks.bucket import FILES_IN_DAY
from thermoflow.sources.replay import parse_replay_lines
from thermoflow.sources.tables import read_table, spread_for_parsing

# Where a reading was written: a topic record or a line of a file.  In this order the
# columns also tell which of two readings was written last.
WRITTEN = ["source", "timestamp", "partition", "offset", "file", "line_no"]
TOPIC, REPLAY = 0, 1


def written_readings(topic: DataFrame, lines: DataFrame) -> DataFrame:
    """Decoded topic records and parsed replay lines as one table; ``reject_reason`` is null for readings."""
    fields = ["name", "sensorId", "temperature", "datetimeMs", "reject_reason"]
    from_topic = topic.select(F.lit(TOPIC).alias("source"), "timestamp", "partition", "offset", *fields)
    from_lines = lines.select(F.lit(REPLAY).alias("source"), "file", "line_no", *fields)
    written = from_topic.unionByName(from_lines, allowMissingColumns=True)
    return written.select(*WRITTEN, *fields, utc_day(F.col("datetimeMs")).alias("day"))


def good_readings(written: DataFrame) -> DataFrame:
    return written.where(F.col("reject_reason").isNull() & ~F.isnan("temperature")).drop("reject_reason")


def reading_history(readings: DataFrame) -> DataFrame:
    """One row per sensor and instant, with what was written last and how often it was written."""
    last = F.max_by(F.struct("name", "temperature"), F.struct(*WRITTEN)).alias("last")
    instants = readings.groupBy("sensorId", "datetimeMs", "day").agg(last, F.count(F.lit(1)).alias("readings"))
    return instants.select("sensorId", "datetimeMs", "last.name", "last.temperature", "readings", "day")


def _written(spark: SparkSession, folder: str) -> DataFrame:
    lines = parse_replay_lines(spread_for_parsing(read_table(spark, folder, "replay_lines")))
    return written_readings(decoded_topic(spark, folder), lines)


def reading_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The history of the topic and the replay files in ``folder``."""
    return reading_history(good_readings(_written(spark, folder)))


def _add_new(rows: DataFrame, table: str, partition: str) -> None:
    """Append the rows whose place of writing the table doesn't hold yet."""
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        # Equal places have equal partitions, so only those of the new rows are read.
        known = spark.table(table).join(rows.select(partition).distinct(), partition, "left_semi")
        same = [rows[column].eqNullSafe(known[column]) for column in [partition, *WRITTEN]]
        rows = rows.join(known, same, "left_anti")
    place = F.pmod(F.xxhash64(*WRITTEN), F.lit(FILES_IN_DAY))
    rows.repartition(partition, place).write.mode("append").partitionBy(partition).saveAsTable(table)


def run_reading_history(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Add what ``folder`` holds to the history in ``table`` and return the history.

    Undecodable records and rejected lines go to ``<table>_rejects`` with their reason.
    Loading the same records and lines again changes neither table.
    """
    written = _written(spark, folder).checkpoint()
    _add_new(good_readings(written), table, "day")
    rejects = written.where(F.col("reject_reason").isNotNull()).select(*WRITTEN, F.col("reject_reason").alias("reason"))
    _add_new(rejects, f"{table}_rejects", "reason")
    return reading_history(spark.table(table))

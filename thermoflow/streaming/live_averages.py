"""Window averages of a running topic, published as soon as the partitions that still send allow it.

The average job waits for every topic partition, so one that falls silent holds back
all windows.  Here a partition from which nothing has arrived for ``timeout_seconds``
no longer counts.  A window closes with the first reading after which every partition
that isn't silent has reached its end, and stays closed: what a silent partition
sends for it later is ignored, so no average is published twice.

Readings count in arrival order ``(timestamp, partition, offset)``, and batches must
follow each other in append time; then the averages are the same wherever the stream
is cut or restarted.  State is kept per batch id as the other streams do: each
partition's progress, the greatest mark so far and the partials of open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators import averages as avg
from thermoflow.operators.activity import PROGRESS, merge_progress, with_marks
from thermoflow.sources.tables import spread_for_parsing
from thermoflow.sources.topic import decode_readings, valid_readings
from thermoflow.streaming.averages import PARTIAL_SCHEMA, add_to_partials, print_rows, publish_averages
from thermoflow.streaming.state import OldVersions, read_version, write_batch

IDLE_TIMEOUT_SECONDS = 10
PASSED = "passed long"
NAMES = ["name", "sensorId", "window_start", "temperature", "datetimeMs", "closed_at"]


def live_step(
    readings: DataFrame,
    progress: DataFrame,
    passed: DataFrame,
    open_partials: DataFrame,
    seconds: int = avg.WINDOW_SECONDS,
    timeout_seconds: int = IDLE_TIMEOUT_SECONDS,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The averages of the windows that ``readings`` close, and the new progress, greatest mark and open partials.

    An average has ``closed_at``, the append time of the reading that closed its window.
    """
    columns = ["partition", "offset", "timestamp", "name", "sensorId", "temperature", "datetimeMs"]
    marked = with_marks(avg.with_window(readings.select(columns), seconds), progress, timeout_seconds)
    marked = marked.withColumn("passed", F.greatest("passed", passed.agg(F.max("passed")).scalar()))
    end = F.unix_micros("window_start") + seconds * 1_000_000
    partials = add_to_partials(open_partials, marked.where(F.col("passed").isNull() | (F.col("passed") < end))).checkpoint()

    # Readings that take the greatest mark past the end of a window: at most one for each window passed.
    window = lambda mark: F.floor(F.col(mark) / (seconds * 1_000_000))
    steps = marked.where(F.col("passed").isNull() | (window("mark") > window("passed"))).select("mark", "timestamp")
    timeline = partials.select("window_start", end.alias("at")).distinct().withColumn("timestamp", F.lit(None).cast("timestamp"))
    timeline = timeline.unionByName(steps.withColumnRenamed("mark", "at"), allowMissingColumns=True)
    # One row for each window and step; the first step at or past a window's end closes it.
    timeline = timeline.withColumn("closed_at", F.min("timestamp").over(Window.orderBy(F.desc("at"))))
    closed = timeline.where("window_start is not null and closed_at is not null").select("window_start", "closed_at").checkpoint()
    averages = avg.to_average_records(avg.merge_by_arrival(partials.join(closed, "window_start", "left_semi"), seconds)).join(closed, "window_start")
    still_open = partials.join(closed, "window_start", "left_anti").select(partials.columns)
    new_passed = passed.unionByName(marked.select(F.greatest("mark", "passed").alias("passed"))).agg(F.max("passed").alias("passed"))
    return averages, merge_progress(progress, readings), new_passed, still_open


class LiveAverageWriter:
    """``foreachBatch`` function: publishes the averages of the windows that a batch closes.

    ``out`` receives ``averages``, ``average_topic`` (framed records with a null key)
    and ``quarantine`` by batch id; with ``bootstrap_servers`` the records also go to Kafka.
    """

    def __init__(self, registry_path: str, state_root: str, out: str, print_averages: bool, bootstrap_servers: str | None, timeout_seconds: int):
        self.registry_path = registry_path
        self.state_root = state_root
        self.out = out
        self.print_averages = print_averages
        self.bootstrap_servers = bootstrap_servers
        self.timeout_seconds = timeout_seconds
        self.old_versions = OldVersions()

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark, root = records.sparkSession, self.state_root
        state = [read_version(spark, root, name, batch_id, schema) for name, schema in (("progress", PROGRESS), ("passed", PASSED), ("open", PARTIAL_SCHEMA))]
        decoded = decode_readings(spread_for_parsing(records), spark.read.parquet(self.registry_path)).persist()
        try:
            averages, *new_state = live_step(valid_readings(decoded), *state, timeout_seconds=self.timeout_seconds)
            averages = averages.select(NAMES).persist()
            versions = [write_batch(rows, root, name, batch_id) for name, rows in zip(("progress", "passed", "open"), new_state)]
            publish_averages(averages, self.out, str(batch_id), self.bootstrap_servers)
            rejects = decoded.where("reject_reason is not null").select("topic", "partition", "offset", "timestamp", "reject_reason")
            write_batch(rejects, self.out, "quarantine", batch_id)
            if self.print_averages:
                averages.select(F.to_json(F.struct("name", "sensorId", "temperature", "datetimeMs"))).foreachPartition(print_rows)
            averages.unpersist()
            self.old_versions.remove_before(spark, batch_id, versions)
        finally:
            decoded.unpersist()


def start_live_average_stream(
    records: DataFrame,
    registry_path: str,
    checkpoint: str,
    out: str,
    trigger: dict | None = None,
    print_averages: bool = True,
    bootstrap_servers: str | None = None,
    timeout_seconds: int = IDLE_TIMEOUT_SECONDS,
):
    """Start publishing live averages from a stream of topic records (the Kafka source's columns)."""
    writer = LiveAverageWriter(registry_path, f"{checkpoint}/state", out, print_averages, bootstrap_servers, timeout_seconds)
    query = records.writeStream.foreachBatch(writer).option("checkpointLocation", f"{checkpoint}/offsets")
    return (query.trigger(**trigger) if trigger else query).start()

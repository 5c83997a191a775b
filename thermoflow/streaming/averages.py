"""The average job as a stream: topic records in, closed window averages out.

The job keeps the batch job's rules exactly:

* a reading is late, and ignored, when an earlier reading of the same topic
  partition already had an event time at or after the end of its window (a
  zero-delay watermark per partition);
* a window is emitted once every topic partition has reached its end.  From then
  on any reading for it is late, so each window is emitted once, however far a
  partition lags.  ``close_average_stream`` ends the input: it emits the windows
  that some partition, but not all, had reached the end of, as the batch job does.

Spark's built-in watermark is global and advances only between micro-batches,
so it would keep some late rows and drop some rows of lagging partitions.  The
job therefore runs its per-batch step in ``foreachBatch`` with one small
state table written next to the query checkpoint, one version per batch id,
holding three kinds of rows:

* ``partition_clock``: the greatest event time seen per topic partition;
* ``open``: sum, count and last arrival per open window group and topic
  partition;
* ``clock``: the greatest event time seen anywhere.

A batch reads the version of the previous batch id and writes its own, and
published averages are written per batch id with overwrite.  When a run stops
mid-batch, Spark replays that batch id with the same records, which rewrites
the same files: nothing is lost or published twice to the file outputs (the
Kafka output remains at-least-once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import averages as avg
from thermoflow.operators.ordered_log import with_prior_max
from thermoflow.sinks.topic import encode_records, publish_batch, to_topic_rows
from thermoflow.sources.tables import spread_for_parsing
from thermoflow.sources.topic import AVERAGE_SCHEMA_ID, AVERAGE_TOPIC, decode_readings, valid_readings
from thermoflow.streaming.state import OldVersions

PARTIAL_SCHEMA = (
    "name string, sensorId int, window_start timestamp, partition int, "
    "total double, n long, last_offset long, last_time timestamp, last_append timestamp"
)
STATE_SCHEMA = f"kind string, {PARTIAL_SCHEMA}, high timestamp"
_STATE_COLUMNS = [c.split()[0] for c in STATE_SCHEMA.split(", ")]


def _read_state(spark: SparkSession, root: str, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The previous batch's state as (partition_clock, open_partials, clock)."""
    if batch_id < 0:
        state = spark.createDataFrame([], STATE_SCHEMA)
    else:
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{root}/batch={batch_id}")
    partial_cols = [c.split()[0] for c in PARTIAL_SCHEMA.split(", ")]
    return (
        state.where(F.col("kind") == "partition_clock").select("partition", "high"),
        state.where(F.col("kind") == "open").select(*partial_cols),
        state.where(F.col("kind") == "clock").select("high"),
    )


def _write_state(partition_clock: DataFrame, open_partials: DataFrame, clock: DataFrame, root: str, batch_id: int) -> str:
    """Write this batch's state version in one job; returns its folder."""
    rows = (
        partition_clock.withColumn("kind", F.lit("partition_clock"))
        .unionByName(open_partials.withColumn("kind", F.lit("open")), allowMissingColumns=True)
        .unionByName(clock.withColumn("kind", F.lit("clock")), allowMissingColumns=True)
    )
    folder = f"{root}/batch={batch_id}"
    rows.select(*_STATE_COLUMNS).write.mode("overwrite").parquet(folder)
    return folder


def add_to_partials(open_partials: DataFrame, kept: DataFrame) -> DataFrame:
    """Open partials with a batch's readings added, per group and topic partition."""
    arrival = avg.arrival_key(F.col("timestamp"), F.col("offset"))
    last_arrival = avg.arrival_key(F.col("last_append"), F.col("last_offset"))
    new_partials = kept.groupBy(*avg.GROUP_KEYS, "partition").agg(
        F.sum(F.col("temperature").cast("double")).alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.max_by("offset", arrival).alias("last_offset"),
        F.max_by("datetimeMs", arrival).alias("last_time"),
        F.max("timestamp").alias("last_append"),
    )
    return (
        open_partials.unionByName(new_partials)
        .groupBy(*avg.GROUP_KEYS, "partition")
        .agg(
            F.sum("total").alias("total"),
            F.sum("n").alias("n"),
            F.max_by("last_offset", last_arrival).alias("last_offset"),
            F.max_by("last_time", last_arrival).alias("last_time"),
            F.max("last_append").alias("last_append"),
        )
    )


def step(
    decoded: DataFrame,
    partition_clock: DataFrame,
    open_partials: DataFrame,
    clock: DataFrame,
    seconds: int = avg.WINDOW_SECONDS,
    partitions: list[int] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """One micro-batch of the average job over its state.

    ``decoded`` is the batch's records after ``decode_readings``.  Returns
    ``(averages, rejects, partition_clock, open_partials, clock, partials)``:
    the averages of windows closed by this batch, the undecodable records, the
    new state, and the merged partials that the averages and open state share.

    ``partitions`` lists the topic's partitions, so that windows also wait for
    those without any reading yet; without it only partitions seen so far count.
    """
    rejects = decoded.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "reject_reason"
    )
    readings = valid_readings(decoded).select(
        "partition", "offset", "timestamp", "name", "sensorId", "temperature", "datetimeMs"
    )
    flagged = with_prior_max(
        avg.with_window(readings, seconds), ["partition"], "offset", "datetimeMs", "_in_batch_high"
    ).join(partition_clock.withColumnRenamed("high", "_carried_high"), "partition", "left")
    watermark = F.greatest(F.col("_in_batch_high"), F.col("_carried_high"))
    window_end = avg.shift_seconds(F.col("window_start"), seconds)
    kept = flagged.where(watermark.isNull() | (watermark < window_end))

    partials = add_to_partials(open_partials, kept)
    batch_high = readings.agg(F.max("datetimeMs").alias("high"))
    new_clock = clock.unionByName(batch_high).agg(F.max("high").alias("high"))
    new_partition_clock = (
        partition_clock.unionByName(readings.groupBy("partition").agg(F.max("datetimeMs").alias("high")))
        .groupBy("partition")
        .agg(F.max("high").alias("high"))
    )
    listed = F.col("partition").isin(partitions) if partitions else F.lit(True)
    reached = new_partition_clock.where(listed).agg(F.min("high").alias("low"), F.count("high").alias("seen"))
    all_reached = reached.select(F.when(F.col("seen") >= len(partitions or []), F.col("low"))).scalar()
    closed = F.coalesce(avg.shift_seconds(F.col("window_start"), seconds) <= all_reached, F.lit(False))
    averages = avg.to_average_records(avg.merge_by_arrival(partials.where(closed), seconds))
    still_open = partials.where(~closed).select(*[c.split()[0] for c in PARTIAL_SCHEMA.split(", ")])
    return averages, rejects, new_partition_clock, still_open, new_clock, partials


def print_rows(rows) -> None:
    """Prints the first column of each row where the rows are, on the executors."""
    for row in rows:
        print(row[0], flush=True)


def publish_averages(averages: DataFrame, out: str, batch: str, bootstrap_servers: str | None = None) -> None:
    """Write one batch of averages as a table and as framed topic records, and to Kafka if servers are given."""
    averages.write.mode("overwrite").parquet(f"{out}/averages/batch={batch}")
    framed = encode_records(averages, AVERAGE_SCHEMA_ID)
    to_topic_rows(framed, AVERAGE_TOPIC).write.mode("overwrite").parquet(f"{out}/average_topic/batch={batch}")
    if bootstrap_servers:
        publish_batch(framed, AVERAGE_TOPIC, bootstrap_servers)


class AverageBatchWriter:
    """``foreachBatch`` function of the average job.

    ``state_root`` holds the state tables; ``out`` receives ``averages``,
    ``average_topic`` (framed records with a null key) and ``quarantine``, each
    partitioned by batch id; with ``bootstrap_servers`` the framed records also
    go to the average topic on Kafka.  ``print_averages`` prints each average as
    JSON.
    """

    def __init__(
        self,
        registry_path: str,
        state_root: str,
        out: str,
        print_averages: bool = True,
        partitions: list[int] | None = None,
        bootstrap_servers: str | None = None,
    ):
        self.partitions = partitions
        self.bootstrap_servers = bootstrap_servers
        self.registry_path = registry_path
        self.state_root = state_root
        self.out = out
        self.print_averages = print_averages
        self.old_versions = OldVersions()

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        root = self.state_root
        registry = spark.read.parquet(self.registry_path)
        # The batch is decoded once, over all cores, and shared by every output of the step.
        decoded = decode_readings(spread_for_parsing(records), registry).persist()
        averages, rejects, partition_clock, open_partials, clock, partials = step(
            decoded, *_read_state(spark, root, batch_id - 1), partitions=self.partitions
        )
        partials.persist()
        averages = averages.persist()
        try:
            # State first, into this batch id's versions; a replay rewrites them.
            version = _write_state(partition_clock, open_partials, clock, root, batch_id)
            publish_averages(averages, self.out, str(batch_id), self.bootstrap_servers)
            rejects.write.mode("overwrite").parquet(f"{self.out}/quarantine/batch={batch_id}")
            if self.print_averages:
                lines = averages.select(F.to_json(F.struct("name", "sensorId", "temperature", "datetimeMs")).alias("average"))
                lines.foreachPartition(print_rows)
            self.old_versions.remove_before(spark, batch_id, [version])
        finally:
            averages.unpersist()
            partials.unpersist()
            decoded.unpersist()


def start_average_stream(
    records: DataFrame,
    registry_path: str,
    checkpoint: str,
    out: str,
    trigger: dict | None = None,
    print_averages: bool = True,
    partitions: list[int] | None = None,
    bootstrap_servers: str | None = None,
):
    """Start the average job on a stream of topic records.

    ``records`` is a streaming DataFrame with the Kafka source's columns (a
    Kafka topic, or a folder of topic dumps).  Offsets are checkpointed under
    ``checkpoint``; the job's state tables live in ``checkpoint/state``.  Give the
    topic's ``partitions`` if some of them may start late.
    """
    writer = AverageBatchWriter(registry_path, f"{checkpoint}/state", out, print_averages, partitions, bootstrap_servers)
    query = records.writeStream.foreachBatch(writer).option("checkpointLocation", f"{checkpoint}/offsets")
    if trigger:
        query = query.trigger(**trigger)
    return query.start()


def close_average_stream(
    spark: SparkSession, checkpoint: str, out: str, bootstrap_servers: str | None = None, seconds: int = avg.WINDOW_SECONDS
) -> None:
    """End of the input: publish the windows that any partition had reached the end of.

    Call it when the stream has stopped for good.  A second call writes the same
    files again.
    """
    root = f"{checkpoint}/state"
    last = spark.read.parquet(root).agg(F.max("batch")).first()[0]
    _, open_partials, clock = _read_state(spark, root, last)
    passed = F.coalesce(avg.shift_seconds(F.col("window_start"), seconds) <= clock.scalar(), F.lit(False))
    averages = avg.to_average_records(avg.merge_by_arrival(open_partials.where(passed), seconds))
    publish_averages(averages, out, f"{last}-closing", bootstrap_servers)


def published_averages(spark: SparkSession, out: str) -> DataFrame:
    """Every average the job has published, over all batches."""
    return spark.read.parquet(f"{out}/averages").drop("batch")


def watermarked_window_averages(readings: DataFrame, seconds: int = avg.WINDOW_SECONDS, delay: str = "0 seconds") -> DataFrame:
    """Window averages with Spark's own event-time watermark, for append-mode streams.

    ``readings`` is a stream of valid readings with the record columns.  Spark
    keeps one global watermark (the greatest event time of earlier
    micro-batches minus ``delay``), emits a window at the first trigger after
    the watermark reaches its end and drops rows for windows already passed.
    On input that arrives
    in event-time order this equals the average job; with disorder across
    topic partitions the per-partition rules of ``AverageBatchWriter`` are the
    exact ones.
    """
    return (
        readings.withWatermark("datetimeMs", delay)
        .groupBy("name", "sensorId", F.window("datetimeMs", f"{seconds} seconds"))
        .agg(
            F.avg(F.col("temperature").cast("double")).cast("float").alias("temperature"),
            F.max_by("datetimeMs", avg.arrival_key(F.col("timestamp"), F.col("partition"))).alias("datetimeMs"),
        )
        .select("name", "sensorId", F.col("window.start").alias("window_start"), "temperature", "datetimeMs")
    )

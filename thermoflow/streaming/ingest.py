"""Sensor polls ingested as they land, over any number of runs.

Landing order (``seq``) is the order of everything here: a poll that lands later
never takes back what has been published.  The job remembers which poll cycles are
broken, each sensor's last temperature and how far it has read, so the result is
the same wherever the runs are cut.

A broken cycle is forgotten once its device is ``OPEN_CYCLES`` cycles further; a poll
that lands later still counts as one of an unbroken cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.changes import flag_in_chunks
from thermoflow.operators.ordered_log import DEFAULT_BUCKET_WIDTH, order_bucket
from thermoflow.plans.ingest import quarantine_rows, reading_rows, topic_records
from thermoflow.sinks.statsd import gauge_lines
from thermoflow.sinks.topic import encode_records, publish_batch, to_topic_rows
from thermoflow.sources.device import distinct_polls, parse_responses, usable
from thermoflow.sources.tables import spread_for_parsing
from thermoflow.sources.topic import READING_SCHEMA_ID, READING_TOPIC
from thermoflow.streaming.state import OldVersions, read_version, write_batch

BROKEN_CYCLE = "device string, cycle long, broken_from long"
LAST_READING = "device string, sensor_id int, temperature double, seq long"
OPEN_CYCLES = 100_000


def still_open(broken: DataFrame, polls: DataFrame, open_cycles: int = OPEN_CYCLES) -> DataFrame:
    """Broken cycles with those of ``polls`` added, one row each, without the closed ones."""
    newly_broken = polls.where(~usable(polls)).select("device", "cycle", F.col("seq").alias("broken_from"))
    merged = broken.unionByName(newly_broken).groupBy("device", "cycle").agg(F.min("broken_from").alias("broken_from"))
    newest = polls.groupBy("device").agg(F.max("cycle").alias("newest"))
    kept = F.coalesce(F.col("cycle") > F.col("newest") - open_cycles, F.lit(True))
    return merged.join(newest, "device", "left").where(kept).drop("newest")


def mark_in_landing_order(polls: DataFrame, broken: DataFrame) -> DataFrame:
    """Add ``bad`` and ``skipped`` to polls; a cycle is broken from its first bad poll on, which may be in ``broken``."""
    marked = polls.withColumn("bad", ~usable(polls)).join(broken, ["device", "cycle"], "left")
    return marked.withColumn("skipped", F.coalesce(F.col("seq") > F.col("broken_from"), F.lit(False))).drop("broken_from")


class PollIngester:
    """``foreachBatch`` function: publishes the batch's readings and quarantines its other polls."""

    def __init__(self, state_root: str, out: str, bootstrap_servers: str | None = None):
        self.state_root = state_root
        self.out = out
        self.bootstrap_servers = bootstrap_servers
        self.old_versions = OldVersions()

    def __call__(self, landed: DataFrame, batch_id: int) -> None:
        spark, root = landed.sparkSession, self.state_root
        # Copies of a poll land next to each other, so one that was read before is at the very end of it.
        read_to = read_version(spark, root, "read_to", batch_id, "seq long").agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0]
        polls = distinct_polls(parse_responses(spread_for_parsing(landed.where(F.col("seq") > read_to)))).persist()
        last = read_version(spark, root, "last", batch_id, LAST_READING)
        try:
            broken = still_open(read_version(spark, root, "broken", batch_id, BROKEN_CYCLE), polls)
            versions = [
                write_batch(broken, root, "broken", batch_id),
                write_batch(polls.agg(F.greatest(F.max("seq"), F.lit(read_to)).alias("seq")), root, "read_to", batch_id),
            ]
            marked = mark_in_landing_order(polls, read_version(spark, root, "broken", batch_id + 1, BROKEN_CYCLE)).persist()
            write_batch(quarantine_rows(marked), self.out, "quarantine", batch_id)
            sensor = ["device", "sensor_id"]
            readings = flag_in_chunks(
                reading_rows(marked), sensor, order_bucket("seq", DEFAULT_BUCKET_WIDTH), ["seq"], "temperature", last.drop("seq")
            )
            write_batch(readings, self.out, "readings", batch_id)
            marked.unpersist()

            readings = spark.read.parquet(f"{self.out}/readings/batch={batch_id}")
            newest = last.unionByName(readings.select(*last.columns)).groupBy(*sensor)
            newest = newest.agg(F.max_by("temperature", "seq").alias("temperature"), F.max("seq").alias("seq"))
            versions.append(write_batch(newest, root, "last", batch_id))
            write_batch(gauge_lines(readings), self.out, "statsd", batch_id)
            framed = encode_records(topic_records(readings), READING_SCHEMA_ID)
            write_batch(to_topic_rows(framed, READING_TOPIC), self.out, f"topic/{READING_TOPIC}", batch_id)
            if self.bootstrap_servers:
                publish_batch(framed, READING_TOPIC, self.bootstrap_servers)
            self.old_versions.remove_before(spark, batch_id, versions)
        finally:
            polls.unpersist()


def start_ingest_stream(polls: DataFrame, checkpoint: str, out: str, trigger: dict | None = None, bootstrap_servers: str | None = None):
    """Start ingesting a stream of landed polls, which must arrive in ``seq`` order from batch to batch.

    ``out`` receives ``readings``, ``quarantine``, ``statsd`` and ``topic``; with
    ``bootstrap_servers`` the records also go to Kafka.
    """
    writer = PollIngester(f"{checkpoint}/state", out, bootstrap_servers)
    query = polls.writeStream.foreachBatch(writer).option("checkpointLocation", f"{checkpoint}/offsets")
    return (query.trigger(**trigger) if trigger else query).start()

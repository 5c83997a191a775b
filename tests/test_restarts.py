"""Streams that are stopped and restarted between parts of their input."""

import datetime as dt
import os
import random
import uuid

from pyspark.sql import functions as F

from thermoflow.operators.series import filter_tags_any
from thermoflow.plans import readings
from thermoflow.schemas import DEVICE_POLL
from thermoflow.sinks.topic import encode_records
from thermoflow.sources.tables import read_table, stream_table, table_path
from thermoflow.streaming.changes import flagged_readings, start_change_stream
from thermoflow.streaming.ingest import OPEN_CYCLES, PollIngester, start_ingest_stream

NOW = {"availableNow": True}
START = dt.datetime(2026, 3, 1)


def streamed_flags(spark, folder, registry, parts):
    """The flags of a stream that is stopped and restarted after each part of its input."""
    for part in parts:
        part.write.mode("append").parquet(f"{folder}/inbox")
        stream = stream_table(spark, f"{folder}/inbox", "reading_records")
        start_change_stream(stream, registry, f"{folder}/checkpoint", f"{folder}/out", NOW).awaitTermination()
    return flagged_readings(spark, f"{folder}/out")


def test_change_flags_do_not_depend_on_how_batches_cross_in_time(spark, sf001, tmp_dir):
    records = read_table(spark, sf001, "reading_records")
    first = F.col("partition") == records.agg(F.min("partition")).first()[0]
    batch = readings.flag_changes(spark, sf001)
    streamed = streamed_flags(spark, tmp_dir, table_path(sf001, "schema_versions"), [records.where(~first), records.where(first)])
    assert streamed.count() == batch.count() > 0 and streamed.select(*batch.columns).exceptAll(batch).count() == 0


def test_change_flags_are_corrected_when_a_partition_goes_back_in_time(spark, sf001, tmp_dir):
    # Made-up readings: append times jump back within the partition, by seconds and by months.
    rng = random.Random(8)
    rows = []
    for offset in range(120):
        at = START + dt.timedelta(seconds=offset * 60 + rng.choice([0, 0, -90, -4000, -6_000_000]))
        rows.append((0, offset, at, "a", offset % 3, float(rng.choice([60, 61])), at))
    made = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, name string, sensorId int, temperature float, datetimeMs timestamp")
    topic = encode_records(made, 1).selectExpr("binary(null) key", "value", "'sensor-reading' topic", "partition", "offset", "timestamp", "0 timestampType")
    parts = [topic.where(F.col("offset").between(low, low + 29)) for low in range(0, 120, 30)]
    found = {r.offset: r.changed for r in streamed_flags(spark, tmp_dir, table_path(sf001, "schema_versions"), parts).collect()}
    last, expected = {}, {}
    for _, offset, _, _, sensor, temperature, _ in sorted(rows, key=lambda r: (r[2], r[1])):
        expected[offset] = temperature != last.get(sensor, 0.0)
        last[sensor] = temperature
    assert found == expected and spark.read.parquet(f"{tmp_dir}/out/corrections").count() > 5


def test_broken_cycles_and_last_temperatures_outlive_a_run(spark, tmp_dir):
    def poll(seq, cycle, raw, minute):
        return (seq, "bridge", cycle, 7, START + dt.timedelta(minutes=minute), 200, f'{{"state": {{"temperature": {raw}}}}}')

    # Made-up polls: 3 lands again in the second run, and cycle 2 is broken in the first one.
    runs = [[poll(1, 1, 2000, 5), poll(2, 2, 0, 6), poll(3, 3, 2100, 7)], [poll(3, 3, 2100, 7), poll(4, 2, 2200, 1), poll(5, 4, 2100, 2), poll(6, 4, 0, 3)]]
    for polls in runs:
        spark.createDataFrame(polls, DEVICE_POLL).write.mode("append").parquet(f"{tmp_dir}/inbox")
        stream = stream_table(spark, f"{tmp_dir}/inbox", "device_polls")
        start_ingest_stream(stream, f"{tmp_dir}/checkpoint", f"{tmp_dir}/out", NOW).awaitTermination()
    found = spark.read.parquet(f"{tmp_dir}/out/readings").orderBy("seq")
    assert [(r.seq, r.changed) for r in found.collect()] == [(1, True), (3, True), (5, False)]
    reasons = spark.read.parquet(f"{tmp_dir}/out/quarantine").orderBy("seq")
    assert [(r.seq, r.reason) for r in reasons.collect()] == [(2, "no_reading"), (4, "skipped_in_cycle"), (6, "no_reading")]
    assert spark.read.parquet(f"{tmp_dir}/out/topic").count() == spark.read.parquet(f"{tmp_dir}/out/statsd").count() == 3


def test_state_stays_bounded_over_many_batches(spark, sf001, tmp_dir):
    # Made-up polls: cycle 1 is broken and stays so for later polls until its device is far ahead.
    def poll(seq, cycle, raw):
        return (seq, "bridge", cycle, 7, START + dt.timedelta(minutes=seq), 200, f'{{"state": {{"temperature": {raw}}}}}')

    ingester = PollIngester(f"{tmp_dir}/state", f"{tmp_dir}/out")
    for batch, polls in enumerate([[poll(1, 1, 0)], [poll(2, 1, 2000)], [poll(3, 2, 2100)], [poll(4, OPEN_CYCLES + 1, 2100)], [poll(5, 1, 2200)]]):
        ingester(spark.createDataFrame(polls, DEVICE_POLL), batch)
    for name in ("broken", "read_to", "last"):
        assert sorted(os.listdir(f"{tmp_dir}/state/{name}")) == ["batch=3", "batch=4"]
    assert spark.read.parquet(f"{tmp_dir}/state/broken/batch=4").count() == 0
    assert [r.seq for r in spark.read.parquet(f"{tmp_dir}/out/readings").orderBy("seq").collect()] == [3, 4, 5]
    # A replay of the last batch, by a new run, reads the version before it.
    PollIngester(f"{tmp_dir}/state", f"{tmp_dir}/out")(spark.createDataFrame([poll(5, 1, 2200)], DEVICE_POLL), 4)
    assert [r.seq for r in spark.read.parquet(f"{tmp_dir}/out/readings").orderBy("seq").collect()] == [3, 4, 5]

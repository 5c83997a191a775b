"""The writing jobs: quarantines, topic publishing, bucket loads, retention and archives."""

import datetime as dt
import glob
import os
import uuid

from pyspark.sql import functions as F

from thermoflow.functions.avro import decode_frames
from thermoflow.plans import bucket, ingest, logs, replay
from thermoflow.sources.tables import read_table

UTC = dt.timezone.utc


def _table():
    return f"bucket_{uuid.uuid4().hex[:10]}"


def _day_files(spark, table):
    """The files that a reader of each day reads, by ``day=...``."""
    found = {}
    for file in sorted(spark.table(table).inputFiles()):
        found.setdefault(file.split("/")[-2], []).append(file)
    return found


def test_sensor_ingest_writes_every_output(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "odd")
    counts = ingest.run_sensor_ingest(spark, folder, tmp_dir)
    readings = ingest.sensor_ingest_job(spark, folder)
    assert counts["readings"] == readings.count()
    topic = spark.read.parquet(f"{tmp_dir}/topic/sensor-reading")
    assert topic.where(F.col("key").isNotNull()).count() == 0
    decoded = decode_frames(topic)
    assert decoded.where(F.col("failure").isNotNull() | (F.col("schema_id") != 1)).count() == 0
    expected = readings.select("name", F.col("sensor_id").alias("sensorId"), F.col("temperature").cast("float"), "datetimeMs")
    assert decoded.select("name", "sensorId", "temperature", "datetimeMs").exceptAll(expected).count() == 0
    quarantine = spark.read.parquet(f"{tmp_dir}/quarantine")
    distinct_polls = read_table(spark, folder, "device_polls").select("seq").distinct().count()
    assert quarantine.count() + counts["readings"] == distinct_polls
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {
        "bad_status", "bad_json", "no_temperature", "no_reading", "skipped_in_cycle"
    }
    assert spark.read.parquet(f"{tmp_dir}/statsd").count() == ingest.export_statsd_gauges(spark, folder).count()
    assert spark.read.parquet(f"{tmp_dir}/audit").count() == 2 * counts["readings"]


def test_replay_publishes_valid_lines_and_quarantines_the_rest(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "odd")
    replay.run_replay(spark, read_table(spark, folder, "replay_lines"), tmp_dir)
    topic = decode_frames(spark.read.parquet(f"{tmp_dir}/topic/sensor-reading"))
    valid = replay.replay_readings_job(spark, folder)
    assert topic.where(F.col("failure").isNull() & (F.col("schema_id") == 1)).count() == valid.count()
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_dir}/quarantine").collect()}
    assert reasons == {"bad_json", "missing_field", "bad_type"}


def test_fail_fast_ingest_reports_where_each_device_stopped(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "odd")
    counts = ingest.run_sensor_ingest(spark, folder, tmp_dir, fail_fast=True)
    assert counts["readings"] == ingest.sensor_ingest_strict(spark, folder).count() == spark.read.parquet(f"{tmp_dir}/topic/sensor-reading").count()
    stopped = {r.device: (r.seq, r.reason) for r in spark.read.parquet(f"{tmp_dir}/stopped").collect()}
    rejected = ingest.ingest_device_responses(spark, folder).where("reject_reason is not null").orderBy("polled_at", "seq")
    first = {}
    for r in rejected.collect():
        first.setdefault(r.device, (r.seq, r.reject_reason))
    assert stopped == first and first


def test_line_protocol_load_rewrites_only_touched_days_and_is_idempotent(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.01")
    table = _table()
    stored = read_table(spark, folder, "point_store")
    stored.write.partitionBy("day").saveAsTable(table)
    # Lines for a single day: every other day must keep its files untouched.
    lines = read_table(spark, folder, "metric_lines")
    one_day = lines.where(F.col("line").contains(" 17726")).where(F.col("line").rlike(r" 177260[0-9]{13}$"))
    before = _day_files(spark, table)
    rewritten = bucket.run_line_protocol_load(spark, one_day, table, f"{tmp_dir}/quarantine")
    after = _day_files(spark, table)
    changed = {d for d in before if before[d] != after.get(d)}
    assert rewritten == len(changed) >= 1
    assert len(changed) < len(before)
    snapshot = spark.table(table).select("measurement", "series", "field", "time_ns", "value", "seq").collect()
    bucket.run_line_protocol_load(spark, one_day, table, f"{tmp_dir}/quarantine")
    again = spark.table(table).select("measurement", "series", "field", "time_ns", "value", "seq").collect()
    assert sorted(map(tuple, snapshot)) == sorted(map(tuple, again))


def test_full_load_equals_the_load_query(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "odd")
    table = _table()
    read_table(spark, folder, "point_store").write.partitionBy("day").saveAsTable(table)
    bucket.run_line_protocol_load(spark, read_table(spark, folder, "metric_lines"), table, f"{tmp_dir}/q")
    cols = bucket.LOADED_COLUMNS
    got = spark.table(table).select(*cols).drop("tags")
    expected = bucket.line_protocol_load_job(spark, folder).drop("tags")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{tmp_dir}/q").where(F.col("reason").isNull()).count() == 0


def test_retention_drops_expired_days_and_trims_the_cutoff_day(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    table = _table()
    read_table(spark, folder, "point_store").write.partitionBy("day").saveAsTable(table)
    now = dt.datetime(2026, 3, 15, 6, tzinfo=UTC)
    result = bucket.run_retention(spark, table, now, dt.timedelta(days=7))
    cutoff = now - dt.timedelta(days=7)
    assert result["rewritten"] == cutoff.date()
    assert all(d < cutoff.date() for d in result["dropped"])
    expected = bucket.retention_job(spark, folder, now=now, retention=dt.timedelta(days=7))
    got = spark.table(table).select(*expected.columns)
    assert got.drop("tags").exceptAll(expected.drop("tags")).count() == 0
    assert expected.drop("tags").exceptAll(got.drop("tags")).count() == 0
    assert min(_day_files(spark, table)) == f"day={cutoff.date().isoformat()}"


def test_log_archive_writes_one_folder_per_index(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "odd")
    records = read_table(spark, folder, "log_records")
    logs.run_log_archive(records, f"{tmp_dir}/archive")
    folders = {os.path.basename(p) for p in glob.glob(f"{tmp_dir}/archive/index=*")}
    expected = {f"index={r['index']}" for r in logs.log_archive_job(spark, folder).select("index").distinct().collect()}
    assert folders == expected
    archived = spark.read.parquet(f"{tmp_dir}/archive")
    assert archived.count() == records.where(F.col("value").isNotNull()).count()
    assert set(archived.columns) >= {"topic", "partition", "offset", "doc", "tags", "type", "parsed", "index"}


def test_log_archive_stream_matches_the_batch_archive(spark, data_root, tmp_dir):
    from thermoflow.schemas import TOPIC_RECORD

    folder = os.path.join(data_root, "odd")
    # A file stream reads a folder: land the topic dump in one first.
    read_table(spark, folder, "log_records").write.parquet(f"{tmp_dir}/inbox")
    stream = spark.readStream.schema(TOPIC_RECORD).parquet(f"{tmp_dir}/inbox")
    query = logs.stream_log_archive(stream, f"{tmp_dir}/archive", f"{tmp_dir}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    archived = spark.read.parquet(f"{tmp_dir}/archive").select("partition", "offset", "index", "type", "tags", "parsed", "doc")
    expected = logs.log_archive_job(spark, folder)
    assert archived.exceptAll(expected).count() == 0 and expected.exceptAll(archived).count() == 0


def test_watermarked_stream_equals_batch_on_ordered_input(spark, tmp_dir):
    from thermoflow.plans.readings import sensor_averages
    from thermoflow.streaming.averages import watermarked_window_averages

    # One sensor every 5 s in event-time order, landed in three files.
    base = 1672605296000
    rows = [(0, i, base + 5000 * i, "Garage", 10, float(40 + (i * 7) % 50), base + 5000 * i) for i in range(600)]
    schema = "partition int, offset long, ts long, name string, sensorId int, temperature float, ms long"
    df = spark.createDataFrame(rows, schema).select(
        "partition", "offset", F.timestamp_millis("ts").alias("timestamp"), "name", "sensorId", "temperature",
        F.timestamp_millis("ms").alias("datetimeMs"),
    )
    for k in range(3):
        chunk = df.where((F.col("offset") >= 200 * k) & (F.col("offset") < 200 * (k + 1)))
        chunk.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/inbox")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/inbox")
    # A window closed by a batch's own rows is emitted at the next trigger; the
    # second run gives that trigger.
    for _ in range(2):
        query = (
            watermarked_window_averages(stream)
            .writeStream.format("parquet")
            .option("path", f"{tmp_dir}/out")
            .option("checkpointLocation", f"{tmp_dir}/checkpoint")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    streamed = spark.read.parquet(f"{tmp_dir}/out")
    batch = sensor_averages(df).select("name", "sensorId", "window_start", "temperature", "datetimeMs")
    assert streamed.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

"""Single records that no parser expects must be set aside or kept, never stop a job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermoflow.functions.avro import decode_frames
from thermoflow.functions.text import parse_json_object, utc_day
from thermoflow.operators import averages, reports
from thermoflow.plans import ingest, logs, panels, readings
from thermoflow.sources.device import parse_responses


def test_only_whole_json_objects_count(spark):
    # Deliberately malformed texts, made up for the test.
    texts = {'{"a":1}': True, ' {"a":{}} ': True, '{"a":1} zzz': False, '{"a":1}]': False, '{"a":1},{"b":2}': False, "[1]": False, "": False, '{"a":1}}': False}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.whole for r in df.select("text", parse_json_object(F.col("text")).isNotNull().alias("whole")).collect()}
    assert got == texts


def test_names_and_documents_that_are_not_utf8(spark):
    # A reading whose two-byte name is cut inside a character, made up for the test.
    frame = bytes([0, 0, 0, 0, 1, 4, 0xC3, 0x28, 2]) + bytes(4) + bytes([2])
    df = spark.createDataFrame([(bytearray(frame),)], "value binary")
    assert decode_frames(df).first()["failure"] == "bad_body"
    when = dt.datetime(2026, 3, 1, 2)
    records = spark.createDataFrame([("t", 0, 1, bytearray(b"{\xff}"), when)], "topic string, partition int, offset long, value binary, timestamp timestamp")
    assert logs.tag_documents(records).first()["parsed"] is False


def test_last_arrival_goes_by_append_time_before_offset(spark):
    at = lambda second: dt.datetime(2026, 3, 1, 0, 0, second)
    rows = [(0, 5, at(9), "a", 1, 1.0, at(1)), (0, 6, at(8), "a", 1, 2.0, at(2)), (1_500_000, 0, at(9), "a", 1, 3.0, at(3)), (7, 9, at(9), "a", 1, 3.0, at(4))]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, name string, sensorId int, temperature float, datetimeMs timestamp")
    assert averages.window_averages(df).first()["last_time"] == at(3)
    assert averages.window_averages(df.where("partition = 0")).first()["last_time"] == at(1)


def test_days_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(F.timestamp_seconds(F.lit(1_772_330_400)).alias("t"))  # 2026-03-01 02:00 UTC
        assert row.select(utc_day(F.col("t"))).first()[0] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("query, table", [(readings.sensor_average_job, "reading_records"), (ingest.sensor_ingest_job, "device_polls")])
def test_a_second_call_reads_the_new_file(spark, sf001, tmp_dir, query, table):
    registry = spark.read.parquet(f"{sf001}/schema_versions.parquet")
    registry.write.parquet(f"{tmp_dir}/schema_versions.parquet")
    whole = spark.read.parquet(f"{sf001}/{table}.parquet")
    whole.limit(0).write.parquet(f"{tmp_dir}/{table}.parquet")
    assert query(spark, tmp_dir).count() == 0
    whole.write.mode("overwrite").parquet(f"{tmp_dir}/{table}.parquet")
    assert query(spark, tmp_dir).count() == query(spark, sf001).count() > 0


def test_a_panel_without_a_number_is_green(spark):
    at = dt.datetime(2026, 3, 14, 12, tzinfo=dt.timezone.utc)
    tags = F.create_map(F.lit("type"), F.lit("27"), F.lit("host"), F.lit("27"))
    point = spark.range(1).select(
        F.lit("temp_sensor_reading").alias("measurement"), tags.alias("tags"), F.lit("host=27,type=27").alias("series"), F.lit("value").alias("field"),
        F.lit(float("nan")).alias("value"), F.lit(at).alias("time"), F.lit(int(at.timestamp()) * 10**9).alias("time_ns"), F.lit(1).cast("long").alias("seq"), F.lit(at.date()).alias("day"),
    )
    minutes = dt.timedelta(minutes=5)
    assert [r.color for r in panels.room_panels(point, at - minutes, at + minutes).collect()] == ["green"]


def test_a_repeated_key_does_not_spoil_a_response(spark):
    # Made up for the test: one key twice, and text after the object.
    bodies = ['{"state":{"temperature":1},"state":{"temperature":2000}}', '{"state":{"temperature":2000}} oops']
    polls = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "seq long, status int, body string")
    assert [(r.raw, r.reject_reason) for r in parse_responses(polls).orderBy("seq").collect()] == [(2000, None), (None, "bad_json")]


def test_partials_keep_the_time_at_their_highest_offset(spark):
    at = lambda second: dt.datetime(2026, 3, 1, 0, 0, second)
    rows = [(0, 1, at(9), "a", 1, 1.0, at(1)), (0, 2, at(5), "a", 1, 2.0, at(2)), (1, 1, at(7), "a", 1, 2.0, at(3))]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, name string, sensorId int, temperature float, datetimeMs timestamp")
    assert averages.merge_partials_left_first(averages.partition_partials(df)).first()["last_time"] == at(2)


def test_points_just_before_a_window_ends_stay_in_it(spark):
    end = int(dt.datetime(2026, 3, 1, 0, 10, tzinfo=dt.timezone.utc).timestamp()) * 10**9
    points = spark.createDataFrame([({"type": "7"}, end + ns, 1.0) for ns in (-100, -1, 0)], "tags map<string,string>, time_ns long, value double")
    readings_none = spark.createDataFrame([], "sensorId int, datetimeMs timestamp, temperature float")
    found = reports.compare_averages(readings_none, points).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.bucket_n) for r in found] == [(0, 2), (10, 1)]

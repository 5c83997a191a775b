import os

import pytest
from pyspark.sql import functions as F
from plain_python import fahrenheit
from thermoflow.functions.temperature import to_fahrenheit
from thermoflow.plans import ingest

SQL_QUERIES = [
    ("ingest_device_responses", ingest.ingest_device_responses, ["seq"]),
    ("to_fahrenheit", ingest.to_fahrenheit, ["seq"]),
    ("cut_poll_cycle", ingest.cut_poll_cycle, ["seq"]),
    ("select_sensors", ingest.select_sensors, None),
    ("sensor_ingest_job", ingest.sensor_ingest_job, ["seq"]),
    ("sensor_ingest_strict", ingest.sensor_ingest_strict, ["seq"]),
    ("export_statsd_gauges", ingest.export_statsd_gauges, ["seq", "n"]),
    ("reading_audit_log", ingest.reading_audit_log, ["seq", "kind"]),
    ("device_to_panel", ingest.device_to_panel, ["sensor_id", "time"]),
    ("recover_readings_job", ingest.recover_readings_job, ["seq"]),
    ("sensor_outage_report", ingest.sensor_outage_report, ["first_seq"]),
    ("temperature_spike_report", ingest.temperature_spike_report, ["seq"]),
]


def test_fahrenheit_is_bit_exact(spark):
    raws = [3000, 1273, 1904, 2666, 2667, -4000, 1, -1, 12000, 7, 2147483647]
    df = spark.createDataFrame([(r,) for r in raws], "raw int")
    got = [r.t for r in df.select(to_fahrenheit(F.col("raw")).alias("t")).collect()]
    assert got == [fahrenheit(r) for r in raws]
    assert got[:6] == [86.0, 54.914, 66.27199999999999, 79.988, 80.006, -40.0]


def _polls(spark, rows):
    return spark.createDataFrame(
        rows, "seq long, device string, cycle long, sensor_id int, polled_at timestamp, status int, body string"
    )


def test_response_classification(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = [
        (1, "d", 1, 10, t0, 200, '{"state": {"temperature": 3000}}'),
        (2, "d", 1, 11, t0, 200, ' {"state":{"temperature":null}} '),
        (3, "d", 1, 12, t0, 200, '{"state":{}}'),
        (4, "d", 1, 13, t0, 200, '{"state":{"temperature":21'),
        (5, "d", 1, 14, t0, 200, None),
        (6, "d", 1, 15, t0, 500, '{"state":{"temperature":3000}}'),
        (7, "d", 1, 16, t0, 404, '[{"error": "not found"}]'),
        (8, "d", 1, 17, t0, 200, '[1, 2]'),
        (9, "d", 1, 18, t0, 200, '{"extra": [1, {"x": "y"}], "state": {"on": true, "temperature": 0}}'),
        (9, "d", 1, 18, t0, 200, '{"extra": [1, {"x": "y"}], "state": {"on": true, "temperature": 0}}'),
        (10, "d", 1, 19, t0, 200, '{"state":{"temperature":21.5}}'),
        (11, "d", 1, 20, t0, 200, '\n\t{"state": {"temperature": 1273}}'),
    ]
    from thermoflow.sources.device import distinct_polls, parse_responses

    got = {r.seq: (r.raw, r.has_key, r.reject_reason) for r in distinct_polls(parse_responses(_polls(spark, rows))).collect()}
    assert got == {
        1: (3000, True, None),
        2: (None, True, None),
        3: (None, False, "no_temperature"),
        4: (None, False, "bad_json"),
        5: (None, False, "bad_json"),
        6: (3000, True, "bad_status"),
        7: (None, False, "bad_status"),
        8: (None, False, "bad_json"),
        9: (0, True, None),
        10: (None, True, None),
        11: (1273, True, None),
    }


def test_cycle_cut_and_changes(spark):
    import datetime as dt

    from thermoflow.plans.ingest import ingest_readings
    from thermoflow.sources.device import distinct_polls, parse_responses

    def at(s):
        return dt.datetime(2026, 3, 1, 0, 0, s)

    def body(raw):
        return '{"state": {"temperature": %s}}' % raw

    rows = [
        (1, "d", 1, 27, at(0), 200, body(1273)),
        (2, "d", 1, 34, at(1), 200, body(0)),  # zero: dropped, ends the cycle
        (3, "d", 1, 41, at(2), 200, body(2000)),  # skipped
        (4, "d", 2, 27, at(10), 200, body(1273)),  # repeat: published, not changed
        (5, "d", 2, 34, at(11), 200, body(-4000)),
        (6, "e", 1, 27, at(3), 200, body(1273)),  # another device: its own history
    ]
    readings, quarantine = ingest_readings(distinct_polls(parse_responses(_polls(spark, rows))))
    got = {r.seq: (r.temperature, r.changed) for r in readings.collect()}
    assert got == {1: (54.914, True), 4: (54.914, False), 5: (-40.0, True), 6: (54.914, True)}
    assert {r.seq: r.reason for r in quarantine.collect()} == {2: "no_reading", 3: "skipped_in_cycle"}


def test_changes_across_time_chunks_match_single_window(spark):
    """Splitting a sensor's history into chunks gives the same flags as one ordered pass."""
    import random

    from thermoflow.operators.changes import flag_changes

    rng = random.Random(7)
    rows, t = [], 1_700_000_000_000_000
    for i in range(400):
        t += rng.choice([0, 1, 5_000_000, 900_000_000])
        rows.append((i, rng.choice([1, 2]), t, float(rng.choice([1.0, 2.0, float("nan")]))))
    df = spark.createDataFrame(rows, "seq long, k int, us long, v double").withColumn("ts", F.timestamp_micros("us"))
    got = {r.seq: r.changed for r in flag_changes(df, ["k"], "ts", ["seq"], "v", chunk_seconds=60).collect()}
    expected, prev = {}, {}
    for seq, k, us, v in sorted(rows, key=lambda r: (r[2], r[0])):
        p = prev.get(k, 0.0)
        expected[seq] = v != v or v != p
        prev[k] = v
    assert got == expected

import collections
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import plain_python as pp
from thermoflow.functions.avro import decode_frames, encode_frame, float_to_bits
from thermoflow.operators import averages as avg
from thermoflow.plans import readings as R

WINDOW_MS = 600_000


def f32(x):
    return struct.unpack("<f", struct.pack("<f", x))[0]


def _same_float(a, b):
    return a == b or (a != a and b != b)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request, spark, data_root):
    import duckdb

    folder = os.path.join(data_root, request.param)
    path = os.path.join(folder, "reading_records.parquet")
    rows = duckdb.sql(f"""select "value", "partition", "offset", epoch_ms("timestamp") from '{path}'""").fetchall()
    valid = []
    for value, part, offset, ts in rows:
        sid, name, sensor, temp, ms, reason = pp.decode_frame(value, {1, 2})
        if reason is None:
            valid.append(dict(p=part, o=offset, ts=ts, name=name, sensor=sensor, temp=temp, ms=ms, sid=sid))
    return folder, rows, valid


def _late(valid):
    late = {}
    by_partition = collections.defaultdict(list)
    for r in valid:
        by_partition[r["p"]].append(r)
    for rs in by_partition.values():
        high = None
        for r in sorted(rs, key=lambda r: r["o"]):
            if high is not None and high >= r["ms"] - r["ms"] % WINDOW_MS + WINDOW_MS:
                late[(r["p"], r["o"])] = high
            high = r["ms"] if high is None else max(high, r["ms"])
    return late


def test_decode_matches_plain_decoder(spark, topic):
    folder, rows, _ = topic
    got = R.decode_readings(spark, folder).select(
        "partition", "offset", "schema_id", "name", "sensorId", "temperature", F.unix_millis("datetimeMs").alias("ms"), "reject_reason"
    )
    got = {(r.partition, r.offset): r for r in got.collect()}
    assert len(got) == len(rows)
    for value, part, offset, _ in rows:
        exp = pp.decode_frame(value, {1, 2})
        g = got[(part, offset)]
        assert (g.schema_id, g.name, g.sensorId, g.ms, g.reject_reason) == (exp[0], exp[1], exp[2], exp[4], exp[5])
        assert (g.temperature is None and exp[3] is None) or _same_float(g.temperature, exp[3])


def test_window_averages_match_brute_force(spark, topic):
    folder, _, valid = topic
    groups = collections.defaultdict(list)
    for r in valid:
        groups[(r["name"], r["sensor"], r["ms"] - r["ms"] % WINDOW_MS)].append(r)
    got = R.window_average(spark, folder).select(
        "name", "sensorId", F.unix_millis("window_start").alias("ws"), "n", "mean", F.unix_millis("last_time").alias("lt")
    ).collect()
    got32 = {
        (r.name, r.sensorId, r.ws): r
        for r in R.window_average_float32(spark, folder)
        .select("name", "sensorId", F.unix_millis("window_start").alias("ws"), "n", "temperature")
        .collect()
    }
    assert len(got) == len(groups) == len(got32)
    for r in got:
        g = sorted(groups[(r.name, r.sensorId, r.ws)], key=lambda x: (x["ts"], x["p"], x["o"]))
        assert r.n == len(g)
        assert _same_float(r.mean, sum(x["temp"] for x in g) / len(g))
        assert r.lt == g[-1]["ms"]
        acc = 0.0
        for x in g:
            acc = f32(acc + x["temp"])
        assert _same_float(got32[(r.name, r.sensorId, r.ws)].temperature, f32(acc / len(g)))


@pytest.mark.parametrize("bucket_width", [None, 7])
def test_late_readings_match_brute_force(spark, topic, bucket_width):
    folder, _, valid = topic
    got = R.late_readings(spark, folder, bucket_width=bucket_width).select(
        "partition", "offset", F.unix_millis("watermark").alias("wm")
    )
    assert {(r.partition, r.offset): r.wm for r in got.collect()} == _late(valid)


def test_sensor_average_job_matches_brute_force(spark, topic):
    folder, _, valid = topic
    late = _late(valid)
    high = max(r["ms"] for r in valid)
    groups = collections.defaultdict(list)
    for r in valid:
        if (r["p"], r["o"]) not in late:
            groups[(r["name"], r["sensor"], r["ms"] - r["ms"] % WINDOW_MS)].append(r)
    expected = {}
    for key, g in groups.items():
        if key[2] + WINDOW_MS <= high:
            g = sorted(g, key=lambda x: (x["ts"], x["p"], x["o"]))
            expected[key] = (f32(sum(x["temp"] for x in g) / len(g)), g[-1]["ms"])
    got = R.sensor_average_job(spark, folder).select(
        "name", "sensorId", F.unix_millis("window_start").alias("ws"), "temperature", F.unix_millis("datetimeMs").alias("ms")
    )
    got = {(r.name, r.sensorId, r.ws): (r.temperature, r.ms) for r in got.collect()}
    assert got.keys() == expected.keys()
    for k, (t, ms) in got.items():
        assert _same_float(t, expected[k][0]) and ms == expected[k][1]


def test_restated_averages_match_brute_force(spark, topic):
    folder, _, valid = topic
    late = _late(valid)
    groups = collections.defaultdict(list)
    for r in valid:
        groups[(r["name"], r["sensor"], r["ms"] - r["ms"] % WINDOW_MS)].append(r)
    mean = lambda rs: f32(sum(r["temp"] for r in rs) / len(rs)) if rs else None
    expected = {}
    for key, g in groups.items():
        timely = [r for r in g if (r["p"], r["o"]) not in late]
        if len(timely) < len(g):
            last = max(g, key=lambda x: (x["ts"], x["p"], x["o"]))
            expected[key] = (mean(timely), len(g) - len(timely), mean(g), last["ms"])
    got = R.restate_averages_job(spark, folder).select(
        "name", "sensorId", F.unix_millis("window_start"), "published", "late", "temperature", F.unix_millis("datetimeMs")
    )
    got = {tuple(r[:3]): r[3:] for r in got.collect()}
    assert got.keys() == expected.keys() and got
    for key, row in got.items():
        assert all(map(_same_float, row, expected[key]))


def test_topic_and_bucket_averages_match_brute_force(spark, topic):
    import duckdb

    folder, _, valid = topic
    path = os.path.join(folder, "point_store.parquet")
    points = duckdb.sql(f"""select tags['type'], time_ns, "value" from '{path}' where measurement = 'temp_sensor_reading' and field = 'value'""")
    sides = collections.defaultdict(lambda: ([], []))
    for r in valid:
        sides[(r["sensor"], r["ms"] - r["ms"] % WINDOW_MS)][0].append(r["temp"])
    for tag, ns, value in points.fetchall():
        if tag and tag.lstrip("-").isdecimal() and str(int(tag)) == tag:
            ms = ns // 1_000_000
            sides[(int(tag), ms - ms % WINDOW_MS)][1].append(value)
    got = R.reconcile_averages_job(spark, folder).withColumn("window_start", F.unix_millis("window_start")).collect()
    assert {(r.sensor_id, r.window_start) for r in got} == set(sides) and len(got) == len(sides)
    for r in got:
        for values, n, mean in zip(sides[(r.sensor_id, r.window_start)], (r.topic_n, r.bucket_n), (r.topic_mean, r.bucket_mean)):
            assert n == len(values)
            assert mean is None if not values else _same_float(mean, sum(values) / n) or mean == pytest.approx(sum(values) / n, rel=1e-12)


def test_flag_changes_match_brute_force(spark, topic):
    folder, _, valid = topic
    expected = {}
    by_sensor = collections.defaultdict(list)
    for r in valid:
        by_sensor[r["sensor"]].append(r)
    for rs in by_sensor.values():
        prev = 0.0
        for r in sorted(rs, key=lambda x: (x["ts"], x["p"], x["o"])):
            expected[(r["p"], r["o"])] = r["temp"] != r["temp"] or r["temp"] != prev
            prev = r["temp"]
    got = {(r.partition, r.offset): r.changed for r in R.flag_changes(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("bucket_width", [None, 7])
def test_idle_partitions_match_brute_force(spark, topic, bucket_width):
    folder, rows, _ = topic
    by_partition = collections.defaultdict(list)
    for _, part, offset, ts in rows:
        by_partition[part].append((offset, ts))
    expected = set()
    for part, rs in by_partition.items():
        rs.sort()
        for a, b in zip(rs, rs[1:]):
            if b[1] - a[1] > 10_000:
                expected.add((part, a[1], b[1], b[1] - a[1]))
    got = R.idle_partitions(spark, folder, bucket_width=bucket_width).select(
        "partition", F.unix_millis("idle_from"), F.unix_millis("idle_until"), "gap_ms"
    )
    assert {tuple(r) for r in got.collect()} == expected


def test_encode_records_give_back_the_original_bytes(spark, topic):
    folder, rows, _ = topic
    original = {(p, o): v for v, p, o, _ in rows}
    got = R.encode_records(spark, folder).collect()
    assert got and all(bytes(r.value) == original[(r.partition, r.offset)] for r in got)


def test_merged_partials_agree_with_window_average(spark, topic):
    folder, _, _ = topic
    merged = R.merge_partial_averages(spark, folder).select("name", "sensorId", "window_start", "n", "temperature")
    whole = R.window_average(spark, folder).select(
        "name", "sensorId", "window_start", "n", F.col("mean").cast("float").alias("temperature")
    )
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


# Byte vectors of reading bodies as the Apache Avro library writes them.
AVRO_VECTORS = [
    ("Garage", 10, 72.5, 1672605296000, "0C47617261676514000091428096DBF0AD61"),
    ("34", 34, 54.914, 1674532210000, "04333444F0A75B42A095AE9EBC61"),
    ("", -1, -40.0, 0, "0001000020C200"),
    ("Küche", 300, 0.0, 1, "0C4BC3BC636865D8040000000002"),
]


def test_known_byte_vectors(spark):
    df = spark.createDataFrame(
        [(n, s, t, ms) for n, s, t, ms, _ in AVRO_VECTORS], "name string, sensorId int, temperature float, ms long"
    ).withColumn("datetimeMs", F.timestamp_millis("ms"))
    encoded = df.select(
        F.hex(encode_frame(F.lit(1), F.col("name"), F.col("sensorId"), F.col("temperature"), F.col("datetimeMs"))).alias("h")
    ).collect()
    assert [r.h for r in encoded] == ["0000000001" + body for *_, body in AVRO_VECTORS]
    frames = spark.createDataFrame([(bytes.fromhex("0000000001" + b),) for *_, b in AVRO_VECTORS], "value binary")
    decoded = decode_frames(frames).select("name", "sensorId", "temperature", F.unix_millis("datetimeMs")).collect()
    assert [tuple(r) for r in decoded] == [(n, s, f32(t), ms) for n, s, t, ms, _ in AVRO_VECTORS]


def test_rejected_frames(spark):
    frames = [None, b"\x00\x00\x00", b"\x01\x00\x00\x00\x01\x00", bytes.fromhex("00000000010C476172616765"),
              bytes.fromhex("00000000010001000020C20000")]
    df = spark.createDataFrame([(f,) for f in frames], "value binary")
    assert [r.failure for r in decode_frames(df).collect()] == [
        "null_value", "short_frame", "bad_magic", "bad_body", "bad_body"
    ]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(width=32, allow_nan=True), min_size=1, max_size=30))
def test_float_bits_match_ieee(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v float")
    got = [r.b for r in df.select(float_to_bits(F.col("v")).alias("b")).collect()]
    expected = [0x7FC00000 if v != v else struct.unpack("<I", struct.pack("<f", v))[0] for v in values]
    assert got == expected


def test_disorder_example(spark):
    """One sensor, zero delay: late rows 5 and 6 are ignored; window 1 is 70.0 stamped at offset 100000."""
    base = 1672605000000
    rows = [(1, 10000, 60.0), (2, 300000, 70.0), (3, 100000, 80.0), (4, 600000, 50.0),
            (5, 200000, 90.0), (6, 250000, 40.0), (7, 1200000, 55.0)]
    df = spark.createDataFrame(
        [(0, seq, base + seq * 1000, "Garage", 10, t, base + off) for seq, off, t in rows],
        "partition int, offset long, ts_ms long, name string, sensorId int, temperature float, ms long",
    ).select(
        "partition", "offset", F.timestamp_millis("ts_ms").alias("timestamp"), "name", "sensorId", "temperature",
        F.timestamp_millis("ms").alias("datetimeMs"),
    )
    got = R.sensor_averages(df).select(F.unix_millis("window_start").alias("ws"), "temperature", F.unix_millis("datetimeMs").alias("ms"))
    assert sorted(tuple(r) for r in got.collect()) == [(base, 70.0, base + 100000), (base + 600000, 50.0, base + 600000)]
    plain = avg.window_averages(df).where(F.unix_millis("window_start") == base).first()
    assert (plain.n, plain.mean, plain.last_time.timestamp() * 1000) == (5, 68.0, base + 250000)

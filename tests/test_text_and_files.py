import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermoflow.functions.text import plain_decimal, two_decimals
from thermoflow.plans import logs, replay
from thermoflow.sources.replay import parse_replay_lines
from thermoflow.sources.tables import read_table


def _plain(v: float) -> str:
    return np.format_float_positional(v, unique=True, trim="-")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6), min_size=1, max_size=40))
def test_plain_decimal_is_shortest_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(plain_decimal(F.col("v")).alias("t")).collect()]
    assert got == [_plain(v) for v in values]


def test_plain_decimal_expands_exponents(spark):
    values = [1e-7, 1e22, 12345678.9, 5.0, -0.25, 69.35400000000001, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(plain_decimal(F.col("v")).alias("t")).collect()]
    assert got == ["0.0000001", "10000000000000000000000", "12345678.9", "5", "-0.25", "69.35400000000001", "100"]


def test_two_decimals_round_half_even_on_binary_value(spark):
    values = [0.125, 2.675, 79.988, -40.0, 1234.5678, 0.005, 86.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(two_decimals(F.col("v")).alias("t")).collect()]
    assert got == [f"{v:.2f}" for v in values]


def _replay_expected(line):
    text = line.strip() if line is not None else None
    if not text or text.startswith("#"):
        return "skip"
    try:
        doc = json.loads(text)
    except ValueError:
        return ("bad_json",)
    if not isinstance(doc, dict):
        return ("bad_json",)
    if any(k not in doc for k in ["name", "sensorId", "temperature", "datetimeMs"]):
        return ("missing_field",)
    ok = (
        isinstance(doc["name"], str)
        and isinstance(doc["sensorId"], int) and not isinstance(doc["sensorId"], bool)
        and isinstance(doc["temperature"], (int, float)) and not isinstance(doc["temperature"], bool)
        and isinstance(doc["datetimeMs"], (int, float)) and not isinstance(doc["datetimeMs"], bool)
    )
    if not ok:
        return ("bad_type",)
    t = float(np.float32(doc["temperature"]))
    return (None, doc["name"], doc["sensorId"], t, int(doc["datetimeMs"]))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_replay_lines_match_plain_json(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    lines = read_table(spark, folder, "replay_lines")
    parsed = parse_replay_lines(lines).select(
        "file", "line_no", "reject_reason", "name", "sensorId", "temperature", F.unix_millis("datetimeMs").alias("ms")
    )
    got = {(r.file, r.line_no): r for r in parsed.collect()}
    expected = {}
    for r in lines.collect():
        e = _replay_expected(r.line)
        if e != "skip":
            expected[(r.file, r.line_no)] = e
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        if e[0] is None:
            assert (g.reject_reason, g.name, g.sensorId, g.temperature, g.ms) == e
        else:
            assert g.reject_reason == e[0]
    assert replay.replay_readings_job(spark, folder).count() == sum(1 for e in expected.values() if e[0] is None)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_log_archive_matches_plain_json(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    records = read_table(spark, folder, "log_records").collect()
    got = {(r.partition, r.offset): r for r in logs.log_archive_job(spark, folder).collect()}
    expected = {}
    for r in records:
        if r.value is None:
            continue
        doc = bytes(r.value).decode("utf-8", errors="replace")
        try:
            parsed = isinstance(json.loads(doc), dict)
        except ValueError:
            parsed = False
        expected[(r.partition, r.offset)] = (
            "video-metrics-" + r.timestamp.strftime("%Y.%m.%d"), parsed, doc,
            ["log", "kafka_source"] + ([] if parsed else ["_jsonparsefailure"]),
        )
    assert got.keys() == expected.keys()
    for k, (index, parsed, doc, tags) in expected.items():
        g = got[k]
        assert (g["index"], g.parsed, g.doc, list(g.tags), g.type) == (index, parsed, doc, tags, "log")

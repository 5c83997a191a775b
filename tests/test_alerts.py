import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from thermoflow.operators.reports import battery_forecast, temperature_spikes
from thermoflow.schemas import POINT
from thermoflow.sinks.topic import encode_records
from thermoflow.sources.tables import stream_table, table_path
from thermoflow.streaming.alerts import current_alerts, start_alert_stream

START = dt.datetime(2026, 3, 1)
READING = "offset long, name string, sensorId int, temperature float, datetimeMs timestamp"


def expected_alerts(rows):
    instants = {}
    for _, _, sensor, temperature, at in rows:
        if temperature == temperature:
            instants[sensor, at] = max(temperature, instants.get((sensor, at), -1e9))
    alerts, current = {}, None
    for (sensor, at), temperature in sorted(instants.items()):
        if current and current[0] != sensor:
            current = None
        if temperature >= 80 and current is None:
            current = (sensor, at)
            alerts[current] = [None, temperature]
        elif temperature >= 80:
            alerts[current][1] = max(alerts[current][1], temperature)
        elif current:
            alerts[current][0], current = at, None
    return {key: tuple(value) for key, value in alerts.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_are_corrected_by_late_readings_and_outlive_restarts(spark, sf001, tmp_dir, seed):
    # Made-up readings: some are hours or days late, repeated, or share an instant with another.
    rng = random.Random(seed)
    rows = []
    for offset in range(160):
        at = START + dt.timedelta(minutes=20 * (offset + rng.choice([0, 0, 0, -7, -40, -130])))
        rows.append((offset, "a", offset % 3, rng.choice([60.0, 79.5, 80.0, 91.0, 95.5, float("nan")]), at))
    made = encode_records(spark.createDataFrame(rows, READING), 1)
    topic = made.selectExpr("binary(null) key", "value", "'sensor-reading' topic", "0 partition", "offset", "now() timestamp", "0 timestampType")
    open_seen = 0
    for low in range(0, 160, 40):
        topic.where(F.col("offset").between(low, low + 39)).write.mode("append").parquet(f"{tmp_dir}/inbox")
        stream = stream_table(spark, f"{tmp_dir}/inbox", "reading_records")
        start_alert_stream(
            stream, table_path(sf001, "schema_versions"), f"{tmp_dir}/checkpoint", f"{tmp_dir}/out", {"availableNow": True}
        ).awaitTermination()
        found = {(r.sensorId, r.started): (r.ended, r.peak) for r in current_alerts(spark, f"{tmp_dir}/out").collect()}
        assert found == expected_alerts(rows[: low + 40])
        open_seen += sum(ended is None for ended, _ in found.values())
    assert open_seen > 0 and spark.read.parquet(f"{tmp_dir}/out/alerts").where("withdrawn").count() > 0


def test_spikes_find_their_neighbours_across_quiet_days(spark):
    # One or two polls a day, so that most neighbours are days away.
    rng = random.Random(5)
    polls = []
    for seq in range(300):
        raw = rng.choice([2000, 2100, 2600, 3100, 3101, 9000, 2**31 - 1, -(2**31), 0])
        polls.append((seq, f"bridge-{seq % 2}", seq % 3, START + dt.timedelta(hours=rng.randrange(2000)), raw, None))
    schema = "seq long, device string, sensor_id int, polled_at timestamp, raw int, reject_reason string"
    expected = {}
    for key in {(p[1], p[2]) for p in polls}:
        own = sorted((p[3], p[0], p[4]) for p in polls if (p[1], p[2]) == key and p[4] != 0)
        for i, (_, seq, raw) in enumerate(own):
            near = sorted(p[2] for p in own[max(i - 3, 0) : i] + own[i + 1 : i + 4])
            middle = (near[(len(near) - 1) // 2] + near[len(near) // 2]) / 2
            if abs(raw - middle) > 1000:
                expected[seq] = middle
    found = temperature_spikes(spark.createDataFrame(polls, schema)).collect()
    assert {r.seq: r.expected for r in found} == expected and len(expected) > 20
    alone = spark.createDataFrame(polls[:1], schema)
    assert temperature_spikes(alone).count() == 0 and temperature_spikes(alone.limit(0)).count() == 0


def test_battery_forecast_starts_again_with_a_new_battery(spark):
    day = 86_400_000_000_000

    def points(series, levels, host="7"):
        tags = {"host": host} if host else {}
        return [("sensor_battery", tags, series, "level", float(v), START, at * day, at, START.date()) for at, v in levels]

    rows = points("changed", [(0, 50), (1, 10), (5, 100), (6, 98), (7, 96), (8, float("nan"))])
    rows += points("single", [(3, 40)], host=None) + points("flat", [(0, 60), (9, 60)]) + points("empty", [(0, 10), (1, 0), (9, -1)])
    # Times as far apart as a long allows.
    rows += points("far", [(-106_000, 100), (106_000, 50)])
    found = {r.series: tuple(r)[1:] for r in battery_forecast(spark.createDataFrame(rows, POINT)).collect()}
    assert found["changed"] == ("7", 96.0, 5 * day, pytest.approx(48))
    assert found["single"] == (None, 40.0, 3 * day, None) and found["flat"] == ("7", 60.0, 0, None)
    assert found["empty"][3] == 0.0 and found["far"][3] == pytest.approx(212_000)

"""Live averages, which silent partitions don't hold back, against a plain pass over the readings."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from thermoflow.operators.averages import WINDOW_SECONDS
from thermoflow.plans import readings
from thermoflow.sinks.topic import encode_records
from thermoflow.sources.tables import read_table, stream_table, table_path
from thermoflow.streaming.live_averages import NAMES, start_live_average_stream

START = dt.datetime(2026, 3, 1)
WINDOW = dt.timedelta(seconds=WINDOW_SECONDS)
DAY = dt.timedelta(days=1)
TIMEOUT = dt.timedelta(seconds=10)


def plain_live_averages(rows):
    """One pass in arrival order; ``rows`` have the columns of valid readings."""
    high, heard, kept, closed = {}, {}, defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        start = START + (r.datetimeMs - START) // WINDOW * WINDOW
        if start not in closed:
            kept[r.name, r.sensorId, start].append(r)
        high[r.partition] = max(high.get(r.partition, r.datetimeMs), r.datetimeMs)
        heard[r.partition] = r.timestamp
        mark = min(high[p] for p in high if r.timestamp - heard[p] <= TIMEOUT)
        # Windows without a reading so far close as well, so look at every start that can still come.
        closed |= {s: r.timestamp for s in STARTS if s not in closed and s + WINDOW <= mark}
    return {
        (*key, float(np.float32(sum(float(r.temperature) for r in group) / len(group))), group[-1].datetimeMs, closed[key[2]])
        for key, group in kept.items()
        if key[2] in closed
    }


STARTS = [START + n * WINDOW for n in range(-200, 15 * 144)]


def run_stream(spark, folder, registry):
    start_live_average_stream(
        stream_table(spark, f"{folder}/inbox", "reading_records"), registry, f"{folder}/checkpoint", f"{folder}/out", {"availableNow": True}, print_averages=False
    ).awaitTermination()


def published(spark, folder):
    return list(map(tuple, spark.read.parquet(f"{folder}/out/averages").select(NAMES).collect()))


def test_averages_of_several_runs_equal_a_plain_pass(spark, sf001, tmp_dir):
    records = read_table(spark, sf001, "reading_records")
    for part in (F.col("timestamp") <= START + 5 * DAY, F.col("timestamp") > START + 5 * DAY):
        records.where(part).repartition(3).write.mode("append").parquet(f"{tmp_dir}/inbox")
        run_stream(spark, tmp_dir, table_path(sf001, "schema_versions"))
    found = published(spark, tmp_dir)
    assert len({r[:3] for r in found}) == len(found) > 0
    # Written out, so that NaN equals NaN.
    assert set(map(repr, found)) == set(map(repr, plain_live_averages(readings.topic_readings(spark, sf001).collect())))
    assert spark.read.parquet(f"{tmp_dir}/out/average_topic").where("key is null").count() == len(found)


def test_a_silent_partition_holds_nothing_back(spark, sf001, tmp_dir):
    rng = random.Random(6)
    rows, clock = [], START
    for offset in range(600):
        clock += dt.timedelta(seconds=rng.choice([1, 4, 9, 30]))
        partition = rng.choice([0, 1]) if offset > 100 else rng.choice([0, 1, 2])
        rows.append((partition, offset, clock, "a", 1, 60.0 + offset % 9, clock - dt.timedelta(seconds=rng.choice([0, 5, 700]))))
    # Partition 2 comes back late with old readings, which must not reopen anything.
    rows += [(2, 600 + i, clock + dt.timedelta(seconds=i), "a", 1, 0.0, START + dt.timedelta(minutes=i * 10)) for i in range(20)]
    made = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, name string, sensorId int, temperature float, datetimeMs timestamp")
    topic = encode_records(made, 1).selectExpr("binary(null) key", "value", "'sensor-reading' topic", "partition", "offset", "timestamp", "0 timestampType")
    for low, high in ((0, 150), (150, 600), (600, 700)):
        topic.where(F.col("offset").between(low, high - 1)).write.mode("append").parquet(f"{tmp_dir}/inbox")
        run_stream(spark, tmp_dir, table_path(sf001, "schema_versions"))
    found = published(spark, tmp_dir)
    assert set(found) == plain_live_averages(made.collect()) and len({r[:3] for r in found}) == len(found) > 15

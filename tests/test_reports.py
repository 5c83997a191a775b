import datetime as dt
import uuid

from pyspark.sql import functions as F

from thermoflow.operators.reports import daily_sensor_report
from thermoflow.plans import readings
from thermoflow.sources.tables import read_table

SCHEMA = "partition int, offset long, timestamp timestamp, name string, sensorId int, temperature float, datetimeMs timestamp"


def test_readings_sent_again_count_once_and_the_latest_name_stays(spark):
    at = lambda hour, day=1: dt.datetime(2026, 3, day, hour)
    rows = [
        (0, 0, at(1), "old", 1, 10.0, at(1)),
        (0, 1, at(2), "old", 1, 10.0, at(1)),
        (0, 2, at(3), "new", 1, 80.0, at(3)),
        (1, 0, at(4), "late", 1, 30.0, at(2)),
        (1, 1, at(5), "new", 1, float("nan"), at(5)),
        (1, 2, at(5), "new", 1, -5.0, at(0, 2)),
    ]
    report = daily_sensor_report(spark.createDataFrame(rows, SCHEMA)).orderBy("day").collect()
    assert [tuple(r) for r in report] == [
        (1, dt.date(2026, 3, 1), "new", 3, 10.0, 80.0, 40.0, 1),
        (1, dt.date(2026, 3, 2), "new", 1, -5.0, -5.0, -5.0, 0),
    ]


def test_sending_all_records_again_changes_nothing(spark, sf001):
    topic = readings.topic_readings(spark, sf001)
    again = topic.withColumn("offset", topic["offset"] + 1_000_000)
    once, twice = daily_sensor_report(topic).drop("name", "mean"), daily_sensor_report(topic.union(again)).drop("name", "mean")
    assert once.count() > 0 and once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_holes_in_the_bucket_are_filled_once(spark, sf001):
    table = f"bucket_{uuid.uuid4().hex[:10]}"
    whole = read_table(spark, sf001, "point_store")
    gap = F.col("time").between(F.lit(dt.datetime(2026, 3, 5)), F.lit(dt.datetime(2026, 3, 7)))
    whole.where(~gap).write.partitionBy("day").saveAsTable(table)
    topic = readings.topic_readings(spark, sf001, shared=True)

    window = lambda at: int(at.replace(tzinfo=dt.timezone.utc).timestamp()) // 600
    stored = {(r.tags.get("type"), r.time_ns // 600_000_000_000) for r in spark.table(table).where("measurement = 'temp_sensor_reading' and field = 'value'").collect()}
    expected = {}
    for r in sorted(topic.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.temperature == r.temperature and (str(r.sensorId), window(r.datetimeMs)) not in stored:
            expected[f"host={r.sensorId},metric_type=gauge,type={r.sensorId}", r.datetimeMs] = r.temperature
    before = spark.table(table).count()
    assert readings.run_backfill(spark, topic, table) == len(expected) > 10
    added = spark.table(table).join(whole.select("seq"), "seq", "left_anti")
    assert {(r.series, r.time): r.value for r in added.collect()} == expected
    assert readings.run_backfill(spark, topic, table) == 0 and spark.table(table).count() == before + len(expected)

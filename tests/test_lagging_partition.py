"""The average stream publishes each window once, also when a topic partition lags."""

from pyspark.sql import functions as F

from thermoflow.plans import readings
from thermoflow.sources.tables import read_table, stream_table, table_path
from thermoflow.streaming import averages


def test_a_partition_a_whole_batch_behind_gives_the_batch_averages(spark, sf001, tmp_dir):
    records = read_table(spark, sf001, "reading_records")
    partitions = [r[0] for r in records.select("partition").distinct().collect()]
    for lagging in (False, True):
        part = F.col("partition") == min(partitions)
        records.where(~part if lagging else part).write.mode("append").parquet(f"{tmp_dir}/inbox")
        averages.start_average_stream(
            stream_table(spark, f"{tmp_dir}/inbox", "reading_records"),
            table_path(sf001, "schema_versions"),
            f"{tmp_dir}/checkpoint",
            f"{tmp_dir}/out",
            trigger={"availableNow": True},
            print_averages=False,
            partitions=partitions,
        ).awaitTermination()
    averages.close_average_stream(spark, f"{tmp_dir}/checkpoint", f"{tmp_dir}/out")
    batch = readings.sensor_average_job(spark, sf001)
    streamed = averages.published_averages(spark, f"{tmp_dir}/out").select(*batch.columns)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_averages_go_to_kafka_as_framed_records_without_a_key(spark, tmp_dir, monkeypatch):
    sent = []
    monkeypatch.setattr(averages, "publish_batch", lambda framed, topic, servers: sent.append((averages.to_topic_rows(framed, topic).collect(), servers)))
    rows = spark.sql("select 'a' name, 1 sensorId, timestamp'2026-03-01' window_start, float(1.5) temperature, timestamp'2026-03-01' datetimeMs")
    averages.publish_averages(rows, tmp_dir + "/out", "0", "broker:9092")
    ((row,), servers), = sent
    assert row.key is None and bytes(row.value[:5]) == bytes([0, 0, 0, 0, 2]) and row.topic == averages.AVERAGE_TOPIC and servers == "broker:9092"

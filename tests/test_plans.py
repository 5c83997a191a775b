"""Plan shape: pushdown, hash aggregation, one decode per job, no Python in batch plans."""

import contextlib
import io
import os

import pytest

from thermoflow.plans import bucket, ingest, logs, panels, readings, replay

BATCH_QUERIES = [
    readings.decode_readings, readings.window_average, readings.window_average_float32,
    readings.merge_partial_averages, readings.sensor_average_job, readings.late_readings,
    readings.flag_changes, readings.idle_partitions, readings.encode_records, readings.encode_average_records,
    ingest.ingest_device_responses, ingest.to_fahrenheit, ingest.cut_poll_cycle, ingest.select_sensors,
    ingest.sensor_ingest_job, ingest.export_statsd_gauges, ingest.reading_audit_log, ingest.device_to_panel,
    
    
    panels.time_range, panels.filter_tags, panels.filter_tags_any,
    panels.classify_thresholds, panels.downsample_mean, panels.last_not_null, panels.room_stat_panels,
    panels.temperatures_over_time, panels.gauge_means, bucket.retention_job, bucket.ingest_line_protocol,
    bucket.line_protocol_load_job, bucket.export_line_protocol, replay.replay_readings_job, logs.log_archive_job,
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_batch_plans_stay_in_the_jvm(spark, folder, query):
    text = plan_text(query(spark, folder))
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert python_node not in text


def test_range_filters_reach_the_scan(spark, folder):
    text = plan_text(panels.time_range(spark, folder))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "time_ns" in pushed[0] and "GreaterThanOrEqual(day" in pushed[0]


def test_window_averages_use_hash_aggregation(spark, folder):
    text = plan_text(readings.window_average(spark, folder))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_the_average_job_decodes_the_topic_once(spark, folder):
    text = plan_text(readings.sensor_average_job(spark, folder))
    scans = [line for line in text.splitlines() if line.startswith("Location") and "reading_records" in line]
    # Decoded once into a checkpoint, which every branch reads.
    assert not scans and "Scan ExistingRDD" in text and "regexp" not in text


def test_bucket_queries_read_only_needed_columns(spark, folder):
    text = plan_text(panels.classify_thresholds(spark, folder))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "seq" not in schema and "tags" not in schema

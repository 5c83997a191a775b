import os
import uuid

import pytest

from thermoflow.plans import history, readings, replay


def expected_history(spark, folder):
    """Each instant's last name and temperature and its number of readings, written one after the other."""
    topic = readings.topic_readings(spark, folder).collect()
    lines = replay.replay_readings_job(spark, folder).collect()
    written = sorted(topic, key=lambda r: (r.timestamp, r.partition, r.offset)) + sorted(lines, key=lambda r: (r.file, r.line_no))
    found = {}
    for r in written:
        if r.temperature == r.temperature:
            count = found.get((r.sensorId, r.datetimeMs), (None, None, 0))[2]
            found[r.sensorId, r.datetimeMs] = (r.name, r.temperature, count + 1)
    return found


def as_dict(rows):
    assert all(r.day == r.datetimeMs.date() for r in rows)
    return {(r.sensorId, r.datetimeMs): (r.name, r.temperature, r.readings) for r in rows}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_history_has_what_was_written_last(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    rows = history.reading_history_job(spark, folder).collect()
    found = as_dict(rows)
    assert found == expected_history(spark, folder) and len(found) == len(rows) > 0


def test_loading_again_changes_neither_history_nor_rejects(spark, data_root):
    table = f"history_{uuid.uuid4().hex[:10]}"
    small, odd = (os.path.join(data_root, name) for name in ("sf0.001", "odd"))
    first = as_dict(history.run_reading_history(spark, odd, table).collect())
    rejects = spark.table(f"{table}_rejects")
    assert first == expected_history(spark, odd)
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert {"null_value", "bad_json", "missing_field"} <= reasons and "day" in spark.table(table).columns
    before = rejects.count()
    assert as_dict(history.run_reading_history(spark, odd, table).collect()) == first
    assert spark.table(f"{table}_rejects").count() == before

    # More input only adds; what both folders hold stays as it is.
    both = as_dict(history.run_reading_history(spark, small, table).collect())
    assert set(both) >= set(first)

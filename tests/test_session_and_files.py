import os

from thermoflow.plans import replay
from thermoflow.session import RECOMMENDED_CONF, build_session, checkpoint_root, scratch_path


def test_session_settings_and_shared_folders(spark):
    session = build_session()
    assert session is spark
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value
    root = checkpoint_root(spark)
    first, second = scratch_path(spark, "stage"), scratch_path(spark, "stage")
    assert first.startswith(root + "/stage-") and first != second


def test_jsonl_files_keep_line_numbers(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "landed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.jsonl"), "w") as f:
        f.write('{"name": "A", "sensorId": 1, "temperature": 1.5, "datetimeMs": 5}\n\n# pause\n{"x": 1}\n')
    with open(os.path.join(folder, "b.jsonl"), "w") as f:
        f.write('{"name": "B", "sensorId": 2, "temperature": 2.5, "datetimeMs": 6}')
    rows = replay.read_jsonl_files(spark, folder).collect()
    got = sorted((os.path.basename(r.file), r.line_no, r.line) for r in rows)
    assert got == [
        ("a.jsonl", 1, '{"name": "A", "sensorId": 1, "temperature": 1.5, "datetimeMs": 5}'),
        ("a.jsonl", 2, ""),
        ("a.jsonl", 3, "# pause"),
        ("a.jsonl", 4, '{"x": 1}'),
        ("b.jsonl", 1, '{"name": "B", "sensorId": 2, "temperature": 2.5, "datetimeMs": 6}'),
    ]


def test_line_numbers_go_on_across_splits(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/landed")
    expected = {f"{name}.jsonl": [f"{name}{i}" * (i % 7) for i in range(500)] for name in "ab"}
    for name, lines in expected.items():
        with open(f"{tmp_dir}/landed/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = replay.read_jsonl_files(spark, f"{tmp_dir}/landed")
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 1000
    assert all(expected[os.path.basename(r.file)][r.line_no - 1] == r.line for r in rows)
    assert len({(r.file, r.line_no) for r in rows}) == 1000

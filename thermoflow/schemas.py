"""Schemas of the tables and records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# A sensor reading as carried on the reading topic; an average record has the
# same four fields under another record name.
READING = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("sensorId", T.IntegerType(), False),
        T.StructField("temperature", T.FloatType(), False),
        T.StructField("datetimeMs", T.TimestampType(), False),
    ]
)

# Columns of a topic as the Kafka source delivers them (and of a topic dump).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# One landed HTTP response of a sensor poll.
DEVICE_POLL = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("cycle", T.LongType(), True),
        T.StructField("sensor_id", T.IntegerType(), True),
        T.StructField("polled_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# A row of the point bucket: one field of one point.
POINT = T.StructType(
    [
        T.StructField("measurement", T.StringType(), True),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("series", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("time", T.TimestampType(), True),
        T.StructField("time_ns", T.LongType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)

POINT_COLUMNS = [f.name for f in POINT.fields]

# Tags that bucket tables also hold as columns, so that filters on them reach the scan.
TAG_COLUMNS = ["type", "host"]

# Text files landed line by line: JSON replay files and line-protocol files.
TEXT_LINE = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

STATSD_LINE = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

SCHEMA_VERSION = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("schema", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "device_polls": DEVICE_POLL,
    "reading_records": TOPIC_RECORD,
    "log_records": TOPIC_RECORD,
    "point_store": POINT,
    "replay_lines": TEXT_LINE,
    "metric_lines": TEXT_LINE,
    "statsd_lines": STATSD_LINE,
    "schema_versions": SCHEMA_VERSION,
}

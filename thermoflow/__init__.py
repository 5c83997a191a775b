"""thermoflow: sensor telemetry jobs on Spark DataFrames and Structured Streaming.

The package ingests device responses, framed Avro topic records, StatsD lines and
line-protocol files, averages readings over event-time windows, maintains a
tagged time-series bucket and answers dashboard queries over it.  Every job is a
plain ``DataFrame -> DataFrame`` function (composable with ``DataFrame.transform``)
or a small writer around one.
"""

__all__ = ["session", "schemas"]

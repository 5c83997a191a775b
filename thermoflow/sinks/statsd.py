"""Rendering readings as the StatsD gauge lines the device poller sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import plain_decimal

GAUGE_NAME = "temp.sensor.reading"


def gauge_lines(readings: DataFrame, name: str = GAUGE_NAME) -> DataFrame:
    """One or two gauge lines per reading: ``seq, n, line``.

    The line is ``<name>,host=<s>,type=<s>:<value>|g``.  A gauge value with a
    sign is a delta in StatsD, so a reading below zero is sent as ``:0|g``
    (n = 1) followed by the value (n = 2); other readings give one line.
    """
    prefix = F.concat(
        F.lit(name + ",host="), F.col("sensor_id").cast("string"), F.lit(",type="), F.col("sensor_id").cast("string")
    )
    value_line = F.concat(prefix, F.lit(":"), plain_decimal(F.col("temperature")), F.lit("|g"))
    lines = F.when(
        F.col("temperature") < 0,
        F.array(
            F.struct(F.lit(1).alias("n"), F.concat(prefix, F.lit(":0|g")).alias("line")),
            F.struct(F.lit(2).alias("n"), value_line.alias("line")),
        ),
    ).otherwise(F.array(F.struct(F.lit(1).alias("n"), value_line.alias("line"))))
    return readings.select("seq", F.inline(lines))

"""Poll-cycle rules of the device poller.

A poller asks each sensor of a device in turn.  When a response is unusable the
rest of that device's cycle is skipped, so polls after it in the same cycle are
not published either.  A cycle holds one device's short sensor list, so the
window below is bounded by the list length whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.sources.device import usable


def mark_skipped(polls: DataFrame) -> DataFrame:
    """Add ``bad`` and ``skipped`` to parsed, distinct polls.

    ``bad``: the response is rejected or its temperature is null or 0.
    ``skipped``: an earlier poll of the same device and cycle, in
    ``(polled_at, seq)`` order, is bad.  A bad poll is not itself skipped.
    """
    bad = polls.withColumn("bad", ~usable(polls))
    earlier = (
        Window.partitionBy("device", "cycle").orderBy("polled_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    return bad.withColumn("skipped", F.coalesce(F.max(F.col("bad").cast("int")).over(earlier) == 1, F.lit(False)))


def select_sensors(polls: DataFrame, sensor_ids: list[int]) -> DataFrame:
    """Keep polls of the listed sensors, with each one's 1-based place in the list."""
    position = F.array_position(F.array(*[F.lit(s) for s in sensor_ids]), F.col("sensor_id")).cast("int")
    return polls.where(F.col("sensor_id").isin(sensor_ids)).withColumn("list_position", position)

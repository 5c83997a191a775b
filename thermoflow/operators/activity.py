"""How far the active partitions of a topic have got, reading by reading.

A partition is silent once nothing has arrived from it for a while.  The mark after
a reading is the event time that every partition which isn't silent has reached.  It
depends on all partitions at once and can fall when a silent one returns, which no
window function can say.  So the readings are range-partitioned in arrival order, the
progress of each partition up to each range is worked out from a small table, and
every range is then scanned by itself, with one array element for each partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

ARRIVAL = ["timestamp", "partition", "offset"]
PROGRESS = "partition int, high timestamp, heard timestamp"
_NEVER, _FOREVER = -(1 << 62), 1 << 62
_CELLS = 1 << 20


def merge_progress(progress: DataFrame, readings: DataFrame) -> DataFrame:
    """Greatest event time and latest arrival of each partition, with those of ``readings`` added."""
    new = readings.select("partition", F.col("datetimeMs").alias("high"), F.col("timestamp").alias("heard"))
    return progress.unionByName(new).groupBy("partition").agg(F.max("high").alias("high"), F.max("heard").alias("heard"))


def scan_marks(own: np.ndarray, event: np.ndarray, arrival: np.ndarray, high: np.ndarray, heard: np.ndarray, timeout: int) -> np.ndarray:
    """The mark after each reading; ``own`` is its partition's place in ``high`` and ``heard``, which are updated.

    Times are in microseconds.
    """
    marks = np.empty(len(own), np.int64)
    rows = max(1, _CELLS // len(high))
    for start in range(0, len(own), rows):
        part = slice(start, start + rows)
        at = np.arange(len(own[part]))
        reached, latest = (np.full((len(at), len(high)), _NEVER) for _ in range(2))
        reached[at, own[part]], latest[at, own[part]] = event[part], arrival[part]
        reached[0], latest[0] = np.maximum(reached[0], high), np.maximum(latest[0], heard)
        np.maximum.accumulate(reached, out=reached)
        np.maximum.accumulate(latest, out=latest)
        silent = arrival[part, None] - latest > timeout
        marks[part] = np.where(silent, _FOREVER, reached).min(axis=1)
        high[:], heard[:] = reached[-1], latest[-1]
    return marks


def with_marks(readings: DataFrame, progress: DataFrame, timeout_seconds: int) -> DataFrame:
    """Add ``mark``, in microseconds, and ``passed``, the greatest mark of the readings before (null for the first).

    ``readings`` follow on those that ``progress`` sums up.
    """
    ordered = readings.repartitionByRange(*ARRIVAL).sortWithinPartitions(*ARRIVAL)
    ordered = ordered.withColumn("range", F.spark_partition_id()).checkpoint()
    times = lambda high, heard: (F.max(F.unix_micros(high)).alias("high"), F.max(F.unix_micros(heard)).alias("heard"))
    by_range = ordered.groupBy("range", "partition").agg(*times("datetimeMs", "timestamp"))
    earlier = progress.groupBy("partition").agg(*times("high", "heard")).select(F.lit(-1), "*")
    # One row for each range and topic partition, however many readings there are.
    known = np.array(earlier.union(by_range).collect(), np.int64).reshape(-1, 4)
    partitions, place = np.unique(known[:, 1], return_inverse=True)

    def scan(batches):
        high = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if high is None:
                high, heard = np.full((2, len(partitions)), _NEVER)
                before = known[:, 0] < batch.column("range")[0].as_py()
                np.maximum.at(high, place[before], known[before, 2])
                np.maximum.at(heard, place[before], known[before, 3])
                greatest = _NEVER
            times = lambda name: batch.column(name).cast(pa.int64()).to_numpy()
            own = np.searchsorted(partitions, batch.column("partition").to_numpy())
            marks = scan_marks(own, times("datetimeMs"), times("timestamp"), high, heard, timeout_seconds * 1_000_000)
            passed = np.maximum.accumulate(np.concatenate([[greatest], marks]))
            greatest = passed[-1]
            passed = pa.array(passed[:-1], mask=passed[:-1] == _NEVER)
            yield batch.append_column("mark", pa.array(marks)).append_column("passed", passed)

    schema = StructType([*ordered.schema, StructField("mark", LongType()), StructField("passed", LongType())])
    scanned = ordered.mapInArrow(scan, schema).checkpoint()
    ranges_before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.groupBy("range").agg(F.max("mark").alias("_reached"))
    carried = carried.select("range", F.max("_reached").over(ranges_before).alias("_carried"))
    return scanned.join(carried, "range").withColumn("passed", F.greatest("passed", "_carried")).drop("range", "_carried")

"""Change flags on the reading topic as it streams, corrected when older readings arrive.

Each reading is flagged at once against the reading before it in arrival order
``(timestamp, partition, offset)``.  Topic partitions run ahead of each other, and
append times can go back even within one, so a later batch can hold a reading that
belongs between two flagged ones.  Then the sensor's readings from there on are
flagged again, and those whose flag is different now are written as corrections.  The
flags read back are those of the batch operator, wherever the stream was cut.

State is each sensor's latest reading.  Older ones are looked up in the flags written
so far: a batch's files cover a short time, so their statistics pass over all but
those near the late reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators.changes import flag_changes
from thermoflow.sources.tables import spread_for_parsing
from thermoflow.sources.topic import decode_readings, valid_readings
from thermoflow.streaming.state import OldVersions, read_additions, read_version, write_batch

READING = "partition int, offset long, timestamp timestamp, sensorId int, temperature float"
FLAGGED = f"{READING}, changed boolean"
_COLUMNS = [column.split()[0] for column in READING.split(", ")]

# How far back a sensor's previous reading is looked for, step by step; None is to the start.
LOOK_BACK = (dt.timedelta(hours=1), dt.timedelta(days=2), None)


def arrival() -> Column:
    return F.struct("timestamp", "partition", "offset")


def latest_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensorId").agg(F.max_by(F.struct(*_COLUMNS), arrival()).alias("reading")).select("reading.*")


def with_corrections(changes: DataFrame, corrections: DataFrame) -> DataFrame:
    """Flags with the last correction of each reading applied; both have a ``batch``."""
    corrected = corrections.groupBy("partition", "offset").agg(F.max_by("changed", "batch").alias("corrected"))
    flags = changes.join(corrected, ["partition", "offset"], "left").withColumn("changed", F.coalesce("corrected", "changed"))
    return flags.drop("corrected", "batch")


def readings_before(flagged: DataFrame, first_late: DataFrame) -> DataFrame:
    """Each sensor's last flagged reading before ``first`` (sensorId, first), where it has one."""
    earliest = first_late.agg(F.min("first.timestamp")).first()[0]
    found = flagged.limit(0).select(_COLUMNS)
    for span in LOOK_BACK:
        missing = first_late.join(found, "sensorId", "left_anti")
        if missing.isEmpty():
            break
        near = flagged if span is None else flagged.where(F.col("timestamp") >= F.lit(earliest - span))
        before = near.join(missing, "sensorId").where(arrival() < F.col("first"))
        found = found.unionByName(latest_readings(before.select(_COLUMNS))).checkpoint()
    return found


class ChangeFlagger:
    """``foreachBatch`` function: writes a batch's flags, and corrections of earlier ones."""

    def __init__(self, registry_path: str, state_root: str, out: str):
        self.registry_path = registry_path
        self.state_root = state_root
        self.out = out
        self.old_versions = OldVersions()

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark, root = records.sparkSession, self.state_root
        decoded = decode_readings(spread_for_parsing(records), spark.read.parquet(self.registry_path))
        new = valid_readings(decoded).select(*_COLUMNS).checkpoint()
        before = read_version(spark, root, "last", batch_id, READING)
        version = write_batch(latest_readings(before.unionByName(new)), root, "last", batch_id)

        last = before.select("sensorId", arrival().alias("last"))
        late = new.join(last, "sensorId").where(arrival() < F.col("last"))
        first_late = late.groupBy("sensorId").agg(F.min(arrival()).alias("first")).checkpoint()
        again = spark.createDataFrame([], FLAGGED)
        if not first_late.isEmpty():
            flagged = self._flags_before(spark, batch_id)
            earliest = first_late.agg(F.min("first.timestamp")).first()[0]
            since = flagged.where(F.col("timestamp") >= F.lit(earliest)).join(first_late, "sensorId")
            again = since.where(arrival() > F.col("first")).select(*_COLUMNS, "changed").checkpoint()
            before = before.join(first_late, "sensorId", "left_anti").unionByName(readings_before(flagged, first_late))

        rows = new.withColumn("was", F.lit(None).cast("boolean")).unionByName(again.withColumnRenamed("changed", "was"))
        flags = flag_changes(rows, ["sensorId"], "timestamp", ["partition", "offset"], "temperature", before=before).checkpoint()
        write_batch(flags.where("was is null").select(*_COLUMNS, "changed"), self.out, "changes", batch_id)
        write_batch(flags.where("was <> changed").select(*_COLUMNS, "changed"), self.out, "corrections", batch_id)
        self.old_versions.remove_before(spark, batch_id, [version])

    def _flags_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All flags as the earlier batches left them."""
        earlier = [read_additions(spark, self.out, name, batch_id, FLAGGED) for name in ("changes", "corrections")]
        return with_corrections(*earlier)


def start_change_stream(records: DataFrame, registry_path: str, checkpoint: str, out: str, trigger: dict | None = None):
    """Start flagging a stream of topic records (the Kafka source's columns); ``flagged_readings`` reads the result."""
    writer = ChangeFlagger(registry_path, f"{checkpoint}/state", out)
    query = records.writeStream.foreachBatch(writer).option("checkpointLocation", f"{checkpoint}/offsets")
    return (query.trigger(**trigger) if trigger else query).start()


def flagged_readings(spark: SparkSession, out: str) -> DataFrame:
    """Every reading with its flag as it is now."""
    changes, corrections = (spark.read.schema(f"{FLAGGED}, batch int").parquet(f"{out}/{name}") for name in ("changes", "corrections"))
    return with_corrections(changes, corrections).select("partition", "offset", "sensorId", "temperature", "changed")

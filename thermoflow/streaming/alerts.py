"""Overheating alerts on the reading topic as it streams, corrected when readings arrive late.

An alert is reported while it is still open.  Each batch works out the alerts of its
sensors again, from the alert that the batch's earliest reading falls into, and reports
those that are new or different; alerts that late readings have moved or joined to
another are withdrawn.  The alerts read back are those of the batch operator, wherever
the stream was cut.

State is the readings so far, in files whose statistics pass over older times, and
the reports themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators.reports import overheating_alerts
from thermoflow.sources.tables import spread_for_parsing
from thermoflow.sources.topic import decode_readings, valid_readings
from thermoflow.streaming.state import read_additions, write_batch

READING = "sensorId int, datetimeMs timestamp, temperature float"
REPORT = "sensorId int, started timestamp, ended timestamp, peak float, withdrawn boolean"
ALERT = ["sensorId", "started", "ended", "peak"]


def standing(reports: DataFrame) -> DataFrame:
    """The alerts as their last reports left them; ``reports`` have a ``batch``."""
    last = F.max_by(F.struct("ended", "peak", "withdrawn"), "batch").alias("last")
    return reports.groupBy("sensorId", "started").agg(last).select("sensorId", "started", "last.*").where("not withdrawn").select(ALERT)


class AlertReporter:
    """``foreachBatch`` function: reports the alerts that a batch's readings open, close or change."""

    def __init__(self, registry_path: str, state_root: str, out: str):
        self.registry_path = registry_path
        self.state_root = state_root
        self.out = out

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        decoded = decode_readings(spread_for_parsing(records), spark.read.parquet(self.registry_path))
        temperature = F.max("temperature").alias("temperature")
        new = valid_readings(decoded).where(~F.isnan("temperature")).groupBy("sensorId", "datetimeMs").agg(temperature).checkpoint()
        write_batch(new.sortWithinPartitions("datetimeMs"), self.state_root, "readings", batch_id)

        # A sensor's alerts change from its earliest new reading on, or from the start of the alert this falls into.
        earliest = new.groupBy("sensorId").agg(F.min("datetimeMs").alias("earliest"))
        reports = read_additions(spark, self.out, "alerts", batch_id, REPORT).join(earliest, "sensorId", "left_semi")
        alerts = standing(reports).join(earliest, "sensorId").checkpoint()
        reached = alerts.where("started <= earliest and (ended is null or ended >= earliest)").select("sensorId", "started")
        since = earliest.join(reached, "sensorId", "left").select("sensorId", F.coalesce("started", "earliest").alias("since")).checkpoint()
        first = since.agg(F.min("since")).first()[0]
        readings = new
        if first is not None:
            earlier = read_additions(spark, self.state_root, "readings", batch_id, READING).where(F.col("datetimeMs") >= F.lit(first))
            again = earlier.join(since, "sensorId").where("datetimeMs >= since")
            readings = new.unionByName(again.select(*new.columns))

        was = alerts.join(since, "sensorId").where("started >= since").select("sensorId", "started", F.struct("ended", "peak").alias("was"))
        now = overheating_alerts(readings).select("sensorId", "started", F.struct("ended", "peak").alias("now"))
        changed = now.join(was, ["sensorId", "started"], "full").where(~F.col("now").eqNullSafe(F.col("was")))
        reports = changed.withColumn("withdrawn", F.col("now").isNull()).select("sensorId", "started", "now.*", "withdrawn")
        write_batch(reports, self.out, "alerts", batch_id)


def start_alert_stream(records: DataFrame, registry_path: str, checkpoint: str, out: str, trigger: dict | None = None):
    """Start watching a stream of topic records (the Kafka source's columns); ``current_alerts`` reads the result."""
    writer = AlertReporter(registry_path, f"{checkpoint}/state", out)
    query = records.writeStream.foreachBatch(writer).option("checkpointLocation", f"{checkpoint}/offsets")
    return (query.trigger(**trigger) if trigger else query).start()


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert as it stands now: ``sensorId, started, ended, peak``."""
    return standing(spark.read.schema(f"{REPORT}, batch int").parquet(f"{out}/alerts"))

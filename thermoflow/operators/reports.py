"""Reports for people who look after the sensors: daily summaries, lost data, outages, overheating, batteries and false values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.text import utc_day
from thermoflow.operators.averages import WINDOW_SECONDS, window_start
from thermoflow.operators.ordered_log import consecutive_pairs, with_neighbours
from thermoflow.sources.device import usable
from thermoflow.sources.line_protocol import series_key

RED_FROM = 80.0
# The furthest time from the epoch whose nanoseconds fit in a long.
MOST_MICROS = ((1 << 63) - 1) // 1000
DAY_SECONDS = 86_400
DAY_NS = DAY_SECONDS * 1_000_000_000
# A poll is compared with this many polls on either side, and may differ from their median by this much (0.01 °C).
SPIKE_REACH = 3
SPIKE_FROM = 1000


def daily_sensor_report(readings: DataFrame) -> DataFrame:
    """How cold, warm and often too hot each sensor was on each UTC day.

    ``readings`` are valid topic readings with their record columns.  Readings that
    agree in name, sensor, temperature and time are one reading sent again and
    count once; NaN temperatures don't count.  A sensor that was renamed during the
    day goes by the name of its latest reading.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    once = (
        readings.where(~F.isnan("temperature"))
        .groupBy("name", "sensorId", "temperature", "datetimeMs")
        .agg(F.max(arrival).alias("arrival"))
    )
    return once.groupBy("sensorId", utc_day(F.col("datetimeMs")).alias("day")).agg(
        F.max_by("name", F.struct("datetimeMs", "arrival")).alias("name"),
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
        F.avg(F.col("temperature").cast("double")).alias("mean"),
        F.count_if(F.col("temperature") >= RED_FROM).alias("red"),
    )


def compare_averages(readings: DataFrame, points: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each sensor's window averages from the topic beside those from the bucket.

    ``readings`` are valid topic readings, ``points`` temperature points whose
    ``type`` tag names the sensor; points with another tag are left out.  A window
    that only one side has data for shows 0 and null on the other.
    """
    from_topic = readings.select(
        F.col("sensorId").alias("sensor_id"),
        window_start("datetimeMs", seconds).alias("window_start"),
        F.col("temperature").cast("double").alias("topic"),
        F.lit(None).cast("double").alias("bucket"),
    )
    tag = F.try_element_at("tags", F.lit("type"))
    sensor = tag.try_cast("int")
    # In whole nanoseconds: a double would move points close to a window's end into the next one.
    window_ns = F.col("time_ns") - F.pmod("time_ns", F.lit(seconds * 1_000_000_000))
    from_bucket = points.where(sensor.cast("string") == tag).select(
        sensor.alias("sensor_id"),
        F.timestamp_micros(F.call_function("div", window_ns, F.lit(1000))).alias("window_start"),
        F.lit(None).cast("double").alias("topic"),
        F.col("value").alias("bucket"),
    )
    # One grouping over both sides needs no join, and adds up before its shuffle.
    return from_topic.unionByName(from_bucket).groupBy("sensor_id", "window_start").agg(
        F.count("topic").alias("topic_n"),
        F.avg("topic").alias("topic_mean"),
        F.count("bucket").alias("bucket_n"),
        F.avg("bucket").alias("bucket_mean"),
    )


def missing_points(readings: DataFrame, points: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Gauge points for the windows in which the topic has a sensor's readings and the bucket has nothing.

    One point for each sensor and event time, with the value that arrived last.  NaN
    and times beyond what nanoseconds in a long can tell give none.
    """
    averages = compare_averages(readings, points, seconds)
    holes = averages.where("topic_n > 0 and bucket_n = 0").select(F.col("sensor_id").alias("sensorId"), "window_start")
    micros = F.unix_micros("datetimeMs")
    usable_readings = readings.where(~F.isnan("temperature") & micros.between(-MOST_MICROS, MOST_MICROS))
    in_holes = usable_readings.withColumn("window_start", window_start("datetimeMs", seconds)).join(holes, ["sensorId", "window_start"], "left_semi")
    value = F.max_by(F.col("temperature").cast("double"), F.struct("timestamp", "partition", "offset")).alias("value")
    sensor = F.col("sensorId").cast("string")
    tags = F.create_map(F.lit("host"), sensor, F.lit("metric_type"), F.lit("gauge"), F.lit("type"), sensor)
    return in_holes.groupBy("sensorId", "datetimeMs").agg(value).select(
        F.lit("temp_sensor_reading").alias("measurement"),
        tags.alias("tags"),
        series_key(tags).alias("series"),
        F.lit("value").alias("field"),
        "value",
        F.col("datetimeMs").alias("time"),
        (micros * 1000).alias("time_ns"),
        utc_day(F.col("datetimeMs")).alias("day"),
    )


def outages(polls: DataFrame) -> DataFrame:
    """Spells in which a device kept polling a sensor without getting a usable temperature.

    ``polls`` are parsed, distinct polls.  Runs of equal polls are found within
    each hour first and then joined across hours, so that no sensor's whole
    history is sorted in one task.
    """
    sensor = ["device", "sensor_id"]
    reason = F.coalesce("reject_reason", F.lit("no_reading")).alias("cause")
    single = polls.select(
        *sensor,
        window_start("polled_at", 3600).alias("hour"),
        usable(polls).alias("usable"),
        F.struct("polled_at", "seq", reason).alias("first"),
        F.lit(1).cast("long").alias("polls"),
    )
    total = F.sum("polls").alias("polls")
    runs = _join_runs(_join_runs(single, [*sensor, "hour"], "usable", total), sensor, "usable", total)
    following = F.lead("first.polled_at").over(Window.partitionBy(*sensor).orderBy("first"))
    return runs.withColumn("ended", following).where("not usable").select(
        F.col("first.seq").alias("first_seq"), *sensor, F.col("first.polled_at").alias("started"), "ended", "polls", "first.cause"
    )


def _join_runs(runs: DataFrame, keys: list[str], alike: str, total: Column) -> DataFrame:
    """Neighbouring runs of the same keys, in order of their ``first``, made one where they agree in ``alike``."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    begins = F.coalesce(F.col(alike) != F.lag(alike).over(in_order), F.lit(True))
    numbered = runs.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return numbered.groupBy(*keys, "run", alike).agg(F.min("first").alias("first"), total).drop("run")


def overheating_alerts(readings: DataFrame, red_from: float = RED_FROM) -> DataFrame:
    """Each unbroken run of a sensor's readings at or above ``red_from``, in event time.

    ``ended`` is the time of the reading that ended it, null while it is open.  Readings
    of one sensor and instant are one, with the highest of their temperatures; NaN is none.
    Runs are joined across hours like those of ``outages``.
    """
    instants = readings.where(~F.isnan("temperature")).groupBy("sensorId", "datetimeMs").agg(F.max("temperature").alias("peak"))
    single = instants.select(
        "sensorId",
        window_start("datetimeMs", 3600).alias("hour"),
        (F.col("peak") >= red_from).alias("hot"),
        F.col("datetimeMs").alias("first"),
        "peak",
    )
    peak = F.max("peak").alias("peak")
    runs = _join_runs(_join_runs(single, ["sensorId", "hour"], "hot", peak), ["sensorId"], "hot", peak)
    following = F.lead("first").over(Window.partitionBy("sensorId").orderBy("first"))
    return runs.withColumn("ended", following).where("hot").select("sensorId", F.col("first").alias("started"), "ended", "peak")


def temperature_spikes(polls: DataFrame) -> DataFrame:
    """Polls whose temperature lies more than 10 °C from the median of the polls around them.

    ``polls`` are parsed, distinct polls; those without a usable temperature play no part.
    """
    values = polls.where(usable(polls)).select(
        "seq", "device", "sensor_id", "polled_at", "raw", F.col("raw").cast("double").alias("value")
    )
    day = window_start("polled_at", DAY_SECONDS)
    near = with_neighbours(values, ["device", "sensor_id"], day, ["polled_at", "seq"], "value", SPIKE_REACH)
    ordered, count = F.sort_array("neighbours"), F.size("neighbours")
    # The two middle values, which are the same one if their number is odd.
    middle = [F.get(ordered, F.call_function("div", n, F.lit(2)).cast("int")) for n in (count - 1, count)]
    expected = near.where(count > 0).withColumn("expected", (middle[0] + middle[1]) / 2)
    return expected.where(F.abs(F.col("value") - F.col("expected")) > SPIKE_FROM).drop("value", "neighbours")


def battery_forecast(points: DataFrame) -> DataFrame:
    """When each battery runs empty, by the straight line through its levels since it was last changed.

    A level above the one before it means a new battery.  ``days_left`` counts from the
    latest point; it is null if the level has not moved and 0 if the line is below 0 already.
    """
    finite = F.abs("value") < float("inf")
    levels = points.where((F.col("measurement") == "sensor_battery") & (F.col("field") == "level") & finite).select(
        "series", "time_ns", "value", F.try_element_at("tags", F.lit("host")).alias("host")
    )
    steps = consecutive_pairs(levels.withColumn("point", F.struct("value", "time_ns")), ["series"], "time_ns", "point", DAY_NS)
    changed_ns = F.max(F.when(F.col("next_value.value") > F.col("prev_value.value"), F.col("next_value.time_ns")))
    # A series with a single point has no step and stays without a row here.
    first = steps.groupBy("series").agg(F.coalesce(changed_ns, F.min("prev_value.time_ns")).alias("first_ns"))
    counted = levels.join(first, "series", "left").where("first_ns is null or time_ns >= first_ns")
    # Decimals, since the distance of two longs may not fit in one.
    days = (F.col("time_ns").cast("decimal(20,0)") - F.col("first_ns")).cast("double") / DAY_NS
    lines = counted.withColumn("days", days).groupBy("series").agg(
        F.max_by(F.struct("host", F.col("value").alias("level")), "time_ns").alias("latest"),
        F.min("time_ns").alias("since_ns"),
        F.max("days").alias("latest_days"),
        F.when(F.min("value") < F.max("value"), F.regr_slope("value", "days")).alias("slope"),
        F.avg("days").alias("mean_days"),
        F.avg("value").alias("mean_level"),
    )
    left = F.col("mean_days") - F.try_divide("mean_level", "slope") - F.col("latest_days")
    # greatest() passes over null, which must stay null.
    return lines.select("series", "latest.*", "since_ns", F.when(left.isNotNull(), F.greatest(left, F.lit(0.0))).alias("days_left"))

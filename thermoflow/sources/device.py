"""Landed device responses: one HTTP response per sensor poll.

A response body should be a JSON object with ``state.temperature``, an integer in
hundredths of a degree Celsius.  The body is parsed once into a VARIANT, so
white space, key order and extra fields do not matter and only the one value is
extracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.bind import fence
from thermoflow.functions.text import parse_json_object

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_responses(polls: DataFrame) -> DataFrame:
    """Add ``raw``, ``has_key`` and ``reject_reason`` to each landed poll; the body is dropped.

    * ``raw``: the integer at ``state.temperature``; null when absent, JSON null,
      or not an integer.
    * ``has_key``: the body is a JSON object whose ``state`` object holds a
      ``temperature`` key, even with a null value.
    * ``reject_reason``: ``bad_status`` (status not 200), else ``bad_json`` (body
      null or not a JSON object), else ``no_temperature`` (no such key), else null.
    """
    # An object that repeats a key is still one; its last value counts.
    polls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = parse_json_object(F.col("body"))
    parsed = polls.withColumns(
        {
            "_is_object": doc.isNotNull(),
            "_temp": F.try_variant_get(doc, "$.state.temperature", "variant"),
        }
    )
    temp = F.col("_temp")
    raw = F.when(
        F.schema_of_variant(temp).isin(*_INTEGER_TYPES), F.try_variant_get(temp, "$", "int")
    )
    has_key = F.col("_is_object") & temp.isNotNull()
    reason = (
        F.when(F.col("status") != 200, F.lit("bad_status"))
        .when(~F.col("_is_object"), F.lit("bad_json"))
        .when(~has_key, F.lit("no_temperature"))
    )
    return fence(
        parsed.withColumns({"raw": raw, "has_key": has_key})
        .withColumn("reject_reason", reason)
        .drop("body", "_is_object", "_temp")
    )


def distinct_polls(parsed: DataFrame) -> DataFrame:
    """One row per poll ``seq``; rows landed twice are identical copies.

    The rows are clustered on ``(device, cycle)`` first, so the duplicate check
    and every later per-cycle window share a single shuffle.  Duplicates are
    rare, so a map-side combine would not shrink the data anyway.
    """
    return parsed.repartition("device", "cycle").dropDuplicates(["device", "cycle", "seq"])


def usable(parsed: DataFrame):
    """Column: the poll carries a temperature that can be published."""
    return F.col("reject_reason").isNull() & F.col("raw").isNotNull() & (F.col("raw") != 0)

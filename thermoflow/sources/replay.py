"""JSON-lines reading files for bulk replay into the reading topic.

A good line is one JSON object ``{"name", "sensorId", "temperature",
"datetimeMs"}`` (extra keys ignored).  Lines are parsed once into a VARIANT and
each field's JSON type is checked, so key order and white space do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.bind import fence
from thermoflow.functions.text import parse_json_object

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FIELDS = ["name", "sensorId", "temperature", "datetimeMs"]


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("FLOAT", "DOUBLE")


def parse_replay_lines(lines: DataFrame) -> DataFrame:
    """Classify landed lines (``file, line_no, line``) and decode the valid ones.

    Blank lines and ``#`` comments are skipped.  The rest get ``reject_reason``:
    ``bad_json`` (not a JSON object), ``missing_field`` or ``bad_type`` (name
    not a string, sensorId not an integer, temperature or datetimeMs not a
    number), else null with ``name`` as given, ``sensorId``, ``temperature``
    narrowed to float and ``datetimeMs`` truncated to whole milliseconds.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    kept = lines.withColumn("_text", text).where(
        F.col("_text").isNotNull() & (F.col("_text") != "") & ~F.col("_text").startswith("#")
    )
    doc = parse_json_object(F.col("_text"))
    staged = kept.withColumns({"_doc": doc, "_object": doc.isNotNull()})
    staged = staged.withColumns(
        {f"_v_{f}": F.try_variant_get(F.col("_doc"), f"$.{f}", "variant") for f in _FIELDS}
    ).withColumns({f"_k_{f}": F.schema_of_variant(F.col(f"_v_{f}")) for f in _FIELDS})
    missing = F.lit(False)
    for f in _FIELDS:
        missing = missing | F.col(f"_v_{f}").isNull()
    ms = F.coalesce(
        F.try_variant_get(F.col("_v_datetimeMs"), "$", "decimal(38,6)").try_cast("long"),
        F.try_variant_get(F.col("_v_datetimeMs"), "$", "double").try_cast("long"),
    )
    staged = staged.withColumn("_ms", ms)
    # Instants beyond Spark's microsecond range cannot be represented.
    ms_limit = 9_223_372_036_854_775
    well_typed = (
        F.col("_ms").between(-ms_limit, ms_limit)
        & (F.col("_k_name") == "STRING")
        & F.col("_k_sensorId").isin(*_INTEGER_TYPES)
        & F.try_variant_get(F.col("_v_sensorId"), "$", "int").isNotNull()
        & _is_number(F.col("_k_temperature"))
        & _is_number(F.col("_k_datetimeMs"))
    )
    reason = (
        F.when(~F.col("_object"), F.lit("bad_json"))
        .when(missing, F.lit("missing_field"))
        .when(~F.coalesce(well_typed, F.lit(False)), F.lit("bad_type"))
    )
    ok = F.col("reject_reason").isNull()
    parsed = staged.withColumn("reject_reason", reason).withColumns(
        {
            "name": F.when(ok, F.try_variant_get(F.col("_v_name"), "$", "string")),
            "sensorId": F.when(ok, F.try_variant_get(F.col("_v_sensorId"), "$", "int")),
            "temperature": F.when(ok, F.try_variant_get(F.col("_v_temperature"), "$", "double").cast("float")),
            "datetimeMs": F.when(ok, F.timestamp_millis(F.col("_ms"))),
        }
    )
    return fence(parsed.drop(*[c for c in parsed.columns if c.startswith("_")]))

"""Change flags: does a value differ from the previous value of the same key?

The previous value is defined by an order (arrival or poll order), so the natural
plan is ``lag`` over ``Window.partitionBy(key)``.  One sensor can produce a large
share of all readings, which would put that share into one task.  Instead each
key's sequence is cut into time chunks: ``lag`` runs inside a chunk, and the
first row of a chunk takes the last value of the key's previous chunk from a
small per-chunk table.  The big side is shuffled once, on ``(key, chunk)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600


def flag_changes(
    rows: DataFrame,
    key_cols: list[str],
    time_col: str,
    tiebreak_cols: list[str],
    value_col: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    before: DataFrame | None = None,
) -> DataFrame:
    """Add ``changed`` to every row; none is removed.

    Rows of each key are ordered by ``time_col`` then ``tiebreak_cols``.
    ``changed`` is true when the value differs from the previous row's value;
    the first row of a key is compared with its value in ``before`` (key columns
    and ``value_col``) or else with 0.0, and NaN always counts as changed.
    ``value_col`` must not be null.
    """
    micros = F.unix_micros(F.col(time_col))
    chunk_us = F.lit(chunk_seconds * 1_000_000)
    chunk = F.call_function("div", micros - F.pmod(micros, chunk_us), chunk_us)
    return flag_in_chunks(rows, key_cols, chunk, [time_col, *tiebreak_cols], value_col, before)


def flag_in_chunks(
    rows: DataFrame, key_cols: list[str], chunk: Column, order_cols: list[str], value_col: str, before: DataFrame | None = None
) -> DataFrame:
    """``flag_changes`` for any order; ``chunk`` cuts it into numbered stretches that ascend with it."""
    value_type = rows.schema[value_col].dataType
    chunked = rows.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*key_cols, "_chunk").orderBy(*order_cols)
    with_prev = chunked.withColumns(
        {
            "_prev": F.lag(value_col).over(in_chunk),
            "_is_last": F.lead(F.lit(1)).over(in_chunk).isNull(),
        }
    )
    chunk_last = with_prev.where("_is_last").select(*key_cols, "_chunk", F.col(value_col).alias("_last"))
    across = Window.partitionBy(*key_cols).orderBy("_chunk")
    carried = chunk_last.select(*key_cols, "_chunk", F.lag("_last").over(across).alias("_carry"))
    if before is not None:
        known = before.select(*key_cols, F.col(value_col).alias("_before"))
        carried = carried.join(known, key_cols, "left").withColumn("_carry", F.coalesce("_carry", "_before")).drop("_before")
    joined = with_prev.join(carried, [*key_cols, "_chunk"], "left")
    value = F.col(value_col)
    prev = F.coalesce(F.col("_prev"), F.col("_carry"), F.lit(0.0).cast(value_type))
    return joined.withColumn("changed", F.isnan(value) | (value != prev)).drop("_chunk", "_prev", "_is_last", "_carry")

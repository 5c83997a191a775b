"""Order-dependent scans over append-only logs, split so that no log is one task.

A topic partition is an ordered log, and rules such as "the greatest event time
seen earlier in this partition" are naturally a running aggregate over the whole
log.  A plain ``Window.partitionBy(log)`` puts each log into a single task, and a
hot partition can hold a large share of all rows.  These helpers cut every log
into fixed ranges of its order key (offset buckets), aggregate each range, carry
the aggregate across ranges on the small per-range table, and finish inside each
range.  The per-range table has ``rows / bucket_width`` rows, so it stays small
next to the data, and the big side is shuffled once, on ``(log, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of an offset range.  About a million records per range keeps each
# finishing task bounded while the per-range table stays tiny.
DEFAULT_BUCKET_WIDTH = 1 << 20


def order_bucket(order_col: str, bucket_width: int) -> Column:
    return F.expr(f"({order_col} - pmod({order_col}, {int(bucket_width)})) div {int(bucket_width)}")


def with_prior_max(
    df: DataFrame,
    log_keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over earlier rows of the same log.

    "Earlier" means a lower ``order_col`` within the same ``log_keys``; the
    first row of a log gets null.  Rows must have distinct order values per log.
    """
    # One exchange on (log, range) feeds the per-range maxima, the join back and
    # the finishing window, so the input is computed and shuffled once.
    bucketed = df.withColumn("_bucket", order_bucket(order_col, bucket_width)).repartition(*log_keys, "_bucket")
    per_bucket = bucketed.groupBy(*log_keys, "_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*log_keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*log_keys, "_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_carried"))
    joined = bucketed.join(carried, [*log_keys, "_bucket"], "left")
    earlier_rows = (
        Window.partitionBy(*log_keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return joined.withColumn(out_col, F.greatest(F.col("_carried"), F.max(value_col).over(earlier_rows))).drop(
        "_bucket", "_carried"
    )


def consecutive_pairs(
    df: DataFrame,
    log_keys: list[str],
    order_col: str,
    value_col: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Every pair of consecutive rows of each log, as ``log_keys, prev_value, next_value``.

    Pairs inside a range come from a window over that range; pairs that straddle
    two ranges come from the first and last rows of each range, matched on the
    small per-range table.
    """
    bucketed = (
        df.select(*log_keys, order_col, value_col)
        .withColumn("_bucket", order_bucket(order_col, bucket_width))
        .repartition(*log_keys, "_bucket")
    )
    in_range = Window.partitionBy(*log_keys, "_bucket").orderBy(order_col)
    inside = (
        bucketed.withColumns(
            {"prev_value": F.lag(value_col).over(in_range), "_has_prev": F.lag(order_col).over(in_range).isNotNull()}
        )
        .where("_has_prev")
        .select(*log_keys, "prev_value", F.col(value_col).alias("next_value"))
    )
    ends = bucketed.groupBy(*log_keys, "_bucket").agg(
        F.min_by(value_col, order_col).alias("_first"), F.max_by(value_col, order_col).alias("_last")
    )
    across_ranges = Window.partitionBy(*log_keys).orderBy("_bucket")
    straddling = (
        ends.withColumn("prev_value", F.lag("_last").over(across_ranges))
        .withColumn("_has_prev", F.lag("_bucket").over(across_ranges).isNotNull())
        .where("_has_prev")
        .select(*log_keys, "prev_value", F.col("_first").alias("next_value"))
    )
    return inside.unionByName(straddling)


def with_neighbours(rows: DataFrame, keys: list[str], chunk: Column, order_cols: list[str], value_col: str, reach: int) -> DataFrame:
    """Add ``neighbours``: the values of up to ``reach`` rows directly before and after each row of its keys.

    ``chunk`` cuts the order into stretches that ascend with it.  Only the outer rows of a
    stretch lack neighbours there; they find them among the outer rows of all stretches,
    where their true neighbours still stand next to them.  Values must not be null.
    """

    def sides(*partition: str) -> tuple[Column, Column]:
        in_order = Window.partitionBy(*partition).orderBy(*order_cols)
        return tuple(F.collect_list(value_col).over(in_order.rowsBetween(*frame)) for frame in ((-reach, -1), (1, reach)))

    before, after = sides(*keys, "_chunk")
    near = rows.withColumn("_chunk", chunk).withColumns({"_before": before, "_after": after})
    full = {side: F.size(side) == reach for side in ("_before", "_after")}
    inner = full["_before"] & full["_after"]
    outer = near.where(~inner).withColumns(
        {side: F.when(full[side], F.col(side)).otherwise(found) for side, found in zip(full, sides(*keys))}
    )
    complete = near.where(inner).unionByName(outer)
    return complete.withColumn("neighbours", F.concat("_before", "_after")).drop("_chunk", "_before", "_after")

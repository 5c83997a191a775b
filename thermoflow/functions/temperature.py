"""Temperature unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_fahrenheit(raw: Column) -> Column:
    """Hundredths of a degree Celsius to degrees Fahrenheit, in double.

    Evaluated as ``raw / 100 * 1.8 + 32`` in that order with double operands, so
    results are bit-identical to the device poller's arithmetic (raw 2666 gives
    79.988, raw 1904 gives 66.27199999999999).
    """
    return raw.cast("double") / F.lit(100.0) * F.lit(1.8) + F.lit(32.0)

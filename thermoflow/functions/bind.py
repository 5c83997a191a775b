"""Binding a column expression to a name inside a larger expression.

Catalyst cannot share a sub-expression that appears in several branches of a
``CASE``, so a helper that refers to a costly value many times would compute it
many times per row.  ``let`` evaluates the value once and hands it to ``body``
as a lambda variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def let_struct(body: Callable[[Column], Column], **values: Column) -> Column:
    """``body(s)`` where ``s[name]`` holds each named value, all computed once per row."""
    return let(F.struct(*[v.alias(k) for k, v in values.items()]), body)


def fence(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row, ahead of later filters.

    Catalyst pushes a filter below the projections that define its columns by
    substituting their expressions, so a filter on a parse result would run
    the parse's regular expressions again for each reference.  Emitting the
    row through a one-element ``inline`` (a generator) stops that pushdown;
    columns the query does not use are still pruned.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))

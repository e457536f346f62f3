"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, keep: list, **exprs: Column) -> DataFrame:
    """Project ``keep`` plus ``exprs``, evaluating each expression exactly once per row.

    The optimizer substitutes projected expressions into later filters, so
    an expensive parse used by both a filter and the output would run
    several times.  Producing the values from a one-row generator keeps
    later filters above it, and each expression runs once.
    """
    parsed = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select(*keep, F.inline(F.array(parsed)))

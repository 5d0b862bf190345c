"""Running totals and extremes over ordered rows, for groups of any size.

A plain window puts a whole group in order within one task. Here rows are put
in order only within a block of their group (a minute of a user's events, say),
and earlier blocks count by one small row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def with_running(
    rows: DataFrame,
    name: str,
    how: str,
    value: Column,
    *,
    keys: list[str],
    position: str,
    block: Column,
    after: bool = False,
) -> DataFrame:
    """``rows`` with column ``name``: ``value`` combined over the rows before each one.

    ``how`` is ``"sum"``, ``"min"`` or ``"max"``. Rows of a group share their
    ``keys``, which mustn't be NULL, and no ``position``. ``block`` must never
    fall as ``position`` rises. With ``after``, the rows after each one count
    instead. Where no such row has a value, the result is NULL.
    """
    aggregate = _AGGREGATES[how]
    rows = rows.withColumn("_block", block).withColumn("_value", value)

    def others(column: str, within: list[str]) -> Window:
        order = F.desc(column) if after else F.asc(column)
        return Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    blocks = rows.groupBy(*keys, "_block").agg(aggregate("_value").alias("_value")).select(
        *keys, "_block", aggregate("_value").over(others("_block", keys)).alias("_beyond")
    )
    inside = rows.withColumn("_inside", aggregate("_value").over(others(position, [*keys, "_block"])))
    if how == "sum":
        both = F.coalesce(F.col("_inside") + F.col("_beyond"), "_inside", "_beyond")
    else:
        both = (F.least if how == "min" else F.greatest)("_inside", "_beyond")
    return inside.join(blocks, [*keys, "_block"]).withColumn(name, both).drop("_block", "_value", "_inside", "_beyond")

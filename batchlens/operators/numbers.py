"""Summaries of a list of numbers ``(reading_id, value)``.

Totals are added up as decimals and converted to double at the end. A
double sum depends on the order in which partitions are combined, so the
same input could give slightly different totals from run to run or after a
lost task is recomputed; a decimal sum gives the same total every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact type used for totals: 28 integer digits and 10 decimals.
TOTAL_DECIMAL = "decimal(38,10)"


def exact_total(c: Column | str) -> Column:
    """Sum of the non-null values, added as decimals; NULL when there are none.

    If any value is changed by the decimal type (too large, too small, NaN or
    infinite), or their sum doesn't fit it, the plain double sum is returned.
    """
    c = F.col(c) if isinstance(c, str) else c
    decimal = c.try_cast(TOTAL_DECIMAL)
    changed = F.count_if(c.isNotNull() & ~decimal.cast("double").eqNullSafe(c))
    return F.coalesce(F.when(changed == 0, F.try_sum(decimal)).cast("double"), F.sum(c))


def number_summary(numbers: DataFrame, value_col: str = "value") -> DataFrame:
    """Row count, total, and the count taken again as a sum of ones.

    Returns one row ``(value_count, value_total, ones_total)``; the two counts
    include rows whose value is NULL and are always equal, 0 for no rows.
    """
    return numbers.agg(
        F.count(F.lit(1)).alias("value_count"),
        exact_total(value_col).alias("value_total"),
        F.coalesce(F.sum(F.lit(1)), F.lit(0)).cast("bigint").alias("ones_total"),
    )


def number_roots(numbers: DataFrame, value_col: str = "value", key_col: str = "reading_id") -> DataFrame:
    """Every row with the square root of its value (NaN for a negative)."""
    return numbers.select(key_col, value_col, F.sqrt(value_col).alias("root"))


def number_stats(numbers: DataFrame, value_col: str = "value") -> DataFrame:
    """Counts, extremes, mean and sample standard deviation in one pass.

    Returns one row ``(value_count, null_count, min_value, max_value,
    mean_value, stddev_value)``; the mean divides the exact total by the
    count, the deviation uses divisor n-1 and is NULL for a single value.
    """
    v = F.col(value_col)
    n = F.count(v)
    return numbers.agg(
        n.alias("value_count"),
        F.count_if(v.isNull()).alias("null_count"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.try_divide(exact_total(v), F.when(n > 0, n).cast("double")).alias("mean_value"),
        F.stddev_samp(v).alias("stddev_value"),
    )

"""Jobs over the number list ``readings`` in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import numbers
from batchlens.sources.tables import read_table


def number_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total all readings, and count them again as a sum of ones."""
    return numbers.number_summary(read_table(spark, tables_dir, "readings"))


NUMBER_SUMMARY_SQL = """
SELECT count(*) AS value_count,
       CAST(sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) AS value_total,
       CAST(sum(1) AS BIGINT) AS ones_total
FROM readings
"""


def number_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its square root."""
    return numbers.number_roots(read_table(spark, tables_dir, "readings"))


NUMBER_ROOTS_SQL = """
SELECT reading_id, value,
       CASE WHEN value < 0 THEN CAST('NaN' AS DOUBLE) ELSE sqrt(value) END AS root
FROM readings
"""


def number_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, extremes, mean and sample deviation of the readings."""
    return numbers.number_stats(read_table(spark, tables_dir, "readings"))


NUMBER_STATS_SQL = """
SELECT count(value) AS value_count,
       count(*) - count(value) AS null_count,
       min(value) AS min_value,
       max(value) AS max_value,
       CAST(sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) / count(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM readings
"""

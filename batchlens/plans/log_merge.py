"""Keep a log table split by month up to date as batches arrive.

Records arrive late and more than once. Taking in a batch merges it with the
months it touches and writes only those anew; all other months' files stay as
they are. The table holds each record once, with the first and last time it
arrived, so taking in a batch again, or batches in another order, changes
nothing.

A month's new files go to a folder of their own, and a commit then names it as
the month's current one. A batch that fails half-way is never seen, and older
versions stay until someone cleans them up. One batch is merged at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.logs import with_event_time

RECORD = ["level", "event_time", "host", "message"]
SCHEMA = "level string, event_time timestamp_ntz, host string, message string, first_arrived timestamp_ntz, last_arrived timestamp_ntz"
COMMITS = "number long, event_year int, event_month int, folder string"


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row for each record of ``rows``, which follow ``SCHEMA``."""
    return rows.groupBy(*RECORD).agg(
        F.min("first_arrived").alias("first_arrived"), F.max("last_arrived").alias("last_arrived")
    )


def current_months(spark: SparkSession, root: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The newest commit's number and the folder for each month of the table at ``root``."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{root}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = commits.groupBy("event_year", "event_month").agg(F.max(F.struct("number", "folder")).alias("newest"))
    return {(r.event_year, r.event_month): tuple(r.newest) for r in newest.collect()}


def _read(spark: SparkSession, root: str, months: dict[tuple[int, int], tuple[int, str]]) -> DataFrame:
    paths = [f"{root}/{folder}/event_year={year}/event_month={month}" for (year, month), (_, folder) in months.items()]
    return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)


def read_merged_logs(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root``: every record with its first and last arrival."""
    return _read(spark, root, current_months(spark, root))


def merge_log_batch(batch: DataFrame, root: str) -> list[tuple[int, int]]:
    """Take a ``batch`` of log records into the table at ``root``; returns the months it touched.

    Rows without a valid datetime are left out. A record is a distinct
    combination of level, event time, host and message; NULLs are equal.
    """
    spark = batch.sparkSession
    dated = with_event_time(batch).filter("event_time IS NOT NULL")
    month = [F.year("event_time").alias("event_year"), F.month("event_time").alias("event_month")]
    touched = [tuple(r) for r in dated.select(*month).distinct().collect()]
    if not touched:
        return []
    known = current_months(spark, root)
    before = _read(spark, root, {m: known[m] for m in touched if m in known})
    arrived = dated.select(*RECORD, F.col("arrived").alias("first_arrived"), F.col("arrived").alias("last_arrived"))
    folder = f"months/{uuid.uuid4().hex}"
    distinct_records(before.unionByName(arrived)).select("*", *month).hint("rebalance", "event_year", "event_month").write.mode(
        "errorifexists"
    ).partitionBy("event_year", "event_month").parquet(f"{root}/{folder}")
    number = 1 + max((n for n, _ in known.values()), default=0)
    spark.createDataFrame([(number, *m, folder) for m in touched], COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return sorted(touched)

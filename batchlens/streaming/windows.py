"""Event-time windows over a log stream, with a bound on lateness.

Records are counted per level in tumbling one-hour windows of their event
time. The watermark trails the latest event time seen by
``allowed_lateness``; a record older than the watermark is dropped, and a
window is written once the watermark passes its end, so the state holds only
the windows still open. Results go through Spark's Parquet file sink, which
commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.parsing import event_time


def hourly_level_windows(
    records: DataFrame, allowed_lateness: str = "2 hours", window: str = "1 hour"
) -> DataFrame:
    """Streaming ``(window_start, window_end, level, total)`` over log records.

    Records without a valid datetime have no event time and are skipped.
    Event times are logged without a zone and are read as UTC, so windows
    do not depend on the session time zone.
    """
    local = event_time("datetime")
    utc = F.make_timestamp(
        F.year(local), F.month(local), F.dayofmonth(local), F.hour(local), F.minute(local), F.second(local),
        F.lit("UTC"),
    )
    timed = records.withColumn("event_time", utc).filter(F.col("event_time").isNotNull())
    counts = (
        timed.withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", window).alias("w"), "level")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "level", "total"
    )


def start_hourly_level_windows(
    records: DataFrame,
    result_path: str,
    checkpoint: str,
    *,
    allowed_lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Append each closed window's counts to the Parquet table at ``result_path``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        hourly_level_windows(records, allowed_lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(result_path)
    )

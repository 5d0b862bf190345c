"""Streaming jobs: restarts never lose or double-count, results equal batch."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from batchlens.operators import logs
from batchlens.streaming import windows

LOG_SCHEMA = "level string, datetime string, host string, message string, arrived timestamp_ntz"


def _log_rows(n_hours: int = 30):
    rows = []
    for i in range(n_hours * 4):
        hour, minute = divmod(i * 15, 60)
        day = 1 + hour // 24
        level = ["INFO", "WARN", "ERROR", None][i % 4]
        rows.append((level, f"2016-3-{day} {hour % 24}:{minute}:0", "h.example", f"m{i}", None))
    rows += [("INFO", "n/a", None, "bad", None), ("WARN", "2016-02-30 10:00:00", None, "bad", None)]
    return rows


def _land(spark, rows, schema, folder, chunks):
    return spark.createDataFrame(rows, schema).randomSplit([1.0] * chunks, seed=3)


def _windows(spark, result):
    df = spark.read.parquet(result)
    return {(r.start, r.level): r.total for r in df.select(
        F.date_format("window_start", "yyyy-MM-dd HH:mm").alias("start"), "level", "total").collect()}


def test_hourly_windows_equal_batch_when_nothing_is_late(spark, scratch):
    rows = _log_rows(30)
    landing, result, cp = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/cp"
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(landing)
    windows.start_hourly_level_windows(stream, result, cp, allowed_lateness="1 hour").awaitTermination()
    got = _windows(spark, result)
    hours = Counter()
    for r in logs.with_event_time(spark.createDataFrame(rows, LOG_SCHEMA)).collect():
        if r.event_time is not None:
            hours[(r.event_time.strftime("%Y-%m-%d %H:00"), r.level)] += 1
    assert len(got) >= len(hours) - 8  # only the windows still open at the end are missing
    for key, total in got.items():
        assert hours[key] == total


def test_hourly_windows_drop_records_past_lateness(spark, scratch):
    early = [("INFO", f"2016-3-1 {h}:00:00", None, "on time", None) for h in range(10)]
    late = [("INFO", "2016-3-1 0:30:00", None, "too late", None), ("INFO", "2016-3-1 12:00:00", None, "later", None)]
    landing, result, cp = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/cp"
    for batch in (early, late):
        spark.createDataFrame(batch, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LOG_SCHEMA).parquet(landing)
        windows.start_hourly_level_windows(stream, result, cp, allowed_lateness="1 hour").awaitTermination()
    got = _windows(spark, result)
    assert got[("2016-03-01 00:00", "INFO")] == 1  # the late 0:30 record was dropped
    assert got[("2016-03-01 09:00", "INFO")] == 1


"""Log reports: level counts, tokens, monthly counts, pivots and clean-up.

Two inputs are handled:

* short log lines ``(line)`` of the form ``LEVEL: Weekday day Month HHmm``;
* log records ``(level, datetime, host, message, arrived)`` as written by a
  logger, with ``datetime`` as text (``yyyy-M-d H:m:s``, padded or not).

Levels are taken exactly as written unless a report says it tidies them, and
a NULL level or month forms its own group. Months merge years: January 2015
and January 2016 are one group. Every count is a ``count(*)`` so Spark
combines it map-side before the shuffle; a hot host or level never sends more
than one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.parsing import (
    MONTH_NAMES,
    event_time,
    month_name_of,
    month_number,
    text_before_colon,
)
from batchlens.functions.text import code_point_length, space_pieces
from batchlens.operators.running import with_running


# ---------------------------------------------------------------- short lines


def level_counts(lines: DataFrame) -> DataFrame:
    """Lines per level, the level being the text before the first colon.

    A line without a colon is its own level; the empty line gives ``''``.
    Returns ``(level, line_count)``.
    """
    return (
        lines.groupBy(text_before_colon("line").alias("level"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def line_tokens(lines: DataFrame, min_length: int = 2) -> DataFrame:
    """Space-separated tokens of every line with at least ``min_length`` characters.

    Only the single space separates tokens, so punctuation, colons and tabs
    stay inside them. Returns ``(token)``, one row per occurrence.
    """
    tokens = lines.select(F.explode(space_pieces("line")).alias("token"))
    return tokens.filter(code_point_length("token") >= min_length)


def token_counts(lines: DataFrame, min_length: int = 2) -> DataFrame:
    """Occurrences of every token of :func:`line_tokens`: ``(token, occurrences)``."""
    return line_tokens(lines, min_length).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


# ---------------------------------------------------------------- log records


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time``, ``month``, ``month_number`` and ``year`` from ``datetime``.

    Rows whose datetime is NULL or not a valid ``Y-M-D h:m:s`` calendar
    moment get NULL in all four.
    """
    return (
        records.withColumn("event_time", event_time("datetime"))
        .withColumn("month_number", month_number("event_time"))
        .withColumn("month", month_name_of("month_number"))
        .withColumn("year", F.year("event_time"))
    )


def month_projection(records: DataFrame) -> DataFrame:
    """Each record as ``(level, month, month_number)``; repeats kept."""
    return with_event_time(records).select("level", "month", "month_number")


def level_month_counts(records: DataFrame) -> DataFrame:
    """Records per level and month name: ``(level, month, total)``.

    Stated in SQL over the parsed records; ``spark.sql`` registers the
    DataFrame argument as a view private to this query, so no view of the
    caller's is replaced. Catalyst plans it exactly like the DataFrame form.
    """
    return records.sparkSession.sql(
        "SELECT level, month, count(1) AS total FROM {logs} GROUP BY level, month",
        logs=with_event_time(records),
    )


def monthly_counts(records: DataFrame) -> DataFrame:
    """Records per level and month number: ``(level, month_number, month, total)``.

    Rows without a valid datetime form the month-less groups.
    """
    return (
        with_event_time(records)
        .groupBy("level", "month_number")
        .agg(F.count(F.lit(1)).alias("total"))
        .withColumn("month", month_name_of("month_number"))
        .select("level", "month_number", "month", "total")
    )


def in_calendar_order(counts: DataFrame) -> DataFrame:
    """Sort by month number, then level, NULLs first in both."""
    return counts.orderBy(F.col("month_number").asc_nulls_first(), F.col("level").asc_nulls_first())


def monthly_report(records: DataFrame) -> DataFrame:
    """Records per level and month, in calendar order and then by level.

    The month-less groups come first. Returns ``(level, month, total)``.
    """
    return in_calendar_order(monthly_counts(records)).select("level", "month", "total")


def _month_cells(month_col: str = "month_number") -> list:
    """One NULL-when-empty count per calendar month, named by the month."""
    m = F.col(month_col)
    return [
        F.sum(F.when(m == i, F.lit(1))).cast("bigint").alias(name)
        for i, name in enumerate(MONTH_NAMES, start=1)
    ]


def level_month_pivot(records: DataFrame) -> DataFrame:
    """One row per level, one column per month (January..December).

    A cell counts the level's records in that month over all years and is
    NULL (not 0) when there are none. Levels whose records all lack a valid
    datetime still get a row of NULLs. The twelve cells are conditional
    counts in one aggregation, so the pivot costs one shuffle and never has
    to discover its column values.
    """
    return with_event_time(records).groupBy("level").agg(*_month_cells())


def dense_level_month_report(records: DataFrame) -> DataFrame:
    """Every level crossed with every month 1..12, zero where a level has none.

    Returns ``(level, month_number, month, total)``. One aggregation per
    level computes the twelve counts; the per-level row is then unfolded into
    twelve rows with a generator, which needs no join.
    """
    cells = (
        with_event_time(records)
        .groupBy("level")
        .agg(*[F.count_if(F.col("month_number") == i).alias(f"m{i}") for i in range(1, 13)])
    )
    months = F.array(*[
        F.struct(F.lit(i).alias("month_number"), F.lit(name).alias("month"), F.col(f"m{i}").alias("total"))
        for i, name in enumerate(MONTH_NAMES, start=1)
    ])
    return cells.select("level", F.inline(months)).select(
        "level", F.col("month_number").cast("int"), "month", F.col("total").cast("bigint")
    )


def level_year_month_report(records: DataFrame) -> DataFrame:
    """Records per level, year and month, in time order.

    Only records with a valid datetime count. Returns
    ``(level, year, month_number, month, total)`` sorted by year, month and
    level (NULL level first).
    """
    counts = (
        with_event_time(records)
        .filter(F.col("event_time").isNotNull())
        .groupBy("level", "year", "month_number")
        .agg(F.count(F.lit(1)).alias("total"))
        .withColumn("month", month_name_of("month_number"))
    )
    return counts.orderBy(
        "year", "month_number", F.col("level").asc_nulls_first()
    ).select("level", "year", "month_number", "month", "total")


def tidy_level(level):
    """Trim surrounding spaces and upper-case: ``' ERROR'``, ``'Error'`` -> ``'ERROR'``."""
    return F.upper(F.trim(level))


def clean_monthly_report(records: DataFrame) -> DataFrame:
    """Monthly report over tidied levels, dropping unusable rows.

    Levels are trimmed and upper-cased; rows with a NULL or empty level, or
    without a valid datetime, are dropped. Returns
    ``(level, month_number, month, total)`` by month number, then level.
    """
    tidy = with_event_time(records).withColumn("level", tidy_level(F.col("level")))
    counts = (
        tidy.filter((F.col("level") != "") & F.col("event_time").isNotNull())
        .groupBy("level", "month_number")
        .agg(F.count(F.lit(1)).alias("total"))
        .withColumn("month", month_name_of("month_number"))
    )
    return counts.orderBy("month_number", "level").select("level", "month_number", "month", "total")


def level_share_by_month(records: DataFrame) -> DataFrame:
    """Each tidied level's share of a calendar month's records, years merged.

    Only records with a valid datetime and a non-empty tidied level count.
    Returns ``(month_number, month, level, total, share)``, ``share`` being
    ``total`` over all counted records of that month. The shares are a
    window over the aggregated counts (one row per level and month), so the
    window never holds raw records.
    """
    tidy = with_event_time(records).withColumn("level", tidy_level(F.col("level")))
    counts = (
        tidy.filter((F.col("level") != "") & F.col("event_time").isNotNull())
        .groupBy("month_number", "level")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    month_total = F.sum("total").over(Window.partitionBy("month_number"))
    return counts.select(
        "month_number",
        month_name_of("month_number").alias("month"),
        "level",
        "total",
        (F.col("total") / month_total).alias("share"),
    )


def level_datetime_counts(records: DataFrame) -> DataFrame:
    """Per level, the records whose datetime text is present (not parsed).

    Returns ``(level, datetime_count)`` sorted by level, NULL first.
    """
    return records.sparkSession.sql(
        "SELECT level, count(datetime) AS datetime_count FROM {logs} GROUP BY level ORDER BY level NULLS FIRST",
        logs=records,
    )


def _seconds_between(start: str, end: str) -> Column:
    """Whole seconds between two times without a zone, whatever the session's zone."""
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS BIGINT)")


def _period_start(time: str, unit: str) -> Column:
    """Start of the calendar period that holds a time without a zone."""
    fields = {"year": F.year, "month": F.month, "day": F.day, "hour": F.hour, "minute": F.minute}
    kept = list(fields)[: list(fields).index(unit) + 1]
    parts = [fields[f](time) if f in kept else F.lit(int(f in ("month", "day"))) for f in fields]
    return F.make_timestamp_ntz(*parts, F.lit(0))


def arrival_delay_report(records: DataFrame) -> DataFrame:
    """How late valid log records reached the collector, per event month.

    Returns ``(year, month_number, records, over_hour, over_day, over_week,
    max_delay_seconds)``: the delay is ``arrived`` minus the event time, and
    the three counts are the records delayed by more than an hour, a day and
    a week. This is the figure to look at when choosing how much lateness a
    streaming window should allow.
    """
    dated = with_event_time(records).filter(F.col("event_time").isNotNull() & F.col("arrived").isNotNull())
    delay = _seconds_between("event_time", "arrived")
    return (
        dated.withColumn("delay", delay)
        .groupBy("year", "month_number")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("delay") > 3600).alias("over_hour"),
            F.count_if(F.col("delay") > 86400).alias("over_day"),
            F.count_if(F.col("delay") > 7 * 86400).alias("over_week"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


# Levels counted as errors by the burst report, after tidying.
ERROR_LEVELS = ("ERROR", "FATAL")


def error_bursts(
    records: DataFrame, factor: float = 3.0, min_errors: int = 5, unit: str = "day"
) -> DataFrame:
    """Host periods whose error count stands out against the host's usual period.

    Errors are records whose tidied level is ERROR or FATAL, with a valid
    datetime and a host. Periods are calendar ``unit``s (``"minute"``,
    ``"hour"``, ``"day"``, ``"month"`` or ``"year"``). For every host the typical period is the median of its
    error counts over the periods that had errors; a period is a burst when
    it has at least ``min_errors`` errors and at least ``factor`` times that
    median. Returns ``(host, period_start, errors, typical_errors)``.

    Counts per (host, period) are combined map-side, so a busy host costs one
    partial row per task and period. The median is a bounded-memory quantile
    sketch over that host's period counts (one value per period, not per
    record), and the join back is on unique host keys.
    """
    errors = with_event_time(records).filter(
        F.col("event_time").isNotNull()
        & F.col("host").isNotNull()
        & tidy_level(F.col("level")).isin(*ERROR_LEVELS)
    )
    hourly = errors.groupBy("host", _period_start("event_time", unit).alias("period_start")).agg(
        F.count(F.lit(1)).alias("errors")
    )
    typical = hourly.groupBy("host").agg(
        F.percentile_approx("errors", 0.5, 10000).alias("typical_errors")
    )
    return (
        hourly.join(typical, "host")
        .filter((F.col("errors") >= min_errors) & (F.col("errors") >= F.col("typical_errors") * factor))
        .select("host", F.col("period_start").cast("timestamp_ntz").alias("period_start"), "errors",
                F.col("typical_errors").cast("bigint").alias("typical_errors"))
    )


def host_silences(records: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each host's longest silence: the largest gap between consecutive records.

    Records need a valid datetime and a host. Returns ``(host, records,
    longest_gap_seconds, silence_start, silence_end)``; the gap is NULL for
    a host with one record, and ties go to the earliest silence.

    The log is read once. Each (host, ``bucket``) group is combined before the
    shuffle to its distinct times, at most one for each of its seconds, so
    repeated and crowded records never travel. A host's buckets then follow
    each other as one small row each, however busy the host.
    """
    times = with_event_time(records).filter(
        F.col("event_time").isNotNull() & F.col("host").isNotNull()
    ).select("host", "event_time", _period_start("event_time", bucket).alias("bucket"))

    # The least of these structs is the longest silence, and the earliest of equally long ones.
    silence = "struct(-CAST(CAST({1} - {0} AS INTERVAL SECOND) AS BIGINT) AS shortness, {0} AS start, {1} AS end)"
    buckets = times.groupBy("host", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("event_time")).alias("times")
    ).select(
        "host", "bucket", "n",
        F.element_at("times", 1).alias("first"),
        F.element_at("times", -1).alias("last"),
        F.expr(
            "array_min(zip_with(slice(times, 1, size(times) - 1), slice(times, 2, size(times)), "
            f"(a, b) -> {silence.format('a', 'b')}))"
        ).alias("inside"),
    )
    before = F.lag("last").over(Window.partitionBy("host").orderBy("bucket"))
    hosts = buckets.withColumn("before", before).withColumn(
        "between", F.expr(f"IF(before IS NULL, NULL, {silence.format('before', 'first')})")
    ).groupBy("host").agg(
        F.sum("n").alias("records"),
        F.min(F.least("inside", "between")).alias("longest"),
        F.min("first").alias("first"),
    )
    # Records that all bear the same time follow each other without a gap.
    at_once = F.expr(f"IF(records > 1, {silence.format('first', 'first')}, NULL)")
    return hosts.withColumn("longest", F.coalesce("longest", at_once)).select(
        "host",
        "records",
        (-F.col("longest.shortness")).alias("longest_gap_seconds"),
        F.col("longest.start").alias("silence_start"),
        F.col("longest.end").alias("silence_end"),
    )


def _marks_so_far(rows: DataFrame, mark: str, order: list) -> DataFrame:
    """``rows`` with ``marks``: the host's marked rows up to and including this one.

    ``mark`` is a column of 0 and 1, and ``order`` follows the event time.
    Rows are put in order within a host's minute only; earlier minutes count
    by their sums, one small row each, so a busy host never sits in one window.
    """
    rows = rows.withColumn("minute", _period_start("event_time", "minute"))
    earlier = Window.partitionBy("host").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("host", "minute").agg(F.sum(mark).alias("n")).select(
        "host", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = F.sum(mark).over(Window.partitionBy("host", "minute").orderBy("event_time", *order))
    return rows.withColumn("inside", inside).join(before, ["host", "minute"]).withColumn(
        "marks", F.col("before") + F.col("inside")
    ).drop("minute", "inside", "before")


def _host_events(records: DataFrame) -> DataFrame:
    """Records with a host and a valid datetime, and their tidied level."""
    dated = with_event_time(records).filter(F.col("event_time").isNotNull() & F.col("host").isNotNull())
    return dated.withColumn("level", F.coalesce(tidy_level(F.col("level")), F.lit("")))


def host_error_streaks(records: DataFrame) -> DataFrame:
    """Each host's longest run of consecutive ERROR and FATAL records.

    Returns ``(host, longest_streak, streak_start, streak_end)``, the earliest
    of equally long runs, and 0 with NULL times for a host without errors.
    Records follow each other by event time, then arrival, then errors last.
    Errors with equally many other records before them form a run, so runs are
    found by counting and never gathered.
    """
    events = _host_events(records).select(
        "host", "event_time", "arrived", (~F.col("level").isin(*ERROR_LEVELS)).cast("int").alias("is_other")
    )
    runs = _marks_so_far(events, "is_other", ["arrived", F.desc("is_other")]).filter("is_other = 0").groupBy(
        "host", "marks"
    ).agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("start"), F.max("event_time").alias("end"))
    longest = runs.groupBy("host").agg(F.min(F.struct((-F.col("n")).alias("n"), "marks", "start", "end")).alias("run"))
    return events.select("host").distinct().join(longest, "host", "left").select(
        "host",
        F.coalesce(-F.col("run.n"), F.lit(0)).alias("longest_streak"),
        F.col("run.start").alias("streak_start"),
        F.col("run.end").alias("streak_end"),
    )


def fatal_forewarning(records: DataFrame) -> DataFrame:
    """For every fatal event, its host's warnings since the fatal event before.

    A fatal event is a host and time with a FATAL record. Returns ``(host,
    event_time, warnings, first_warning, last_warning)``, counting WARN and
    ERROR records strictly between the two events. Records are first combined
    to one row for each host and second.
    """
    seconds = _host_events(records).filter(F.col("level").isin("WARN", *ERROR_LEVELS)).groupBy("host", "event_time").agg(
        F.max((F.col("level") == "FATAL").cast("int")).alias("is_fatal"),
        F.count_if(F.col("level") != "FATAL").alias("n"),
    )
    fatal = F.col("is_fatal") == 1
    warned = F.when(~fatal, F.col("event_time"))
    return (
        _marks_so_far(seconds, "is_fatal", [])
        .groupBy("host", (F.col("marks") - F.col("is_fatal")).alias("event"))
        .agg(
            F.max(F.when(fatal, F.col("event_time"))).alias("event_time"),
            F.sum(F.when(fatal, 0).otherwise(F.col("n"))).alias("warnings"),
            F.min(warned).alias("first_warning"),
            F.max(warned).alias("last_warning"),
        )
        .filter(F.col("event_time").isNotNull())
        .drop("event")
    )


def error_message_patterns(records: DataFrame) -> DataFrame:
    """Errors grouped by their message with every number replaced by ``#``.

    Only a message's first line counts, so traces group by what they report.
    Returns ``(pattern, total, hosts, first_seen, last_seen)``; NULL messages
    form one pattern. Hosts are combined before they are counted, so a common
    pattern sends one row per task and host.
    """
    errors = with_event_time(records).filter(tidy_level(F.col("level")).isin(*ERROR_LEVELS))
    pattern = F.regexp_replace(F.substring_index("message", "\n", 1), "[0-9]+", "#")
    by_host = errors.groupBy(pattern.alias("pattern"), "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    return by_host.groupBy("pattern").agg(
        F.sum("n").alias("total"), F.count("host").alias("hosts"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
    )


#: A served request: its number, path and duration in milliseconds.
REQUEST_PATTERN = r"^request [0-9]+ (/[^\x20\x09-\x0D]*) completed in ([0-9]{1,9}) ms\z"


def request_latencies(records: DataFrame) -> DataFrame:
    """How long requests take, per endpoint and month.

    Durations come from messages that follow :data:`REQUEST_PATTERN`; the
    endpoint is the path without its query. Returns ``(endpoint, year,
    month_number, requests, median_ms, p95_ms, slowest_ms)``, where the median
    and 95th percentile are exact and always a duration that occurred.
    Re-delivered records count once. Requests are counted per duration first,
    so a busy endpoint is never sorted as a whole.
    """
    group = ["endpoint", "year", "month_number"]
    served = records.filter(F.col("message").rlike(REQUEST_PATTERN)).select(
        "level", "datetime", "host", "message", "arrived"
    )
    counts = (
        with_event_time(served.distinct())
        .filter(F.col("event_time").isNotNull())
        .groupBy(
            F.substring_index(F.regexp_extract("message", REQUEST_PATTERN, 1), "?", 1).alias("endpoint"),
            "year",
            "month_number",
            F.regexp_extract("message", REQUEST_PATTERN, 2).try_cast("long").alias("ms"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    faster = with_running(
        counts, "faster", "sum", F.col("n"), keys=group, position="ms", block=F.floor(F.col("ms") / 10_000)
    )
    up_to = F.coalesce("faster", F.lit(0)) + F.col("n")
    totals = counts.groupBy(*group).agg(F.sum("n").alias("requests"), F.max("ms").alias("slowest_ms"))
    return (
        faster.join(totals, group)
        .groupBy(*group, "requests", "slowest_ms")
        .agg(
            F.min(F.when(up_to * 100 >= F.col("requests") * 50, F.col("ms"))).alias("median_ms"),
            F.min(F.when(up_to * 100 >= F.col("requests") * 95, F.col("ms"))).alias("p95_ms"),
        )
        .select(*group, "requests", "median_ms", "p95_ms", "slowest_ms")
    )


def host_level_counts(records: DataFrame) -> DataFrame:
    """Records per host and level as written: ``(host, level, total)``."""
    return records.groupBy("host", "level").agg(F.count(F.lit(1)).alias("total"))


def dedup_records(records: DataFrame) -> DataFrame:
    """One copy of every distinct record, NULL equal to NULL in every column.

    Re-delivered copies are combined map-side before the shuffle, so even a
    row repeated millions of times sends one copy per task.
    """
    return records.distinct()

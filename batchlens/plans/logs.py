"""Jobs over short log lines (``raw_log_lines``) and log records (``log_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.functions.parsing import MONTH_NAMES
from batchlens.operators import logs, sketches
from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

# Log records with the parsed event time, as DuckDB states it: the datetime
# must read Y-M-D h:m:s and form a real calendar moment.
DATED_LOGS_CTE = r"""
WITH dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM log_records
), months AS (
  SELECT *, monthname(event_time) AS month, CAST(month(event_time) AS INTEGER) AS month_number,
         CAST(year(event_time) AS INTEGER) AS year
  FROM dated
)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_log_lines")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_records")


# ---------------------------------------------------------------- short lines


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short log lines per level (text before the first colon)."""
    return logs.level_counts(_lines(spark, tables_dir))


LOG_LEVEL_COUNTS_SQL = """
SELECT split_part(line, ':', 1) AS level, count(*) AS line_count
FROM raw_log_lines GROUP BY 1
"""


def log_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-separated tokens longer than one character, one row per occurrence."""
    return logs.line_tokens(_lines(spark, tables_dir))


LOG_LINE_TOKENS_SQL = """
SELECT token FROM (SELECT unnest(string_split(line, ' ')) AS token FROM raw_log_lines)
WHERE length(token) > 1
"""


def log_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token longer than one character."""
    return logs.token_counts(_lines(spark, tables_dir))


LOG_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(line, ' ')) AS token FROM raw_log_lines)
WHERE length(token) > 1 GROUP BY token
"""


# ---------------------------------------------------------------- records


def log_level_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records per level and month name, years merged."""
    return logs.level_month_counts(_records(spark, tables_dir))


LOG_LEVEL_MONTH_COUNTS_SQL = DATED_LOGS_CTE + """
SELECT level, month, count(*) AS total FROM months GROUP BY level, month
"""


def monthly_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level and month in calendar order, written as a sorted report table."""
    counts = logs.in_calendar_order(logs.monthly_counts(_records(spark, tables_dir)))
    written = write_table(counts, new_output_dir(spark, "monthly_log_report"))
    return logs.in_calendar_order(written).select("level", "month", "total")


MONTHLY_LOG_REPORT_SQL = DATED_LOGS_CTE + """
SELECT level, month, count(*) AS total FROM months
GROUP BY level, month_number, month
ORDER BY month_number NULLS FIRST, level NULLS FIRST
"""


def log_level_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per level, one NULL-when-empty count column per month."""
    return logs.level_month_pivot(_records(spark, tables_dir))


LOG_LEVEL_MONTH_PIVOT_SQL = DATED_LOGS_CTE + "SELECT level, " + ", ".join(
    f"NULLIF(count(*) FILTER (WHERE month_number = {i}), 0) AS {name}"
    for i, name in enumerate(MONTH_NAMES, start=1)
) + " FROM months GROUP BY level"


def dense_level_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every level with all twelve months, zero where it has no records."""
    return logs.dense_level_month_report(_records(spark, tables_dir))


DENSE_LEVEL_MONTH_REPORT_SQL = DATED_LOGS_CTE + """
, grid AS (SELECT level, CAST(unnest(range(1, 13)) AS INTEGER) AS month_number
           FROM (SELECT DISTINCT level FROM log_records))
, counts AS (SELECT level, month_number, count(*) AS n FROM months
             WHERE month_number IS NOT NULL GROUP BY level, month_number)
SELECT g.level, g.month_number, monthname(make_date(2000, g.month_number, 1)) AS month,
       coalesce(c.n, 0) AS total
FROM grid g LEFT JOIN counts c
  ON g.level IS NOT DISTINCT FROM c.level AND g.month_number = c.month_number
"""


def level_year_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a valid datetime per level, year and month, in time order."""
    return logs.level_year_month_report(_records(spark, tables_dir))


LEVEL_YEAR_MONTH_REPORT_SQL = DATED_LOGS_CTE + """
SELECT level, year, month_number, month, count(*) AS total FROM months
WHERE event_time IS NOT NULL
GROUP BY level, year, month_number, month
ORDER BY year, month_number, level NULLS FIRST
"""


def clean_monthly_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report with tidied levels, dropping rows without level or datetime."""
    return logs.clean_monthly_report(_records(spark, tables_dir))


CLEAN_MONTHLY_LOG_REPORT_SQL = DATED_LOGS_CTE + """
SELECT upper(trim(level, ' ')) AS level, month_number, month, count(*) AS total FROM months
WHERE event_time IS NOT NULL AND level IS NOT NULL AND trim(level, ' ') <> ''
GROUP BY 1, month_number, month
ORDER BY month_number, level
"""


def level_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tidied level's share of a calendar month's valid log records."""
    return logs.level_share_by_month(_records(spark, tables_dir))


LEVEL_SHARE_BY_MONTH_SQL = DATED_LOGS_CTE + """
, counts AS (SELECT month_number, month, upper(trim(level, ' ')) AS level, count(*) AS total FROM months
             WHERE event_time IS NOT NULL AND level IS NOT NULL AND trim(level, ' ') <> ''
             GROUP BY month_number, month, 3)
SELECT month_number, month, level, total, total / sum(total) OVER (PARTITION BY month_number) AS share
FROM counts
"""


def log_level_datetime_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level, the records whose datetime text is present."""
    return logs.level_datetime_counts(_records(spark, tables_dir))


LOG_LEVEL_DATETIME_COUNTS_SQL = """
SELECT level, count(datetime) AS datetime_count FROM log_records
GROUP BY level ORDER BY level NULLS FIRST
"""


def log_month_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as its level, month name and month number."""
    return logs.month_projection(_records(spark, tables_dir))


LOG_MONTH_PROJECTION_SQL = DATED_LOGS_CTE + """
SELECT level, month, month_number FROM months
"""


def arrival_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event month: valid records delayed by over an hour, a day and a week."""
    return logs.arrival_delay_report(_records(spark, tables_dir))


ARRIVAL_DELAY_REPORT_SQL = DATED_LOGS_CTE + """
, delays AS (SELECT year, month_number, date_diff('second', event_time, arrived) AS delay
             FROM months WHERE event_time IS NOT NULL AND arrived IS NOT NULL)
SELECT year, month_number, count(*) AS records,
       count(*) FILTER (WHERE delay > 3600) AS over_hour,
       count(*) FILTER (WHERE delay > 86400) AS over_day,
       count(*) FILTER (WHERE delay > 604800) AS over_week,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY year, month_number
"""


def error_burst_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-days with at least 5 errors and 3 times the host's median error day."""
    return logs.error_bursts(_records(spark, tables_dir))


def host_silence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's longest silence between consecutive valid log records."""
    return logs.host_silences(_records(spark, tables_dir))


HOST_SILENCE_REPORT_SQL = DATED_LOGS_CTE + """
, v AS (SELECT host, event_time FROM dated WHERE event_time IS NOT NULL AND host IS NOT NULL)
, g AS (SELECT host, lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS s, event_time AS e FROM v)
, r AS (SELECT host, s, e, date_diff('second', s, e) AS gap,
               row_number() OVER (PARTITION BY host ORDER BY date_diff('second', s, e) DESC, s) AS k
        FROM g WHERE s IS NOT NULL)
SELECT c.host, c.records, r.gap AS longest_gap_seconds, r.s AS silence_start, r.e AS silence_end
FROM (SELECT host, count(*) AS records FROM v GROUP BY host) c LEFT JOIN (SELECT * FROM r WHERE k = 1) r USING (host)
"""


def host_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per host and level."""
    return logs.host_level_counts(_records(spark, tables_dir))


HOST_LEVEL_COUNTS_SQL = """
SELECT host, level, count(*) AS total FROM log_records GROUP BY host, level
"""


def log_records_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every distinct log record."""
    return logs.dedup_records(_records(spark, tables_dir))


LOG_RECORDS_DEDUP_SQL = """
SELECT DISTINCT level, datetime, host, message, arrived FROM log_records
"""


def approx_distinct_hosts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hosts per calendar month (HyperLogLog sketch)."""
    return sketches.approx_distinct_hosts_per_month(_records(spark, tables_dir))


def host_error_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's longest run of consecutive errors, with its first and last time."""
    return logs.host_error_streaks(_records(spark, tables_dir))


HOST_ERROR_STREAKS_SQL = DATED_LOGS_CTE + """
, events AS (
  SELECT host, event_time, arrived, coalesce(upper(trim(level, ' ')) IN ('ERROR', 'FATAL'), false) AS is_error
  FROM dated WHERE event_time IS NOT NULL AND host IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (NOT is_error) OVER (
           PARTITION BY host ORDER BY event_time, arrived NULLS FIRST, is_error) AS others
  FROM events
), runs AS (
  SELECT host, others, count(*) AS n, min(event_time) AS streak_start, max(event_time) AS streak_end
  FROM numbered WHERE is_error GROUP BY host, others
), longest AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY host ORDER BY n DESC, others) = 1
)
SELECT host, coalesce(n, 0) AS longest_streak, streak_start, streak_end
FROM (SELECT DISTINCT host FROM events) LEFT JOIN longest USING (host)
"""


def fatal_forewarning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fatal event, its host's warnings since the fatal event before."""
    return logs.fatal_forewarning(_records(spark, tables_dir))


FATAL_FOREWARNING_SQL = DATED_LOGS_CTE + """
, events AS (
  SELECT host, event_time, upper(trim(level, ' ')) AS level
  FROM dated WHERE event_time IS NOT NULL AND host IS NOT NULL
), fatals AS (
  SELECT host, event_time, lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS previous
  FROM (SELECT DISTINCT host, event_time FROM events WHERE level = 'FATAL')
)
SELECT f.host, f.event_time, count(w.event_time) AS warnings,
       min(w.event_time) AS first_warning, max(w.event_time) AS last_warning
FROM fatals f LEFT JOIN events w
  ON w.host = f.host AND w.level IN ('WARN', 'ERROR') AND w.event_time < f.event_time
 AND (f.previous IS NULL OR w.event_time > f.previous)
GROUP BY f.host, f.event_time
"""


def error_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors grouped by message without its numbers: how many, on how many hosts, and when."""
    return logs.error_message_patterns(_records(spark, tables_dir))


ERROR_MESSAGE_PATTERNS_SQL = DATED_LOGS_CTE + r"""
SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS total, count(DISTINCT host) AS hosts, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM dated WHERE upper(trim(level, ' ')) IN ('ERROR', 'FATAL') GROUP BY 1
"""


def request_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th percentile and longest request duration per endpoint and month."""
    return logs.request_latencies(_records(spark, tables_dir))


REQUEST_LATENCY_REPORT_SQL = DATED_LOGS_CTE + r"""
, requests AS (
  SELECT DISTINCT level, datetime, host, message, arrived, year, month_number,
         regexp_extract(message, '^request [0-9]+ (/[^\x20\x09-\x0D?]*)', 1) AS endpoint,
         CAST(regexp_extract(message, '([0-9]+) ms$', 1) AS BIGINT) AS ms
  FROM months WHERE event_time IS NOT NULL
   AND regexp_full_match(message, 'request [0-9]+ /[^\x20\x09-\x0D]* completed in [0-9]{1,9} ms')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, year, month_number ORDER BY ms) AS k,
         count(*) OVER (PARTITION BY endpoint, year, month_number) AS n
  FROM requests
)
SELECT endpoint, year, month_number, count(*) AS requests, min(ms) FILTER (100 * k >= 50 * n) AS median_ms,
       min(ms) FILTER (100 * k >= 95 * n) AS p95_ms, max(ms) AS slowest_ms
FROM ranked GROUP BY endpoint, year, month_number
"""

"""Log reports on small built inputs, including odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from batchlens.operators import logs

SHORT_LINES = [
    "INFO: started",
    "WARN: disk 91 % full",
    "WARN: disk 97 % full",
    "ERROR: write failed",
]

ODD_LINES = [
    "no colon at all",
    "INFO: several: colons: here",
    "",
    "WARN:  two  spaces",
    "warn:\ttab inside",
    " ERROR: leading space",
    "DEBUG:",
    "WARN: disk 91 % full",
]

RECORDS = [
    ("ERROR", "2018-7-1 00:00:00"),  # first second of a month, not padded
    ("WARN", "2017-12-31 23:59:59"),  # last second of a year
    ("WARN", "2018-12-05 08:00:00"),  # the same month a year later
    ("INFO", "2016-02-29 12:00:00"),  # leap day
]

ODD_RECORDS = [
    ("WARN", "2017-12-01 00:00:00"),  # same month, other year
    ("WARN", "n/a"),
    (None, "2016-1-5 1:2:3"),
    ("INFO", None),
    (" ERROR", "2016-02-30 10:00:00"),
    ("Error", "2016-2-29 10:00:00"),
    ("", "2016-3-1 10:00:00"),
    ("INFO", "2016-2-29 23:10:00"),
]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def _records(spark, rows):
    return spark.createDataFrame(rows, "level string, datetime string")


def test_level_counts_sample_lines(spark):
    got = {r.level: r.line_count for r in logs.level_counts(_lines(spark, SHORT_LINES)).collect()}
    assert got == {"INFO": 1, "WARN": 2, "ERROR": 1}


def test_level_counts_odd_lines(spark):
    got = {r.level: r.line_count for r in logs.level_counts(_lines(spark, ODD_LINES)).collect()}
    assert got == {"no colon at all": 1, "INFO": 1, "": 1, "WARN": 2, "warn": 1, " ERROR": 1, "DEBUG": 1}
    assert sum(got.values()) == len(ODD_LINES)


def test_tokens_sample_lines(spark):
    tokens = [r.token for r in logs.line_tokens(_lines(spark, SHORT_LINES)).collect()]
    assert len(tokens) == 13
    assert tokens.count("WARN:") == 2
    all_pieces = sum(len(x.split(" ")) for x in SHORT_LINES)
    assert all_pieces == 15


def test_tokens_brute_force(spark):
    lines = SHORT_LINES + ODD_LINES
    expected = Counter(p for x in lines for p in x.split(" ") if len(p) > 1)
    got = Counter(r.token for r in logs.line_tokens(_lines(spark, lines)).collect())
    assert got == expected
    counts = {r.token: r.occurrences for r in logs.token_counts(_lines(spark, lines)).collect()}
    assert counts == dict(expected)
    assert "warn:\ttab" in counts


def test_level_month_counts(spark):
    got = {(r.level, r.month): r.total for r in logs.level_month_counts(_records(spark, RECORDS)).collect()}
    assert got == {("WARN", "December"): 2, ("ERROR", "July"): 1, ("INFO", "February"): 1}


def test_level_month_counts_odd(spark, ansi):
    df = _records(spark, RECORDS + ODD_RECORDS)
    got = {(r.level, r.month): r.total for r in logs.level_month_counts(df).collect()}
    assert got[("WARN", "December")] == 3  # years merged
    assert got[("WARN", None)] == 1
    assert got[(None, "January")] == 1
    assert got[("INFO", None)] == 1
    assert got[(" ERROR", None)] == 1
    assert got[("Error", "February")] == 1
    assert sum(got.values()) == df.count()


def test_level_datetime_counts(spark):
    df = _records(spark, RECORDS + ODD_RECORDS)
    got = [(r.level, r.datetime_count) for r in logs.level_datetime_counts(df).collect()]
    assert got[0] == (None, 1)
    assert dict(got)["INFO"] == 2  # one INFO row has no datetime
    assert dict(got)["WARN"] == 4  # "n/a" counts: the text is not parsed
    assert [lvl for lvl, _ in got[1:]] == sorted(lvl for lvl, _ in got[1:])


def test_monthly_report_order(spark):
    rows = [tuple(r) for r in logs.monthly_report(_records(spark, RECORDS)).collect()]
    assert rows == [("INFO", "February", 1), ("ERROR", "July", 1), ("WARN", "December", 2)]


def test_monthly_report_monthless_groups_first(spark):
    rows = logs.monthly_report(_records(spark, RECORDS + ODD_RECORDS)).collect()
    months = [r.month for r in rows]
    first_named = months.index("January")
    assert all(m is None for m in months[:first_named])
    assert [r.level for r in rows[:first_named]] == [" ERROR", "INFO", "WARN"]


def test_pivot_matches_counts_and_dense_report(spark):
    df = _records(spark, RECORDS + ODD_RECORDS)
    pivot = {r.level: r.asDict() for r in logs.level_month_pivot(df).collect()}
    assert pivot["ERROR"]["July"] == 1 and pivot["ERROR"]["December"] is None
    assert pivot["INFO"]["February"] == 2 and pivot["INFO"]["December"] is None
    assert pivot["WARN"]["April"] is None and pivot["WARN"]["December"] == 3
    assert all(pivot[" ERROR"][m] is None for m in ("January", "February", "December"))
    assert None in pivot
    dense = logs.dense_level_month_report(df).collect()
    assert len(dense) == 12 * len(pivot)
    for r in dense:
        assert (pivot[r.level][r.month] or 0) == r.total
    counts = {(r.level, r.month): r.total for r in logs.level_month_counts(df).collect() if r.month}
    for (level, month), total in counts.items():
        assert pivot[level][month] == total


def test_dense_report_types(spark):
    df = logs.dense_level_month_report(_records(spark, RECORDS))
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "int", "string", "bigint"]


def test_level_year_month_report(spark):
    rows = [tuple(r) for r in logs.level_year_month_report(_records(spark, RECORDS + ODD_RECORDS)).collect()]
    assert rows[0] == (None, 2016, 1, "January", 1)
    assert ("WARN", 2017, 12, "December", 2) in rows
    keys = [(r[1], r[2]) for r in rows]
    assert keys == sorted(keys)
    assert all(r[1] is not None for r in rows)


def test_clean_monthly_report(spark):
    rows = [tuple(r) for r in logs.clean_monthly_report(_records(spark, RECORDS + ODD_RECORDS)).collect()]
    levels = {r[0] for r in rows}
    assert "ERROR" in levels and "" not in levels and None not in levels
    assert ("ERROR", 2, "February", 1) in rows  # 'Error' tidied; ' ERROR' had a bad date
    assert [(r[1], r[0]) for r in rows] == sorted((r[1], r[0]) for r in rows)


def test_month_projection(spark):
    rows = logs.month_projection(_records(spark, RECORDS + ODD_RECORDS)).collect()
    assert len(rows) == len(RECORDS) + len(ODD_RECORDS)
    assert Row(level="INFO", month="February", month_number=2) in rows
    assert Row(level="WARN", month=None, month_number=None) in rows


def test_dedup_and_host_counts(spark):
    rows = [("INFO", "2016-1-1 1:1:1", "h1", "m", None), ("INFO", "2016-1-1 1:1:1", "h1", "m", None),
            ("INFO", "2016-1-1 1:1:1", "h1", "m ", None), (None, None, None, None, None),
            (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "level string, datetime string, host string, message string, arrived timestamp_ntz")
    assert logs.dedup_records(df).count() == 3
    got = {(r.host, r.level): r.total for r in logs.host_level_counts(df).collect()}
    assert got == {("h1", "INFO"): 3, (None, None): 2}


def test_sql_and_dataframe_month_counts_agree(spark):
    from pyspark.sql import functions as F

    df = _records(spark, RECORDS + ODD_RECORDS)
    via_sql = {tuple(r) for r in logs.level_month_counts(df).collect()}
    via_df = {tuple(r) for r in logs.with_event_time(df).groupBy("level", "month")
              .agg(F.count(F.lit(1)).alias("total")).collect()}
    assert via_sql == via_df
    assert "logs" not in [t.name for t in spark.catalog.listTables()]


def test_arrival_delay_report(spark):
    import datetime as dt

    base = dt.datetime(2016, 3, 1, 10, 0, 0)
    rows = [
        ("INFO", "2016-3-1 10:0:0", None, None, base + dt.timedelta(seconds=30)),
        ("INFO", "2016-3-1 10:0:0", None, None, base + dt.timedelta(hours=2)),
        ("WARN", "2016-3-1 10:0:0", None, None, base + dt.timedelta(days=2)),
        ("WARN", "2016-3-1 10:0:0", None, None, base + dt.timedelta(days=8)),
        ("WARN", "n/a", None, None, base),
        ("WARN", "2016-4-1 0:0:0", None, None, dt.datetime(2016, 4, 1, 0, 0, 1)),
    ]
    df = spark.createDataFrame(rows, "level string, datetime string, host string, message string, arrived timestamp_ntz")
    got = {(r.year, r.month_number): tuple(r)[2:] for r in logs.arrival_delay_report(df).collect()}
    assert got == {(2016, 3): (4, 3, 2, 1, 8 * 86400), (2016, 4): (1, 0, 0, 0, 1)}


def test_error_bursts_brute_force(spark):
    import statistics

    rows = []
    # Made-up log rows: host a has 2 errors in most hours and a burst of 9; host b is steady.
    for hour in range(10):
        n = 9 if hour == 4 else 2
        rows += [("ERROR" if i % 2 else " fatal", f"2016-5-1 {hour}:{i}:0", "a.example", None, None) for i in range(n)]
        rows += [("Error", f"2016-5-1 {hour}:30:0", "b.example", None, None)] * 6
    rows += [("INFO", "2016-5-1 4:0:0", "a.example", None, None)] * 50  # not errors
    rows += [("ERROR", "2016-5-1 4:0:0", None, None, None), ("ERROR", "bad", "a.example", None, None)]
    df = spark.createDataFrame(rows, "level string, datetime string, host string, message string, arrived timestamp_ntz")
    got = [(r.host, r.period_start.hour, r.errors, r.typical_errors) for r in logs.error_bursts(df, unit="hour").collect()]
    hourly_a = [9 if h == 4 else 2 for h in range(10)]
    assert got == [("a.example", 4, 9, int(statistics.median_low(hourly_a)))]


def test_level_share_by_month(spark):
    got = {(r.month, r.level): (r.total, r.share) for r in
           logs.level_share_by_month(_records(spark, RECORDS + ODD_RECORDS)).collect()}
    assert got[("December", "WARN")] == (3, 1.0)
    assert got[("February", "INFO")] == (2, 2 / 3)
    assert got[("February", "ERROR")] == (1, 1 / 3)
    assert all(level not in ("", None) for _, level in got)
    by_month = {}
    for (month, _), (_, share) in got.items():
        by_month[month] = by_month.get(month, 0) + share
    assert all(abs(v - 1) < 1e-12 for v in by_month.values())


def test_host_silences_brute_force(spark):
    import datetime as dt

    # Made-up records: host a logs across minute and day boundaries, with a tie between two gaps.
    stamps = {
        "a.example": ["2016-1-1 10:0:0", "2016-1-1 10:0:30", "2016-1-1 10:5:30", "2016-1-1 10:10:30",
                      "2016-1-2 0:0:0", "2016-1-2 0:0:1", "2016-1-2 0:0:1"],
        "b.example": ["2016-3-1 1:1:1"],
        "c.example": ["2016-3-1 1:1:1"] * 3,
    }
    rows = [("INFO", t, h, None, None) for h, ts in stamps.items() for t in ts]
    rows += [("INFO", "bad", "a.example", None, None), ("INFO", "2016-1-9 0:0:0", None, None, None)]
    df = spark.createDataFrame(rows, "level string, datetime string, host string, message string, arrived timestamp_ntz")
    got = {r.host: tuple(r)[1:] for r in logs.host_silences(df).collect()}
    def parse(s):
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")

    a = sorted(parse(s) for s in stamps["a.example"])
    gaps = [((b - x).total_seconds(), x, b) for x, b in zip(a, a[1:])]
    best = max(gaps, key=lambda g: (g[0], -g[1].timestamp()))
    assert got["a.example"] == (len(a), int(best[0]), best[1], best[2])
    assert got["b.example"] == (1, None, None, None)
    assert got["c.example"] == (3, 0, parse("2016-3-1 1:1:1"), parse("2016-3-1 1:1:1"))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_gaps_do_not_depend_on_the_session_zone(spark, zone):
    # Clocks in New York went forward on this night.
    times = [f"2016-03-13 0{hour}:{minute:02d}:00" for hour in (1, 2, 3) for minute in range(60)]
    df = spark.createDataFrame([("INFO", t, "h") for t in times], "level string, datetime string, host string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert logs.host_silences(df).first().longest_gap_seconds == 60
        late = df.withColumn("arrived", F.expr("to_timestamp_ntz(datetime) + INTERVAL 40 SECONDS"))
        assert logs.arrival_delay_report(late).first().max_delay_seconds == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

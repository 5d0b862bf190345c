"""Reports that rest on running figures, against plain Python on made-up odd rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from batchlens.operators import events, logs, subtitles
from batchlens.operators.running import with_running


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("how, plain", [("sum", sum), ("min", min), ("max", max)])
def test_running_figures_span_blocks(spark, how, plain, after):
    rng = random.Random(1)
    rows = [(k, p, rng.choice([None, rng.randrange(50)])) for k in "ab" for p in range(40)]
    df = spark.createDataFrame(rows, "k string, p int, v int")
    got = with_running(df, "r", how, F.col("v"), keys=["k"], position="p", block=F.floor(F.col("p") / 7), after=after)
    for k, p, _, r in got.collect():
        seen = [v for k2, p2, v in rows if k2 == k and v is not None and (p2 > p if after else p2 < p)]
        assert r == (plain(seen) if seen else None)


def test_purchase_funnel(spark):
    rng = random.Random(2)
    start = datetime(2024, 1, 1)
    # Few distinct times, so that events of one user often coincide or lie exactly a day apart.
    rows = [
        (rng.choice([1, 2, 3, 4, None]), rng.choice([start + timedelta(hours=6 * rng.randrange(40)), None]),
         rng.choice(["view", "click", "purchase", "View", None]))
        for _ in range(160)
    ]
    got = events.purchase_funnel(spark.createDataFrame(rows + rows[:40], "user_id long, ts timestamp_ntz, event_type string"))
    known = {r for r in rows if None not in r}
    days = {}
    for user, viewed, kind in known:
        if kind == "view":
            day = days.setdefault(viewed.date(), (set(), set(), set()))
            until = viewed + timedelta(hours=24)
            clicks = [t for u, t, k in known if u == user and k == "click" and viewed < t <= until]
            bought = any(u == user and k == "purchase" and c < t <= until for u, t, k in known for c in clicks)
            for who, counts in zip(day, (True, clicks, bought)):
                if counts:
                    who.add(user)
    assert sorted(map(tuple, got.collect())) == sorted((d, *map(len, who)) for d, who in days.items())


def test_request_latencies(spark):
    rng = random.Random(3)
    durations = [rng.choice([0, 7, 9_999, 10_000, 123_456_789, rng.randrange(40_000)]) for _ in range(90)]
    rows = [("INFO", "2016-3-1 1:2:3", None, f"request {i} /a{'?q=1' * (i % 2)} completed in {ms} ms", None)
            for i, ms in enumerate(durations)]
    odd = ["request 1 /a completed in 5 ms\n", "request 1  /a completed in 5 ms", "request 1 a completed in 5 ms",
           "request 1 /a b completed in 5 ms", "request 1 /a completed in 1234567890 ms", None]
    rows += rows[:30] + [("INFO", "2016-3-1 1:2:3", "h", message, None) for message in odd]
    rows.append(("INFO", "2016-2-30 1:2:3", "h", "request 1 /a completed in 5 ms", None))
    schema = "level string, datetime string, host string, message string, arrived timestamp_ntz"
    ranked = sorted(durations)
    assert [tuple(r) for r in logs.request_latencies(spark.createDataFrame(rows, schema)).collect()] == [
        ("/a", 2016, 3, 90, ranked[44], ranked[85], ranked[-1])
    ]


def test_subtitle_cues(spark, monkeypatch):
    monkeypatch.setattr(subtitles, "BLOCK_LINES", 3)
    lines = [
        "stray text", "1", " 00:00:01,000 --> 00:00:09,000\r", " first ", "second\t", " \t", "not shown",
        "00:00:02,000 --> 00:00:02,000", "00:00:08,999 --> 00:99:00,000", "2", "",
        "00:00:03,000 -> 00:00:04,000", "99:00:00,000 --> 98:00:00,000", "last",
    ]
    rows = [(1, "a.srt", i, line) for i, line in enumerate(lines, 1)]
    got = subtitles.subtitle_cues(spark.createDataFrame(rows + rows[:5], "course_id long, file_name string, line_no int, line string"))
    assert [tuple(r)[2:] for r in got.orderBy("line_no").collect()] == [
        (3, 1000, 9000, "first\nsecond", False, False),
        (8, 2000, 2000, "", True, True),
        (9, 8999, 99 * 60_000, "2", False, True),
        (13, 99 * 3_600_000, 98 * 3_600_000, "last", True, False),
    ]

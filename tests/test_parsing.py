"""Column helpers: lenient and strict numbers, datetimes, colons and cleaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchlens.functions import (
    clean_line,
    event_time,
    has_ascii_letter,
    month_name,
    month_name_of,
    strict_int,
    text_before_colon,
    to_int,
    to_number,
)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


TO_INT_CASES = [
    ("59.9", 59), (" 72", 72), ("1e2", 100), ("2007.0", 2007), ("abs", None), ("", None), (None, None),
    ("-5", -5), ("8O", None), ("+3", 3), ("-7.9", -7), (" 2008", 2008), ("\t5", None), ("5.", 5),
    (".5", 0), ("99999999999", None), ("twenty", None), ("1e", None), ("101", 101), ("1,5", None),
]


def test_to_int(spark, ansi):
    values = [v for v, _ in TO_INT_CASES]
    assert _apply(spark, values, to_int) == [e for _, e in TO_INT_CASES]


def test_to_number(spark, ansi):
    got = _apply(spark, ["59.9", " 72 ", "1e2", "abs", None, "-0.5", "NaN", "Infinity", "0x10"], to_number)
    assert got == [59.9, 72.0, 100.0, None, None, -0.5, None, None, None]


def test_strict_int(spark, ansi):
    got = _apply(spark, ["2007", " 2008", "2007.0", "-1", "+12", None, "99999999999", "", "n/a"], strict_int)
    assert got == [2007, None, None, -1, 12, None, None, None, None]


DATETIME_CASES = [
    ("2015-4-21 14:32:21", dt.datetime(2015, 4, 21, 14, 32, 21)),
    ("2016-12-31 04:19:32", dt.datetime(2016, 12, 31, 4, 19, 32)),
    ("2016-2-29 1:2:3", dt.datetime(2016, 2, 29, 1, 2, 3)),
    ("2015-2-29 1:2:3", None),
    ("2016-02-30 10:00:00", None),
    ("2016-12-31 24:00:00", None),
    ("2016-12-31 04:60:00", None),
    ("31/12/2016 04:19", None),
    ("2016-12-31", None),
    ("2016-12-31T04:19:32", None),
    (" 2016-12-31 04:19:32", None),
    ("2016-12-31 04:19:32\n", None),
    ("2016-12-31 04:19:32.5", None),
    ("n/a", None),
    ("yesterday", None),
    (" ", None),
    ("", None),
    (None, None),
]


def test_event_time(spark, ansi):
    got = _apply(spark, [v for v, _ in DATETIME_CASES], event_time)
    assert got == [e for _, e in DATETIME_CASES]


def test_month_names(spark, ansi):
    got = _apply(spark, [1, 4, 12, 0, 13, None], month_name_of, "int")
    assert got == ["January", "April", "December", None, None, None]
    ts = _apply(spark, ["2015-4-21 14:32:21", "bad"], lambda c: month_name(event_time(c)))
    assert ts == ["April", None]


def test_text_before_colon(spark):
    got = _apply(spark, ["WARN: Tuesday 4 September 0405", "no colon here", "", "a:b:c", "ERROR:", " warn: x"],
                 text_before_colon)
    assert got == ["WARN", "no colon here", "", "a", "ERROR", " warn"]


def test_clean_line(spark):
    got = _apply(spark, ["Spark's data, DATA!", "well-known  café\tmenu", "1 00:00:01,000", "данные ok", None],
                 clean_line)
    assert got == ["sparks data data", "wellknown  caf\tmenu", " ", " ok", None]


@pytest.mark.parametrize("line,expected", [("abc", True), ("  \t", False), ("123 --> 456", False),
                                           ("café", True), ("данные", False), ("", False)])
def test_has_ascii_letter_matches_cleaned_blankness(spark, line, expected):
    assert _apply(spark, [line], has_ascii_letter) == [expected]
    cleaned = _apply(spark, [line], clean_line)[0]
    assert (cleaned.strip() != "") == expected


def test_has_visible_text(spark):
    from batchlens.functions import has_visible_text

    got = _apply(spark, ["", "   ", "\t\t", "   ", "\x1c", " a ", " ", None], has_visible_text)
    assert got == [False, False, False, False, False, True, True, None]


def _py_to_int(text):
    """The lenient integer rule in plain Python: trim spaces, decimal number, truncate."""
    import math
    import re as _re

    if text is None:
        return None
    t = text.strip(" ")
    if not _re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    value = float(t)
    if math.isinf(value) or not (-(2**31) <= math.trunc(value) <= 2**31 - 1):
        return None
    return math.trunc(value)


def _py_strict_int(text):
    import re as _re

    if text is None or not _re.fullmatch(r"[+-]?\d+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value <= 2**31 - 1 else None


def test_integer_parsing_matches_rule_on_random_text(spark, ansi):
    import random

    rng = random.Random(20240110)
    alphabet = "0123456789+-.eE x\t"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(2000)]
    values += [str(rng.randint(-(10**12), 10**12)) for _ in range(200)] + [None]
    assert _apply(spark, values, to_int) == [_py_to_int(v) for v in values]
    assert _apply(spark, values, strict_int) == [_py_strict_int(v) for v in values]

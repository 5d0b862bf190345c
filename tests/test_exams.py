"""Exam filters, pass flags and score statistics on small built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.functions import strict_int
from batchlens.operators import exams

COLUMNS = "student_id string, exam_center_id string, subject string, year string, quarter string, score string, grade string"

# Made-up exam rows, including odd ones.
ROWS = [
    ("1", "EC1", "Modern Art", "2007", "1", "9", "C"),
    ("2", "EC1", "Modern Art", "2007", "1", "100", "A+"),
    ("3", "EC1", "Modern Art", "2006", "2", "70", "B"),
    ("4", "EC1", "Modern Art", "999", "2", "50", "C"),
    ("5", "EC2", "French", "2008", "3", "60", "B"),
    ("6", "EC2", "French", "2008", "3", "60", "B"),
    ("7", "EC2", "French", "2007", "4", None, None),
]

ODD_ROWS = [
    ("8", "EC3", "Modern Art", "n/a", "1", "abs", "a+"),
    ("9", "EC3", "Modern Art", " 2008", "1", " 72", "A +"),
    ("10", "EC3", "Modern Art", "2007.0", "1", "59.9", "B"),
    ("11", "EC3", "Modern  Art", "2009", "1", "1e2", "A+"),
    ("12", "EC3", None, "2009", "1", "", "F"),
    ("13", "EC3", "Modern Art", None, "1", "-5", "F"),
    ("14", "EC3", "Modern Art", "", "1", "101", "A+"),
]


@pytest.fixture
def sample(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ROWS + ODD_ROWS, COLUMNS)


def _ids(df):
    return sorted(int(r.student_id) for r in df.collect())


def test_filter_styles_on_sample_rows(sample):
    assert _ids(exams.filter_text_year(sample)) == [1, 2, 4]  # '999' passes as text
    assert _ids(exams.filter_strict_year(sample)) == [1, 2]
    assert _ids(exams.filter_numeric_year(sample)) == [1, 2]
    assert _ids(exams.filter_numeric_year_by_name(sample)) == [1, 2]


def test_filter_styles_on_odd_rows(odd, ansi):
    assert _ids(exams.filter_text_year(odd)) == [1, 2, 4, 8, 10]
    assert _ids(exams.filter_strict_year(odd)) == [1, 2]
    assert _ids(exams.filter_numeric_year(odd)) == [1, 2, 9, 10]
    assert _ids(exams.filter_numeric_year_by_name(odd)) == [1, 2, 9, 10]


def test_row_function_filter_matches_native(odd):
    def from_2007(row):
        if row.subject != "Modern Art" or row.year is None:
            return False
        text = row.year
        body = text[1:] if text[:1] in "+-" else text
        return body.isascii() and body.isdigit() and int(text) >= 2007

    assert _ids(exams.filter_rows(odd, from_2007)) == _ids(exams.filter_strict_year(odd))


def test_pass_flags(sample, odd):
    flags = {r.student_id: r["pass"] for r in exams.with_pass_flag(odd).collect()}
    assert flags["2"] is True and flags["7"] is None
    assert flags["8"] is False and flags["9"] is False  # 'a+' and 'A +'
    assert sum(1 for v in flags.values() if v) == 3
    assert exams.with_pass_flag(sample).columns[-1] == "pass"


def test_registered_pass_function_matches_native(spark, odd):
    name = exams.register_pass_function(spark, "passed_grade")
    both = odd.select("student_id", F.call_udf(name, F.col("grade")).alias("udf"), exams.pass_flag().alias("native"))
    assert all(r.udf == r.native for r in both.collect())
    sql = spark.sql("SELECT passed_grade('A+') AS a, passed_grade('B') AS b, passed_grade(NULL) AS c").first()
    assert (sql.a, sql.b, sql.c) == (True, False, None)


def test_score_range(sample, odd):
    got = {r.subject: (r.max_score, r.min_score) for r in exams.score_range(sample).collect()}
    assert got == {"Modern Art": (100, 9), "French": (60, 60)}
    odd_got = {r.subject: (r.max_score, r.min_score) for r in exams.score_range(odd).collect()}
    assert odd_got["Modern Art"] == (101, -5)
    assert odd_got[None] == (None, None)
    assert odd_got["Modern  Art"] == (100, 100)


def test_grade_counts(odd):
    rows = exams.grade_counts(odd).collect()
    assert rows[0].subject is None
    french = [(r.total, r.year) for r in rows if r.subject == "French"]
    assert french == [(1, "2007"), (2, "2008")]
    keys = [(r.subject or "", r.total) for r in rows]
    assert keys == sorted(keys)


def test_distinct_scores(odd):
    assert sorted(exams.distinct_scores(odd).collect(), key=lambda r: (r.score is None, r.score or "")) == [
        ("60",), (None,)
    ]


def test_score_stats(sample, odd):
    got = {(r.subject, r.year): (r.average, r.std) for r in exams.score_stats(sample).collect()}
    assert got[("Modern Art", "2007")] == (54.5, 64.35)
    assert got[("Modern Art", "2006")] == (70.0, None)
    assert got[("French", "2008")] == (60.0, 0.0)
    assert got[("French", "2007")] == (None, None)
    odd_got = {(r.subject, r.year): r.average for r in exams.score_stats(odd).collect()}
    assert odd_got[("Modern Art", "2007.0")] == 59.9


def test_score_pivot(sample, odd):
    rows = {r.subject: r.asDict() for r in exams.score_pivot(odd).collect()}
    assert list(exams.score_pivot(odd).columns[:3]) == ["subject", "2005_average", "2005_std"]
    assert rows["Modern Art"]["2007_average"] == 54.5
    assert rows["Modern Art"]["2007_std"] == 64.35
    assert rows["Modern Art"]["2006_std"] is None
    assert rows["French"]["2008_std"] == 0.0
    assert rows[None]["2009_average"] is None  # '' is not a number
    assert "Modern  Art" in rows


def test_preview_rows(odd):
    rows = exams.preview_rows(odd, 5).collect()
    assert len(rows) == 5
    assert all(tuple(r) in ROWS + ODD_ROWS for r in rows)
    assert exams.preview_rows(odd, 100).count() == len(ROWS) + len(ODD_ROWS)


def test_pass_rate(odd):
    got = {(r.subject, r.year_value): (r.graded, r.passed, r.pass_rate) for r in exams.pass_rate(odd).collect()}
    assert got[("Modern Art", 2007)] == (3, 1, 1 / 3)  # 2007 and 2007.0
    assert got[("French", 2007)] == (0, 0, None)
    assert got[("Modern Art", None)][0] == 3
    assert math.isclose(sum(v[1] for v in got.values()), 3)


def test_counts_by_subject_year(odd):
    got = {(r.subject, r.year): r.total for r in exams.counts_by_subject_year(odd).collect()}
    assert got[("French", "2008")] == 2
    assert sum(got.values()) == len(ROWS) + len(ODD_ROWS)


def test_strict_int_helper_is_native(odd):
    plan = odd.filter(strict_int("year") >= 2007)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_center_grade_mix(odd):
    got = {(r.exam_center_id, r.year_value): r.asDict() for r in exams.center_grade_mix(odd).collect()}
    ec1 = got[("EC1", 2007)]
    assert ec1["graded"] == 2 and ec1["share_a_plus"] == 0.5 and ec1["share_c"] == 0.5
    assert got[("EC2", 2007)]["graded"] == 0 and got[("EC2", 2007)]["share_b"] is None
    ec3 = got[("EC3", None)]
    assert ec3["graded"] == 3 and ec3["share_a_plus"] == 1 / 3  # 'a+' is not A+
    assert list(exams.center_grade_mix(odd).columns) == [
        "exam_center_id", "year_value", "graded", "share_a_plus", "share_a", "share_b", "share_c", "share_f"]


def test_quartiles_from_parts_equal_those_from_all_rows(spark):
    rows = [("EC1", str(2005 + i % 3), str(i * 7 % 101)) for i in range(60)] + [("EC2", "2005", " 59.9"), ("EC2", "n/a", "3"), ("EC2", "2005", "101")]
    table = spark.createDataFrame(rows, "exam_center_id string, year string, score string")
    whole = exams.score_summary(table)
    parts = exams.score_summary(table.filter("year <> '2006'")).unionAll(exams.score_summary(table.filter("year = '2006'")))
    got = {(r.exam_center_id, r.year): tuple(r)[2:] for r in exams.score_quartiles(parts).collect()}
    assert got == {(r.exam_center_id, r.year): tuple(r)[2:] for r in exams.score_quartiles(whole).collect()}
    assert got["EC2", 2005] == got["EC2", None] == (1, 59.0, 59.0, 59.0)
    scores = sorted(i * 7 % 101 for i in range(60))
    assert got["EC1", None] == (60, scores[14], scores[29], scores[44])


def test_subject_difficulty_solves_the_least_squares_problem(spark):
    rng = np.random.default_rng(4)
    # Made-up scores: subjects a to e share students, f and g share others, and h stands alone.
    rows = [(f"s{i}", "abcde"[int(j)], int(rng.integers(0, 101))) for i in range(40) for j in rng.integers(0, 5, 1 + i % 4)]
    rows += [(f"t{i}", "fg"[i % 2 if i < 6 else j], 10 * i + j) for i in range(9) for j in range(2)] + [("u", "h", 30), ("u", "h", 41)]
    odd = [("s1", None, "5"), ("s1", "  ", "5"), ("s1", "a", "101"), ("s1", "b", "abs"), ("s2", "z", None)]
    spelled = [(s, f"  {t.upper()} " if i % 3 else t, f" {score}.9") for i, (s, t, score) in enumerate(rows) if score < 100]
    rows = [r for r in rows if r[2] < 100]
    table = spark.createDataFrame(spelled + odd, "student_id string, subject string, score string")
    got = {r.subject: r for r in exams.subject_difficulty(table.repartition(5)).collect()}

    students, subjects = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(students) + len(subjects)))
    for i, (student, subject, _) in enumerate(rows):
        design[i, [students.index(student), len(students) + subjects.index(subject)]] = 1
    solution = np.linalg.lstsq(design, np.array([r[2] for r in rows], float), rcond=None)[0]
    for linked in ("abcde", "fg", "h"):
        ability = np.mean([solution[students.index(r[0])] for r in rows if r[1] in linked])
        for subject in linked:
            mine = [r for r in rows if r[1] == subject]
            r = got[subject]
            assert (r.exams, r.students) == (len(mine), len({m[0] for m in mine}))
            assert math.isclose(r.mean_score, np.mean([m[2] for m in mine]))
            assert math.isclose(r.adjusted_mean, solution[len(students) + subjects.index(subject)] + ability, abs_tol=1e-8)
    assert sorted(got) == subjects


def test_subject_difficulty_of_no_rows_and_of_too_many_subjects(spark):
    table = spark.createDataFrame([("1", "a", "5"), ("1", "b", "5")], "student_id string, subject string, score string")
    assert exams.subject_difficulty(table.filter("false")).count() == 0
    with pytest.raises(ValueError, match="more than 1 subjects"):
        exams.subject_difficulty(table, max_subjects=1)

"""Exam results: filters, pass flags and grouped score statistics.

Exam exports arrive as text (``student_id, exam_center_id, subject, year,
quarter, score, grade``). Numbers are read with the lenient helpers in
:mod:`batchlens.functions.parsing`, never compared as text: as text ``'9'``
sorts above ``'100'``. Subjects, years and grades are grouped exactly as
written, with NULL forming its own group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from batchlens.functions.parsing import strict_int, to_int, to_number

# Grade that counts as a pass.
PASSING_GRADE = "A+"

# Exam years reported as pivot columns.
PIVOT_YEARS = ("2005", "2006", "2007", "2008", "2009", "2010", "2011", "2012")


# ---------------------------------------------------------------- pass flag


def pass_flag(grade: Column | str = "grade", passing: str = PASSING_GRADE) -> Column:
    """True when the grade equals ``passing`` exactly; NULL for a NULL grade."""
    g = F.col(grade) if isinstance(grade, str) else grade
    return g == F.lit(passing)


def with_pass_flag(
    exams: DataFrame, grade_col: str = "grade", passing: str = PASSING_GRADE, name: str = "pass"
) -> DataFrame:
    """Every row with a boolean ``pass`` column (exact, case-sensitive match)."""
    return exams.withColumn(name, pass_flag(grade_col, passing))


def register_pass_function(spark: SparkSession, name: str = "passed", passing: str = PASSING_GRADE) -> str:
    """Register ``name(grade)`` as a vectorized SQL function and return the name.

    Callers can then use it from SQL or ``F.call_udf(name, col)``. It is an
    Arrow-batched pandas function with the same result as :func:`pass_flag`;
    prefer :func:`pass_flag` in plans, since a built-in comparison stays in
    generated code and can be pushed into scans.
    """
    @F.pandas_udf(BooleanType())
    def passed(grades: pd.Series) -> pd.Series:
        result = grades == passing
        return result.astype("boolean").mask(grades.isna())

    spark.udf.register(name, passed)
    return name


# ---------------------------------------------------------------- filters


def filter_text_year(
    exams: DataFrame, subject: str = "Modern Art", from_year: str = "2007"
) -> DataFrame:
    """Rows of ``subject`` whose year text sorts at or after ``from_year``.

    Written as a SQL predicate; the comparison is on text, so ``'999'`` and
    ``'n/a'`` pass while ``' 2008'`` does not. Both conditions reach the scan
    as pushed filters.
    """
    return exams.filter(f"subject = '{_sql_text(subject)}' AND year >= '{_sql_text(from_year)}'")


def filter_strict_year(exams: DataFrame, subject: str = "Modern Art", from_year: int = 2007) -> DataFrame:
    """Rows of ``subject`` whose year is a strict integer of at least ``from_year``.

    Years that are not strict integers (``' 2008'``, ``'2007.0'``, NULL) are
    left out instead of failing the job.
    """
    return exams.filter((F.col("subject") == subject) & (strict_int("year") >= from_year))


def filter_numeric_year(exams: DataFrame, subject: str = "Modern Art", from_year: int = 2007) -> DataFrame:
    """Rows of ``subject`` whose leniently parsed year is at least ``from_year``.

    Columns are bound to ``exams`` itself; :func:`filter_numeric_year_by_name`
    resolves them by name and gives the same rows.
    """
    return exams.filter((exams["subject"] == subject) & (to_int(exams["year"]) >= from_year))


def filter_numeric_year_by_name(exams: DataFrame, subject: str = "Modern Art", from_year: int = 2007) -> DataFrame:
    """As :func:`filter_numeric_year`, with columns resolved by name."""
    return exams.filter((F.col("subject") == subject) & (to_int(F.col("year")) >= from_year))


def filter_rows(exams: DataFrame, predicate: Callable[[Row], bool | None]) -> DataFrame:
    """Keep rows for which a Python function of the whole row returns True.

    This is the escape hatch for row logic that built-in expressions cannot
    state. The function runs in Arrow-batched Python workers and blocks
    filter pushdown, so prefer a Column predicate whenever one exists.
    """
    udf = F.udf(lambda r: bool(predicate(r)) if r is not None else False, BooleanType(), useArrow=True)
    return exams.filter(udf(F.struct(*[F.col(c) for c in exams.columns])))


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


# ---------------------------------------------------------------- statistics


def score_range(exams: DataFrame) -> DataFrame:
    """Highest and lowest integer score per subject: ``(subject, max_score, min_score)``."""
    score = to_int("score")
    return exams.groupBy("subject").agg(F.max(score).alias("max_score"), F.min(score).alias("min_score"))


def grade_counts(exams: DataFrame) -> DataFrame:
    """Rows per subject and grade, with the group's smallest year text.

    Returns ``(total, subject, year)`` sorted by subject (NULL first) and
    total; the grade is a grouping key but is not shown.
    """
    counts = exams.groupBy("subject", "grade").agg(
        F.count(F.lit(1)).alias("total"), F.min("year").alias("year")
    )
    return counts.orderBy(F.col("subject").asc_nulls_first(), "total").select("total", "subject", "year")


def distinct_scores(exams: DataFrame, subject: str = "French") -> DataFrame:
    """Distinct score texts recorded for ``subject`` (NULL is one value)."""
    return exams.filter(F.col("subject") == subject).select("score").distinct()


def _mean_and_std(values: Column) -> tuple[Column, Column]:
    return F.round(F.avg(values), 2), F.round(F.stddev_samp(values), 2)


def score_stats(exams: DataFrame) -> DataFrame:
    """Mean and sample deviation of scores per subject and year, to 2 places.

    Returns ``(subject, year, average, std)``; ``std`` is NULL with one
    score, both are NULL with none.
    """
    avg, std = _mean_and_std(to_number("score"))
    return exams.groupBy("subject", "year").agg(avg.alias("average"), std.alias("std"))


def score_pivot(exams: DataFrame, years: Sequence[str] = PIVOT_YEARS) -> DataFrame:
    """Score mean and deviation per subject with two columns per year.

    Columns are named ``<year>_average`` and ``<year>_std``. The years are
    given, so Spark does not run a job to discover them. Every subject has a
    row, even with no row in any listed year.
    """
    avg, std = _mean_and_std(F.col("score_value"))
    return (
        exams.withColumn("score_value", to_number("score"))
        .groupBy("subject")
        .pivot("year", list(years))
        .agg(avg.alias("average"), std.alias("std"))
    )


def preview_rows(exams: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows, unchanged, in no particular order."""
    return exams.limit(n)


def pass_rate(exams: DataFrame, passing: str = PASSING_GRADE) -> DataFrame:
    """Share of graded rows with the passing grade, per subject and year.

    Returns ``(subject, year_value, graded, passed, pass_rate)``; the year is
    parsed leniently and ``pass_rate`` is NULL when nothing is graded.
    """
    graded = F.count("grade")
    passed = F.count_if(F.col("grade") == passing)
    counts = exams.groupBy("subject", to_int("year").alias("year_value")).agg(
        graded.alias("graded"), passed.alias("passed")
    )
    return counts.withColumn(
        "pass_rate",
        F.try_divide(F.col("passed").cast("double"), F.when(F.col("graded") > 0, F.col("graded")).cast("double")),
    )


# Grades reported by the grade mix, best first.
GRADES = ("A+", "A", "B", "C", "F")


def center_grade_mix(exams: DataFrame, grades: Sequence[str] = GRADES) -> DataFrame:
    """Share of each grade among graded rows, per exam centre and parsed year.

    Returns ``(exam_center_id, year_value, graded, share_<grade>...)`` where
    the share columns are named ``share_a_plus``, ``share_a`` and so on;
    grades are matched exactly, so ``'a+'`` counts toward no share. One
    aggregation with a conditional count per grade.
    """
    graded = F.count("grade")

    def share(grade: str):
        name = "share_" + grade.lower().replace("+", "_plus")
        return F.try_divide(
            F.count_if(F.col("grade") == grade).cast("double"), F.when(graded > 0, graded).cast("double")
        ).alias(name)

    return exams.groupBy("exam_center_id", to_int("year").alias("year_value")).agg(
        graded.alias("graded"), *[share(g) for g in grades]
    )


def counts_by_subject_year(exams: DataFrame) -> DataFrame:
    """Rows per subject and year as written: ``(subject, year, total)``."""
    return exams.groupBy("subject", "year").agg(F.count(F.lit(1)).alias("total"))


def student_progress(exams: DataFrame) -> DataFrame:
    """How each student's score in a subject changed from the first sitting to the latest.

    A sitting is a year and quarter, and its best score counts. Rows need a
    subject, a year of four digits, a quarter of 1 to 4 and a score of 0 to
    100. Returns ``(student_id, subject, sittings, first_score, last_score,
    change)`` for students with two sittings or more; repeated rows change
    nothing.
    """
    rows = exams.select(
        "student_id", "subject", *(to_int(c).cast("int").alias(c) for c in ("year", "quarter", "score"))
    ).filter("subject IS NOT NULL AND year BETWEEN 1000 AND 9999 AND quarter BETWEEN 1 AND 4 AND score BETWEEN 0 AND 100")
    sittings = rows.groupBy("student_id", "subject", "year", "quarter").agg(F.max("score").alias("score"))
    when = F.struct("year", "quarter")
    return sittings.groupBy("student_id", "subject").agg(
        F.count(F.lit(1)).alias("sittings"),
        F.min_by("score", when).alias("first_score"),
        F.max_by("score", when).alias("last_score"),
    ).filter("sittings >= 2").withColumn("change", F.col("last_score") - F.col("first_score"))


def score_summary(exams: DataFrame) -> DataFrame:
    """How often each score occurs, per exam centre and year: ``(exam_center_id, year, score, scores)``.

    With scores of 0 to 100 a centre's year has at most 101 rows, and
    summaries of different years, or of the same year in parts, can be put
    together. Rows need a year of four digits and a score in that range.
    """
    rows = exams.select("exam_center_id", to_int("year").alias("year"), to_int("score").alias("score"))
    usable = rows.filter("year BETWEEN 1000 AND 9999 AND score BETWEEN 0 AND 100")
    return usable.groupBy("exam_center_id", "year", "score").agg(F.count(F.lit(1)).alias("scores"))


def score_quartiles(summary: DataFrame) -> DataFrame:
    """Score quartiles from :func:`score_summary`, per centre and year and, with a NULL year, over all years.

    Returns ``(exam_center_id, year, scores, lower_quartile, median,
    upper_quartile)``. A quartile is the lowest score that at least its share
    of the rows don't exceed, so it is exact.
    """
    years = F.explode(F.array(F.col("year"), F.lit(None).cast("int"))).alias("year")
    group = ["exam_center_id", "year"]
    counts = summary.select("exam_center_id", years, "score", "scores").groupBy(*group, "score").agg(F.sum("scores").alias("scores"))
    rising = Window.partitionBy(*group).orderBy("score")
    placed = counts.withColumn("until", F.sum("scores").over(rising)).withColumn(
        "total", F.sum("scores").over(Window.partitionBy(*group))
    )

    def quartile(quarters: int, name: str) -> Column:
        return F.min(F.when(4 * F.col("until") >= quarters * F.col("total"), F.col("score"))).cast("double").alias(name)

    return placed.groupBy(*group).agg(
        F.sum("scores").alias("scores"), quartile(1, "lower_quartile"), quartile(2, "median"), quartile(3, "upper_quartile")
    )


def _subject_links(students: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of subjects, how strongly a batch's students tie them together."""
    for batch in students:
        cells = batch["cells"].flatten()
        subject, exams, total = (cells.field(name) for name in ("subject", "exams", "total"))
        names, column = np.unique(subject.to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
        row = np.repeat(np.arange(len(batch)), batch["cells"].value_lengths().to_numpy())
        counts = np.zeros((len(batch), len(names)))
        counts[row, column] = exams.to_numpy()
        sums = np.bincount(row, total.to_numpy(), len(batch))
        share = counts / counts.sum(axis=1, keepdims=True)
        ties = counts.T @ share
        one, other = np.nonzero(ties)
        own = one == other
        yield pa.record_batch(
            [pa.array(names[one], pa.string()), pa.array(names[other], pa.string()), pa.array(ties[one, other]),
             pa.array(np.where(own, (share.T @ sums)[one], 0.0))],
            ["subject", "other", "tie", "expected"],
        )


def subject_difficulty(exams: DataFrame, max_subjects: int = 1000) -> DataFrame:
    """Mean score per subject, as taken and as if all subjects had equally able students.

    A score is taken as the student's ability plus the subject's level, and
    both are fitted by least squares over all rows. Subjects can be compared
    where students link them, directly or through other subjects; over the
    rows of such a set abilities average 0. Returns ``(subject, exams,
    students, mean_score, adjusted_mean)``; the lower ``adjusted_mean``, the
    harder the subject.

    Rows need a student, a subject and a score of 0 to 100; repeated rows each
    count. Case and surplus spaces don't tell subjects apart. Abilities are
    eliminated student by student in the tasks. What is left is one equation
    per subject, solved on the driver, so more than ``max_subjects`` subjects
    raise a ValueError.
    """
    subject = F.lower(F.regexp_replace(F.trim("subject"), " +", " "))
    rows = exams.select("student_id", subject.alias("subject"), to_int("score").alias("score")).filter(
        "student_id IS NOT NULL AND subject <> '' AND score BETWEEN 0 AND 100"
    )
    cells = rows.groupBy("student_id", "subject").agg(
        F.count(F.lit(1)).alias("exams"), F.sum("score").alias("total")
    )
    subjects = cells.groupBy("subject").agg(
        F.sum("exams").alias("exams"), F.count(F.lit(1)).alias("students"), F.sum("total").alias("total")
    )
    known = subjects.orderBy("subject").limit(max_subjects + 1).toPandas()
    if len(known) > max_subjects:
        raise ValueError(f"more than {max_subjects} subjects")

    links = cells.groupBy("student_id").agg(
        F.collect_list(F.struct("subject", "exams", "total")).alias("cells")
    ).select("cells").mapInArrow(_subject_links, "subject string, other string, tie double, expected double")
    links = links.groupBy("subject", "other").agg(F.sum("tie").alias("tie"), F.sum("expected").alias("expected")).toPandas()

    place = {name: i for i, name in enumerate(known["subject"])}
    one, other = links["subject"].map(place).to_numpy(int), links["other"].map(place).to_numpy(int)
    count, total = known["exams"].to_numpy(float), known["total"].to_numpy(float)
    ties = np.zeros((len(known), len(known)))
    ties[one, other] = links["tie"]
    expected = np.bincount(one, links["expected"], len(known))
    levels = _subject_levels(count, total, ties, expected)
    return exams.sparkSession.createDataFrame(
        [
            (name, int(n), int(students), float(t / n), float(level))
            for name, n, students, t, level in zip(known["subject"], count, known["students"], total, levels)
        ],
        "subject string, exams bigint, students bigint, mean_score double, adjusted_mean double",
    )


def _subject_levels(count: np.ndarray, total: np.ndarray, ties: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Solve for the subjects' levels, each linked set's rows keeping their total score."""
    linked = ties > 0
    while (wider := linked @ linked).sum() > linked.sum():
        linked = wider
    size = linked @ count
    # Levels of a linked set are known but for a constant, which its total score settles.
    settle = linked * np.outer(count, count) / size[:, None]
    return np.linalg.solve(np.diag(count) - ties + settle, total - expected + count * (linked @ total) / size)

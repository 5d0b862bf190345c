"""Jobs over exam results (``exam_results``), all columns text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import exams
from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

_COLUMNS = "student_id, exam_center_id, subject, year, quarter, score, grade"

# Lenient numbers as DuckDB states them: trim spaces, accept a decimal number.
_NUM = r"""CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"""
_INT = "TRY_CAST(trunc(" + _NUM + ") AS INTEGER)"


def _num(c: str) -> str:
    return _NUM.format(c=c)


def int_sql(c: str) -> str:
    """DuckDB expression for the lenient integer of text column ``c``."""
    return _INT.format(c=c)


# Half-up rounding to two places of a double's shortest decimal form.
def _round2(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def _exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_results")


def exam_pass_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam row with a ``pass`` flag (grade exactly ``A+``)."""
    return exams.with_pass_flag(_exams(spark, tables_dir))


EXAM_PASS_FLAGS_SQL = f"SELECT {_COLUMNS}, grade = 'A+' AS pass FROM exam_results"


def exam_filter_text_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modern Art rows from 2007 on, comparing the year as text."""
    return exams.filter_text_year(_exams(spark, tables_dir))


EXAM_FILTER_TEXT_YEAR_SQL = f"""
SELECT {_COLUMNS} FROM exam_results WHERE subject = 'Modern Art' AND year >= '2007'
"""


def exam_filter_row_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modern Art rows from 2007 on, reading the year as a strict integer."""
    return exams.filter_strict_year(_exams(spark, tables_dir))


EXAM_FILTER_ROW_FUNCTION_SQL = rf"""
SELECT {_COLUMNS} FROM exam_results
WHERE subject = 'Modern Art' AND regexp_full_match(year, '[+-]?\d+') AND TRY_CAST(year AS INTEGER) >= 2007
"""


def exam_filter_numeric_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modern Art rows from 2007 on, converting the year to a number leniently."""
    return exams.filter_numeric_year(_exams(spark, tables_dir))


EXAM_FILTER_NUMERIC_YEAR_SQL = f"""
SELECT {_COLUMNS} FROM exam_results WHERE subject = 'Modern Art' AND {int_sql('year')} >= 2007
"""


def exam_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest integer score per subject."""
    return exams.score_range(_exams(spark, tables_dir))


EXAM_SCORE_RANGE_SQL = f"""
SELECT subject, max({int_sql('score')}) AS max_score, min({int_sql('score')}) AS min_score
FROM exam_results GROUP BY subject
"""


def exam_grade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per subject and grade, with the group's smallest year."""
    return exams.grade_counts(_exams(spark, tables_dir))


EXAM_GRADE_COUNTS_SQL = """
SELECT count(*) AS total, subject, min(year) AS year FROM exam_results
GROUP BY subject, grade ORDER BY subject NULLS FIRST, total
"""


def exam_distinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct score texts recorded for French."""
    return exams.distinct_scores(_exams(spark, tables_dir))


EXAM_DISTINCT_SCORES_SQL = """
SELECT DISTINCT score FROM exam_results WHERE subject = 'French'
"""


def exam_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of scores per subject and year, to two places."""
    return exams.score_stats(_exams(spark, tables_dir))


EXAM_SCORE_STATS_SQL = f"""
SELECT subject, year, {_round2('avg(' + _num('score') + ')')} AS average,
       {_round2('stddev_samp(' + _num('score') + ')')} AS std
FROM exam_results GROUP BY subject, year
"""


def exam_score_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score mean and deviation per subject, two columns per exam year."""
    return exams.score_pivot(_exams(spark, tables_dir))


EXAM_SCORE_PIVOT_SQL = "SELECT subject, " + ", ".join(
    f"{_round2('avg(' + _num('score') + f') FILTER (WHERE year = {y!r})')} AS \"{y}_average\", "
    f"{_round2('stddev_samp(' + _num('score') + f') FILTER (WHERE year = {y!r})')} AS \"{y}_std\""
    for y in exams.PIVOT_YEARS
) + " FROM exam_results GROUP BY subject"


def exam_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty exam rows, unchanged, in no particular order."""
    return exams.preview_rows(_exams(spark, tables_dir), 20)


def exam_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of graded rows with grade A+, per subject and parsed year."""
    return exams.pass_rate(_exams(spark, tables_dir))


EXAM_PASS_RATE_SQL = f"""
SELECT subject, {int_sql('year')} AS year_value, count(grade) AS graded,
       count(*) FILTER (WHERE grade = 'A+') AS passed,
       CASE WHEN count(grade) > 0 THEN (count(*) FILTER (WHERE grade = 'A+')) / count(grade) END AS pass_rate
FROM exam_results GROUP BY subject, year_value
"""


def exam_center_grade_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each grade per exam centre and parsed year."""
    return exams.center_grade_mix(_exams(spark, tables_dir))


EXAM_CENTER_GRADE_MIX_SQL = f"""
SELECT exam_center_id, {int_sql('year')} AS year_value, count(grade) AS graded,
""" + ",\n".join(
    f"CASE WHEN count(grade) > 0 THEN (count(*) FILTER (WHERE grade = '{g}')) / count(grade) END "
    f"AS share_{g.lower().replace('+', '_plus')}"
    for g in exams.GRADES
) + """
FROM exam_results GROUP BY exam_center_id, year_value
"""


def exam_counts_by_subject_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per subject and year as written."""
    return exams.counts_by_subject_year(_exams(spark, tables_dir))


EXAM_COUNTS_BY_SUBJECT_YEAR_SQL = """
SELECT subject, year, count(*) AS total FROM exam_results GROUP BY subject, year
"""


def student_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's change of score in a subject from the first sitting to the latest."""
    return exams.student_progress(_exams(spark, tables_dir))


STUDENT_PROGRESS_SQL = f"""
WITH rows AS (
  SELECT student_id, subject, {int_sql("year")} AS y, {int_sql("quarter")} AS q, {int_sql("score")} AS s
  FROM exam_results
), sittings AS (
  SELECT student_id, subject, y, q, max(s) AS s FROM rows
  WHERE subject IS NOT NULL AND y BETWEEN 1000 AND 9999 AND q BETWEEN 1 AND 4 AND s BETWEEN 0 AND 100
  GROUP BY ALL
)
SELECT student_id, subject, count(*) AS sittings, arg_min(s, 10 * y + q) AS first_score,
       arg_max(s, 10 * y + q) AS last_score, arg_max(s, 10 * y + q) - arg_min(s, 10 * y + q) AS change
FROM sittings GROUP BY student_id, subject HAVING count(*) >= 2
"""


def center_score_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score quartiles per exam centre and year, and per centre over all years.

    The counts behind them are stored by year. A new year adds its own, and
    the figures over all years come from the stored counts alone.
    """
    stored = write_table(
        exams.score_summary(_exams(spark, tables_dir)), new_output_dir(spark, "center_scores"), partition_by=["year"]
    )
    return exams.score_quartiles(stored)


CENTER_SCORE_QUARTILES_SQL = f"""
WITH usable AS (
  SELECT exam_center_id, {int_sql('year')} AS year, {int_sql('score')} AS score FROM exam_results
  WHERE {int_sql('year')} BETWEEN 1000 AND 9999 AND {int_sql('score')} BETWEEN 0 AND 100
)
SELECT exam_center_id, year, count(*) AS scores, CAST(quantile_disc(score, 0.25) AS DOUBLE) AS lower_quartile,
       CAST(quantile_disc(score, 0.5) AS DOUBLE) AS median, CAST(quantile_disc(score, 0.75) AS DOUBLE) AS upper_quartile
FROM usable GROUP BY GROUPING SETS ((exam_center_id, year), (exam_center_id))
"""


def subject_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How hard each subject is, allowing for how able the students are who sit it."""
    return exams.subject_difficulty(_exams(spark, tables_dir))

"""Jobs joining visit tallies (``visit_counts``) with users (``members``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import visits
from batchlens.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "visit_counts"), read_table(spark, tables_dir, "members")


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit tallies paired with the user of the same id."""
    return visits.join_inner(*_tables(spark, tables_dir))


JOIN_INNER_SQL = """
SELECT v.user_id, v.visits, m.name FROM visit_counts v JOIN members m ON v.user_id = m.user_id
"""


def join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit tally with its user's name in capitals, BLANK when unknown."""
    return visits.join_left(*_tables(spark, tables_dir))


JOIN_LEFT_SQL = """
SELECT v.user_id, v.visits, coalesce(upper(m.name), 'BLANK') AS name
FROM visit_counts v LEFT JOIN members m ON v.user_id = m.user_id
"""


def join_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user with the visits of each matching tally, 0 when none."""
    return visits.join_right(*_tables(spark, tables_dir))


JOIN_RIGHT_SQL = """
SELECT m.user_id, CASE WHEN v.user_id IS NULL THEN 0 ELSE v.visits END AS visits, m.name
FROM visit_counts v RIGHT JOIN members m ON v.user_id = m.user_id
"""


def join_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tally and every user, with both defaults applied."""
    return visits.join_full(*_tables(spark, tables_dir))


JOIN_FULL_SQL = """
SELECT coalesce(v.user_id, m.user_id) AS user_id,
       CASE WHEN v.user_id IS NULL AND m.user_id IS NOT NULL THEN 0 ELSE v.visits END AS visits,
       coalesce(upper(m.name), 'BLANK') AS name
FROM visit_counts v FULL JOIN members m ON v.user_id = m.user_id
"""


def visit_join_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and defaulted rows of the five joins of tallies and users."""
    return visits.join_report(*_tables(spark, tables_dir))


VISIT_JOIN_REPORT_SQL = """
WITH l AS (SELECT m.user_id AS mk, m.name FROM visit_counts v LEFT JOIN members m ON v.user_id = m.user_id),
     r AS (SELECT v.user_id AS vk, m.name FROM visit_counts v RIGHT JOIN members m ON v.user_id = m.user_id),
     lc AS (SELECT count(*) AS rows, count(*) FILTER (WHERE mk IS NOT NULL) AS pairs,
                   count(*) FILTER (WHERE name IS NULL) AS blank FROM l),
     rc AS (SELECT count(*) AS rows, count(*) FILTER (WHERE vk IS NULL) AS lone,
                   count(*) FILTER (WHERE vk IS NULL AND name IS NULL) AS lone_blank FROM r)
SELECT 'inner' AS join_type, pairs AS rows, CAST(0 AS BIGINT) AS blank_names, CAST(0 AS BIGINT) AS zero_visits FROM lc
UNION ALL SELECT 'left', rows, blank, 0 FROM lc
UNION ALL SELECT 'right', rows, 0, lone FROM rc
UNION ALL SELECT 'full', lc.rows + rc.lone, lc.blank + rc.lone_blank, rc.lone FROM lc, rc
UNION ALL SELECT 'cross', (SELECT count(*) FROM visit_counts) * (SELECT count(*) FROM members), 0, 0
"""


def visit_totals_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user with its tally count and visit total."""
    return visits.visit_totals_by_user(*_tables(spark, tables_dir))


VISIT_TOTALS_BY_MEMBER_SQL = """
SELECT m.user_id, m.name, count(v.user_id) AS visit_rows,
       CAST(coalesce(sum(v.visits), 0) AS BIGINT) AS total_visits
FROM members m LEFT JOIN visit_counts v ON v.user_id = m.user_id
GROUP BY m.user_id, m.name
"""


def top_members_by_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 users with the most visits."""
    return visits.top_users_by_visits(*_tables(spark, tables_dir), 50)


TOP_MEMBERS_BY_VISITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_visits DESC, user_id) AS INTEGER) AS rank,
       user_id, name, total_visits
FROM (SELECT m.user_id, m.name, CAST(coalesce(sum(v.visits), 0) AS BIGINT) AS total_visits
      FROM members m LEFT JOIN visit_counts v ON v.user_id = m.user_id GROUP BY m.user_id, m.name)
ORDER BY total_visits DESC, user_id LIMIT 50
"""

"""Jobs over whole subtitle files (``subtitle_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import subtitles
from batchlens.sources.tables import read_table


def subtitle_cues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed captions, with those whose times run backwards or overlap marked."""
    return subtitles.subtitle_cues(read_table(spark, tables_dir, "subtitle_lines"))


SUBTITLE_CUES_SQL = r"""
WITH l AS (
  SELECT DISTINCT course_id, file_name, line_no,
         regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line
  FROM subtitle_lines
), t AS (
  SELECT *, regexp_full_match(line, '\d\d:\d\d:\d\d,\d{3} --> \d\d:\d\d:\d\d,\d{3}') AS timing FROM l
), parts AS (
  SELECT *, count(*) FILTER (timing OR line = '') OVER (PARTITION BY course_id, file_name ORDER BY line_no) AS part FROM t
), texts AS (
  SELECT course_id, file_name, part, string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM parts WHERE NOT timing AND line <> '' GROUP BY ALL
), cues AS (
  SELECT *, CAST(line[1:2] AS BIGINT) * 3600000 + CAST(line[4:5] AS BIGINT) * 60000
            + CAST(line[7:8] AS BIGINT) * 1000 + CAST(line[10:12] AS BIGINT) AS start_ms,
         CAST(line[18:19] AS BIGINT) * 3600000 + CAST(line[21:22] AS BIGINT) * 60000
            + CAST(line[24:25] AS BIGINT) * 1000 + CAST(line[27:29] AS BIGINT) AS end_ms
  FROM parts WHERE timing
)
SELECT course_id, file_name, line_no, start_ms, end_ms, coalesce(text, '') AS text, end_ms <= start_ms AS backwards,
       coalesce(start_ms < max(end_ms) OVER (PARTITION BY course_id, file_name ORDER BY line_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS overlaps
FROM cues LEFT JOIN texts USING (course_id, file_name, part)
"""

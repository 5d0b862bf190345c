"""Keyword jobs over subtitle lines (``subtitle_lines``) and the stop list (``stop_words``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import keywords, sketches
from batchlens.plans.outputs import new_output_dir, write_table, write_word_list
from batchlens.sources.tables import read_table

# Cleaned subtitle words as DuckDB states them. Its regex whitespace class
# lacks the vertical tab, so the kept characters are listed one by one.
WORDS_CTE = r"""
WITH cleaned AS (
  SELECT course_id, lower(regexp_replace(line, '[^a-zA-Z\t\n\x0B\f\r ]', '', 'g')) AS c
  FROM subtitle_lines
), all_words AS (
  SELECT course_id, unnest(string_split(c, ' ')) AS word FROM cleaned WHERE regexp_matches(c, '[a-z]')
), words AS (
  SELECT course_id, word FROM all_words WHERE word <> ''
), keywords AS (
  SELECT course_id, word FROM words WHERE length(word) > 3
), stops AS (
  SELECT DISTINCT word FROM stop_words
)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subtitle_lines")


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent keywords of all subtitles, written as a keyword table."""
    ranked = keywords.top_keywords(_lines(spark, tables_dir), 50)
    return write_table(ranked, new_output_dir(spark, "top_keywords"))


TOP_KEYWORDS_SQL = WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, count(*) AS occurrences FROM keywords GROUP BY word)
ORDER BY occurrences DESC, word LIMIT 50
"""


def top_keywords_no_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent keywords outside the stop list, written as a keyword table."""
    ranked = keywords.top_keywords(_lines(spark, tables_dir), 50, stop_words=_stops(spark, tables_dir))
    return write_table(ranked, new_output_dir(spark, "top_keywords_no_stopwords"))


TOP_KEYWORDS_NO_STOPWORDS_SQL = WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, count(*) AS occurrences FROM keywords
      WHERE word NOT IN (SELECT word FROM stops) GROUP BY word)
ORDER BY occurrences DESC, word LIMIT 50
"""


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword with its occurrences, written sorted by word."""
    counts = keywords.keyword_counts(_lines(spark, tables_dir))
    return write_table(counts, new_output_dir(spark, "keyword_counts")).orderBy("word")


KEYWORD_COUNTS_SQL = WORDS_CTE + """
SELECT word, count(*) AS occurrences FROM keywords GROUP BY word ORDER BY word
"""


def flag_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword with its occurrences and whether it is a stop word."""
    return keywords.flag_stop_words(_lines(spark, tables_dir), _stops(spark, tables_dir))


FLAG_STOPWORDS_SQL = WORDS_CTE + """
SELECT word, count(*) AS occurrences, word IN (SELECT word FROM stops) AS is_stop
FROM keywords GROUP BY word
"""


def stopword_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list as distinct words, exactly as written."""
    return keywords.stop_word_set(_stops(spark, tables_dir))


STOPWORD_TABLE_SQL = """
SELECT DISTINCT word FROM stop_words
"""


def derive_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words found in every course, written as a one-word-per-line list."""
    derived = keywords.derive_stop_words(_lines(spark, tables_dir))
    return write_word_list(derived, new_output_dir(spark, "derive_stopwords"))


DERIVE_STOPWORDS_SQL = WORDS_CTE + """
SELECT word FROM words GROUP BY word
HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitle_lines)
"""


def word_course_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word: the number of courses using it and its occurrences."""
    return keywords.word_course_spread(_lines(spark, tables_dir))


WORD_COURSE_SPREAD_SQL = WORDS_CTE + """
SELECT word, count(DISTINCT course_id) AS courses, count(*) AS occurrences FROM words GROUP BY word
"""


def top_keywords_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's ten most frequent keywords outside the stop list."""
    return keywords.top_keywords_by_course(_lines(spark, tables_dir), _stops(spark, tables_dir), 10)


TOP_KEYWORDS_BY_COURSE_SQL = WORDS_CTE + """
SELECT course_id, CAST(rank AS INTEGER) AS rank, word, occurrences FROM (
  SELECT course_id, word, occurrences,
         row_number() OVER (PARTITION BY course_id ORDER BY occurrences DESC, word) AS rank
  FROM (SELECT course_id, word, count(*) AS occurrences FROM keywords
        WHERE word NOT IN (SELECT word FROM stops) GROUP BY course_id, word))
WHERE rank <= 10
"""


def stopword_share_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: keyword occurrences, stop-word occurrences and their share."""
    return keywords.stopword_share_by_course(_lines(spark, tables_dir), _stops(spark, tables_dir))


STOPWORD_SHARE_BY_COURSE_SQL = WORDS_CTE + """
, per_course AS (
  SELECT course_id, count(*) AS tokens,
         count(*) FILTER (WHERE word IN (SELECT word FROM stops)) AS stop_tokens
  FROM keywords GROUP BY course_id
)
SELECT c.course_id, coalesce(p.tokens, 0) AS tokens, coalesce(p.stop_tokens, 0) AS stop_tokens,
       CASE WHEN coalesce(p.tokens, 0) > 0 THEN p.stop_tokens / p.tokens END AS stop_share
FROM (SELECT DISTINCT course_id FROM subtitle_lines) c LEFT JOIN per_course p ON c.course_id = p.course_id
"""


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 50 most frequent keywords from a one-pass frequent-items sketch."""
    return sketches.approx_top_keywords(_lines(spark, tables_dir), 50)


def approx_distinct_words_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words per course (HyperLogLog sketch)."""
    return sketches.approx_distinct_words_per_course(_lines(spark, tables_dir))


def lecture_keyword_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's ten keywords whose use rises most steeply from lecture to lecture."""
    return keywords.keyword_trends(_lines(spark, tables_dir), _stops(spark, tables_dir), 10)


LECTURE_KEYWORD_TREND_SQL = r"""
WITH numbered AS (
  SELECT course_id, TRY_CAST(regexp_extract(file_name, '(\d+)', 1) AS BIGINT) AS lecture,
         lower(regexp_replace(line, '[^a-zA-Z\t\n\x0B\f\r ]', '', 'g')) AS c
  FROM subtitle_lines
), numbered_ok AS (SELECT * FROM numbered WHERE lecture IS NOT NULL),
lectures AS (
  SELECT course_id, count(*) AS n, sum(lecture) AS sx, sum(lecture * lecture) AS sxx
  FROM (SELECT DISTINCT course_id, lecture FROM numbered_ok) GROUP BY course_id
), words AS (
  SELECT course_id, lecture, unnest(string_split(c, ' ')) AS word FROM numbered_ok WHERE regexp_matches(c, '[a-z]')
), per_lecture AS (
  SELECT course_id, lecture, word, count(*) AS occ FROM words
  WHERE length(word) > 3 AND word NOT IN (SELECT DISTINCT word FROM stop_words)
  GROUP BY course_id, lecture, word
), per_word AS (
  SELECT course_id, word, count(*) AS lectures, sum(occ) AS occurrences, sum(occ * lecture) AS sxy
  FROM per_lecture GROUP BY course_id, word
), trends AS (
  SELECT p.course_id, p.word, p.lectures, CAST(p.occurrences AS BIGINT) AS occurrences,
         CAST(l.n * p.sxy - l.sx * p.occurrences AS DOUBLE) / CAST(l.n * l.sxx - l.sx * l.sx AS DOUBLE) AS slope
  FROM per_word p JOIN lectures l USING (course_id)
  WHERE p.lectures >= 3 AND l.n * l.sxx - l.sx * l.sx > 0
)
SELECT course_id, CAST(rank AS INTEGER) AS rank, word, lectures, occurrences, slope FROM (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY slope DESC, word) AS rank
  FROM trends WHERE slope > 0)
WHERE rank <= 10
"""


def lecture_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An index from keywords to lectures, written in word order for quick look-up."""
    index = keywords.lecture_index(_lines(spark, tables_dir)).orderBy("word", "course_id", "file_name")
    return write_table(index, new_output_dir(spark, "lecture_search_index"))


LECTURE_SEARCH_INDEX_SQL = r"""
WITH timed AS (
  SELECT *, regexp_extract(line, '^[\s\x0B]*([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3}) --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}[\s\x0B]*$',
                           ['h', 'm', 's', 'ms']) AS t
  FROM subtitle_lines
), started AS (
  SELECT *, last_value(CASE WHEN t.h <> '' THEN
           ((TRY_CAST(t.h AS BIGINT) * 60 + TRY_CAST(t.m AS BIGINT)) * 60 + TRY_CAST(t.s AS BIGINT)) * 1000
             + TRY_CAST(t.ms AS BIGINT) END IGNORE NULLS)
           OVER (PARTITION BY course_id, file_name ORDER BY line_no) AS start
  FROM timed
), cleaned AS (
  SELECT course_id, file_name, start, lower(regexp_replace(line, '[^a-zA-Z\t\n\x0B\f\r ]', '', 'g')) AS c FROM started
), words AS (
  SELECT course_id, file_name, start, unnest(string_split(c, ' ')) AS word FROM cleaned WHERE regexp_matches(c, '[a-z]')
)
SELECT word, course_id, file_name, count(*) AS occurrences, min(start) AS first_ms
FROM words WHERE length(word) > 3 GROUP BY word, course_id, file_name
"""


#: What learners look for most.
SEARCHES = ("kafka topic offset", "docker container volume", "security token session")


def lecture_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lectures that match each of ``SEARCHES`` best."""
    return keywords.lecture_matches(_lines(spark, tables_dir), SEARCHES)


_COURSE_WORDS_CTE = r"""
WITH cleaned AS (
  SELECT course_id, file_name, lower(regexp_replace(line, '[^a-zA-Z\t\n\x0B\f\r ]', '', 'g')) AS c FROM subtitle_lines
), words AS (
  SELECT course_id, file_name, word
  FROM (SELECT course_id, file_name, unnest(string_split(c, ' ')) AS word FROM cleaned WHERE regexp_matches(c, '[a-z]'))
  WHERE length(word) > 3
)"""

LECTURE_SEARCH_SQL = _COURSE_WORDS_CTE + """, lectures AS (
  SELECT l.course_id, l.file_name, count(w.word) AS length
  FROM (SELECT DISTINCT course_id, file_name FROM subtitle_lines) l LEFT JOIN words w USING (course_id, file_name)
  GROUP BY ALL
), totals AS (SELECT count(*) AS n, avg(length) AS mean_length FROM lectures),
searched AS (
  SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word
  FROM (VALUES """ + ", ".join(f"('{s}')" for s in SEARCHES) + """) s(search)
), said AS (
  SELECT word, course_id, file_name, count(*) AS f FROM words
  WHERE word IN (SELECT word FROM searched) GROUP BY ALL
), spread AS (SELECT word, count(*) AS d FROM said GROUP BY word),
scores AS (
  SELECT search, course_id, file_name,
         round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
  FROM searched JOIN said USING (word) JOIN spread USING (word) JOIN lectures USING (course_id, file_name), totals
  GROUP BY ALL
)
SELECT search, CAST(row_number() OVER best AS INTEGER) AS rank, course_id, file_name, score FROM scores
WINDOW best AS (PARTITION BY search ORDER BY score DESC, course_id, file_name)
QUALIFY rank <= 10
"""


def related_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five courses most alike in subject to each, to recommend beside it."""
    return keywords.related_courses(_lines(spark, tables_dir))


RELATED_COURSES_SQL = _COURSE_WORDS_CTE + """, counts AS (
  SELECT course_id, word, count(*) AS n FROM words GROUP BY ALL
), weights AS (
  SELECT course_id, word, n * ln(((SELECT count(DISTINCT course_id) FROM subtitle_lines) + 1)
                                 / (count(*) OVER (PARTITION BY word) + 1)) AS weight
  FROM counts
), sizes AS (SELECT course_id, sqrt(sum(weight * weight)) AS size FROM weights GROUP BY course_id),
pairs AS (
  SELECT a.course_id, b.course_id AS related_course_id, sum(a.weight * b.weight) AS product
  FROM weights a JOIN weights b ON a.word = b.word AND a.course_id <> b.course_id
  WHERE a.weight > 0 GROUP BY ALL
), similar_pairs AS (
  SELECT p.course_id, related_course_id, round(product / (a.size * b.size), 6) AS similarity
  FROM pairs p JOIN sizes a USING (course_id) JOIN sizes b ON b.course_id = related_course_id
)
SELECT course_id, CAST(row_number() OVER best AS INTEGER) AS rank, related_course_id, similarity
FROM similar_pairs WHERE similarity > 0
WINDOW best AS (PARTITION BY course_id ORDER BY similarity DESC, related_course_id)
QUALIFY rank <= 5
"""

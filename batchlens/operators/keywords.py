"""Keyword reports over subtitle text.

Words come from :func:`subtitle_words`: each line is cleaned (ASCII letters
and whitespace kept, lower-cased), lines left blank are skipped, and the rest
is split on the single space with empty pieces dropped. Keyword reports then
keep words of four or more characters.

Stop words are matched exactly, case- and space-sensitive, against the
distinct entries of the list; the list is broadcast only after its size has
been checked (:func:`batchlens.operators.lookup.broadcast_if_bounded`).

Every count combines map-side before the shuffle, so a very common word
costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.text import clean_line, code_point_length, has_ascii_letter, space_pieces
from batchlens.operators.lookup import broadcast_if_bounded
from batchlens.operators.ranking import top_k, top_k_per_group
from batchlens.plans.outputs import new_output_dir, write_table

# Keyword reports keep words longer than three characters.
KEYWORD_MIN_LENGTH = 4


def subtitle_words(
    lines: DataFrame,
    *,
    min_length: int = 1,
    keep: Sequence[str] = (),
    line_col: str = "line",
) -> DataFrame:
    """One row per cleaned word occurrence with at least ``min_length`` characters.

    ``keep`` names input columns carried beside each word (e.g. ``course_id``).
    Returns ``(*keep, word)``.
    """
    cleaned = lines.filter(has_ascii_letter(line_col)).select(*keep, clean_line(line_col).alias("cleaned"))
    words = cleaned.select(*keep, F.explode(space_pieces("cleaned")).alias("word"))
    return words.filter(code_point_length("word") >= max(min_length, 1))


def stop_word_set(stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct stop words exactly as written (no trimming or case folding)."""
    return stop_words.select(F.col(word_col).alias("word")).distinct()


def remove_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop every word equal to a stop word (anti join against the distinct list)."""
    return words.join(broadcast_if_bounded(stop_word_set(stop_words)), "word", "left_anti")


def count_words(words: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per ``(*keys, word)``."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def keyword_counts(lines: DataFrame, min_length: int = KEYWORD_MIN_LENGTH) -> DataFrame:
    """Occurrences of every keyword, sorted by word: ``(word, occurrences)``."""
    return count_words(subtitle_words(lines, min_length=min_length)).orderBy("word")


def top_keywords(
    lines: DataFrame,
    k: int = 50,
    *,
    stop_words: DataFrame | None = None,
    min_length: int = KEYWORD_MIN_LENGTH,
) -> DataFrame:
    """The ``k`` most frequent keywords, ties by word: ``(rank, word, occurrences)``.

    With ``stop_words`` the listed words are removed before counting; the
    anti join runs map-side against the broadcast list, which also keeps the
    most common words out of the shuffle.
    """
    words = subtitle_words(lines, min_length=min_length)
    if stop_words is not None:
        words = remove_stop_words(words, stop_words)
    ranked = top_k(count_words(words), k, [F.desc("occurrences"), F.asc("word")])
    return ranked.select(F.col("rank").cast("int"), "word", "occurrences")


def flag_stop_words(
    lines: DataFrame, stop_words: DataFrame, min_length: int = KEYWORD_MIN_LENGTH
) -> DataFrame:
    """Every keyword with its count and whether it is a stop word.

    Returns ``(word, occurrences, is_stop)``. The flag comes from a left join
    of the distinct words against the distinct stop list, so repeated list
    entries never repeat rows.
    """
    counts = count_words(subtitle_words(lines, min_length=min_length))
    stops = broadcast_if_bounded(stop_word_set(stop_words).withColumn("is_stop", F.lit(True)))
    return counts.join(stops, "word", "left").select(
        "word", "occurrences", F.coalesce("is_stop", F.lit(False)).alias("is_stop")
    )


def word_course_spread(lines: DataFrame, course_col: str = "course_id") -> DataFrame:
    """For every word (any length): the courses using it and its occurrences.

    Returns ``(word, courses, occurrences)``. Counting first per
    ``(word, course)`` and then per word avoids a distinct-count rewrite and
    bounds each word's second-stage group by the number of courses.
    """
    per_course = count_words(subtitle_words(lines, keep=[course_col]), keys=[course_col])
    return per_course.groupBy("word").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("occurrences").alias("occurrences")
    )


def derive_stop_words(lines: DataFrame, course_col: str = "course_id") -> DataFrame:
    """Words (any length) that occur in every course present in ``lines``.

    A course counts even if all its lines are blank, in which case no word
    qualifies. The number of courses is a scalar subquery, evaluated once and
    compared on every word row. Returns ``(word)``.
    """
    n_courses = lines.select(F.count_distinct(course_col)).scalar()
    spread = word_course_spread(lines, course_col)
    return spread.filter(F.col("courses") == n_courses).select("word")


def top_keywords_by_course(
    lines: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    *,
    course_col: str = "course_id",
    min_length: int = KEYWORD_MIN_LENGTH,
) -> DataFrame:
    """Each course's ``k`` most frequent keywords outside the stop list.

    Returns ``(course_id, rank, word, occurrences)``; ties by word.
    """
    words = remove_stop_words(subtitle_words(lines, min_length=min_length, keep=[course_col]), stop_words)
    counts = count_words(words, keys=[course_col])
    ranked = top_k_per_group(counts, [course_col], k, [F.desc("occurrences"), F.asc("word")])
    return ranked.select(course_col, F.col("rank").cast("int"), "word", "occurrences")


def stopword_share_by_course(
    lines: DataFrame,
    stop_words: DataFrame,
    *,
    course_col: str = "course_id",
    min_length: int = KEYWORD_MIN_LENGTH,
) -> DataFrame:
    """Per course: keyword occurrences, those on the stop list, and their share.

    Returns ``(course_id, tokens, stop_tokens, stop_share)`` for every course
    with at least one line; ``stop_share`` is NULL when ``tokens`` is 0.
    """
    counts = count_words(subtitle_words(lines, min_length=min_length, keep=[course_col]), keys=[course_col])
    stops = broadcast_if_bounded(stop_word_set(stop_words).withColumn("is_stop", F.lit(True)))
    flagged = counts.join(stops, "word", "left")
    per_course = flagged.groupBy(course_col).agg(
        F.sum("occurrences").alias("tokens"),
        F.sum(F.when(F.col("is_stop"), F.col("occurrences")).otherwise(F.lit(0))).alias("stop_tokens"),
    )
    courses = lines.select(course_col).distinct()
    joined = courses.join(per_course, course_col, "left")
    tokens = F.coalesce("tokens", F.lit(0)).cast("bigint")
    stop_tokens = F.coalesce("stop_tokens", F.lit(0)).cast("bigint")
    return joined.select(
        course_col,
        tokens.alias("tokens"),
        stop_tokens.alias("stop_tokens"),
        F.try_divide(stop_tokens.cast("double"), F.when(tokens > 0, tokens).cast("double")).alias("stop_share"),
    )


# The lecture number is the first run of digits in a subtitle file's name.
LECTURE_NUMBER = r"(\d+)"


def keyword_trends(
    lines: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    *,
    min_lectures: int = 3,
    course_col: str = "course_id",
    min_length: int = KEYWORD_MIN_LENGTH,
) -> DataFrame:
    """Each course's ``k`` keywords rising most steeply across its lectures.

    A lecture is a subtitle file numbered by the first digits in its name
    (``lecture-03.srt`` is 3); files without digits are left out. For every
    keyword outside the stop list, the slope is the least-squares slope of
    its occurrences per lecture against the lecture number, over all of the
    course's lectures, a lecture without the word counting 0. Words seen in
    fewer than ``min_lectures`` lectures, or not rising, are left out.
    Returns ``(course_id, rank, word, lectures, occurrences, slope)``.

    The zeros are never materialised: the slope needs only the word's sums
    over the lectures where it appears (Σy, Σxy) and the course's sums over
    all its lectures (n, Σx, Σx²), so no word is crossed with every lecture.
    """
    numbered = lines.withColumn(
        "lecture", F.regexp_extract("file_name", LECTURE_NUMBER, 1).try_cast("decimal(18,0)")
    ).filter(F.col("lecture").isNotNull())
    lectures = numbered.select(course_col, "lecture").distinct().groupBy(course_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lecture").alias("sx"),
        F.sum(F.col("lecture") * F.col("lecture")).alias("sxx"),
    )
    words = remove_stop_words(
        subtitle_words(numbered, min_length=min_length, keep=[course_col, "lecture"]), stop_words
    )
    per_lecture = count_words(words, keys=[course_col, "lecture"])
    per_word = per_lecture.groupBy(course_col, "word").agg(
        F.count(F.lit(1)).alias("lectures"),
        F.sum("occurrences").alias("occurrences"),
        F.sum(F.col("occurrences") * F.col("lecture")).alias("sxy"),
    )
    numerator = F.col("n") * F.col("sxy") - F.col("sx") * F.col("occurrences")
    denominator = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    trends = (
        per_word.filter(F.col("lectures") >= min_lectures)
        .join(lectures, course_col)
        .withColumn("slope", F.try_divide(numerator.cast("double"), F.when(denominator > 0, denominator).cast("double")))
        .filter(F.col("slope") > 0)
    )
    ranked = top_k_per_group(trends, [course_col], k, [F.desc("slope"), F.asc("word")])
    return ranked.select(
        course_col, F.col("rank").cast("int"), "word", "lectures", "occurrences", "slope"
    )


def lecture_index(lines: DataFrame, min_length: int = KEYWORD_MIN_LENGTH) -> DataFrame:
    """For each keyword, the lectures that say it, how often, and when first.

    Returns ``(word, course_id, file_name, occurrences, first_ms)``. A line
    starts at the first time of the nearest timing line above it in its file;
    ``first_ms`` is NULL if no line with the word has one. Lines are put in
    order within one file at a time.
    """
    time = r"([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3})"
    timing = rf"^\s*{time} --> {time}\s*$"
    parts = [F.regexp_extract("line", timing, i).try_cast("bigint") for i in range(1, 5)]
    start = F.when(F.col("line").rlike(timing), ((parts[0] * 60 + parts[1]) * 60 + parts[2]) * 1000 + parts[3])
    above = Window.partitionBy("course_id", "file_name").orderBy("line_no")
    timed = lines.withColumn("start", start).withColumn("start", F.last("start", ignorenulls=True).over(above))
    words = subtitle_words(timed, min_length=min_length, keep=["course_id", "file_name", "start"])
    return words.groupBy("word", "course_id", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("start").alias("first_ms")
    )


def lecture_matches(lines: DataFrame, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` lectures that match each search best: ``(search, rank, course_id, file_name, score)``.

    A search is words with spaces between them. Rare words and lectures that
    say them often for their length score higher (BM25); only keywords count.
    Equal scores, rounded to six places, go by course and file name.

    Each line is read once, whatever the number of searches, and only its
    counts of the searched words are kept; lectures are ranked from those.
    """
    words = sorted({w for search in searches for w in search.lower().split() if len(w) >= KEYWORD_MIN_LENGTH})
    said = F.filter(space_pieces(clean_line("line")), lambda w: code_point_length(w) >= KEYWORD_MIN_LENGTH)
    # Lines without a letter have no words, but their lectures count.
    said = F.when(has_ascii_letter("line"), said).otherwise(F.array().cast("array<string>"))

    def times_said(word: str) -> Column:
        return F.sum(F.size(F.filter("said", lambda w: w == word)))

    found = [times_said(word).alias(f"said_{i}") for i, word in enumerate(words)]
    lectures = write_table(
        lines.select("course_id", "file_name", said.alias("said")).groupBy("course_id", "file_name").agg(
            F.sum(F.size("said")).alias("length"), *found
        ),
        new_output_dir(lines.sparkSession, "lecture_words"),
    )
    n, mean_length, *spread = lectures.agg(
        F.count(F.lit(1)), F.avg("length"), *(F.count_if(F.col(f"said_{i}") > 0) for i in range(len(words)))
    ).first()

    def score(word: str) -> Column:
        i = words.index(word)
        times, rarity = F.col(f"said_{i}"), math.log(1 + (n - spread[i] + 0.5) / (spread[i] + 0.5))
        # A lecture that says a word has a length, and so has the mean.
        return rarity * 2.2 * times / (times + 0.3 + 0.9 * F.col("length") / F.lit(mean_length or 1.0))

    def scored(search: str) -> Column:
        own = [w for w in dict.fromkeys(search.lower().split()) if w in words]
        return F.struct(F.lit(search).alias("search"), F.round(sum(map(score, own), F.lit(0.0)), 6).alias("score"))

    matches = lectures.select("course_id", "file_name", F.inline(F.array(*map(scored, searches)))).filter("score > 0")
    best = top_k_per_group(matches, ["search"], k, [F.desc("score"), F.asc("course_id"), F.asc("file_name")])
    return best.select("search", F.col("rank").cast("int"), "course_id", "file_name", "score")


def related_courses(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` courses most alike in subject to each: ``(course_id, rank, related_course_id, similarity)``.

    Courses are compared by the cosine of their keywords' weights: how often a
    course says a word, times the log of how few courses do. Only courses with
    a word in common are related; equal similarities, rounded to six places,
    go by the id.

    Common words would bring every two courses together. So each course is
    first compared through the few courses that use a word most, which gives
    a similarity its ``k`` best ones have at least. Words that couldn't reach
    it even together are then left out of the search for candidates, and only
    candidates that can still reach it are compared over all words.
    """
    spark = lines.sparkSession
    counts = write_table(
        count_words(subtitle_words(lines, min_length=KEYWORD_MIN_LENGTH, keep=["course_id"]), ["course_id"]),
        new_output_dir(spark, "course_words"),
    )
    courses = lines.select("course_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("courses")).filter(F.col("courses") < courses)
    weight = F.col("occurrences") * F.log(F.lit(courses + 1.0) / (F.col("courses") + 1))
    weighted = counts.join(spread, "word").select("course_id", "word", weight.alias("weight"))
    sizes = weighted.groupBy("course_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    parts = weighted.join(sizes, "course_id").select("course_id", "word", (F.col("weight") / F.col("size")).alias("part"))
    most = parts.groupBy("word").agg(F.max("part").alias("most"))
    parts = write_table(parts.join(most, "word"), new_output_dir(spark, "course_vectors"))
    other = parts.select(F.col("course_id").alias("related_course_id"), "word", F.col("part").alias("other_part"))

    def shared(words: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
        """What the words that two courses share add to their similarity."""
        pairs = words.join(others, ["word", *keys]).filter("course_id <> related_course_id")
        return pairs.groupBy("course_id", "related_course_id").agg(F.sum(F.col("part") * F.col("other_part")).alias("similarity"))

    by_similarity = [F.desc("similarity"), F.asc("related_course_id")]
    leaders = top_k_per_group(other, ["word"], 2 * k, [F.desc("other_part"), F.asc("related_course_id")]).drop("rank")
    least = top_k_per_group(shared(parts, leaders), ["course_id"], k, by_similarity).groupBy("course_id").agg(
        # Less what rounding to six places can hide.
        F.when(F.count(F.lit(1)) == k, F.min("similarity") - 2e-6).otherwise(0.0).alias("least")
    )
    rising = Window.partitionBy("course_id").orderBy(F.col("part") * F.col("most"), "word")
    reach = F.sum(F.col("part") * F.col("most")).over(rising.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bounded = parts.join(least, "course_id").withColumn("reach", reach)
    left_out = bounded.filter("reach < least").groupBy("course_id").agg(F.max("reach").alias("left_out"))
    candidates = shared(bounded.filter("reach >= least"), other).join(least, "course_id").join(left_out, "course_id", "left").filter(
        F.col("similarity") + F.coalesce("left_out", F.lit(0.0)) >= F.col("least")
    ).select("course_id", "related_course_id")
    whole = shared(parts.join(candidates, "course_id"), other, "related_course_id")
    whole = whole.withColumn("similarity", F.round("similarity", 6)).filter("similarity > 0")
    best = top_k_per_group(whole, ["course_id"], k, by_similarity)
    return best.select("course_id", F.col("rank").cast("int"), "related_course_id", "similarity")

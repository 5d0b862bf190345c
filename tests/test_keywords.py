"""Keyword reports on small built subtitle lines, checked against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from batchlens.operators import keywords

# Made-up subtitle lines; "<TAB>" stands for a tab.
SUBTITLE = [
    "Spark's data, DATA and more data!",
    "",
    "1 00:00:01,000 --> 00:00:02,000",
    "well-known  café\tmenu",
    "more spark with Spark",
]

STOP_WORDS = ["more", "with", "with", "Data"]


def _py_words(line: str) -> list[str]:
    cleaned = re.sub(r"[^a-zA-Z\s]", "", line).lower()
    if not re.search("[a-z]", cleaned):
        return []
    return [w for w in cleaned.split(" ") if w]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "course_id bigint, line string")


def _subtitle(spark, lines=SUBTITLE, course=1):
    return _lines(spark, [(course, x) for x in lines])


def _stops(spark, words=STOP_WORDS):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_top_keywords_sample_order(spark):
    rows = [tuple(r) for r in keywords.top_keywords(_subtitle(spark), 50).collect()]
    assert rows == [
        (1, "data", 3), (2, "more", 2), (3, "spark", 2), (4, "caf\tmenu", 1),
        (5, "sparks", 1), (6, "wellknown", 1), (7, "with", 1),
    ]


def test_top_keywords_without_stop_words(spark):
    rows = [(r.word, r.occurrences) for r in keywords.top_keywords(_subtitle(spark), 50, stop_words=_stops(spark)).collect()]
    assert [w for w, _ in rows] == ["data", "spark", "caf\tmenu", "sparks", "wellknown"]


def test_top_keywords_ties_and_limit(spark):
    lines = ["zeta beta alpha gamma", "beta alpha", "delta"]
    rows = [tuple(r) for r in keywords.top_keywords(_subtitle(spark, lines), 3).collect()]
    assert rows == [(1, "alpha", 2), (2, "beta", 2), (3, "delta", 1)]


def test_flag_stop_words_no_row_multiplication(spark):
    got = {r.word: (r.occurrences, r.is_stop) for r in keywords.flag_stop_words(_subtitle(spark), _stops(spark)).collect()}
    assert got["with"] == (1, True)
    assert got["more"] == (2, True)
    assert got["data"] == (3, False)  # matching is case-sensitive
    assert len(got) == 7


def test_keyword_counts_sorted(spark):
    rows = [r.word for r in keywords.keyword_counts(_subtitle(spark)).collect()]
    assert rows == sorted(rows)


COURSES = [
    (1, "the spark job reads data"), (1, "the data is big"), (1, "  \t  "),
    (2, "the data lake"), (2, "Spark streams the data\r"), (2, "tab\tinside the words"),
    (3, "the data, the end"), (3, "spark spark spark"), (3, "x \t y"),
]


def test_word_course_spread_brute_force(spark):
    expected_courses: dict[str, set] = {}
    expected_occ: Counter = Counter()
    for course, line in COURSES:
        for w in _py_words(line):
            expected_courses.setdefault(w, set()).add(course)
            expected_occ[w] += 1
    got = {r.word: (r.courses, r.occurrences) for r in keywords.word_course_spread(_lines(spark, COURSES)).collect()}
    assert got == {w: (len(c), expected_occ[w]) for w, c in expected_courses.items()}
    assert "\t" in got  # a lone tab between spaces is a word of length one


def test_derive_stop_words_law(spark):
    lines = _lines(spark, COURSES)
    derived = {r.word for r in keywords.derive_stop_words(lines).collect()}
    assert derived == {"the", "data", "spark"}
    spread = keywords.word_course_spread(lines)
    assert derived == {r.word for r in spread.filter(F.col("courses") == 3).collect()}
    with_blank_course = _lines(spark, COURSES + [(4, "   "), (4, "123")])
    assert keywords.derive_stop_words(with_blank_course).count() == 0


def test_top_keywords_by_course_brute_force(spark):
    stops = {"the", "data"}
    per: dict[int, Counter] = {}
    for course, line in COURSES:
        for w in _py_words(line):
            if len(w) > 3 and w not in stops:
                per.setdefault(course, Counter())[w] += 1
    expected = set()
    for course, counts in per.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        expected |= {(course, i + 1, w, n) for i, (w, n) in enumerate(ranked)}
    got = {tuple(r) for r in keywords.top_keywords_by_course(_lines(spark, COURSES), _stops(spark, list(stops)), 2).collect()}
    assert got == expected


def test_stopword_share_by_course(spark):
    lines = _lines(spark, COURSES + [(4, "   "), (4, "123")])
    got = {r.course_id: (r.tokens, r.stop_tokens, r.stop_share) for r in
           keywords.stopword_share_by_course(lines, _stops(spark, ["data", "spark", "Data"])).collect()}
    assert got[4] == (0, 0, None)
    assert got[3] == (4, 4, 1.0)  # "spark" x3 and "data"
    assert got[1] == (4, 3, 0.75)


def test_keyword_trends_brute_force(spark):
    import numpy as np

    # Made-up lectures: "spark" rises, "data" falls, "stream" appears late, "intro" only once.
    lectures = {
        1: "intro data data data spark",
        2: "data data spark spark",
        3: "data spark spark spark stream",
        4: "spark spark spark spark stream stream",
        5: "spark spark spark spark spark stream stream stream",
    }
    rows = [(7, f"lecture-{n:02d}.srt", i, text) for n, text in lectures.items() for i in range(2)]
    rows.append((7, "notes.srt", 0, "spark spark spark spark spark spark"))  # no lecture number
    lines = spark.createDataFrame(rows, "course_id bigint, file_name string, line_no int, line string")
    got = {r.word: (r.rank, r.lectures, r.slope) for r in
           keywords.keyword_trends(lines, _stops(spark, ["with"]), 10, min_lectures=3).collect()}
    xs = np.array(sorted(lectures))
    expected = {}
    for word in ("spark", "data", "stream", "intro"):
        ys = np.array([2 * lectures[x].split().count(word) for x in xs], dtype=float)
        seen = int((ys > 0).sum())
        slope = np.polyfit(xs, ys, 1)[0]
        if seen >= 3 and slope > 0:
            expected[word] = (seen, slope)
    assert set(got) == set(expected) == {"spark", "stream"}
    for word, (seen, slope) in expected.items():
        assert got[word][1] == seen and abs(got[word][2] - slope) < 1e-9
    assert got["spark"][0] == 1


def test_trend_takes_dates_as_lecture_numbers(spark):
    lines = spark.createDataFrame(
        [(1, f"lecture-2024{m:02d}{d:02d}.srt", 1, "gradient " * (m + 1)) for m in range(1, 7) for d in range(1, 27)],
        "course_id long, file_name string, line_no int, line string",
    )
    stop = spark.createDataFrame([("with",)], "word string")
    assert [r.word for r in keywords.keyword_trends(lines, stop).collect()] == ["gradient"]


def test_related_courses_match_all_pairs(spark):
    # Made up: courses of three subjects that share common words, one without words, and two that are equal.
    rng = random.Random(11)
    subjects = [[f"{kind}{chr(97 + i)}word" for i in range(26)] for kind in ("alpha", "beta", "gamma")]
    common = [f"common{chr(97 + i)}" for i in range(12)]
    lines = []
    for course in range(40):
        words = rng.choices(subjects[course % 3], k=60) + rng.choices(common, k=rng.randrange(5, 90))
        lines += [(course, " ".join(words[i : i + 9])) for i in range(0, len(words), 9)]
    lines += [(40, "1 2 3"), *((41, line) for course, line in lines if course == 0)]

    counts = {}
    for course, line in lines:
        own = counts.setdefault(course, Counter())
        own.update(w for w in "".join(c for c in line if c.isalpha() or c == " ").split() if len(w) > 3)
    spread = Counter(w for own in counts.values() for w in own)
    weights = {c: {w: n * math.log((len(counts) + 1) / (spread[w] + 1)) for w, n in own.items()} for c, own in counts.items()}
    sizes = {c: math.sqrt(sum(x * x for x in own.values())) for c, own in weights.items()}
    want = {}
    for a, own in weights.items():
        found = [(-round(sum(x * weights[b].get(w, 0) for w, x in own.items()) / (sizes[a] * sizes[b]), 6), b)
                 for b in weights if b != a and sizes[a] and sizes[b]]
        for rank, (similarity, b) in enumerate(sorted(f for f in found if f[0] < 0)[:5], 1):
            want[a, rank] = (b, -similarity)

    table = spark.createDataFrame(lines, "course_id long, line string")
    got = {(r.course_id, r.rank): (r.related_course_id, r.similarity) for r in keywords.related_courses(table).collect()}
    assert got.keys() == want.keys()
    assert [got[k][0] for k in sorted(got)] == [want[k][0] for k in sorted(want)]
    assert all(abs(got[k][1] - want[k][1]) < 2e-6 for k in want)


def test_lecture_matches_prefer_rare_words_and_short_lectures(spark):
    lines = spark.createDataFrame(
        [(1, "a", "kafka topic"), (1, "b", "kafka topic and many other words besides those"), (2, "a", "topic topic topic"),
         (2, "b", "..."), (3, "a", "nothing here")], "course_id long, file_name string, line string",
    )
    got = keywords.lecture_matches(lines, ["kafka topic", "unheard words", "the"], k=2).collect()
    assert [(r.search, r.rank, r.course_id, r.file_name) for r in sorted(got, key=lambda r: (r.search, r.rank))] == [
        ("kafka topic", 1, 1, "a"), ("kafka topic", 2, 1, "b"), ("unheard words", 1, 1, "b"),
    ]
    assert keywords.lecture_matches(lines.limit(0), ["kafka"]).count() == 0

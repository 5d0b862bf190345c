"""Text statistics against plain Python, and rejection of made-up junk."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from batchlens.llm import text_outliers
from batchlens.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def expected(text):
    """The counts, from the text as a whole string."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_counts_match_plain_python(spark):
    rng = random.Random(7)
    bits = ["a", "b", "é", "𝒳y", "#", "<|>", " ", " ", " ", "\n", "\n\n", "\t", "\r", "\x0b", "\x1c", " ", "\x85"]
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "a a a a", *("".join(rng.choices(bits, k=rng.randrange(120))) for _ in range(300))]
    texts.append(" ".join(str(rng.randrange(300)) for _ in range(2000)))
    docs = spark.createDataFrame([(i, t, None if i % 3 else "xx", "s", "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in text_outliers.text_outliers(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = expected(text)
        assert tuple(got[i][c] for c in text_outliers.COUNTS) == want
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[i].base_failed and got[i].kept)


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up prose of one large source and three small ones, with junk for four in ten texts of the large one."""
    rng = random.Random(2)

    def text(longest, junk):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, longest))) for _ in range(rng.randint(60, 400))]
        return " ".join(w + "$#" if junk else w for w in words)

    rows = [(i, text(8, i % 10 < 4), "aa", "large") for i in range(1000)]
    rows += [(1000 + i, text(20, False), "bb", f"small{i % 3}") for i in range(300)]
    rows += [(1300, text(20, True), "bb", "small0"), (1301, text(8, False), None, None), (None, text(8, False), "aa", "large")]
    return spark.createDataFrame(rows + rows[:5], "doc_id long, text string, lang string, source string")


def test_junk_is_rejected_even_where_it_is_common(mixed):
    rows = text_outliers.text_outliers(mixed).collect()
    assert len(rows) == 1308
    for row in rows:
        junk = row.doc_id is not None and (row.doc_id < 1000 and row.doc_id % 10 < 4 or row.doc_id == 1300)
        assert row.kept != junk, row


def test_densest_half_ignores_a_far_cluster():
    rng = np.random.default_rng(1)
    near = rng.normal(size=(600, 4)) * [1, 2, 3, 4]
    points = np.vstack([near, rng.normal(size=(400, 4)) + 50])
    mean, covariance = text_outliers.densest_half(points, np.ones(1000))
    assert np.abs(mean / [1, 2, 3, 4]).max() < 0.4
    assert np.sqrt(np.diag(covariance)) == pytest.approx([1, 2, 3, 4], rel=0.5)
    # A point of weight two counts like two points.
    twice = text_outliers.densest_half(np.array([[0.0] * 4, [1.0] * 4, [9.0] * 4]), np.array([2.0, 2.0, 1.0]))[0]
    assert twice.max() <= 1


def test_agrees_with_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = text_outliers.documents_within_the_usual(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    judged = found[~found["base_failed"]].groupby("quality")["kept"].mean()
    assert judged[1] >= 0.99 and judged[0] <= 0.01


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert text_outliers.text_outliers(empty).count() == 0

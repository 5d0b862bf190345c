"""Moving middles: exact round trips and a plain-Python version of the cuts."""

from __future__ import annotations

import hashlib
import random

import pytest

from batchlens.llm import fill_in_middle as fim
from batchlens.llm.frames import FramedText


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    bits = ["word ", "é", "☃", "𝒳", "\n", "<", "P", ">", "<S", "S>", "<<"]
    made = ["".join(rng.choices(bits, k=rng.randrange(1, 60))) for _ in range(300)]
    return [None, "", "x", "<P> inside", "a<M>", *made, "".join(rng.choices(bits[:5], k=90_000))]


def expected(doc_id, text):
    """Form, cut sizes and output, from one whole string."""
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("frame_chars", [1, 7, 1 << 16])
def test_outputs_match_whole_strings(spark, texts, frame_chars):
    if frame_chars == 1:
        texts = texts[:-1]
    # A column that clashes with one of the results.
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    made = fim.fill_in_middle(fim.store_frames(docs, frame_chars=frame_chars)).cache()
    outputs = {r.doc_id: r for r in fim.joined_texts(made).collect()}
    marks = {r.doc_id: r for r in fim.digests(made).collect()}
    assert len(outputs) == len(marks) == len(texts)
    for i, text in enumerate(texts):
        row = outputs[i]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.text) == expected(i, text)
        assert marks[i].output_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
        assert marks[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.form for r in outputs.values()} == {"plain", "psm", "spm"}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "no id")], "doc_id long, text string")
    found = sorted(tuple(r)[1:] for r in fim.digests(fim.fill_in_middle(fim.store_frames(docs))).collect() if r.doc_id)
    assert len(found) == 2 and found[0] == found[1]
    assert fim.digests(fim.fill_in_middle(fim.store_frames(docs))).count() == 3
    assert fim.digests(fim.fill_in_middle(fim.store_frames(docs.limit(0)))).count() == 0


def test_frames_open_only_what_a_cut_goes_through():
    text = FramedText.of("abcdefghij" * 10, 10)
    kept = list(text.cut(15, 55))
    assert [f.chars for f in kept] == [5, 10, 10, 10, 5]
    assert kept[1] is text.frames[2] and kept[3] is text.frames[4]
    assert "".join(text.read(15, 55)) == ("abcdefghij" * 10)[15:55]
    assert text.find("ja") == 9 and text.find("ja", 10) == 19 and text.find("jb") == -1

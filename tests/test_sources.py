"""Readers and writers: text-only CSV, subtitle file trees and word lists."""

from __future__ import annotations

import os

import pytest

from batchlens.plans.outputs import write_word_list
from batchlens.sources.subtitles import read_subtitle_tree

# Made-up log rows with quotes, commas, line breaks, spaces, '' and NULL.
ROWS = [
    ("WARN", "2016-1-1 1:1:1", "a.example", 'said "hi", then\nleft\n\tat x.y(z)'),
    ("", " 2016-1-1 1:1:1 ", None, ""),
    (None, "n/a", "b.example", "100% done; back\\slash"),
    (" ERROR ", "", "", "trailing space "),
]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_subtitle_tree(spark, scratch):
    root = f"{scratch}/subs"
    _write(f"{root}/7/lecture-01.srt", "1\r\n00:00:01,000 --> 00:00:02,000\r\nHello there\r\n\r\n")
    _write(f"{root}/7/lecture-02.srt", "only line")
    _write(f"{root}/12/intro.srt", "a\tb\n  \nc\r\r\nlast")
    rows = {(r.course_id, r.file_name, r.line_no): r.line for r in read_subtitle_tree(spark, root).collect()}
    assert rows[(7, "lecture-01.srt", 1)] == "1"
    assert rows[(7, "lecture-01.srt", 3)] == "Hello there"
    assert rows[(7, "lecture-01.srt", 4)] == ""
    assert rows[(7, "lecture-01.srt", 5)] == ""  # text after the last newline
    assert rows[(7, "lecture-02.srt", 1)] == "only line"
    assert rows[(12, "intro.srt", 1)] == "a\tb"
    assert rows[(12, "intro.srt", 3)] == "c\r"  # only one trailing carriage return is dropped
    assert rows[(12, "intro.srt", 4)] == "last"
    assert len(rows) == 5 + 1 + 4


def test_word_list_round_trip(spark, scratch):
    words = ["plain", "tab\tinside", "cr\r", "\t", "ünïcode"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    back = write_word_list(df, f"{scratch}/words")
    assert sorted(r.word for r in back.collect()) == sorted(words)


def test_read_lines_and_word_file(spark, scratch):
    from batchlens.sources.text import read_lines, read_word_file

    # Made-up stop-word file with CRLF endings, a repeat, spaces, case and an empty line.
    _write(f"{scratch}/words/list.txt", "more\r\nwith\r\nwith\r\nData\r\n that \r\n\r\nend")
    assert read_lines(spark, f"{scratch}/words").count() == 7
    words = sorted(r.word for r in read_word_file(spark, f"{scratch}/words").collect())
    assert words == ["", " that ", "Data", "end", "more", "with"]


def test_subtitle_tree_edge_files(spark, scratch):
    root = f"{scratch}/edge"
    _write(f"{root}/3/empty.srt", "")
    _write(f"{root}/3/blank-end.srt", "a\n\n")
    _write(f"{root}/3/one-blank.srt", "\n")
    _write(f"{root}/4/long.srt", "\n".join(f"line {i} " + "x" * (i % 50) for i in range(3000)))
    rows = {(r.course_id, r.file_name, r.line_no): r.line for r in read_subtitle_tree(spark, root).collect()}
    assert rows[(3, "empty.srt", 1)] == ""
    assert [rows[(3, "blank-end.srt", i)] for i in (1, 2, 3)] == ["a", "", ""]
    assert [rows[(3, "one-blank.srt", i)] for i in (1, 2)] == ["", ""]
    assert all(rows[(4, "long.srt", i + 1)].startswith(f"line {i} ") for i in range(3000))
    assert len(rows) == 1 + 3 + 2 + 3000

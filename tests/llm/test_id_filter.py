"""Rows taken out by id, against a set."""

from __future__ import annotations

import pytest

from batchlens.llm import id_filter


@pytest.mark.parametrize("every", [3, 1, 10_000])
def test_rows_without_the_dropped_ids_stay(spark, every):
    docs = spark.createDataFrame([(i % 900, str(i)) for i in range(1000)] + [(None, "no id")], "doc_id long, _row string")
    dropped = spark.range(1, 900, every)
    got = id_filter.without_ids(docs, "doc_id", dropped)
    gone = set(range(1, 900, every))
    assert got.columns == docs.columns
    assert sorted(r._row for r in got.collect()) == sorted([str(i) for i in range(1000) if i % 900 not in gone] + ["no id"])


def test_rows_that_share_a_bit_with_a_dropped_id_stay(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "SLOTS", id_filter.BITMAP)
    kept = id_filter.without_ids(spark.range(100_000), "id", spark.range(0, 100_000, 2))
    assert kept.filter("id % 2 = 1").count() == kept.count() == 50_000

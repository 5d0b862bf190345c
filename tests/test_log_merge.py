"""Merging late and repeated log records into a table split by month."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from batchlens.plans import log_merge

SCHEMA = "level string, datetime string, host string, message string, arrived timestamp_ntz"


@pytest.fixture(scope="module")
def rows():
    """Made-up records over five months, some arriving twice, late or with a broken datetime."""
    rng = random.Random(4)
    made = []
    for i in range(200):
        arrived = dt.datetime(2020, 1, 1) + dt.timedelta(hours=i * 18)
        when = arrived - dt.timedelta(days=rng.choice([0, 0, 0, 9]))
        text = rng.choice([f"{when:%Y-%m-%d %H:%M:%S}", f"{when.year}-{when.month}-{when.day} {when.hour}:00:00", "n/a"])
        made.append((rng.choice(["WARN", None]), text, rng.choice(["a", None]), "m", arrived))
    late = [(*row[:4], row[4] + dt.timedelta(days=40)) for row in made[::7]]
    return sorted(made + late, key=lambda row: row[4])


def expected(rows):
    """The merged table in plain Python."""
    found = {}
    for level, text, host, message, arrived in rows:
        if text != "n/a":
            key = (level, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), host, message)
            first, last = found.get(key, (arrived, arrived))
            found[key] = (min(first, arrived), max(last, arrived))
    return {(*key, *times) for key, times in found.items()}


def test_any_order_and_repeats_give_the_same_table(spark, scratch, rows):
    batches = [spark.createDataFrame(rows[i::3] if i < 2 else rows[2::3], SCHEMA) for i in range(3)]
    for name, order in (("forward", [0, 1, 2]), ("again", [2, 0, 0, 1, 2])):
        for i in order:
            log_merge.merge_log_batch(batches[i], f"{scratch}/{name}")
        got = [tuple(r) for r in log_merge.read_merged_logs(spark, f"{scratch}/{name}").collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(rows)


def _files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, files in os.walk(root) for f in files}


def test_only_touched_months_are_written(spark, scratch, rows):
    root = f"{scratch}/table"
    log_merge.merge_log_batch(spark.createDataFrame(rows, SCHEMA), root)
    before, months = _files(f"{root}/months"), log_merge.current_months(spark, root)
    late = [("WARN", "2020-02-03 04:05:06", "b", "late", dt.datetime(2021, 1, 1))]
    assert log_merge.merge_log_batch(spark.createDataFrame(late, SCHEMA), root) == [(2020, 2)]
    after = log_merge.current_months(spark, root)
    assert {m for m in after if after[m] != months.get(m)} == {(2020, 2)}
    assert _files(f"{root}/months").items() >= before.items()
    assert log_merge.read_merged_logs(spark, root).filter("host = 'b'").count() == 1


def test_batches_without_valid_records_and_new_tables(spark, scratch):
    broken = spark.createDataFrame([("WARN", "n/a", "a", "m", dt.datetime(2020, 1, 1))], SCHEMA)
    assert log_merge.merge_log_batch(broken, f"{scratch}/none") == []
    assert log_merge.read_merged_logs(spark, f"{scratch}/none").count() == 0

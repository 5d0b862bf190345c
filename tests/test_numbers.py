"""Number summaries: totals, roots and statistics, with empty and odd input."""

from __future__ import annotations

import math
import statistics

import pytest

from batchlens.operators import numbers

VALUES = [0.1, 0.2, 0.3, 250.0]


def _df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "reading_id bigint, value double")


def test_summary_sample_values(spark, ansi):
    r = numbers.number_summary(_df(spark, VALUES)).first()
    assert r.value_count == 4 and r.ones_total == 4
    assert r.value_total == 250.6


def test_summary_counts_null_rows(spark):
    r = numbers.number_summary(_df(spark, VALUES + [None, -3.5, 0.0])).first()
    assert (r.value_count, r.ones_total) == (7, 7)
    assert math.isclose(r.value_total, 247.1)


def test_summary_empty_and_all_null(spark):
    empty = numbers.number_summary(_df(spark, [])).first()
    assert (empty.value_count, empty.value_total, empty.ones_total) == (0, None, 0)
    nulls = numbers.number_summary(_df(spark, [None, None])).first()
    assert (nulls.value_count, nulls.value_total, nulls.ones_total) == (2, None, 2)


def test_summary_is_exact_and_order_free(spark):
    values = [0.1] * 10 + [1e10, -1e10, 0.3]
    total = numbers.number_summary(_df(spark, values).repartition(7)).first().value_total
    assert total == 1.3
    again = numbers.number_summary(_df(spark, list(reversed(values))).repartition(3)).first().value_total
    assert total == again


def test_summary_non_finite(spark):
    r = numbers.number_summary(_df(spark, [1.0, float("nan")])).first()
    assert math.isnan(r.value_total)


def test_roots(spark, ansi):
    rows = numbers.number_roots(_df(spark, VALUES + [-4.0, 0.0, None])).orderBy("reading_id").collect()
    roots = [r.root for r in rows]
    assert [round(x, 6) for x in roots[:4]] == [0.316228, 0.447214, 0.547723, 15.811388]
    assert math.isnan(roots[4]) and roots[5] == 0.0 and roots[6] is None


def test_stats(spark):
    values = VALUES + [None, -2.0]
    r = numbers.number_stats(_df(spark, values)).first()
    present = [v for v in values if v is not None]
    assert (r.value_count, r.null_count) == (5, 1)
    assert (r.min_value, r.max_value) == (-2.0, 250.0)
    assert math.isclose(r.mean_value, statistics.mean(present))
    assert math.isclose(r.stddev_value, statistics.stdev(present))
    one = numbers.number_stats(_df(spark, [5.0])).first()
    assert one.stddev_value is None and one.mean_value == 5.0
    none = numbers.number_stats(_df(spark, [None])).first()
    assert (none.value_count, none.null_count, none.min_value, none.mean_value) == (0, 1, None, None)


@pytest.mark.parametrize("values, total", [([1e30, 1.0], 1e30), ([1e-11] * 5, 5e-11), ([9e27] * 5, 4.5e28)])
def test_totals_keep_values_beyond_the_decimal_type(spark, ansi, values, total):
    df = _df(spark, values)
    assert math.isclose(numbers.number_summary(df).first().value_total, total)
    assert math.isclose(numbers.number_stats(df).first().mean_value, total / len(values))

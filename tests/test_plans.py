"""Physical plans: built-in expressions only, pushdown, top-k and broadcast."""

from __future__ import annotations

import inspect
import os

import pytest

from batchlens.plans import exams, keywords, logs, numbers, visits

JOB_MODULES = (numbers, logs, keywords, exams, visits)


def _jobs():
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]):
                yield name, fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_python_or_cross_product_in_job_plans(spark, tables, name, job):
    plan = _plan(job(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_keywords_plan(spark, tables):
    from batchlens.operators import keywords as ops
    from batchlens.sources.tables import read_table

    df = ops.top_keywords(read_table(spark, tables, "subtitle_lines"), 50,
                          stop_words=read_table(spark, tables, "stop_words"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "partial_count" in plan


def test_per_course_top_k_limits_before_shuffle(spark, tables):
    plan = _plan(keywords.top_keywords_by_course(spark, tables))
    assert "WindowGroupLimit" in plan


def test_text_year_filter_pushed_to_scan(spark, tables):
    plan = _plan(exams.exam_filter_text_year(spark, tables))
    assert "PushedFilters: [IsNotNull(subject), IsNotNull(year), EqualTo(subject,Modern Art)" in plan


def test_pivot_is_one_aggregation(spark, tables):
    plan = _plan(logs.log_level_month_pivot(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 1


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(logs.log_level_month_counts(spark, tables))
    assert "ReadSchema: struct<level:string,datetime:string>" in plan


def test_joins_avoid_outer_joins_on_skewed_side(spark, tables):
    plan = _plan(visits.join_full(spark, tables))
    assert "FullOuter" not in plan and "RightOuter" not in plan

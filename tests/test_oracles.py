"""Every job with check SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import inspect
import math
import os

import duckdb
import pytest

from batchlens.plans import events, exams, keywords, logs, numbers, subtitles, visits

JOB_MODULES = (numbers, logs, keywords, exams, visits, events, subtitles)
ORDERED = {
    "monthly_log_report": None,
    "level_year_month_report": ("year", "month_number"),
    "clean_monthly_log_report": ("month_number",),
    "log_level_datetime_counts": ("level",),
    "keyword_counts": ("word",),
    "top_keywords": ("rank",),
    "top_keywords_no_stopwords": ("rank",),
    "top_members_by_visits": ("rank",),
}


def _checked_jobs():
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and sql and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                yield name, fn, sql


CHECKED = list(_checked_jobs())


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_job_matches_sql(spark, folder, duck, name, job, sql):
    df = job(spark, folder)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    res = duck.execute(sql)
    want = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert df.columns == [d[0] for d in res.description]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    if name in ORDERED:
        cols = ORDERED[name]
        if cols is None:
            assert got == want
        else:
            idx = [df.columns.index(c) for c in cols]
            assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]

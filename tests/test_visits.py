"""Visit/user joins checked against a brute-force pairing in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from batchlens.operators import visits

# A user with two tallies, one with none visited, and one that is unknown.
VISITS = [(21, 3), (21, 4), (35, 0), (77, 9)]
# Made-up user names.
USERS = [(21, "Noor"), (35, "Ilse"), (40, "Tam")]


def _frames(spark, v, u):
    return (spark.createDataFrame(v, "user_id bigint, visits int"),
            spark.createDataFrame(u, "user_id bigint, name string"))


def _brute(v, u, how):
    out = []
    matched_v, matched_u = set(), set()
    for i, (vk, vv) in enumerate(v):
        for j, (uk, un) in enumerate(u):
            if vk is not None and vk == uk:
                out.append((vk, vv, un))
                matched_v.add(i)
                matched_u.add(j)
    if how == "inner":
        return Counter(out)
    lone_v = [(vk, vv, None) for i, (vk, vv) in enumerate(v) if i not in matched_v]
    lone_u = [(uk, 0, un) for j, (uk, un) in enumerate(u) if j not in matched_u]
    def up(n):
        return "BLANK" if n is None else n.upper()

    if how == "left":
        return Counter((k, x, up(n)) for k, x, n in out + lone_v)
    if how == "right":
        return Counter(out + lone_u)
    return Counter((k, x, up(n)) for k, x, n in out + lone_v + lone_u)


JOINS = {"inner": visits.join_inner, "left": visits.join_left, "right": visits.join_right, "full": visits.join_full}


def test_sample_rows(spark):
    v, u = _frames(spark, VISITS, USERS)
    counts = {k: fn(v, u).count() for k, fn in JOINS.items()}
    assert counts == {"inner": 3, "left": 4, "right": 4, "full": 5}
    left = {r.user_id: r.name for r in visits.join_left(v, u).collect()}
    assert left[77] == "BLANK" and left[21] == "NOOR"
    right = {r.user_id: r.visits for r in visits.join_right(v, u).collect()}
    assert right[35] == 0 and right[40] == 0
    assert counts["full"] == counts["left"] + counts["right"] - counts["inner"]


def _random_tables(seed):
    rng = random.Random(seed)
    # Made-up names with case, spaces, non-ASCII letters and NULL.
    names = ["ann", "BOB", " cy ", "straße", "", None, "Émile"]
    u = [(k, rng.choice(names)) for k in rng.sample(range(1, 40), 20)]
    keys = [None, 1, 1, 1, 2, 3, 50, 51] + [rng.randrange(1, 60) for _ in range(40)]
    v = [(k, rng.choice([None, 0, 1, 7])) for k in keys] + [(1, 3)] * 30  # one hot key
    return v, u


@pytest.mark.parametrize("share", [4, 1000])
@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("how", list(JOINS))
def test_joins_brute_force(spark, seed, how, share):
    v, u = _random_tables(seed)
    got = Counter(tuple(r) for r in JOINS[how](*_frames(spark, v, u), hot_key_share=share).collect())
    assert got == _brute(v, u, how)


def test_hot_keys(spark):
    v, u = _random_tables(1)
    visits_df, _ = _frames(spark, v, u)
    assert {r.user_id for r in visits.hot_keys(visits_df, 4).collect()} == {1}
    assert visits.hot_keys(visits_df, 1).count() == 0
    assert visits.hot_keys(visits_df, 1000).count() == len({k for k, _ in v if k is not None})


def test_hot_rows_skip_the_shuffle(spark):
    v, u = _random_tables(1)
    df = visits.join_left(*_frames(spark, v, u), hot_key_share=4)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "LeftAnti" in plan


def test_empty_side(spark):
    v, u = _frames(spark, VISITS, [])
    assert visits.join_inner(v, u).count() == 0
    assert {r.name for r in visits.join_left(v, u).collect()} == {"BLANK"}
    assert visits.join_right(v, u).count() == 0
    assert visits.join_full(v, u).count() == 4


def test_join_report_matches_joins(spark):
    v_rows, u_rows = _random_tables(3)
    v, u = _frames(spark, v_rows, u_rows)
    report = {r.join_type: r for r in visits.join_report(v, u).collect()}
    for how, fn in JOINS.items():
        rows = fn(v, u).collect()
        assert report[how].rows == len(rows)
        if how in ("left", "full"):
            assert report[how].blank_names == sum(1 for r in rows if r.name == "BLANK")
    lone_users = sum(_brute(v_rows, u_rows, "right").values()) - sum(_brute(v_rows, u_rows, "inner").values())
    assert report["right"].zero_visits == lone_users
    assert report["cross"].rows == len(v_rows) * len(u_rows)


def test_totals_and_top_users(spark):
    v_rows, u_rows = _random_tables(4)
    v, u = _frames(spark, v_rows, u_rows)
    expected = {}
    for k, name in u_rows:
        mine = [x for vk, x in v_rows if vk == k]
        expected[k] = (name, len(mine), sum(x for x in mine if x is not None))
    got = {r.user_id: (r.name, r.visit_rows, r.total_visits) for r in visits.visit_totals_by_user(v, u).collect()}
    assert got == expected
    top = [tuple(r) for r in visits.top_users_by_visits(v, u, 5).collect()]
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1][2], kv[0]))[:5]
    assert top == [(i + 1, k, n, t) for i, (k, (n, _, t)) in enumerate(ranked)]

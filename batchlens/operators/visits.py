"""Visit tallies ``(user_id, visits)`` joined with users ``(user_id, name)``.

Keys follow SQL semantics: a NULL ``user_id`` never matches, and a key
repeated on one side gives one row per matching pair. Users have unique keys,
while one user may own a large share of all visit tallies.

To keep such a hot key from landing in a single task, joins are split into
parts that stay balanced whatever the key distribution:

* hot keys are those holding more than 1/``HOT_KEY_SHARE`` of the keyed
  visit rows, so there are at most ``HOT_KEY_SHARE`` of them; they are found
  with one map-side-combined count and broadcast (a proven size bound);
* visit rows of hot keys meet their users in a broadcast hash join (the
  users of the hot keys, at most one row per key), so they never shuffle;
* all other visit rows meet users in an ordinary shuffle join, where no key
  holds more than 1/``HOT_KEY_SHARE`` of the rows;
* unmatched users come from an anti join against the *distinct* visit keys,
  which Spark reduces map-side, so the hot key sends one row per task;
* visit rows with a NULL key never reach a shuffle: they are unmatched by
  definition and are appended directly.

A right or full outer join would have to keep the visit side whole per key,
so neither is used. The parts are disjoint and are combined with
``unionByName`` (no shuffle). Adaptive execution's skew-join splitting stays
available on top as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A visit key is hot when it holds more than 1/HOT_KEY_SHARE of the keyed
# visit rows; there can be at most HOT_KEY_SHARE hot keys.
HOT_KEY_SHARE = 1000

# Name shown for a visit with no known user, or a user without a name.
MISSING_NAME = "BLANK"
# Visits shown for a user without any visit tally.
MISSING_VISITS = 0


def _named(name: Column) -> Column:
    """Upper-cased name (full Unicode mapping), ``BLANK`` when missing."""
    return F.coalesce(F.upper(name), F.lit(MISSING_NAME))


def hot_keys(visits: DataFrame, share: int = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding more than ``1/share`` of the keyed visit rows: ``(user_id)``.

    At most ``share`` rows by construction. Rows are counted per key with a
    map-side-combined aggregation; the total is a scalar subquery over the
    same counts, so Spark can reuse that shuffle.
    """
    counts = (
        visits.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.filter(F.col("n") * F.lit(share) > total).select("user_id")


def _keyed_join(visits: DataFrame, users: DataFrame, how: str, share: int = HOT_KEY_SHARE) -> DataFrame:
    """Visit rows with a key joined to users (``inner`` or ``left``), hot keys apart.

    User ids are unique, so the users of hot keys are ``share`` rows at most.
    """
    keyed = visits.filter(F.col("user_id").isNotNull())
    hot = F.broadcast(hot_keys(keyed, share))
    hot_users = F.broadcast(users.join(hot, "user_id", "left_semi"))
    cold = keyed.join(hot, "user_id", "left_anti").join(users, "user_id", how)
    hot_rows = keyed.join(hot, "user_id", "left_semi").join(hot_users, "user_id", how)
    columns = ["user_id", "visits", "name"]
    return cold.select(columns).unionByName(hot_rows.select(columns))


def _pairs(visits: DataFrame, users: DataFrame, share: int = HOT_KEY_SHARE) -> DataFrame:
    return _keyed_join(visits, users, "inner", share)


def _visit_keys(visits: DataFrame) -> DataFrame:
    return visits.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def _users_without_visits(visits: DataFrame, users: DataFrame) -> DataFrame:
    return users.join(_visit_keys(visits), "user_id", "left_anti")


def _visits_with_users(visits: DataFrame, users: DataFrame, share: int = HOT_KEY_SHARE) -> DataFrame:
    """Every visit row with its user's name (NULL when unmatched or keyless)."""
    keyed = _keyed_join(visits, users, "left", share)
    keyless = visits.filter(F.col("user_id").isNull()).withColumn("name", F.lit(None).cast("string"))
    return keyed.unionByName(keyless.select("user_id", "visits", "name"))


def join_inner(visits: DataFrame, users: DataFrame, hot_key_share: int = HOT_KEY_SHARE) -> DataFrame:
    """Matching pairs only: ``(user_id, visits, name)``, values unchanged."""
    return _pairs(visits, users, hot_key_share)


def join_left(visits: DataFrame, users: DataFrame, hot_key_share: int = HOT_KEY_SHARE) -> DataFrame:
    """Every visit row; name upper-cased, ``BLANK`` when the user is unknown."""
    both = _visits_with_users(visits, users, hot_key_share)
    return both.select("user_id", "visits", _named(F.col("name")).alias("name"))


def join_right(visits: DataFrame, users: DataFrame, hot_key_share: int = HOT_KEY_SHARE) -> DataFrame:
    """Every user with each matching tally's visits, 0 when it has none.

    Names are kept as written; a matched tally's NULL visits stay NULL.
    """
    matched = _pairs(visits, users, hot_key_share)
    unmatched = _users_without_visits(visits, users).select(
        "user_id", F.lit(MISSING_VISITS).cast("int").alias("visits"), "name"
    )
    return matched.unionByName(unmatched)


def join_full(visits: DataFrame, users: DataFrame, hot_key_share: int = HOT_KEY_SHARE) -> DataFrame:
    """Every pair, every unmatched visit row and every unmatched user.

    Names are upper-cased with ``BLANK`` for a missing user or name; visits
    are 0 for a user without tallies. Row count = left + right - inner.
    """
    lone_users = _users_without_visits(visits, users).select(
        "user_id", F.lit(MISSING_VISITS).cast("int").alias("visits"), "name"
    )
    both = _visits_with_users(visits, users, hot_key_share).unionByName(lone_users)
    return both.select("user_id", "visits", _named(F.col("name")).alias("name"))


def visit_totals(visits: DataFrame) -> DataFrame:
    """Per user key: tally rows and the sum of non-null visits.

    The aggregation combines map-side, so a user with millions of tallies
    costs one partial row per task. NULL keys are left out.
    """
    return (
        visits.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("visit_rows"), F.sum("visits").alias("total_visits"))
    )


def visit_totals_by_user(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Every user with its tally count and visit total (0 when none).

    Returns ``(user_id, name, visit_rows, total_visits)``. Tallies are
    totalled before the join, so both join sides hold unique keys.
    """
    totals = visit_totals(visits)
    return users.join(totals, "user_id", "left").select(
        "user_id",
        "name",
        F.coalesce("visit_rows", F.lit(0)).cast("bigint").alias("visit_rows"),
        F.coalesce("total_visits", F.lit(0)).cast("bigint").alias("total_visits"),
    )


def top_users_by_visits(visits: DataFrame, users: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` users with the most visits, ties by user id.

    Returns ``(rank, user_id, name, total_visits)``; users without tallies
    have 0 and can still rank when there are few users.
    """
    from batchlens.operators.ranking import top_k

    totals = visit_totals_by_user(visits, users)
    ranked = top_k(totals, k, [F.desc("total_visits"), F.asc("user_id")])
    return ranked.select(F.col("rank").cast("int"), "user_id", "name", "total_visits")


def join_report(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Row counts of the five joins of tallies and users, with defaults applied.

    Returns one row per join kind (``inner``, ``left``, ``right``, ``full``,
    ``cross``) with ``rows`` (its row count), ``blank_names`` (rows showing
    ``BLANK``) and ``zero_visits`` (rows given 0 visits).

    The counts come from per-key tallies: with ``v`` tally rows and ``u``
    user rows for a key, the inner join has ``v*u`` rows for it, the left
    join ``v*max(u,1)`` and so on, and the cross join has the product of the
    table sizes. No join output, and in particular no pair of the cross
    product, is ever built, so the report costs two aggregations and one join
    of unique keys however large the tables are.
    """
    v = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("v"))
    u = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("u"), F.count_if(F.col("name").isNull()).alias("u_null_name")
    )
    # A NULL visit key matches nothing, so it stays an unmatched visit row.
    per_key = v.join(u, "user_id", "full").na.fill(0, ["v", "u", "u_null_name"])
    # Products of two tables' row counts can pass the range of a long.
    vv, uu, un = (F.col(c).cast("decimal(19,0)") for c in ("v", "u", "u_null_name"))
    s = per_key.agg(
        F.sum(vv * uu).alias("inner_rows"),
        F.sum(F.when(uu == 0, vv).otherwise(F.lit(0))).alias("lone_visits"),
        F.sum(F.when(vv == 0, uu).otherwise(F.lit(0))).alias("lone_users"),
        F.sum(vv * un).alias("pairs_null_name"),
        F.sum(F.when(vv == 0, un).otherwise(F.lit(0))).alias("lone_users_null_name"),
        F.sum(vv).alias("visit_rows"),
        F.sum(uu).alias("user_rows"),
    ).na.fill(0)
    inner, lone_v, lone_u = F.col("inner_rows"), F.col("lone_visits"), F.col("lone_users")
    zero = F.lit(0)

    def kind(name: str, rows: Column, blank: Column, zero_visits: Column) -> Column:
        return F.struct(
            F.lit(name).alias("join_type"),
            rows.cast("decimal(38,0)").alias("rows"),
            blank.cast("decimal(38,0)").alias("blank_names"),
            zero_visits.cast("decimal(38,0)").alias("zero_visits"),
        )

    kinds = F.array(
        kind("inner", inner, zero, zero),
        kind("left", inner + lone_v, F.col("pairs_null_name") + lone_v, zero),
        kind("right", inner + lone_u, zero, lone_u),
        kind("full", inner + lone_v + lone_u, F.col("pairs_null_name") + lone_v + F.col("lone_users_null_name"), lone_u),
        kind("cross", F.col("visit_rows") * F.col("user_rows"), zero, zero),
    )
    return s.select(F.inline(kinds))

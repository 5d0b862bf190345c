"""Size-checked broadcast: small lookups are broadcast, larger ones are shuffled."""

from __future__ import annotations

from batchlens.operators.lookup import broadcast_if_bounded


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_bound(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.createDataFrame([(1,), (2,), (3,)], "k long")
        within = big.join(broadcast_if_bounded(small, max_rows=3), "k", "left_anti")
        beyond = big.join(broadcast_if_bounded(small, max_rows=2), "k", "left_anti")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert sorted(r.k for r in within.collect()) == sorted(r.k for r in beyond.collect())
        assert within.count() == 997
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""Top-k selection: global and per group, with a dense 1-based rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic. Sort-then-limit plans as ``TakeOrderedAndProject``:
    each task keeps its own best ``k`` and only those meet in one task, so
    nothing is sorted globally. Numbering then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each task forwards at most
    ``k`` rows per group and a large group never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)

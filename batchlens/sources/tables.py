"""Parquet tables kept one per file (or folder) as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Parquet keeps column pruning and filter pushdown available to every query
    built on top of the returned DataFrame.
    """
    return spark.read.parquet(table_path(folder, name))

"""Where jobs write their result tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, each run in a fresh sub-folder so that a result a
caller still reads is never overwritten by a later run. Reading the written
table back also cuts the lineage: later steps start from the files, not from
a recomputation of the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """The shared output folder: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return f"{output_root(spark).rstrip('/')}/batchlens/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_word_list(words: DataFrame, path: str, word_col: str = "word") -> DataFrame:
    """Write one word per line (``\\n`` separated) and read the list back.

    A word may hold a tab or a carriage return, so only ``\\n`` separates
    lines, both when writing and when reading.
    """
    words.select(word_col).write.mode("errorifexists").option("lineSep", "\n").text(path)
    spark = words.sparkSession
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", word_col)

"""Plain text files: one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` as ``(line)``.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; large files are split over
    tasks.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A one-word-per-line list as distinct ``(word)`` values, kept exactly as written.

    Words are neither trimmed nor case-folded, and an empty line is the word
    ``''``. Repeated lines appear once.
    """
    return read_lines(spark, path).select(F.col("line").alias("word")).distinct()

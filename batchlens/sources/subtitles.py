"""Subtitle file trees: ``<root>/<course_id>/<file_name>`` plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PATH_PARTS = r"([^/]+)/([^/]+)$"


def read_subtitle_tree(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every subtitle file below ``root``.

    Returns ``(course_id bigint, file_name string, line_no int, line string)``.
    The course is the name of the folder holding the file, ``line_no`` the
    1-based position of the line in its file. Only ``\\n`` separates lines; one
    carriage return at the end of a line is dropped, so files written with
    CRLF endings read the same as LF files. Blank lines, a blank last line
    and very long lines are kept, and an empty file is one empty line. Files
    are read as UTF-8; Spark skips files whose names start with ``_`` or ``.``.

    Each file is read whole (``wholetext``) and split into lines in the same
    task, so line numbers are exact and no line data is shuffled. A subtitle
    file holds the captions of one lecture, so a file is small; the files are
    spread over tasks. Empty files produce no record in any file reader; they
    are the files of the scan's listing that a metadata-only listing of the
    non-empty files (no file is opened) does not contain.
    """
    scan = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    files = scan.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
    lines = _file_keys(files).select(
        "course_id", "file_name", F.posexplode(F.split("text", "\n", -1)).alias("pos", "raw")
    )

    listed = spark.createDataFrame([(p,) for p in scan.inputFiles()], "path string")
    non_empty = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    empty = _file_keys(listed).join(_file_keys(non_empty, escaped=False), ["course_id", "file_name"], "left_anti").select(
        "course_id", "file_name", F.lit(0).alias("pos"), F.lit("").alias("raw")
    )

    return lines.unionByName(empty).select(
        "course_id",
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw", r"\r\z", "").alias("line"),
    )


def _file_keys(df: DataFrame, *, escaped: bool = True) -> DataFrame:
    """Replace ``path`` by its course folder and file name (URI escapes decoded, if ``escaped``)."""
    decoded = F.try_url_decode(F.regexp_replace("path", r"\+", "%2B")) if escaped else F.col("path")
    return (
        df.withColumn("course_id", F.regexp_extract(decoded, _PATH_PARTS, 1).try_cast("bigint"))
        .withColumn("file_name", F.regexp_extract(decoded, _PATH_PARTS, 2))
        .drop("path")
    )

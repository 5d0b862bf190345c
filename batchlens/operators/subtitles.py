"""Timed captions from subtitle lines ``(course_id, file_name, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.running import with_running

#: Two times of day with milliseconds: "00:01:02,500 --> 00:01:05,000".
TIMING_PATTERN = r"^([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3}) --> ([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3})\z"
WHITE_SPACE = " \t\n\x0b\f\r"
#: Lines of a file that are put in order together.
BLOCK_LINES = 10_000


def _milliseconds(line: Column, first_group: int) -> Column:
    hours, minutes, seconds, rest = (
        F.regexp_extract(line, TIMING_PATTERN, first_group + i).try_cast("long") for i in range(4)
    )
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + rest


def subtitle_cues(lines: DataFrame) -> DataFrame:
    """One row per timing line, with the text below it and checks of its times.

    Returns ``(course_id, file_name, line_no, start_ms, end_ms, text,
    backwards, overlaps)``. The text ends at the next blank or timing line.
    ``backwards`` marks a cue that doesn't end after it starts, ``overlaps``
    one that starts before an earlier cue of its file has ended. Copies of a
    line count once, and a NULL line is blank.
    """
    file = ["course_id", "file_name"]
    order = {"keys": file, "position": "line_no", "block": F.floor(F.col("line_no") / BLOCK_LINES)}
    line = F.btrim(F.coalesce("line", F.lit("")), F.lit(WHITE_SPACE))
    rows = lines.dropDuplicates([*file, "line_no"]).select(*file, "line_no", line.alias("line"))
    rows = rows.withColumn("timing", F.col("line").rlike(TIMING_PATTERN))
    # A line of text belongs to the timing line above it unless a blank line comes between.
    ends_text = F.when(F.col("timing") | (F.col("line") == ""), F.struct("line_no", "timing"))
    rows = with_running(rows, "above", "max", ends_text, **order)
    cue = F.when(F.col("timing"), F.col("line_no")).when(
        F.col("above.timing") & (F.col("line") != ""), F.col("above.line_no")
    )
    spoken = F.when(~F.col("timing"), F.struct("line_no", "line"))
    cues = (
        rows.withColumn("cue", cue)
        .filter("cue IS NOT NULL")
        .groupBy(*file, F.col("cue").alias("line_no"))
        .agg(
            F.max(F.when(F.col("timing"), _milliseconds(F.col("line"), 1))).alias("start_ms"),
            F.max(F.when(F.col("timing"), _milliseconds(F.col("line"), 5))).alias("end_ms"),
            F.array_join(F.transform(F.array_sort(F.collect_list(spoken)), lambda s: s["line"]), "\n").alias("text"),
        )
    )
    return with_running(cues, "ended", "max", F.col("end_ms"), **order).select(
        *file, "line_no", "start_ms", "end_ms", "text",
        (F.col("end_ms") <= F.col("start_ms")).alias("backwards"),
        F.coalesce(F.col("start_ms") < F.col("ended"), F.lit(False)).alias("overlaps"),
    )

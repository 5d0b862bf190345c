"""Find texts that are equal but for white space, and keep one row of each.

Every text is reduced to a digest. Digests are dealt into runs, and runs merge
in rounds of ``fan_in``, as in a tournament: each merge keeps, per digest, the
best row so far and the number of rows behind it. A text copied a million
times therefore reaches any task as a few rows per run, never as a group. The
winners then return to the documents by run, which spreads the copies again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

#: White space that doesn't make texts differ.
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text, NULL as empty, without its white space."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    runs: int = 64,
    fan_in: int = 4,
) -> DataFrame:
    """One row per input row, saying which row of its equal texts stays.

    Texts are equal when they are identical without white space; that is
    verified by SHA-256 and length together. The row with the longest original
    text stays, then the smallest id (NULL ids last), then one row of several
    that repeat the same id. Columns: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``. NULL texts count as empty and
    equal each other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).select(
        "doc_id",
        F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256"),
        F.length(without_white_space(F.col("text"))).alias("n_chars"),
        F.struct(
            (-F.coalesce(F.length("text"), F.lit(0))).alias("longest"),
            F.col("doc_id").isNull().alias("no_id"),
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
        ).alias("best"),
    ).withColumn("run", F.pmod(F.xxhash64("best.row"), F.lit(runs)).cast("int"))
    rows = write_table(rows.sortWithinPartitions("text_sha256"), new_output_dir(spark, "digest_runs"))

    digest = ["text_sha256", "n_chars"]
    merge = [F.min("best").alias("best"), F.sum("size").alias("size")]
    first = rows.groupBy(*digest, "run").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("size"))
    merged, left = first, runs
    while left > 1:
        left = -(-left // fan_in)
        merged = merged.groupBy(*digest, F.floor(F.col("run") / fan_in).cast("int").alias("run")).agg(*merge)
    winners = merged.select(*digest, F.col("best").alias("winner"), F.col("size").alias("group_size"))
    by_run = first.select(*digest, "run").join(winners, digest)
    return rows.join(by_run, [*digest, "run"]).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each set of equal texts, its columns unchanged.

    Which row stays is decided by :func:`exact_duplicates`. Of rows that
    repeat both id and text, one stays.
    """
    def key(doc_id: Column, sha: Column) -> Column:
        return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("-")), sha)

    winners = exact_duplicates(docs, id_col=id_col, text_col=text_col).filter("kept")
    winners = winners.select(key(F.col("doc_id"), F.col("text_sha256")).alias("_winner"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"))
    rows = rows.withColumn(
        "_winner",
        key(F.col("_row")[id_col], F.sha2(without_white_space(F.col("_row")[text_col]), 256)),
    )
    return rows.join(winners, "_winner", "left_semi").dropDuplicates(["_winner"]).select("_row.*")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving row of every row of ``documents``, by exact text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


#: The same result as :func:`exact_duplicate_documents`, for ids without repeats.
EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       text_sha256
FROM d
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""

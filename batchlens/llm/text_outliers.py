"""Reject documents whose text statistics are far from what is usual for their language and source.

Four shares are taken from every text: word length, symbols, repeated lines
and repeated phrases. What is usual is a minimum-covariance-determinant
estimate: the mean and covariance of the half of the texts that lie closest
together, so that junk can't widen the norm it is measured by, even where it
makes up nearly half of a source.

The search for that half runs on cells. Texts are counted on a grid that is as
fine as the least spread that matters, so a source of any size becomes a
bounded table of cells, and all its texts take part. Sources with few texts
are judged by their language, and languages with few by the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The transformed statistics: the highest value that is told apart, and the
#: least spread; clean texts of one source differ by that much at any rate.
STATISTICS = {"word_length": (4.0, 0.05), "symbols": (0.4, 0.01), "dup_lines": (1.0, 0.12), "repeats": (1.0, 0.12)}
SPREADS = np.array([spread for _, spread in STATISTICS.values()])
#: Median of the squared distances of normal vectors with four entries.
USUAL_MEDIAN = 3.3567
#: Salts that deal a large source's texts over several tasks.
SALTS = 16


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more, the first time included."""
    n = len(words)
    if n < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, n)
    # Pairs are numbered anew, so that three words fit into one integer in texts of any length.
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(n, bool)
    for i in range(3):
        inside[i : n - 2 + i] |= again
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text, and its lines with a word."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words), len(text or "") - len(data) + len(data.translate(None, SPACES)), len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(lines),
    )


def text_counts(docs: DataFrame, *, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """The counts of every text, written down once."""
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in [*COUNTS, "n_lines"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(text.as_py()) for text in batch[3]], np.int64).reshape(-1, len(COUNTS) + 1)
            yield pa.record_batch([*batch.columns[:3], *map(pa.array, found.T)], [f.split()[0] for f in schema.split(", ")])

    # A missing language or source counts as an empty one.
    labels = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *labels, F.col(text_col).cast("string").alias("text"))
    return write_table(rows.mapInArrow(count, schema), new_output_dir(docs.sparkSession, "text_counts"))


def with_statistics(counts: DataFrame) -> DataFrame:
    """``counts`` with the ``STATISTICS``, each no higher than its limit, or NULL without words."""
    values = {
        "word_length": F.log(F.try_divide("word_chars", "n_words")),
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "dup_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeats": F.try_divide("n_repeat_words", "n_words"),
    }
    return counts.withColumns({name: F.when(F.col("n_words") > 0, F.least(values[name], F.lit(top))) for name, (top, _) in STATISTICS.items()})


def densest_half(points: np.ndarray, weights: np.ndarray, starts: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the half of the weight that lies closest together.

    From each of several random starts, the half nearest to the present
    estimate gives the next one until its determinant stops falling; the
    smallest determinant wins. The covariance is scaled to fit normal data.
    """
    least = np.diag(SPREADS**2)
    random = np.random.default_rng(0)

    def estimate(share: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        mean = share @ points / share.sum()
        apart = points - mean
        covariance = (apart * share[:, None]).T @ apart / share.sum() + least
        return mean, covariance, float(np.linalg.det(covariance))

    def distances(mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        apart = points - mean
        return np.einsum("ij,ij->i", apart @ np.linalg.inv(covariance), apart)

    best = None
    for _ in range(starts):
        chosen = random.choice(len(points), size=points.shape[1] + 1, p=weights / weights.sum())
        now, before = estimate(np.bincount(chosen, minlength=len(points)).astype(float)), np.inf
        for _ in range(100):
            order = np.argsort(distances(*now[:2]), kind="stable")
            until = np.cumsum(weights[order])
            share = np.zeros(len(points))
            share[order] = np.clip(weights.sum() / 2 - (until - weights[order]), 0, weights[order])
            now = estimate(share)
            if now[2] >= before * (1 - 1e-9):
                break
            before = now[2]
        best = min(best or now, now, key=lambda found: found[2])
    mean, covariance, _ = best
    found = distances(mean, covariance)
    order = np.argsort(found, kind="stable")
    median = found[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    return mean, covariance * max(1.0, median / USUAL_MEDIAN)


def usual_texts(texts: DataFrame, min_texts: int) -> DataFrame:
    """What is usual for each ``lang`` and ``source``: a ``mean`` and the flat inverse covariance ``precision``.

    ``texts`` holds the ``STATISTICS``. An estimate comes from the source if
    it has ``min_texts`` texts in the language, else from the language if that
    has as many, else from all texts.
    """
    names, cell = list(STATISTICS), [f"{name}_cell" for name in STATISTICS]
    grid = [F.floor(F.col(name) / spread).alias(c) for c, name, (_, spread) in zip(cell, names, STATISTICS.values())]
    totals = [F.sum(name).alias(name) for name in names]
    cells = write_table(
        texts.select("lang", "source", *names, *grid).groupBy("lang", "source", *cell).agg(F.count(F.lit(1)).alias("n"), *totals),
        new_output_dir(texts.sparkSession, "text_statistics"),
    )
    # Each source's cells count for itself (level 2), its language (1) and everything (0).
    nothing = F.lit(None).cast("string")
    levels = F.explode(F.array(*(
        F.struct(F.lit(level).alias("level"), lang.alias("of_lang"), source.alias("of_source"))
        for level, lang, source in ((0, nothing, nothing), (1, F.col("lang"), nothing), (2, F.col("lang"), F.col("source")))
    ))).alias("of")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(cell)
        n = rows["n"].to_numpy(float)
        found = rows[["of"]].iloc[:1]
        if n.sum() < min_texts and found["of"].iloc[0]["level"]:
            return found.iloc[:0].assign(mean=None, precision=None)
        mean, covariance = densest_half(rows[names].to_numpy() / n[:, None], n)
        return found.assign(mean=[mean], precision=[np.linalg.inv(covariance).ravel()])

    of = "of struct<level int, of_lang string, of_source string>"
    usual = cells.select("*", levels).groupBy("of", *cell).agg(F.sum("n").alias("n"), *totals).groupBy("of").applyInPandas(
        fit, of + ", mean array<double>, precision array<double>"
    )
    wanted = cells.select("lang", "source").distinct().select("lang", "source", levels)
    best = F.max_by(F.struct("mean", "precision"), "of.level").alias("usual")
    return wanted.join(usual.withColumnRenamed("of", "same"), F.col("of").eqNullSafe(F.col("same"))).groupBy(
        "lang", "source").agg(best).select("lang", "source", "usual.*")


def text_outliers(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_texts: int = 200,
    max_distance: float = 50.0,
) -> DataFrame:
    """Every row's counts, ``base_failed``, its squared ``distance`` from what is usual, and ``kept``.

    Texts of fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of them in repeated phrases fail at once and take
    no part in the estimates. Of the others, those beyond ``max_distance`` are
    rejected; normal data exceeds 50 once in some billions.

    A NULL or empty text has no words and fails. Repeated rows are judged
    alike, each counting once in the estimates; a missing language or source
    is one of its own; an empty table gives no rows. Other columns are not read.
    """
    counts = text_counts(docs, id_col=id_col, text_col=text_col, lang_col=lang_col, source_col=source_col)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counts = with_statistics(counts.withColumn("base_failed", failed))
    usual = usual_texts(counts.filter("NOT base_failed AND n_words > 0"), min_texts)
    # A source may hold a third of all texts, so its texts are dealt over several keys.
    usual = usual.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    counts = counts.withColumn("salt", F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(SALTS)).cast("int"))
    apart = [F.col(name) - F.get("mean", F.lit(i)) for i, name in enumerate(STATISTICS)]
    size = len(apart)
    distance = sum(
        (F.get("precision", F.lit(i * size + j)) * apart[i] * apart[j] for i in range(size) for j in range(size)), F.lit(0.0)
    )
    judged = counts.join(usual, ["lang", "source", "salt"], "left").withColumn("distance", F.when(~F.col("base_failed"), distance))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance")


def documents_within_the_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of every text of ``documents`` and whether it is kept."""
    return text_outliers(read_table(spark, tables_dir, "documents"))

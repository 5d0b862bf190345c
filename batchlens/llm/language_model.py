"""Score documents by how much better a target model predicts them than a background model.

Both models count the same words and word pairs, smooth them alike and share
one vocabulary, every word of the corpus; the background is weighed down to
the size of the target. The score is the mean difference of their losses per
word, in bits: the lower, the more a text resembles the target and the less
the rest of the corpus. A document's own words are taken out of the model that
counted them, so texts that were counted and new ones score alike.

Counts cover every document and are as many as the corpus has word pairs, so
no worker holds a whole model. Documents are dealt into chunks. A chunk counts
its n-grams and sends them, in slices by hash, to where each slice is summed
over all chunks; the sums return in the order in which they were asked for. A
word therefore travels once for each chunk, however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.tables import read_table

#: Weight of the single-word model where a word's successors are counted.
SMOOTHING = 20.0

ASKED = "slice long, chunk long, ngrams binary, target binary, background binary"
KNOWN = "slice long, chunk long, words long, target binary, background binary"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double"
_HALF, _ONE = np.uint64(32), np.uint64(1)


def _table(rows: list[tuple], fields: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    columns = list(zip(*rows)) or [()] * len(fields.split(", "))
    named = zip(columns, (field.split() for field in fields.split(", ")))
    return pa.table({name: pa.array(column, kinds[kind]) for column, (name, kind) in named})


def word_ngrams(text: str | None) -> np.ndarray:
    """Hashes of a text's n words, which are even, then of its n - 1 pairs, which are odd."""
    found = (text or "").encode().lower().split()
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    return np.concatenate([words & ~_ONE, pairs | _ONE])


class Chunk:
    """The documents of a chunk; ``ngrams`` are its distinct ones, after a 0 that stands for any word."""

    def __init__(self, rows: pa.Table):
        marks = rows["is_mark"]
        wanted = set(rows.filter(marks)["doc_id"].to_pylist())
        docs = rows.filter(pc.invert(marks))
        self.doc_ids = docs["doc_id"].to_pylist()
        self.wanted = np.array([i in wanted for i in self.doc_ids], bool)
        found = [word_ngrams(text.as_py()) for text in docs["text"]]
        self.sizes = np.array([len(f) for f in found], np.int64)
        self.ngrams, which = np.unique(np.concatenate([np.zeros(1, np.uint64), *found]), return_inverse=True)
        self.which = which[1:]

    def counts(self) -> list[np.ndarray]:
        """How often target and background documents have each n-gram."""
        both = []
        for rows in (self.wanted, ~self.wanted):
            counts = np.bincount(self.which[np.repeat(rows, self.sizes)], minlength=len(self.ngrams))
            counts[0] = ((self.sizes[rows] + 1) // 2).sum()
            both.append(counts.astype("<u4"))
        return both


def losses(which: np.ndarray, totals: np.ndarray, row: int, vocabulary: int) -> list[float]:
    """Mean bits per word of one text under the target and the background model.

    ``which`` are the places of its n-grams in ``totals``, and ``row`` is the
    model that counted them. The first word stands alone.
    """
    n = (len(which) + 1) // 2
    _, again, own = np.unique(which, return_inverse=True, return_counts=True)
    counts, size = totals[:, which].astype(np.float64), totals[:, :1].astype(np.float64)
    counts[row] -= own[again]
    size[row] -= n
    matched = np.minimum(1.0, size[0] / np.maximum(size, 1))
    counts, size = np.maximum(counts, 0) * matched, size * matched
    words, pairs = counts[:, :n], counts[:, n:]
    single = (words + 1) / (size + vocabulary)
    chance = (pairs + SMOOTHING * single[:, 1:]) / (np.maximum(words[:, :-1], pairs) + SMOOTHING)
    return (-(np.log2(single[:, 0]) + np.log2(chance).sum(axis=1)) / n).tolist()


def _sum_slice(asked: pa.Table) -> pa.Table:
    """Add up one slice of n-grams over all chunks, and answer each chunk."""
    def column(name: str) -> np.ndarray:
        return np.frombuffer(b"".join(asked[name].to_pylist()), "<u4")

    ngrams, which = np.unique(column("ngrams"), return_inverse=True)
    sums = [np.bincount(which, column(name)).astype("<f4")[which] for name in ("target", "background")]
    words = int(((ngrams & np.uint32(1) == 0) & (ngrams > 0)).sum())
    ends = np.cumsum([len(part.as_py()) // 4 for part in asked["ngrams"]]).tolist()
    places = zip(asked["slice"].to_pylist(), asked["chunk"].to_pylist(), [0, *ends], ends)
    return _table([(s, c, words, *(x[a:b].tobytes() for x in sums)) for s, c, a, b in places], KNOWN)


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 16_000_000,
) -> DataFrame:
    """``doc_id``, ``n_words``, both losses and their ``score`` for every row.

    ``target_ids`` holds, in ``id_col``, the documents that show what is
    wanted; all others are the background. Texts that are NULL, empty or
    without words have NULL losses. Repeated rows count as often as they
    occur. Rows with a NULL id belong to the background. Without target
    documents the target model knows nothing and scores say little; an empty
    table gives no rows. Other columns are not read.

    A task holds about ``chunk_chars`` of text and its n-grams, some 20 bytes
    for each character. Larger chunks send fewer n-grams.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    marks = target_ids.select(F.col(id_col).cast("long").alias("doc_id")).filter("doc_id IS NOT NULL")
    parts = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // chunk_chars

    # Marks meet their documents in the chunk, so texts are shuffled once and never joined.
    place = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")), F.xxhash64("text"))
    rows = texts.withColumn("is_mark", F.lit(False)).unionByName(
        marks.withColumn("text", F.lit(None).cast("string")).withColumn("is_mark", F.lit(True))
    ).withColumn("chunk", F.pmod(place, F.lit(parts)))

    def ask(rows: pa.Table) -> pa.Table:
        chunk, number = Chunk(rows), rows["chunk"][0].as_py()
        slices = (chunk.ngrams >> _HALF) * np.uint64(parts) >> _HALF
        ends = np.searchsorted(slices, np.arange(parts, dtype=np.uint64), "right").tolist()
        columns = [chunk.ngrams.astype("<u4"), *chunk.counts()]
        # Every slice is asked, be it for nothing, as each one's words count for the vocabulary.
        return _table([
            (i, number, *(x[a:b].tobytes() for x in columns)) for i, (a, b) in enumerate(zip([0, *ends], ends))
        ], ASKED)

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        chunk, known = Chunk(rows), known.sort_by("slice")
        totals = np.stack([np.frombuffer(b"".join(known[c].to_pylist()), "<f4") for c in ("target", "background")])
        vocabulary = pc.sum(known["words"]).as_py()
        scored, end = [], 0
        for doc_id, wanted, size in zip(chunk.doc_ids, chunk.wanted, chunk.sizes.tolist()):
            which, end = chunk.which[end : end + size], end + size
            found = losses(which, totals, 0 if wanted else 1, vocabulary) if size else (None, None)
            scored.append((doc_id, (size + 1) // 2, *found))
        return _table(scored, SCORES)

    known = rows.groupBy("chunk").applyInArrow(ask, ASKED).groupBy("slice").applyInArrow(_sum_slice, KNOWN)
    return rows.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, SCORES).withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


def documents_like_good_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score ``documents`` with those labelled as good as the target."""
    good = read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")
    return cross_entropy_difference(read_table(spark, tables_dir, "documents"), good)

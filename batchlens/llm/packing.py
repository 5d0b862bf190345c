"""Pack documents into training sequences of several lengths without padding.

Lengths are powers of two from the shortest tier to ``max_tokens``. Full
windows are cut from the front of long documents; what is left of a document
goes to the shortest tier that holds it. Each tier is packed from the longest
down: a window takes one piece of its own tier, its gap takes the longest
pieces that still fit from the shorter tiers, and when none fits the shortest
piece is cut to close it. So every window is full, and few pieces are cut.

Each input partition is packed by its own task in one pass, holding a bounded
number of pieces. Nothing is shuffled, and a lost task repeats its own result.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.tokens import encoder, pack, vocabulary
from batchlens.sources.tables import read_table

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, step_group long"
)
_ARROW = pa.schema([
    (name, pa.binary() if name == "ids" else pa.int64())
    for name in (field.split()[0] for field in PIECES.split(", "))
])


class _Packer:
    """Packs the pieces of one partition; ``pending`` is sorted by length."""

    def __init__(self, max_tokens: int, min_tier: int, step_tokens: int, first_id: int):
        self.max_tokens, self.min_tier, self.step_tokens = max_tokens, min_tier, step_tokens
        self.pending: list[tuple] = []
        self.pending_tokens = self.pieces = self.ready_tokens = 0
        self.ready: list[tuple[int, list[tuple]]] = []
        self.next_sequence = self.next_group = first_id

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        start = 0
        while total - start >= self.max_tokens:
            self._close([(doc_id, start, ids[4 * start : 4 * (start + self.max_tokens)], total)])
            start += self.max_tokens
        if start < total:
            self._put((doc_id, start, ids[4 * start :], total))

    def _put(self, piece: tuple) -> None:
        self.pieces += 1
        self.pending_tokens += len(piece[2]) // 4
        insort(self.pending, (len(piece[2]) // 4, self.pieces, piece))

    def _take(self, at: int) -> tuple:
        length, _, piece = self.pending.pop(at)
        self.pending_tokens -= length
        return piece

    def _close(self, window: list[tuple]) -> None:
        tokens = sum(len(p[2]) for p in window) // 4
        self.ready.append((tokens, window))
        self.ready_tokens += tokens

    def _fill(self, size: int, window: list[tuple]) -> None:
        """Fill ``window`` up to ``size`` tokens from the pending pieces."""
        gap = size - sum(len(p[2]) for p in window) // 4
        while gap and self.pending:
            fits = bisect_right(self.pending, gap, key=lambda x: x[0])
            doc_id, start, ids, total = self._take(fits - 1 if fits else 0)
            if not fits:
                self._put((doc_id, start + gap, ids[4 * gap :], total))
                ids = ids[: 4 * gap]
            window.append((doc_id, start, ids, total))
            gap -= len(ids) // 4

    def pack(self) -> None:
        """Close full windows, the longest tier first; less than a window may stay."""
        size = self.max_tokens
        while size >= self.min_tier and self.pending and self.pending[-1][0] <= size:
            while self.pending_tokens >= size and (self.pending[-1][0] > size // 2 or size == self.min_tier):
                window = [self._take(-1)]
                self._fill(size, window)
                self._close(window)
            size //= 2

    def finish(self) -> None:
        """Cut what is left into windows whose lengths are powers of two."""
        self.pack()
        while self.pending:
            window: list[tuple] = []
            self._fill(1 << (min(self.pending_tokens, self.max_tokens).bit_length() - 1), window)
            self._close(window)

    def rows(self) -> pa.RecordBatch:
        """The closed windows, dealt longest first to the lightest step group."""
        groups = max(1, round(self.ready_tokens / self.step_tokens))
        lightest = [(0, self.next_group + i) for i in range(groups)]
        self.next_group += groups
        out = []
        for tokens, window in sorted(self.ready, key=lambda w: -w[0]):
            load, group = lightest[0]
            heapq.heapreplace(lightest, (load + tokens, group))
            offset = 0
            for doc_id, start, ids, total in window:
                length = len(ids) // 4
                out.append((doc_id, start, length, ids, total, self.next_sequence, offset, tokens, group))
                offset += length
            self.next_sequence += 1
        self.ready, self.ready_tokens = [], 0
        columns = zip(*out) if out else [[]] * len(_ARROW)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def pack_sequences(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    max_tokens: int = 2048,
    min_tier: int = 256,
    step_tokens: int = 16 * 2048,
) -> DataFrame:
    """Every document's token ids as pieces of training sequences.

    ``end_id`` follows each document's own ids. Returns one row per piece:
    its document, where it starts there, its ``ids`` (packed little-endian
    unsigned 32-bit), its sequence and place in it, the sequence's length (a
    power of two, ``max_tokens`` at most), and a ``step_group`` of sequences
    that together hold about ``step_tokens``. Every id lies in one piece.

    A NULL text counts as empty and gives the end id alone. Rows that repeat
    an id are packed as separate documents. A NULL id stays NULL. An empty
    table gives no rows. Other columns are not read.
    """
    if max_tokens & (max_tokens - 1) or min_tier & (min_tier - 1) or not 0 < min_tier <= max_tokens:
        raise ValueError("max_tokens and min_tier must be powers of two, min_tier the smaller")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary_path), pack([end_id])
        packer = _Packer(max_tokens, min_tier, step_tokens, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                packer.add(doc_id, encode(text.as_py() or "") + end)
                if packer.pending_tokens + packer.ready_tokens >= 16 * step_tokens:
                    packer.pack()
                    yield packer.rows()
        packer.finish()
        yield packer.rows()

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).mapInArrow(pack_partition, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of ``documents`` lies in sequences of up to 2048 tokens.

    Ids are those of the lower-casing word vocabulary, with a checksum of each
    piece's ids in place of the ids.
    """
    pieces = pack_sequences(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "sequence_tokens", "step_group",
    )

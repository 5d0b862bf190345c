"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut into prefix, middle and suffix at two places drawn from a
hash of its id, and the middle moves to the end behind a mark. Two orders are
in use: prefix, suffix, middle (``psm``) and suffix, prefix, middle (``spm``).
Some documents stay as they are (``plain``), among them all that hold a mark,
so every output can be turned back into its text.

Texts are stored once as compressed frames. A rearranged text takes over the
stored frames and opens only those that a cut goes through, so a very long
document is never held or compressed again as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.frames import FRAME_CHARS, Frame, FramedText
from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The marks of each form in the order in which they and their parts stand.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FRAMES = "frame_chars array<int>, frames array<binary>"
STORED = "doc_id long, " + _FRAMES
REARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, " + _FRAMES
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def _columns(texts: list[FramedText]) -> list[pa.Array]:
    return [
        pa.array([[f.chars for f in t.frames] for t in texts], pa.list_(pa.int32())),
        pa.array([[f.data for f in t.frames] for t in texts], pa.list_(pa.binary())),
    ]


def _framed(batch: pa.RecordBatch) -> Iterator[FramedText]:
    for chars, data in zip(batch["frame_chars"], batch["frames"]):
        yield FramedText(map(Frame, chars.as_py(), data.as_py()))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def store_frames(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Write every text of ``docs`` as compressed frames; returns the written table.

    A text that is NULL or empty has no frames. Rows that repeat stay
    repeated, an empty table gives an empty one, and other columns aren't read.
    """
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [FramedText.of(text.as_py() or "", frame_chars) for text in batch[1]]
            yield pa.record_batch([batch[0], *_columns(texts)], _names(STORED))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return write_table(rows.mapInArrow(store, STORED), new_output_dir(docs.sparkSession, "text_frames"))


def rearrange(text: FramedText, form: str, prefix_end: int, middle_end: int) -> FramedText:
    """``text`` with its middle, between the two places, at the end."""
    parts = {PREFIX: (0, prefix_end), MIDDLE: (prefix_end, middle_end), SUFFIX: (middle_end, len(text))}
    return FramedText(f for mark in FORMS[form] for f in (Frame.of(mark), *text.cut(*parts[mark])))


def restore(output: FramedText, form: str) -> Iterable[str]:
    """The text behind a document's ``output``, in pieces."""
    if form == "plain":
        return output.read()
    marks = FORMS[form]
    places = [0]
    for mark in marks[1:]:
        places.append(output.find(mark, places[-1] + len(marks[0])))
    parts = {mark: (at + len(mark), end) for mark, at, end in zip(marks, places, [*places[1:], len(output)])}
    return (piece for mark in (PREFIX, MIDDLE, SUFFIX) for piece in output.read(*parts[mark]))


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the id and seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(stored: DataFrame, *, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Each text that :func:`store_frames` has written, in the form to train on.

    Columns: ``doc_id``, ``n`` (the text's characters), ``form``,
    ``prefix_chars`` and ``middle_chars`` (NULL if plain), and the output as
    ``frame_chars`` and ``frames``; :func:`joined_texts` makes it a string.

    About ``plain_percent`` of the documents stay plain, and so do empty ones
    and those that hold a mark. Of the others about ``spm_percent`` start with
    the suffix. Rows that repeat an id are cut by the same draws; rows without
    an id count as one id. Cuts may leave any part empty.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, outputs = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), _framed(batch)):
                one, two, keep, order = _draws(doc_id, seed)
                n = len(text)
                if not n or keep % 100 >= 100 - plain_percent or any(text.find(m) >= 0 for m in FORMS["psm"]):
                    rows.append((n, "plain", None, None))
                    outputs.append(text)
                    continue
                start, end = sorted((one % (n + 1), two % (n + 1)))
                form = "spm" if order % 100 < spm_percent else "psm"
                rows.append((n, form, start, end - start))
                outputs.append(rearrange(text, form, start, end))
            n, form, prefix, middle = zip(*rows) if rows else [()] * 4
            yield pa.record_batch(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), *_columns(outputs)], _names(REARRANGED),
            )

    return stored.mapInArrow(transform, REARRANGED)


def joined_texts(framed: DataFrame) -> DataFrame:
    """``framed`` with its frames joined into the column ``text``."""
    @F.pandas_udf("string")
    def joined(chars, data):
        return chars.combine(data, lambda c, d: "".join(FramedText(map(Frame, c, d)).read()))

    return framed.withColumn("text", joined("frame_chars", "frames")).drop("frame_chars", "frames")


def _sha256(pieces: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.encode())
    return digest.hexdigest()


def digests(rearranged: DataFrame) -> DataFrame:
    """Digests of each output and of the text restored from it, read a frame at a time."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_sha256(t.read()), _sha256(restore(t, form)))
                     for t, form in zip(_framed(batch), batch["form"].to_pylist())]
            columns = [pa.array([row[i] for row in found], pa.string()) for i in (0, 1)]
            yield pa.record_batch([*batch.columns[:5], *columns], _names(DIGESTS))

    return rearranged.mapInArrow(digest, DIGESTS)


def documents_with_moved_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every text of ``documents`` is rearranged, with digests that prove it can be turned back."""
    return digests(fill_in_middle(store_frames(read_table(spark, tables_dir, "documents"))))

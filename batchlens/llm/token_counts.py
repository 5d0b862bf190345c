"""Keep token counts of documents up to date while their texts are edited.

A text is cut into segments at places that no token crosses. Each document
keeps a binary tree over its segments, whose nodes hold the characters and the
tokens below them. An edit is found by its position through the tree; only the
segments that it touches are encoded again, with a neighbour where the edit
changed whether tokens may cross a border. The new sums then rise to the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.tokens import encoder, spaced_parts
from batchlens.plans.outputs import new_output_dir

#: Parts of a text (a word with the white space before it) in a new segment.
SEGMENT_PARTS = 64
#: A segment that edits have made longer than this is cut anew, in characters.
LONG_SEGMENT = 4096

STATE = "doc_id long, text string, chars array<int>, tokens array<int>"
COUNTS = STATE + ", n_tokens_before long, n_tokens long, encoded_chars long"
_TREES = [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]


def _may_start(char: str) -> bool:
    """Whether a segment may start here, if no white space comes before."""
    return char.isspace() and not "\x1c" <= char <= "\x1f"


class TokenTree:
    """Sums of characters and tokens over the segments of one text.

    Node i has the children 2i and 2i + 1; the second half of the arrays are
    the segments, filled up with empty ones to a power of two.
    """

    def __init__(self, text: str, chars, tokens, encode):
        self.text, self.chars, self.tokens, self.encode = text, list(chars), list(tokens), encode
        self.encoded = 0

    @classmethod
    def of(cls, text: str, encode) -> TokenTree:
        """Encode a whole text."""
        tree = cls(text, [], [], encode)
        tree._lay_out(*tree._segments(text))
        return tree

    def _segments(self, text: str) -> tuple[list[int], list[int]]:
        parts = spaced_parts(text)
        chars = np.fromiter(map(len, parts), np.int64, len(parts))
        tokens = np.fromiter(map(len, map(self.encode.parts.__getitem__, parts)), np.int64, len(parts)) // 4
        self.encoded += len(text)
        if not parts:
            return [0], [0]
        firsts = np.arange(0, len(parts), SEGMENT_PARTS)
        return np.add.reduceat(chars, firsts).tolist(), np.add.reduceat(tokens, firsts).tolist()

    def _lay_out(self, chars: list[int], tokens: list[int]) -> None:
        size = 1 << (len(chars) - 1).bit_length()
        for name, leaves in (("chars", chars), ("tokens", tokens)):
            sums = [0] * size + leaves + [0] * (size - len(leaves))
            for i in range(size - 1, 0, -1):
                sums[i] = sums[2 * i] + sums[2 * i + 1]
            setattr(self, name, sums)

    def _segment_at(self, position: int) -> tuple[int, int]:
        """The segment that holds a character, and where it starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        self.chars[node], self.tokens[node] = chars, tokens
        while node := node // 2:
            self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
            self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def edit(self, position: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters at ``position`` by ``inserted``."""
        position = min(max(position, 0), len(self.text))
        stop = min(position + max(removed, 0), len(self.text))
        half = len(self.chars) // 2
        first, start = self._segment_at(position)
        last, end = self._segment_at(max(position, stop - 1))
        end += self.chars[last] + len(inserted) - (stop - position)
        self.text = self.text[:position] + inserted + self.text[stop:]
        while first > half and (start == end or not _may_start(self.text[start])):
            first -= 1
            start -= self.chars[first]
        while last < 2 * half - 1 and end < len(self.text) and (
            start == end or self.text[end - 1].isspace() or not _may_start(self.text[end])
        ):
            last += 1
            end += self.chars[last]
        region = self.text[start:end]
        if len(region) > LONG_SEGMENT:
            chars, tokens = self._segments(region)
            leaves = [self.chars[half:first] + chars + self.chars[last + 1 :],
                      self.tokens[half:first] + tokens + self.tokens[last + 1 :]]
            filled = [i for i, n in enumerate(leaves[0]) if n] or [0]
            self._lay_out(*([column[i] for i in filled] for column in leaves))
            return
        self.encoded += len(region)
        self._set(first, len(region), len(self.encode(region)) // 4)
        for node in range(first + 1, last + 1):
            self._set(node, 0, 0)


def build_token_trees(
    docs: DataFrame, vocabulary_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document with its text and the trees ``chars`` and ``tokens``.

    ``tokens[1]`` is the document's token count. NULL texts count as empty,
    with no tokens; repeated rows are counted apart. The columns named are the
    result's; a column ``edits`` is passed on, others are not read.
    """
    extra = ["edits"] if "edits" in docs.columns else []

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary_path)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            trees = [TokenTree.of(text, encode) for text in texts]
            columns = {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            columns |= {name: pa.array([getattr(t, name) for t in trees], kind) for name, kind in _TREES}
            yield pa.RecordBatch.from_pydict(columns | {name: batch[name] for name in extra})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *extra)
    return rows.mapInArrow(build, STATE + "".join(f", edits {dict(docs.dtypes)['edits']}" for _ in extra))


def apply_edits(trees: DataFrame, vocabulary_path: str) -> DataFrame:
    """Apply each document's ``edits`` to its text, trees and count.

    ``trees`` comes from :func:`build_token_trees` or from this function, with
    a column ``edits``: an array of (position, removed, inserted), applied in
    order, each to the text that the one before it left. Positions count code
    points; those beyond the text mean its end. NULL edits and NULL fields
    change nothing. Returns the new state with the count before and after and
    the characters that were encoded again.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary_path)
        for batch in batches:
            rows = []
            for text, chars, tokens, edits in zip(*(batch[c].to_pylist() for c in ("text", "chars", "tokens", "edits"))):
                tree = TokenTree(text, chars, tokens, encode)
                before = tree.tokens[1]
                for change in edits or []:
                    if change:
                        tree.edit(change["position"] or 0, change["removed"] or 0, change["inserted"] or "")
                rows.append((tree.text, tree.chars, tree.tokens, before, tree.tokens[1], tree.encoded))
            kinds = [pa.string(), *(kind for _, kind in _TREES), pa.int64(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in COUNTS.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return trees.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(edit, COUNTS)


def count_through_edits(docs: DataFrame, vocabulary_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count every document's tokens, store the trees, and bring them up to date.

    ``docs`` has a column ``edits`` as :func:`apply_edits` takes it. The stored
    state stands between the two steps, so edits that fail start from it again.
    """
    state = new_output_dir(docs.sparkSession, "token_trees")
    build_token_trees(docs, vocabulary_path, id_col=id_col, text_col=text_col).write.option(
        "compression", "zstd"
    ).parquet(state)
    return apply_edits(docs.sparkSession.read.parquet(state), vocabulary_path)

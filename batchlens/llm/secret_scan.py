"""Find passwords, keys and tokens in texts with one automaton for all rules.

The rules, reversed, are compiled into one automaton that reads a text's bytes
once, from the end to the start, and so marks every byte at which a match of
some rule begins. From the leftmost mark of a rule, small automata of that
rule alone find where the match ends; the search goes on behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.automaton import backwards, compile_rules, parse
from batchlens.sources.tables import read_table


class Rule(NamedTuple):
    """A secret: ``head``, then as much of the class ``value`` as follows.

    Matches whose value is shorter than ``shortest`` are dropped once the
    search has moved past them. ``needs`` of the value's characters must
    follow for a match to begin at all.
    """

    kind: str
    head: str
    value: str
    shortest: int
    any_case: bool = False
    needs: int = 1


#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8, True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32, needs=32),
)
#: Code-hosting tokens, signed web tokens and private key blocks.
MORE_RULES = (
    Rule("hosting", "gh[opsu]_", "[A-Za-z0-9]", 36),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]+\.eyJ", "[A-Za-z0-9_.-]", 20),
    Rule("private", r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----\x0d?\x0a", r"[A-Za-z0-9+/=\x0a\x0d]", 32),
)

SPANS = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


class Scanner:
    """Spans of all rules in one text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        whole = [parse(r.head + r.value + "{%d}" % r.needs, r.any_case) for r in rules]
        table, accepts = compile_rules([backwards(w) for w in whole], anywhere=True)
        # Each state is the list of its next states, with its marks at 256.
        self.states = [[] for _ in table]
        for state, row, marks in zip(self.states, table, accepts):
            state += [self.states[t] for t in row] + [marks]
        self.heads = [compile_rules([parse(r.head, r.any_case)], anywhere=False) for r in rules]
        self.values = [compile_rules([parse(r.value + "*", r.any_case)], anywhere=False) for r in rules]

    def starts(self, data: bytes) -> list[tuple[int, int]]:
        """Bytes at which matches begin, from the last, with a bit for each rule."""
        state, found = self.states[0], []
        for i, byte in enumerate(data[::-1], 1):
            state = state[byte]
            if state[256]:
                found.append((len(data) - i, state[256]))
        return found

    @staticmethod
    def longest(automaton: tuple[list[list[int]], list[int]], data: bytes, at: int) -> int:
        """End of the longest match that begins at ``at``, or -1."""
        table, accepts = automaton
        state, end = 0, at if accepts[0] else -1
        while at < len(data) and (state := table[state][data[at]]) >= 0:
            at += 1
            if accepts[state]:
                end = at
        return end

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every secret, in code points and in order."""
        data = text.encode()
        found, free_from = [], [0] * len(self.rules)
        for start, marks in reversed(self.starts(data)):
            for i, rule in enumerate(self.rules):
                if marks >> i & 1 and start >= free_from[i]:
                    value = self.longest(self.heads[i], data, start)
                    free_from[i] = end = self.longest(self.values[i], data, value)
                    if end - value >= rule.shortest:
                        found.append((start, i, end))
        if found and len(data) != len(text):
            places, at, chars = {}, 0, 0
            for place in sorted({p for start, _, end in found for p in (start, end)}):
                chars += len(data[at:place].decode())
                places[place], at = chars, place
            found = [(places[start], i, places[end]) for start, i, end in found]
        return found


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The compiled rules, once per worker process."""
    return Scanner(rules)


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
) -> DataFrame:
    """One row per input row with the ``spans`` of its secrets.

    A span names the rule's kind, its start and its exclusive end in code
    points. Spans of one kind never overlap and are the leftmost ones; spans
    of different kinds may overlap. They are sorted by start, then by the
    order of ``rules``. NULL and empty texts have no spans, repeated rows are
    scanned again, an empty table gives no rows. Other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner(rules).spans
        kinds = [r.kind for r in rules]
        spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [
                [{"kind": kinds[i], "start": start, "end": end} for start, i, end in find(text.as_py() or "")]
                for text in batch[1]
            ]
            yield pa.record_batch([batch[0], pa.array(spans, spans_type)], ["doc_id", "spans"])

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).mapInArrow(scan, SPANS)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every text of ``documents``."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(count(r.kind) for r in BASE_RULES),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )

"""Tell good documents from junk without hand-made labels.

Several simple checks vote on each text: good, junk, or no opinion. How often
each vote is right is estimated from how the votes agree over all documents
(expectation-maximisation with two hidden classes), and so every combination
of votes gets a probability of being good. A linear scorer then learns these
probabilities from the shapes of the words, which every text has, and from how
much of the text repeats itself, and decides. As a corpus may hold few texts
that repeat a phrase, the scorer also learns from phrases pasted many times,
which the same checks judge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.tables import read_table

SLOTS = 4096
#: Letter case, digits and other signs of each byte; bytes beyond ASCII count as small letters.
_SHAPES = bytes(
    b if b < 48 or 57 < b < 65 or 90 < b < 97 or 122 < b < 128 else ord("0") if b < 58 else ord("A") if b < 91 else ord("a")
    for b in range(256)
)
_RUN = re.compile(rb"(.)\1+")
_SIGNS = re.compile(rb"[^aA0.,;:!?'\"()-]")
#: Words added to every text when shares are taken, so that one odd word in a short text says little.
FEW = 10
#: Words in a row that make a repeated phrase; clean texts seldom repeat so many, even long ones.
RUN_WORDS = 4
#: Words whose variety is judged together, as longer texts repeat more of their words.
SPAN_WORDS = 1000
#: Share of words from which a check says junk, and up to which it says good.
CHECKS = {
    "odd_signs": (0.10, 0.02),
    "capitals": (0.30, 0.10),
    "no_letters": (0.15, 0.05),
    "repeated": (0.20, 0.05),
    "doubled_signs": (0.10, 0.02),
    "few_words": (0.60, 0.35),
}


class _Slots(dict):
    """Word shape -> 16 * slot + traits, worked out once for each shape."""

    def __missing__(self, shape: bytes) -> int:
        short = _RUN.sub(rb"\1\1", shape)
        traits = (
            bool(_SIGNS.search(shape)),
            shape.count(b"A") >= 2,
            b"a" not in shape and b"A" not in shape,
            any(m[0][:1] not in b"aA0." for m in _RUN.finditer(shape)),
        )
        found = 16 * (xxhash.xxh3_64_intdigest(short) % (SLOTS - 1) + 1) + sum(t << i for i, t in enumerate(traits))
        if len(self) < 200_000:
            self[shape] = found
        return found


def repetition(words: list[bytes]) -> float:
    """Share of the text that repeats: words equal to the one before, or phrases.

    Phrases count from half of the text on, so a text that holds everything twice doesn't repeat yet.
    """
    n = len(words)
    keys = np.fromiter(map(hash, words), np.int64, n)
    again = np.count_nonzero(keys[1:] == keys[:-1]) / n
    starts = n - RUN_WORDS + 1
    if starts < 1:
        return again
    runs = np.zeros(starts, np.int64)
    for i in range(RUN_WORDS):
        runs = runs * 0x5851F42D4C957F2D + keys[i : i + starts]
    return max(again, 1 - 2 * len(np.unique(runs)) / starts)


def sameness(words: list[bytes]) -> float:
    """How few different words the text uses, as the mean over spans of equal length."""
    spans = -(-len(words) // SPAN_WORDS)
    cuts = [len(words) * i // spans for i in range(spans + 1)]
    return sum(1 - (len(set(words[a:b])) + FEW) / (b - a + FEW) ** 0.9 for a, b in zip(cuts, cuts[1:])) / spans


def pasted(text: str) -> str:
    """A phrase of 2 to 50 words of the text, pasted 5 to 100 times; the text's hash chooses which."""
    words, pick = text.split(), xxhash.xxh3_64_intdigest(text.encode())
    length, times = 2 + pick % 49, 5 + pick // 49 % 96
    start = pick // 4704 % max(1, len(words) - length)
    return " ".join(words[start : start + length] * times)


def measure(text: str | None, slots: _Slots) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares of the checks' traits, and the text's features as slots and weights."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return np.ones(len(CHECKS)), np.zeros(1, np.int64), np.ones(1)
    found = np.fromiter(map(slots.__getitem__, data.translate(_SHAPES).split()), np.int64, n)
    again = repetition(words)
    kinds, counts = np.unique(found, return_counts=True)
    odd, capitals, no_letters, doubled = ((kinds >> i & 1) @ counts / (n + FEW) for i in range(4))
    repeated = again * n / (n + FEW)
    shares = np.array([odd, capitals, no_letters, repeated, doubled, sameness(words)])
    used, which = np.unique(kinds >> 4, return_inverse=True)
    counts = np.bincount(which, counts)
    # Slot 0 holds the share that repeats.
    return shares, np.append(used, 0), np.append(np.sqrt(counts / n), np.sqrt(again))


def votes(shares: np.ndarray) -> int:
    """All checks' votes as one number: a digit each, 0 none, 1 junk, 2 good."""
    return sum(
        3**i * (1 if share >= junk else 2 if share <= good else 0)
        for i, (share, (junk, good)) in enumerate(zip(shares, CHECKS.values()))
    )


def chance_of_good(counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """How likely each combination of votes, seen ``counts`` times, belongs to a good document.

    Each class gives each check's votes with its own probabilities. These and
    the classes' sizes are estimated in turns with the chance of each class,
    from the start that most votes are right.
    """
    ballots = np.arange(len(counts))[:, None] // 3 ** np.arange(len(CHECKS)) % 3
    good = np.clip(((ballots == 2).sum(axis=1) + 0.5) / ((ballots > 0).sum(axis=1) + 1.0), 0.05, 0.95)
    good = np.where((ballots == 1).any(axis=1), np.minimum(good, 0.5), good)
    for _ in range(turns):
        log_odds = np.zeros(len(counts))
        for weight, sign in ((counts * good, 1), (counts * (1 - good), -1)):
            log_odds += sign * np.log(weight.sum() + 1)
            for check in range(len(CHECKS)):
                seen = np.bincount(ballots[:, check], weight, 3) + 1
                log_odds += sign * np.log(seen / seen.sum())[ballots[:, check]]
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def fit_scorer(slots: list[np.ndarray], weights: list[np.ndarray], good: np.ndarray, turns: int = 400) -> np.ndarray:
    """Logistic regression of the chances ``good``; the last entry is the constant."""
    row = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    slot, weight = np.concatenate(slots), np.concatenate(weights)
    model, speed = np.zeros(SLOTS + 1), np.full(SLOTS + 1, 1e-8)
    for _ in range(turns):
        score = np.bincount(row, weight * model[slot], len(slots)) + model[-1]
        error = (1 / (1 + np.exp(-score)) - good) / len(slots)
        slope = np.append(np.bincount(slot, weight * error[row], SLOTS), error.sum()) + 1e-5 * model
        speed += slope**2
        model -= 0.5 * slope / np.sqrt(speed)
    return model


def quality_scores(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = 20_000,
    reject_below: float = 0.5,
) -> DataFrame:
    """``docs`` with the columns ``quality_score`` (0 to 1) and ``quality_kept``.

    The checks' accuracies come from the votes on all documents. The scorer is
    fitted on about ``training_rows`` of them, chosen by a hash of the id and
    text. A text that is NULL, empty or without words is rejected with score
    0. Repeated rows get equal scores; an empty table gives no rows. Columns
    of ``docs`` named like the new ones are replaced.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, counts = _Slots(), np.zeros(3 ** len(CHECKS), np.int64)
        for batch in batches:
            for t in batch[0]:
                if (t.as_py() or "").strip():
                    counts[votes(measure(t.as_py(), slots)[0])] += 1
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["pattern", "n"])

    tally = docs.select(text).mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n")).collect()
    counts = np.zeros(3 ** len(CHECKS), np.int64)
    for row in tally:
        counts[row[0]] = row[1]
    good = chance_of_good(counts)
    share = min(1.0, training_rows / max(1, counts.sum()))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in batches:
            texts = [t.as_py() for t in batch[0] if (t.as_py() or "").strip()]
            found = [measure(t, slots) for t in texts + [pasted(t) for t in texts]]
            chances = [good[votes(f[0])] for f in found]
            yield pa.record_batch(
                [pa.array([f[1] for f in found], pa.list_(pa.int64())), pa.array([f[2] for f in found], pa.list_(pa.float64())),
                 pa.array(chances, pa.float64())], ["slots", "weights", "good"],
            )

    chosen = F.pmod(F.xxhash64(F.col(id_col), text), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = docs.filter(chosen).select(text).mapInArrow(
        train, "slots array<long>, weights array<double>, good double"
    ).collect()
    model = np.zeros(SLOTS + 1)
    if sample:
        model = fit_scorer(*([np.array(r[i]) for r in sample] for i in (0, 1)), np.array([r[2] for r in sample]))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        slots = _Slots()

        def one(text: str | None) -> float:
            if not (text or "").strip():
                return 0.0
            _, slot, weight = measure(text, slots)
            return float(1 / (1 + np.exp(-(shared.value[slot] @ weight + shared.value[-1]))))

        return texts.map(one, na_action=None).astype("float64")

    return docs.withColumn("quality_score", score(text)).withColumn("quality_kept", F.col("quality_score") >= reject_below)


def drop_junk(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_scores` keeps, columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(options.pop("id_col", "doc_id")).alias("_id"),
                       F.col(options.pop("text_col", "text")).alias("_text"))
    return quality_scores(rows, id_col="_id", text_col="_text", **options).filter("quality_kept").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and whether it is kept."""
    return quality_scores(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")

"""Link documents whose sets of word shingles are nearly the same.

Two sets of Jaccard similarity t or more must share a shingle among the first
(1 - t) of each, in any one order of all shingles. The order used here puts
rare shingles first, so a passage that thousands of documents share brings few
of them together. Rarity is read from a fixed-size table of counters over all
documents; where counters blur, candidates get more but none is lost.

Documents with equal sets stand for one, and those with equal size and equal
first shingles form one group in the index. Two groups are tried if the
shingles from a shared one on, in that order, could still be enough: for the
first shingle that two similar sets share, they are. Members of a family of
near copies start with what they have for themselves, so those that differ too
much never meet. What is left is expanded to its members and verified on the
whole texts.

That happens in two turns. The first tries each shingle's most central group,
the one with the fewest shingles before it, against the others. This joins
most of a large family of near copies; the second turn tries everything that
is still apart, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.counters import BLOCKS, blocks_of, summed
from batchlens.llm.id_filter import without_ids
from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

#: Counters of shingle rarity; 8 MB, whatever the size of the corpus.
COUNTERS = 1 << 20

PROFILES = "doc_id long, n_shingles long, sum_hash long, xor_hash long, " + BLOCKS
PREFIXES = "doc_id long, n_shingles long, prefix_hash long, prefix array<long>"
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are what ASCII white space separates, A to Z in lower case. A text
    with fewer words is one shingle as a whole; one without words has none.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(hashes))
    if not width:
        return hashes
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed(runs * _ODD[0] + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(runs)


def _needed(total, percent: int):
    """Shingles that two sets of ``total`` together must share: a Column or an int."""
    whole = 100 + percent
    return (percent * total + whole - 1) // whole if isinstance(total, int) else F.ceil(percent * total / F.lit(whole))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def _profiles(texts: DataFrame, words: int) -> DataFrame:
    """Size and fingerprint of each document's set, and each task's counters."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("sum_hash", pa.int64()),
                            ("xor_hash", pa.int64()), ("block", pa.int32()), ("counts", pa.binary())])
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch["text"]]
            if sets:
                seen = np.concatenate(sets) & np.uint64(COUNTERS - 1)
                counts += np.bincount(seen.astype(np.int64), minlength=COUNTERS)
            marks = [(len(s), _mixed(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(_mixed(~s))) for s in sets]
            sizes, sums, xors = np.array(marks, np.uint64).reshape(-1, 3).T.astype(np.int64)
            empty = [pa.nulls(len(sets), t) for t in (pa.int32(), pa.binary())]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes), pa.array(sums), pa.array(xors), *empty], schema=schema)
        numbers, blocks = blocks_of(counts)
        for number, block in zip(numbers, blocks):
            yield pa.record_batch([*(pa.nulls(1, pa.int64()) for _ in range(4)),
                                   pa.array([number], pa.int32()), pa.array([block], pa.binary())], schema=schema)

    return texts.mapInArrow(profile, PROFILES)


def _prefixes(texts: DataFrame, words: int, percent: int, rarity) -> DataFrame:
    """The rarest shingles of each document in order, as many as a similar one must meet."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = rarity.value
        for batch in batches:
            sizes, prefixes = [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                take = len(found) - (percent * len(found) + 99) // 100 + 1 if len(found) else 0
                order = np.lexsort((found, counts[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]))
                sizes.append(len(found))
                prefixes.append(found[order[:take]].astype(np.int64))
            marks = [xxhash.xxh3_64_intdigest(p.tobytes()) for p in prefixes]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.array(marks, np.uint64).astype(np.int64)),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "prefix_hash", "prefix"],
            )

    return texts.mapInArrow(choose, PREFIXES)


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole texts are similar enough."""
    spark = pairs.sparkSession

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            last, left = None, None
            for a, text_a, text_b in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"]):
                if left is None or a != last:
                    last, left = a, shingles(text_a.as_py(), words)
                right = shingles(text_b.as_py(), words)
                both = len(np.intersect1d(left, right, assume_unique=True))
                good.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    pairs = write_table(pairs, new_output_dir(spark, "similar_candidates"))
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = write_table(texts.join(members, "doc_id", "left_semi"), new_output_dir(spark, "similar_texts"))
    left = needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = needed.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(verify, "a long, b long")


def _group_pairs(index: DataFrame, prefixes: DataFrame, percent: int, *, central_only: bool) -> DataFrame:
    """Pairs of groups that could share enough shingles.

    ``index``: (shingle, unit, n, left, component), ``left`` being the group's
    shingles from this one on, in the common order. Groups of one component
    aren't paired. ``central_only`` pairs each shingle's most central group
    alone. Pairs then need enough shingles in common among their first ones,
    which ``prefixes`` holds.
    """
    shared = index.groupBy("shingle").agg(
        F.min(F.struct(F.col("n") - F.col("left"), "unit"))["unit"].alias("central"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).filter("low <> high")
    index = index.join(shared.select("shingle", "central"), "shingle")
    x, y = index.alias("x"), index.alias("y")
    if central_only:
        x, once = x.filter("unit = central"), F.col("x.unit") != F.col("y.unit")
    else:
        # The smaller set of a pair needs more of its shingles, so fewer of its rows can bring the two together.
        x = x.filter(F.col("left") >= _needed(2 * F.col("n"), percent))
        once = F.struct("x.n", "x.unit") < F.struct("y.n", "y.unit")
    enough = F.least("x.left", "y.left") >= _needed(F.col("x.n") + F.col("y.n"), percent)
    pairs = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & once & (F.col("x.component") != F.col("y.component")) & enough)
        .select(F.least("x.unit", "y.unit").alias("a"), F.greatest("x.unit", "y.unit").alias("b"))
        .distinct()
    )
    a, b = (prefixes.select(F.col("doc_id").alias(c), F.struct("n_shingles", "prefix").alias(f"of_{c}")) for c in "ab")
    met = F.size(F.array_intersect("of_a.prefix", "of_b.prefix"))
    rest = F.greatest(*(F.col(f"of_{c}.n_shingles") - F.size(f"of_{c}.prefix") for c in "ab"))
    return pairs.join(a, "a").join(b, "b").filter(
        met + rest >= _needed(F.col("of_a.n_shingles") + F.col("of_b.n_shingles"), percent)
    ).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The near-duplicate class of every row: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when their distinct ``words``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id that links lead to, the row's own included. Texts that are
    NULL, empty or without words have no shingles and are linked with nothing.
    Rows that repeat an id count as one document with several texts. Rows
    without an id get no ``component_id``. An empty table gives no rows; other
    columns are not read.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_col, text_col)
    stored = write_table(_profiles(texts, words), new_output_dir(spark, "shingle_profiles"))
    rarity = spark.sparkContext.broadcast(summed(stored.filter("block IS NOT NULL"), COUNTERS).astype(np.uint32))
    profiles = stored.filter("block IS NULL").drop("block", "counts")
    same_set = ["n_shingles", "sum_hash", "xor_hash"]
    units = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(F.min("doc_id").alias("unit"))

    # One document for each set, then one index entry for each size and prefix.
    prefixes = _prefixes(texts.filter("doc_id IS NOT NULL"), words, percent, rarity)
    distinct = write_table(
        prefixes.join(units.select(F.col("unit").alias("doc_id")), "doc_id", "left_semi"),
        new_output_dir(spark, "shingle_prefixes"),
    )
    members = distinct.groupBy("n_shingles", "prefix_hash").agg(F.min("doc_id").alias("unit")).join(
        distinct.select("n_shingles", "prefix_hash", F.col("doc_id").alias("member")), ["n_shingles", "prefix_hash"]
    ).select("unit", "member")
    members = write_table(members, new_output_dir(spark, "shingle_groups"))
    index = distinct.join(members.select(F.col("unit").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        F.posexplode("prefix").alias("place", "shingle"), F.col("doc_id").alias("unit"), F.col("n_shingles").alias("n")
    ).select("shingle", "unit", "n", (F.col("n") - F.col("place")).alias("left"))
    # Shingles that one group alone has can't bring any two together.
    met = index.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups")).filter("groups > 1").select("shingle")
    index = write_table(index.join(met, "shingle", "left_semi"), new_output_dir(spark, "shingle_index"))

    grouped = members.filter("unit <> member")
    pairs = _group_pairs(index.withColumn("component", F.col("unit").cast("string")), distinct, percent, central_only=True)
    links = _verified(pairs.unionAll(grouped.toDF("a", "b")), texts, words, percent)
    links = write_table(links, new_output_dir(spark, "similar_links"))
    found = write_table(connected_components(links), new_output_dir(spark, "components"))

    def component(table: DataFrame, column: str) -> DataFrame:
        return table.join(found.select(F.col("id").alias(column), "component"), column, "left").withColumn(
            "component", F.coalesce("component", column)
        )

    # Groups with several members join by member; the others stand for themselves.
    apart = component(members, "member")
    mixed = apart.groupBy("unit").agg(F.min("component").alias("component"), F.max("component").alias("high"))
    whole = index.join(mixed, "unit").withColumn(
        "component", F.when(F.col("component") == F.col("high"), F.col("component").cast("string"))
        .otherwise(F.concat(F.lit("mixed "), "unit"))
    ).drop("high")
    pairs = _group_pairs(whole, distinct, percent, central_only=False)
    inside = mixed.filter("component <> high").select(F.col("unit").alias("a"), F.col("unit").alias("b"))
    x = apart.toDF("member", "a", "component_a").withColumnRenamed("member", "x")
    y = apart.toDF("member", "b", "component_b").withColumnRenamed("member", "y")
    expanded = pairs.unionAll(inside).join(x, "a").join(y, "b").filter("component_a <> component_b AND (a <> b OR x < y)")
    more = _verified(expanded.select(F.col("x").alias("a"), F.col("y").alias("b")), texts, words, percent)
    found = connected_components(links.unionAll(more))

    named = units.join(found.withColumnRenamed("id", "unit"), "unit", "left").select(
        *same_set, F.coalesce("component", "unit").alias("component_id")
    )
    return profiles.join(named, same_set, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of ``documents`` that share 85% of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the smallest id of each near-duplicate class, columns unchanged.

    Rows without an id stay, as they are linked with nothing.
    """
    classes = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    dropped = classes.filter("component_id <> doc_id").select("doc_id").distinct()
    return without_ids(docs, id_col, write_table(dropped, new_output_dir(docs.sparkSession, "near_copies")))

"""Write token sequences to disk in a shuffled training order.

Documents become sequences of a fixed number of token ids, numbered without
gaps. A keyed Feistel network permutes the numbers; where it leaves the range,
it is applied again until it is back inside (cycle walking). So every sequence
gets its own slot in the training order with no table of the permutation, and
the same key always gives the same order. Slots are sorted by range into
shards whose records all have the same size: slot ``s`` lies in shard
``s // shard_sequences``, and a reader resumes at any slot with one seek.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.tokens import encoder, pack, vocabulary
from batchlens.plans.outputs import new_output_dir
from batchlens.sources.tables import read_table

SEQUENCES = "part long, number long, n_tokens int, first_doc_id long, first_start long, ids binary"
SLOTS = (
    "slot long, shard long, byte_offset long, n_tokens int, ids_crc32 long, first_doc_id long, first_start long"
)
#: Sequences on their way to one task: what the index needs of each, and the ids of all, compressed.
BLOCKS = (
    "task int, sequences array<struct<slot: long, n_tokens: int, first_doc_id: long, first_start: long>>, ids binary"
)
ROUNDS = 6
#: Level of zstd for stored and for shuffled ids; higher ones take much longer and save little.
ZSTD_LEVEL = 6
#: The most shards that one task writes, one after the other.
SHARDS_PER_TASK = 32


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def training_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each sequence number: a permutation of 0 to ``total`` - 1."""
    half = np.uint64(max(1, -(-(total - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = np.array(numbers, dtype=np.uint64)
    outside = np.ones(len(slots), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(ROUNDS):
            secret = np.uint64((key * ROUNDS + turn) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (_mix(right ^ secret) & mask)
        slots[outside] = left << half | right
        outside = slots >= total
    return slots.astype(np.int64)


def cut_sequences(
    docs: DataFrame, vocabulary_path: str, *, id_col: str, text_col: str, end_id: int, sequence_tokens: int, width: int
) -> DataFrame:
    """Documents' ids in a row, cut every ``sequence_tokens``; the last of a partition is filled with ``end_id``."""
    record = sequence_tokens * width
    schema = pa.schema([
        ("part", pa.int64()), ("number", pa.int64()), ("n_tokens", pa.int32()),
        ("first_doc_id", pa.int64()), ("first_start", pa.int64()), ("ids", pa.binary()),
    ])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary_path), pack([end_id])
        filler = np.full(sequence_tokens, end_id, f"<u{width}").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        waiting, first = b"", (None, 0)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = np.frombuffer(encode(text.as_py() or "") + end, "<u4").astype(f"<u{width}").tobytes()
                if not waiting:
                    first = (doc_id, 0)
                at, used = 0, len(waiting)
                while used + len(ids) - at >= record:
                    rows.append((part, number, sequence_tokens, *first, waiting + ids[at : at + record - used]))
                    at, used, waiting, number = at + record - used, 0, b"", number + 1
                    first = (doc_id, at // width)
                waiting += ids[at:]
            yield batch_of(rows)
        if waiting:
            yield batch_of([(part, number, len(waiting) // width, *first, (waiting + filler)[:record])])

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).mapInArrow(cut, SEQUENCES)


def write_training_order(
    docs: DataFrame,
    vocabulary_path: str,
    output_dir: str,
    *,
    key: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 50256,
    sequence_tokens: int = 1024,
    shard_sequences: int = 4096,
    width: int = 2,
) -> DataFrame:
    """Write all documents as shards of token sequences in ``output_dir``.

    Ids are little-endian unsigned integers of ``width`` bytes, and ``end_id``
    follows each document. Returns the index that is written beside the
    shards: one row per sequence with its slot, shard and byte offset, its
    tokens (fewer than ``sequence_tokens`` only at the end of an input
    partition, the rest being ``end_id``), a checksum, and the document and
    place at which it starts.

    NULL texts count as empty and give the end id alone; repeated rows are
    written again; an empty table gives an empty index and no shards. A shard
    is written under a name of its own and then renamed, so a task that runs
    twice leaves one whole file.
    """
    spark = docs.sparkSession
    record, root = sequence_tokens * width, output_dir.rstrip("/")
    cut_sequences(
        docs, vocabulary_path, id_col=id_col, text_col=text_col, end_id=end_id,
        sequence_tokens=sequence_tokens, width=width,
    ).write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", ZSTD_LEVEL).parquet(
        f"{root}/sequences"
    )
    sequences = spark.read.parquet(f"{root}/sequences")

    # One count for each input partition, as many as the scan has tasks.
    counts = sequences.groupBy("part").count().orderBy("part").collect()
    total = sum(count for _, count in counts)
    before = np.zeros(max((part for part, _ in counts), default=0) + 1, np.int64)
    before[[part for part, _ in counts]] = np.cumsum([0, *(count for _, count in counts)])[:-1]
    shared = spark.sparkContext.broadcast(before)

    # A task writes several shards where there are many.
    shards = max(1, -(-total // shard_sequences))
    tasks = min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-shards // SHARDS_PER_TASK)))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give sequences their slots and compress those for the same task together."""
        codec = pa.Codec("zstd", ZSTD_LEVEL)
        for batch in batches:
            numbers = shared.value[batch["part"].to_numpy()] + batch["number"].to_numpy()
            slots = training_slots(numbers, total, key)
            order = np.argsort(slots)
            task = slots[order] // shard_sequences * tasks // shards
            starts = np.flatnonzero(np.diff(task, prepend=-1))
            bounds = [*starts.tolist(), len(task)]
            names = ["n_tokens", "first_doc_id", "first_start"]
            rows = pa.StructArray.from_arrays(
                [pa.array(slots[order]), *(batch[name].take(pa.array(order)) for name in names)], ["slot", *names]
            )
            ids = [batch["ids"][at].as_buffer() for at in order.tolist()]
            yield pa.record_batch(
                [pa.array(task[starts], pa.int32()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
                 pa.array([codec.compress(b"".join(ids[a:b]), asbytes=True) for a, b in zip(bounds, bounds[1:])],
                          pa.binary())],
                ["task", "sequences", "ids"],
            )

    def from_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for rows, packed in zip(batch["sequences"], batch["ids"]):
                slot, *others = rows.values.flatten()
                ids = codec.decompress(packed.as_buffer(), len(slot) * record, asbytes=True)
                yield pa.record_batch(
                    [slot, pa.array(slot.to_numpy() // shard_sequences), *others,
                     pa.array([ids[at : at + record] for at in range(0, len(ids), record)], pa.binary())],
                    ["slot", "shard", "n_tokens", "first_doc_id", "first_start", "ids"],
                )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{root}/shards")
        shard, out, made = None, None, ""

        def close() -> None:
            if out is not None:
                out.close()
                store.move(made, f"{folder}/{shard:08d}.bin")

        for batch in batches:
            for at, ids in zip(batch["shard"].to_pylist(), batch["ids"]):
                if at != shard:
                    close()
                    shard, made = at, f"{folder}/.{at:08d}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(made)
                out.write(ids.as_py())
            slots = batch["slot"].to_numpy()
            yield pa.record_batch(
                [batch["slot"], batch["shard"], pa.array(slots % shard_sequences * record), batch["n_tokens"],
                 pa.array([zlib.crc32(ids.as_py()) for ids in batch["ids"]], pa.int64()),
                 batch["first_doc_id"], batch["first_start"]],
                [field.split()[0] for field in SLOTS.split(", ")],
            )
        close()

    if total:
        store, folder = fs.FileSystem.from_uri(f"{root}/shards")
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/layout.json") as out:
            out.write(json.dumps({
                "sequences": total, "shard_sequences": shard_sequences, "sequence_tokens": sequence_tokens,
                "width": width, "key": key,
            }).encode())
    sequences.mapInArrow(to_blocks, BLOCKS).repartitionById(tasks, F.col("task")).mapInArrow(
        from_blocks, "slot long, shard long, " + SEQUENCES.split(", ", 2)[2]
    ).sortWithinPartitions("slot").mapInArrow(write_shards, SLOTS).write.parquet(f"{root}/index")
    return spark.read.parquet(f"{root}/index")


def read_training_order(output_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Token ids of every sequence in training order, from ``first_slot`` on."""
    store, folder = fs.FileSystem.from_uri(f"{output_dir.rstrip('/')}/shards")
    layout = json.loads(store.open_input_stream(f"{folder}/layout.json").read())
    record, each = layout["sequence_tokens"] * layout["width"], layout["shard_sequences"]
    for shard in range(first_slot // each, -(-layout["sequences"] // each)):
        with store.open_input_file(f"{folder}/{shard:08d}.bin") as data:
            data.seek(max(0, first_slot - shard * each) * record)
            while ids := data.read(record):
                yield np.frombuffer(ids, f"<u{layout['width']}")


def documents_in_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` as shards of 1024-token sequences; returns their index."""
    return write_training_order(
        read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"),
        new_output_dir(spark, "training_order"),
    )

"""Add up large arrays of counters that many tasks have filled.

A task counts into one array of a fixed length and hands it on in blocks.
Blocks meet by their number and are summed as they stream past, so memory
stays at one array however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 14
BLOCKS = "block int, counts binary"


def blocks_of(counts: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The blocks of an array that hold anything, by number."""
    parts = counts.astype("<i8").reshape(-1, BLOCK)
    used = np.flatnonzero(parts.any(axis=1)).tolist()
    return used, [parts[i].tobytes() for i in used]


def summed(blocks: DataFrame, length: int) -> np.ndarray:
    """The sum of all arrays behind ``blocks``; ``length`` bounds what is collected."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                values = np.frombuffer(counts.as_py(), "<i8")
                total[number] = total[number] + values if number in total else values
        yield pa.record_batch(
            [pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
            ["block", "counts"],
        )

    counts = np.zeros(length, np.int64)
    for number, values in blocks.select("block", "counts").repartition("block").mapInArrow(add, BLOCKS).collect():
        counts[number * BLOCK : (number + 1) * BLOCK] = np.frombuffer(values, "<i8")
    return counts

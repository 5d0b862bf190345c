"""Whiten embeddings: project them on their leading principal components, each scaled to variance 1.

The mean and covariance come from every distinct vector once, so that groups
of copies don't bend them. Tasks add up centred outer products and only the
covariance, a square of the vectors' length, reaches Spark's driver, where
:mod:`batchlens.llm.spectrum` finds its leading eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.spectrum import leading_eigenpairs
from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

#: Scaled entries of this size or more count as non-finite, so that sums of long integers are exact.
LIMIT = float(1 << 40)
WHITENED = "vec_id long, deviation decimal(38,0), whitened array<double>"


class Whitening(NamedTuple):
    """What :func:`fit_whitening` learns.

    ``sums`` are the totals of the ``n`` distinct vectors by dimension,
    ``components`` the unit eigenvectors as rows, ``explained`` each one's
    share of the whole variance. ``identity_error`` is the largest entry by
    which the covariance of the whitened vectors differs from the identity.
    """

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """The whitened rows of ``x``."""
        centre = np.array([s / self.n for s in self.sums])
        return (x - centre) @ (self.components / np.sqrt(self.values)[:, None]).T


def scaled_vectors(embeddings: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64.0) -> DataFrame:
    """``vec_id`` and ``x``, the entries as floor(scale * entry), of rows whose entries are all finite."""
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda v: v * scale)
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LIMIT))
    return embeddings.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("x")).filter(
        (F.size("x") > 0) & finite
    ).withColumn("x", F.transform("x", lambda v: F.floor(v)))


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _summed_products(fit: DataFrame, d: int, vectors: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the outer products of ``vectors(x)`` with themselves, over all rows."""
    schema = "row int, products array<double>"

    def rows(numbers: list[int], products: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(numbers, pa.int32()), pa.array(products, pa.list_(pa.float64()))], ["row", "products"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            y = vectors(_matrix(batch["x"], d))
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield rows(list(range(len(total))), list(total))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, products in zip(batch["row"].to_pylist(), batch["products"]):
                total[row] = total.get(row, 0.0) + products.values.to_numpy()
        yield rows(list(total), list(total.values()))

    found = fit.select("x").mapInArrow(multiply, schema).repartition("row").mapInArrow(add, schema).collect()
    return np.array([products for _, products in sorted(found)])


def fit_whitening(vectors: DataFrame, k: int = 16) -> Whitening:
    """Fit on the distinct ``x`` of ``vectors``, which :func:`scaled_vectors` returns.

    Vectors of another length than most take no part. There are at most ``k``
    components, and fewer where the vectors vary in fewer directions: none if
    all are equal or there are no rows.
    """
    fit = write_table(vectors.select("x").distinct(), new_output_dir(vectors.sparkSession, "distinct_vectors"))
    lengths = fit.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return Whitening(0, [], np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    d, n = lengths
    fit = fit.filter(F.size("x") == d)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(d, np.int64)
        for batch in batches:
            total += _matrix(batch["x"], d).sum(axis=0)
        yield pa.record_batch([pa.array([total], pa.list_(pa.int64()))], ["sums"])

    partial = fit.select("x").mapInArrow(add, "sums array<long>").select(F.posexplode("sums"))
    totals = partial.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect()
    sums = [int(total) for _, total in sorted(totals)]
    centre = np.array([s / n for s in sums])
    covariance = _summed_products(fit, d, lambda x: x - centre) / n
    values, components = leading_eigenpairs(covariance, k)
    found = Whitening(n, sums, values, components, values / max(np.trace(covariance), 1e-300), 0.0)
    if not len(values):
        return found
    white = _summed_products(fit, d, found.project) / n
    return found._replace(identity_error=float(np.abs(white - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Every row of ``vectors`` with the model's length: ``vec_id``, ``deviation`` and ``whitened``.

    ``deviation`` is the squared distance from the mean times the model's
    ``n`` squared, an exact integer (NULL beyond 38 digits). Rows that repeat
    are whitened again; rows without an id stay.
    """
    n, d = model.n, len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], d)
            largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
            whole = np.int64 if d * largest**2 < 1 << 63 else object
            squares = ((x.astype(whole) * n - np.array(model.sums, whole)) ** 2).sum(axis=1).tolist()
            exact = [Decimal(s) if s < 10**38 else None for s in squares]
            yield pa.record_batch(
                [batch["vec_id"], pa.array(exact, pa.decimal128(38, 0)), pa.array(list(model.project(x)), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    # Without components there is no direction to project on.
    rows = vectors.filter(F.size("x") == d) if len(model.values) else vectors.filter("false")
    return rows.select("vec_id", "x").mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector of ``embeddings`` on its 16 leading components, a row per component."""
    vectors = scaled_vectors(read_table(spark, tables_dir, "embeddings"))
    model = fit_whitening(vectors)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(shares, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )

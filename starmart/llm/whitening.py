"""Embedding whitening: rotate and scale vectors so that their components are uncorrelated with variance 1.

Sums and centred products of all vectors are added up across the cluster; only
the covariance, whose size is set by the vectors' length, reaches the driver.
Its eigenvectors are first found in single precision and then corrected in
double precision by matrix products alone (Ogita and Aishima's iteration), which
doubles the number of right digits each time.  Eigenvalues too close for
that correction form a cluster; a small eigenproblem inside its subspace tells
their vectors apart.

Vectors that are null, hold null, NaN or infinite entries, or differ in length
from most others are dropped.  Directions without variance have no component.
Repeated rows count each time; a table without usable vectors gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.frames import fresh, map_arrow, read


@dataclass
class Whitening:
    """What turns vectors into whitened components, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one column for each component
    values: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.sums) @ (self.components / np.sqrt(self.values))


def usable(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is complete, finite and as long as most are."""
    entry = F.col(vector)
    whole = df.where(entry.isNotNull() & ~F.exists(entry, lambda x: x.isNull() | F.isnan(x.cast("double"))
                                                   | (F.abs(x.cast("double")) == float("inf"))))
    common = whole.groupBy(F.size(entry).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(entry) == (common.size if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; whole numbers lose nothing before the one division."""
    return (vectors * n - sums) / n


def _added(df: DataFrame, vector: str, terms, kind: str) -> dict[int, np.ndarray]:
    """Sum over all vectors of the matrix that ``terms`` makes of each batch, by row.

    Every task sends its own sum, and the same row of all sums meets in one task.
    """
    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                new = terms(_matrix(batch.column(0)))
                total = new if total is None else total + new
        if total is not None:
            yield rows(dict(enumerate(total)))

    def merge(batches):
        total = {}
        for batch in batches:
            for row, values in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)), strict=True):
                total[row] = total[row] + values if row in total else values
        if total:
            yield rows(total)

    def rows(total):
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([v.tolist() for v in total.values()])],
                                          names=["row", "total"])

    schema = f"row int, total array<{kind}>"
    parts = map_arrow(df.select(vector), partial, schema).repartition("row")
    return {r.row: np.array(r.total) for r in map_arrow(parts, merge, schema).collect()}


def _moments(df: DataFrame, vector: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of all vectors."""
    whole = isinstance(df.schema[vector].dataType.elementType, T.IntegralType)

    def count_and_sum(x):
        return np.append(x.sum(axis=0), len(x))[None]

    found = _added(df, vector, count_and_sum, "long" if whole else "double")
    if not found:
        return 0, np.zeros(0), np.zeros((0, 0))
    sums, n = found[0][:-1], int(found[0][-1])

    def products(x):
        away = _centred(x, n, sums)
        return away.T @ away

    found = _added(df, vector, products, "double")
    return n, sums, np.array([found[k] for k in range(len(found))]) / n


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    """One correction of approximate eigenvectors ``x`` of ``a``, and how large their errors were."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    near = 2 * (np.linalg.norm(off, 2) + np.linalg.norm(a, 2) * np.linalg.norm(r, 2))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > near
    x = x + x @ np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
    order = np.argsort(values)
    x, values = x[:, order], values[order]
    # Within a cluster, the correction only makes vectors orthogonal; a small problem separates them.
    for cluster in np.split(np.arange(len(a)), np.flatnonzero(np.diff(values) > near) + 1):
        if len(cluster) > 1:
            own, middle = x[:, cluster], values[cluster].mean()
            inner = own.T @ (a @ own - middle * own)
            x[:, cluster] = own @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return x, near


def eigenvectors(a: np.ndarray, most_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its eigenvectors to double precision."""
    scale = np.abs(a).max(initial=0) or 1.0
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(most_steps):
        x, error = _corrected(a, x)
        if error < 1e-15 * len(a):
            break
    x += x @ (np.eye(len(a)) - x.T @ x) / 2  # rounding in close gaps leaves vectors slightly oblique
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def fit(df: DataFrame, vector: str, components: int = 32) -> Whitening:
    """Learn the largest ``components`` of all vectors; the caller passes ``usable`` ones."""
    n, sums, covariance = _moments(df, vector)
    values, vectors = eigenvectors(covariance)
    kept = np.flatnonzero(values > 1e-13 * values.max(initial=0))[:components]
    return Whitening(n, sums, vectors[:, kept], values[kept], values[kept] / max(np.trace(covariance), 1e-300))


def whiten(df: DataFrame, vector: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """``df`` with one more column: the vector's whitened components."""
    at = df.columns.index(vector)

    def turn(batches):
        for batch in batches:
            if batch.num_rows:
                out = model.apply(_matrix(batch.column(at)))
                ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    return map_arrow(df, turn, T.StructType([*df.schema, T.StructField(name, T.ArrayType(T.DoubleType()))]))


def identity_error(df: DataFrame, whitened: str) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    covariance = _moments(df, whitened)[2]
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def squared_distance(vector: str | Column, model: Whitening) -> Column:
    """Sum over dimensions of ``(n * x - sum)**2``, exact for whole numbers; null beyond 64 bits."""
    away = F.zip_with(vector, F.lit([int(s) for s in model.sums]).cast("array<bigint>"), lambda x, s: x * model.n - s)
    return F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def vector_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings, rounded to 64ths, into 32 components, one row for each."""
    rows = usable(read(spark, sf_dir, "embeddings"), "embedding")
    level = fresh("level", rows)
    rows = rows.select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias(level))
    model = fit(rows, level)
    turned = whiten(rows, level, model)
    error = identity_error(turned, "whitened")
    parts = F.lit(model.explained.tolist()).cast("array<double>")
    return turned.select("vec_id", squared_distance(level, model).alias("deviation"), F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), F.get(parts, F.col("pos")).alias("explained"), F.lit(error).alias("identity_error"))

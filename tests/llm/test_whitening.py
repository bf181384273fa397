"""Whitened embeddings against numpy's own eigenvectors, with odd rows and clustered eigenvalues."""

import numpy as np
import pytest

from starmart.llm import whitening
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def test_correction_reaches_double_precision_also_for_clustered_eigenvalues():
    random = np.random.default_rng(5)
    basis = np.linalg.qr(random.normal(size=(40, 40)))[0]
    spectrum = np.concatenate([[1e4, 1e4, 1e4 * (1 + 1e-9)], np.linspace(5, 6, 30), [1, 1 + 1e-12, 1, 1, 1, 1e-3, 0]])
    matrix = basis * spectrum @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(values, np.sort(spectrum)[::-1], rtol=1e-13, atol=1e-11)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10
    single = np.linalg.eigh(matrix.astype(np.float32))[1].astype(float)
    assert np.abs(single.T @ single - np.eye(40)).max() > 1e-9  # where the correction starts


def test_components_match_a_plain_version(spark):
    found = whitening.vector_components(spark, data_dir("odd")).toPandas()
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(data_dir("odd") + "/embeddings.parquet").collect()
            if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    x = np.floor(64 * np.array([e for _, e in rows], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert len(found) == 32 * n and set(found.n) == {n}
    assert found.identity_error.max() < 1e-10
    exact = dict(zip((i for i, _ in rows), ((n * x - sums) ** 2).sum(axis=1).tolist(), strict=True))
    assert dict(zip(found.vec_id, found.deviation, strict=True)) == exact
    table = found.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in rows]].to_numpy()
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-6)
    shares = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[::-1][:32] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("empty", [False, True])
def test_odd_vectors(spark, tmp_path, empty):
    """Made-up rows: nulls, infinite and missing entries, other lengths, repeated rows and a flat direction."""
    rows = [(1, [1.0, 2.0, 0.0], "a"), (1, [1.0, 2.0, 0.0], "a"), (None, [3.0, 1.0, 0.0], None), (4, [-2.0, 5.0, 0.0], "b"),
            (5, None, "c"), (6, [1.0, None, 2.0], "c"), (7, [float("nan"), 1.0, 1.0], "c"), (8, [float("inf"), 1.0, 1.0], "c"),
            (9, [], "c"), (10, [1.0], "c")]
    spark.createDataFrame([] if empty else rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.vector_components(spark, str(tmp_path)).collect()
    assert sorted((str(r.vec_id), r.component) for r in found) == sorted(
        (i, c) for i in ([] if empty else ["1", "1", "None", "4"]) for c in (1, 2))
    assert all(r.identity_error < 1e-9 and r.n == 4 for r in found)

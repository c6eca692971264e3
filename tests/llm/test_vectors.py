"""Clustering and whitening of small made-up vectors, compared with plain versions."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from entitylog.llm import clusters, vectors, whitening

COLUMNS = "vec_id long, embedding array<double>, x string, copies int"


def _rows(count: int, size: int, seed: int) -> list[tuple]:
    """Made-up vectors: loose groups, many exact copies, and rows that cannot be used."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(5, size))
    found = middles[rng.integers(5, size=count)] + rng.normal(scale=0.3, size=(count, size))
    found[count // 2:count // 2 + count // 5] = found[0]
    rows = [(i, v.tolist(), "same name", 7) for i, v in enumerate(found)]
    odd = [None, [], [1.0], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [2.0**20] + [0.0] * (size - 1)]
    return rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)] + rows[3:5]


def _plain_clusters(x: np.ndarray, centroids: np.ndarray, rounds: int):
    for step in range(rounds + 1):
        apart = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        near = apart.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else v for c, v in enumerate(centroids)])
    return near, apart.min(axis=1), centroids


@pytest.mark.parametrize(("size", "count", "centroids", "scale"), [(64, 300, 16, 64), (2, 400, 9, 3), (3, 40, 1, 10), (2, 5, 16, 1)])
def test_clusters_match_all_distances(spark, size, count, centroids, scale):
    table = spark.createDataFrame(_rows(count, size, size), COLUMNS)
    kept = vectors.whole_vectors(table, "vec_id", "embedding", lambda c: clusters.F.floor(c * scale), size)
    rows = [(r.vec_id, r.x) for r in kept.collect()]
    assert len(rows) == count + 2
    start = clusters.first_centroids(kept, "vec_id", centroids)
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    assert start.tolist() == [x for _, x in order[:centroids]]
    found, moved = clusters.cluster(kept, "vec_id", start, rounds=4)
    near, distance, want = _plain_clusters(np.array([x for _, x in rows]), start, 4)
    assert moved.tolist() == want.tolist()
    assert sorted(map(tuple, found.collect())) == sorted((i, int(c), int(d)) for (i, _), c, d in zip(rows, near, distance, strict=True))


def test_ties_go_to_the_smaller_number(spark):
    kept = spark.createDataFrame([(1, [0, 0]), (2, [2, 0]), (3, [1, 0])], "vec_id long, x array<int>")
    found, _ = clusters.cluster(kept, "vec_id", np.array([[2, 0], [0, 0], [0, 0]]), rounds=0)
    assert dict((i, c) for i, c, _ in found.collect()) == {1: 1, 2: 0, 3: 0}


@pytest.mark.parametrize("by_rows", [True, False])
def test_whitening_matches_a_plain_covariance(spark, monkeypatch, by_rows):
    monkeypatch.setattr(vectors, "COMMON", 1)
    table = spark.createDataFrame(_rows(600, 6, 3), COLUMNS)
    kept = vectors.whole_vectors(table, "vec_id", "embedding", lambda c: clusters.F.floor(c * 1024) + 100_000, 6)
    rows = [(r.vec_id, r.x) for r in kept.collect()]
    found, model, error = whitening.whiten(kept, "vec_id", 4, by_rows)
    x = np.array([v for _, v in rows], dtype=object)
    fitted = np.array(x if by_rows else np.unique(x.astype(int), axis=0), dtype=float)
    values = np.linalg.eigvalsh(np.cov(fitted.T, bias=True))[::-1]
    assert np.allclose(model.variances, values[:4], rtol=1e-9) and np.isclose(model.trace, values.sum()) and error < 1e-9
    done = found.orderBy("vec_id").collect()
    assert [r.vec_id for r in done] == sorted(i for i, _ in rows)
    sums, deviation = [int(t) for t in fitted.sum(axis=0)], {}
    for i, v in rows:
        deviation[i] = sum((len(fitted) * a - s) ** 2 for a, s in zip(v, sums, strict=True))
    assert {r.vec_id: r.deviation for r in done} == deviation
    if by_rows:
        assert np.allclose(np.cov(np.array([r.whitened for r in done]).T, bias=True), np.eye(4), atol=1e-9)


def test_equal_or_no_vectors_have_no_components(spark):
    for rows in ([], [(1, [5, 5]), (2, [5, 5])]):
        found, model, _ = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<int>"), "vec_id")
        assert model is None and found.count() == 0


def test_exact_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(10**9, [0], np.eye(1), np.ones(1), 1.0)
    assert model.deviations(np.array([[1], [10**6]])) == [10**18, None]


def test_registered_queries_on_odd_and_empty_tables(spark, odd_dir, tmp_path):
    table = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet"))
    usable = table.where("embedding is not null").count()
    found = clusters.clustered_embeddings(spark, odd_dir)
    totals = found.selectExpr("count(*)", "sum(distance) = max(inertia)").first()
    assert tuple(totals) == (usable, True)
    assert whitening.whitened_embeddings(spark, odd_dir).count() == 8 * usable
    table.limit(0).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert clusters.clustered_embeddings(spark, str(tmp_path)).columns == found.columns
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0

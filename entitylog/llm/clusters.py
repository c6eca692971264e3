"""Centroid clustering with exact distances that looks at few centroids.

Every vector remembers its nearest and second-nearest centroid with a bound on the distance to each.
When the centroids move, the bounds move with them, and most vectors keep their
centroid without any distance computed. For the others, the search starts at the closer of the two remembered
centroids and walks its neighbours from near to far. No centroid outside a ball around that start can win,
and the ball shrinks whenever a closer one turns up. Survivors are compared by whole-number distances, so
results do not depend on rounding, and ties go to the smaller number.

Odd rows: vectors that are NULL, have NULL, infinite or NaN components, components from 2**20 on or another
length are left out. Repeated rows are clustered once each. A centroid without vectors stays where it is;
with fewer vectors than centroids asked for, there are fewer centroids; without any vector the result is empty.
Only the named columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import cut
from entitylog.llm.vectors import matrix, whole_vectors
from entitylog.sources.tables import read_table

CENTROIDS, ROUNDS, SIZE, SCALE = 16, 3, 64, 64
# Bounds are rounded sums; a decision needs at least this relative distance between them.
SLACK = 1e-9


def squared(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows."""
    apart = x.astype(np.int64) - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """One set of centroids, each with its neighbours in order of distance."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        count = len(centroids)
        self.gaps = np.sqrt(np.stack([squared(centroids, c) for c in centroids]).astype(float))
        own = self.gaps.copy()
        np.fill_diagonal(own, -1)  # the centroid itself comes first, also before an equal one
        self.order = np.argsort(own, axis=1, kind="stable")
        self.half = self.gaps[np.arange(count), self.order[:, 1]] / 2 if count > 1 else np.full(count, np.inf)
        self.moved = np.zeros(count) if before is None else np.sqrt(np.diag(np.stack([squared(centroids, c) for c in before])).astype(float))
        others = np.where(np.eye(count, dtype=bool), 0, self.moved)
        self.others_moved = others.max(axis=1)

    def nearest(self, x: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """(nearest, second nearest, squared distance to each), starting from two remembered centroids."""
        far = squared(x, self.centroids[second]), second
        near = squared(x, self.centroids[first]), first
        turned = (far[0] < near[0]) | ((far[0] == near[0]) & (second < first))
        best, best_d = np.where(turned, second, first), np.where(turned, far[0], near[0])
        other, other_d = np.where(turned, first, second), np.where(turned, near[0], far[0])
        start, known = best.copy(), other.copy()
        reach = np.sqrt(best_d.astype(float))
        open_ = np.arange(len(x))
        for rank in range(1, len(self.centroids)):
            ball = (reach[open_] + np.sqrt(other_d[open_].astype(float))) * (1 + SLACK)
            candidate = self.order[start[open_], rank]
            inside = self.gaps[start[open_], candidate] <= ball
            open_, candidate = open_[inside], candidate[inside]  # neighbours only get farther
            if not len(open_):
                break
            new = candidate != known[open_]
            rows, found = open_[new], candidate[new]
            distance = squared(x[rows], self.centroids[found])
            wins = (distance < best_d[rows]) | ((distance == best_d[rows]) & (found < best[rows]))
            follows = ~wins & ((distance < other_d[rows]) | ((distance == other_d[rows]) & (found < other[rows])))
            won, next_ = rows[wins], rows[follows]
            other[won], other_d[won] = best[won], best_d[won]
            best[won], best_d[won] = found[wins], distance[wins]
            other[next_], other_d[next_] = found[follows], distance[follows]
        return best, other, best_d, other_d

    def update(self, x: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """Remembered centroids and bounds, brought up to date for these centroids."""
        first, second = first.copy(), second.copy()
        upper = upper + self.moved[first]
        lower = np.maximum(lower - self.others_moved[first], 0)
        limit = np.maximum(lower, self.half[first])
        loose = np.flatnonzero(upper * (1 + SLACK) >= limit * (1 - SLACK))
        upper[loose] = np.sqrt(squared(x[loose], self.centroids[first[loose]]).astype(float))
        loose = loose[upper[loose] * (1 + SLACK) >= limit[loose] * (1 - SLACK)]
        if len(loose):
            first[loose], second[loose], near, far = self.nearest(x[loose], first[loose], second[loose])
            upper[loose], lower[loose] = np.sqrt(near.astype(float)), np.sqrt(far.astype(float))
        return first, second, upper, lower


def _assign(state: DataFrame, key: str, search: Search) -> DataFrame:
    """Every vector with its remembered centroids for the current ones."""
    alone = len(search.centroids) == 1

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            known = [batch[c].to_numpy() for c in ("cluster", "next", "upper", "lower")]
            found = known if alone else search.update(matrix(batch["x"]), *known)
            yield pa.RecordBatch.from_arrays([batch[key], batch["x"], *map(pa.array, found)], batch.schema.names)

    return state.mapInArrow(compute, state.schema)


def _totals(state: DataFrame, count: int) -> dict[int, tuple[list[int], int]]:
    """For every centroid with vectors, their exact sum and number; a task returns one row per centroid and component."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = {}, np.zeros(count, np.int64)
        for batch in filter(len, batches):
            x, cluster = matrix(batch["x"]).astype(np.int64), batch["cluster"].to_numpy()
            members += np.bincount(cluster, minlength=count)
            for c in np.unique(cluster):
                sums[c] = sums.get(c, 0) + x[cluster == c].sum(axis=0)
        for c, total in sums.items():
            places = np.arange(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), c)), pa.array(places), pa.array(total), pa.array(np.full(len(total), members[c]))],
                ["cluster", "place", "total", "members"])

    parts = state.mapInArrow(compute, "cluster long, place long, total long, members long")
    rows = parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).orderBy("cluster", "place")
    found: dict[int, tuple[list[int], int]] = {}
    for c, _, total, members in rows.collect():
        found.setdefault(c, ([], members))[0].append(total)
    return found


def cluster(vectors: DataFrame, key: str, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Move ``centroids`` for some rounds; return ``(key, cluster, distance)`` of every vector, and the centroids.

    ``vectors`` has ``key`` and the whole-number vector ``x``; distances are squared.
    """
    start = [F.lit(0).cast("long").alias("cluster"), F.lit(min(1, len(centroids) - 1)).cast("long").alias("next"),
             F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    state, before = vectors.select(key, "x", *start), None
    for _ in range(rounds):
        state = cut(_assign(state, key, Search(centroids, before)))
        before, centroids = centroids, centroids.copy()
        for c, (total, members) in _totals(state, len(centroids)).items():
            centroids[c] = [t // members for t in total]
    state = _assign(state, key, Search(centroids, before))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            near = batch["cluster"]
            distance = squared(matrix(batch["x"]), centroids[near.to_numpy()])
            yield pa.RecordBatch.from_arrays([batch[key], near, pa.array(distance)], [key, "cluster", "distance"])

    kind = vectors.schema[key].dataType.simpleString()
    return state.mapInArrow(distances, f"`{key}` {kind}, cluster long, distance long"), centroids


def first_centroids(vectors: DataFrame, key: str, count: int = CENTROIDS, seed: int = 1) -> np.ndarray:
    """The ``count`` vectors whose hashed keys come first; equal keys are taken in the order of their vectors."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "x").limit(count).select("x").collect()
    return np.array([r.x for r in rows], np.int64)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, the inertia of its cluster and of all, and its centroid's hash."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = whole_vectors(table, "vec_id", "embedding", lambda c: F.floor(c * SCALE), SIZE)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    seeds = first_centroids(vectors, "vec_id")
    if not len(seeds):
        return spark.createDataFrame([], schema)
    found, centroids = cluster(vectors, "vec_id", seeds)
    found = cut(found)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, i, sum(inertia.values()), hashes[c]) for c, i in inertia.items()]
    about = spark.createDataFrame(facts, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")

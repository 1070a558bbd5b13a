"""Nearest-centroid clustering of vectors, exact in integers.

Each round builds a vantage-point tree over the centroids and sends it to the tasks (its
size is the number of centroids). A vector searches the tree best branch first: a branch is
opened while its lower bound does not exceed the best distance so far, equality included,
so that among equally near centroids the one with the smallest number is found. Distances
are exact squares of integers; only the bounds use square roots, lowered by a rounding margin.

Vectors with another number of components, or with a null or non-finite one, are left out.
Components must lie within 2**27 after scaling, so that squared distances fit 64 bits; a
larger one stops the job with an error. Repeated rows count each. If there are fewer vectors
than centroids, each starts one; without vectors the result has no rows. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import stored

CENTROIDS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
SEED = 2
LIMIT = 1 << 27
_LEAF = 8
_MARGIN = 1e-9


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each point."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(points).max(initial=0))
    # Doubles hold every intermediate sum exactly below 2**53, and multiply much faster.
    kind = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    if kind is np.int64:
        return np.stack([((vectors - p) ** 2).sum(axis=1) for p in points], axis=1)
    v, p = vectors.astype(kind), points.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ p.T) + (p * p).sum(axis=1)).astype(np.int64)


class VantageTree:
    """Centroids split, level by level, into those near a vantage centroid and those far from it."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        # Per node: its centroids to compare, and per child its number with the least and largest distance in it.
        self.members: list[list[int]] = []
        self.children: list[list[tuple[int, float, float]]] = []
        self._build(list(range(len(centroids))))

    def _build(self, numbers: list[int]) -> int:
        node = len(self.members)
        self.members.append(numbers if len(numbers) <= _LEAF else numbers[:1])
        self.children.append([])
        if len(numbers) > _LEAF:
            rest = np.array(numbers[1:])
            away = np.sqrt(squared_distances(self.centroids[rest], self.centroids[numbers[:1]])[:, 0])
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                child = self._build(sorted(rest[half].tolist()))
                self.children[node].append((child, float(away[half].min()), float(away[half].max())))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; the smallest number wins a tie.

        All vectors of a batch search at once, each with its own queue of branches.
        """
        rows = len(vectors)
        best = np.full(rows, np.iinfo(np.int64).max)
        cluster = np.full(rows, len(self.centroids))
        bounds = np.full((rows, len(self.members)), np.inf)
        bounds[:, 0] = 0
        searching = np.arange(rows)
        while len(searching):
            nodes = bounds[searching].argmin(axis=1)
            open_ = bounds[searching, nodes] <= np.sqrt(best[searching])
            searching, nodes = searching[open_], nodes[open_]
            for node in np.unique(nodes):
                at = searching[nodes == node]
                members = np.array(self.members[node])
                squares = squared_distances(vectors[at], self.centroids[members])
                column = squares.argmin(axis=1)
                least, number = squares[np.arange(len(at)), column], members[column]
                better = (least < best[at]) | ((least == best[at]) & (number < cluster[at]))
                best[at[better]], cluster[at[better]] = least[better], number[better]
                lower = bounds[at, node]
                bounds[at, node] = np.inf
                away = np.sqrt(squares[:, 0])
                for child, nearest, farthest in self.children[node]:
                    gap = np.maximum(nearest - away, away - farthest) - _MARGIN * (away + farthest + 1)
                    bounds[at, child] = np.maximum(lower, gap)
        return cluster, best


def scaled_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, components): complete finite vectors as integers floor(scale * x)."""
    value = F.col("embedding")
    usable = (F.size(value) == components) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale))
    within = F.forall("components", lambda x: F.abs(x) <= LIMIT)
    return (vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("components"))
            .withColumn("components", F.when(within, F.col("components")).otherwise(
                F.raise_error(F.lit("vector component too large for exact distances")))))


def first_centroids(vectors: DataFrame, count: int, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest seeded hashes, in the order of the hashes."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(key.alias("key"), "components").orderBy(F.asc_nulls_last("key"), "components").limit(count)
    return np.array([r.components for r in rows.collect()], dtype=np.int64)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("components").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _cluster_sums(vectors: DataFrame, tree: VantageTree) -> dict[int, tuple[int, list[int]]]:
    """Vectors and component sums of each non-empty cluster: one number a component reaches the driver."""
    width = tree.centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(tree.centroids), width), dtype=np.int64)
        counts = np.zeros(len(tree.centroids), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch)
                cluster, _ = tree.nearest(matrix)
                counts += np.bincount(cluster, minlength=len(counts))
                for number in np.unique(cluster):
                    sums[number] += matrix[cluster == number].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": counts[used],
                                          "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})
    parts = vectors.mapInArrow(run, "cluster int, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("component", "part"))
              .groupBy("cluster", "component")
              .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    clusters: dict[int, tuple[int, list[int]]] = {}
    for row in totals.collect():
        clusters.setdefault(row.cluster, (row.n, [0] * width))[1][row.component] = int(row.total)
    return clusters


def _assign(vectors: DataFrame, tree: VantageTree) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = tree.nearest(_matrix(batch))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """vec_id, its cluster and squared distance, the summed distances of the cluster and of all
    (cluster_inertia, inertia), and the digest of the cluster's centroid (centroid_sha256)."""
    spark = vectors.sparkSession
    whole = stored(scaled_vectors(vectors, components, scale), "scaled-vectors")
    centroids = first_centroids(whole, count, seed).reshape(-1, components)
    for _ in range(rounds if len(centroids) else 0):
        for number, (n, sums) in _cluster_sums(whole, VantageTree(centroids)).items():
            centroids[number] = [s // n for s in sums]
    assigned = stored(_assign(whole, VantageTree(centroids)), "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = pd.DataFrame([(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digests)],
                         columns=["cluster", "cluster_inertia", "inertia", "centroid_sha256"])
    kinds = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    # One row for each centroid.
    return assigned.join(F.broadcast(spark.createDataFrame(facts.values.tolist(), kinds)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

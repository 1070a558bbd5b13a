import math
import random
from hashlib import sha256

import numpy as np
import pytest
from cardsentry.llm import clustering as C

SCHEMA = "vec_id long, embedding array<double>, label int, cluster int, components string"


def brute(rows, count, rounds, width):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
                for _, v in kept]
    for _ in range(rounds):
        chosen = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, chosen, strict=True) if c == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    chosen = assign()
    total = sum(d for d, _ in chosen)
    return sorted((i, c, d, sum(e for e, k in chosen if k == c), total,
                   sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), (d, c) in zip(kept, chosen, strict=True))


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 7, "x") for i, v in rows], SCHEMA)


def test_clusters_equal_brute_force(spark):
    rng = random.Random(3)
    # Few different values give many equal distances.
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25)) for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, [rng.gauss(i % 5, 0.3) for _ in range(4)]) for i in range(200)]
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [None, 1.0, 1.0, 1.0]), (904, [math.nan] * 4), (905, [math.inf] * 4)]
    for count in (1, 7, 40):
        got = C.cluster_vectors(table(spark, rows), count=count, rounds=3, components=4).collect()
        assert sorted(map(tuple, got)) == brute(rows, count, 3, 4)


def test_fewer_vectors_than_centroids_repeats_and_none(spark):
    rows = [(1, [0.1, 0.2]), (1, [0.1, 0.2]), (2, [5.0, 5.0])]
    got = C.cluster_vectors(table(spark, rows), components=2).collect()
    assert sorted((r.vec_id, r.distance) for r in got) == [(1, 0), (1, 0), (2, 0)]
    assert C.cluster_vectors(table(spark, [(1, None)]), components=2).count() == 0
    assert C.cluster_vectors(table(spark, rows).limit(0), components=2).count() == 0


def test_search_equals_full_comparison_at_the_limit():
    rng = np.random.default_rng(0)
    for spread in (3, 1000, C.LIMIT):
        points, vectors = (rng.integers(-spread, spread + 1, (n, 64)) for n in (60, 500))
        vectors[:60] = points
        squares = np.stack([((vectors - p) ** 2).sum(axis=1) for p in points], axis=1)
        cluster, distance = C.VantageTree(points).nearest(vectors)
        assert (distance == squares.min(axis=1)).all() and (cluster == squares.argmin(axis=1)).all()


def test_components_beyond_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        C.cluster_vectors(table(spark, [(1, [1e9, 0.0])]), components=2).count()

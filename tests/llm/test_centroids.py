"""Clusters of vectors against a plain version in Python integers, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from schoolyard.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((distance(v, c), number) for number, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for number in {c for _, c in found}:
            own = [v for (_, v), (_, c) in zip(kept, found) if c == number]
            centres[number] = [sum(xs) // len(own) for xs in zip(*own)]
    found = assign()
    total = sum(d for d, _ in found)
    return sorted((i, c, d, sum(e for e, other in found if other == c), total, tuple(centres[c]))
                  for (i, _), (d, c) in zip(kept, found))


@pytest.mark.parametrize("seed, dimensions, spread", [(1, 4, 1.0), (2, 4, 0.05), (3, 9, 3.0)])
def test_clusters_match_the_plain_version(spark, seed, dimensions, spread):
    rng = random.Random(seed)
    vector = lambda: [float(np.float32(rng.gauss(rng.choice((-1, 0, 1)), spread))) for _ in range(dimensions)]
    rows = [(i, vector(), "x") for i in range(300)]
    rows += rows[:5]  # repeated rows
    rows += [(400, None, None), (401, [], "y"), (402, [1.0] * (dimensions - 1), "y"), (403, [None] * dimensions, "y"),
             (404, [math.nan] * dimensions, "y"), (405, [math.inf] + [0.0] * (dimensions - 1), "y"), (406, [0.0] * dimensions, None)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = centroids.cluster(vectors, clusters=6, dimensions=dimensions)
    assert sorted((*r[:5], tuple(r[5])) for r in got.collect()) == plain_clusters(rows, 6, 3, dimensions)


def test_search_is_exact_for_ties_and_large_values():
    rng = np.random.default_rng(4)
    for high in (2, 50, centroids.LARGEST):
        vectors = rng.integers(-high, high, (500, 5), endpoint=True)
        centres = np.concatenate([rng.integers(-high, high, (12, 5), endpoint=True), vectors[:3], vectors[:3]])
        every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        number, distance = centroids.nearest(vectors, centres)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    assert centroids.cluster(spark.createDataFrame([], SCHEMA)).count() == 0
    assert centroids.cluster(spark.createDataFrame([(1, None, "a")], SCHEMA)).count() == 0
    one = spark.createDataFrame([(None, [0.5, -0.5], "a"), (2, [3e30, 0.0], "a")], SCHEMA)
    assert sorted(r[2] for r in centroids.cluster(one, dimensions=2).collect()) == [0, 0]

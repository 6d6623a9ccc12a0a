"""Relational building blocks against brute-force Python on small built rows.

Each input has a hot key holding most rows, NULL keys and repeated rows.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from schoolyard.operators import aggregates, ranking


def _keys(n=400, seed=7):
    rng = random.Random(seed)
    keys = ["hot"] * (n // 2) + [f"k{rng.randrange(60):03d}" for _ in range(n // 2 - 5)] + [None] * 5
    rng.shuffle(keys)
    return keys


def test_with_dense_id_equals_dense_rank(spark):
    keys = _keys()
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, n int")
    got = {r.n: r.dense_id for r in ranking.with_dense_id(df, "key", partitions=5).collect()}
    ordered = sorted(set(keys), key=lambda k: (k is not None, k or ""))
    rank = {k: i + 1 for i, k in enumerate(ordered)}
    assert got == {i: rank[k] for i, k in enumerate(keys)}


def test_dense_ids_number_unique_keys_without_gaps(spark):
    df = spark.createDataFrame([(f"{i:05d}",) for i in range(997)], "key string")
    rows = ranking.dense_ids(df, "key", partitions=7).orderBy("key").collect()
    assert [r.dense_id for r in rows] == list(range(1, 998))


def test_latest_per_key_takes_the_largest_order(spark):
    rng = random.Random(3)
    rows = [(k, rng.randrange(5), rng.randrange(100), f"v{i}") for i, k in enumerate(_keys())]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "key string, day int, seq int, value string")
    got = {r.key: (r.day, r.seq, r.value) for r in ranking.latest_per_key(df, ["key"], ["day", "seq"]).collect()}
    expected = {}
    for key, day, seq, value in rows:
        if key not in expected or (day, seq, value) > expected[key]:
            expected[key] = (day, seq, value)
    assert got == expected


def test_distinct_counts_count_each_entity_once(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["s1", "s2", "s3", None]), rng.randrange(2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "grp string, student string, ok int")
    got = {r.grp: (r.students, r.passing)
           for r in aggregates.distinct_counts(df, ["grp"], "student", {"passing": F.col("ok") == 1}).collect()}
    expected = {}
    for grp in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == grp and r[1] is not None]
        expected[grp] = (len({r[1] for r in members}), len({r[1] for r in members if r[2] == 1}))
    assert got == expected


def test_sorted_string_list(spark):
    df = spark.createDataFrame([(["GYAN", None, "GY"],), ([],), (None,), (["b", "B", "b"],)], "forms array<string>")
    got = [r.s for r in df.select(aggregates.sorted_string_list(F.col("forms")).alias("s")).collect()]
    assert got == ["GY, GYAN", None, None, "B, b, b"]

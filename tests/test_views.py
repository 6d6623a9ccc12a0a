"""Published views show the input tables as they are when queried."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from schoolyard.operators import ranking


def test_numbers_by_prefix_are_dense_ranks(spark):
    keys = spark.range(3000).select(F.sha2(F.col("id").cast("string"), 256).alias("k")).union(spark.createDataFrame([("",), ("a",), ("é",)], "k string"))
    got = sorted((r.k, r.n) for r in ranking.dense_ids_by_prefix(keys, "k", "n", length=2).collect())
    assert [n for _, n in got] == list(range(1, 3004))

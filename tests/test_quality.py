"""The column profile against a brute-force count over every table of the odd set."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from schoolyard.plans import quality
from schoolyard.tables import NOT_NULL, RAW_TABLES, Tables


def _hashable(v):
    if isinstance(v, dict):
        return tuple((k, _hashable(x)) for k, x in v.items())
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    return v


def _brute_force(path: str) -> dict[str, tuple[int, int, int, int]]:
    table = pq.read_table(path)
    out = {}
    for name in table.column_names:
        values = table.column(name).to_pylist()
        blanks = sum(1 for v in values if isinstance(v, str) and v.strip(" ") == "")
        out[name] = (len(values), sum(v is None for v in values), blanks,
                     len({_hashable(v) for v in values if v is not None}))
    return out


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_profile_counts_every_column(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    t = Tables(spark, folder)
    got = {
        (r.table_name, r.column_name): (r.rows, r.nulls, r.blanks, r.distinct_values)
        for r in quality.column_profile([(n, t.get(n)) for n in RAW_TABLES]).collect()
    }
    expected = {}
    for name in RAW_TABLES:
        for column, counts in _brute_force(os.path.join(folder, f"{name}.parquet")).items():
            expected[(name, column)] = counts
    assert got == expected


def test_broken_promise_fails_the_profile(spark):
    df = spark.createDataFrame([("a", None), ("b", "x")], "path string, kind string")
    profile = quality.column_quality_profile([("export_files", df)], NOT_NULL)
    with pytest.raises(Exception, match="never-NULL"):
        profile.collect()


def test_empty_table_is_profiled_with_zeros(spark):
    df = spark.createDataFrame([], "a string, b int")
    rows = quality.column_profile([("empty", df)]).collect()
    assert sorted((r.column_name, r.rows, r.nulls, r.blanks, r.distinct_values) for r in rows) == [
        ("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)]

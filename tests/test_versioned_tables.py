"""Versioned tables: part-wise updates, and a readable table after a failed write."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from schoolyard.sources.versioned import read_versioned, update_versioned

SCHEMA = "year string, a string, value string, n int"


def files_of(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_updates_write_changed_parts_only(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [("23/24", "x", None, 1), ("23/24", "x", None, 1), ("24/25", None, "x", 2), (None, "y", "", None), ("25/26", "z", "z", 3)]
    frame = lambda r: spark.createDataFrame(r, SCHEMA)
    report = lambda df: {r[0]: tuple(r)[1:] for r in df.collect()}
    content = lambda: Counter(map(tuple, read_versioned(spark, path).collect()))
    assert report(update_versioned(frame(rows), path, "year")) == {"23/24": (0, 2, 1), "24/25": (0, 1, 1), None: (0, 1, 1), "25/26": (0, 1, 1)}
    assert content() == Counter(rows)
    first = files_of(path)
    # One repeat less, a NULL in another column, a part gone, one new.
    later = [rows[0], ("24/25", "x", None, 2), rows[3], ("26/27", "n", "n", 4)]
    assert report(update_versioned(frame(later), path, "year")) == {
        "23/24": (2, 1, 1), "24/25": (1, 1, 1), None: (1, 1, 0), "25/26": (1, 0, 1), "26/27": (0, 1, 1)}
    assert content() == Counter(later) and first < files_of(path)
    second = files_of(path)
    assert not any(r.is_rewritten for r in update_versioned(frame(later[::-1]), path, "year").collect())
    assert files_of(path) == second and content() == Counter(later)
    update_versioned(frame([]), path, "year")
    assert content() == Counter()


def test_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    old = spark.range(20).select(F.lit("a").alias("year"), "id")
    update_versioned(old, path, "year")
    # The check of the digest passes; the second run of the plan fails while it writes.
    flag = tmp_path / "seen"
    def fail_later(batches):
        for batch in batches:
            if flag.exists():
                raise ValueError("stopped half-way")
            yield batch
        flag.touch()
    broken = spark.range(500).coalesce(1).select(F.lit("a").alias("year"), "id").mapInArrow(fail_later, "year string, id long")
    with pytest.raises(Exception, match="stopped half-way"):
        update_versioned(broken, path, "year").collect()
    assert read_versioned(spark, path).count() == 20
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, str(tmp_path / "none"))

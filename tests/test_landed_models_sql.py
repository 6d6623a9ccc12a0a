"""Models built on the landed extracts equal their reference statements.

The landed admin extracts come from Spark's landing
(checked separately against a plain Python parse); DuckDB receives them as
views beside the raw tables and recomputes each model in plain SQL.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from schoolyard.jobs import admin
from schoolyard.sources import landed_files
from schoolyard.tables import RAW_TABLES, Tables

from .conftest import row_bag

PAIRS = [
    (admin, "admin_roster"), (admin, "legacy_admin_roster"), (admin, "dim_student_admin"),
    (admin, "legacy_dim_student_admin"), (admin, "cross_source_persons"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(folder, t)}.parquet')")
    files = Tables(spark, folder).export_files
    con.register("admin_extract_rows", landed_files.admin_extract_rows(files).toPandas())
    yield folder, con
    con.close()


@pytest.mark.parametrize("module, name", PAIRS, ids=[n for _, n in PAIRS])
def test_landed_model_matches_reference_sql(spark, source, module, name):
    folder, con = source
    result = getattr(module, name)(spark, folder)
    expected = con.execute(getattr(module, f"{name.upper()}_SQL"))
    assert result.columns == [d[0] for d in expected.description]
    assert row_bag(result.collect()) == row_bag(expected.fetchall())

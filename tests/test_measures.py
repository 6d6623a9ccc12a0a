"""The report measures equal their reference statements.

They read the student-admin dimension as built by Spark (it needs the landed
admin extracts), handed over through Arrow.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from schoolyard.jobs import measures
from schoolyard.jobs.admin import dim_student_admin_frame
from schoolyard.plans.measures import PLACE_MEASURES, place_sketches, places_by
from schoolyard.tables import RAW_TABLES, Tables

from .conftest import row_bag

MEASURES = [
    "kpi_resident_students", "kpi_municipal_students", "kpi_bought_places", "kpi_sold_places",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def marts(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    t = Tables(spark, folder)
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(folder, name)}.parquet')")
    con.register("dim_student_admin", dim_student_admin_frame(t).toPandas())
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", MEASURES)
def test_measure_matches_reference_sql(spark, marts, name):
    folder, con = marts
    result = getattr(measures, name)(spark, folder)
    expected = con.execute(getattr(measures, f"{name.upper()}_SQL"))
    assert result.columns == [d[0] for d in expected.description]
    assert row_bag(result.collect()) == row_bag(expected.fetchall())


def test_places_by_any_grouping(spark, marts):
    """Counts from united sketches equal exact counts; these groups are small enough."""
    folder, con = marts
    by = measures.PLACE_GROUPS
    counts = ", ".join(f"count(distinct case when {condition} then student_id end)" for condition in PLACE_MEASURES.values())
    names = " || ".join(f"case when grouping({c}) = 0 then '{c},' else '' end" for c in by)
    expected = con.execute(f"select rtrim({names}, ','), {', '.join(by)}, {counts} from dim_student_admin group by cube ({', '.join(by)})")
    assert row_bag(measures.places_by_any_grouping(spark, folder).collect()) == row_bag(expected.fetchall())


def test_large_sketches_stay_within_their_error(spark):
    dim = spark.range(200_000).selectExpr("cast(id % 150000 as string) student_id", "id % 7 as school", "1 is_resident", "cast(id % 3 = 0 as int) is_municipal")
    found = places_by(place_sketches(dim, ["school"], 12), ["school"], 12).where("grouped_by = ''").first()
    assert abs(found.resident_students / 150_000 - 1) < 0.05 and found.sold_places == 0

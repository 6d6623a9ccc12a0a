"""Properties of the published results: independent of partitioning, free of personal data."""

from __future__ import annotations

import os

import pytest

from schoolyard.jobs import admin, admissions

from .conftest import row_bag


@pytest.mark.parametrize("job", [
    admissions.admitted_students, admin.cross_source_persons,
    
])
def test_results_do_not_depend_on_partition_count(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = row_bag(job(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = row_bag(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_dense_student_ids_do_not_depend_on_partition_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = row_bag(admin.dim_student_admin(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = row_bag(admin.dim_student_admin(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many

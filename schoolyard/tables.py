"""Names and readers of the input tables.

Each input table is one Parquet data set named after the table under a
source folder. Readers project and filter lazily, so Catalyst pushes column
pruning and filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The eleven raw roster, grade and admission tables, in load order.
RAW_TABLES: tuple[str, ...] = (
    "organisations",
    "legacy_schools",
    "grade_subjects",
    "persons",
    "person_addresses",
    "person_enrolments",
    "group_memberships",
    "placements",
    "placement_persons",
    "student_grades",
    "admission_events",
)

# Tables of the roster system that can be landed as prefixed resources.
ROSTER_RESOURCES: tuple[str, ...] = (
    "organisations",
    "persons",
    "person_addresses",
    "person_enrolments",
    "group_memberships",
    "placements",
    "placement_persons",
)

# Columns each input table promises never to hold NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "organisations": ("SourceId", "DisplayName"),
    "legacy_schools": ("orgid", "name"),
    "grade_subjects": ("gradesubjectid", "name"),
    "persons": ("SourceId", "LocalId", "GivenName", "FamilyName"),
    "person_addresses": ("PersonSourceId",),
    "person_enrolments": ("PersonSourceId", "SequenceNo", "EnroledAtId", "SchoolType", "StartDate"),
    "group_memberships": ("PersonSourceId", "GroupDisplayName", "GroupType", "StartDate"),
    "placements": ("LocalId", "PlacedAtId", "SchoolType", "StartDate"),
    "placement_persons": ("PlacementLocalId", "PersonId"),
    "student_grades": ("orgid", "studentid", "gradesubjectid"),
    "admission_events": ("sourceordinal", "handelsenamn", "handelsedatum"),
    "export_files": ("path", "modified_at", "kind", "content"),
}


def table_location(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table from a source folder."""
    return spark.read.parquet(table_location(source_dir, name))


class Tables:
    """Lazy access to all input tables of one source folder: ``t.persons``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

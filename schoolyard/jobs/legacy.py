"""Legacy student jobs on the flat tab-separated student export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import admissions, legacy, schools
from ..settings import DEFAULT, Settings
from ..sources import landed_files
from ..tables import Tables



def legacy_rows(t: Tables) -> DataFrame:
    """Well-formed rows of the legacy student exports, parsed from the landed files."""
    return landed_files.legacy_student_rows(t.export_files)


def expand_short_ids(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Twelve-digit national ids, birth year and date and an error flag per legacy export row."""
    return legacy.expand_short_ids(legacy_rows(Tables(spark, source_dir)), settings)


def school_stage(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """School stage and school type per legacy export row."""
    return legacy.school_stage(legacy_rows(Tables(spark, source_dir)), settings)


def legacy_students_frame(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    return legacy.legacy_students(legacy_rows(t), schools.legacy_dim_school(t.legacy_schools), settings)


def legacy_students(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The old student model from the flat legacy student export."""
    return legacy_students_frame(Tables(spark, source_dir), settings)


def legacy_dim_student(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The old student dimension: legacy students plus legacy admitted students."""
    t = Tables(spark, source_dir)
    return legacy.legacy_dim_student(
        legacy_students_frame(t, settings), admissions.legacy_admitted_students(t.admission_events, settings)
    )

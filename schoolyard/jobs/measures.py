"""Report measure jobs over the student-admin dimension and the grade fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import measures
from ..session import table_path
from ..settings import DEFAULT, Settings
from ..sources import sinks
from ..tables import Tables
from .admin import student_admin_rows_frame
from .grades import fact_grade_frame

# Reference statements of the measures over the student-admin dimension, which
# they read as a view named ``dim_student_admin``.


def _dim_count(name: str, cond: str) -> str:
    return (f"select school_form, count(distinct case when {cond} then student_id end) as {name} "
            "from dim_student_admin group by school_form")


KPI_RESIDENT_STUDENTS_SQL = _dim_count("resident_students", "is_resident = 1")
KPI_MUNICIPAL_STUDENTS_SQL = _dim_count("municipal_students", "is_municipal = 1")
KPI_BOUGHT_PLACES_SQL = _dim_count("bought_places", "is_resident = 1 and is_municipal = 0")
KPI_SOLD_PLACES_SQL = _dim_count("sold_places", "is_resident = 0 and is_municipal = 1")


def kpi_resident_students(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Students living in the home municipality, per school form."""
    return measures.kpi_resident_students(student_admin_rows_frame(Tables(spark, source_dir), settings))


def kpi_municipal_students(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Students in schools the home municipality runs, per school form."""
    return measures.kpi_municipal_students(student_admin_rows_frame(Tables(spark, source_dir), settings))


def kpi_bought_places(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Resident students in schools the municipality does not run, per school form."""
    return measures.kpi_bought_places(student_admin_rows_frame(Tables(spark, source_dir), settings))


def kpi_sold_places(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Non-resident students in the municipality's schools, per school form."""
    return measures.kpi_sold_places(student_admin_rows_frame(Tables(spark, source_dir), settings))


PLACE_GROUPS: tuple[str, ...] = ("school_form", "school_name", "cohort")


def places_by_any_grouping(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Resident and municipal students, bought and sold places for every combination of school form, school and birth-year cohort.

    The students are read once, into a stored table of one small sketch per school, form, cohort and measure. Reports
    unite these sketches, also later and for groupings of their own.
    """
    dim = student_admin_rows_frame(Tables(spark, source_dir), settings)
    sketches = sinks.replace_table(
        measures.place_sketches(dim, PLACE_GROUPS, settings.sketch_log2_size), table_path(spark, "gold", "place_sketches"))
    return measures.places_by(sketches, PLACE_GROUPS, settings.sketch_log2_size)


def kpi_failing_students(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Students with a failing or missing grade, per term and subject."""
    return measures.kpi_failing_students(fact_grade_frame(Tables(spark, source_dir), settings))


def kpi_subject_pass_rate(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of graded students who pass, per term and subject."""
    return measures.kpi_subject_pass_rate(fact_grade_frame(Tables(spark, source_dir), settings))


def kpi_all_subjects_pass_rate(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of students passing every subject they were graded in, per term."""
    return measures.kpi_all_subjects_pass_rate(fact_grade_frame(Tables(spark, source_dir), settings))


def kpi_core_subjects_pass_rate(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of students passing mathematics, Swedish and English, per term."""
    return measures.kpi_core_subjects_pass_rate(fact_grade_frame(Tables(spark, source_dir), settings))


def kpi_subject_pass_rate_by_school(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of graded students who pass, per school, term and subject."""
    return measures.kpi_subject_pass_rate(
        fact_grade_frame(Tables(spark, source_dir), settings), by=("school_id", "term_label", "subject")
    )

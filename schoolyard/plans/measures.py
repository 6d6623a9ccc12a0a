"""Report measures over the published dimensions and the grade fact.

Every measure counts distinct non-NULL student ids, so repeated rows do not
change a result. Each is a two-level aggregation: first one row per
(group, student) with the student's flags, then counts per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import aggregates


def _count_students(dim: DataFrame, by: Sequence[str], name: str, cond) -> DataFrame:
    out = aggregates.distinct_counts(dim, list(by), "student_id", {name: cond}, total_name=None)
    return out.select(*by, F.col(name).cast("long"))


def kpi_resident_students(dim: DataFrame, by: Sequence[str] = ("school_form",)) -> DataFrame:
    """Students registered as living in the home municipality (no address does not count)."""
    return _count_students(dim, by, "resident_students", F.col("is_resident") == 1)


def kpi_municipal_students(dim: DataFrame, by: Sequence[str] = ("school_form",)) -> DataFrame:
    """Students in schools the home municipality runs (unknown provider does not count)."""
    return _count_students(dim, by, "municipal_students", F.col("is_municipal") == 1)


def kpi_bought_places(dim: DataFrame, by: Sequence[str] = ("school_form",)) -> DataFrame:
    """Resident students in a school the municipality does not run: places it buys."""
    return _count_students(dim, by, "bought_places", (F.col("is_resident") == 1) & (F.col("is_municipal") == 0))


def kpi_sold_places(dim: DataFrame, by: Sequence[str] = ("school_form",)) -> DataFrame:
    """Non-resident students in the municipality's schools: places it sells."""
    return _count_students(dim, by, "sold_places", (F.col("is_resident") == 0) & (F.col("is_municipal") == 1))


# Who counts in each student measure.
PLACE_MEASURES: dict[str, str] = {
    "resident_students": "is_resident = 1",
    "municipal_students": "is_municipal = 1",
    "bought_places": "is_resident = 1 and is_municipal = 0",
    "sold_places": "is_resident = 0 and is_municipal = 1",
}


def place_sketches(dim: DataFrame, by: Sequence[str], log2_size: int) -> DataFrame:
    """For every group one sketch per student measure: a compact set of its students.

    Sketches of several groups can be united, so counts by any coarser grouping need no second
    look at the students, and a student in several groups still counts once. A sketch is
    exact up to ``2 ** log2_size`` students; beyond that the error is about ``1 / sqrt(2 ** log2_size)``.
    """
    return dim.groupBy(*by).agg(*[
        F.theta_sketch_agg(F.expr(f"case when {condition} then student_id end"), log2_size).alias(name)
        for name, condition in PLACE_MEASURES.items()])


def places_by(sketches: DataFrame, by: Sequence[str], log2_size: int) -> DataFrame:
    """The student measures for every combination of the columns ``by``, from :func:`place_sketches`.

    ``grouped_by`` names the columns a row is grouped by, comma-joined; the others are NULL in it.
    """
    names = F.filter(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]), lambda c: c.isNotNull())
    counts = [F.theta_sketch_estimate(F.theta_union_agg(m, log2_size)).cast("long").alias(m) for m in PLACE_MEASURES]
    return sketches.cube(*by).agg(F.array_join(names, ",").alias("grouped_by"), *counts).select("grouped_by", *by, *PLACE_MEASURES)


def kpi_failing_students(fact: DataFrame, by: Sequence[str] = ("term_label", "subject")) -> DataFrame:
    """Students with a failing or missing grade per group."""
    return _count_students(fact, by, "failing_students", F.col("is_fail") == 1)


def kpi_subject_pass_rate(fact: DataFrame, by: Sequence[str] = ("term_label", "subject")) -> DataFrame:
    """Passing students over graded students per group."""
    counts = aggregates.distinct_counts(fact, list(by), "student_id", {"passing_students": F.col("is_pass") == 1})
    return counts.select(
        *by,
        F.col("students").cast("long"),
        F.col("passing_students").cast("long"),
        aggregates.ratio("passing_students", "students").alias("pass_rate"),
    )


def kpi_all_subjects_pass_rate(fact: DataFrame, by: Sequence[str] = ("term_label",)) -> DataFrame:
    """Share of students whose every grade row in the group passes."""
    graded = fact.where(F.col("student_id").isNotNull())
    per_student = graded.groupBy(*by, "student_id").agg(F.min("is_pass").alias("_all_pass"))
    out = per_student.groupBy(*by).agg(
        F.count(F.lit(1)).alias("students"), F.count(F.when(F.col("_all_pass") == 1, 1)).alias("all_pass_students")
    )
    return out.select(
        *by,
        F.col("students").cast("long"),
        F.col("all_pass_students").cast("long"),
        aggregates.ratio("all_pass_students", "students").alias("pass_rate"),
    )


def kpi_core_subjects_pass_rate(fact: DataFrame, by: Sequence[str] = ("term_label",), core_count: int = 3) -> DataFrame:
    """Share of students graded in all three core subjects without a failing core grade."""
    graded = fact.where(F.col("student_id").isNotNull())
    is_core = F.col("is_core") == 1
    per_student = graded.groupBy(*by, "student_id").agg(
        F.count_distinct(F.when(is_core, F.col("subject_code"))).alias("_core_subjects"),
        F.max(F.when(is_core & (F.col("is_fail") == 1), 1).otherwise(0)).alias("_core_fail"),
    )
    passes = (F.col("_core_subjects") >= core_count) & (F.col("_core_fail") == 0)
    out = per_student.groupBy(*by).agg(
        F.count(F.lit(1)).alias("students"), F.count(F.when(passes, 1)).alias("core_pass_students")
    )
    return out.select(
        *by,
        F.col("students").cast("long"),
        F.col("core_pass_students").cast("long"),
        aggregates.ratio("core_pass_students", "students").alias("pass_rate"),
    )

"""Student-admin roster models from the two admin extracts, and their dimension.

The children extract lists preschool children, the students extract school
students. Both are stacked into one roster; the dimension adds admitted
upper-secondary students and replaces national ids by a dense number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes, dates, ids, text
from ..operators import ranking
from ..settings import DEFAULT, Settings

ROSTER_COLUMNS = [
    "national_id", "municipality", "cohort", "school_form", "school_name", "class_name", "locality",
    "provider", "sex", "is_active", "is_resident", "is_municipal", "updated_on",
]
DIM_COLUMNS = [
    "student_id", "cohort", "school_form", "school_name", "class_name", "locality", "sex", "is_resident",
    "is_municipal", "updated_on",
]


def _stacked(rows: DataFrame, settings: Settings) -> DataFrame:
    is_children = F.col("kind") == "children"
    school_form = F.when(is_children, F.lit("Förskola")).otherwise(codes.admin_school_form("skolform"))
    provider = (
        F.when(is_children, F.col("intern_extern"))
        .when(text.folded_equals("skola", settings.always_internal_school), F.lit("Intern"))
        .otherwise(F.col("intern_extern"))
    )
    return rows.select(
        F.col("personnummer").alias("national_id"),
        F.col("folkbokf_ringskommun").alias("municipality"),
        F.col("kull"),
        school_form.alias("school_form"),
        F.when(is_children, F.col("f_rskola")).otherwise(F.col("skola")).alias("school_name"),
        F.when(is_children, F.col("avdelning")).otherwise(F.col("klass")).alias("class_name"),
        F.col("postort"),
        provider.alias("provider"),
    )


def _finish(stacked: DataFrame, settings: Settings, truncate: bool) -> DataFrame:
    def cut(c: str, n: int):
        return text.bounded_string(c, n) if truncate else F.col(c)

    municipality = cut("municipality", 64)
    provider = cut("provider", 16)
    locality = text.clean_title_case("postort")
    return stacked.select(
        cut("national_id", 32).alias("national_id"),
        municipality.alias("municipality"),
        dates.text_to_int("kull").alias("cohort"),
        F.col("school_form"),
        cut("school_name", 64).alias("school_name"),
        cut("class_name", 32).alias("class_name"),
        (text.bounded_string(locality, 32) if truncate else locality).alias("locality"),
        provider.alias("provider"),
        ids.sex_from_id("national_id").alias("sex"),
        F.lit(1).alias("is_active"),
        codes.residency_from_municipality(municipality, settings.home_municipality).alias("is_resident"),
        codes.municipal_from_provider(provider).alias("is_municipal"),
        F.lit(settings.as_of).alias("updated_on"),
    )


def admin_roster(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The student-admin roster: normalised, flagged, truncated, filtered.

    Drops temporary ids (containing ``tf``) and blank school forms; repeated
    rows stay.
    """
    stacked = _stacked(rows, settings)
    kept = stacked.where(~text.contains_ignore_case("national_id", "tf") & (F.rtrim("school_form") != ""))
    return _finish(kept, settings, truncate=True).select(*ROSTER_COLUMNS)


def legacy_admin_roster(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Old form of the roster: no truncation; blank school forms are kept (NULL ones dropped)."""
    stacked = _stacked(rows, settings)
    kept = stacked.where(
        F.col("national_id").isNotNull()
        & ~text.contains_ignore_case("national_id", "tf")
        & F.col("school_form").isNotNull()
    )
    return _finish(kept, settings, truncate=False).select(*ROSTER_COLUMNS)


def student_admin_rows(roster: DataFrame, admitted: DataFrame) -> DataFrame:
    """Admin roster plus admitted students, with national ids. Admission rows have no update day."""
    first = roster.select(
        "national_id", "cohort", "school_form", "school_name", "class_name", "locality", "sex",
        "is_resident", "is_municipal", "updated_on",
    )
    second = admitted.select(
        "national_id", F.col("birth_year").alias("cohort"), "school_form", "school_name", "class_name",
        "locality", "sex", "is_resident", "is_municipal", F.lit(None).cast("date").alias("updated_on"),
    )
    return first.unionByName(second)


def dim_student_admin(roster: DataFrame, admitted: DataFrame) -> DataFrame:
    """The student-admin rows, national ids replaced by a dense number over both sources.

    One person in both sources gets two rows with one id.
    """
    numbered = ranking.with_dense_id(student_admin_rows(roster, admitted), "national_id", "student_id")
    return numbered.select(F.col("student_id").cast("long").alias("student_id"), *DIM_COLUMNS[1:])

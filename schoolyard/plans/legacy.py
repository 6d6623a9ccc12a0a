"""Old student models built on the flat legacy student export.

The legacy export carries ten-digit national ids (``YYMMDD-NNNC``), an
export school type (BO, GR11, GRAN, GY11, GY25) and the legacy school
number. These models expand the ids with a century rule, place students in
a school stage, and publish the old student dimension together with the
admitted upper-secondary students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes, dates, ids, text
from ..settings import DEFAULT, Settings


def expand_short_ids(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per legacy export row: the twelve-digit national id, birth year and date, and an error flag."""
    parts = ids.expand_short_id("socialnumber", settings.as_of)
    return rows.select(
        "source_path", "line_no", "socialnumber",
        parts["national_id"].alias("national_id"),
        parts["birth_year"].alias("birth_year"),
        parts["birth_date"].alias("birth_date"),
        parts["is_id_error"].alias("is_id_error"),
    )


def school_stage(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per legacy export row: birth year, the export school type, the stage and the school type."""
    birth_year = ids.expand_short_id("socialnumber", settings.as_of)["birth_year"]
    return rows.select(
        "source_path", "line_no",
        birth_year.alias("birth_year"),
        "schooltype",
        codes.legacy_stage(birth_year, "schooltype", settings.as_of).alias("stage"),
        codes.legacy_school_type("schooltype").alias("school_type"),
    )


LEGACY_STUDENT_COLUMNS = [
    "student_id", "national_id", "org_id", "start_date", "end_date", "birth_date", "birth_year", "sex", "age",
    "age_band", "stage", "school_type", "school_type_code", "school_name", "year_level", "class_name",
    "is_after_school", "locality", "postcode", "is_id_error", "is_active", "is_resident", "is_municipal",
    "updated_on",
]


def legacy_students(rows: DataFrame, legacy_schools: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The old student model: one row per legacy export row of a student younger than the age limit.

    ``legacy_schools`` is the old school dimension (``org_id``,
    ``is_municipal``). Active needs ``active`` 1 and a class. The municipal
    flag is the school's (NULL when the school is unknown), except that a
    compulsory-school row with a blank year level is not municipal.
    """
    parts = ids.expand_short_id("socialnumber", settings.as_of)
    schools = legacy_schools.select(F.col("org_id").alias("_o_id"), F.col("is_municipal").alias("_o_mun"))
    joined = rows.join(schools, F.col("orgid") == F.col("_o_id"), "left")
    year_level = codes.legacy_year_level_label("schooltype", "year")
    age = dates.age_years(parts["birth_date"], settings.as_of)
    blank_compulsory = text.folded_in("schooltype", ("GR11", "GRAN")) & (year_level == "")
    start = F.when(F.col("startdate") == "", F.lit(None).cast("date")).otherwise(F.col("startdate").try_cast("date"))
    end = F.when(F.col("enddate") == "", F.lit(settings.open_end_sentinel)).otherwise(F.col("enddate").try_cast("date"))
    out = joined.select(
        F.col("id").alias("student_id"),
        parts["national_id"].alias("national_id"),
        F.col("orgid").alias("org_id"),
        start.alias("start_date"),
        end.alias("end_date"),
        parts["birth_date"].alias("birth_date"),
        parts["birth_year"].alias("birth_year"),
        codes.legacy_sex_label("sex").alias("sex"),
        age.alias("age"),
        dates.age_band(age).alias("age_band"),
        codes.legacy_stage(parts["birth_year"], "schooltype", settings.as_of).alias("stage"),
        codes.legacy_school_type("schooltype").alias("school_type"),
        F.col("schooltype").alias("school_type_code"),
        F.col("schoolname").alias("school_name"),
        year_level.alias("year_level"),
        F.col("class").alias("class_name"),
        F.col("leisureschool").alias("is_after_school"),
        text.clean_title_case("city").alias("locality"),
        F.col("pocode").alias("postcode"),
        parts["is_id_error"].alias("is_id_error"),
        codes.flag((F.col("active") == "1") & (F.coalesce(F.col("class"), F.lit("")) != "")).alias("is_active"),
        codes.postcode_residency("pocode", settings.home_postcode_prefix, settings.home_postcodes).alias("is_resident"),
        F.when((F.col("_o_mun") == 1) & blank_compulsory, F.lit(0)).otherwise(F.col("_o_mun")).alias("is_municipal"),
        F.lit(settings.as_of).alias("updated_on"),
    )
    return out.where(F.col("age") < settings.max_age).select(*LEGACY_STUDENT_COLUMNS)


LEGACY_DIM_STUDENT_COLUMNS = [
    "student_id", "national_id", "org_id", "birth_year", "sex", "age", "stage", "school_type", "school_name",
    "year_level", "class_name", "locality", "is_active", "is_resident", "is_municipal", "updated_on",
]


def legacy_dim_student(students: DataFrame, admitted: DataFrame) -> DataFrame:
    """Legacy students (with national id) stacked with legacy admitted students (without).

    The two ``student_id`` spaces are unrelated; rows are not deduplicated.
    """
    first = students.select(*LEGACY_DIM_STUDENT_COLUMNS)
    second = admitted.select(
        F.col("student_id").cast("string").alias("student_id"),
        F.lit(None).cast("string").alias("national_id"),
        F.col("school_id").alias("org_id"),
        "birth_year", "sex", "age",
        F.lit("Gymnasieskola").alias("stage"),
        F.col("school_form").alias("school_type"),
        "school_name", "year_level", "class_name", "locality", "is_active", "is_resident",
        F.col("is_municipal"),
        "updated_on",
    )
    return first.unionByName(second)

"""School models: the school dimension, type flags, id matching and the crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes, dates, text
from ..settings import DEFAULT, Settings

FLAG_NAMES = [name for name, _ in codes.SCHOOL_TYPE_FLAGS]


def school_type_flags(organisations: DataFrame) -> DataFrame:
    """Seven 0/1 school-type flags per organisation with at least one known type code.

    Open and closed organisations alike. The codes are read from the list
    column in place (no explode and no shuffle).
    """
    flags = codes.type_flags_from_list("SchoolTypes")
    has_code = F.coalesce(F.exists("SchoolTypes", lambda x: x.isNotNull()), F.lit(False))
    return organisations.where(has_code).select(
        F.col("SourceId").alias("organisation_id"), *[flags[n].alias(n) for n in FLAG_NAMES]
    )


def dim_school(organisations: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every open organisation (no end date) with type flags, main type and municipal flag.

    A future end date counts as closed. ``school_id`` is the lower-cased id.
    """
    flags = codes.type_flags_from_list("SchoolTypes")
    is_municipal = codes.flag(F.col("MunicipalityCode") == settings.home_municipality_code)
    return organisations.where(F.col("EndDate").isNull()).select(
        F.lower(F.col("SourceId")).alias("school_id"),
        F.col("DisplayName").alias("school_name"),
        F.lit(1).alias("is_active"),
        is_municipal.alias("is_municipal"),
        codes.primary_school_type(flags["is_preschool"], flags["is_upper_secondary"], flags["is_compulsory"]).alias("school_type"),
        *[flags[n].alias(n) for n in FLAG_NAMES],
    )


def enrolment_school_match(enrolments: DataFrame, schools: DataFrame) -> DataFrame:
    """Each school id written on enrolments, matched to the school dimension.

    The written value is lower-cased and stripped of trailing spaces before
    matching. Enrolments are counted per written value before the join, so
    the join sees one row per distinct id.
    """
    per_value = enrolments.groupBy(F.col("EnroledAtId").alias("enroled_at_id")).agg(
        F.count(F.lit(1)).alias("enrolments")
    )
    keyed = per_value.withColumn("school_id", F.lower(F.rtrim("enroled_at_id")))
    dims = schools.select(F.col("school_id").alias("_sid"), F.col("is_municipal").alias("_mun"))
    joined = keyed.join(dims, F.col("school_id") == F.col("_sid"), "left")
    return joined.select(
        "enroled_at_id",
        "school_id",
        codes.flag(F.col("_sid").isNotNull()).alias("matched"),
        F.coalesce(F.col("_mun"), F.lit(0)).alias("is_municipal"),
        F.col("enrolments").cast("long"),
    )


def school_crosswalk(legacy_schools: DataFrame, schools: DataFrame) -> DataFrame:
    """Legacy school number to current school id through the school name.

    Names compare ignoring case and trailing spaces. Closed schools are not
    in the dimension, so they never match; an unmatched legacy school keeps
    one row with a NULL id.
    """
    dims = schools.select(text.fold("school_name").alias("_name"), "school_id")
    return legacy_schools.join(dims, text.fold("name") == F.col("_name"), "left").select(
        "orgid", F.col("name").alias("legacy_name"), "school_id"
    )


def legacy_dim_school(legacy_schools: DataFrame) -> DataFrame:
    """The old school dimension from the flat legacy export, inactive schools included."""
    def as_flag(c: str):
        return F.coalesce(F.when(F.trim(F.col(c)) == "", F.lit(0)).otherwise(F.col(c).try_cast("int")), F.lit(0))

    is_preschool = as_flag("preschool")
    is_compulsory = as_flag("grundschool11")
    is_upper = as_flag("gymnschool11")
    return legacy_schools.select(
        F.col("orgid").alias("org_id"),
        F.col("name").alias("school_name"),
        dates.text_to_int("active").alias("is_active"),
        codes.flag(text.fold("authority").endswith("kommun") | (is_preschool == 1)).alias("is_municipal"),
        codes.primary_school_type(is_preschool, is_upper, is_compulsory).alias("school_type"),
        is_preschool.alias("is_preschool"),
        is_compulsory.alias("is_compulsory"),
        as_flag("sargrundschool11").alias("is_compulsory_adapted"),
        is_upper.alias("is_upper_secondary"),
        as_flag("sargymnschool13").alias("is_upper_secondary_adapted"),
    )

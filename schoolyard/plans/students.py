"""Roster student models: enrolments, classes, placements, person checks, students.

``students`` follows one rule set for every person: latest eligible
enrolment, current class, after-school flag, address and residency; open
preschool placements add a second row for the child (a person can appear
more than once, and several addresses multiply rows, as in the source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes, dates, ids, text
from ..operators import aggregates, joins, ranking
from ..settings import DEFAULT, Settings


def latest_enrolment(enrolments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each person's latest eligible open enrolment.

    Eligible: a school name that is not the excluded one, a school year,
    no end date. Latest: highest sequence number, then later start, then the
    larger lower-cased school id. A cancelled enrolment can still be latest.
    """
    eligible = enrolments.where(
        F.col("EnroledAtDisplayName").isNotNull()
        & ~text.folded_equals("EnroledAtDisplayName", settings.excluded_enrolment_school)
        & F.col("SchoolYear").isNotNull()
        & F.col("EndDate").isNull()
    )
    prepared = eligible.select(
        F.col("PersonSourceId").alias("person_source_id"),
        F.col("SequenceNo").alias("sequence_no"),
        F.col("StartDate").alias("start_date"),
        F.lower(F.col("EnroledAtId")).alias("_id_lower"),
        F.lower(F.rtrim("EnroledAtId")).alias("school_id"),
        F.col("EnroledAtDisplayName").alias("school_name"),
        F.col("SchoolType").alias("school_type"),
        F.col("SchoolYear").alias("school_year"),
        codes.flag(F.col("Cancelled").isNull() | (F.col("Cancelled") == 0)).alias("is_active"),
    )
    best = ranking.latest_per_key(
        prepared,
        ["person_source_id"],
        [F.col("sequence_no"), F.col("start_date"), F.col("_id_lower"), F.col("is_active")],
        ["sequence_no", "school_id", "school_name", "school_type", "school_year", "start_date", "is_active"],
    )
    return best.select(
        "person_source_id", "sequence_no", "school_id", "school_name", "school_type", "school_year",
        "start_date", "is_active",
    )


def current_class(memberships: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each person's class on ``as_of``: the latest-started class membership valid that day."""
    candidates = memberships.where(
        text.folded_equals("GroupType", "Klass") & dates.valid_on("StartDate", "EndDate", settings.as_of)
    ).select(
        F.col("PersonSourceId").alias("person_source_id"),
        F.col("GroupDisplayName").alias("class_name"),
        F.col("StartDate").alias("start_date"),
    )
    return ranking.latest_per_key(
        candidates, ["person_source_id"], [F.col("start_date"), F.col("class_name")], ["class_name", "start_date"]
    )


def _open_placements(placements: DataFrame, school_type: str) -> DataFrame:
    return placements.where(text.folded_equals("SchoolType", school_type) & F.col("EndDate").isNull())


def after_school_persons(placements: DataFrame, placement_persons: DataFrame) -> DataFrame:
    """Distinct persons linked to an open after-school care (FTH) placement."""
    open_fth = _open_placements(placements, "FTH").select(F.col("LocalId").alias("_pl"))
    linked = placement_persons.join(open_fth, F.col("PlacementLocalId") == F.col("_pl"), "left_semi")
    return linked.select(F.col("PersonId").alias("person_id")).distinct()


def _preschool_links(placements: DataFrame, placement_persons: DataFrame) -> DataFrame:
    """Every link of an open preschool (FS) placement to a person, by the person's local id."""
    open_fs = _open_placements(placements, "FS")
    linked = open_fs.join(placement_persons, F.col("LocalId") == F.col("PlacementLocalId"), "inner")
    return linked.select(
        F.col("PersonId").alias("_person_local"),
        F.col("LocalId").alias("placement_id"),
        F.lower(F.rtrim("PlacedAtId")).alias("school_id"),
        F.col("PlacedAtDisplayName").alias("school_name"),
        F.col("GroupDisplayName").alias("group_name"),
        F.col("StartDate").alias("start_date"),
    )


def preschool_placements(placements: DataFrame, placement_persons: DataFrame, persons: DataFrame) -> DataFrame:
    """Every person in an open preschool placement, one row per placement link."""
    people = persons.select(F.col("LocalId").alias("_person_local"), F.col("SourceId").alias("person_source_id"))
    return _preschool_links(placements, placement_persons).join(people, "_person_local").select(
        "person_source_id", "placement_id", "school_id", "school_name", "group_name", "start_date")


def person_id_checks(persons: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Birth date, year and sex from the national id; age, age band and id-error flag."""
    age = dates.age_years("BirthDate", settings.as_of)
    return persons.select(
        F.col("SourceId").alias("person_source_id"),
        ids.birth_date_from_id("CivicNo").alias("birth_date_from_id"),
        ids.birth_year_from_id("CivicNo").alias("birth_year_from_id"),
        ids.sex_from_id("CivicNo", short_id_is_girl=True).alias("sex_from_id"),
        ids.is_temporary_id("CivicNo").alias("is_id_error"),
        age.alias("age"),
        dates.age_band(age).alias("age_band"),
    )


def persons_by_age_band(persons: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct persons under the age limit per age band and sex."""
    age = dates.age_years("BirthDate", settings.as_of)
    young = persons.select(
        "SourceId", age.alias("age"), codes.sex_label("Sex").alias("sex")
    ).where(F.col("age") < settings.max_age)
    banded = young.withColumn("age_band", dates.age_band("age"))
    return aggregates.distinct_counts(banded, ["age_band", "sex"], "SourceId", total_name="persons").select(
        "age_band", "sex", F.col("persons").cast("long")
    )


def enrolment_periods(enrolments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every enrolment with a closed validity period (open end shown as the sentinel)."""
    end = dates.open_end_date("StartDate", "EndDate", settings.open_end_sentinel)
    as_of = F.lit(settings.as_of)
    return enrolments.select(
        F.col("PersonSourceId").alias("person_source_id"),
        F.col("SequenceNo").alias("sequence_no"),
        F.col("EnroledAtId").alias("enroled_at_id"),
        F.col("StartDate").alias("start_date"),
        end.alias("end_date"),
        codes.flag((F.col("StartDate") <= as_of) & (as_of <= end)).alias("is_open_on_as_of"),
    )


def year_level_labels(enrolments: DataFrame) -> DataFrame:
    """Report label of every (school type, school year) pair present on enrolments."""
    pairs = enrolments.select(F.col("SchoolType").alias("school_type"), F.col("SchoolYear").alias("school_year")).distinct()
    return pairs.select(
        "school_type",
        "school_year",
        codes.year_level_label("school_type", "school_year").alias("year_level"),
        codes.school_form_from_code("school_type").alias("school_form"),
    )


def headcount_by_school(enrolments: DataFrame, schools: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Persons whose latest enrolment is at each school, with the school's type and municipal flag."""
    latest = latest_enrolment(enrolments, settings)
    counts = latest.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("enrolled"), F.count(F.when(F.col("is_active") == 1, 1)).alias("active")
    )
    dims = schools.select(
        F.col("school_id").alias("_sid"), F.col("school_name"), F.col("school_type"), F.col("is_municipal").alias("_mun")
    )
    return counts.join(dims, F.col("school_id") == F.col("_sid"), "left").select(
        "school_id", "school_name", "school_type", F.coalesce("_mun", F.lit(0)).alias("is_municipal"),
        F.col("enrolled").cast("long"), F.col("active").cast("long"),
    )


def duplicate_civic_numbers(persons: DataFrame) -> DataFrame:
    """National ids (hyphens removed) held by more than one person row."""
    keyed = persons.where(F.col("CivicNo").isNotNull()).select(
        ids.strip_hyphens("CivicNo").alias("national_id"), "SourceId"
    )
    per_source = keyed.groupBy("national_id", "SourceId").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_source.groupBy("national_id").agg(
        F.sum("_n").alias("person_rows"), F.count("SourceId").alias("distinct_sources")
    )
    return grouped.where(F.col("person_rows") >= 2).select(
        "national_id",
        F.col("person_rows").cast("long"),
        F.col("distinct_sources").cast("long"),
        ids.is_temporary_id("national_id").alias("is_temporary"),
    )


def dense_national_ids(persons: DataFrame) -> DataFrame:
    """Distinct national ids numbered 1..n in binary order, with how many persons carry each."""
    per_id = persons.where(F.col("CivicNo").isNotNull()).groupBy(F.col("CivicNo").alias("national_id")).agg(
        F.count(F.lit(1)).alias("persons")
    )
    numbered = ranking.dense_ids(per_id, "national_id", "dense_id")
    return numbered.select("national_id", F.col("dense_id").cast("long"), F.col("persons").cast("long"))


STUDENT_COLUMNS = [
    "student_id", "national_id", "school_id", "is_active", "start_date", "end_date", "school_form",
    "school_form_code", "school_name", "year_level", "class_name", "given_name", "family_name", "birth_date",
    "birth_year", "sex", "age", "age_band", "is_after_school", "locality", "postcode", "is_id_error",
    "is_resident", "is_municipal", "updated_on",
]


def students(
    persons: DataFrame,
    addresses: DataFrame,
    enrolments: DataFrame,
    memberships: DataFrame,
    placements: DataFrame,
    placement_persons: DataFrame,
    schools: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The roster student model.

    Branch 1: every person, with the latest eligible enrolment, the current
    class and the after-school flag when there are any. Branch 2: open
    preschool placements (active, year level F, class = the placement
    group). Both are enriched with address, residency, municipal flag and
    age, and limited to ages under the limit.
    """
    latest = latest_enrolment(enrolments, settings)
    klass = current_class(memberships, settings).select(F.col("person_source_id").alias("_k_pid"), "class_name")
    fritids = after_school_persons(placements, placement_persons)
    municipal = schools.select(F.col("school_id").alias("_m_sid"), F.col("is_municipal").alias("_m_mun"))

    people = persons.select(
        F.col("SourceId").alias("student_id"),
        F.col("LocalId").alias("_local_id"),
        F.col("CivicNo").alias("national_id"),
        F.col("GivenName").alias("given_name"),
        F.col("FamilyName").alias("family_name"),
        F.col("BirthDate").alias("birth_date"),
        F.col("Sex").alias("_sex"),
    )
    enrol = latest.select(
        F.col("person_source_id").alias("_e_pid"),
        F.col("school_id"),
        F.col("start_date"),
        F.col("school_type").alias("school_form_code"),
        F.col("school_name"),
        F.col("school_year").alias("_year"),
        F.col("is_active").alias("_e_active"),
    )
    branch1 = people.join(enrol, F.col("student_id") == F.col("_e_pid"), "left")
    branch1 = branch1.join(klass, F.col("student_id") == F.col("_k_pid"), "left")
    branch1 = joins.exists_flag(branch1, F.col("_local_id"), fritids, "person_id", "is_after_school")
    branch1 = branch1.select(
        "student_id", "national_id", "school_id",
        F.when(F.col("_e_pid").isNotNull(), F.col("_e_active")).otherwise(F.lit(0)).alias("is_active"),
        "start_date",
        dates.open_end_date("start_date", F.lit(None).cast("date"), settings.open_end_sentinel).alias("end_date"),
        codes.school_form_from_code("school_form_code").alias("school_form"),
        "school_form_code", "school_name",
        codes.year_level_label("school_form_code", "_year").alias("year_level"),
        "class_name", "given_name", "family_name", "birth_date", "_sex", "is_after_school",
    )

    links = _preschool_links(placements, placement_persons)
    branch2 = links.join(people, F.col("_person_local") == F.col("_local_id")).select(
        "student_id", "national_id", "school_id",
        F.lit(1).alias("is_active"),
        "start_date",
        F.lit(settings.open_end_sentinel).alias("end_date"),
        F.lit("Förskola").alias("school_form"),
        F.lit("FS").alias("school_form_code"),
        "school_name",
        F.lit("F").alias("year_level"),
        F.col("group_name").alias("class_name"),
        "given_name", "family_name", "birth_date", "_sex",
        F.lit(0).alias("is_after_school"),
    )

    both = branch1.unionByName(branch2)
    addr = addresses.select(F.col("PersonSourceId").alias("_a_pid"), F.col("Locality"), F.col("PostalCode"))
    enriched = both.join(addr, F.col("student_id") == F.col("_a_pid"), "left")
    enriched = enriched.join(municipal, F.col("school_id") == F.col("_m_sid"), "left")
    age = dates.age_years("birth_date", settings.as_of)
    out = enriched.select(
        "student_id", "national_id", "school_id", "is_active", "start_date", "end_date", "school_form",
        "school_form_code", "school_name", "year_level", "class_name", "given_name", "family_name", "birth_date",
        F.year("birth_date").alias("birth_year"),
        codes.sex_label("_sex").alias("sex"),
        age.alias("age"),
        dates.age_band(age).alias("age_band"),
        "is_after_school",
        text.clean_title_case("Locality").alias("locality"),
        F.col("PostalCode").alias("postcode"),
        ids.is_temporary_id("national_id").alias("is_id_error"),
        codes.postcode_residency("PostalCode", settings.home_postcode_prefix, settings.home_postcodes).alias("is_resident"),
        F.coalesce(F.col("_m_mun"), F.lit(0)).alias("is_municipal"),
        F.lit(settings.as_of).alias("updated_on"),
    )
    return out.where(F.col("age") < settings.max_age).select(*STUDENT_COLUMNS)


DIM_STUDENT_COLUMNS = [
    "student_id", "school_id", "is_active", "school_form", "school_name", "year_level", "class_name",
    "birth_year", "sex", "age", "locality", "is_id_error", "is_resident", "is_municipal", "updated_on",
]


def dim_student(roster_students: DataFrame, admitted: DataFrame) -> DataFrame:
    """Roster students plus admitted upper-secondary students, without names or national ids.

    Admitted rows get ``is_id_error`` 0. No deduplication across the two sources.
    """
    first = roster_students.select(*DIM_STUDENT_COLUMNS)
    second = admitted.withColumn("is_id_error", F.lit(0)).select(*DIM_STUDENT_COLUMNS)
    return first.unionByName(second)


def students_by_form_and_year(dim: DataFrame) -> DataFrame:
    """Distinct students, residents and students in municipal schools per school form and year level."""
    counts = aggregates.distinct_counts(
        dim, ["school_form", "year_level"], "student_id",
        {"resident_students": F.col("is_resident") == 1, "municipal_students": F.col("is_municipal") == 1},
    )
    return counts.select(
        "school_form", "year_level",
        *[F.col(c).cast("long").alias(c) for c in ("students", "resident_students", "municipal_students")],
    )

"""Student-admin jobs: the roster from the admin extracts and its dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import admin, admissions, quality
from ..session import table_path
from ..settings import DEFAULT, Settings
from ..sources import landed_files, sinks
from ..tables import Tables
from .sql_parts import AS_OF, ADMISSION_EVENTS_CTE, admitted_select, fold, id_sex, title_case

# Reference statements over the raw tables plus the landed admin extracts,
# registered as a view named ``admin_extract_rows`` (the landed table).


def _roster_sql(truncate: bool) -> str:
    def cut(expr: str, n: int) -> str:
        return f"left({expr}, {n})" if truncate else expr

    school_form = (
        "case when kind = 'children' then 'Förskola' when skolform ilike 'gymnasie%' then 'Gymnasieskola' "
        f"when {fold('skolform')} = 'anpassad grundskola' then 'Grundskola anpassad' else skolform end"
    )
    provider = (
        "case when kind = 'children' then intern_extern "
        f"when {fold('skola')} = 'skolpliktsbevakning' then 'Intern' else intern_extern end"
    )
    keep = (
        "national_id not ilike '%tf%' and rtrim(school_form) <> ''" if truncate
        else "national_id is not null and national_id not ilike '%tf%' and school_form is not null"
    )
    return f"""
with stacked as (
    select personnummer as national_id, folkbokf_ringskommun as municipality, kull, {school_form} as school_form,
        case when kind = 'children' then f_rskola else skola end as school_name,
        case when kind = 'children' then avdelning else klass end as class_name, postort, {provider} as provider
    from admin_extract_rows
),
kept as (
    select {cut('national_id', 32)} as national_id, {cut('municipality', 64)} as municipality,
        case when trim(kull) = '' then 0 else try_cast(kull as int) end as cohort, school_form,
        {cut('school_name', 64)} as school_name, {cut('class_name', 32)} as class_name,
        {cut(title_case('postort'), 32)} as locality, {cut('provider', 16)} as provider
    from stacked where {keep}
)
select national_id, municipality, cohort, school_form, school_name, class_name, locality, provider,
    {id_sex('national_id')} as sex, 1 as is_active,
    case when municipality is null then -1 when {fold('municipality')} = 'vinterö' then 1 else 0 end as is_resident,
    case when {fold('provider')} = 'intern' then 1 when {fold('provider')} = 'extern' then 0 else -1 end as is_municipal,
    {AS_OF} as updated_on
from kept"""


ADMIN_ROSTER_SQL = _roster_sql(truncate=True)
LEGACY_ADMIN_ROSTER_SQL = _roster_sql(truncate=False)


def _dim_sql(school_form: str) -> str:
    return f"""with {ADMISSION_EVENTS_CTE},
roster as ({ADMIN_ROSTER_SQL}),
admitted as ({admitted_select("rid", school_form, False)}),
stacked as (
    select national_id, cohort, school_form, school_name, class_name, locality, sex, is_resident, is_municipal,
        updated_on from roster
    union all
    select national_id, birth_year, school_form, school_name, class_name, locality, sex, is_resident, is_municipal,
        cast(null as date) from admitted
)
select dense_rank() over (order by national_id asc nulls first) as student_id, cohort, school_form, school_name,
    class_name, locality, sex, is_resident, is_municipal, updated_on
from stacked"""


DIM_STUDENT_ADMIN_SQL = _dim_sql("'Gymnasieskola'")
LEGACY_DIM_STUDENT_ADMIN_SQL = _dim_sql("form_label")

CROSS_SOURCE_PERSONS_SQL = """
with ids as (
    select rtrim(replace(CivicNo, '-', '')) as national_id, 'roster' as src from persons
    union all select rtrim(replace(personnummer, '-', '')), 'admin' from admin_extract_rows
    union all select rtrim(replace(elev.person.personnummer, '-', '')), 'admissions' from admission_events
),
flags as (
    select national_id, max(case when src = 'roster' then 1 else 0 end) as in_roster,
        max(case when src = 'admin' then 1 else 0 end) as in_admin,
        max(case when src = 'admissions' then 1 else 0 end) as in_admissions
    from ids where national_id is not null and national_id <> '' group by national_id
)
select *, in_roster + in_admin + in_admissions as sources from flags"""


def admin_rows(t: Tables) -> DataFrame:
    """Well-formed rows of both admin extracts, parsed from the landed files."""
    return landed_files.admin_extract_rows(t.export_files)


def admin_roster(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The student-admin roster: children and students, normalised, flagged and filtered."""
    return admin.admin_roster(admin_rows(Tables(spark, source_dir)), settings)


def legacy_admin_roster(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Old form of the roster: no truncation, blank school forms kept."""
    return admin.legacy_admin_roster(admin_rows(Tables(spark, source_dir)), settings)


def dim_student_admin_frame(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    return admin.dim_student_admin(
        admin.admin_roster(admin_rows(t), settings),
        admissions.admitted_students(t.admission_events, settings, numbered=False),
    )


def student_admin_rows_frame(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """The dimension's rows before numbering, one student per national id, for counting."""
    rows = admin.student_admin_rows(
        admin.admin_roster(admin_rows(t), settings),
        admissions.admitted_students(t.admission_events, settings, numbered=False),
    )
    return rows.withColumnRenamed("national_id", "student_id")


def dim_student_admin(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Publish the student-admin dimension, replacing the stored table; return it as stored."""
    built = dim_student_admin_frame(Tables(spark, source_dir), settings)
    return sinks.replace_table(built, table_path(spark, "gold", "dim_student_admin"))


def legacy_dim_student_admin(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Old student-admin dimension: admin roster plus legacy admitted students, dense ids over both."""
    t = Tables(spark, source_dir)
    return admin.dim_student_admin(
        admin.admin_roster(admin_rows(t), settings),
        admissions.legacy_admitted_students(t.admission_events, settings, numbered=False),
    )


def cross_source_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources (roster, admin extracts, admission events) know each national id."""
    t = Tables(spark, source_dir)
    return quality.cross_source_persons(t.persons, admin_rows(t), t.admission_events)

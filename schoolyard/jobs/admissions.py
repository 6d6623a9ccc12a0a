"""Admission jobs: admitted students, leavers, school-form labels and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import admissions
from ..settings import DEFAULT, Settings
from ..tables import Tables
from .sql_parts import ADMISSION_EVENTS_CTE, CURRENT_YEAR_EVENTS_CTE, admitted_select, fold

ADMITTED_STUDENTS_SQL = f"""with {ADMISSION_EVENTS_CTE}
{admitted_select("cast(rid as varchar)", "'Gymnasieskola'", True)}"""

LEGACY_ADMITTED_STUDENTS_SQL = f"""with {ADMISSION_EVENTS_CTE}
{admitted_select("rid", "form_label", False)}"""

ADMISSION_LEAVERS_SQL = f"""with {ADMISSION_EVENTS_CTE},
later_exits as (
    select l.pnr, l.namn, l.ts as admitted_at, e.ts as left_at, e.handelsenamn as exit_type,
        row_number() over (partition by l.pnr order by e.ts, case when e.kind = 'avbrott' then 0 else 1 end,
            e.handelsenamn, e.sourceordinal) as rn
    from latest_adm l join ex e on e.pnr = l.pnr and e.school_key = l.school_key and e.ts > l.ts
)
select pnr as national_id, namn as school_name, admitted_at, left_at, exit_type from later_exits where rn = 1"""

ADMITTED_BY_SCHOOL_SQL = f"""with {ADMISSION_EVENTS_CTE},
a as ({admitted_select("rid", "form_label", False)})
select school_id, school_name, school_form, is_municipal, count(*) as admitted_students
from a group by school_id, school_name, school_form, is_municipal"""

_FORMS = "list_sort(list_filter(elev.skola.skolformer, lambda x: x is not null))"

ADMISSION_SCHOOL_FORM_LABELS_SQL = f"""
select sourceordinal, case when len({_FORMS}) > 0 then array_to_string({_FORMS}, ', ') end as forms,
    case when array_to_string({_FORMS}, ', ') = 'GY, GYAN' then 'Gymnasieskola anpassad' else 'Gymnasieskola' end
        as school_form
from admission_events"""

ADMISSION_FLOWS_BY_SCHOOL_SQL = f"""with {CURRENT_YEAR_EVENTS_CTE}
select elev.skola.namn as school_name, cast(date_trunc('month', handelsedatum) as date) as month,
    count(case when {fold('handelsenamn')} = 'antagen' then 1 end) as admitted,
    count(case when {fold('handelsenamn')} = 'avbrott' then 1 end) as dropped_out,
    count(case when {fold('handelsenamn')} = 'examen' then 1 end) as graduated,
    count(distinct elev.person.personnummer) as persons
from cur_events where {fold('handelsenamn')} in ('antagen', 'avbrott', 'examen')
group by all"""


def admitted_students(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Students currently admitted to upper secondary school, one row per person."""
    return admissions.admitted_students(Tables(spark, source_dir).admission_events, settings)


def legacy_admitted_students(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Old form of the admitted students: numeric id and the adapted school form shown."""
    return admissions.legacy_admitted_students(Tables(spark, source_dir).admission_events, settings)


def admission_leavers(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Latest admissions cancelled by a later exit at the same school."""
    return admissions.admission_leavers(Tables(spark, source_dir).admission_events, settings)


def admission_school_form_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event's school forms as one sorted text, and the adapted-school label."""
    return admissions.admission_school_form_labels(Tables(spark, source_dir).admission_events)


def admission_flows_by_school(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Admissions, drop-outs and graduations per school and month of the academic year."""
    return admissions.admission_flows_by_school(Tables(spark, source_dir).admission_events, settings)


def admitted_by_school(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Currently admitted students per upper-secondary school and school form (adapted form shown)."""
    admitted = admissions.legacy_admitted_students(Tables(spark, source_dir).admission_events, settings)
    return admissions.admitted_by_school(admitted)

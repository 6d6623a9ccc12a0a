"""Admission models: who is currently admitted to upper secondary school.

The admission export is an event log (admitted, dropped out, graduated,
...). A person counts as admitted through their latest admission after the
cutoff, unless they later left or graduated from that same school.

The logic is two aggregations, both with map-side partial aggregation:

1. per (person, school): the latest admission there and the latest exit
   there (:func:`person_school_state`);
2. per person: the latest admission over all schools, carrying the latest
   exit at that school (:func:`latest_admissions`).

The same state is what the streaming job keeps, so batch and stream agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates, ids, text
from ..operators import aggregates, ranking
from ..settings import DEFAULT, Settings
from ..sources import nested_export

ADMITTED = "Antagen"
EXIT_TYPES = ("Avbrott", "Examen")

ADMITTED_COLUMNS = [
    "student_id", "national_id", "school_id", "start_date", "birth_year", "sex", "age", "school_form",
    "school_name", "year_level", "class_name", "postcode", "locality", "is_active", "is_resident",
    "is_municipal", "is_latest", "has_left", "updated_on",
]
LEGACY_ADMITTED_COLUMNS = [c for c in ADMITTED_COLUMNS if c not in ("is_latest", "has_left")]

_ADMISSION_FIELDS = ["ts", "sourceordinal", "namn", "cs_nkod", "arskurs", "studievagkod", "postnummer", "ort", "form_label"]


def prepare_events(events: DataFrame) -> DataFrame:
    """Admissions and exits with a parsed time, one row per event."""
    ts = dates.parse_event_time("handelsedatum")
    forms = aggregates.sorted_string_list(F.col("elev.skola.skolformer"))
    prepared = events.select(
        F.col("sourceordinal"),
        text.fold("handelsenamn").alias("event_type"),
        F.col("handelsenamn"),
        ts.alias("ts"),
        F.col("elev.person.personnummer").alias("personnummer"),
        F.col("elev.skola.namn").alias("namn"),
        text.fold(F.col("elev.skola.namn")).alias("school_key"),
        F.col("elev.skola.cs_nkod").alias("cs_nkod"),
        F.col("elev.arskurs").alias("arskurs"),
        F.col("elev.studievagkod").alias("studievagkod"),
        F.col("elev.person.folkbokforingsadress.postnummer").alias("postnummer"),
        F.col("elev.person.folkbokforingsadress.ort").alias("ort"),
        F.when(forms == "GY, GYAN", F.lit("Gymnasieskola anpassad")).otherwise(F.lit("Gymnasieskola")).alias("form_label"),
    )
    relevant = F.col("event_type").isin(ADMITTED.lower(), *[t.lower() for t in EXIT_TYPES])
    return prepared.where(relevant & F.col("personnummer").isNotNull() & F.col("ts").isNotNull())


def after_cutoff(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw events that can lie after the admission cutoff.

    ISO times sort as text, so this filter reaches the Parquet scan and skips row groups.
    Times written otherwise cannot be parsed and count for nothing.
    """
    return events.where(F.col("handelsedatum") >= F.lit(settings.admission_cutoff.isoformat()))


def person_school_state(prepared: DataFrame) -> DataFrame:
    """Per (person, school): the latest admission there and the latest exit there."""
    is_admission = F.col("event_type") == ADMITTED.lower()
    is_exit = (F.col("event_type") != ADMITTED.lower()) & F.col("school_key").isNotNull()
    return prepared.groupBy("personnummer", "school_key").agg(
        F.max(F.when(is_admission, F.struct(*[F.col(c) for c in _ADMISSION_FIELDS]))).alias("admission"),
        F.max(F.when(is_exit, F.col("ts"))).alias("exit_ts"),
    )


def latest_admissions(state: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per person: the latest admission after the cutoff (ties: highest event number) and whether it was left.

    The state holds maxima over all events. A maximum after the cutoff is also the maximum of
    the events after it, so one state answers for any cutoff.

    ``has_left`` is 1 when the same person has an exit at the same school
    strictly later than that admission (an exit at the same instant does
    not count). No earlier admission takes its place.
    """
    admitted = state.where(F.to_date("admission.ts") > F.lit(settings.admission_cutoff)).select(
        "personnummer", "school_key", "exit_ts", *[F.col(f"admission.{c}").alias(c) for c in _ADMISSION_FIELDS]
    )
    best = ranking.latest_per_key(
        admitted, ["personnummer"], [F.col("ts"), F.col("sourceordinal")],
        ["ts", "sourceordinal", "school_key", "exit_ts", *_ADMISSION_FIELDS[2:]],
    )
    return best.withColumn("has_left", F.when(F.col("exit_ts") > F.col("ts"), 1).otherwise(0))


def finish_admitted(latest: DataFrame, settings: Settings = DEFAULT, legacy: bool = False,
                    numbered: bool = True, numbering: Callable[..., DataFrame] = ranking.dense_ids) -> DataFrame:
    """Number all admitted persons, drop those who left, and derive the output columns.

    Ids are assigned before leavers are removed, so they have gaps. Without ``numbered`` they
    are NULL, which saves a pass over all persons where only national ids are used.
    """
    if numbered:
        numbered = numbering(latest, "personnummer", "dense_id")
    else:
        numbered = latest.withColumn("dense_id", F.lit(None).cast("long"))
    kept = numbered.where(F.col("has_left") == 0)
    birth = ids.birth_date_from_id("personnummer")
    out = kept.select(
        (F.col("dense_id").cast("long") if legacy else F.col("dense_id").cast("string")).alias("student_id"),
        F.col("personnummer").alias("national_id"),
        F.col("cs_nkod").alias("school_id"),
        F.to_date("ts").alias("start_date"),
        ids.birth_year_from_id("personnummer").alias("birth_year"),
        ids.sex_from_id("personnummer").alias("sex"),
        dates.age_years(birth, settings.as_of).alias("age"),
        (F.col("form_label") if legacy else F.lit("Gymnasieskola")).alias("school_form"),
        F.col("namn").alias("school_name"),
        F.concat(F.lit("G "), F.col("arskurs")).alias("year_level"),
        F.col("studievagkod").alias("class_name"),
        F.col("postnummer").alias("postcode"),
        text.clean_title_case("ort").alias("locality"),
        F.lit(1).alias("is_active"),
        F.lit(1).alias("is_resident"),
        F.when(text.folded_equals("namn", settings.home_upper_secondary_school), 1).otherwise(0).alias("is_municipal"),
        F.lit(1).alias("is_latest"),
        F.lit(0).alias("has_left"),
        F.lit(settings.as_of).alias("updated_on"),
    )
    return out.select(*(LEGACY_ADMITTED_COLUMNS if legacy else ADMITTED_COLUMNS))


def _latest(events: DataFrame, settings: Settings) -> DataFrame:
    return latest_admissions(person_school_state(prepare_events(after_cutoff(events, settings))), settings)


def admitted_students(events: DataFrame, settings: Settings = DEFAULT, numbered: bool = True,
                      numbering: Callable[..., DataFrame] = ranking.dense_ids) -> DataFrame:
    """Students currently admitted to upper secondary school, one row per person.

    ``numbering`` stores the persons to number them; pass ``ranking.dense_ids_by_prefix`` for a view.
    """
    return finish_admitted(_latest(events, settings), settings, numbered=numbered, numbering=numbering)


def legacy_admitted_students(events: DataFrame, settings: Settings = DEFAULT, numbered: bool = True) -> DataFrame:
    """Old form of the admitted students: numeric id, adapted school form shown."""
    return finish_admitted(_latest(events, settings), settings, legacy=True, numbered=numbered)


def admission_leavers(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest admissions cancelled by a later exit at the same school, with the first such exit."""
    prepared = prepare_events(after_cutoff(events, settings))
    latest = latest_admissions(person_school_state(prepared), settings).where(F.col("has_left") == 1)
    exits = prepared.where(F.col("event_type") != ADMITTED.lower()).select(
        F.col("personnummer").alias("_x_pid"),
        F.col("school_key").alias("_x_school"),
        F.col("ts").alias("_x_ts"),
        F.col("event_type").alias("_x_type"),
        F.col("sourceordinal").alias("_x_ord"),
        F.col("handelsenamn").alias("_x_name"),
    )
    joined = latest.join(
        exits,
        (F.col("personnummer") == F.col("_x_pid")) & (F.col("school_key") == F.col("_x_school")) & (F.col("_x_ts") > F.col("ts")),
        "inner",
    )
    first_exit = joined.groupBy("personnummer", "namn", "ts").agg(
        F.min(F.struct("_x_ts", "_x_type", "_x_ord", "_x_name")).alias("_exit")
    )
    return first_exit.select(
        F.col("personnummer").alias("national_id"),
        F.col("namn").alias("school_name"),
        F.col("ts").alias("admitted_at"),
        F.col("_exit._x_ts").alias("left_at"),
        F.col("_exit._x_name").alias("exit_type"),
    )


def admission_school_form_labels(events: DataFrame) -> DataFrame:
    """Each event's school forms joined in sorted order, and the adapted-school label."""
    forms = aggregates.sorted_string_list(F.col("elev.skola.skolformer"))
    return events.select(
        "sourceordinal",
        forms.alias("forms"),
        F.when(forms == "GY, GYAN", F.lit("Gymnasieskola anpassad")).otherwise(F.lit("Gymnasieskola")).alias("school_form"),
    )


def admission_flows_by_school(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Admissions, drop-outs and graduations per school and month of the academic year."""
    flat = nested_export.flatten_admission_events(events, settings.as_of)
    kind = text.fold("handelsenamn")
    flows = flat.where(kind.isin("antagen", "avbrott", "examen")).select(
        F.col("elev__skola__namn").alias("school_name"),
        F.trunc(F.to_date("handelsedatum"), "month").alias("month"),
        kind.alias("_kind"),
        F.col("elev__person__personnummer").alias("_pid"),
    )
    per_person = flows.groupBy("school_name", "month", "_pid").agg(
        F.count(F.when(F.col("_kind") == "antagen", 1)).alias("_a"),
        F.count(F.when(F.col("_kind") == "avbrott", 1)).alias("_d"),
        F.count(F.when(F.col("_kind") == "examen", 1)).alias("_g"),
    )
    return per_person.groupBy("school_name", "month").agg(
        F.sum("_a").cast("long").alias("admitted"),
        F.sum("_d").cast("long").alias("dropped_out"),
        F.sum("_g").cast("long").alias("graduated"),
        F.count("_pid").cast("long").alias("persons"),
    )


def admitted_by_school(admitted: DataFrame) -> DataFrame:
    """Currently admitted students per school and school form (admitted rows are one per person).

    A plain grouped count: Spark counts map-side first, so a school holding
    most admissions is reduced before the shuffle.
    """
    return admitted.groupBy("school_id", "school_name", "school_form", "is_municipal").agg(
        F.count(F.lit(1)).alias("admitted_students")
    )

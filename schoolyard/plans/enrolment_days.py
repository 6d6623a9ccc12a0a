"""Days of enrolment: how many students a school had on any day, and who was enrolled at two schools at once.

Both work on periods, never on one row per student and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..settings import DEFAULT, Settings


def enrolled_periods(enrolments: DataFrame, settings: Settings = DEFAULT, until: dt.date | None = None) -> DataFrame:
    """Unbroken periods of each person at each school: ``person_source_id``, ``school_id``, ``from_day``, ``to_day``.

    Both days are included; an open end becomes the sentinel date. Overlapping and adjoining enrolments are one
    period. Cancelled enrolments, those without a school year or name and those at the excluded school don't count,
    nor do days after ``until``.
    """
    last = F.coalesce("EndDate", F.lit(settings.open_end_sentinel))
    days = enrolments.where(
        F.col("EnroledAtDisplayName").isNotNull() & ~text.folded_equals("EnroledAtDisplayName", settings.excluded_enrolment_school)
        & F.col("SchoolYear").isNotNull() & (F.coalesce("Cancelled", F.lit(0)) == 0)
    ).select(
        F.col("PersonSourceId").alias("person_source_id"), text.fold("EnroledAtId").alias("school_id"),
        F.col("StartDate").alias("from_day"), (F.least(last, F.lit(until)) if until else last).alias("to_day"),
    ).where("from_day <= to_day").distinct()
    earlier = Window.partitionBy("person_source_id", "school_id").orderBy("from_day", "to_day")
    reached = F.max("to_day").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("from_day") <= F.date_add(reached, 1), 0).otherwise(1)
    return (days.withColumn("opens", opens).withColumn("period", F.sum("opens").over(earlier))
            .groupBy("person_source_id", "school_id", "period").agg(F.min("from_day").alias("from_day"), F.max("to_day").alias("to_day"))
            .drop("period"))


def headcount_history(enrolments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Students of each school on every day, a row per longest run of days with the same number above 0.

    Each period adds one student on its first day and takes one away after its last. These changes are summed
    per school and day first, so a school's running sum passes over days, however many students it has.
    """
    periods = enrolled_periods(enrolments, settings)
    changes = periods.select("school_id", F.explode(F.array(
        F.struct(F.col("from_day").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("to_day", 1).alias("day"), F.lit(-1).alias("change")))).alias("e")).groupBy("school_id", "e.day").agg(
        F.sum("e.change").alias("change")).where("change <> 0")
    by_day = Window.partitionBy("school_id").orderBy("day")
    return changes.select(
        "school_id", F.col("day").alias("from_day"), F.date_sub(F.lead("day").over(by_day), 1).alias("to_day"),
        F.sum("change").over(by_day).alias("students")).where("students > 0")


def double_enrolments(enrolments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Persons enrolled at two schools on the same days up to the reference day, one row per pair of schools."""
    periods = enrolled_periods(enrolments, settings, until=settings.as_of)
    first, second = (periods.select("person_source_id", *[F.col(c).alias(f"{c}_{i}") for c in ("school_id", "from_day", "to_day")]) for i in (1, 2))
    shared = first.join(second, "person_source_id").where("school_id_1 < school_id_2").select(
        "person_source_id", "school_id_1", "school_id_2",
        F.greatest("from_day_1", "from_day_2").alias("from_day"), F.least("to_day_1", "to_day_2").alias("to_day")).where("from_day <= to_day")
    # Periods at one school never meet, so no shared day counts twice.
    return shared.groupBy("person_source_id", "school_id_1", "school_id_2").agg(
        F.min("from_day").alias("first_day"), F.max("to_day").alias("last_day"),
        F.sum(F.date_diff("to_day", "from_day") + 1).alias("overlap_days"))

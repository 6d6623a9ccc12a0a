"""Grade models and reports over the old system's grade export.

The grade export is the largest table. Every job here reads it once,
projects only the columns it needs (pruned in the Parquet scan) and joins it
only to small lookups (subjects, legacy schools, the school dimension, which
Spark broadcasts from their measured size) or, for the student match, to a
narrow key table. Distinct counts are two-level aggregations, so a school
holding a large share of all rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes, dates, ids, text
from ..operators import aggregates
from ..settings import DEFAULT, Settings

FACT_COLUMNS = [
    "grade_row_id", "school_id", "student_id", "academic_year", "term_label", "term", "year_level", "subject",
    "subject_code", "grade", "grade_date", "is_final", "is_active", "is_core", "is_fail", "is_pass",
    "is_missing", "is_grade_3",
]
LEGACY_COLUMNS = [
    "org_id", "student_id", "academic_year", "term_label", "term", "year_level", "subject", "subject_code",
    "grade", "grade_date", "is_final", "is_active", "is_core", "is_fail", "is_pass", "is_missing",
    "is_grade_3", "updated_on",
]


# Tasks that rows without a social number are spread over in the student match.
BLANK_ID_PARTS = 64


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: equal exactly for equal rows, NULLs and column borders included."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-"))
             for c in (F.col(f"`{name}`").cast("string") for name in df.columns)]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def recent_grades(grades: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Grades from the first reported academic year on (``archive`` ``23/24`` and later)."""
    return grades.where(codes.academic_year_number("archive") > settings.first_grade_year_after)


def with_subject(grades: DataFrame, subjects: DataFrame, bounded: bool = False) -> DataFrame:
    """Add ``subject``, ``subject_code`` and ``uses_specialization``.

    ``bounded`` cuts the name to 64 and the code to 32 characters, as the old models did.

    A non-blank specialisation id that names a subject wins over the base
    subject, column by column; unknown ids give NULL from that side.
    """
    base = subjects.select(
        text.fold("gradesubjectid").alias("_s_id"), F.col("description").alias("_s_desc"), F.col("name").alias("_s_name")
    )
    spec = subjects.select(
        text.fold("gradesubjectid").alias("_m_id"), F.col("description").alias("_m_desc"), F.col("name").alias("_m_name")
    )
    joined = grades.join(base, text.fold("gradesubjectid") == F.col("_s_id"), "left").join(
        spec, (text.fold("specializationid") == F.col("_m_id")) & (text.fold("specializationid") != ""), "left"
    )
    subject, code = F.coalesce("_m_desc", "_s_desc"), F.coalesce("_m_name", "_s_name")
    return joined.withColumns({
        "subject": text.bounded_string(subject, 64) if bounded else subject,
        "subject_code": text.bounded_string(code, 32) if bounded else code,
        "uses_specialization": codes.flag(F.col("_m_id").isNotNull()),
    }).drop("_s_id", "_s_desc", "_s_name", "_m_id", "_m_desc", "_m_name")


def subject_resolution(grades: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subject name and code per distinct (subject id, specialisation id) pair of the export."""
    pairs = grades.select("gradesubjectid", "specializationid").distinct()
    return with_subject(pairs, subjects, bounded=True).select(
        "gradesubjectid", "specializationid", "subject", "subject_code", "uses_specialization"
    )


def _year6_override(legacy_name: Column, year: Column, pairs) -> Column:
    expr = None
    for school, value in pairs:
        cond = text.folded_equals(year, "6") & text.folded_equals(legacy_name, school)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def _flags(grade: str = "grade", subject: str = "gradesubject", settings: Settings = DEFAULT) -> dict[str, Column]:
    return codes.grade_flags(grade, subject, settings.core_subjects)


def grades_model(
    grades: DataFrame,
    subjects: DataFrame,
    legacy_schools: DataFrame,
    schools: DataFrame,
    roster_students: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Grades with subject, current school id and roster student resolved.

    One output row per matching roster student row (students are not
    unique), or one row with a NULL student when none matches.
    """
    recent = recent_grades(grades, settings)
    with_subj = with_subject(recent, subjects)
    legacy = legacy_schools.select(text.fold("orgid").alias("_l_org"), F.col("name").alias("_l_name"))
    dims = schools.select(text.fold("school_name").alias("_d_name"), F.col("school_id").alias("_d_id"))
    located = with_subj.join(legacy, text.fold("orgid") == F.col("_l_org"), "left").join(
        dims, text.fold("_l_name") == F.col("_d_name"), "left"
    )
    override = _year6_override(F.col("_l_name"), F.col("year"), settings.year6_override_ids)
    flags = _flags(settings=settings)
    rows = located.select(
        codes.grade_row_key(*codes.GRADE_KEY_COLUMNS).alias("grade_row_id"),
        F.coalesce(override, F.col("_d_id")).alias("school_id"),
        text.fold(ids.id_key_from_short("socialnumber")).alias("_student_key"),
        F.col("archive").alias("academic_year"),
        codes.term_label("term", "archive").alias("term_label"),
        F.col("term"),
        F.col("year").alias("year_level"),
        "subject",
        "subject_code",
        F.col("grade"),
        dates.text_to_date("gradedate").alias("grade_date"),
        dates.text_to_int("finalgrade").alias("is_final"),
        dates.text_to_int("active").alias("is_active"),
        *[flags[n].alias(n) for n in ("is_core", "is_fail", "is_pass", "is_missing", "is_grade_3")],
    )
    keys = roster_students.where(F.col("national_id").isNotNull()).select(
        text.fold("national_id").alias("_s_key"), F.col("student_id")
    )
    # Rows with a blank social number all have the bare century as their key. They
    # carry a random number beside it, so they spread over tasks; the few students
    # with such an id are repeated once per number.
    blank = F.col("_student_key") == ids.id_key_from_short(F.lit(""))
    rows = rows.withColumn("_salt", F.when(blank, F.pmod(F.xxhash64("grade_row_id", "school_id"), F.lit(BLANK_ID_PARTS)).cast("int")).otherwise(0))
    every = F.sequence(F.lit(0), F.when(F.col("_s_key") == ids.id_key_from_short(F.lit("")), BLANK_ID_PARTS - 1).otherwise(0))
    matched = rows.join(keys.withColumn("_s_salt", F.explode(every)),
                        (F.col("_student_key") == F.col("_s_key")) & (F.col("_salt") == F.col("_s_salt")), "left")
    return matched.select(*FACT_COLUMNS)


def legacy_grades(grades: DataFrame, subjects: DataFrame, legacy_schools: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Old grade model on source ids, with the year-6 override to the F-6 school numbers."""
    recent = recent_grades(grades, settings)
    with_subj = with_subject(recent, subjects, bounded=True)
    legacy = legacy_schools.select(text.fold("orgid").alias("_l_org"), F.col("name").alias("_l_name"))
    located = with_subj.join(legacy, text.fold("orgid") == F.col("_l_org"), "left")
    override = _year6_override(F.col("_l_name"), F.col("year"), settings.year6_override_orgids)
    flags = _flags(settings=settings)
    return located.select(
        F.coalesce(override, F.col("orgid")).alias("org_id"),
        F.col("studentid").alias("student_id"),
        F.col("archive").alias("academic_year"),
        codes.term_label("term", "archive").alias("term_label"),
        "term",
        F.col("year").alias("year_level"),
        "subject",
        "subject_code",
        "grade",
        F.col("gradedate").alias("grade_date"),
        F.col("finalgrade").alias("is_final"),
        F.col("active").alias("is_active"),
        *[flags[n].alias(n) for n in ("is_core", "is_fail", "is_pass", "is_missing", "is_grade_3")],
        F.lit(settings.as_of).alias("updated_on"),
    )


def leaver_destinations(grades: DataFrame, legacy_schools: DataFrame, admitted: DataFrame) -> DataFrame:
    """Where the year-9 leavers of each school and academic year are admitted now, with their share of all leavers.

    A leaver has a final grade in year 9. Admitted students are found by any national id that the export
    holds for the leaver; of several, the smallest id counts. Leavers admitted nowhere have a NULL destination.
    """
    final = text.folded_equals("year", "9") & text.folded_equals("finalgrade", "1")
    leavers = grades.where(final).select("archive", "orgid", "studentid").distinct()
    numbers = grades.where(F.col("socialnumber").isNotNull()).select("studentid", ids.id_key_from_short("socialnumber").alias("national_id")).distinct()
    found = numbers.join(admitted.select("national_id", "school_name"), "national_id").groupBy("studentid").agg(
        F.min(F.struct("national_id", "school_name")).alias("first"))
    counts = leavers.join(found, "studentid", "left").groupBy("archive", "orgid", F.col("first.school_name").alias("admitted_school_name")).agg(
        F.count(F.lit(1)).alias("students"))
    share = F.col("students") / F.sum("students").over(Window.partitionBy("archive", "orgid"))
    return counts.withColumn("share", share).join(legacy_schools.select("orgid", F.col("name").alias("left_school_name")), "orgid", "left").select(
        "archive", "orgid", "admitted_school_name", "left_school_name", "students", "share")


def term_labels(grades: DataFrame) -> DataFrame:
    """Report label of every (term, academic year) pair of the export."""
    pairs = grades.select("term", "archive").distinct()
    return pairs.select("term", "archive", codes.term_label("term", "archive").alias("term_label"))


def grade_row_key_collisions(grades: DataFrame) -> DataFrame:
    """Row keys produced by more than one grade row, with how many distinct rows produce each."""
    key = codes.grade_row_key(*codes.GRADE_KEY_COLUMNS)
    # Count each distinct row once per key. Only the row's digest is shuffled, and
    # grouping by (key, digest) first spreads a hot key over tasks.
    per_row = grades.groupBy(key.alias("grade_row_id"), row_digest(grades).alias("_row")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_key = per_row.groupBy("grade_row_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") >= 2).select(
        "grade_row_id", F.col("rows").cast("long"), F.col("distinct_rows").cast("long")
    )


def grade_student_match(grades: DataFrame, persons: DataFrame) -> DataFrame:
    """Per academic year: grade rows matched to a person through the rebuilt national id.

    Rows are first counted per (year, key), which also folds a very common
    key (a blank id) into one row per map task, and only those pairs are
    joined to the distinct person ids.
    """
    per_key = grades.groupBy("archive", ids.id_key_from_short("socialnumber").alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    known = persons.where(F.col("CivicNo").isNotNull()).select(F.col("CivicNo").alias("_civic")).distinct()
    joined = per_key.join(known, F.col("_key") == F.col("_civic"), "left")
    matched = F.col("_civic").isNotNull()
    out = joined.groupBy("archive").agg(
        F.sum("_rows").alias("grade_rows"),
        F.sum(F.when(matched, F.col("_rows")).otherwise(0)).alias("matched_rows"),
        F.count(F.when(matched, F.lit(1))).alias("matched_students"),
    )
    return out.select(
        "archive",
        F.col("grade_rows").cast("long"),
        F.col("matched_rows").cast("long"),
        (F.col("grade_rows") - F.col("matched_rows")).cast("long").alias("unmatched_rows"),
        F.col("matched_students").cast("long"),
    )


def grade_distribution(grades: DataFrame) -> DataFrame:
    """Grade rows and distinct students per (academic year, term, subject, grade) as written."""
    by = ["archive", "term", "gradesubject", "grade"]
    per_student = grades.groupBy(*by, "studentid").agg(F.count(F.lit(1)).alias("_n"))
    out = per_student.groupBy(*by).agg(F.sum("_n").alias("grade_rows"), F.count("studentid").alias("distinct_students"))
    return out.select(*by, F.col("grade_rows").cast("long"), F.col("distinct_students").cast("long"))


def approx_students_per_school_year(grades: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate distinct students and exact rows per (school, academic year).

    The sketch keeps the values themselves while there are few, so small groups are exact.
    """
    sketch = F.hll_sketch_agg("studentid", settings.sketch_log2_size)
    return grades.groupBy("orgid", "archive").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_students"),
        F.count(F.lit(1)).cast("long").alias("grade_rows"),
    )


def pass_rate_by_school_year(grades: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Share of graded students passing per legacy school and academic year, from the raw export."""
    recent = recent_grades(grades, settings)
    fails = text.folded_in("grade", ("F", "Saknas"))
    counts = aggregates.distinct_counts(
        recent, ["orgid", "archive"], "studentid",
        {"passing_students": ~F.coalesce(fails, F.lit(False)), "failing_students": F.coalesce(fails, F.lit(False))},
    )
    return counts.select(
        "orgid", "archive",
        F.col("students").cast("long"),
        F.col("passing_students").cast("long"),
        F.col("failing_students").cast("long"),
        aggregates.ratio("passing_students", "students").alias("pass_rate"),
    )


GRADE_CHECKS: tuple[str, ...] = (
    "unknown_school", "unknown_subject", "unknown_specialization", "bad_archive", "bad_term", "bad_grade",
    "bad_date", "duplicate_row",
)
VALID_GRADES: tuple[str, ...] = ("A", "B", "C", "D", "E", "F", "Saknas")


def repeated_hashes(grades: DataFrame) -> DataFrame:
    """Hashes (``_hash``) that several rows have: those of all repeated rows. Only hashes are shuffled."""
    return grades.select(F.xxhash64(*grades.columns).alias("_hash")).groupBy("_hash").agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")


def grade_check_failures(grades: DataFrame, subjects: DataFrame, legacy_schools: DataFrame, hashes: DataFrame) -> DataFrame:
    """Failing grade rows with the name of the check they fail (one row per failure).

    Duplicate rows are reported as their extra copies beyond the first. ``hashes`` is what
    :func:`repeated_hashes` finds. Store it first: then its size is known, and while few rows
    repeat, Spark sends their hashes to the rows instead of shuffling all rows.
    """
    schools = legacy_schools.select(F.col("orgid").alias("_school")).distinct()
    subj = subjects.select(F.col("gradesubjectid").alias("_subject")).distinct()
    spec = subjects.select(F.col("gradesubjectid").alias("_spec")).distinct()
    looked = (
        grades.join(schools, F.col("orgid") == F.col("_school"), "left")
        .join(subj, F.col("gradesubjectid") == F.col("_subject"), "left")
        .join(spec, F.col("specializationid") == F.col("_spec"), "left")
    )
    checks = F.array(
        F.when(F.col("_school").isNull(), F.lit("unknown_school")),
        F.when(F.col("_subject").isNull(), F.lit("unknown_subject")),
        F.when((F.coalesce(F.col("specializationid"), F.lit("")) != "") & F.col("_spec").isNull(), F.lit("unknown_specialization")),
        F.when(~F.coalesce(F.col("archive").rlike("^[0-9]{2}/[0-9]{2}$"), F.lit(False)), F.lit("bad_archive")),
        F.when(~F.coalesce(F.col("term").isin("HT", "VT"), F.lit(False)), F.lit("bad_term")),
        F.when(~F.coalesce(F.col("grade").isin(*VALID_GRADES), F.lit(False)), F.lit("bad_grade")),
        F.when(
            ~F.coalesce(F.col("gradedate").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False))
            | F.try_to_date(F.col("gradedate"), "yyyy-MM-dd").isNull(),
            F.lit("bad_date"),
        ),
    )
    row_checks = looked.select(*grades.columns, F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("check_name"))
    # Rows that share a hash are compared whole, so a chance collision counts no row as repeated.
    copies = grades.withColumn("_hash", F.xxhash64(*grades.columns)).join(hashes, "_hash").groupBy(
        F.struct(*grades.columns).alias("_values")).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    extra = copies.select("_values.*", F.explode(F.sequence(F.lit(2).cast("long"), F.col("_copies"))).alias("_copy")).select(
        *grades.columns, F.lit("duplicate_row").alias("check_name")
    )
    return row_checks.unionByName(extra)


def grade_check_counts(failures: DataFrame) -> DataFrame:
    """Failing rows per check; every check appears, with 0 when none fails."""
    spark = failures.sparkSession
    names = spark.createDataFrame([(c,) for c in GRADE_CHECKS], "check_name string")
    counts = failures.groupBy("check_name").agg(F.count(F.lit(1)).alias("_n"))
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("_n", F.lit(0)).cast("long").alias("failing_rows")
    )


# Points of the final grades; anything else gives none.
MERIT_POINTS: dict[str, float] = {"a": 20.0, "b": 17.5, "c": 15.0, "d": 12.5, "e": 10.0}
MERIT_SUBJECTS = 16
MIN_PASSED_SUBJECTS = 8
# Subjects that must be passed, each by any of its codes.
REQUIRED_SUBJECTS: tuple[tuple[str, ...], ...] = (("en",), ("ma",), ("sv", "sva"))


def school_leaver_merit(grades: DataFrame, subjects: DataFrame) -> DataFrame:
    """Merit points and eligibility for upper secondary school of every year-9 leaver.

    Each subject counts once with its best final grade; the best 16 make the merit points.
    """
    final = grades.where(text.folded_equals("year", "9") & text.folded_equals("finalgrade", "1"))
    grade, points = text.fold("grade"), F.lit(0.0)
    for letter, value in MERIT_POINTS.items():
        points = F.when(grade == letter, F.lit(value)).otherwise(points)
    by = ["studentid", "archive"]
    best = with_subject(final, subjects, bounded=True).groupBy(
        *by, text.fold(F.coalesce("subject_code", "gradesubjectid")).alias("_subject")
    ).agg(F.max(points).alias("_points"), F.collect_set(F.when(points > 0, text.fold("gradesubject"))).alias("_passed"))
    students = best.groupBy(*by).agg(
        F.count(F.lit(1)).alias("subjects"), F.count(F.when(F.col("_points") > 0, 1)).alias("passed_subjects"),
        F.slice(F.sort_array(F.collect_list("_points"), asc=False), 1, MERIT_SUBJECTS).alias("_best"),
        F.flatten(F.collect_list("_passed")).alias("_passed"))
    eligible = F.col("passed_subjects") >= MIN_PASSED_SUBJECTS
    for codes_ in REQUIRED_SUBJECTS:
        eligible = eligible & F.arrays_overlap("_passed", F.array(*map(F.lit, codes_)))
    merit = F.aggregate("_best", F.lit(0.0), lambda total, p: total + p)
    return students.select(*by, "subjects", "passed_subjects", merit.alias("merit_points"), codes.flag(eligible).alias("is_eligible"))

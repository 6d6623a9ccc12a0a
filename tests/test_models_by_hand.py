"""The school, student and grade models on a small municipality made up for the tests.

Expected values are worked out by hand from what each model promises.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from schoolyard.plans import admissions, grades, legacy, measures, schools, students
from schoolyard.sources.landed_files import LEGACY_STUDENT_COLUMNS

DAY = dt.date
NORRBACKA_LOWER = "5f0c2a11-7e3b-4c9d-9a01-3b6e2f4d8c10"


@pytest.fixture(scope="module")
def table(spark, data_root):
    """``table(name, row, ...)``: the rows with the named table's columns, the missing ones NULL."""
    def build(name: str, *rows: dict):
        schema = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).schema
        assert all(set(r) <= set(schema.names) for r in rows)
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    return build


@pytest.fixture(scope="module")
def organisations(table):
    org = lambda i, name, types, **more: {"SourceId": i, "DisplayName": name, "SchoolTypes": types, **more}
    return table(
        "organisations",
        org("AA-1", "Öskolan ", ["gr ", "FKLASS", None, "GR", "OPPFTH"], MunicipalityCode="1407"),
        org("bb-2", "Gymnasiet", ["GY", "GR"], MunicipalityCode="1480"),
        org("cc-3", "Förskolan", ["FS", "GY"]),
        org("dd-4", "Utan typer", None, MunicipalityCode="1407"),
        org("ee-5", "Stängd", ["GR"], MunicipalityCode="1407", EndDate=DAY(2027, 1, 1)),
        org("ff-6", "Norrbacka skola 7-9", [], MunicipalityCode="1407"))


@pytest.fixture(scope="module")
def dim(organisations):
    return schools.dim_school(organisations).cache()


def test_school_dimension(organisations, dim):
    got = {r.school_id: tuple(r)[1:] for r in dim.collect()}
    assert got == {
        "aa-1": ("Öskolan ", 1, 1, "Grundskola", 0, 1, 1, 0, 0, 0, 1),
        "bb-2": ("Gymnasiet", 1, 0, "Gymnasieskola", 0, 0, 1, 0, 1, 0, 0),
        "cc-3": ("Förskolan", 1, 0, "Förskola", 1, 0, 0, 0, 1, 0, 0),
        "dd-4": ("Utan typer", 1, 1, None, 0, 0, 0, 0, 0, 0, 0),
        "ff-6": ("Norrbacka skola 7-9", 1, 1, None, 0, 0, 0, 0, 0, 0, 0),
    }
    flags = {r.organisation_id: tuple(r)[1:] for r in schools.school_type_flags(organisations).collect()}
    assert flags["AA-1"] == (0, 1, 1, 0, 0, 0, 1) and flags["ee-5"] == (0, 0, 1, 0, 0, 0, 0)


def test_old_schools_and_crosswalk(table, dim):
    old = table(
        "legacy_schools",
        {"orgid": "1", "name": "öSKOLAN", "authority": "Vinterö Kommun ", "active": "1", "preschool": "", "grundschool11": "1"},
        {"orgid": "2", "name": "Okänd", "authority": "Stiftelse", "active": "0", "preschool": "1", "gymnschool11": "1"})
    assert {tuple(r) for r in schools.school_crosswalk(old, dim).collect()} == {("1", "öSKOLAN", "aa-1"), ("2", "Okänd", None)}
    assert {tuple(r) for r in schools.legacy_dim_school(old).collect()} == {
        ("1", "öSKOLAN", 1, 1, "Grundskola", 0, 1, 0, 0, 0), ("2", "Okänd", 0, 1, "Förskola", 1, 0, 0, 1, 0)}


@pytest.fixture(scope="module")
def roster(table, dim):
    person = lambda i, civic, born, **more: {
        "SourceId": f"p{i}", "LocalId": str(i), "CivicNo": civic, "GivenName": "A", "FamilyName": "B", "BirthDate": born, **more}
    persons = table(
        "persons", person(1, "201001010011", DAY(2010, 1, 1), Sex="Man"), person(2, "202101010022", DAY(2021, 1, 1), Sex="Kvinna"),
        person(3, "199001010033", DAY(1990, 1, 1)), person(4, "2012TF010044", DAY(2012, 1, 1)))
    addresses = table(
        "person_addresses", {"PersonSourceId": "p1", "Locality": "NORRA  HAMNEN", "PostalCode": "475 31"},
        {"PersonSourceId": "p1", "Locality": "Lund", "PostalCode": "222 22"}, {"PersonSourceId": "p2", "PostalCode": ""})
    enrol = lambda p, n, school, **more: {
        "PersonSourceId": p, "SequenceNo": n, "EnroledAtId": school, "EnroledAtDisplayName": school, "SchoolType": "GR",
        "SchoolYear": 9, "StartDate": DAY(2025, 8, 1), **more}
    enrolments = table(
        "person_enrolments", enrol("p1", 1, "bb-2"), enrol("p1", 2, "AA-1 "), enrol("p1", 3, "AA-1", EndDate=DAY(2025, 9, 1)),
        enrol("p4", 1, "zz-9", SchoolYear=0, Cancelled=1), enrol("p4", 2, "K", EnroledAtDisplayName="Kulturskolan"))
    groups = table(
        "group_memberships", {"PersonSourceId": "p1", "GroupDisplayName": "9A", "GroupType": "Klass", "StartDate": DAY(2025, 8, 1)},
        {"PersonSourceId": "p1", "GroupDisplayName": "1X", "GroupType": "Klass", "StartDate": DAY(2026, 8, 1)})
    placement = lambda i, kind, **more: {"LocalId": i, "SchoolType": kind, "PlacedAtId": "CC-3", "StartDate": DAY(2025, 1, 1), **more}
    placements = table("placements", placement("1", "FS", PlacedAtDisplayName="Förskolan", GroupDisplayName="Myran"),
                       placement("2", "FTH"), placement("3", "FS", EndDate=DAY(2025, 2, 1)))
    links = table("placement_persons", *({"PlacementLocalId": a, "PersonId": b} for a, b in (("1", "2"), ("2", "4"), ("3", "1"), ("1", "77"))))
    assert {tuple(r) for r in schools.enrolment_school_match(enrolments, dim).collect()} == {
        ("bb-2", "bb-2", 1, 0, 1), ("AA-1 ", "aa-1", 1, 1, 1), ("AA-1", "aa-1", 1, 1, 1), ("zz-9", "zz-9", 0, 0, 1), ("K", "k", 0, 0, 1)}
    assert {tuple(r) for r in students.headcount_by_school(enrolments, dim).collect()} == {
        ("aa-1", "Öskolan ", "Grundskola", 1, 1, 1), ("zz-9", None, None, 0, 1, 0)}
    return students.students(persons, addresses, enrolments, groups, placements, links, dim).cache()


def test_students(roster):
    got = Counter((r.student_id, r.school_id, r.school_form, r.year_level, r.class_name, r.locality, r.is_resident, r.is_municipal,
                   r.is_active, r.is_after_school, r.is_id_error) for r in roster.collect())
    assert got == Counter([
        # Two addresses give two rows; the adult is left out.
        ("p1", "aa-1", "Grundskola", "9", "9A", "Norra Hamnen", 1, 1, 1, 0, 0),
        ("p1", "aa-1", "Grundskola", "9", "9A", "Lund", 0, 1, 1, 0, 0),
        # A preschool child has a row as a person and one for the placement.
        ("p2", None, None, None, None, None, -1, 0, 0, 0, 0),
        ("p2", "cc-3", "Förskola", "F", "Myran", None, -1, 0, 1, 0, 0),
        ("p4", "zz-9", "Grundskola", "FK", None, None, -1, 0, 0, 1, 1)])
    child = roster.where("student_id = 'p2' and school_form is not null").first()
    assert (child.age, child.age_band, child.sex, child.birth_year) == (5, "0-6", "Flicka", 2021)


def _event(number: int, kind: str, day: str, person: str, school: str) -> dict:
    return {"sourceordinal": number, "handelsenamn": kind, "handelsedatum": day, "elev": {
        "arskurs": "1", "studievagkod": "TE", "person": {"personnummer": person, "folkbokforingsadress": None},
        "skola": {"namn": school, "cs_nkod": "9", "skolformer": ["GYAN", "GY"]}}}


@pytest.fixture(scope="module")
def events(table):
    return table(
        "admission_events", _event(1, "Antagen", "2025-08-20", "200801010011", "Gymnasiet"),
        _event(2, "Avbrott", "2025-08-20", "200801010011", "Gymnasiet"),  # The same instant: no exit.
        _event(3, "Antagen", "2025-08-20", "200802010022", "Gymnasiet"),
        _event(4, "examen", "2025-09-01T10:00:00", "200802010022", "GYMNASIET "),
        _event(5, "Antagen", "2025-08-01", "200803010033", "Gymnasiet"))  # On the cutoff day: too early.


def test_student_dimension(roster, events):
    dimension = students.dim_student(roster, admissions.admitted_students(events))
    assert not {"national_id", "given_name", "family_name"} & set(dimension.columns)
    assert Counter(r.student_id for r in dimension.collect()) == Counter(["p1", "p1", "p2", "p2", "p4", "1"])
    counts = {(r.school_form, r.year_level): tuple(r)[2:] for r in students.students_by_form_and_year(dimension).collect()}
    assert counts[("Grundskola", "9")] == (1, 1, 1) and counts[("Gymnasieskola", "G 1")] == (1, 1, 0)


LONG_NAME = "Ett mycket långt ämnesnamn " * 7


@pytest.fixture(scope="module")
def grade_tables(table):
    row = lambda **values: {"orgid": "1", "studentid": "s1", "socialnumber": "100101-0011", "gradesubjectid": "10", "gradesubject": "SV",
                            "specializationid": "", "archive": "25/26", "term": "VT", "year": "9", "grade": "A", "gradeid": "1",
                            "gradedate": "2026-06-01", "finalgrade": "1", "active": "", **values}
    grade_rows = table(
        "student_grades", row(), row(), row(gradesubject="EN", gradesubjectid="11", specializationid="12", grade="saknas ", term="ht"),
        row(orgid="7", year="6", socialnumber="", grade="3", gradedate="", term=""), row(archive="22/23"), row(archive=None),
        row(orgid="404", socialnumber="20100101-0011", gradedate="junk", grade="F", archive="23/24"))
    subjects = table(
        "grade_subjects", {"gradesubjectid": "10", "name": "SV", "description": "Svenska"},
        {"gradesubjectid": "11", "name": "EN", "description": "Engelska"}, {"gradesubjectid": "12", "name": "ENX", "description": LONG_NAME})
    old_schools = table("legacy_schools", {"orgid": "1", "name": "öskolan"}, {"orgid": "7", "name": "norrbacka skola 7-9"})
    return grade_rows, subjects, old_schools


def test_grade_fact(grade_tables, dim, roster):
    fact = grades.grades_model(*grade_tables, dim, roster)
    got = Counter((r.school_id, r.student_id, r.term_label, r.subject, r.subject_code, r.grade_date, r.is_final, r.is_active,
                   r.is_core, r.is_fail, r.is_pass, r.is_missing, r.is_grade_3) for r in fact.collect())
    day = DAY(2026, 6, 1)
    assert got == Counter({
        # The row is there twice, and its student has two rows in the roster.
        ("aa-1", "p1", "VT - 26", "Svenska", "SV", day, 1, 0, 1, 0, 1, 0, 0): 4,
        # The specialisation names the subject, in full.
        ("aa-1", "p1", "HT - 25", LONG_NAME, "ENX", day, 1, 0, 1, 1, 0, 1, 0): 2,
        (NORRBACKA_LOWER, None, None, "Svenska", "SV", DAY(1900, 1, 1), 1, 0, 1, 0, 1, 0, 1): 1,
        (None, None, "VT - 24", "Svenska", "SV", None, 1, 0, 1, 1, 0, 0, 0): 1})
    resolved = grades.subject_resolution(*grade_tables[:2]).where("specializationid = '12'").first()
    assert (resolved.subject, resolved.subject_code, resolved.uses_specialization) == (LONG_NAME[:64], "ENX", 1)
    old = {(r.org_id, r.term_label, r.subject) for r in grades.legacy_grades(*grade_tables).collect()}
    assert old == {("1", "VT - 26", "Svenska"), ("1", "HT - 25", LONG_NAME[:64]), ("2", None, "Svenska"), ("404", "VT - 24", "Svenska")}


def test_rows_without_a_social_number_spread_over_tasks(grade_tables, dim, roster, spark):
    rows, subjects, old_schools = grade_tables
    blank = rows.where("socialnumber = ''")
    many = blank.drop("gradeid").join(spark.range(900).selectExpr("cast(id as string) as gradeid"), how="cross").select(rows.columns)
    many = many.unionByName(rows)
    fact = grades.grades_model(many, subjects, old_schools, dim, roster)
    assert fact.where("student_id is null").count() == 902
    assert fact.where("student_id is not null").count() == 6


def test_grade_measures(spark):
    fact = spark.createDataFrame([
        ("VT - 26", "Svenska", "SV", "a", 1, 0, 1), ("VT - 26", "Engelska", "EN", "a", 1, 0, 1), ("VT - 26", "Matematik", "MA", "a", 1, 0, 1),
        ("VT - 26", "Bild", "BL", "a", 0, 1, 0), ("VT - 26", "Svenska", "SV", "b", 1, 1, 0), ("VT - 26", "Svenska", "SV", "b", 1, 0, 1),
        ("VT - 26", "Svenska", "SV", None, 1, 1, 0), (None, "Bild", "BL", "b", 0, 0, 1),
    ], "term_label string, subject string, subject_code string, student_id string, is_core int, is_fail int, is_pass int")
    rows = lambda df: {tuple(r) for r in df.collect()}
    assert rows(measures.kpi_failing_students(fact)) == {
        ("VT - 26", "Svenska", 1), ("VT - 26", "Engelska", 0), ("VT - 26", "Matematik", 0), ("VT - 26", "Bild", 1), (None, "Bild", 0)}
    assert ("VT - 26", "Svenska", 2, 2, 1.0) in rows(measures.kpi_subject_pass_rate(fact))
    assert rows(measures.kpi_all_subjects_pass_rate(fact)) == {("VT - 26", 2, 0, 0.0), (None, 1, 1, 1.0)}
    assert rows(measures.kpi_core_subjects_pass_rate(fact)) == {("VT - 26", 2, 1, 0.5), (None, 1, 0, 0.0)}


def test_merit_of_school_leavers(table, grade_tables):
    codes = ["EN", "MA", "SVA", "BL", "BI", "FY", "GE", "HI"] + [f"X{i}" for i in range(10)]
    row = lambda code, grade, student="s1", **more: {
        "orgid": "1", "studentid": student, "gradesubjectid": code, "gradesubject": code, "archive": "25/26", "year": "9",
        "finalgrade": "1", "grade": grade, **more}
    rows = table("student_grades", *(row(c, "E") for c in codes), row("EN", "A "), row("MA", "A", finalgrade="0"),
                 *(row(c, "b", "s2") for c in codes[1:]), row("EN", "F", "s2"))
    got = {r.studentid: tuple(r)[2:] for r in grades.school_leaver_merit(rows, grade_tables[1]).collect()}
    assert got == {"s1": (18, 18, 20 + 15 * 10.0, 1), "s2": (18, 17, 16 * 17.5, 0)}


def test_old_student_model(spark, table, events):
    row = lambda number, **more: {"id": number[:2], "socialnumber": number, "orgid": "1", "startdate": "2025-08-01", "enddate": "", "sex": "F",
                                  "schooltype": "GR11", "year": "3", "class": "3A", "city": "LUND", "pocode": "475 31", "active": "1", **more}
    rows = [row("160304-0020"), row("210101-0010", schooltype="BO", year=""), row("990101-0010"), row("160231-0020"),
            row("090101-0010", schooltype="gy25 ", year="1", active="0")]
    frame = spark.createDataFrame(
        [("f", i, *(r.get(c) for c in LEGACY_STUDENT_COLUMNS)) for i, r in enumerate(rows)],
        "source_path string, line_no int, " + ", ".join(f"`{c}` string" for c in LEGACY_STUDENT_COLUMNS))
    ids = {r.line_no: (r.national_id, r.birth_year, r.birth_date, r.is_id_error) for r in legacy.expand_short_ids(frame).collect()}
    assert ids == {
        0: ("201603040020", 2016, DAY(2016, 3, 4), 0), 1: ("202101010010", 2021, DAY(2021, 1, 1), 0),
        2: ("199901010010", 1999, DAY(1999, 1, 1), 0), 3: ("201602310020", 2016, None, 1), 4: ("200901010010", 2009, DAY(2009, 1, 1), 0)}
    stages = {r.line_no: (r.stage, r.school_type) for r in legacy.school_stage(frame).collect()}
    assert stages == {0: ("Grundskola", "Grundskola"), 1: ("Förskola", "Förskola"), 2: ("Grundskola", "Grundskola"),
                      3: ("Grundskola", "Grundskola"), 4: ("Gymnasieskola", "Gymnasieskola")}
    old_schools = schools.legacy_dim_school(table("legacy_schools", {"orgid": "1", "name": "Öskolan", "authority": "Vinterö kommun"}))
    model = legacy.legacy_students(frame, old_schools)
    # The 27-year-old and the row without a valid birth date are left out.
    assert {(r.national_id, r.year_level, r.is_active, r.is_resident, r.is_municipal) for r in model.collect()} == {
        ("201603040020", "3", 1, 1, 1), ("202101010010", "F", 1, 1, 1), ("200901010010", "G 1", 0, 1, 1)}
    both = legacy.legacy_dim_student(model, admissions.legacy_admitted_students(events)).collect()
    assert Counter(r.national_id is None for r in both) == Counter({False: 3, True: 1})

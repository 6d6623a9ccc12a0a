"""Headcounts and double enrolments against a count day by day, and leavers' destinations, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from schoolyard.plans import enrolment_days, grades
from schoolyard.settings import DEFAULT

SCHEMA = ("PersonSourceId string, SequenceNo int, EnroledAtId string, EnroledAtDisplayName string, SchoolType string, "
          "SchoolYear int, StartDate date, EndDate date, Cancelled int")
START = DEFAULT.as_of - dt.timedelta(40)


def made_up_enrolments(seed: int):
    rng = random.Random(seed)
    day = lambda: START + dt.timedelta(rng.randrange(60))
    rows = [(f"P{rng.randrange(12)}", 1, rng.choice(["a", "A ", "b", "B", "c"]), rng.choice(["School", "School", "School", "kulturskolan ", None]),
             "GR", rng.choice([1, 2, 3, None]), day(), rng.choice([None, day(), day(), day()]), rng.choice([None, 0, 0, 1])) for _ in range(120)]
    return rows + rows[:10]


@pytest.mark.parametrize("seed", [1, 2])
def test_periods_match_a_count_by_day(spark, seed):
    rows = made_up_enrolments(seed)
    present = defaultdict(set)
    days = [START + dt.timedelta(i) for i in range(70)]
    for person, _, school, name, _, year, start, end, cancelled in rows:
        if name == "School" and year is not None and not cancelled:
            for day in days:
                if start <= day <= (end or dt.date.max):
                    present[school.strip().lower(), day].add(person)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    history = enrolment_days.headcount_history(df).collect()
    assert sum(r.from_day <= r.to_day for r in history) == len(history)
    for school in "abc":
        own = sorted((r.from_day, r.to_day, r.students) for r in history if r.school_id == school)
        for day in days:
            assert [n for a, b, n in own if a <= day <= b] == ([len(present[school, day])] if present[school, day] else [])
        assert all(a[1] < b[0] and (a[2] != b[2] or (b[0] - a[1]).days > 1) for a, b in zip(own, own[1:]))
    both = defaultdict(list)
    for day in days:
        for one, two in ("ab", "ac", "bc"):
            for person in present[one, day] & present[two, day]:
                if day <= DEFAULT.as_of:
                    both[person, one, two].append(day)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in enrolment_days.double_enrolments(df).collect()}
    assert got == {k: (v[0], v[-1], len(v)) for k, v in both.items()}


def test_leavers_and_their_destinations(spark):
    rows = [("24/25", "1", "s1", "080101-1111", "9", "1"), ("24/25", "1", "s1", "080101-1111", "9 ", "1 "), ("24/25", "1", "s2", None, "9", "1"),
            ("24/25", "1", "s3", "080303-3333", "9", "0"), ("23/24", "2", "s2", "080202-2222", "8", "0"), (None, "7", "s4", "", "9", "1")]
    df = spark.createDataFrame(rows, "archive string, orgid string, studentid string, socialnumber string, year string, finalgrade string")
    schools = spark.createDataFrame([("1", "Söder "), ("2", "Norr")], "orgid string, name string")
    admitted = spark.createDataFrame([("200801011111", "G1"), ("200803033333", "G1")], "national_id string, school_name string")
    got = {tuple(r) for r in grades.leaver_destinations(df, schools, admitted).collect()}
    assert got == {("24/25", "1", "G1", "Söder ", 1, 0.5), ("24/25", "1", None, "Söder ", 1, 0.5), (None, "7", None, None, 1, 1.0)}


def test_grade_ids_compare_without_case_and_trailing_spaces(spark):
    subjects = spark.createDataFrame([("a1", "Svenska", "SV"), ("B2 ", "Bild", "BL")], "gradesubjectid string, description string, name string")
    pairs = spark.createDataFrame([("A1 ", ""), ("a1", "b2"), ("a1", " ")], "gradesubjectid string, specializationid string")
    got = {tuple(r) for r in grades.with_subject(pairs, subjects).select("gradesubjectid", "specializationid", "subject").collect()}
    assert got == {("A1 ", "", "Svenska"), ("a1", "b2", "Bild"), ("a1", " ", "Svenska")}

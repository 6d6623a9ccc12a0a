"""Column expressions on small built rows, with the documented examples and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schoolyard.functions import codes, dates, ids, text

AS_OF = dt.date(2026, 6, 15)


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize("raw, cleaned", [
    ("SKÄR-VIKEN", "Skär-Viken"),
    ("THE ISLE OF SKÄR", "the Isle of Skär"),
    ("A - B", "A-B"),
    ("A&B", "A&b"),
    ("-A", "-A"),
    ("östra lid", "Östra Lid"),
    ("  hamn   AB  ", "Hamn AB"),
    ("   ", ""),
    (None, None),
])
def test_clean_title_case(spark, raw, cleaned):
    df = _one_column(spark, [raw]).select(text.clean_title_case("v").alias("c"))
    once = df.first().c
    assert once == cleaned
    again = _one_column(spark, [once]).select(text.clean_title_case("v").alias("c")).first().c
    assert again == once


def test_clean_title_case_keeps_two_hundred_characters(spark):
    long_name = " ".join(["long"] * 80)
    got = _one_column(spark, [long_name]).select(text.clean_title_case("v").alias("c")).first().c
    assert len(got) == 200 and got.startswith("Long Long")


def test_expand_short_id(spark):
    df = _one_column(spark, ["990101-0010", "120304-0020", "991399-0010", "ab0101-0010"])
    cols = ids.expand_short_id("v", AS_OF)
    rows = df.select(*[c.alias(k) for k, c in cols.items()]).collect()
    by_id = {r.national_id: r for r in rows}
    assert by_id["199901010010"].birth_year == 1999
    assert by_id["199901010010"].birth_date == dt.date(1999, 1, 1)
    assert by_id["201203040020"].birth_date == dt.date(2012, 3, 4)
    assert by_id["199913990010"].birth_date is None and by_id["199913990010"].is_id_error == 1


def test_id_parts(spark):
    df = _one_column(spark, ["201005050020", "201005050013", "2010050500", "20101350TF12", None])
    rows = df.select(
        ids.birth_date_from_id("v").alias("b"), ids.birth_year_from_id("v").alias("y"),
        ids.sex_from_id("v").alias("s"), ids.is_temporary_id("v").alias("t"),
    ).collect()
    assert [r.b for r in rows] == [dt.date(2010, 5, 5), dt.date(2010, 5, 5), dt.date(2010, 5, 5), None, None]
    assert [r.y for r in rows][:4] == [2010, 2010, 2010, 2010]
    assert [r.s for r in rows] == ["Flicka", "Pojke", None, "Pojke", None]
    assert [r.t for r in rows] == [0, 0, 0, 1, 0]


def test_id_key_from_short(spark):
    df = _one_column(spark, ["100101-1234", "", None, "201001011234"])
    assert [r.k for r in df.select(ids.id_key_from_short("v").alias("k")).collect()] == [
        "201001011234", "20", "20", "20201001011234"]


def test_age_and_band(spark):
    df = _one_column(spark, [dt.date(2020, 6, 15), dt.date(2019, 6, 16), dt.date(2000, 1, 1),
                             dt.date(1940, 1, 1), dt.date(2027, 1, 1), None], "v date")
    rows = df.select(dates.age_years("v", AS_OF).alias("a")).select(
        "a", dates.age_band("a").alias("band")).collect()
    assert [r.a for r in rows] == [5, 6, 26, 86, -1, None]
    assert [r.band for r in rows] == ["0-6", "0-6", "16+", None, None, None]


def test_academic_year_start():
    assert dates.academic_year_start(dt.date(2026, 6, 15)) == dt.date(2025, 7, 1)
    assert dates.academic_year_start(dt.date(2026, 7, 1)) == dt.date(2026, 7, 1)


def test_event_time(spark):
    df = _one_column(spark, ["2025-09-01T08:30:00", "2025-09-01", "2025-13-01", "junk", None])
    got = [r.t for r in df.select(dates.parse_event_time("v").alias("t")).collect()]
    assert got == [dt.datetime(2025, 9, 1, 8, 30), dt.datetime(2025, 9, 1), None, None, None]


def test_term_label(spark):
    df = spark.createDataFrame([("HT", "23/24"), ("VT", "23/24"), ("ht ", "24/25"), ("ST", "23/24"),
                                ("HT", None), (None, "23/24")], "term string, archive string")
    got = [r.l for r in df.select(codes.term_label("term", "archive").alias("l")).collect()]
    assert got == ["HT - 23", "VT - 24", "HT - 24", None, None, None]


def test_postcode_residency(spark):
    df = _one_column(spark, ["475 31", "47531", "430 92", "430 91", "411 01", "", "  ", None])
    got = [r.p for r in df.select(codes.postcode_residency("v", "475", ("430 92",)).alias("p")).collect()]
    assert got == [1, 1, 1, 0, 0, -1, -1, -1]


def test_grade_flags(spark):
    df = spark.createDataFrame([("F", "MA"), ("saknas ", "SV"), ("3", "EN"), ("A", "BI"), (None, None)],
                               "grade string, subject string")
    flags = codes.grade_flags("grade", "subject", ("SV", "EN", "MA"))
    rows = df.select(*[c.alias(k) for k, c in flags.items()]).collect()
    assert [(r.is_core, r.is_fail, r.is_pass, r.is_missing, r.is_grade_3) for r in rows] == [
        (1, 1, 0, 0, 0), (1, 1, 0, 1, 0), (1, 0, 1, 0, 1), (0, 0, 1, 0, 0), (0, 0, 1, 0, 0)]


def test_open_end_and_valid_on(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 1), None), (dt.date(2025, 8, 1), dt.date(2026, 6, 15)),
                                (dt.date(2026, 8, 1), None), (None, None)], "s date, e date")
    rows = df.select(dates.open_end_date("s", "e").alias("end"),
                     dates.valid_on("s", "e", AS_OF).alias("valid")).collect()
    assert [r.end for r in rows] == [dt.date(3999, 1, 1), dt.date(2026, 6, 15), dt.date(3999, 1, 1), None]
    assert [bool(r.valid) for r in rows[:3]] == [True, True, False]


def test_year_level_label(spark):
    df = spark.createDataFrame([("GY", 2), ("GR", 0), ("GR", 7), ("GRS", 3)], "t string, y int")
    got = [r.l for r in df.select(codes.year_level_label("t", "y").alias("l")).collect()]
    assert got == ["G 2", "FK", "7", "3"]


def test_folded_comparisons(spark):
    df = _one_column(spark, ["Antagen", "ANTAGEN  ", " antagen", None])
    got = [r.m for r in df.select(F.coalesce(text.folded_equals("v", "antagen"), F.lit(False)).alias("m")).collect()]
    assert got == [True, True, False, False]


def _python_title_case(value):
    """The cleaning rules written out in plain Python, one string at a time."""
    import re

    if value is None:
        return None
    compact = re.sub(" ?- ?", "-", re.sub(" +", " ", value.strip(" ")))
    special = {"AB": "AB", "OF": "of", "THE": "the"}

    def word(w):
        if w.upper() in special:
            return special[w.upper()]
        return w[:1].upper() + w[1:].lower()

    parts = re.split("([ -])", compact)
    return "".join(p if p in (" ", "-") else word(p) for p in parts)[:200]


def test_clean_title_case_matches_plain_python_on_random_text(spark):
    import random

    rng = random.Random(11)
    pieces = ["ab", "AB", "of", "OF", "The", "the", "skär", "ÖSTRA", "lid", "vik", "&", "x", "ß", "ÅSA", "9"]
    seps = [" ", "  ", "-", " - ", "- ", " -", "--", ""]
    values = []
    for _ in range(600):
        n = rng.randrange(0, 8)
        text_value = "".join(rng.choice(pieces) + rng.choice(seps) for _ in range(n))
        values.append(rng.choice(["", " ", "  "]) + text_value + rng.choice(["", " "]))
    values += [None, "", "   ", "word " * 60]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", text.clean_title_case("v").alias("c")).collect()}
    assert got == {i: _python_title_case(v) for i, v in enumerate(values)}
    # Cleaning twice changes nothing, except where upper-casing one character gives two
    # (ß becomes SS, which a second pass writes as Ss) or where the cut at 200 characters
    # leaves a trailing space; those values are left out here.
    stable = [i for i in range(len(values))
              if values[i] is not None and "ß" not in values[i] and len(got[i]) < 200]
    again = spark.createDataFrame([(i, got[i]) for i in stable], "i int, v string")
    assert {r.i: r.c for r in again.select("i", text.clean_title_case("v").alias("c")).collect()} == {
        i: got[i] for i in stable}


def _python_date(text_value, fmt_len):
    try:
        return dt.datetime.strptime(text_value, "%Y%m%d" if fmt_len == 8 else "%Y-%m-%d").date()
    except ValueError:
        return None


def _python_id_parts(v):
    if v is None:
        return (None, None, None)
    part = v[:8]
    birth = _python_date(part, 8) if len(part) == 8 and part.isdigit() and part.isascii() else None
    year = int(v[:4]) if v[:4].isdigit() and v[:4].isascii() and v[:4] else None
    ch = v[10:11]
    sex = ("Flicka" if int(ch) % 2 == 0 else "Pojke") if ch.isdigit() and ch.isascii() else None
    return (birth, year, sex)


def _python_expand(v):
    century = "19" if v[:1] > "2" else "20"
    yy = v[:2]
    birth_year = int(century + yy) if (century + yy).isdigit() else None
    birth_text = f"{century}{yy}-{v[2:4]}-{v[4:6]}"
    national_id = birth_text.replace("-", "") + v[-4:]
    ok = len(birth_text) == 10 and birth_text[4] == "-" and birth_text[7] == "-" and birth_text.replace("-", "").isdigit()
    birth = _python_date(birth_text, 10) if ok else None
    return (national_id, birth_year, birth, 1 if birth is None else 0)


def test_id_functions_match_plain_python_on_random_ids(spark):
    import random

    rng = random.Random(5)

    def random_id():
        y = rng.choice(["19", "20"]) + f"{rng.randrange(100):02d}"
        m, d = f"{rng.randrange(0, 14):02d}", f"{rng.randrange(0, 33):02d}"
        tail = rng.choice([f"{rng.randrange(10000):04d}", "TF12", "tf34", f"{rng.randrange(100):02d}"])
        full = y + m + d + tail
        return rng.choice([full, full[:8] + "-" + full[8:], full[2:], full[2:8] + "-" + full[8:], full[:6], ""])

    values = [random_id() for _ in range(500)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    parts = df.select(
        "i", ids.birth_date_from_id("v").alias("b"), ids.birth_year_from_id("v").alias("y"),
        ids.sex_from_id("v").alias("s"),
    ).collect()
    assert {r.i: (r.b, r.y, r.s) for r in parts} == {i: _python_id_parts(v) for i, v in enumerate(values)}
    short = [(i, v) for i, v in enumerate(values) if v]
    expanded = ids.expand_short_id("v", AS_OF)
    rows = spark.createDataFrame(short, "i int, v string").select(
        "i", *[expanded[k].alias(k) for k in ("national_id", "birth_year", "birth_date", "is_id_error")]).collect()
    assert {r.i: (r.national_id, r.birth_year, r.birth_date, r.is_id_error) for r in rows} == {
        i: _python_expand(v) for i, v in short}

"""Parsing landed delimited files in mixed dialects, with quarantine of bad lines.

The files below are made up for the test: invented ids, places and schools
written in the dialects the landed exports come in.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schoolyard.sources import landed_files

STUDENT_HEADER = "personnummer,folkbokföringskommun,kull,skolform,skola,klass,postort,intern/extern"
CHILD_HEADER = "personnummer;folkbokföringskommun;kull;förskola;avdelning;postort;intern/extern"
LEGACY_HEADER = "\t".join(landed_files.LEGACY_STUDENT_COLUMNS)

# Made-up files: BOM + comma + CRLF with a quoted delimiter and a short row;
# Latin-1 + semicolon with a long row and a trailing empty line; a tab file.
STUDENTS = (
    "﻿" + STUDENT_HEADER + "\r\n"
    '201001010010,Vinterö,2010,Grundskola,"Skola, norra",7A,Vinterö,Intern\r\n'
    "201002020020,,2010,,,,,\r\n"
    "201003030030,Vinterö,2010\r\n"
).encode("utf-8")
CHILDREN = (
    CHILD_HEADER + "\n"
    "202001010010;Vinterö;2020;Förskolan Ekorren;Blå;Vinterö;Intern\n"
    "202002020020;Annan;2020;Förskolan Ekorren;Röd;Annanstad;Extern;extra\n"
    "\n"
).encode("latin-1")
LEGACY = (
    LEGACY_HEADER + "\n"
    + "\t".join(["1", "990101-0010", "3", "2005-08-01", "", "M", "GR", "Skolan", "7", "7A", "0", "Vinterö", "47531", "1"])
    + "\n"
).encode("utf-8")


FILE = "path string, modified_at timestamp, kind string, content binary"


def test_files_in_parts_give_the_same_lines(spark, tmp_path):
    """Files of every dialect in a folder, cut into parts of a few lines, against the same files read whole."""
    rows = [f"2010010100{i:02};Vinterö {'x' * (i % 7)};2010;Ekorren;\"Blå; {i}\";Ort;Intern" + (";extra" if i % 11 == 0 else "") for i in range(90)]
    rows[40] = ""
    text = "\n".join([CHILD_HEADER, *rows])
    contents = {"a.csv": text.encode("latin-1"), "b.csv": text.encode(), "c.csv": b"\xef\xbb\xbf" + text.replace("\n", "\r\n").encode() + b"\r\n",
                "d.csv": CHILD_HEADER.encode(), "e.csv": b"", "f.csv": CHILDREN,
                # Only the last line shows that the file isn't UTF-8.
                "g.csv": text.replace("ö", "o").replace("å", "a").encode() + "\nslutförd".encode("latin-1")}
    folder = tmp_path / "in"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    whole = spark.createDataFrame([(n, dt.datetime(2026, 6, 1), "children", bytearray(c)) for n, c in contents.items()],
                                  "path string, modified_at timestamp, kind string, content binary")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        placed = landed_files.placed_lines(spark, str(folder))
        placed.write.parquet(str(tmp_path / "placed"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = spark.read.parquet(str(tmp_path / "placed"))
    assert stored.where("source_path like '%a.csv'").select("part").distinct().count() > 3
    columns = ["name", "line_no", "raw_line", "fields", "column_names", "field_count", "expected_count", "collision", "kind"]
    named = lambda lines: sorted(map(str, lines.withColumn("name", F.substring_index("source_path", "/", -1)).select(columns).collect()))
    got = named(landed_files.lines_of_parts(stored, "children"))
    assert len(got) > 300 and got == named(landed_files.data_lines(whole))

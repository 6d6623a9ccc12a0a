"""Landing the delimited exports equals a straightforward Python parse of the same files.

The Python side decodes each file, picks its delimiter, splits lines and
reads fields with the standard ``csv`` module, one file at a time; the Spark
side does the same work with column functions over all files at once.
"""

from __future__ import annotations

import csv
import os
import re

import pyarrow.parquet as pq
import pytest

from schoolyard.sources import landed_files
from schoolyard.tables import Tables


def _decode(content: bytes) -> str:
    if content.startswith(b"\xef\xbb\xbf"):
        return content[3:].decode("utf-8")
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def _delimiter(header: str, kind: str) -> str:
    if kind == "legacy":
        return "\t"
    counts = {d: header.count(d) for d in (",", ";", "\t")}
    best = max(counts.values())
    return "," if counts[","] == best else (";" if counts[";"] == best else "\t")


def _python_parse(path: str):
    good, bad = [], []
    for f in pq.read_table(path).to_pylist():
        lines = [line[:-1] if line.endswith("\r") else line for line in _decode(f["content"]).split("\n")]
        header_fields = next(csv.reader([lines[0]], delimiter=_delimiter(lines[0], f["kind"])))
        names = [re.sub("[^a-z0-9]", "_", h.lower()) for h in header_fields]
        for no, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = next(csv.reader([line], delimiter=_delimiter(lines[0], f["kind"])))
            if len(fields) == len(names):
                good.append((f["kind"], f["path"], no, tuple(sorted(zip(names, fields)))))
            else:
                bad.append((f["kind"], f["path"], no, line, len(fields), len(names)))
    return good, bad


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_landing_matches_python_parse(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    good, bad = _python_parse(os.path.join(folder, "export_files.parquet"))
    files = Tables(spark, folder).export_files
    admin = landed_files.admin_extract_rows(files)
    legacy = landed_files.legacy_student_rows(files)
    got_good = []
    for r in admin.collect():
        values = {c: r[c] for c in landed_files.ADMIN_COLUMNS if r[c] is not None}
        got_good.append((r.kind, r.source_path, r.line_no, tuple(sorted(values.items()))))
    for r in legacy.collect():
        values = {c: r[c] for c in landed_files.LEGACY_STUDENT_COLUMNS}
        got_good.append(("legacy", r.source_path, r.line_no, tuple(sorted(values.items()))))
    assert sorted(got_good) == sorted(good)
    got_bad = [(r.kind, r.source_path, r.line_no, r.raw_line, r.field_count, r.expected_count)
               for r in landed_files.bad_rows(files).collect()]
    assert sorted(got_bad) == sorted(bad)

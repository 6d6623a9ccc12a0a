"""Line deduplication over overlapping three-line windows.

Three consecutive lines are hashed as one window. Of equal windows anywhere in
the corpus the first in (id, line) order stays; the lines that later ones cover
are removed, overlapping windows merged. Every removed line therefore still
stands in an earlier place. A single repeated line between new ones stays, and
so does every text of fewer than three lines.

Lines are compared without white space at their ends; blank lines count for no
window and stay where they are. A NULL or empty text has no windows and comes
back unchanged. Rows that agree in id and text count as one document, so
neither removes the other's lines; a NULL id sorts first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store

WINDOW_LINES = 3
SPACES = " \t\x0b\x0c\r"


def _windows(text: Column) -> Column:
    """The text's windows: their line numbers and a 128-bit hash of their lines."""
    def of(lines: Column) -> Column:
        def window(i: Column) -> Column:
            part = [F.get(lines, i + k) for k in range(WINDOW_LINES)]
            hashes = [p["h"] for p in part]
            return F.struct(
                F.array(*[p["i"] for p in part]).alias("covers"),
                F.xxhash64(*hashes).alias("h1"), F.xxhash64(F.lit(1), *reversed(hashes)).alias("h2"))

        count = F.size(lines) - (WINDOW_LINES - 1)
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), window))

    numbered = F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        i.alias("i"), F.btrim(x, F.lit(SPACES)).alias("line")))
    hashed = F.transform(F.filter(numbered, lambda e: e["line"] != ""), lambda e: F.struct(
        e["i"].alias("i"), F.xxhash64(e["line"]).alias("h")))
    return F.element_at(F.transform(F.array(hashed), of), 1)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with repeats: ``key``, ``text_hash`` and ``lines``, the numbers of the lines to remove."""
    body = F.col(f"`{text}`")
    windows = store(
        docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(body).alias("text_hash"),
                    F.explode(_windows(body)).alias("w"))
        .select("key", "text_hash", "w.*"))
    place = F.struct("key", "text_hash", F.col("covers")[0].alias("line"))
    # One row per window, combined before the shuffle, so a passage that a third
    # of all documents carries stays a few rows.
    first = store(
        windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").drop("n"))
    later = windows.join(first, ["h1", "h2"]).filter(place > F.col("first"))
    return later.groupBy("key", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set("covers"))).alias("lines"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of three-line windows cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Columns of these two names are replaced; all others stay as they are.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*[f"`{c}`" for c in names]).alias("row"), F.col(f"`{key}`").alias("id"),
                       F.xxhash64(F.col(f"`{text}`")).alias("hash"))
    found = repeated_lines(docs, key, text)
    joined = rows.join(found, rows["id"].eqNullSafe(found["key"]) & (rows["hash"] == found["text_hash"]), "left")
    body = F.col("row")[text]
    lines = F.split(body, "\n")
    kept = F.element_at(F.transform(F.array(lines), lambda x: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("lines")), lambda i: F.get(x, i)),
        "\n")), 1)
    return joined.select(
        *[(F.when(F.col("lines").isNull(), body).otherwise(kept) if c == text else F.col("row")[c]).alias(c)
          for c in names],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"))

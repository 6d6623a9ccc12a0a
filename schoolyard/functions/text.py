"""Text helpers: case- and space-insensitive comparison, truncation, title case.

The source systems compare text ignoring case and trailing spaces, so every
comparison, join and grouping on text goes through :func:`fold`, while the
original value is what gets output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Comparison form of a text: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def folded_equals(c: ColumnOrName, literal: str) -> Column:
    """``c`` equals ``literal`` ignoring case and trailing spaces (NULL stays NULL)."""
    return fold(c) == literal.rstrip(" ").lower()


def folded_in(c: ColumnOrName, literals) -> Column:
    return fold(c).isin([v.rstrip(" ").lower() for v in literals])


def bounded_string(c: ColumnOrName, n: int) -> Column:
    """Cast to text and keep the first ``n`` characters, as a bounded text type would."""
    return F.substring(_col(c).cast("string"), 1, n)


def contains_ignore_case(c: ColumnOrName, fragment: str) -> Column:
    return _col(c).ilike(f"%{fragment}%")


def _title_word(w: Column) -> Column:
    up = F.upper(w)
    return (
        F.when(up == "AB", F.lit("AB"))
        .when(up == "OF", F.lit("of"))
        .when(up == "THE", F.lit("the"))
        .otherwise(F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    )


def clean_title_case(c: ColumnOrName, max_length: int = 200, only_if_upper: bool = False) -> Column:
    """Clean a place name written in any case into title case.

    NULL stays NULL and an all-space value becomes ''. Otherwise the value is
    trimmed, runs of spaces collapse to one, spaces next to hyphens are
    removed, and every word between spaces or hyphens is capitalised: ``AB``
    stays upper case, ``OF`` and ``THE`` become lower case (also first). The
    separators stay where they were, so cleaning twice changes nothing.

    With ``only_if_upper`` a value that is not all upper case is only trimmed
    and de-spaced, not re-cased.
    """
    src = _col(c)
    spaced = F.regexp_replace(F.trim(src), " +", " ")
    compact = F.regexp_replace(spaced, " ?- ?", "-")
    words = F.split(compact, " ", -1)
    cased = F.array_join(
        F.transform(
            words,
            lambda word: F.array_join(F.transform(F.split(word, "-", -1), _title_word), "-"),
        ),
        " ",
    )
    if only_if_upper:
        cased = F.when(compact == F.upper(compact), cased).otherwise(compact)
    return F.when(src.isNull(), F.lit(None).cast("string")).otherwise(F.substring(cased, 1, max_length))

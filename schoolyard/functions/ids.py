"""National-id expressions.

A national id is ``YYYYMMDDNNNC`` (sometimes with a hyphen before the last
four digits). Temporary ids carry ``TF`` in place of digits 9-10. Every
function here is a plain Column expression, evaluated inside the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col


def _digits_to_int(s: Column) -> Column:
    return F.when(s.rlike("^[0-9]+$"), s.cast("int"))


def birth_date_from_id(c: ColumnOrName) -> Column:
    """Characters 1-8 read as ``yyyyMMdd``; NULL when not a valid date."""
    part = F.substring(_col(c), 1, 8)
    return F.when(part.rlike("^[0-9]{8}$"), F.try_to_date(part, "yyyyMMdd"))


def birth_year_from_id(c: ColumnOrName) -> Column:
    """Characters 1-4 as a number; NULL unless they are digits."""
    return _digits_to_int(F.substring(_col(c), 1, 4))


def sex_from_id(c: ColumnOrName, short_id_is_girl: bool = False) -> Column:
    """Sex from character 11: even digit 'Flicka', odd 'Pojke'.

    A NULL id or a non-digit gives NULL. An id shorter than 11 characters
    gives NULL too, unless ``short_id_is_girl``: then it reads as digit 0,
    as the old id check does.
    """
    src = _col(c)
    ch = F.substring(src, 11, 1)
    label = F.when(ch.rlike("^[0-9]$"), F.when(ch.cast("int") % 2 == 0, F.lit("Flicka")).otherwise(F.lit("Pojke")))
    if short_id_is_girl:
        label = F.when(src.isNotNull() & (F.length(src) < 11), F.lit("Flicka")).otherwise(label)
    return label


def is_temporary_id(c: ColumnOrName) -> Column:
    """1 when the id contains ``tf`` in any case, else 0 (NULL gives 0)."""
    return F.when(_col(c).ilike("%tf%"), 1).otherwise(0)


def id_key_from_short(c: ColumnOrName) -> Column:
    """Match key of a grade-export id: ``'20'`` + the id without hyphens.

    NULL gives ``'20'``. Ids of people born before 2000 never match, and a
    12-digit id gives a 14-character key.
    """
    return F.concat_ws("", F.lit("20"), F.replace(_col(c), F.lit("-"), F.lit("")))


def strip_hyphens(c: ColumnOrName) -> Column:
    return F.replace(_col(c), F.lit("-"), F.lit(""))


def expand_short_id(c: ColumnOrName, as_of: dt.date) -> dict[str, Column]:
    """Expand a ``YYMMDD-NNNC`` id to twelve digits with a century rule.

    The century is 19 when the id's first character is greater (as text)
    than the first digit of the reference year, else 20. Returns the
    columns ``birth_year``, ``birth_text`` (``YYYY-MM-DD``), ``national_id``,
    ``birth_date`` and ``is_id_error``.
    """
    src = _col(c)
    century = F.when(F.substring(src, 1, 1) > F.lit(str(as_of.year)[0]), F.lit("19")).otherwise(F.lit("20"))
    yy = F.substring(src, 1, 2)
    birth_year = _digits_to_int(F.concat(century, yy))
    birth_text = F.concat(century, yy, F.lit("-"), F.substring(src, 3, 2), F.lit("-"), F.substring(src, 5, 2))
    national_id = F.concat_ws("", F.replace(birth_text, F.lit("-"), F.lit("")), F.right(src, F.lit(4)))
    birth_date = F.when(birth_text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(birth_text, "yyyy-MM-dd"))
    return {
        "birth_year": birth_year,
        "birth_text": birth_text,
        "national_id": national_id,
        "birth_date": birth_date,
        "is_id_error": F.when(birth_date.isNull(), 1).otherwise(0),
    }

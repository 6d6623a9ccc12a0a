"""Code mappings and 0/1 flags used by the student, school and grade models.

Codes compare ignoring case and trailing spaces. Flags are ints, never
booleans, and a tri-state flag uses -1 for unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col, folded_equals, folded_in

# Roster school-type codes and the school form they stand for.
SCHOOL_FORM_BY_CODE: tuple[tuple[str, str], ...] = (
    ("GR", "Grundskola"),
    ("GRS", "Grundskola anpassad"),
    ("GY", "Gymnasieskola"),
)

# Old export school-type codes and the school type they stand for.
LEGACY_SCHOOL_TYPE_BY_CODE: tuple[tuple[str, str], ...] = (
    ("BO", "Förskola"),
    ("GR11", "Grundskola"),
    ("GRAN", "Grundskola anpassad"),
    ("GY11", "Gymnasieskola"),
    ("GY25", "Gymnasieskola"),
)

# Organisation school-type codes behind each school flag.
SCHOOL_TYPE_FLAGS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("is_preschool", ("FS",)),
    ("is_preschool_class", ("FKLASS",)),
    ("is_compulsory", ("GR",)),
    ("is_compulsory_adapted", ("GRS",)),
    ("is_upper_secondary", ("GY",)),
    ("is_upper_secondary_adapted", ("GYS",)),
    ("is_after_school", ("FTH", "OPPFTH")),
)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def map_codes(c: ColumnOrName, mapping, keep_unknown: bool = True) -> Column:
    """Replace known codes by labels; unknown codes stay (or become NULL)."""
    src = _col(c)
    expr = None
    for code, label in mapping:
        cond = folded_equals(src, code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(src) if keep_unknown else expr


def school_form_from_code(c: ColumnOrName) -> Column:
    """GR, GRS and GY to their school form; other codes unchanged."""
    return map_codes(c, SCHOOL_FORM_BY_CODE, keep_unknown=True)


def sex_label(c: ColumnOrName) -> Column:
    """Roster sex: Kvinna gives 'Flicka', Man gives 'Pojke', anything else NULL."""
    return F.when(folded_equals(c, "Kvinna"), F.lit("Flicka")).when(folded_equals(c, "Man"), F.lit("Pojke"))


def legacy_sex_label(c: ColumnOrName) -> Column:
    """Old export sex: f gives 'Flicka', p gives 'Pojke', else NULL."""
    return F.when(folded_equals(c, "f"), F.lit("Flicka")).when(folded_equals(c, "p"), F.lit("Pojke"))


def year_level_label(school_type: ColumnOrName, school_year: ColumnOrName) -> Column:
    """Year level as reports show it: 'G n' in upper secondary, 'FK' for year 0, else the year."""
    year_text = _col(school_year).cast("string")
    return (
        F.when(folded_equals(school_type, "GY"), F.concat(F.lit("G "), year_text))
        .when(_col(school_year) == 0, F.lit("FK"))
        .otherwise(year_text)
    )


def legacy_year_level_label(school_type: ColumnOrName, year: ColumnOrName) -> Column:
    """Old export year level: 'G ' + year in upper secondary, F gives FK, blank preschool gives F."""
    y = _col(year)
    return (
        F.when(folded_in(school_type, ("GY11", "GY25")), F.concat(F.lit("G "), y))
        .when(folded_equals(y, "F"), F.lit("FK"))
        .when((y == "") & folded_equals(school_type, "BO"), F.lit("F"))
        .otherwise(y)
    )


def admin_school_form(c: ColumnOrName) -> Column:
    """Admin extract school form: Gymnasie... gives Gymnasieskola, Anpassad grundskola is renamed."""
    src = _col(c)
    return (
        F.when(src.ilike("gymnasie%"), F.lit("Gymnasieskola"))
        .when(folded_equals(src, "Anpassad grundskola"), F.lit("Grundskola anpassad"))
        .otherwise(src)
    )


def primary_school_type(is_preschool: ColumnOrName, is_upper_secondary: ColumnOrName,
                        is_compulsory: ColumnOrName) -> Column:
    """First match wins: Förskola, Gymnasieskola, Grundskola, else NULL."""
    return (
        F.when(_col(is_preschool) == 1, F.lit("Förskola"))
        .when(_col(is_upper_secondary) == 1, F.lit("Gymnasieskola"))
        .when(_col(is_compulsory) == 1, F.lit("Grundskola"))
    )


def type_flags_from_list(codes: ColumnOrName) -> dict[str, Column]:
    """Seven 0/1 school flags from a list of type codes, without exploding it."""
    arr = _col(codes)

    def matches(targets: list[str]):
        return lambda x: F.lower(F.rtrim(x)).isin(targets)

    out = {}
    for name, wanted in SCHOOL_TYPE_FLAGS:
        hit = F.exists(arr, matches([w.lower() for w in wanted]))
        out[name] = flag(F.coalesce(hit, F.lit(False)))
    return out


def postcode_residency(c: ColumnOrName, prefix: str, codes) -> Column:
    """1 inside the home municipality, 0 outside, -1 when unknown (NULL or blank)."""
    src = _col(c)
    return (
        F.when(F.substring(src, 1, len(prefix)) == prefix, F.lit(1))
        .when(F.coalesce(F.rtrim(src), F.lit("")) == "", F.lit(-1))
        .when(F.rtrim(src).isin(list(codes)), F.lit(1))
        .otherwise(F.lit(0))
    )


def residency_from_municipality(c: ColumnOrName, home: str) -> Column:
    """1 for the home municipality, 0 for any other value (also ''), -1 for NULL."""
    src = _col(c)
    return F.when(src.isNull(), F.lit(-1)).when(folded_equals(src, home), F.lit(1)).otherwise(F.lit(0))


def municipal_from_provider(c: ColumnOrName) -> Column:
    """1 for Intern, 0 for Extern, -1 otherwise."""
    return F.when(folded_equals(c, "Intern"), F.lit(1)).when(folded_equals(c, "Extern"), F.lit(0)).otherwise(F.lit(-1))


def term_label(term: ColumnOrName, archive: ColumnOrName) -> Column:
    """'VT - ' + last two archive characters, 'HT - ' + first two, else NULL."""
    a = _col(archive)
    return (
        F.when(folded_equals(term, "VT"), F.concat(F.lit("VT - "), F.right(a, F.lit(2))))
        .when(folded_equals(term, "HT"), F.concat(F.lit("HT - "), F.left(a, F.lit(2))))
    )


def academic_year_number(archive: ColumnOrName) -> Column:
    """First two characters of an ``archive`` such as ``23/24`` as a number."""
    return F.substring(_col(archive), 1, 2).try_cast("int")


def grade_row_key(*cols: ColumnOrName) -> Column:
    """Concatenation of the given columns without separator, NULL as '', first 256 characters."""
    return F.substring(F.concat_ws("", *[_col(c) for c in cols]), 1, 256)


GRADE_KEY_COLUMNS: tuple[str, ...] = ("archive", "term", "year", "gradesubjectid", "gradeid", "gradedate", "studentid")


def grade_flags(grade: ColumnOrName, subject_code: ColumnOrName, core_subjects) -> dict[str, Column]:
    """Core-subject, fail, pass, missing and grade-3 flags of a grade row.

    Fail is F or Saknas; anything else passes, NULL and blank included.
    """
    is_fail = flag(folded_in(grade, ("F", "Saknas")))
    return {
        "is_core": flag(folded_in(subject_code, core_subjects)),
        "is_fail": is_fail,
        "is_pass": F.lit(1) - is_fail,
        "is_missing": flag(folded_equals(grade, "Saknas")),
        "is_grade_3": flag(folded_equals(grade, "3")),
    }


def legacy_stage(birth_year: ColumnOrName, school_type: ColumnOrName, as_of) -> Column:
    """School stage of an old-export student on the reference day.

    Förskola when born in or after ``year - 5`` (from August) or ``year - 6``
    (before August); otherwise by export school type.
    """
    limit = as_of.year - (5 if as_of.month >= 8 else 6)
    by_type = map_codes(school_type, [p for p in LEGACY_SCHOOL_TYPE_BY_CODE if p[0] != "BO"], keep_unknown=False)
    return F.when(_col(birth_year) >= limit, F.lit("Förskola")).otherwise(by_type)


def legacy_school_type(school_type: ColumnOrName) -> Column:
    return map_codes(school_type, LEGACY_SCHOOL_TYPE_BY_CODE, keep_unknown=False)


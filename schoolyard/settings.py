"""Run settings shared by every job.

All local constants of the school-statistics transform live in one frozen
dataclass, so a run is reproducible: the reference day (``as_of``) is an
argument, never the wall clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # The day the run describes; every age, "open today" and stamp uses it.
    as_of: dt.date = dt.date(2026, 6, 15)
    # Admissions and exits count only when dated strictly after this day.
    admission_cutoff: dt.date = dt.date(2025, 8, 1)
    # Home municipality: its name in the admin extracts and its code on organisations.
    home_municipality: str = "Vinterö"
    home_municipality_code: str = "1407"
    # The municipality's own upper-secondary school (admission events carry only its name).
    home_upper_secondary_school: str = "Vinterö marina gymnasiet"
    # Postal codes inside the home municipality: any code starting with this prefix,
    # plus these island codes (written with the space).
    home_postcode_prefix: str = "475"
    home_postcodes: tuple[str, ...] = (
        "430 90", "430 92", "430 93", "430 94", "430 95", "430 96", "430 97",
    )
    # Grades from this academic year on: first two characters of `archive` above it.
    first_grade_year_after: int = 22
    # Students must be younger than this (age in whole 365.25-day years).
    max_age: int = 25
    # Enrolments at this organisation are not schooling and are left out.
    excluded_enrolment_school: str = "Kulturskolan"
    # Admin-extract school that is always run by the municipality.
    always_internal_school: str = "Skolpliktsbevakning"
    # Year-6 grades recorded at a 7-9 school belong to its F-6 school:
    # legacy school name -> current school id, and -> legacy school number.
    year6_override_ids: tuple[tuple[str, str], ...] = (
        ("Norrbacka skola 7-9", "5f0c2a11-7e3b-4c9d-9a01-3b6e2f4d8c10"),
        ("Åsens skola 7-9", "b81d4e02-19aa-4f3e-8c55-0d7a9e6b1f22"),
    )
    year6_override_orgids: tuple[tuple[str, str], ...] = (
        ("Norrbacka skola 7-9", "2"),
        ("Åsens skola 7-9", "4"),
    )
    # Core subjects (subject codes) for the core pass rate.
    core_subjects: tuple[str, ...] = ("SV", "EN", "MA")
    # Open validity intervals are shown with this end date.
    open_end_sentinel: dt.date = dt.date(3999, 1, 1)
    # Registers of the sketches for approximate distinct counts, as a power of two (16,384).
    sketch_log2_size: int = 14


DEFAULT = Settings()

"""Column expressions built only from Spark's own functions (no Python UDFs).

- :mod:`.text`: case-insensitive comparison, truncation, title case.
- :mod:`.ids`: national-id parsing and match keys.
- :mod:`.dates`: ages, academic years, validity periods, blank-aware casts.
- :mod:`.codes`: code mappings and 0/1 or tri-state flags.
"""

from . import codes, dates, ids, text

__all__ = ["codes", "dates", "ids", "text"]

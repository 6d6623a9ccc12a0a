"""Structured Streaming jobs.

- :mod:`.admissions`: the currently admitted students, maintained from a
  stream of admission events (late and re-sent events included).
"""

__all__ = []

"""The models, checks and measures, each a function of input DataFrames.

- :mod:`.schools`: school dimension, type flags, id matching, crosswalk.
- :mod:`.students`: enrolments, classes, placements, person checks, students.
- :mod:`.admissions`: admission events to currently admitted students.
- :mod:`.admin`: the student-admin roster and its dimension.
- :mod:`.grades`: the grade fact and reports over the raw grade export.
- :mod:`.legacy`: old student models on the flat legacy export.
- :mod:`.measures`: report measures over the published tables.
- :mod:`.quality`: load gates and cross-source reconciliation.
"""

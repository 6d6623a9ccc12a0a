"""One function per job, each taking ``(spark, source_dir)`` and returning a DataFrame.

``source_dir`` is a folder holding one Parquet data set per input table
(see :mod:`schoolyard.tables`). Jobs that land or publish tables replace
them under the session's shared work folder and return the stored table.

- :mod:`.landing`: landed files, the nested admission export, bronze copies.
- :mod:`.roster`: schools, enrolments, classes, placements, persons, students.
- :mod:`.admissions`: admitted students, leavers, school forms, flows.
- :mod:`.admin`: the student-admin roster and dimension, cross-source ids.
- :mod:`.grades`: the grade fact and reports on the raw grade export.
- :mod:`.legacy`: old student models on the flat legacy export.
- :mod:`.measures`: report measures.
- :mod:`.marts`: the whole transform, Parquet export, database publishing.
- :mod:`.stream`: the streaming admitted-students job.
"""

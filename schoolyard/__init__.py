"""School statistics on Spark.

Reads the landed exports of a municipal school administration (roster
tables, the old grade export, admission events and delimited admin
extracts), reconciles them and publishes a star schema of schools,
students and grades with the report measures on top.

Layout:

- :mod:`schoolyard.functions`: Column expressions (ids, dates, codes, text).
- :mod:`schoolyard.operators`: relational building blocks.
- :mod:`schoolyard.sources`: landed-file parsing, nested exports, sinks.
- :mod:`schoolyard.plans`: the models, checks and measures.
- :mod:`schoolyard.streaming`: the continuously maintained admissions.
- :mod:`schoolyard.jobs`: one function per job, taking ``(spark, source_dir)``.
"""

from .settings import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]

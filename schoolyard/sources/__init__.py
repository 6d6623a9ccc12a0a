"""Reading landed inputs and writing results.

- :mod:`.landed_files`: delimited exports stored as whole files: dialect
  detection, header names, parsing, quarantine of malformed lines.
- :mod:`.nested_export`: the nested admission export, flattened, with its
  lists as child tables.
- :mod:`.sinks`: replacing tables, snapshots, Parquet export, JDBC publish.
- :mod:`.database`: partitioned JDBC reads and SQL views over models.
"""

from . import landed_files, sinks

__all__ = ["landed_files", "sinks"]

"""Reading real export files from a landing folder, with each row's file and file time.

The old system's tables are tab-separated UTF-8 files with a header line. Spark's CSV reader
splits a large file over many tasks. The admin extracts come in mixed dialects;
:mod:`.landed_files` reads those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

MALFORMED = "_malformed"


def read_tab_separated(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """All lines of a folder's files as text columns plus ``source_path``, ``file_modified_at`` and ``_malformed``.

    An empty field gives ``''``. ``_malformed`` holds the line where its number of fields is wrong, else NULL.
    """
    schema = StructType()
    for name in (*columns, MALFORMED):
        schema = schema.add(name, StringType())
    lines = (spark.read.schema(schema).option("sep", "\t").option("header", True).option("enforceSchema", False)
             .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
             .option("columnNameOfCorruptRecord", MALFORMED).option("recursiveFileLookup", True).csv(folder))
    return lines.select(
        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns],
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"), MALFORMED)

"""Intermediate tables in the folder all executors share.

A stored table cuts the lineage: a lost executor re-reads it instead of
recomputing what led to it, and its size on disk tells Spark whether a later
join may broadcast it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from schoolyard.session import table_path

_folders: list[str] = []


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back."""
    spark = df.sparkSession
    path = table_path(spark, "scratch", uuid.uuid4().hex)
    _folders.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clear(spark: SparkSession) -> None:
    """Delete the intermediate tables this process has stored.

    Call it once every result that reads them is written.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _folders:
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop())
        path.getFileSystem(conf).delete(path, True)

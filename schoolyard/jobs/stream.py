"""Streaming job: the currently admitted students from admission events read as a stream."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path
from ..settings import DEFAULT, Settings
from ..streaming import admissions as stream_admissions
from ..tables import table_location


def admitted_students_stream(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT,
                             max_files_per_trigger: int | None = None, compact_after: int = 50) -> DataFrame:
    """Consume every admission event available now as a stream and return the admitted students.

    Progress and the change log live in the work folder, one location per
    event source, so a second run only reads events that arrived since, a
    run stopped part-way resumes where it stopped, and two sources never
    share state. Once ``compact_after`` batches have arrived since the last
    snapshot, the change log is folded into a new snapshot, so reading the
    result does not grow with the stream's age.
    """
    path = table_location(source_dir, "admission_events")
    schema = spark.read.parquet(path).schema
    events = stream_admissions.read_event_stream(spark, path, schema, max_files_per_trigger)
    # The full address as Spark resolves it, so it does not depend on the working directory.
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    address = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()
    source_key = hashlib.sha1(address.encode("utf-8")).hexdigest()[:16]
    base = table_path(spark, "stream", f"admitted_students_{source_key}")
    query = stream_admissions.start_admitted_stream(
        events, os.path.join(base, "changes"), os.path.join(base, "checkpoint")
    )
    query.awaitTermination()
    changes, snapshots = os.path.join(base, "changes"), os.path.join(base, "snapshots")
    last_batch = query.lastProgress["batchId"] if query.lastProgress else -1
    _, covered = stream_admissions.latest_snapshot(spark, snapshots)
    if last_batch - covered >= compact_after:
        stream_admissions.compact_changes(spark, changes, snapshots)
    return stream_admissions.admitted_from_changes(spark, changes, settings, snapshots)

"""The streaming admitted-students job agrees with the batch model.

Events arrive in several files, one of them late and holding re-sent
events; the stream folds them in any batching to the batch result.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from schoolyard.plans import admissions

from .conftest import row_bag


def test_stream_job_keeps_sources_apart(spark, data_root):
    from schoolyard.jobs import stream

    small, larger = (os.path.join(data_root, sf) for sf in ("sf0.001", "sf0.01"))
    first = stream.admitted_students_stream(spark, small)
    second = stream.admitted_students_stream(spark, larger)
    events = spark.read.parquet(os.path.join(larger, "admission_events.parquet"))
    assert row_bag(second.collect()) == row_bag(admissions.admitted_students(events).collect())
    assert row_bag(stream.admitted_students_stream(spark, small).collect()) == row_bag(first.collect())

"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolyard.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules, scratch
from schoolyard.session import table_path
from schoolyard.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those left without text go."""
    cut = line_dedup.remove_repeated_lines(docs)
    changed = F.col("n_removed") > 0
    return (cut.filter(~changed | (F.size(quality_rules.words_of(F.col("text"))) > 0))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest id."""
    groups = jaccard_join.near_duplicates(docs.select("doc_id", "text"))
    others = groups.filter("doc_id > component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no notable share of the benchmark's passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every document in a training sequence."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the last stage's table."""
    docs = read_table(spark, source_dir, "documents")
    base = table_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        scratch.clear(spark)
    return docs

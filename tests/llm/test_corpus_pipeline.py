"""The corpus pipeline's stages keep their promises on the odd tables, and run() removes its intermediates."""

from __future__ import annotations

import os

import corpus_pipeline
from schoolyard.llm import jaccard_join, quality_rules, scratch
from schoolyard.session import table_path


def test_stages(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    columns, tables = docs.columns, [docs]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, tables[-1], source).write.parquet(str(tmp_path / str(number)))
        tables.append(spark.read.parquet(str(tmp_path / str(number))))
    assert all(t.columns == columns for t in tables[:-1])
    sizes = [t.count() for t in tables[:-1]]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    assert quality_rules.keep_good(tables[1]).count() == sizes[1]
    groups = jaccard_join.near_duplicates(tables[3])
    assert groups.where("component_id <> doc_id").count() == 0
    assert tables[-1].select("doc_id").distinct().count() == sizes[-1]


def test_run_leaves_only_stage_tables(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    scratch.clear(spark)
    assert corpus_pipeline.run(spark, source).count() > 0
    assert os.listdir(table_path(spark, "scratch", "")) == []

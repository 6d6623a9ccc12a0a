"""Each operator applied to the whole tables of a source folder.

Every function takes ``(spark, source_dir)`` and returns a DataFrame of ids,
counts and digests derived from what its operator returns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolyard.llm import centroids, decontamination, html_text, jaccard_join, line_dedup, packing, quality_rules, scratch, secret_scan, substring_dedup, token_rollup, url_reputation, warc
from schoolyard.session import table_path
from schoolyard.tables import read_table

# Site rules that come before any reputation.
URL_RULES = (
    url_reputation.UrlRule("block", "net"),
    url_reputation.UrlRule("allow", "example.net", "/en/"),
    url_reputation.UrlRule("block", "example.com", "/de/"),
    url_reputation.UrlRule("allow", "org", "/fr/"),
)

# Vocabularies whose totals are kept side by side.
TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return quality_rules.score(docs).select(
        "doc_id", *[f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "failed_rules")])


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with later copies of three-line windows removed, and how many lines went."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's set size and the group of near duplicates it belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, source_dir, "documents").select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found in it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, source_dir, "benchmark"), keep=["doc_id"])
    items = F.col("contamination.items")
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contamination.contaminated")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in a training sequence."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return packing.pack_texts(docs)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size, digest and record type."""
    folder = table_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(read_table(spark, source_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed. A page labelled low in quality or toxic counts as bad."""
    labels = read_table(spark, source_dir, "labels")
    outcomes = labels.select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return url_reputation.judge(read_table(spark, source_dir, "pages").select("page_id", "url"), outcomes, URL_RULES)


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens per source, language and tokenizer version.

    All documents are added for each tokenizer, then exact copies of an earlier text are
    withdrawn. The ``_added`` columns are therefore the whole table's totals, ``docs`` and
    ``tokens`` those of its distinct texts.
    """
    folder = table_path(spark, "token_totals", uuid.uuid4().hex)
    docs = read_table(spark, source_dir, "documents")
    for tokenizer in TOKENIZERS:
        counted = token_rollup.count_tokens(docs.select("doc_id", "source", "lang", "text"), tokenizer)
        token_rollup.commit(counted, folder, tokenizer)
    texts = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = scratch.store(texts.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    copies = texts.join(first, ["a", "b"]).filter("doc_id > first").select(
        "doc_id", F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("lang"),
        F.explode(F.array(*map(F.lit, TOKENIZERS))).alias("tokenizer"), F.lit(None).cast("long").alias("tokens"))
    token_rollup.commit(copies, folder, "copies")
    return token_rollup.totals(spark, folder)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_text(read_table(spark, source_dir, "pages"), keep=["page_id", "url"]).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What exact substring deduplication removes from every document, and a digest of the rest."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every usable embedding, its distance and a digest of the cluster's centroid."""
    found = centroids.cluster(read_table(spark, source_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds credentials, as ``kind:start:end``, and a digest of what the patterns find."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.learn(docs), keep=["doc_id"])
    by_patterns = F.filter("secrets", lambda s: s.kind != secret_scan.TAGGED)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(listed(by_patterns), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

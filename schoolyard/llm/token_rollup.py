"""Token totals by source, language and tokenizer version, kept up to date by change batches.

Totals are sums of signed rows. A new document adds a row. A deleted one adds its negative,
and a revised count adds the old row's negative and the new row. So every batch is a small
table of its own, and the totals are the sum over batches, in any order.

A batch is written aside and renamed into place under its id. A batch whose id is already
committed is skipped, so a batch may be sent again after any failure.

A change has a document id, a tokenizer version and a count, or a NULL count to delete the
document for that version. Deleting an unknown document changes nothing. One batch should
hold one change per document and version; of several, the largest count wins. Rows with
a NULL id or version are left out, as no later batch could take them back. NULL sources and
languages have totals of their own. A NULL or empty text has no tokens but counts as a document.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store

# How the byte-pair vocabularies split a text before merging: contractions, then words,
# numbers and symbols with the space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

GROUPS = ("source", "lang", "tokenizer")
LEDGER = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"
TOTALS = ("source string, lang string, tokenizer string, docs_added long, docs_removed long, "
          "tokens_added long, tokens_removed long")

_encodings: dict[str, object] = {}


def _encoding(name: str, vocabulary: bytes):
    """The tokenizer of a rank file, built once per Python process."""
    if name not in _encodings:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[name]


def count_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with ``tokenizer`` and ``tokens``, by the rank file ``<tokenizer>.tiktoken``.

    The file is read once here and sent to the tasks. ``folder`` defaults to TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken"), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [c for c in docs.columns if c not in (text, "tokens", "tokenizer")]
    rows = docs.select(F.struct(*[f"`{c}`" for c in names]).alias("row"), F.col(f"`{text}`").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer, vocabulary.value)
        for batch in batches:
            tokens = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(tokens, pa.int64())], ["row", "tokens"])

    schema = rows.select("row").schema.add("tokens", "long")
    return rows.mapInArrow(count, schema).select("row.*", F.lit(tokenizer).alias("tokenizer"), "tokens")


def _storage(spark: SparkSession, path: str):
    """The path and the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def commit(changes: DataFrame, folder: str, batch: str) -> bool:
    """Apply ``changes`` (doc_id, source, lang, tokenizer, tokens) as ``batch``; False if it was there already."""
    spark = changes.sparkSession
    target, files = _storage(spark, f"{folder}/batches/batch={batch}")
    if files.exists(target):
        return False
    # Stored, as it is read twice and counting tokens is the costly part.
    new = store(changes.filter("doc_id is not null and tokenizer is not null").groupBy("doc_id", "tokenizer")
                .agg(F.max(F.struct("tokens", "source", "lang")).alias("c")).select("doc_id", "tokenizer", "c.*"))
    added = new.filter("tokens is not null").select(
        "doc_id", "source", "lang", "tokenizer", F.lit(1).cast("long").alias("docs"), F.col("tokens").cast("long"))
    delta = added
    if files.exists(target.getParent()):
        ledger = spark.read.schema(LEDGER).parquet(f"{folder}/batches/*/ledger")
        held = ledger.join(new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi").groupBy(
            "doc_id", *GROUPS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs > 0")
        delta = added.unionByName(held.withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")}))
    aside = f"{folder}/aside/{uuid.uuid4().hex}"
    delta.write.parquet(f"{aside}/ledger")
    signed = spark.read.schema(LEDGER).parquet(f"{aside}/ledger")
    part = lambda name, sign: F.sum(F.when(sign * F.col("docs") > 0, sign * F.col(name)).otherwise(0))
    signed.groupBy(*GROUPS).agg(
        part("docs", 1).alias("docs_added"), part("docs", -1).alias("docs_removed"),
        part("tokens", 1).alias("tokens_added"), part("tokens", -1).alias("tokens_removed"),
    ).write.parquet(f"{aside}/totals")
    files.mkdirs(target.getParent())
    return files.rename(_storage(spark, aside)[0], target)


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals per source, language and tokenizer, with what was added and removed so far."""
    sums = ("docs_added", "docs_removed", "tokens_added", "tokens_removed")
    added = spark.read.schema(TOTALS).parquet(f"{folder}/batches/*/totals").groupBy(*GROUPS).agg(
        *[F.sum(c).alias(c) for c in sums])
    return added.withColumns({"docs": F.col("docs_added") - F.col("docs_removed"),
                              "tokens": F.col("tokens_added") - F.col("tokens_removed")})

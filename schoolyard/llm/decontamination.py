"""Benchmark decontamination: find test passages inside training documents.

The windows of 13 consecutive words of every benchmark item form a hash set that
is broadcast. Each document's word windows are looked up in it; a hit is verified
word by word. Items of fewer than 13 words are one window each. Words are runs of
letters and digits, lower-cased, so punctuation and spacing do not hide a copy.

The benchmark is read in blocks of bounded size, so its hash set always fits: a
benchmark larger than ``BLOCK_BYTES`` takes one pass over the documents per block.

A NULL or empty document has no words and no hits. A benchmark row without words
matches nothing; one with a NULL id marks words but is not listed. Rows that repeat
an item or a document are each handled on their own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from schoolyard.llm.scratch import store
from schoolyard.llm.words import PUNCTUATION, Words, blocks

WINDOW_WORDS = 13
# A document is contaminated when at least so many percent of its words lie in hits.
MIN_PERCENT = 5
# Benchmark text per broadcast block; its index takes about five times as much.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 20
SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))


@dataclass
class WindowIndex:
    """The distinct windows of one length, sorted by hash, and the items holding each."""

    size: int
    values: np.ndarray
    starts: np.ndarray
    first_owner: np.ndarray
    owners: np.ndarray
    maybe: np.ndarray

    def find(self, text: Words, item_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a document word starts a known window, and which window it is."""
        starts, values = text.windows(self.size)
        likely = np.flatnonzero(self.maybe[values >> np.uint64(64 - _FILTER_BITS)])
        starts, values = starts[likely], values[likely]
        at = np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)
        hit = np.flatnonzero(self.values[at] == values)
        starts, at = starts[hit], at[hit]
        same = np.ones(len(at), bool)
        for k in range(self.size):
            same &= text.hashes[starts + k] == item_words[self.starts[at] + k]
        return starts[same], at[same]


@dataclass
class Benchmark:
    """One block of benchmark items, ready to be looked up."""

    ids: pa.Array
    words: np.ndarray
    windows: list[WindowIndex]


def build_index(ids: pa.Array, texts: pa.Array, window: int = WINDOW_WORDS) -> Benchmark:
    """The window index of benchmark items held in memory."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    words, total = [], 0
    for at, block in blocks(texts, PUNCTUATION):
        counts = block.counts
        for size in {min(int(n), window) for n in counts if n}:
            starts, values = block.windows(size)
            owner = np.searchsorted(block.first, starts, "right") - 1
            used = (counts[owner] >= window) if size == window else (counts[owner] == size)
            found.setdefault(size, []).append((values[used], starts[used] + total, owner[used] + at))
        words.append(block.hashes)
        total += len(block.hashes)
    windows = []
    for size, parts in sorted(found.items()):
        values, starts, owners = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(values, kind="stable")
        values, starts, owners = values[order], starts[order], owners[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[values >> np.uint64(64 - _FILTER_BITS)] = True
        windows.append(WindowIndex(size, values[first], starts[first], np.append(first, len(values)), owners, maybe))
    return Benchmark(ids.cast(pa.string()), np.concatenate(words) if words else np.empty(0, np.uint64), windows)


def _lists(owner: np.ndarray, n: int) -> pa.Array:
    """Offsets of ``n`` lists whose sorted elements belong to ``owner``."""
    return pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())


def scan(text: Words, benchmark: Benchmark) -> list[pa.Array]:
    """Per document: its words, the hit word ranges [start, end), and the items that occur."""
    n, total = len(text), len(text.hashes)
    change = np.zeros(total + 1, np.int64)
    pairs = [np.empty((0, 2), np.int64)]
    for index in benchmark.windows:
        starts, which = index.find(text, benchmark.words)
        change += np.bincount(starts, minlength=total + 1) - np.bincount(starts + index.size, minlength=total + 1)
        owner = np.searchsorted(text.first, starts, "right") - 1
        seen = np.unique(np.stack([owner, which], axis=1), axis=0)
        runs = index.first_owner[seen[:, 1] + 1] - index.first_owner[seen[:, 1]]
        at = np.repeat(index.first_owner[seen[:, 1]] - np.append(0, np.cumsum(runs)[:-1])[: len(runs)], runs) + np.arange(runs.sum())
        pairs.append(np.unique(np.stack([np.repeat(seen[:, 0], runs), index.owners[at]], axis=1), axis=0))
    hit = np.cumsum(change)[:total] > 0
    before = np.append(False, hit[:-1])[:total]
    inner = text.first[(text.first > 0) & (text.first < total)]
    before[inner] = False
    start = np.flatnonzero(hit & ~before)
    after = np.append(hit[1:], False)[:total]
    after[inner - 1] = False
    end = np.flatnonzero(hit & ~after) + 1
    owner = np.searchsorted(text.first, start, "right") - 1
    items = np.unique(np.concatenate(pairs), axis=0)
    span = pa.StructArray.from_arrays(
        [pa.array(start - text.first[owner], pa.int32()), pa.array(end - text.first[owner], pa.int32())], ["start", "end"])
    return [pa.array(text.counts, pa.int64()), pa.ListArray.from_arrays(_lists(owner, n), span),
            pa.ListArray.from_arrays(_lists(items[:, 0], n), benchmark.ids.take(pa.array(items[:, 1])))]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: Sequence[str] | None = None,
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) plus one struct column ``contamination``.

    It holds ``n_words``, ``n_hit`` (words inside hits), ``spans`` (hit word ranges,
    end excluded), ``items`` (ids of the occurring items as sorted strings) and
    ``contaminated``. An existing column of that name is replaced.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c != "contamination"]
    found = docs.select(
        F.struct(*[f"`{c}`" for c in names]).alias("row"), F.col(f"`{text}`").alias("text"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    items = benchmark.select(F.col(f"`{item_key}`").cast("string").alias("id"), F.col(f"`{item_text}`").alias("text"))
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(n_blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        columns = [part.column(c).combine_chunks() for c in ("id", "text")]
        found = _look_up(found, build_index(*columns), last=block == n_blocks - 1)
    ordered = F.array_sort("spans")
    n_hit = F.aggregate(ordered, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["to"], s["start"]))).alias("n"),
        F.greatest(acc["to"], s["end"]).alias("to")))["n"].cast("long")
    return found.withColumn("n_hit", n_hit).select("row.*", F.struct(
        "n_words", "n_hit", ordered.alias("spans"),
        F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= MIN_PERCENT * F.col("n_words"))).alias("contaminated"),
    ).alias("contamination"))


def _look_up(found: DataFrame, index: Benchmark, last: bool) -> DataFrame:
    """Add one benchmark block's hits to ``spans`` and ``items``. After the last block the text is dropped."""
    shared = found.sparkSession.sparkContext.broadcast(index)
    kept = [c for c in ("row", "text", "spans", "items") if c != "text" or not last]
    schema = StructType([found.schema[c] for c in kept])
    for name, kind in (("n_words", LongType()), ("more_spans", SPANS), ("more_items", ArrayType(StringType()))):
        schema = schema.add(name, kind)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in blocks(batch.column("text"), PUNCTUATION):
                part = batch.select(kept).slice(at, len(words))
                yield pa.RecordBatch.from_arrays([*part.columns, *scan(words, shared.value)], names=schema.names)

    result = found.mapInArrow(look_up, schema).withColumns({
        "spans": F.concat("spans", "more_spans"), "items": F.concat("items", "more_items")}).drop("more_spans", "more_items")
    return result if last else store(result.drop("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    found = find_contamination(rows, benchmark, keep=["row"])
    return found.filter(~F.col("contamination.contaminated")).select("row.*")


def cut_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with every hit word range removed from ``text``.

    A range goes with its inner punctuation and spacing, and the white space after it.
    """
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    found = find_contamination(rows, benchmark, keep=["row", "text"])
    word, other = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    # Words and what stands between them alternate, so pieces[i] holds word i and what follows it.
    pieces = F.regexp_extract_all("text", F.lit(f"({word}{other})"))
    lead = F.regexp_extract("text", f"^({other})", 1)
    kept = F.concat(lead, F.array_join(F.filter(pieces, lambda _, i: ~F.exists(
        "contamination.spans", lambda s: (i >= s["start"]) & (i < s["end"]))), ""))
    clean = F.when(F.col("contamination.n_hit") > 0, kept).otherwise(F.col("text"))
    return found.select(*[(clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns])

"""Exact substring deduplication: remove every byte that lies in a string of 50 bytes
which also starts in a document with a smaller id.

The work follows the suffix-array construction by sampling. A sample of positions is chosen
so that any two equal strings of 50 bytes have a sampled position at the same offset. Sampled
positions are named by the bytes that follow, names are sorted, and only names that several
documents share go on. The remaining suffixes are derived from the sampled ones next to them:
each shared position brings the 50-byte strings around it, these are sorted, and equal
neighbours tell which of them an earlier document holds.

The sample is not the fixed difference cover (two thirds of all positions) but one chosen
by content: of the 16-byte grams in a string of 50 bytes, that with the smallest hash. Equal
strings choose equally, which is the property the difference cover is used for, and only
about one position in 17 is sampled.

Texts are UTF-8 bytes; a cut may fall inside a character. Strings never reach across documents,
and all comparisons are made on the input, not on what earlier cuts leave. A NULL text is
empty. Rows that share an id never remove each other's bytes; a hash of the text tells them
apart, so each loses only what an earlier document has of its own text. Ids are integers; a NULL id
comes before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from schoolyard.llm.scratch import store
from schoolyard.llm.words import BLOCK_BYTES, bytes_of, inverse_powers, mix, powers, text_bytes

STRING_BYTES = 50
GRAM_BYTES = 16
GRAMS = STRING_BYTES - GRAM_BYTES + 1
# Names with more occurrences than this are compared by Spark itself, string by string.
LARGE_NAME = 50_000
# Occurrences that one task compares at a time, on average.
BLOCK_OCCURRENCES = 4_000

_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
# What tells one text from all others.
DOCUMENT = ["id", "hash"]
RANGE = "id long, hash long, from int, to int"


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes."""
    n = len(data)
    if n < size:
        return np.empty(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, n), out=total[1:])
    return mix((total[size:] - total[:-size]) * inverse_powers(_BASE, n - size + 1))


def sample(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sampled positions of one text: position, name, and the first and last start of the
    strings that chose it. A string with several smallest grams chooses all of them."""
    grams = string_hashes(data, GRAM_BYTES)
    if len(grams) < GRAMS:
        return (np.empty(0, np.int64), grams[:0], np.empty(0, np.int64), np.empty(0, np.int64))
    least = _sliding(np.minimum, grams)
    # A gram is chosen if it is the smallest of any string around it.
    edge = np.zeros(GRAMS - 1, np.uint64)
    position = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge])) == grams)
    names = grams[position]
    # The strings that chose it are neighbours: one run of equal smallest hashes.
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    ends = np.append(starts[1:], len(least)) - 1
    low = np.searchsorted(starts, np.maximum(position - GRAMS + 1, 0), "right") - 1
    high = np.searchsorted(starts, np.minimum(position, len(least) - 1), "right") - 1
    run = low.copy()
    while len(other := np.flatnonzero((least[starts[run]] != names) & (run < high))):
        run[other] += 1
    return position, names, np.maximum(starts[run], position - GRAMS + 1), np.minimum(ends[run], position)


def _sliding(best: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``best`` of every ``GRAMS`` neighbours."""
    width = 1
    while width < GRAMS:
        step = min(width, GRAMS - width)
        values, width = best(values[:-step], values[step:]), width + step
    return values


def _each_text(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Number and bytes of each text of a batch."""
    data, offsets = text_bytes(batch.column("text"))
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        yield row, data[a:b]


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct names of each document's sampled positions."""
    for batch in batches:
        names = [np.unique(sample(data)[1]) for _, data in _each_text(batch)]
        documents = [np.repeat(batch.column(c).to_numpy(), [len(n) for n in names]) for c in DOCUMENT]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(names).view(np.int64)), *map(pa.array, documents)], ["name", *DOCUMENT])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shared position with the bytes of all strings that chose it."""
    for batch in batches:
        (ids, texts), found, size = (batch.column(c).to_numpy() for c in DOCUMENT), [], 0
        for row, data in _each_text(batch):
            shared = batch.column("names")[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
            _, names, first, last = sample(data)
            kept = np.isin(names, shared)
            names, first, lengths = names[kept], first[kept], last[kept] - first[kept] + STRING_BYTES
            found.append((names, np.full(len(names), ids[row]), np.full(len(names), texts[row]), first, lengths, data[_ranges(first, lengths)]))
            size += len(found[-1][-1])
            if size > BLOCK_BYTES:
                yield _occurrence_batch(found)
                found, size = [], 0
        if found:
            yield _occurrence_batch(found)


def _ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + lengths[i] - 1`` of all ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _occurrence_batch(found: list[tuple]) -> pa.RecordBatch:
    names, ids, hashes, starts, lengths, data = (np.concatenate(x) for x in zip(*found))
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(names.view(np.int64)), pa.array(ids), pa.array(hashes), pa.array(starts, pa.int32()), texts],
        ["name", *DOCUMENT, "start", "bytes"])


def _strings(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, occurrence and start of every string in the occurrences."""
    bytes_ = table.column("bytes")
    if isinstance(bytes_, pa.ChunkedArray):
        bytes_ = bytes_.combine_chunks()
    data, offsets = bytes_of(bytes_)
    counts = np.diff(offsets) - (STRING_BYTES - 1)
    within = np.arange(counts.sum()) - np.repeat(np.append(0, np.cumsum(counts)[:-1])[: len(counts)], counts)
    hashes = string_hashes(data, STRING_BYTES)[np.repeat(offsets[:-1], counts) + within]
    return (hashes, np.repeat(np.arange(len(counts)), counts),
            np.repeat(table.column("start").to_numpy(), counts) + within)


def _parts(table: pa.Table) -> Iterator[pa.Table]:
    """Runs of rows that hold about ``BLOCK_BYTES``, to bound the arrays over their strings."""
    size = np.cumsum(pc.binary_length(table.column("bytes")).to_numpy())
    ends = np.append(np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1, len(size))
    return (table.slice(a, b - a) for a, b in zip(np.append(0, ends[:-1]), ends))


def _smallest(strings: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct strings, sorted, and the smallest id of each."""
    order = np.argsort(strings)
    first = np.flatnonzero(np.append(True, strings[order[1:]] != strings[order[:-1]]))
    return strings[order[first]], np.minimum.reduceat(ids[order], first)


def _removed(table: pa.Table) -> pa.Table:
    """Byte ranges of a group's strings that a smaller id holds too.

    A common passage occurs in many documents, and often in some, with the same bytes around it. So the
    smallest ids are found on distinct bytes.
    """
    occurring = table.column("bytes").combine_chunks().dictionary_encode()
    least = np.full(len(occurring.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, occurring.indices.to_numpy(), table.column("id").to_numpy())
    known = []
    for part in _parts(pa.table({"bytes": occurring.dictionary, "id": least, "start": np.zeros(len(least), np.int32)})):
        strings, rows, _ = _strings(part)
        known.append(_smallest(strings, part.column("id").to_numpy()[rows]))
    strings, smallest = _smallest(*(np.concatenate(x) for x in zip(*known)))
    return pa.concat_tables(_later(part, strings, smallest) for part in _parts(table))


def _later(table: pa.Table, strings: np.ndarray, smallest: np.ndarray) -> pa.Table:
    """Byte ranges of the strings whose smallest id is another one."""
    hashes, rows, starts = _strings(table)
    ids = table.column("id").to_numpy()[rows]
    later = np.flatnonzero(ids > smallest[np.searchsorted(strings, hashes)])
    ids, texts, starts = ids[later], table.column("hash").to_numpy()[rows[later]], starts[later]
    order = np.lexsort((starts, texts, ids))
    ids, texts, starts = ids[order], texts[order], starts[order]
    # Neighbouring strings make one range.
    new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1]) | (starts[1:] > starts[:-1] + 1))[: len(ids)])
    last = np.append(new[1:], len(ids))[: len(new)] - 1
    return pa.table({"id": ids[new], "hash": texts[new], "from": starts[new].astype(np.int32), "to": (starts[last] + STRING_BYTES).astype(np.int32)})


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, rows, starts = _strings(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), *(pa.array(batch.column(c).to_numpy()[rows]) for c in DOCUMENT), pa.array(starts.astype(np.int32))],
            ["string", *DOCUMENT, "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's ranges and take them out of its bytes."""
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for row, data in _each_text(batch):
            ranges = batch.column("ranges")[row].as_py() or []
            change = np.zeros(len(data) + 1, np.int32)
            if ranges:
                np.add.at(change, [r["from"] for r in ranges], 1)
                np.add.at(change, [r["to"] for r in ranges], -1)
            gone = np.cumsum(change[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum()))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            ["row", "n_bytes", "n_removed", "n_spans", "kept"])


def _copies(rows: DataFrame) -> DataFrame:
    """(id, hash, size) of the documents whose whole text a smaller id has."""
    texts = rows.select(*DOCUMENT, F.octet_length("text").alias("size"), F.xxhash64(F.lit(1), "text").alias("b"))
    long = texts.where(F.col("size") >= STRING_BYTES)
    first = store(long.groupBy("hash", "b").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").drop("most"))
    return store(long.join(first, ["hash", "b"]).where("id > least").groupBy(*DOCUMENT).agg(F.max("size").alias("size")))


def repeated_ranges(rows: DataFrame) -> DataFrame:
    """(id, hash, ranges) of the bytes to remove, for ``rows`` (id, hash, text, row). Ranges may overlap.

    A document that is a copy as a whole goes as a whole; only the others are compared by strings.
    """
    copies = _copies(rows)
    names = rows.join(copies, DOCUMENT, "left_anti").select(*DOCUMENT, "text").mapInArrow(_names, "name long, id long, hash long")
    by_name = Window.partitionBy("name")
    shared = store(names.withColumns({"least": F.min("id").over(by_name), "most": F.max("id").over(by_name),
                                      "n": F.count(F.lit(1)).over(by_name)}).filter("least < most").select("name", *DOCUMENT, "n"))
    wanted = shared.groupBy(*DOCUMENT).agg(F.collect_set("name").alias("names"))
    # All columns go along, so that the final join with the texts can reuse this one's shuffle.
    occurrences = rows.join(wanted, DOCUMENT).select("row", *DOCUMENT, "text", "names").mapInArrow(
        _occurrences, "name long, id long, hash long, start int, bytes binary")

    large = store(shared.filter(F.col("n") > LARGE_NAME).select("name").distinct())
    count = shared.count() // BLOCK_OCCURRENCES + 1
    by_group = lambda found: found.withColumn("group", F.pmod("name", F.lit(count))).groupBy("group").applyInArrow(_removed, RANGE)
    if large.isEmpty():
        found = by_group(occurrences)
    else:
        occurrences = store(occurrences)
        strings = store(occurrences.join(large, "name", "left_semi").mapInArrow(_string_rows, "string long, id long, hash long, start int"))
        first = store(strings.groupBy("string").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                      .filter("least < most").drop("most"))
        found = by_group(occurrences.join(large, "name", "left_anti")).unionByName(
            strings.join(first, "string").filter("id > least").select(
                *DOCUMENT, F.col("start").alias("from"), (F.col("start") + STRING_BYTES).alias("to")))
    found = found.unionByName(copies.select(*DOCUMENT, F.lit(0).alias("from"), F.col("size").cast("int").alias("to")))
    return found.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("from", "to")).alias("ranges"))


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all but ``text`` by default) plus what is left of each text.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the
    remaining bytes); existing columns of these names are replaced.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    names = [c for c in (keep or docs.columns) if c not in (text, *added)]
    rows = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-1 << 63)).alias("id"),
                       F.xxhash64(F.col(f"`{text}`")).alias("hash"), F.col(f"`{text}`").alias("text"),
                       F.struct(*[f"`{c}`" for c in names]).alias("row"))
    joined = rows.join(repeated_ranges(rows), DOCUMENT, "left").select("row", *DOCUMENT, "text", "ranges")
    schema = joined.select("row").schema
    for name in added[:3]:
        schema = schema.add(name, "long")
    return joined.mapInArrow(_cut, schema.add("kept", "binary")).select("row.*", *added)

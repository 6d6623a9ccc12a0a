"""Conflict-constrained best-fit packing of documents into training sequences.

Pieces are placed longest first. Open sequences are kept in order of the room they
have left and carry two bitmaps: the sources and the duplicate clusters of what
they hold. The search starts at the tightest sequence a piece fits into and goes
on to the next roomier one until neither bitmap conflicts, so every piece gets the
tightest compatible sequence. If there is none, it opens a new one.

A text longer than a sequence is cut into full pieces and a rest; nothing is
dropped. Packing runs in blocks of about ``BLOCK_PIECES`` pieces, dealt out by
hash, so each task's state is bounded; a block leaves only its last few
sequences part-filled.

No sequence holds two pieces of one duplicate cluster. The same holds for sources,
except those so large that it would leave sequences part-empty: a source with m
times as many pieces as there are sequences is dealt into m lanes, and no sequence
holds two pieces of one lane.

A NULL source or cluster conflicts with nothing. Documents without length (or with a
NULL length) fill no sequence: their ``sequence_id`` is NULL. Rows that repeat an id
are each placed.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.quality_rules import words_of
from schoolyard.llm.scratch import store

SEQUENCE_WORDS = 2048
BLOCK_PIECES = 4096


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece, given longest first."""
    bits: tuple[dict, dict] = ({None: 0}, {None: 0})
    by_room: list[tuple[int, int]] = []
    source_maps: list[int] = []
    cluster_maps: list[int] = []
    placed, offsets = [], []
    for length, *marks in zip(lengths, sources, clusters):
        source, cluster = (known.setdefault(m, 1 << len(known)) for known, m in zip(bits, marks))
        at = bisect_left(by_room, (length, -1))
        while at < len(by_room) and (source_maps[by_room[at][1]] & source or cluster_maps[by_room[at][1]] & cluster):
            at += 1
        if at < len(by_room):
            room, number = by_room.pop(at)
        else:
            room, number = capacity, len(source_maps)
            source_maps.append(0)
            cluster_maps.append(0)
        placed.append(number)
        offsets.append(capacity - room)
        source_maps[number] |= source
        cluster_maps[number] |= cluster
        if room > length:
            insort(by_room, (room - length, number))
    return placed, offsets


def _pack_block(table: pa.Table) -> pa.Table:
    """Pack one block's pieces, longest first; equal lengths in order of key and piece."""
    table = table.sort_by([("length", "descending"), ("key", "ascending"), ("piece", "ascending")])
    placed, offsets = best_fit(*(table.column(c).to_pylist() for c in ("length", "lane", "cluster")),
                               capacity=table.column("capacity")[0].as_py())
    first = table.column("block")[0].as_py() << 32
    return table.select(["key", "piece", "start", "length"]).append_column(
        "sequence_id", pa.array([first + n for n in placed], pa.int64())).append_column(
        "offset", pa.array(offsets, pa.int64()))


def pack(rows: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Place ``rows`` (key, length, source, cluster) into sequences of ``capacity``.

    ``key`` and ``length`` are integers. Returns one row per piece: ``key``, ``piece``
    (its number within the row), ``start`` (where it begins in the row), ``length``,
    ``sequence_id`` and ``offset`` (where it begins in the sequence).
    """
    size = F.coalesce(F.col("length"), F.lit(0)).cast("long")
    last = F.greatest(F.floor((size - 1) / capacity), F.lit(0).cast("long"))
    pieces = store(
        rows.select(F.col("key").cast("long").alias("key"), "source", "cluster", size.alias("size"),
                    F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
        .withColumn("start", F.col("piece") * capacity)
        .withColumn("length", F.least(F.lit(capacity).cast("long"), F.col("size") - F.col("start")))
        .drop("size"))
    filled = pieces.filter("length > 0")
    words, count = filled.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
    sequences = words // capacity + 1
    # Fewer sources than a sequence has pieces on average can each have more pieces
    # than there are sequences, so this table is tiny at any scale.
    large = (filled.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / sequences).alias("lanes"))
             .filter("lanes > 1 and source is not null"))
    dealt = F.xxhash64("key", "piece")
    lane = F.xxhash64("source", F.pmod(dealt, F.coalesce("lanes", F.lit(1).cast("long"))))
    placed = (
        filled.join(F.broadcast(large), "source", "left")
        .select("key", "piece", "start", "length", F.when(F.col("source").isNotNull(), lane).alias("lane"),
                F.when(F.col("cluster").isNotNull(), F.xxhash64("cluster")).alias("cluster"),
                F.lit(capacity).alias("capacity"),
                F.pmod(F.xxhash64("piece", "key"), F.lit(count // BLOCK_PIECES + 1)).alias("block"))
        .groupBy("block").applyInArrow(
            _pack_block, "key long, piece long, start long, length long, sequence_id long, offset long"))
    empty = pieces.filter("length <= 0").select(
        "key", "piece", "start", "length", F.lit(None).cast("long").alias("sequence_id"),
        F.lit(None).cast("long").alias("offset"))
    return placed.unionByName(empty)


def pack_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
               capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """``pack`` for documents: lengths in words, equal texts as duplicate clusters."""
    body = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.size(words_of(body)).alias("length"),
                       F.col(f"`{source}`").alias("source"), F.xxhash64(body).alias("cluster"))
    return pack(rows, capacity).withColumnRenamed("key", key)

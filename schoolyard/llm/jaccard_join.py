"""Near duplicates: every pair of documents whose word shingles reach a Jaccard similarity.

A document's features are its distinct five-word shingles. Candidates come from
partition signatures (PartEnum): for sets of one size band the feature domain is
cut into partitions, few enough that two similar sets, which differ in a bounded
number of features, must agree on whole partitions. The hash of a partition's
features is a signature, and similar sets share signatures. Every candidate is
then checked on its full set, so only true links remain.

Bands double in size. A set near its band's upper end also signs for the next
band, where its larger partners are. A band's domain has about 0.75 partitions
per feature of its smallest set. Of two sets that are just similar enough, 42 %
of the partitions then agree and are not empty. ``SIGNATURES`` partitions are
signed, so the chance that such a pair shares none is 0.58 ** 48, below 1e-11
(sets under ``SINGLES`` features sign each feature on its own instead, and
cannot miss).

Large groups never form pairs of all their members:

- documents with equal sets are one class, represented by its smallest id;
- the classes that share a signature are compared at once, if there are at most
  ``SMALL_BUCKET``;
- of larger buckets only classes with several such signatures matter, because a similar
  pair shares several. Most of these just hold the same common passages. They sign again,
  now with the rarest quarter of their shingles: similar sets must share one of those,
  and texts that only have a passage in common do not;
- what still meets in large buckets are large groups of near copies. Such a cluster is
  first compared with its most typical members, which joins most of it. The members still
  apart are then compared with the whole cluster, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from schoolyard.llm.components import components
from schoolyard.llm.scratch import store
from schoolyard.llm.words import WHITE_SPACE, Words, blocks, mix

SHINGLE_WORDS = 5
MIN_PERCENT = 75

SIGNATURES = 48
SINGLES = 64
SMALL_BUCKET = 32
# Two similar sets share at least so many signatures (fewer with a chance below 1e-8).
MIN_SHARED = 3

# Comparisons run in groups of about so many documents on either side.
BLOCK_QUERIES = 256
BLOCK_MEMBERS = 2048

# A document's part in a comparison group: its set is looked up, looks others up, or both.
QUERY, MEMBER = 1, 2


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin.

    A text with fewer than ``size`` words, but some, has them all as its one shingle.
    """
    starts, values = words.windows(size)
    counts = words.counts
    for short in range(1, size):
        at, value = words.windows(short)
        whole = (counts == short)[np.searchsorted(words.first, at, "right") - 1]
        starts, values = np.append(starts, at[whole]), np.append(values, mix(value[whole] + np.uint64(short)))
    order = np.argsort(starts, kind="stable")
    starts, values = starts[order], values[order]
    first = np.searchsorted(starts, words.first)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][first[:-1] < len(values)]] = True
    kept = np.append(0, np.cumsum(new))
    return values[new], kept[first]


def signatures(shingles: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """The signatures of one sorted, non-empty set."""
    n = len(shingles)
    bands = {n.bit_length() - 1, (n * 100 // percent).bit_length() - 1}
    found = []
    for band in bands:
        smallest = 1 << band
        salt = np.uint64(band * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        if smallest < SINGLES:
            found.append(mix(shingles + salt))
            continue
        # Partitions are ranges of the hashed domain, so each is a run of the sorted set.
        partitions = smallest * 3 // 4
        part = ((shingles >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)
        part = part[: np.searchsorted(part, SIGNATURES)]
        if not len(part):
            continue
        runs = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        found.append(mix(np.add.reduceat(mix(shingles[: len(part)]), runs) + mix(part[runs] + salt)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in blocks(batch.column("text"), WHITE_SPACE):
            shingles, first = shingle_sets(words)
            n = len(words)
            sizes = np.diff(first)
            one = np.append(np.uint64(0), np.cumsum(mix(shingles)))
            two = np.append(np.uint64(0), np.cumsum(mix(~shingles)))
            signed = [signatures(shingles[a:b]) if b > a else shingles[:0] for a, b in zip(first[:-1], first[1:])]
            offsets = np.append(0, np.cumsum([len(s) for s in signed])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").slice(at, n),
                pa.array(sizes, pa.int64()),
                pa.array((one[first[1:]] - one[first[:-1]]).view(np.int64)),
                pa.array((two[first[1:]] - two[first[:-1]]).view(np.int64)),
                pa.ListArray.from_arrays(offsets, np.concatenate(signed).view(np.int64)),
            ], names=["key", "n_shingles", "set1", "set2", "signatures"])


def _sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """The shingle set of each text."""
    sets: list[np.ndarray] = []
    for _, words in blocks(texts, WHITE_SPACE):
        shingles, first = shingle_sets(words)
        sets += [shingles[a:b] for a, b in zip(first[:-1], first[1:])]
    return sets


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = _sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("key").to_numpy(), [len(x) for x in sets])),
             pa.array(np.concatenate(sets).view(np.int64))], ["key", "signature"])


def _links(table: pa.Table) -> pa.Table:
    """Similar pairs between a group's queries and members, from their texts.

    Returns just enough of them to join whatever all of them would join.
    """
    keys, role = table.column("key").to_numpy(), table.column("role").to_numpy()
    sets = _sets(table.column("text"))
    queries, members = np.flatnonzero(role & QUERY), np.flatnonzero(role & MEMBER)
    sizes = np.array([len(sets[q]) for q in queries])
    owner = np.repeat(np.arange(len(queries)), sizes)
    features = np.concatenate([sets[q] for q in queries]) if len(queries) else np.empty(0, np.uint64)
    order = np.argsort(features)
    features, owner = features[order], owner[order]
    joined = np.arange(len(queries))
    a, b = [], []
    for m in members:
        low = np.searchsorted(features, sets[m], "left")
        runs = np.searchsorted(features, sets[m], "right") - low
        low, runs = low[runs > 0], runs[runs > 0]
        if not len(runs):
            continue
        at = np.repeat(low - np.append(0, np.cumsum(runs)[:-1]), runs) + np.arange(runs.sum())
        common = np.bincount(owner[at], minlength=len(queries))
        found = np.flatnonzero(100 * common >= MIN_PERCENT * (sizes + len(sets[m]) - common))
        # One link into each part that earlier links have not joined yet.
        parts, firsts = np.unique(joined[found], return_index=True)
        if len(parts) > 1:
            joined[np.isin(joined, parts)] = parts[0]
        a.append(keys[queries[found[firsts]]])
        b.append(np.full(len(parts), keys[m]))
    links = pa.table({"a": np.concatenate(a) if a else keys[:0], "b": np.concatenate(b) if b else keys[:0]})
    return links.filter(pc.not_equal(links["a"], links["b"]))


def _compare(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) within groups of (group, key, role)."""
    return groups.join(texts, "key").groupBy("group").applyInArrow(_links, "a long, b long")


def _shared(signed: DataFrame) -> DataFrame:
    """The (signature, key) rows whose signature several keys have, with their number ``n``."""
    return store(signed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("signature"))).filter("n > 1"))


def _small_groups(shared: DataFrame) -> DataFrame:
    """Comparison groups for the classes that meet in small buckets.

    A bucket is known by its smallest member. Similar documents share many buckets, most
    with the same smallest member, so each document goes to few groups.
    """
    small = shared.filter(F.col("n") <= SMALL_BUCKET).select("signature", "key")
    heads = small.groupBy("signature").agg(F.min("key").alias("head"))
    rows = store(small.join(heads, "signature").select("head", "key").distinct())
    group = F.pmod(F.xxhash64("head"), F.lit(rows.count() // BLOCK_QUERIES + 1))
    return rows.select(group.alias("group"), "key", F.lit(QUERY | MEMBER).alias("role")).distinct()


def _rarest_shingles(texts: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """(signature, key): each set's rarest shingles, so many that similar sets must share one."""
    shingles = store(texts.select("key", "text").mapInArrow(_shingles, "key long, signature long"))
    counts = shingles.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    ordered = shingles.join(counts, "signature").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("s"))
    size = F.size("s")
    return ordered.select("key", F.explode(F.slice("s", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)).alias("s")).select(
        "s.signature", "key")


def _clusters(shared: DataFrame) -> DataFrame:
    """(key, cluster, n): the classes that meet in large buckets, gathered by these; ``n`` is how many they have."""
    large = shared.filter(F.col("n") > SMALL_BUCKET).select("signature", "key")
    heads = large.groupBy("signature").agg(F.min("key").alias("head"))
    gathered = components(large.join(heads, "signature").select(F.col("key").alias("a"), F.col("head").alias("b")))
    often = large.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return store(often.join(gathered.toDF("key", "cluster"), "key"))


def _cluster_groups(clusters: DataFrame, queries: DataFrame) -> DataFrame:
    """Comparison groups of all ``queries`` (key, cluster) with their whole cluster."""
    asked = queries.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("n_asked"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("n_parts")).join(asked, "cluster")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    members = clusters.join(sizes, "cluster").select(
        "cluster", "key", F.lit(MEMBER).alias("role"), part("n_parts").alias("part"), every("n_asked").alias("asked"))
    asking = queries.join(sizes, "cluster").select(
        "cluster", "key", F.lit(QUERY).alias("role"), every("n_parts").alias("part"), part("n_asked").alias("asked"))
    return members.unionByName(asking).select(F.xxhash64("cluster", "part", "asked").alias("group"), "key", "role")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. ``key`` is an integer id. A NULL or empty text has no shingles and
    is linked with nothing. A row whose id is NULL links no others; its component is
    that of the rows with the same set, or NULL. Rows that repeat an id each give a row.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    profiles = store(rows.mapInArrow(
        _profiles, "key long, n_shingles long, set1 long, set2 long, signatures array<long>"))
    classes = store(profiles.filter("n_shingles > 0").groupBy("set1", "set2").agg(
        F.min("key").alias("head"), F.count(F.lit(1)).alias("copies")))

    signed = profiles.select("key", "signatures").join(classes.select(F.col("head").alias("key")), "key", "left_semi")
    shared = _shared(signed.select("key", F.explode("signatures").alias("signature")))
    texts = store(rows.join(shared.select("key").distinct(), "key", "left_semi"))
    links = store(_compare(_small_groups(shared), texts))

    often = shared.filter(F.col("n") > SMALL_BUCKET).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    often = often.filter(F.col("n") >= MIN_SHARED).select("key")
    shared = _shared(_rarest_shingles(texts.join(often, "key", "left_semi")))
    links = store(links.unionByName(_compare(_small_groups(shared), texts)))

    clusters = _clusters(shared)
    if not clusters.isEmpty():
        typical = Window.partitionBy("cluster").orderBy(F.desc("n"), "key")
        heads = clusters.withColumn("rank", F.row_number().over(typical)).filter(F.col("rank") <= BLOCK_QUERIES)
        links = store(links.unionByName(_compare(_cluster_groups(clusters, heads.select("key", "cluster")), texts)))
        found = clusters.join(components(links).toDF("key", "component"), "key", "left").select(
            "key", "cluster", F.coalesce("component", "key").alias("component"))
        main = (found.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("cluster").agg(F.max_by("component", "n").alias("main")))
        apart = store(found.join(main, "cluster").filter("component != main").select("key", "cluster"))
        links = store(links.unionByName(_compare(_cluster_groups(clusters, apart), texts)))

    joined = components(links).toDF("head", "component")
    copies = classes.filter("copies > 1").select("set1", "set2", "head")
    return (profiles.drop("signatures").join(copies, ["set1", "set2"], "left")
            .withColumn("head", F.when(F.col("n_shingles") > 0, F.coalesce("head", "key")).otherwise(F.col("key")))
            .join(joined, "head", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "head").alias("component_id")))

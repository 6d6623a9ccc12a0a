"""Spelling variants: frequent words that differ by one character, and the form most writers use.

Near words are found on a trie that is kept as a table of edges (node, character, child), not
in memory. Words search it together: a table of states (word, position, node, edits) is joined
with the edges level by level. A state reads its next character, or spends its one edit by
taking another character's edge or by skipping its own. A state that spent its edit and
reaches the end of a word has found a neighbour.

Each pair is searched once: skipping finds the shorter word of a pair, and of two equally long
words the one whose differing character is smaller finds the other. Two tries keep the search
narrow: a word starts below the node of its first half when the edit is in the second half, and
on a trie of the reversed words below its second half otherwise. So no state starts at the
root, where every word meets. An edge also tells which characters and which lengths follow
below it, and a state only takes edges on which it can go on.

The number of levels is the longest way from a word's middle to its end, as long as states are
left. Every level is stored, so a lost executor repeats one level at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
# A near word is a word's form if it occurs so many times as often.
MIN_RATIO = 5

# Distinct words a task counts before it passes them on.
COUNTED_WORDS = 200_000


def count_words(docs: DataFrame, *, text_column: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` letters and how often they occur: ``word``, ``n``.

    A word is a maximal run of ``LETTERS``; A-Z are lower-cased. NULL and empty texts have none.
    """
    letters = re.compile(LETTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                # Of bytes, lower() changes A-Z only.
                words = letters.findall((text.as_py() or "").encode().lower().decode())
                found.update(w for w in words if len(w) >= min_length)
                if len(found) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    return (docs.select(text_column).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _at(text: Column | str, position: Column) -> Column:
    """The character after ``position`` others; empty at the end."""
    return F.substring(text, position + 1, F.lit(1))


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(64)).cast("int"))


def _has(mask: str, value: Column) -> Column:
    return F.col(mask).bitwiseAND(_bit(value)) != 0


def _directed(words: DataFrame) -> DataFrame:
    """Every word as it is and reversed, with the length of the half its search skips."""
    half = F.floor(F.length("word") / 2).cast("int")
    return words.select(F.explode(F.array(
        F.struct(F.lit(False).alias("back"), F.col("word").alias("path"), half.alias("start")),
        F.struct(F.lit(True).alias("back"), F.reverse("word").alias("path"), (F.length("word") - half).alias("start")),
    )).alias("w")).select("w.*")


def _node(path: Column | str, depth: Column) -> Column:
    return F.xxhash64("back", F.substring(path, F.lit(1), depth))


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of both tries below the words' halves.

    ``depth`` counts the characters before ``character``, which is empty where a word ends. ``next``
    and ``lengths`` have a bit for each character that can follow and for each length still to come.
    """
    steps = _directed(words).select("back", "path", F.explode(F.sequence("start", F.length("path"))).alias("depth"))
    character = _at("path", F.col("depth"))
    return steps.groupBy("depth", _node("path", F.col("depth")).alias("node"), character.alias("character")).agg(
        F.first(_node("path", F.col("depth") + 1)).alias("child"),
        F.bit_or(_bit(F.ascii(_at("path", F.col("depth") + 1)))).alias("next"),
        F.bit_or(_bit(F.length("path") - F.col("depth"))).alias("lengths"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced character.

    Takes a column ``word`` without repeats or NULLs; returns ``word`` and ``near``, each pair in both orders.
    """
    words = store(words.select("word"))
    edges = store(trie_edges(words))
    starts = store(_directed(words))
    first, last = starts.agg(F.min("start"), F.max(F.length("path"))).first()
    if first is None:
        return words.select("word", F.col("word").alias("near"))
    # ``path`` is the searching word, ``changed`` the same after its edit. The position is the depth
    # of the node, since an edit is written into ``changed``.
    states, found = None, []
    for depth in range(first, last + 1):
        fresh = starts.filter(F.col("start") == depth).select(
            "back", "path", F.col("path").alias("changed"), _node("path", F.lit(depth)).alias("node"), F.lit(0).alias("edits"))
        states = fresh if states is None else states.unionByName(fresh)
        own, after = _at("changed", F.lit(depth)), _at("changed", F.lit(depth + 1))
        unedited = F.col("edits") == 0
        replaced = F.concat(F.substring("path", 1, depth), F.col("character"), F.substring(F.col("path"), F.lit(depth + 2), F.length("path")))
        skipped = F.concat(F.substring("path", 1, depth), F.substring(F.col("path"), F.lit(depth + 2), F.length("path")))
        ways = F.array(
            F.when(F.col("character") == own, F.struct("changed", "edits")),
            F.when(unedited & (own != "") & (F.col("character") > own), F.struct(replaced.alias("changed"), F.lit(1).alias("edits"))),
            F.when(unedited & (own != "") & (own != after) & (F.col("character") == after), F.struct(skipped.alias("changed"), F.lit(1).alias("edits"))))
        step = (states.join(edges.filter(F.col("depth") == depth), "node")
                .select("back", "path", "character", "child", "next", "lengths", F.explode(F.array_compact(ways)).alias("way"))
                .select("back", "path", "character", "child", "next", "lengths", "way.*")
                .filter((F.col("edits") == 0) | _has("lengths", F.length("changed") - depth)
                        & ((F.col("character") == "") | _has("next", F.ascii(_at("changed", F.lit(depth + 1)))))))
        step = store(step.select("back", "path", "changed", F.col("child").alias("node"), "edits", (F.col("character") == "").alias("ended")))
        found.append(step.filter("ended and edits = 1"))
        states = step.filter("not ended").drop("ended")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    turned = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    pairs = pairs.select(turned("path").alias("word"), turned("changed").alias("near"))
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    return both.distinct()


def group_variants(words: DataFrame, *, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The near words and the usual form of every word.

    Takes ``word`` and ``n`` (how often it occurs), no word twice; other columns are ignored and a NULL word
    is left out. Returns per word ``n``, ``n_near`` (number of near words), ``form`` (its most frequent near word if
    that occurs ``min_ratio`` times as often, else NULL; of equally frequent ones the first in code-point order),
    ``form_n`` (how often the form occurs) and ``root`` (the end of the chain of forms; the word itself without one).
    """
    words = store(words.select("word", "n").filter("word is not null"))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best"))
    usual = -F.col("best.less") >= min_ratio * F.col("n")
    forms = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    # A form occurs more often than the word, so chains end. Each turn doubles the way already followed.
    chains = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        chains = store(chains)
        on = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = chains.join(on, "root")
        if longer.isEmpty():
            break
        chains = chains.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

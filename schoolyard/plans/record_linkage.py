"""Linking grades to roster persons by name, class and school, where the national id leads nowhere.

Candidates share two of name, class and school, so none of the groups that meet grows with the
population. Each pair is compared field by field into a pattern of levels. How often a level occurs among
false pairs is read off random pairs; how often among true ones is estimated from the candidates by
expectation maximisation, without known links. A card's candidates share its probability, so two equally
good ones give no link.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text

# Levels of a comparison. A missing class or school is neither for nor against a link.
OTHER, CLOSE, SAME = 0, 1, 2
FIELDS = ("first_name", "last_name", "class", "school", "names_swapped")
MIN_PROBABILITY = 0.8
# Share of cards whose person is expected in the roster, before anything is compared.
KNOWN_PERSONS = 0.95
# About so many random pairs show how often fields agree by chance.
RANDOM_PAIRS = 500_000


def _keys() -> Column:
    names = F.array_join(F.array_sort(F.array("first_name", "last_name")), "|")
    keys = [(names, "school"), (names, "class"), ("last_name", "class", "school"), ("first_name", "class", "school")]
    # Concatenation with a NULL is NULL, so a key needs all its fields.
    texts = [F.concat(F.lit(f"{i}|"), *itertools.chain(*((F.col(c) if isinstance(c, str) else c, F.lit("|")) for c in key))) for i, key in enumerate(keys)]
    return F.array_compact(F.array(*texts))


def _prepared(rows: DataFrame, side: str) -> DataFrame:
    name = lambda c: F.upper(F.trim(c)).alias(c)
    values = rows.select("id", name("first_name"), name("last_name"), text.fold("class").alias("class"), text.fold("school").alias("school"))
    return values.select(_keys().alias("keys"), F.struct(values.columns).alias(side))


def _levels() -> Column:
    one_begins = lambda a, b: F.startswith(a, b) | F.startswith(b, a)
    first = lambda a, b: F.when(a == b, SAME).when(one_begins(a, b), CLOSE).otherwise(OTHER)
    last = lambda a, b: F.when(a == b, SAME).when(F.levenshtein(a, b, 2) >= 0, CLOSE).otherwise(OTHER)
    group = lambda c: F.when(F.col(f"card.{c}") == F.col(f"person.{c}"), SAME).when(
        F.col(f"card.{c}").isNull() | F.col(f"person.{c}").isNull(), CLOSE).otherwise(OTHER)
    card, person = ([F.col(f"{side}.{c}") for c in ("first_name", "last_name")] for side in ("card", "person"))
    straight = (first(card[0], person[0]), last(card[1], person[1]))
    swapped = (first(card[1], person[0]), last(card[0], person[1]))
    is_swapped = swapped[0] + swapped[1] > straight[0] + straight[1]
    return F.array(*[F.when(is_swapped, b).otherwise(a) for a, b in zip(straight, swapped)], group("class"), group("school"), is_swapped.cast("int"))


Patterns = dict[tuple[int, ...], int]


def match_odds(candidates: Patterns, random_pairs: Patterns, persons: int, turns: int = 50) -> dict[tuple[int, ...], float]:
    """The odds that a pair with a pattern is true, from how many candidates and random pairs have each pattern."""
    levels = [(0, 1) if f == "names_swapped" else (OTHER, CLOSE, SAME) for f in FIELDS]

    def shares(pairs: dict[tuple[int, ...], float]) -> list[dict[int, float]]:
        # One imagined pair, spread over the levels, keeps every share above 0.
        total = sum(pairs.values()) + 1
        return [{v: (sum(n for p, n in pairs.items() if p[i] == v) + 1 / len(known)) / total for v in known} for i, known in enumerate(levels)]

    false = shares(random_pairs)
    true = [{0: 0.9, 1: 0.1} if f == "names_swapped" else {SAME: 0.8, CLOSE: 0.15, OTHER: 0.05} for f in FIELDS]
    before = KNOWN_PERSONS / (1 - KNOWN_PERSONS) / max(persons, 1)
    odds = lambda p: before * math.prod(t[v] / f[v] for t, f, v in zip(true, false, p))
    for _ in range(turns):
        true = shares({p: n * (o := odds(p)) / (1 + o) for p, n in candidates.items()})
    return {p: odds(p) for p in candidates}


def link_by_name(cards: DataFrame, persons: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The person behind each card, if one is likely enough, and the chance that the link is right.

    Both inputs have ``id``, ``first_name``, ``last_name``, ``class`` and ``school``; ids are unique. Returns every card's
    ``card_id`` with ``person_source_id`` and ``match_probability``, both NULL without a link.
    """
    card, person = _prepared(cards, "card"), _prepared(persons, "person")
    by_key = [df.withColumn("key", F.explode("keys")).drop("keys") for df in (card, person)]
    pairs = by_key[0].join(by_key[1], "key").select(
        F.col("card.id").alias("card_id"), F.col("person.id").alias("person_source_id"), _levels().alias("levels")).distinct()
    known = persons.count()
    buckets = max(1, cards.count() * known // RANDOM_PAIRS)
    by_chance = [df.withColumn("key", F.pmod(F.xxhash64(F.lit(side), f"{side}.id"), F.lit(buckets))) for side, df in (("card", card), ("person", person))]
    # There are at most 162 patterns.
    counted = lambda rows: {tuple(r["levels"]): r["count"] for r in rows.groupBy("levels").count().collect()}
    odds = match_odds(counted(pairs), counted(by_chance[0].join(by_chance[1], "key").select(_levels().alias("levels"))), known)
    weights = cards.sparkSession.createDataFrame([(list(p), o) for p, o in odds.items()], "levels array<int>, odds double")
    best = pairs.join(F.broadcast(weights), "levels").groupBy("card_id").agg(
        F.max(F.struct("odds", "person_source_id")).alias("best"), F.sum("odds").alias("all"))
    probability = F.col("best.odds") / (1 + F.col("all"))
    links = best.where(probability >= min_probability).select("card_id", "best.person_source_id", probability.alias("match_probability"))
    return cards.select(F.col("id").alias("card_id")).join(links, "card_id", "left")

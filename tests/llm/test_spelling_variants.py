"""Spelling variants against a plain comparison of all words, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from schoolyard.llm import spelling_variants


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int], ratio: int = 5):
    near = {a: [b for b in counts if differ_by_one(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best is not None and counts[best] >= ratio * counts[a] else None
    def root(a):
        while form[a] is not None:
            a = form[a]
        return a
    return sorted((a, form[a] or "", root(a), n, len(near[a]), counts.get(form[a])) for a, n in counts.items())


def grouped(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in df.collect())


@pytest.mark.parametrize("seed, letters", [(1, "ab"), (2, "abcdéö"), (3, "aàz")])
def test_groups_match_the_plain_version(spark, seed, letters):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(220)}
    words |= {"a" * 20, "a" * 21, "a" * 19 + "b", "𝒳𝒴𝒵", "𝒳𝒴𝒵𝒵", "𝒳𝒴"}
    counts = {w: int(5 ** rng.uniform(1, 6)) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert grouped(spelling_variants.group_variants(df)) == plain_groups(counts)


def test_words_of_whole_texts(spark):
    texts = ["Straße straße STRASSE Éclair éclair", None, "", "x1234567 abcdefg_abcdefg", "abcdefg " * 3000, "ÿÿÿÿÿÿ×ÿÿ", "кириллица"] * 2
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, n string").repartition(3)
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    expected = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 6)
    got = spelling_variants.count_words(docs, min_count=2)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in expected.items() if n >= 2}


def test_no_or_unrelated_words(spark):
    schema = "word string, n long, root string"
    assert spelling_variants.group_variants(spark.createDataFrame([], schema)).count() == 0
    lone = spark.createDataFrame([("planet", 9, "x"), ("garden", 5, "y"), (None, 7, "z")], schema)
    assert grouped(spelling_variants.group_variants(lone)) == [("garden", "", "garden", 5, 0, None), ("planet", "", "planet", 9, 0, None)]

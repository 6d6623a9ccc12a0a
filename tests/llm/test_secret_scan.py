"""Secret scanning: patterns and best paths against plain versions, and held-out accuracy.

All credentials here are random strings made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import string

import numpy as np
import pytest

from schoolyard.llm import secret_scan

PROSE = "the council met in room B12 on 2024-05-06 and talked about school buses, 1200 pupils and the new ÅSEN-bridge".split()
ALPHABET = string.ascii_letters + string.digits


def text_with_secret(rng: random.Random, secret: str | None, template: str) -> str:
    line = lambda: " ".join(rng.choices(PROSE, k=rng.randrange(4, 20)))
    lines = [line() for _ in range(rng.randrange(1, 6))]
    if secret:
        lines.insert(rng.randrange(len(lines) + 1), f"{line()} {template.format(secret)} {line()}")
    return "\n".join(lines)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    rows = [(i, text_with_secret(rng, "".join(rng.choices("0123456789abcdef", k=40)) if i % 3 == 0 else None, 'token = "{}"')) for i in range(300)]
    return secret_scan.learn(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))


def test_patterns_match_the_plain_rules():
    rng = random.Random(2)
    pieces = ["password", "PassWD", "ſecret", "api_key", "APIKEY", "toKen", "token", ": ", "=", '"', "'", " ", "\n", "AKIA", "AKIA" + "Q7" * 9,
              "deadbeef", "0123456789abcdef", "short", "x" * 12, "ABCDEFGHIJKLMN", "é", "secret=token:abcdefghijklmnop"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        expected = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
        expected += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [s[:3] for s in secret_scan.pattern_spans(text)] == expected


def test_tags_are_the_best_path():
    """Every path through every line of a few tokens, with random weights."""
    rng = np.random.default_rng(3)
    texts = ["a1 b2=c3", "x", "", "one two three four five six", "k: 'v w'\nnext line 9\n\nz", "last"]
    data, offsets = secret_scan.text_bytes(secret_scan.pa.array(texts))
    tokens = secret_scan.tokens_of(data, offsets)
    for scale in (0.3, 1, 3):
        for _ in range(30):
            tagger = secret_scan.Tagger(rng.normal(size=(secret_scan.OFFSETS[-1], 3)) * scale, rng.normal(size=(3, 3)) * scale)
            scores, got = tagger.scores(tokens.features), tagger.tags(tokens)
            first = [*np.flatnonzero(tokens.opens_line), len(got)]
            for a, b in itertools.pairwise(first):
                value = lambda path: sum(scores[a + i, t] for i, t in enumerate(path)) + sum(tagger.transitions[s, t] for s, t in itertools.pairwise(path))
                assert tuple(got[a:b]) == max(itertools.product(range(3), repeat=b - a), key=value)


@pytest.mark.parametrize("template", ['client_key = "{}"', "auth: '{}'", 'nyckel="{}"'])
def test_finds_held_out_secrets(spark, tagger, template):
    """Names, alphabets and lengths that no pattern knows; lines without secrets stay clean."""
    rng = random.Random(4)
    secrets = ["".join(rng.choices(ALPHABET, k=rng.randrange(20, 50))) if i % 2 else None for i in range(200)]
    texts = [text_with_secret(rng, s, template) for s in secrets]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.secrets] for r in secret_scan.find_secrets(docs, tagger, keep=["doc_id"]).collect()}
    hits = sum(found[i] == [s] for i, s in enumerate(secrets) if s)
    assert hits >= 90 and not any(found[i] for i, s in enumerate(secrets) if not s)


def test_odd_texts(spark, tagger):
    key = "0a" * 20
    rows = [(1, None, "a"), (1, "", "a"), (2, "\n\n", "b"), (3, f"é𝒳 token = '{key}'", "c"), (3, f"é𝒳 token = '{key}'", "c"), (4, "1a " * 50_000, None), (None, "x", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    got = secret_scan.find_secrets(docs, tagger, keep=["doc_id", "kind"]).collect()
    assert len(got) == len(rows)
    assert [[(s.kind, s.start, s.end) for s in r.secrets] for r in got if r.doc_id == 3] == [[("assign", 3, 52), ("hex", 12, 52)]] * 2
    assert all(r.secrets == [] for r in got if r.doc_id in (1, 2))
    assert secret_scan.learn(docs.limit(0)) is None and secret_scan.find_secrets(docs.limit(0), None, keep=["doc_id"]).count() == 0

"""Secrets in texts: credentials found by patterns, and others that a trained tagger recognises.

Patterns find assigned credentials, access keys and long hexadecimal strings (``PATTERNS``). A
linear-chain conditional random field adds what they miss. It tags the tokens of a line as the
begin of a secret, inside one or outside. A token's score comes from its shape (length, kinds of
characters, changes between letters and digits), the characters around it, its neighbouring words
and its file (size, share of assigned tokens); a transition's score from two tags in a row.
Viterbi's best path decides.

The tagger is trained on what the patterns find, and on copies of these texts in which made-up names
and random strings of other alphabets and lengths stand for the names and secrets found. So it learns how
secrets stand in texts, not the patterns. Training takes place on the driver, on a bounded sample
(``SAMPLED_TEXTS`` and ``TRAINING_TEXTS``). Every text is then tagged whole.

Most tokens score so much better as "outside" that no transition could change their tag. They are
settled first. This leaves short chains between them, and the best path over the whole line is the
best path of each chain.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store
from schoolyard.llm.words import BLOCK_BYTES, find_words, text_bytes

# Kind of secret, its pattern and the length a match must have (of the last group, if there is one).
PATTERNS = (
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 18),
    ("hex", re.compile(r"[0-9a-f]+"), 16),
)
TAGGED = "tagged"
KINDS = (*(kind for kind, _, _ in PATTERNS), TAGGED)

# About so many texts of at most so many characters are looked through for training examples.
SAMPLED_TEXTS = 10_000
SAMPLED_CHARS = 20_000
# At most so many of them with secrets, and as many without, train the tagger. Of their lines, those of at
# most so many tokens do.
TRAINING_TEXTS = 200
TRAINING_TOKENS = 120

# Characters of the made-up secrets that the tagger is trained on besides those found.
ALPHABETS = (string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
             string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/-_.")

BEGIN, INSIDE, OUTSIDE = 0, 1, 2

# What a byte says about the token or the gap it is in.
LOWER, UPPER, DIGIT, OTHER, ASSIGNS, QUOTES, BREAKS = (1 << i for i in range(7))
_MEANING = np.zeros(256, np.uint8)
_MEANING[ord("a"): ord("z") + 1] = LOWER
_MEANING[ord("A"): ord("Z") + 1] = UPPER
_MEANING[ord("0"): ord("9") + 1] = DIGIT
_MEANING[list(b"+/_-")] = OTHER
_MEANING[128:] = LOWER
_MEANING[list(b"=:")] = ASSIGNS
_MEANING[list(b"\"'`")] = QUOTES
_MEANING[ord("\n")] = BREAKS
_IN_TOKEN = (_MEANING & (LOWER | UPPER | DIGIT | OTHER)) > 0
_SEPARATORS = bytes(np.flatnonzero(~_IN_TOKEN).tolist())

LENGTHS = np.array([4, 8, 12, 16, 24, 40])
CHANGES = np.array([1, 3, 6])
WORD_SLOTS = 512
# Number of values of each feature: kinds of characters, length and changes, gap before, gap after, word before, word after, file.
SIZES = (16, 7 * 4, 8, 8, WORD_SLOTS, WORD_SLOTS, 16)
OFFSETS = np.cumsum((0, *SIZES))


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """What the patterns find: start, end, kind and where the secret itself starts."""
    found = []
    for kind, pattern, shortest in PATTERNS:
        if kind == "assign" and not any(word in text.lower() for word in ("passw", "secret", "token", "api")):
            continue
        if kind == "hex":  # A run is as long as it gets, so short ones can be skipped by the pattern itself.
            pattern = _LONG_HEX
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex or 0)
            if end - start >= shortest:
                found.append((m.start(), m.end(), kind, start))
    return found


_LONG_HEX = re.compile(r"[0-9a-f]{16,}")


@dataclass
class Tokens:
    """Tokens of a block of texts: byte positions, number of the text, first of a line, and features."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    opens_line: np.ndarray
    features: np.ndarray


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Runs of letters, digits and ``+/_-`` in texts whose bytes are ``data[offsets[d]:offsets[d + 1]]``."""
    n = len(data)
    meaning = _MEANING[data]
    inside = _IN_TOKEN[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    before = np.append(False, inside[:-1]) & ~border[:-1]
    after = np.append(inside[1:], False) & ~border[1:]
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    count = len(start)
    if not count:
        none = np.empty(0, np.int64)
        return Tokens(none, none, none, none.astype(bool), np.empty((0, len(SIZES)), np.int64))
    text = np.searchsorted(offsets, start, "right") - 1
    # Tokens and the gaps after them take turns.
    turns = np.stack([start, end], axis=1).ravel()
    found = np.bitwise_or.reduceat(np.append(meaning, np.uint8(0)), turns).astype(np.int64)
    kinds, gap_after = found[::2] & 15, found[1::2] >> 4
    last = np.append(text[1:] != text[:-1], True)
    gap_after[last] |= BREAKS >> 4
    gap_before = np.append(BREAKS >> 4, gap_after[:-1])
    digit = meaning == DIGIT
    changes = np.append(0, np.cumsum(np.append(False, digit[1:] != digit[:-1]), dtype=np.int32))
    changed = changes[end] - changes[np.minimum(start + 1, n)]
    build = np.searchsorted(LENGTHS, end - start, "right") * 4 + np.searchsorted(CHANGES, changed, "right")
    words = (find_words(data, offsets, _SEPARATORS).hashes % np.uint64(WORD_SLOTS - 1)).astype(np.int64) + 1
    opens, closes = (gap_before & (BREAKS >> 4)) > 0, (gap_after & (BREAKS >> 4)) > 0
    assigned = np.bincount(text, (gap_before & (ASSIGNS >> 4)) > 0, minlength=len(offsets) - 1)
    tokens = np.maximum(np.bincount(text, minlength=len(offsets) - 1), 1)
    file = np.searchsorted([0.01, 0.05, 0.2], assigned / tokens, "right") * 4 + np.searchsorted([100, 1000, 10_000], tokens, "right")
    features = np.stack([
        kinds, build, gap_before, gap_after, np.where(opens, 0, np.append(0, words[:-1])), np.where(closes, 0, np.append(words[1:], 0)), file[text],
    ], axis=1) + OFFSETS[:-1]
    return Tokens(start, end, text, opens, features)


@dataclass
class Tagger:
    """Weights of the features per tag, and of each pair of tags in a row."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[features[:, i]] for i in range(features.shape[1]))

    def tags(self, tokens: Tokens) -> np.ndarray:
        """The tags of the best path through each line."""
        scores, steps = self.scores(tokens.features), self.transitions
        # The most that transitions can speak for another tag than OUTSIDE, whatever stands beside it.
        into, out = (steps - steps[:, [OUTSIDE]]).max(axis=0), (steps - steps[[OUTSIDE]]).max(axis=1)
        reach = (np.maximum(into, 0) + np.maximum(out, 0))[:OUTSIDE]
        open_ = np.flatnonzero((scores[:, :OUTSIDE] + reach >= scores[:, [OUTSIDE]]).any(axis=1))
        tags = np.full(len(scores), OUTSIDE)
        if not len(open_):
            return tags
        new = np.append(True, np.diff(open_) > 1) | tokens.opens_line[open_]
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(open_)))
        order = np.argsort(-length, kind="stable")
        first, length = open_[first[order]], length[order]
        after = np.minimum(first + length, len(scores) - 1)
        # Settled neighbours on the same line are OUTSIDE; a line's edge has no transition.
        best = scores[first] + np.where(tokens.opens_line[first], 0, 1)[:, None] * steps[OUTSIDE]
        closes = ((first + length < len(scores)) & ~tokens.opens_line[after])[:, None] * steps[:, OUTSIDE]
        came_from = []
        for i in range(1, length[0]):
            n = np.searchsorted(-length, -i, "left")  # chains longer than i
            ways = best[:n, :, None] + steps
            came_from.append(ways.argmax(axis=1))
            best[:n] = ways.max(axis=1) + scores[first[:n] + i]
        tag = (best + closes).argmax(axis=1)
        for i in range(length[0] - 1, -1, -1):
            n = np.searchsorted(-length, -i, "left")
            tags[first[:n] + i] = tag[:n]
            if i:
                tag[:n] = came_from[i - 1][np.arange(n), tag[:n]]
        return tags


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def short_lines(tokens: Tokens, tags: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """The tokens of lines of at most ``TRAINING_TOKENS`` tokens."""
    line = np.cumsum(tokens.opens_line) - 1
    short = (np.bincount(line) <= TRAINING_TOKENS)[line]
    return Tokens(*(getattr(tokens, f.name)[short] for f in fields(tokens))), tags[short]


def train(tokens: Tokens, tags: np.ndarray, *, steps: int = 50, rate: float = 0.2, decay: float = 1e-4) -> Tagger:
    """Weights that make ``tags`` likely, by gradient steps (Adam) on the likelihood of whole lines."""
    tagger = Tagger(np.zeros((OFFSETS[-1], 3)), np.zeros((3, 3)))
    first = np.flatnonzero(tokens.opens_line)
    length = np.diff(np.append(first, len(tags)))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    longer = [int(np.searchsorted(-length, -i, "left")) for i in range(length[0] if len(length) else 0)]
    seen = np.eye(3)[tags]
    follows = np.flatnonzero(~tokens.opens_line)
    seen_steps = seen[follows - 1].T @ seen[follows]
    means, squares = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        scores, moves = tagger.scores(tokens.features), tagger.transitions
        forward, backward = scores.copy(), np.zeros_like(scores)
        for i in range(1, len(longer)):
            at = first[:longer[i]] + i
            forward[at] += _sum_exp(forward[at - 1][:, :, None] + moves, 1)
        for i in range(len(longer) - 1, 0, -1):
            at = first[:longer[i]] + i
            backward[at - 1] = _sum_exp(moves + (scores[at] + backward[at])[:, None, :], 2)
        both = forward + backward
        total = _sum_exp(both, 1)
        expected = np.exp(both - total[:, None])
        pairs = np.exp(forward[follows - 1][:, :, None] + moves + (scores[follows] + backward[follows])[:, None, :] - total[follows][:, None, None])
        wrong = seen - expected
        slopes = [np.stack([sum(np.bincount(f, wrong[:, tag], OFFSETS[-1]) for f in tokens.features.T) for tag in range(3)], axis=1),
                  seen_steps - pairs.sum(axis=0)]
        for i, (values, slope) in enumerate(zip((tagger.weights, tagger.transitions), slopes)):
            slope = slope - decay * len(first) * values
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
            values += rate * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    return tagger


def varied(text: str, chance: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """The text with other names and secrets for those the patterns find, and where the secrets are now."""
    out, secrets, at = "", [], 0
    for first, end, _, start in sorted(pattern_spans(text)):
        if first < at:
            continue
        name = "".join(chance.choices(string.ascii_letters, k=chance.randrange(3, 12)))
        out += text[at:first] + re.sub(r"\w+", name, text[first:start])
        secret = "".join(chance.choices(chance.choice(ALPHABETS), k=chance.randrange(16, 64)))
        secrets.append((len(out), len(out) + len(secret)))
        out, at = out + secret, end
    return out + text[at:], secrets


def label(texts: list[str], copies: int = 2) -> tuple[Tokens, np.ndarray]:
    """Tokens of the texts and their tags, followed by varied copies of those with secrets."""
    chance = random.Random(0)
    examples = [(t, [(start, end) for _, end, _, start in pattern_spans(t)]) for t in texts]
    examples += [varied(t, chance) for t, secrets in examples if secrets for _ in range(copies)]
    data, offsets = text_bytes(pa.array([t for t, _ in examples], pa.large_string()))
    tokens = tokens_of(data, offsets)
    tags = np.full(len(tokens.start), OUTSIDE)
    for (text, secrets), offset in zip(examples, offsets):
        for secret in secrets:
            a, b = (offset + len(text[:at].encode()) for at in secret)
            own = slice(np.searchsorted(tokens.end, a, "right"), np.searchsorted(tokens.start, b))
            if (tags[own] == OUTSIDE).all():
                tags[own] = INSIDE
                tags[own.start] = BEGIN
    return tokens, tags


def learn(docs: DataFrame, *, text_column: str = "text") -> Tagger | None:
    """A tagger trained on a bounded sample of the texts; None where the sample holds no secret."""
    texts = docs.select(F.col(text_column).alias("text"), F.xxhash64(*docs.columns).alias("order")).filter(F.length("text") <= SAMPLED_CHARS)
    share = min(1.0, SAMPLED_TEXTS / max(docs.count(), 1))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bool(pattern_spans(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.bool_())], names=["text", "order", "found"])

    sample = store(texts.filter(F.abs(F.col("order") % 1_000_000) < share * 1_000_000).mapInArrow(look, "text string, order long, found boolean"))
    chosen = [sample.filter(which).orderBy("order", "text").limit(TRAINING_TEXTS).select("text").toArrow().column("text").to_pylist()
              for which in ("found", "not found")]
    return train(*short_lines(*label(chosen[0] + chosen[1]))) if chosen[0] else None


def _spans(texts: pa.Array, tagger: Tagger | None) -> Iterator[list[tuple[int, int, str]]]:
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        block, starts = data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at]
        spans = [[s[:3] for s in pattern_spans(t or "")] for t in texts.slice(at, to - at).to_pylist()]
        if tagger is not None:
            tokens = tokens_of(block, starts)
            tags = tagger.tags(tokens)
            first = np.flatnonzero((tags != OUTSIDE) & (np.append(OUTSIDE, tags[:-1]) == OUTSIDE) | (tags == BEGIN) | (tags != OUTSIDE) & tokens.opens_line)
            for i in first:
                last = i
                while last + 1 < len(tags) and tags[last + 1] == INSIDE and not tokens.opens_line[last + 1]:
                    last += 1
                d = tokens.text[i]
                start = len(block[starts[d]: tokens.start[i]].tobytes().decode())
                end = start + len(block[tokens.start[i]: tokens.end[last]].tobytes().decode())
                if all(end <= a or b <= start for a, b, _ in spans[d]):
                    spans[d].append((start, end, TAGGED))
        yield from (sorted(s, key=lambda span: (span[0], KINDS.index(span[2]))) for s in spans)
        at = to


def find_secrets(docs: DataFrame, tagger: Tagger | None, *, keep: list[str], text_column: str = "text") -> DataFrame:
    """The secrets of every text.

    Returns the columns ``keep`` and ``secrets``: an array of ``kind`` (one of ``KINDS``), ``start`` and ``end`` in
    characters, end excluded, sorted by start. The patterns' spans are all there, also where two kinds
    overlap; the tagger's only where they touch none of these. Without a tagger the patterns work alone. A NULL
    or empty text has an empty array. Rows that repeat are all returned; a column ``secrets`` can't be kept.
    """
    kept = docs.select(*keep, F.col(text_column).alias("__text"))
    element = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in _spans(batch.columns[-1], tagger)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(element))], names=[*keep, "secrets"])

    schema = kept.drop("__text").withColumn("secrets", F.lit(None).cast("array<struct<kind:string,start:long,end:long>>")).schema
    return kept.mapInArrow(scan, schema)

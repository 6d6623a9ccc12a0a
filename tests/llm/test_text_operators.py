"""Operators on document texts against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest

from schoolyard.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules, substring_dedup, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Texts from a small vocabulary with copies, near copies, repeated lines and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["the", "Ape", "ör", "of", "x1", "sea,", "%%%", "über", "a", "run"] + [f"w{i}" for i in range(400)]
    line = lambda: " ".join(rng.choices(vocabulary, k=rng.randrange(1, 30)))
    texts: list[str | None] = [None, "", " \n\t ", "one", "a b c d", "x" * 3000, "q " * 4000]
    shared = [line() for _ in range(5)]
    while len(texts) < n:
        kind = rng.randrange(4)
        known = [t for t in texts[7:] if t]
        if kind == 0 and known:
            texts.append(rng.choice(known))
        elif kind == 1 and known:
            parts = rng.choice(known).split(" ")
            parts[rng.randrange(len(parts))] = rng.choice(vocabulary)
            texts.append(" ".join(parts))
        else:
            lines = [line() for _ in range(rng.randrange(1, 8))]
            at = rng.randrange(len(lines) + 1)
            texts.append("\n".join(lines[:at] + (shared if rng.random() < 0.3 else []) + lines[at:]))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(5, 120)))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5).cache()


def test_words_match_the_patterns():
    column = pa.array(made_up_texts(1, 60) + ["É\u00a0b\x0bC", "ÀB"])
    for separators, pattern in ((words.WHITE_SPACE, SPACE_WORDS), (words.PUNCTUATION, LETTER_WORDS)):
        known: dict[str, int] = {}
        for at, block in words.blocks(column, separators):
            for d in range(len(block)):
                expected = pattern.findall((column[at + d].as_py() or "").translate(LOWER))
                got = block.hashes[block.first[d]: block.first[d + 1]].tolist()
                assert len(got) == len(expected)
                assert all(known.setdefault(w, h) == h for w, h in zip(expected, got))
        assert len(set(known.values())) == len(known)


def test_quality_measures(docs, texts):
    for row in quality_rules.score(docs).collect():
        text = texts[row.doc_id] or ""
        found = SPACE_WORDS.findall(text)
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(windows) < 500 else set(range(len(found)))
        lines = [x for x in text.split("\n") if SPACE_WORDS.search(x)]
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert (q.n_symbols, q.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert q.base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        assert not (q.base_failed and q.kept)


def test_quality_rules_keep_prose_and_columns(spark):
    prose = "The old house by the sea was empty for a year, and nobody in the village knew who had the key to it."
    rows = [(1, prose, "x"), (2, "%%% *** " * 10 + prose, "x"), (3, "buy | cheap | pills | now | here | shop | win | cash | card | free", "x"), (4, None, None)]
    frame = spark.createDataFrame(rows, "id long, text string, quality string")
    kept = quality_rules.keep_good(frame)
    assert kept.columns == frame.columns
    assert [r.id for r in kept.collect()] == [1]


def test_stop_words_decide_on_long_texts_only(spark):
    short = "At noon, seven small boats left Bergen harbour under grey skies."
    plain = "Seven small boats left Bergen harbour under grey skies yesterday."
    many = [f"{a}{b}" for a in ("bo", "ka", "ri", "su", "te", "vo", "za", "mi") for b in ("lar", "nok", "pid", "rus", "tem", "vax", "zol")]
    quoted = " ".join(f'"OF," {w}' if i % 20 == 0 else w for i, w in enumerate(many))
    russian = " ".join(f"слово{chr(0x430 + i % 32)}{chr(0x430 + i // 32)}" for i in range(60))
    rows = [(1, short), (2, plain), (3, " ".join(many)), (4, quoted), (5, russian)]
    assert {r.id for r in quality_rules.keep_good(spark.createDataFrame(rows, "id long, text string")).collect()} == {1, 2, 4, 5}


def _line_dedup(rows: dict[int, str | None]) -> dict[int, str | None]:
    seen, out = set(), {}
    for key in sorted(rows):
        lines = (rows[key] or "").split("\n")
        full = [(i, x.strip()) for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for at in range(len(full) - 2):
            window = tuple(x for _, x in full[at:at + 3])
            if window in seen:
                gone.update(i for i, _ in full[at:at + 3])
            seen.add(window)
        out[key] = rows[key] if rows[key] is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_line_dedup_matches_plain_version(docs, texts):
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == _line_dedup(texts)


def test_line_dedup_keeps_repeated_rows_and_null_ids(spark):
    rows = [(2, "a\nb\nc"), (2, "a\nb\nc"), (3, "x\na\nb\nc"), (None, "a\nb")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in out) == [
        (0, "a\nb", 0), (2, "a\nb\nc", 0), (2, "a\nb\nc", 0), (3, "x", 3)]


def _shingles(text: str | None) -> frozenset:
    found = SPACE_WORDS.findall((text or "").translate(LOWER))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def _components(rows: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {k: _shingles(t) for k, t in rows.items()}
    label = {k: k for k in rows}
    for a, b in itertools.combinations(sorted(rows), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in rows}


@pytest.mark.parametrize("large", [False, True])
def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch, large):
    if large:  # Every bucket of more than one counts as large, and blocks are tiny.
        for name, value in (("SMALL_BUCKET", 1), ("BLOCK_QUERIES", 2), ("BLOCK_MEMBERS", 3), ("MIN_SHARED", 1)):
            monkeypatch.setattr(jaccard_join, name, value)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == _components(texts)


def test_near_duplicates_of_nothing(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_contamination_matches_plain_version(spark, docs, texts, monkeypatch):
    long_text = next(t for t in texts.values() if t and len(t.split()) > 60 and len(t) < 2500)
    items = [("b", " ".join(long_text.upper().split()[5:40])), ("a", "one"), ("c", None), ("d", "x1, x1"), (None, long_text), ("b", "of the")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows: dict[tuple, set] = {}
    for key, text in items:
        found = LETTER_WORDS.findall((text or "").translate(LOWER))
        for i in range(len(found) - min(13, len(found)) + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + 13]), set()).add(key)
    expected = {}
    for key, text in texts.items():
        found, hit, held = LETTER_WORDS.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                owners = windows.get(tuple(found[i:i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    held |= owners
        expected[key] = (len(found), len(hit), sorted(held - {None}), bool(hit) and 20 * len(hit) >= len(found))
    for block_bytes in (decontamination.BLOCK_BYTES, 200):  # The second takes several passes.
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        found = decontamination.find_contamination(docs, benchmark, keep=["doc_id"]).collect()
        assert {r[0]: (r[1].n_words, r[1].n_hit, r[1]["items"], r[1].contaminated) for r in found} == expected
    assert any(e[3] for e in expected.values())
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert kept == {k for k, e in expected.items() if not e[3]}


def test_cutting_hits_leaves_the_rest(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"(Before) {passage}. After!"), (2, "clean  text")], "doc_id long, text string")
    cut = decontamination.cut_hits(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "(Before) After!", 2: "clean  text"}


def _cut_strings(rows: dict[int, str | None]) -> dict[int, tuple]:
    seen, out = set(), {}
    for key in sorted(rows):
        data = (rows[key] or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(own) if s in seen for k in range(50)}
        seen.update(own)
        spans = sum(i in gone and i - 1 not in gone for i in range(len(data)))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        out[key] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("large", [substring_dedup.LARGE_NAME, 2])
def test_substring_dedup_matches_plain_version(docs, texts, monkeypatch, large):
    monkeypatch.setattr(substring_dedup, "LARGE_NAME", large)
    found = substring_dedup.remove_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found} == _cut_strings(texts)


@pytest.mark.parametrize("large", [substring_dedup.LARGE_NAME, 1])
def test_substring_dedup_tells_texts_of_one_id_apart(spark, monkeypatch, large):
    monkeypatch.setattr(substring_dedup, "LARGE_NAME", large)
    rng = random.Random(8)
    first, second, third = ("".join(rng.choices("abcdefgh ", k=n)) for n in (300, 80, 400))
    rows = [(1, first), (2, third + "|" + first[100:200]), (2, second), (3, first), (3, third[:200] + "!" + second)]
    found = substring_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in found) == sorted([
        (1, 300, first), (2, 501, third + "|"), (2, 80, second), (3, 300, ""), (3, 281, "!")])


def test_packing_places_everything_within_limits(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(0, 90), f"s{rng.randrange(4)}" if i % 7 else None, rng.randrange(30)) for i in range(400)]
    rows += [(1000, 730, "s1", 5), (1001, None, "s1", 5)]
    placed = packing.pack(spark.createDataFrame(rows, "key long, length int, source string, cluster int"), capacity=100).collect()
    total = {k: n or 0 for k, n, _, _ in rows}
    cluster = {k: c for k, _, _, c in rows}
    sequences: dict[int, list] = {}
    for r in placed:
        total[r.key] -= r.length
        if r.sequence_id is None:
            assert r.length == 0
        else:
            sequences.setdefault(r.sequence_id, []).append(r)
    assert not any(total.values())
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert pieces[0].offset == 0 and pieces[-1].offset + pieces[-1].length <= 100
        assert all(a.offset + a.length == b.offset for a, b in itertools.pairwise(pieces))
        held = [cluster[r.key] for r in pieces]
        assert len(set(held)) == len(held)


def test_best_fit_takes_the_tightest_compatible_sequence():
    placed, offsets = packing.best_fit([60, 50, 40, 30], ["a", "b", "a", "c"], [1, 2, 3, 4], 100)
    # 40 fits the first exactly but shares its source; 30 then takes the tighter of what is open.
    assert (placed, offsets) == ([0, 1, 1, 0], [0, 0, 50, 60])

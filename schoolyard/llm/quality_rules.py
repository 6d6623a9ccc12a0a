"""Quality rules: a threshold table compiled into one Spark projection.

Every measure is a built-in Spark expression over the row's own text, so the
rules run inside the scan's stage: no shuffle, no Python.

Words are maximal runs of characters other than ASCII white space. A NULL or
empty text has no words; all its measures are 0 and it fails the base rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, as a character class and as the characters themselves.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"

# Marks that may stand around a word.
PUNCTUATION = ".,;:!?\"'()[]{}<>*_#%&$|/-–—…“”„‘’‚«»‹›¿¡"
# The first character after the Latin letters.
AFTER_LATIN = "\u0250"

# Frequent function words of prose in languages with Latin letters: English, German, French, Spanish, then others.
STOP_WORDS: tuple[str, ...] = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "be", "are", "this", "from",
    "der", "die", "das", "und", "ein", "eine", "ist", "von", "mit", "den", "des", "im", "für", "auf", "zu", "als",
    "le", "la", "les", "de", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour", "par", "sur", "en", "au", "des",
    "el", "los", "las", "y", "o", "del", "con", "por", "para", "se", "no", "una", "su",
    "il", "di", "che", "è", "non", "per", "della", "sono", "os", "da", "em", "um", "uma", "não", "com", "het", "een", "van", "niet", "dat",
    "och", "att", "det", "som", "är", "på", "og", "er", "til", "av", "af", "ja", "on", "ei", "että", "oli", "i", "w", "z", "na", "się", "nie",
    "je", "že", "a", "și", "în", "nu", "cu", "ve", "bir", "bu", "için", "az", "és", "hogy", "egy", "yang", "dan", "ini", "itu", "untuk",
    "và", "là", "của", "có", "không", "u", "su", "ir", "yra", "un", "ir", "ka", "ning", "et", "në", "dhe", "të", "eta", "da", "ang", "ng", "sa",
)

WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """Keep texts whose ``numerator / denominator`` lies within [low, high].

    Both names are measure columns. A denominator of 0 counts as 1. Texts whose
    denominator is below ``least`` are too short for the rule and keep it.
    """

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None
    least: int = 0


# Applied to texts that pass the base rules. Bounds are inclusive.
RULES: tuple[Rule, ...] = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=14.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    # In fewer than 50 words a single stop word would already decide.
    Rule("stop_words", "n_stop_words", "n_latin_words", low=0.02, least=50),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.5),
)

# Base rules: fewer words fail, and so does a larger share (in percent) of
# words inside repeated windows.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Spark inlines a column used several times and would compute it for every
    array element inside a lambda; a one-element array holds it as a variable.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The text's words in order, as an array."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_CLASS + "+"))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds at least twice."""
    n_windows = F.size(words) - (WINDOW_WORDS - 1)

    def covered(ordered: Column) -> Column:
        # Equal windows are neighbours in hash order.
        same = F.filter(ordered, lambda e, j: (
            (e["h"] == F.get(ordered, j - 1)["h"]) | (e["h"] == F.get(ordered, j + 1)["h"])))
        starts = F.sort_array(F.transform(same, lambda e: e["i"]))
        total = F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("n"), i.alias("last")))
        return total["n"]

    def repeats(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_bound(ordered, covered))

    hashes = F.transform(F.sequence(F.lit(0), n_windows - 1), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(WINDOW_WORDS)]))
    return F.when(n_windows < 2, F.lit(0)).otherwise(_bound(hashes, repeats))


def _line_measures(text: Column) -> Column:
    """Lines holding a word, and how many of them equal an earlier one."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return _bound(lines, lambda kept: F.struct(
        F.size(kept).cast("long").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines")))


def measures(text: Column) -> Column:
    """The measures of a text's words as one struct.

    ``stop`` has the number ``n`` of stop words, whatever their case and the punctuation around them,
    and the number ``of`` words that are not in another script, where none of them can occur.
    """
    def stop_words(bare: Column) -> Column:
        return F.struct(
            F.size(F.filter(bare, lambda w: w.isin(*sorted(set(STOP_WORDS))))).cast("long").alias("n"),
            F.size(F.filter(bare, lambda w: w < AFTER_LATIN)).cast("long").alias("of"))

    def of(words: Column) -> Column:
        bare = F.transform(words, lambda w: F.lower(F.btrim(w, F.lit(PUNCTUATION))))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            _bound(bare, stop_words).alias("stop"))

    return _bound(words_of(text), of)


def symbols(text: Column) -> Column:
    """How many characters of the text are markup or list symbols: ``# * $ % & | < >``."""
    return F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long")


def passes(rule: Rule, column) -> Column:
    """The rule as a condition; ``column(name)`` gives a measure."""
    ratio = column(rule.numerator) / F.greatest(column(rule.denominator), F.lit(1))
    kept = F.lit(True)
    if rule.low is not None:
        kept = kept & (ratio >= rule.low)
    if rule.high is not None:
        kept = kept & (ratio <= rule.high)
    return kept | (column(rule.denominator) < rule.least) if rule.least else kept


def score(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` plus one struct column ``quality``: all measures, ``base_failed``, ``failed_rules`` and ``kept``.

    ``failed_rules`` names the broken rules of the table, in its order. A text
    that fails the base rules is never kept, whatever the table says. Any other
    column may be NULL or carry any name but ``quality``, which is replaced.
    """
    lines, words = F.col("_lines"), F.col("_words")
    source = {"n_lines": lines["n_lines"], "n_dup_lines": lines["n_dup_lines"], "n_symbols": F.col("_symbols"),
              "n_stop_words": words["stop"]["n"], "n_latin_words": words["stop"]["of"]}
    column = lambda name: source.get(name, words[name] if name not in source else None)
    base_failed = (words["n_words"] < MIN_WORDS) | (
        100 * words["n_repeat_words"] > MAX_REPEAT_PERCENT * words["n_words"])
    failed = F.array_compact(F.array(*[F.when(~passes(r, column), F.lit(r.name)) for r in rules]))
    quality = F.struct(
        *[column(n).alias(n) for n in (
            "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")],
        base_failed.alias("base_failed"),
        failed.alias("failed_rules"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"))
    kept_columns = [F.col(f"`{c}`") for c in docs.columns if c != "quality"]
    body = F.col(f"`{text}`")
    measured = docs.select(F.struct(*kept_columns).alias("_row"), measures(body).alias("_words"),
                           _line_measures(body).alias("_lines"), symbols(body).alias("_symbols"))
    return measured.select("_row.*", quality.alias("quality"))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text keeps every rule, with their columns unchanged."""
    names = [f"`{c}`" for c in docs.columns]
    rows = docs.select(F.struct(*names).alias("row"), F.col(f"`{text}`").alias("text"))
    # A filter would be pushed below the measures and compute them once per mention.
    # Exploding a list of one row or none keeps them where they are.
    kept = F.when(F.col("quality.kept"), F.array("row"))
    return score(rows, "text", rules).select(F.explode(kept).alias("row")).select("row.*")

"""Line-first cleaning: judge every line, remove those that fail, then judge what is left of the document."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.expressions import SPACES, count_of, let, window_hashes, word_array

WINDOW = 5
FEWEST_WORDS = 10
#: A document goes if more of its words than this percentage lie in repeated windows.
MOST_REPEATED = 20
#: A document goes if its failing lines hold more of its characters than this share.
MOST_REMOVED = 0.4

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text")
SYMBOLS = "#*$%&|<>"
# What a line of prose ends with.
CLOSING = r"""[.!?…:;][\])"'»”’]*$"""
# Phrases of licences, legal notices and page furniture, in lower case.
BOILERPLATE = ("licensed under", "public license, version", "all rights reserved", "terms of use", "terms of service",
               "privacy policy", "cookie policy", "enable javascript")


def _symbols(text: Column, line: Column, words: Column) -> Column:
    """Punctuation: symbols or exclamation marks on every third word or more."""
    often = lambda part, marks: let(count_of(part, marks), lambda n: (n > 2) & (3 * n >= F.size(words)))
    return text["has_symbols"] & often(line, SYMBOLS) | text["has_exclamation"] & often(line, "!")


def _navigation(text: Column, line: Column, words: Column) -> Column:
    """Navigation: entries set apart by bars, or up to three words that no closing mark ends."""
    return text["has_symbols"] & line.contains(" | ") | (F.size(words) <= 3) & ~F.btrim(line, F.lit(SPACES)).rlike(CLOSING)


def _boilerplate(text: Column, line: Column, words: Column) -> Column:
    """Boilerplate: a phrase of BOILERPLATE, or a quarter of the words repeats the one before it."""
    echoes = F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i - 1), F.lit(False))))
    return text["has_phrase"] & _has_phrase(line) | let(echoes, lambda n: (n > 1) & (4 * n >= F.size(words)))


def _has_phrase(text: Column) -> Column:
    return let(F.lower(text), lambda lower: reduce(or_, [lower.contains(phrase) for phrase in BOILERPLATE]))


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    def at_repeated(pairs: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(pairs, i)["hash"], F.lit(False))
        return F.array_sort(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    steps = let(let(pairs, at_repeated), lambda at: F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows found twice or more in the text."""
    return let(window_hashes(words, WINDOW), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))


def clean_lines(docs: DataFrame, most_removed: float = MOST_REMOVED) -> DataFrame:
    """Every row of ``docs`` with its measures, its text without failing lines, and the verdict.

    Adds the column ``quality``, a struct of n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, clean_text, base_failed and kept; a column
    of that name is replaced.  A document is kept if it has at least
    FEWEST_WORDS words, at most MOST_REPEATED percent of them in repeated windows,
    and its failing lines hold at most ``most_removed`` of its characters.  A null
    text counts as empty and is not kept.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # What no line can have is ruled out once for the whole text.
    whole = F.struct(text.alias("text"), count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
                     text.rlike(f"[{SYMBOLS}]").alias("has_symbols"), text.contains("!").alias("has_exclamation"), _has_phrase(text).alias("has_phrase"))

    def cut(text: Column) -> Column:
        def line(line: Column) -> Column:
            return let(word_array(line), lambda words: F.struct(
                line.alias("line"), words.alias("words"), F.length(F.array_join(words, "")).alias("chars"),
                (_symbols(text, line, words) | _navigation(text, line, words) | _boilerplate(text, line, words)).alias("fails")))
        return let(F.filter(F.transform(F.split(text["text"], "\n"), line), lambda x: F.size(x["words"]) > 0), lambda lines: judged(text, lines))

    def judged(text: Column, lines: Column) -> Column:
        chars = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda total, x: total + x["chars"])
        good = F.filter(lines, lambda x: ~x["fails"])
        return let(F.flatten(F.transform(lines, lambda x: x["words"])), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), chars(lines).alias("word_chars"), text["n_symbols"].alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(F.transform(lines, lambda x: x["line"])))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.array_join(F.transform(good, lambda x: x["line"]), "\n").alias("clean_text"), chars(good).alias("clean_chars")))

    def verdict(x: Column) -> Column:
        failed = (x["n_words"] < FEWEST_WORDS) | (100 * x["n_repeat_words"] > MOST_REPEATED * x["n_words"])
        kept = ~failed & (x["clean_chars"] >= (1 - most_removed) * x["word_chars"])
        return F.struct(*[x[c].alias(c) for c in MEASURES], failed.alias("base_failed"), kept.alias("kept"))

    return docs.withColumn("quality", let(let(whole, cut), verdict))

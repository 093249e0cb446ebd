"""Line-first cleaning: judge every line, drop the ones that fail, then reject
documents that lost too much of their text.

All rules are Spark expressions over whole texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.text import SPACES, words

#: Characters of markup and decoration rather than prose.
SYMBOLS = "#*$%&|<>"
#: Phrases of notices, sign-up boxes and script warnings, in lower case.
BOILERPLATE = ("licensed under", "all rights reserved", "©", "privacy policy", "terms of use", "terms of service",
               "cookie policy", "enable javascript", "lorem ipsum", "subscribe to", "sign up for", "click here")
#: Marks that separate the entries of menus and breadcrumbs.
SEPARATORS = "|»•"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where functions over elements refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without(text: Column, characters: str) -> Column:
    """``text`` without ``characters``, taken out one after the other: several times faster than ``translate``."""
    return reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), characters, text)


def letters(text: Column) -> Column:
    """Code points of ``text`` outside white space."""
    return F.length(without(text, SPACES))


def occurrences(text: Column, characters: str) -> Column:
    """How many code points of ``text`` are one of ``characters``."""
    return F.length(text) - F.length(without(text, characters))


def repeated_words(word: Column) -> Column:
    """Words that lie in a window of three words that the array has twice or more.

    Window hashes are sorted with their places, so equal windows are neighbours.
    """
    def count(w: Column) -> Column:
        windows = F.sort_array(F.transform(F.slice(w, 3, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), x).alias("h"), i.alias("i"))))
        again = let(windows, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, j: (
            x["h"].eqNullSafe(F.get(s, j + 1)["h"]) | x["h"].eqNullSafe(F.get(s, j - 1)["h"]))), lambda x: x["i"])))
        return let(again, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, x: total + x))

    return F.when(F.size(word) < 3, F.lit(0)).otherwise(let(word, count))


def is_notice(line: Column) -> Column:
    """Whether a line holds one of the known phrases or a copyright year, in any case."""
    def found(low: Column) -> Column:
        year = low.contains("copyright ") & low.rlike(r"copyright \d")
        return reduce(Column.__or__, [low.contains(phrase) for phrase in BOILERPLATE], year)

    return let(F.lower(line), found)


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose.

    Punctuation: it has a sentence mark, and fewer than one symbol for every
    two words.  Navigation: fewer than one separator for every four words.
    Boilerplate: none of the known phrases.
    """
    n = occurrences(F.btrim(line, F.lit(SPACES)), SPACES) + 1
    symbols, separators = occurrences(line, SYMBOLS), occurrences(line, SEPARATORS)
    # A line has a word, so words are only counted where there is something to hold against them.
    return (line.rlike("[.!?…。]") & ((symbols == 0) | (2 * symbols < n)) & ((separators == 0) | (4 * separators < n))
            & ~is_notice(line))


def clean_lines(docs: DataFrame, text: str = "text", most_lost: float = 0.5) -> DataFrame:
    """``docs`` with failing lines taken out of ``text``, plus ``lost`` and ``kept``.

    ``lost`` is the share of characters outside white space that went with the
    lines, and ``kept`` is false above ``most_lost``.  Lines without a word
    stay.  Null and blank texts lose nothing and are kept.  Input columns named
    ``lost`` or ``kept`` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    good = F.array_join(F.filter(F.split(whole, "\n"), lambda x: (F.btrim(x, F.lit(SPACES)) == "") | line_passes(x)), "\n")
    lost = F.when(letters(whole) == 0, 0.0).otherwise(1 - letters(F.col("__good")) / letters(whole))
    return (docs.drop("lost", "kept").withColumn("__good", good).withColumn("lost", lost)
            .withColumn("kept", F.col("lost") <= most_lost)
            .withColumn(text, F.when(F.col(text).isNotNull(), F.col("__good"))).drop("__good"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (long) and ``base_failed``.

    Null texts count as empty.  Texts fail with fewer than 50 words, or if more
    than half of their words lie in repeated windows of three.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = docs.withColumn("__words", words(F.col(text))).withColumns({
        "n_words": F.size("__words").cast("long"), "word_chars": letters(whole).cast("long"),
        "n_symbols": occurrences(whole, SYMBOLS).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")).cast("long")}).drop("__words")
    return counted.withColumn("base_failed", (F.col("n_words") < 50)
                              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))

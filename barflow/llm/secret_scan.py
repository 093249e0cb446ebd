"""Find secrets in text by patterns and by character Markov models.

Patterns catch assignments, access keys and long hex strings.  Other long
tokens are scored by two models of character pairs, one of random strings and
one of ordinary identifiers; the log-likelihood ratio says how much likelier a
token is as a secret.  The models learn from labelled samples.

Everything runs as Spark expressions.  Places are code points, found by cutting
a text at its matches: the lengths of pieces and matches add up to them.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of keys and tokens.
CHARACTERS = "A-Za-z0-9+/_=.-"
#: Kind, pattern, and the group that holds the secret itself with its least length.
PATTERNS = (
    ("assign", rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{CHARACTERS}]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
#: Tokens that the models judge.
TOKEN = rf"(?<![{CHARACTERS}])[{CHARACTERS}]{{16,}}"
#: Labelled strings that each model learns from, at most.
SAMPLE = 20_000
#: Natural log of the odds at which a token counts as a secret.
ODDS = 10.0
#: Matches that are placed, or compared with a token, together.
BLOCK = 512
SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks(items: Column) -> Column:
    """The array ``items`` cut into arrays of ``BLOCK``; the last may be shorter or empty."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")),
                       lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def matches(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of the matches of ``pattern`` whose ``group`` has ``least`` characters or more, from left to right.

    ``value`` is the group.  Texts without a match cost one search.  Spans are
    placed within blocks first and blocks within the text then, as an array
    that grows by one match at a time would be copied for each.
    """
    def in_block(found: Column) -> Column:
        return F.aggregate(
            found, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
            lambda so, x: F.struct(
                (so["at"] + F.length(x["piece"]) + F.coalesce(F.length(x["all"]), F.lit(0))).alias("at"),
                F.when(F.length(x["value"]) >= least, F.concat(so["spans"], F.array(F.struct(
                    (so["at"] + F.length(x["piece"])).alias("start"),
                    (so["at"] + F.length(x["piece"]) + F.length(x["all"])).alias("end"),
                    F.lit(kind).alias("kind"), x["value"].alias("value"))))).otherwise(so["spans"]).alias("spans")))

    def in_text(block: Column) -> Column:
        return F.aggregate(
            block, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
            lambda so, x: F.struct(
                (so["at"] + x["at"]).alias("at"),
                F.concat(so["spans"], F.array(F.transform(x["spans"], lambda s: F.struct(
                    (s["start"] + so["at"]).alias("start"), (s["end"] + so["at"]).alias("end"),
                    s["kind"].alias("kind"), s["value"].alias("value"))))).alias("spans")),
            lambda so: F.flatten(so["spans"]))

    found = F.arrays_zip(F.split(text, pattern, -1).alias("piece"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    return F.when(text.rlike(pattern), in_text(bound(found, lambda x: F.transform(blocks(x), in_block)))
                  ).otherwise(F.array().cast(SPAN))


def apart(tokens: Column, known: Column, also: Callable[[Column], Column] = lambda token: F.lit(True)) -> Column:
    """The ``tokens`` that overlap no ``known`` span and for which ``also`` holds.

    A token is compared with the reach of each block of known spans, and with
    the spans of those blocks only that it lies in.
    """
    reach = F.transform(blocks(known), lambda b: F.struct(
        F.array_min(F.transform(b, lambda k: k["start"])).alias("start"),
        F.array_max(F.transform(b, lambda k: k["end"])).alias("end"), b.alias("spans")))

    def overlaps(span: Column, token: Column) -> Column:
        return (span["start"] < token["end"]) & (span["end"] > token["start"])

    return F.when(F.size(known) == 0, F.filter(tokens, also)).otherwise(bound(reach, lambda r: F.filter(
        tokens, lambda t: also(t) & ~F.exists(r, lambda b: overlaps(b, t) & F.exists(b["spans"], lambda k: overlaps(k, t))))))


def known_spans(text: Column) -> Column:
    """Spans of all patterns, one kind after another."""
    return F.concat(*[matches(text, p, g, n, k) for k, (_, p, g, n) in enumerate(PATTERNS)])


def labelled_strings(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """(``string``, ``secret``): up to ``sample`` different strings of either label, the same ones in every run.

    What the patterns find is labelled as secret, long tokens apart from it as
    ordinary.  A token that holds a secret is neither.
    """
    found = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("known", known_spans(F.col("text")))
    ordinary = F.when(F.size("known") == 0, F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).otherwise(
        F.transform(apart(matches(F.col("text"), TOKEN, 0, 16, 3), F.col("known")), lambda t: t["value"]))
    labelled = found.select(F.explode(F.concat(
        F.transform("known", lambda x: F.struct(x["value"].alias("string"), F.lit(1).alias("secret"))),
        F.transform(ordinary, lambda x: F.struct(x.alias("string"), F.lit(0).alias("secret")))
    )).alias("x")).select("x.string", "x.secret").filter(F.length("string") >= 16).distinct()
    first, second = (labelled.filter(F.col("secret") == label).orderBy(F.xxhash64("string"), "string").limit(sample)
                     for label in (0, 1))
    return first.unionByName(second)


def pair_codes(string: Column) -> Column:
    """A number below 2^14 for each pair of neighbouring characters."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) % 128)
    return F.zip_with(F.slice(codes, F.lit(1), F.length(string) - 1), F.slice(codes, F.lit(2), F.length(string)),
                      lambda first, second: first * 128 + second)


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, secret over ordinary, with one added to each count.

    ``strings`` has ``string`` and ``secret`` (0 or 1).  The result has 2^14
    entries whatever the sample; without strings of both labels all are 0.
    """
    counts = (strings.filter(F.length("string") > 1).select("secret", F.explode(pair_codes(F.col("string"))).alias("pair"))
              .groupBy("secret", "pair").count().collect())
    seen = [[1.0] * (128 * 128) for _ in (0, 1)]
    for row in counts:
        seen[row["secret"]][row["pair"]] += row["count"]
    if any(sum(x) == 128 * 128 for x in seen):
        return [0.0] * (128 * 128)
    used = {c for row in counts for c in divmod(row["pair"], 128)}

    def chances(model: list[float]) -> list[float]:
        out = []
        for first in range(128):
            total = sum(model[first * 128 + second] for second in used)
            out += [x / total for x in model[first * 128:first * 128 + 128]]
        return out

    return [log(a / b) for a, b in zip(chances(seen[1]), chances(seen[0]))]


def scan(docs: DataFrame, ratios: list[float], text: str = "text", odds: float = ODDS) -> DataFrame:
    """Add ``secrets``: spans (start, end, kind, value) in order of start and kind.

    Kinds 0 to 2 are the patterns'; kind 3 are tokens that the models find and
    no pattern overlaps.  Ends are exclusive.  Null and empty texts have none.
    An input column named ``secrets`` is replaced.
    """
    # One foldable array: Spark parses the text once per plan, not per row.
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    whole = F.coalesce(F.col(text), F.lit(""))
    scored = docs.drop("secrets").withColumn("__known", known_spans(whole)).withColumn("__tokens", matches(whole, TOKEN, 0, 16, 3))
    found = apart(F.col("__tokens"), F.col("__known"), lambda t: F.aggregate(
        pair_codes(t["value"]), F.lit(0.0), lambda total, p: total + F.get(table, p)) > odds)
    return scored.withColumn("secrets", F.sort_array(F.concat("__known", found))).drop("__known", "__tokens")


def count_kind(spans: Column, kind: int) -> Column:
    """How many of ``spans`` are of ``kind``, as a long."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k, *_ in PATTERNS], F.lit("markov"))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

"""How far the sources of a language differ in their words.

One pass over the texts counts terms: ``bytes.translate`` lowers letters and
blanks everything between terms, ``bytes.split`` cuts them, and a ``Counter``
per document gives frequencies and the documents that hold a term.  A worker
adds these up before they leave it, so that Spark shuffles sums instead of
documents.

Each group (language and source) then has a share for every kept term, in
billionths and with one occurrence added: ``p = 1 + floor(1e9 * (count + 1) /
(N + V))`` for N occurrences of V kept terms.  Two shares differ by
``floor((p - q)^2 / q)``.  Most terms have the same few counts (three times in
one source, never elsewhere), so terms with equal counts in all sources are
merged first, and the distance of all pairs of sources is computed once for
each such pattern.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.storage import stored

#: Lowers A-Z and blanks every other ASCII character outside a-z.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Documents that must hold a term.
LEAST = 3
#: Best terms of each group that are listed.
TOP = 200
#: Distinct terms that a worker adds up before it hands them on.
HELD = 200_000
SHARE = 1_000_000_000


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(``lang``, ``source``, ``term``, ``n``, ``docs``): occurrences and documents, in partial sums.

    Null languages, sources and texts count as "".  Every group also has rows with
    a null term, so that groups without terms are known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def packed() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in groups.items():
                terms = [None, *n]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                    pa.array([0, *map(docs.__getitem__, n)], pa.int64())], names=["lang", "source", "term", "n", "docs"])
            groups.clear()

        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                own = Counter(value.as_py().translate(TERMS).split())
                n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
                n.update(own)
                docs.update(own.keys())
            if sum(len(n) for n, _ in groups.values()) > HELD:
                yield from packed()
        yield from packed()

    read = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
            for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]
    return docs.select(*read).mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(count: Column, total: Column) -> Column:
    """``1 + floor(1e9 * (count + 1) / total)``, in two steps that stay within 64 bits up to 9e13 occurrences."""
    high = (count + 1) * 100_000
    return F.expr("1L") + F.call_function("div", high, total) * 10_000 + F.call_function("div", high % total * 10_000, total)


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def pair_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summed distances of all sources from each other over the patterns of each batch."""
    for frame in frames:
        for lang, own in frame.groupby("lang", sort=False):
            shares, terms = np.stack(own["shares"].to_numpy()), own["terms"].to_numpy()[:, None]
            at = np.arange(shares.shape[1])
            for a in at:
                p = shares[:, a:a + 1]
                yield pd.DataFrame({"lang": lang, "a": a, "b": at, "value": ((p - shares) ** 2 // shares * terms).sum(0)})


def diverging_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least: int = LEAST, top: int = TOP) -> DataFrame:
    """(``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``) of every group.

    Part ``pair`` lists the other sources of the language by their distance
    summed over all kept terms, those that at least ``least`` documents of the
    language hold.  Part ``term`` lists the ``top`` terms that the source uses more
    than the language as a whole.  Ranks count from 1 by falling value, ties by
    the item's bytes.

    Repeated rows count as often as they occur.  A language without kept terms
    has distances of 0; a single source has no pairs; an empty table gives no
    rows.  Other columns are ignored, whatever their names.
    """
    counted = term_counts(docs, lang, source, text).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One row for a term with its count in each source; the row without a term lists the groups.
    terms = stored(counted.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by"))
        .filter(F.col("term").isNull() | (F.col("docs") >= least)), "term-counts")
    kept = terms.filter("term is not null")
    groups = terms.filter("term is null").select("lang", F.explode(F.map_keys("by")).alias("source"))
    totals = kept.select("lang", F.explode("by").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("all"))
    groups = groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").select(
        "lang", "source", (F.coalesce("n", F.lit(0)) + F.coalesce("v", F.lit(0))).alias("total"), (F.col("all") + F.col("v")).alias("all"))
    groups = stored(groups, "term-groups")
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))

    patterns = kept.groupBy("lang", F.sort_array(F.map_entries("by")).alias("by")).agg(F.count("*").alias("terms"))
    shares = patterns.join(langs, "lang").select("lang", "terms", F.transform("groups", lambda g: share(
        F.coalesce(F.try_element_at(F.map_from_entries("by"), g["source"]), F.lit(0)), g["total"])).alias("shares"))
    sums = shares.mapInPandas(pair_sums, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    one = langs.select("lang", "groups", F.posexplode("groups").alias("a", "one"))
    pairs = (one.select("lang", "a", F.col("one.source").alias("source"), F.posexplode("groups").alias("b", "other"))
             .filter("a != b").join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))

    used = kept.select("lang", "term", F.col("n").alias("everywhere"), F.explode("by").alias("source", "n"))
    p, q = share(F.col("n"), F.col("total")), share(F.col("everywhere"), F.col("all"))
    typical = used.join(groups, ["lang", "source"]).filter("n > 0").select("lang", "source", "term", p.alias("p"), q.alias("q")).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    # Ranked apart: Spark cuts each task's terms to the best before it shuffles them.
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).filter(F.col("rank") <= top))

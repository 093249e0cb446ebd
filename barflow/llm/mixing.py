"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words.  Every document of a source is
expected target / size times in the mix; the prefix sum of these expected
copies, shifted by one random offset per source, crosses an integer for each
copy that is emitted.  Documents are laid out by size first, so long and short
documents are taken in their true shares and the words taken stay near the
target.

The prefix sum never runs over a whole source in one task.  A source is cut
into cells of similar size and hash; cell counts give each cell's start, and
only ranks within a cell need a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.text import word_count

#: Hash cells that documents of similar size are dealt to.
SPREAD = 256


def source_targets(sources: DataFrame, weights: Sequence[int], epochs: float, most: float) -> DataFrame:
    """Target words of every source.

    ``sources`` has ``source`` and ``source_size``.  Sources in code point
    order, null last, take the ``weights`` in turn and share ``epochs`` times
    all words.  No target exceeds ``most`` times its source; the excess is
    shared again by weight until none does.  With sources sorted by the share
    at which they reach that cap, the final share per weight is the highest of
    (words left) / (weight left) along the list.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sized = (sources.withColumn("weight", F.element_at(
                 cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
             .withColumn("cap", F.lit(float(most)) * F.col("source_size")))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    share = ((F.lit(float(epochs)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(left))
    return (sized.withColumn("share", share).withColumn("share", F.max("share").over(whole))
            .select("source", "source_size", F.least("cap", F.col("weight") * F.col("share")).alias("target")))


def offset(source: Column, seed: int) -> Column:
    """The random offset of a source in [0, 1), the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 20)) / F.lit(float(1 << 20))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), epochs: float = 1.5, most: float = 2.0,
                text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to ``docs``.

    ``copies`` says how often the mix takes the document: between 0 and
    ``most`` rounded up, and the same in every run for the same rows.  Null
    and blank texts have size 0 and are sampled like others; documents without
    a source form one of their own.  Input columns with the names of added
    ones are replaced.  An empty table stays empty.
    """
    added = ("size", "source_size", "target", "copies")
    sized = docs.drop(*[c for c in added if c not in (text, source, key)]).withColumn("size", word_count(F.col(text)))
    celled = sized.withColumns({
        # Nulls get a name of their own, so that joins on the name keep them.
        "__source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
        "__scale": F.floor(F.log2(F.col("size") + 1) * 4).cast("int"),
        "__part": F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SPREAD)).cast("int")})
    cell = ["__source", "__scale", "__part"]
    counts = celled.groupBy(*cell).agg(F.first(source).alias("source"), F.count("*").alias("rows"),
                                       F.sum("size").alias("words"))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, epochs, most)
    targets = targets.withColumn("__source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    earlier = Window.partitionBy("__source").orderBy("__scale", "__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("__start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .join(targets.drop("source"), "__source").select(*cell, "__start", "source_size", "target"))
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("size", F.xxhash64(F.col(key)), key))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (celled.withColumn("__rank", rank).join(starts, cell)
            .withColumns({"__end": F.col("__start") + F.col("__rank"), "__rate": rate,
                          "__offset": offset(F.col("__source"), seed)})
            .withColumn("copies", F.floor(F.col("__end") * F.col("__rate") + F.col("__offset"))
                        - F.floor((F.col("__end") - 1) * F.col("__rate") + F.col("__offset")))
            .drop(*cell, "__start", "__rank", "__end", "__rate", "__offset"))


def repeat_rows(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """One row for each copy that the mix takes; rows of 0 copies go."""
    kept = mixed.filter(F.col(copies) > 0)
    return kept.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))

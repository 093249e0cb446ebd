"""Connected components of a graph given as edges, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` but the roots themselves.

    ``edges`` has long columns ``a`` and ``b``; loops and repeats do no harm.
    The root is the smallest node of a component.  Each round links every
    node's larger neighbours to its smallest one (large star), then its smaller
    ones likewise (small star); the edges become stars in a number of rounds
    that grows with the logarithm of the component's size.  Rounds pass through
    stored tables, and nothing but their checksums reaches the driver.
    """
    now = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")
    mark = checksum(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
        now = stored(small.distinct(), "small-star")
        if (after := checksum(now)) == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = after


def checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())

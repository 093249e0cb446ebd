"""Remove lines that many pages of one site share.

For each host, the pages that contain a line are divided by all pages of the
host; a line above the boilerplate ratio (menus, notices, footers) is dropped
from that host's pages and from no other's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.storage import stored
from barflow.llm.text import SPACES

#: Most line hashes that are broadcast (8 bytes each).
BROADCAST_LINES = 1_000_000
#: Parts that a host's pages are dealt to where the hashes are too many for that.
PARTS = 64


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def boilerplate_lines(pages: DataFrame, host: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """(``__host``, ``__lines``): hashes of the lines to drop, one row per host that has any.

    A page holds L lines on average, so at most L / ``ratio`` lines of a host
    can lie above the ratio: a host's row is bounded whatever its page count.
    """
    by_page = pages.select(host_name(host), F.array_distinct(F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), "\n"), line_hash)).alias("lines"))
    # The null among each page's hashes counts the pages themselves in the same pass.
    seen = (by_page.select("__host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line"))
            .groupBy("__host", "line").count())
    totals = seen.filter("line is null").select("__host", F.col("count").alias("pages"))
    shared = seen.filter(F.col("line").isNotNull() & (F.col("count") >= min_pages))
    blank = F.xxhash64(F.lit(""))
    return (shared.join(totals, "__host").filter((F.col("count") > ratio * F.col("pages")) & (F.col("line") != blank))
            .groupBy("__host").agg(F.collect_list("line").alias("__lines")))


def host_name(host: str) -> Column:
    """The host as a join key; rows without one form a host of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("__host")


def drop_boilerplate_lines(pages: DataFrame, host: str, text: str = "text", ratio: float = 0.05,
                           min_pages: int = 5, size: str | None = None) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, and ``dropped_lines``.

    A line is dropped where more than ``ratio`` of its host's pages, and
    ``min_pages`` or more, contain it.  Every page stays, with blank lines and
    all other lines unchanged and in order.  A page of which nothing but blank
    lines would be left is a copy of others rather than framed by them, and
    stays whole.  ``size`` names a column to update with the text's length where
    lines went.  Null texts stay null, null hosts count as one host, and an
    input column named ``dropped_lines`` is replaced.
    """
    bad = stored(boilerplate_lines(pages, host, text, ratio, min_pages), "boilerplate")
    lines = F.split(F.col(text), "\n")
    hosted = pages.drop("dropped_lines").withColumn("__host", host_name(host))
    if (bad.agg(F.sum(F.size("__lines"))).first()[0] or 0) <= BROADCAST_LINES:
        joined = hosted.join(F.broadcast(bad), "__host", "left")
    else:
        parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
        joined = (hosted.withColumn("__part", F.pmod(F.xxhash64(text), F.lit(PARTS)).cast("int"))
                  .join(bad.withColumn("__part", parts), ["__host", "__part"], "left"))
    kept = F.when(F.col("__lines").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains(F.col("__lines"), line_hash(x))))
    some = F.exists("__kept", lambda x: F.btrim(x, F.lit(SPACES)) != "")
    length = {size: F.when(F.col("dropped_lines") == 0, F.col(size)).otherwise(F.length(text))} if size else {}
    return (joined.withColumn("__kept", kept).withColumn("__kept", F.when(some, F.col("__kept")).otherwise(lines))
            .withColumn("dropped_lines", F.when(F.col(text).isNull(), F.lit(0)).otherwise(F.size(lines) - F.size("__kept")))
            .withColumn(text, F.when(F.col("dropped_lines") == 0, F.col(text)).otherwise(F.array_join("__kept", "\n")))
            .withColumns(length)
            .select(*[c for c in pages.columns if c != "dropped_lines"], "dropped_lines"))

"""Reading vendor CSV bar files straight from storage.

Each file is one contract's feed: a header naming the columns with the
vendor ticker embedded, then one line per day.  The files are read as text
in one scan (every file in parallel), the header line of each file is
recognised by its leading ``Date`` name, and the result is the same pair of
tables the delivery log holds: one row per file with its header, and one
row per data line with its 1-based position.  Parsing, quarantine and the
newest-delivery merge are then those of :mod:`barflow.sources.feeds`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.sources import feeds


@dataclass(frozen=True)
class FeedSpec:
    """One vendor file: where it is and which series it carries."""

    path: str
    contract_id: int
    symbol: str
    vendor_ticker: str


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """One headed vendor CSV as all-string columns named by its header.

    Empty fields and ``NA`` read as null; nothing is cast here, so a bad
    value cannot fail the read.  Header names keep the vendor's dots and
    spaces; rename them with :func:`normalize_columns` before selecting.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("nullValue", "NA")
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(path))


def normalize_columns(df: DataFrame, vendor_ticker: str) -> DataFrame:
    """Rename the six vendor price, volume and open-interest headers of
    ``vendor_ticker`` (and ``Date``) to the canonical bar columns."""
    mapping = {
        "Date": "raw_date",
        f"{vendor_ticker}.Default Open": "open", f"{vendor_ticker}.Default High": "high",
        f"{vendor_ticker}.Default Low": "low", f"{vendor_ticker}.Default Close": "close",
        f"VOL ({vendor_ticker}).Volume": "volume", "OpenInterest.Default": "open_interest",
    }
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def tag_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Add the series name as a constant column."""
    return df.withColumn("symbol", F.lit(symbol))


def typed_bars(df: DataFrame) -> DataFrame:
    """Parse the renamed string columns: month-day-year dates, plain decimal
    numbers, and drop rows with anything missing (open interest included)."""
    from barflow.functions.dates import parse_mdy
    from barflow.functions.numbers import plain_decimal

    out = df.select("symbol", parse_mdy(F.col("raw_date")).alias("date"),
                    *[plain_decimal(F.col(c)).alias(c) for c in feeds.VALUE_COLUMNS])
    return out.na.drop("any")


def _full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and all folders, so that every spelling of one file agrees."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:/", file_system.makeQualified(hadoop_path).toString())


def read_feed_files(spark: SparkSession, specs: Sequence[FeedSpec]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the files of ``specs``; return (bar_files, bar_lines, contracts).

    ``delivered_at`` is the file's modification time, so a re-delivered file
    restates an older one.  Lines keep their order within a file: the text
    source reads each file front to back and the generated row id grows with
    the position, so numbering by it within the file gives the line number.
    """
    spec_rows = [(_full_path(spark, s.path), s.contract_id, s.symbol, s.vendor_ticker) for s in specs]
    spec_df = spark.createDataFrame(spec_rows, "spec_path string, contract_id long, symbol string, vendor_ticker string")
    raw = (spark.read.format("text").load([s.path for s in specs])
           .select(F.col("value").alias("line"),
                   # File paths come back as URIs; decode them (keeping any '+') to compare with the specs.
                   F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")).alias("file_path"),
                   F.col("_metadata.file_modification_time").alias("delivered_at"),
                   F.monotonically_increasing_id().alias("_pos")))
    files = raw.select("file_path", "delivered_at").distinct()
    matched = files.join(spec_df, F.regexp_replace("file_path", "^file:/+", "file:/") == F.col("spec_path"))
    file_ids = matched.select("file_path", "contract_id", "symbol", "vendor_ticker", "delivered_at",
                              F.xxhash64("file_path").alias("file_id"))
    is_header = F.regexp_like(F.col("line"), F.lit(r"^\s*Date\s*(,|$)"))
    headers = (raw.where(is_header).groupBy("file_path").agg(F.min_by("line", "_pos").alias("header")))
    bar_files = file_ids.join(headers, "file_path").select("file_id", "contract_id", "header", "delivered_at",
                                                          F.col("file_path").alias("file_name"))
    body = raw.where(~is_header & (F.length(F.btrim("line")) > 0))
    numbered = body.withColumn("line_no", F.row_number().over(Window.partitionBy("file_path").orderBy("_pos")))
    bar_lines = numbered.join(file_ids.select("file_path", "file_id"), "file_path").select(
        "file_id", F.col("line_no").cast("int"), "line")
    contracts = spec_df.select("contract_id", "symbol", "vendor_ticker").distinct()
    return bar_files, bar_lines, contracts


def load_bars(spark: SparkSession, specs: Sequence[FeedSpec]) -> DataFrame:
    """Read, tag, rename, stack, parse dates and drop incomplete rows of the
    given vendor files, as one clean bar table (one bar per series and day)."""
    bar_files, bar_lines, contracts = read_feed_files(spark, specs)
    return feeds.latest_bars(feeds.kept_lines(feeds.parse_feeds(bar_files, bar_lines, contracts)))

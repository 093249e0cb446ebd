"""Vendor CSV bar feeds: header mapping, line parsing, quarantine and B.

Each delivered file has its own header: the columns come in any order after
``Date``, and every price and volume name embeds the contract's vendor
ticker.  Parsing is a per-row projection, so a whole delivery parses in one
narrow stage; the only shuffles are the join of lines to their file spec and
the final choice of one bar per contract and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.dates import parse_mdy
from barflow.functions.numbers import plain_decimal, strip

# Canonical bar columns, in the order of the expected header names below.
CANONICAL = ["date", "open", "high", "low", "close", "volume", "open_interest"]
VALUE_COLUMNS = CANONICAL[1:]


def expected_names(ticker: Column) -> Column:
    """The seven header names a clean file for vendor ticker ``ticker`` carries."""
    return F.array(
        F.lit("Date"),
        F.concat(ticker, F.lit(".Default Open")),
        F.concat(ticker, F.lit(".Default High")),
        F.concat(ticker, F.lit(".Default Low")),
        F.concat(ticker, F.lit(".Default Close")),
        F.concat(F.lit("VOL ("), ticker, F.lit(").Volume")),
        F.lit("OpenInterest.Default"),
    )


def split_fields(text: Column) -> Column:
    """Split at commas and trim white space around every part; empty parts stay.

    Trimming the whole text and splitting on a comma with any white space
    around it gives the same parts as trimming each part, in one native
    expression (no per-element lambda).
    """
    return F.split(strip(text), r"[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*", -1)


def file_specs(bar_files: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per delivered file: its contract, header check and column positions.

    ``n_missing`` counts expected names absent, ``n_unknown`` names that are
    not expected and ``n_repeated`` expected names that occur more than once.
    A file whose contract is unknown expects nothing it can find.  The
    ``pos_*`` columns give each canonical column's 1-based place in the
    header; they are only used when the header is clean.
    """
    spec = contracts.select("contract_id", "symbol", "vendor_ticker")
    files = bar_files.select("file_id", "contract_id", "header", "delivered_at")
    joined = files.join(spec, "contract_id", "left")
    names = split_fields(F.col("header"))
    expected = F.when(F.col("vendor_ticker").isNotNull(), expected_names(F.col("vendor_ticker")))
    with_names = joined.select(
        "file_id", "contract_id", "symbol", "delivered_at",
        names.alias("names"), expected.alias("expected"),
    )
    n_missing = F.when(F.col("expected").isNull(), F.lit(7)).otherwise(
        F.size(F.filter("expected", lambda e: ~F.array_contains(F.col("names"), e))))
    n_unknown = F.when(F.col("expected").isNull(), F.size("names")).otherwise(
        F.size(F.filter("names", lambda x: ~F.array_contains(F.col("expected"), x))))
    n_repeated = F.coalesce(
        F.size(F.filter("expected", lambda e: F.size(F.filter(F.col("names"), lambda x: x == e)) > 1)),
        F.lit(0))
    checked = with_names.select(
        "file_id", "contract_id", "symbol", "delivered_at", "names", "expected",
        n_missing.cast("int").alias("n_missing"),
        n_unknown.cast("int").alias("n_unknown"),
        n_repeated.cast("int").alias("n_repeated"),
    )
    positions = [F.array_position("names", F.col("expected")[i]).cast("int").alias(f"pos_{name}")
                 for i, name in enumerate(CANONICAL)]
    return checked.select(
        "file_id", "contract_id", "symbol", "delivered_at",
        "n_missing", "n_unknown", "n_repeated",
        ((F.col("n_missing") == 0) & (F.col("n_unknown") == 0) & (F.col("n_repeated") == 0)).alias("header_ok"),
        F.size("names").alias("n_names"),
        *positions,
    )


def header_problems(specs: DataFrame) -> DataFrame:
    """Files whose header cannot be mapped cleanly onto the canonical columns."""
    return (specs.where(~F.col("header_ok"))
            .select("file_id", "contract_id", "n_missing", "n_unknown", "n_repeated"))


def classify_lines(bar_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Parse every raw line against its file's header and give it an outcome.

    Returns one row per line with the parsed bar columns and ``reason``,
    null for a kept line, otherwise the first rule it breaks:
    ``bad_header`` (its file fails the header check or is not listed),
    ``field_count``, ``bad_date`` or ``missing``.
    """
    s = specs.select("file_id", "contract_id", "symbol", "delivered_at", "header_ok", "n_names",
                     *[f"pos_{c}" for c in CANONICAL])
    lines = bar_lines.select("file_id", "line_no", "line").join(s, "file_id", "left")
    # Split once, then address the parts; separate projections keep Catalyst
    # from re-splitting the line for every field.
    split = lines.select("*", split_fields(F.col("line")).alias("_fields"))
    picked = split.select(
        "file_id", "line_no", "line", "contract_id", "symbol", "delivered_at",
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        (F.size("_fields") == F.col("n_names")).alias("count_ok"),
        *[F.when(F.col(f"pos_{c}") > 0, F.try_element_at(F.col("_fields"), F.col(f"pos_{c}"))).alias(f"_raw_{c}")
          for c in CANONICAL],
    )
    parsed = picked.select(
        "file_id", "line_no", "line", "contract_id", "symbol", "delivered_at", "header_ok", "count_ok",
        parse_mdy(F.col("_raw_date")).alias("date"),
        *[plain_decimal(F.col(f"_raw_{c}")).alias(c) for c in VALUE_COLUMNS],
    )
    any_missing = F.lit(False)
    for c in VALUE_COLUMNS:
        any_missing = any_missing | F.col(c).isNull()
    reason = (F.when(~F.col("header_ok"), F.lit("bad_header"))
              .when(~F.col("count_ok"), F.lit("field_count"))
              .when(F.col("date").isNull(), F.lit("bad_date"))
              .when(any_missing, F.lit("missing")))
    out_cols = ["file_id", "line_no", "line", "contract_id", "symbol", "delivered_at", "date", *VALUE_COLUMNS]
    # The one-row inline is a barrier for filter pushdown: a later filter on
    # ``reason`` would otherwise be rewritten into the full parse expression
    # and evaluated twice per line.
    return parsed.select(F.inline(F.array(F.struct(*out_cols, reason.alias("reason")))))


def kept_lines(classified: DataFrame) -> DataFrame:
    """Lines that parse into complete bars, with their provenance."""
    return (classified.where(F.col("reason").isNull())
            .select("file_id", "line_no", "contract_id", "symbol", "date", *VALUE_COLUMNS, "delivered_at"))


def ingested_bars(classified: DataFrame) -> DataFrame:
    """One canonical OHLCV row per kept line; repeated lines stay."""
    return kept_lines(classified).drop("delivered_at")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Every rejected line, unchanged, with the first reason it was rejected."""
    return classified.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def latest_bars(kept: DataFrame) -> DataFrame:
    """One bar per contract and date: the newest delivery wins.

    The winner is the file with the latest ``delivered_at`` (ties to the larger
    ``file_id``), and within it the largest ``line_no`` for that date.  This is
    a max over a total order, so it is the same whatever order files arrive or
    are merged in, and re-merging a file changes nothing.  Spark combines it
    map-side before the shuffle on (contract_id, date), so a contract holding
    most of the lines (say, after many re-deliveries) does not load one task.
    Per-series jobs downstream shuffle the resulting bars, at most one per
    contract and day, on the contract.
    """
    order = F.struct("delivered_at", "file_id", "line_no", "symbol", *VALUE_COLUMNS)
    best = kept.groupBy("contract_id", "date").agg(F.max(order).alias("w"))
    return best.select(
        "contract_id", F.col("w.symbol").alias("symbol"), "date",
        *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("w.file_id").alias("file_id"),
    )


def parse_feeds(bar_files: DataFrame, bar_lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Classify every line of every delivered file (see :func:`classify_lines`)."""
    return classify_lines(bar_lines, file_specs(bar_files, contracts))


def write_ingest(classified: DataFrame, out_dir: str) -> None:
    """Write kept bars and quarantined lines in one pass over the raw lines.

    Output is one parquet dataset partitioned by ``outcome`` (``kept`` or
    ``rejected``), so both tables come from a single scan and parse.  The
    write replaces ``out_dir`` as a whole, which makes re-running after a
    failure safe.
    """
    out = classified.withColumn("outcome", F.when(F.col("reason").isNull(), "kept").otherwise("rejected"))
    out.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    # Both outcomes are always readable, even when a run has none of one kind.
    empty = out.limit(0)
    for outcome in ("kept", "rejected"):
        path = f"{out_dir}/outcome={outcome}"
        jvm = out.sparkSession.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(out.sparkSession.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            empty.drop("outcome").write.mode("overwrite").parquet(path)


def read_ingested(spark, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The kept bars and the quarantine written by :func:`write_ingest`."""
    kept = spark.read.option("basePath", out_dir).parquet(f"{out_dir}/outcome=kept")
    rejected = spark.read.option("basePath", out_dir).parquet(f"{out_dir}/outcome=rejected")
    return ingested_bars(kept), quarantined_lines(rejected)

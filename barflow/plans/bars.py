"""Jobs over the delivered vendor bar feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import bar_quality
from barflow.operators.series import for_symbols
from barflow.sources import feeds
from barflow.session import job_folder
from barflow.sources.tables import read_table, spread


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar line with its parsed values and rejection reason, if any."""
    return feeds.parse_feeds(read_table(spark, data_dir, "bar_files"),
                             spread(read_table(spark, data_dir, "bar_lines")),
                             read_table(spark, data_dir, "contracts"))


def feed_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose header does not map cleanly to the contract's columns."""
    specs = feeds.file_specs(read_table(spark, data_dir, "bar_files"), read_table(spark, data_dir, "contracts"))
    return feeds.header_problems(specs)


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse every delivered file; return (canonical bars, quarantine).

    Both tables are written in one pass over the raw lines, to ``out_dir`` or
    the job's next folder, and read back from storage.
    """
    classified = classified_lines(spark, data_dir)
    out_dir = out_dir or job_folder(spark, "ingest")
    feeds.write_ingest(classified, out_dir)
    return feeds.read_ingested(spark, out_dir)


def ingest_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical OHLCV rows, one per complete line of every delivered file;
    the bar table and the quarantine are written together."""
    return ingest(spark, data_dir)[0]


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line the ingest rejects, with the first reason; written with
    the bar table."""
    return ingest(spark, data_dir)[1]


def clean_bars(spark: SparkSession, data_dir: str, *symbols: str) -> DataFrame:
    """One clean bar per contract and day; later deliveries restate earlier ones.

    With ``symbols`` only the lines of those series are parsed.
    """
    if not symbols:
        return feeds.latest_bars(feeds.kept_lines(classified_lines(spark, data_dir)))
    contracts = for_symbols(read_table(spark, data_dir, "contracts"), *symbols)
    files = read_table(spark, data_dir, "bar_files").join(contracts, "contract_id", "left_semi")
    lines = read_table(spark, data_dir, "bar_lines").join(files, "file_id", "left_semi")
    return feeds.latest_bars(feeds.kept_lines(feeds.parse_feeds(files, lines, contracts)))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each daily bar has had, and from when until when it held."""
    return bar_quality.bar_versions(feeds.kept_lines(classified_lines(spark, data_dir)))


def upsert_bars_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bar table: every delivery merged by contract and date."""
    return clean_bars(spark, data_dir)


def bar_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars breaking a price or volume consistency rule, one row per rule."""
    return bar_quality.integrity_violations(clean_bars(spark, data_dir))


def bar_delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-days delivered with differing values, and the winning file."""
    kept = feeds.kept_lines(classified_lines(spark, data_dir))
    return bar_quality.delivery_conflicts(kept)


def bar_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar, bar count and missing weekdays per contract."""
    return bar_quality.coverage_summary(clean_bars(spark, data_dir))

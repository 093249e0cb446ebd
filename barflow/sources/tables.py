"""Loading named parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Filters and projections applied to the result reach the parquet scan, so
    callers select only the columns they need.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A small table stored as one file with one row group is read by a single
    task; before CPU-heavy narrow work such as parsing, spreading it costs
    one cheap shuffle and uses every core.  Scans that already have enough
    partitions are returned unchanged.
    """
    try:
        target = parallelism or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local SparkContext cannot report partitions
        return df
    if current < target:
        return df.repartition(target)
    return df

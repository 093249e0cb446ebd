"""Spark session helpers."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "barflow",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    The session time zone is pinned to UTC: bar dates and trade days are
    UTC calendar days.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    merged = dict(DEFAULT_CONF)
    merged["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    merged.update(conf or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the barflow package importable in the Python workers of ``spark``.

    Grouped pandas stages import barflow kernels inside tasks.  The package
    is zipped once per process and added with ``addPyFile``, which Spark
    copies to every executor; calling this again for the same context does
    nothing.
    """
    sc = spark.sparkContext
    ident = sc.applicationId
    if ident in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if root not in sys.path:
        sys.path.insert(0, root)
    archive_dir = tempfile.mkdtemp(prefix="barflow-pkg-")
    archive = os.path.join(archive_dir, "barflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        pkg = os.path.join(root, "barflow")
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(ident)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables, stores and stream checkpoints live below it, so they survive the
    loss of any executor.  Only where it is unset, on a single machine, the
    context gets a temporary checkpoint folder, which is used instead.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``, after those of its earlier runs;
    :func:`latest_table` finds the newest run that has finished."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return f"{checkpoint_root(spark)}/barflow-jobs/{name}/{started}-{uuid.uuid4().hex[:8]}"


def latest_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The table that the newest finished run of job ``name`` has written; None if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/barflow-jobs/{name}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    runs = sorted(str(f.getPath().getParent()) for f in found or [])
    return spark.read.parquet(runs[-1]) if runs else None


def spread_groups(df, keys, per_task: int | None = None):
    """Hash-partition ``df`` on ``keys`` into one partition per core.

    With ``per_task`` there are as many partitions as it takes to have about that
    many groups in each, so that no task grows with the table; the groups are
    counted first, and ``df`` should be stored.

    Grouped pandas stages that fit models are CPU-heavy on little data;
    adaptive execution would otherwise merge their small shuffle partitions
    and run every group in a single task.  An explicit partition count is
    kept as given, and the grouped stage then needs no further shuffle.
    """
    try:
        n = df.sparkSession.sparkContext.defaultParallelism
    except Exception:  # sessions without a local SparkContext
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if per_task:
        n = max(int(n), df.select(*keys).distinct().count() // per_task)
    return df.repartition(max(int(n), 1), *keys)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once for several consumers: written to :func:`job_folder` and read back.

    This also cuts the lineage, so a lost executor does not send the work back
    to the start.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

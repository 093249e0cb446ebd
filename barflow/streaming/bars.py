"""Bar delivery stream: merge delivered files into the clean bar table and
keep 20- and 50-row moving averages current.

Input is a stream of delivered lines, each carrying its file's id,
contract, header and delivery time.  Every micro-batch parses its files
against their own headers, merges the kept lines into the bar table by
(contract_id, date) with the newest-delivery rule, then recomputes the
averages of the touched contracts from the earliest changed date on: a
restated or inserted bar changes every window it falls in, and windows
count rows, so later rows of that contract may change too.

The merge is a max over a total order (delivery time, file id, line
number), so files may arrive in any order or twice without changing the
result.  Spark's checkpoint records which files each batch read; a
replayed batch rewrites its own folder only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators import indicators as ind
from barflow.sources import feeds
from barflow.streaming import changelog as cl

LINE_COLUMNS = ["file_id", "line_no", "line", "contract_id", "header", "delivered_at"]
WINNER = ["delivered_at", "file_id", "line_no", "symbol", *feeds.VALUE_COLUMNS]
LOG_COLUMNS = f"{cl.DELETED} boolean, {cl.BATCH} int, {cl.BUCKET} int"
BAR_LOG = ("contract_id long, date date, delivered_at timestamp, file_id long, line_no int, symbol string, "
           + "".join(f"{c} double, " for c in feeds.VALUE_COLUMNS) + LOG_COLUMNS)
SMA_LOG = f"contract_id long, date date, close double, sma_20 double, sma_50 double, {LOG_COLUMNS}"


class BarStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bars = f"{self.root}/bars"
        self.sma = f"{self.root}/sma"
        self.checkpoint = f"{self.root}/_checkpoint"


def current_bar_winners(spark: SparkSession, store: BarStore, contracts: DataFrame | None = None,
                        before: int | None = None) -> DataFrame:
    """Current winning lines; with ``contracts`` only the hash buckets holding
    them are read, with ``before`` only the batches before that one."""
    buckets = cl.with_bucket(contracts.select("contract_id"), "contract_id") if contracts is not None else None
    changes = cl.read_changes(spark, store.bars, buckets, BAR_LOG)
    if before is not None:
        changes = changes.where(F.col(cl.BATCH) < before)
    return cl.current(changes, ["contract_id", "date"])


def process_batch(spark: SparkSession, store: BarStore, contracts: DataFrame, batch: DataFrame, batch_id: int,
                  windows=(20, 50)) -> None:
    files = batch.select("file_id", "contract_id", "header", "delivered_at").distinct()
    lines = batch.select("file_id", "line_no", "line")
    kept = feeds.kept_lines(feeds.classify_lines(lines, feeds.file_specs(files, contracts)))
    new = kept.groupBy("contract_id", "date").agg(F.max(F.struct(*WINNER)).alias("w"))
    if cl.exists(spark, store.bars):
        # A replayed batch must not compare its lines with what it wrote the first time.
        old = (current_bar_winners(spark, store, new.select("contract_id"), batch_id)
               .join(new.select("contract_id", "date"), ["contract_id", "date"], "left_semi")
               .select("contract_id", "date", F.struct(*WINNER).alias("old")))
    else:
        old = new.select("contract_id", "date", F.lit(None).cast(new.schema["w"].dataType).alias("old"))
    merged = new.join(old, ["contract_id", "date"], "left").select(
        "contract_id", "date", "old", F.greatest("w", "old").alias("w"))
    changed = merged.where(F.col("old").isNull() | (F.col("w") != F.col("old")))
    bar_changes = cl.with_bucket(changed.select("contract_id", "date", *[F.col(f"w.{c}").alias(c) for c in WINNER],
                                                F.lit(False).alias(cl.DELETED)), "contract_id").persist()
    try:
        cl.write_changes(bar_changes.repartition(cl.BUCKET), store.bars, batch_id, [cl.BUCKET])
        first_change = bar_changes.groupBy("contract_id").agg(F.min("date").alias("_from"))
        bars = current_bar_winners(spark, store, first_change).join(first_change, "contract_id")
        averaged = ind.sma(bars.select("contract_id", "date", "close", "_from"), ("contract_id",), "date", "close",
                           windows)
        sma_changes = cl.with_bucket(averaged.where(F.col("date") >= F.col("_from")).drop("_from")
                                     .withColumn(cl.DELETED, F.lit(False)), "contract_id")
        cl.write_changes(sma_changes.repartition(cl.BUCKET), store.sma, batch_id, [cl.BUCKET])
    finally:
        bar_changes.unpersist()


def start(spark: SparkSession, delivered_lines: DataFrame, contracts: DataFrame, store_root: str,
          trigger: dict | None = None, batch_partitions: int | None = None,
          on_stored: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start merging a stream of delivered lines into the bar and average tables.

    ``batch_partitions`` sets the shuffle partitions of each micro-batch's
    jobs (default: the session's).  ``on_stored`` is called with the number of
    every batch whose bars and averages are stored, before Spark records it as
    done, for example to announce them.  If it raises, the stream stops, and the
    next start repeats the batch.
    """
    from barflow.streaming.trades import start_with

    store = BarStore(store_root)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch.sparkSession, store, contracts, batch, batch_id)
        if on_stored is not None:
            on_stored(batch_id)

    writer = (delivered_lines.select(*LINE_COLUMNS).writeStream
              .option("checkpointLocation", store.checkpoint)
              .foreachBatch(run))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return start_with(spark, writer, {} if batch_partitions is None else {"spark.sql.shuffle.partitions": str(batch_partitions)})


def read_bars(spark: SparkSession, store_root: str) -> DataFrame:
    """The current clean bar table (one bar per contract and date)."""
    w = current_bar_winners(spark, BarStore(store_root))
    return w.select("contract_id", "symbol", "date", *feeds.VALUE_COLUMNS, "file_id")


def read_sma(spark: SparkSession, store_root: str, upto: int | None = None) -> DataFrame:
    """The current moving averages, or with ``upto`` those that stood after that batch."""
    changes = cl.read_changes(spark, BarStore(store_root).sma, schema=SMA_LOG)
    if upto is not None:
        changes = changes.where(F.col(cl.BATCH) <= upto)
    s = cl.current(changes, ["contract_id", "date"])
    return s.select("contract_id", "date", "close", "sma_20", "sma_50")

"""Trade message stream: current trades, daily bars and last trade per contract.

One streaming query drives all three tables.  A native streaming
aggregation keyed on trade id keeps each trade's winning message, whether
it was cancelled and the (contract, day) pairs it has touched; its state
lives in Spark's checkpointed state store.  Every micro-batch then

1. writes trade changes partitioned by day: an upsert in the trade's
   current day and a tombstone in any other day it touched (or in all of
   them once cancelled);
2. rebuilds only the (contract, day) bars touched by those changes, reading
   only their day partitions;
3. refreshes the last-trade snapshot of the contracts whose bars changed.

Each batch writes its own folder, replaced if the batch is replayed, so a
restart from the checkpoint neither loses nor double-counts messages.  The
winning message is a max over a total order, so arrival order does not
matter and no message is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.dates import utc_day
from barflow.operators import trades as tr
from barflow.streaming import changelog as cl


# Keeps the state of all trades on the executors' disks; the default store needs them all in the heap.
# Counting its rows would take another lookup for every write.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TradeStore:
    """Folder layout of a trade stream's outputs and checkpoint."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.trades = f"{self.root}/trades"
        self.bars = f"{self.root}/daily_bars"
        self.last = f"{self.root}/last_trade"
        self.checkpoint = f"{self.root}/_checkpoint"


def trade_versions_stream(messages: DataFrame) -> DataFrame:
    """Streaming per-trade state: winning message, cancel flag, touched days."""
    return messages.groupBy("trade_id").agg(
        F.max(tr.version_order()).alias("v"),
        F.max(F.coalesce(F.col("condition") == "cancel", F.lit(False))).alias("cancelled"),
        F.collect_set(F.struct(F.col("contract_id").alias("contract_id"), utc_day(F.col("ts")).alias("day"))).alias("seen"),
    )


def trade_changes(updated: DataFrame) -> DataFrame:
    """Upserts and tombstones of the trades updated in one batch."""
    v = F.col("v")
    current_day = utc_day(v["ts"])
    ex = updated.select("trade_id", "v", "cancelled", F.explode("seen").alias("s"))
    live = (~F.col("cancelled")) & F.col("s.contract_id").eqNullSafe(v["contract_id"]) & F.col("s.day").eqNullSafe(current_day)
    return ex.select(
        "trade_id", F.col("s.contract_id").alias("contract_id"), F.col("s.day").alias("day"),
        *[F.when(live, v[c]).alias(c) for c in tr.TRADE_COLUMNS if c not in ("trade_id", "contract_id")],
        (~live).alias(cl.DELETED))


def current_trades(spark: SparkSession, store: TradeStore, days: DataFrame | None = None) -> DataFrame:
    """Current trades, optionally only from the given day partitions."""
    changes = cl.read_changes(spark, store.trades)
    if days is not None:
        changes = changes.join(F.broadcast(days), "day", "left_semi")
    # A trade's messages may name several contracts on one day, so the contract is part of the key.
    return cl.current(changes, ["trade_id", "contract_id", "day"])


BAR_COLUMNS = ["contract_id", "day", "open", "high", "low", "close", "volume", "n_trades", "vwap",
               "close_trade_id", "close_ts", "close_size"]


def _bars_for(trades: DataFrame) -> DataFrame:
    q = tr.qualifying(trades)
    order = F.struct("ts", "trade_id")
    agg = q.groupBy("contract_id", "day").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum(F.col("size").cast("bigint")).alias("volume"),
        F.count(F.lit(1)).alias("n_trades"), F.sum(F.col("price") * F.col("size")).alias("_pv"),
        F.max(F.struct("ts", "trade_id", "size")).alias("_last"))
    return agg.select("contract_id", "day", "open", "high", "low", "close", "volume", "n_trades",
                      (F.col("_pv") / F.col("volume")).alias("vwap"), F.col("_last.trade_id").alias("close_trade_id"),
                      F.col("_last.ts").alias("close_ts"), F.col("_last.size").alias("close_size"))


def process_batch(spark: SparkSession, store: TradeStore, updated: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of updated trade states to the three tables."""
    changes = trade_changes(updated).persist()
    try:
        cl.write_changes(changes, store.trades, batch_id, ["day"])
        touched = changes.select("contract_id", "day").distinct()
        touched_days = touched.select("day").distinct()
        trades_now = current_trades(spark, store, touched_days).join(touched, ["contract_id", "day"], "left_semi")
        bars = _bars_for(trades_now)
        # A day without trades is left without a bar.
        bar_changes = touched.join(bars, ["contract_id", "day"], "left").withColumn(cl.DELETED, F.col("n_trades").isNull())
        cl.write_changes(cl.with_bucket(bar_changes, "contract_id").repartition(cl.BUCKET), store.bars, batch_id,
                         [cl.BUCKET])
        contracts = touched.select("contract_id").distinct()
        bars_now = cl.current(cl.read_changes(spark, store.bars, cl.with_bucket(contracts, "contract_id")),
                              ["contract_id", "day"]).join(contracts, "contract_id", "left_semi")
        last = bars_now.groupBy("contract_id").agg(
            F.max(F.struct("close_ts", "close_trade_id", "close", "close_size")).alias("_l"))
        last = last.select("contract_id", F.col("_l.close_trade_id").alias("trade_id"), F.col("_l.close_ts").alias("ts"),
                           F.col("_l.close").alias("price"), F.col("_l.close_size").alias("size"))
        last_changes = contracts.join(last, "contract_id", "left").withColumn(cl.DELETED, F.col("trade_id").isNull())
        cl.write_changes(last_changes, store.last, batch_id)
    finally:
        changes.unpersist()


def start(spark: SparkSession, messages: DataFrame, store_root: str, trigger: dict | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start the trade stream over a streaming DataFrame of trade messages.

    ``trigger`` defaults to processing everything available, then stopping;
    pass ``{"processingTime": "1 minute"}`` for a continuously running job.
    ``state_partitions`` sets how many partitions the per-trade state is
    spread over (default: the session's shuffle partitions); it is fixed
    in the checkpoint by the first run, and the batch jobs use it too.
    """
    store = TradeStore(store_root)
    versions = trade_versions_stream(messages.select(*tr.TRADE_COLUMNS))
    writer = (versions.writeStream.outputMode("update")
              .option("checkpointLocation", store.checkpoint)
              .foreachBatch(lambda df, batch_id: process_batch(df.sparkSession, store, df, batch_id)))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    settings = dict(STATE_STORE)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return start_with(spark, writer, settings)


def start_with(spark: SparkSession, writer, settings: dict[str, str]) -> StreamingQuery:
    """Start ``writer``; the query copies the session settings when it starts."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_clean_trades(spark: SparkSession, store_root: str) -> DataFrame:
    """The current cleaned trade table."""
    store = TradeStore(store_root)
    return current_trades(spark, store).select(*tr.TRADE_COLUMNS)


def read_daily_bars(spark: SparkSession, store_root: str) -> DataFrame:
    """The current daily bars."""
    store = TradeStore(store_root)
    bars = cl.current(cl.read_changes(spark, store.bars), ["contract_id", "day"])
    return bars.select("contract_id", "day", "open", "high", "low", "close", "volume", "n_trades", "vwap")


def read_last_trades(spark: SparkSession, store_root: str) -> DataFrame:
    """The current last-trade snapshot per contract."""
    store = TradeStore(store_root)
    return cl.current(cl.read_changes(spark, store.last), ["contract_id"]).select(
        "contract_id", "trade_id", "ts", "price", "size")

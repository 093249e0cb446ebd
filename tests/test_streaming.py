"""Streaming jobs on small made-up message logs and deliveries, including a restart."""

import datetime as dt
import os
import tempfile
from barflow.sources import feeds
from barflow.streaming import bars as bar_stream
from barflow.streaming import trades as trade_stream
from compare import rows_match

T0 = dt.datetime(2026, 10, 1, 9, 0, 0)
S = dt.timedelta(seconds=1)
TRADE_SCHEMA = ("trade_id long, contract_id long, ts timestamp, price double, size int, side string, "
                "condition string, received_at timestamp")

# Made-up messages, split into three arrival batches; batch 3 corrects,
# cancels and re-sends trades written by earlier batches, one of them late.
BATCHES = [
    [(1, 7, T0, 10.0, 5, "B", None, T0 + S), (2, 7, T0 + S, 11.0, 2, "S", None, T0 + 2 * S),
     (3, 8, T0 + 2 * S, 20.0, 1, None, None, T0 + 3 * S)],
    [(4, 7, T0 + dt.timedelta(days=1), 12.0, 3, "B", None, T0 + dt.timedelta(days=1, seconds=1)),
     (5, 8, T0 + dt.timedelta(days=1), 21.0, 0, "B", None, T0 + dt.timedelta(days=1, seconds=2)),
     (2, 7, T0 + S, 11.0, 2, "S", None, T0 + dt.timedelta(days=1, seconds=3))],
    [(2, 7, T0 + S, 11.5, 2, "S", "correct", T0 + dt.timedelta(days=2)),
     (4, 7, T0 + dt.timedelta(days=1), None, None, None, "cancel", T0 + dt.timedelta(days=2, seconds=1)),
     (3, 8, T0 + 2 * S, 20.0, 1, None, None, T0 + dt.timedelta(days=2, seconds=2)),
     # One trade reported under two contracts on one day.
     (6, 8, T0, 19.0, 4, "B", None, T0 + S), (6, 7, T0, 19.0, 4, "B", "correct", T0 + dt.timedelta(days=2))],
]


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _stage(spark, batches, folder, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part-{i:03d}"))
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i in range(len(batches)):
        part = os.path.join(folder, f"part-{i:03d}")
        for f in sorted(x for x in os.listdir(part) if x.endswith(".parquet")):
            os.link(os.path.join(part, f), os.path.join(flat, f"{i:03d}.parquet"))
    return flat


def test_a_batch_builds_its_bars_once(spark, monkeypatch):
    """Bars and last trades come from one join each, so their aggregation appears once in the plan."""
    plans = {}
    write = trade_stream.cl.write_changes

    def noted(changes, root, *args):
        plans[os.path.basename(root)] = changes._jdf.queryExecution().optimizedPlan().toString()
        write(changes, root, *args)

    monkeypatch.setattr(trade_stream.cl, "write_changes", noted)
    root = os.path.join(tempfile.mkdtemp(prefix="trade-batch-"), "store")
    # Made-up messages; the second batch cancels the only trade of contract 8.
    batches = [BATCHES[0], [(3, 8, T0 + 2 * S, None, None, None, "cancel", T0 + dt.timedelta(days=1))]]
    for number in range(2):
        messages = spark.createDataFrame([r for b in batches[:number + 1] for r in b], TRADE_SCHEMA)
        trade_stream.process_batch(spark, trade_stream.TradeStore(root), trade_stream.trade_versions_stream(messages), number)
    assert [r["contract_id"] for r in trade_stream.read_daily_bars(spark, root).collect()] == [7]
    assert [r["contract_id"] for r in trade_stream.read_last_trades(spark, root).collect()] == [7]
    assert plans["daily_bars"].count("min_by(") == 1
    assert plans["last_trade"].count("max(struct(close_ts") == 1


HEADER = ("Date,%T 1!.Default Open,%T 1!.Default High,%T 1!.Default Low,%T 1!.Default Close,"
          "VOL (%T 1!).Volume,OpenInterest.Default")


def _delivery(file_id, delivered, closes, start_day):
    return [(file_id, i + 1, f"{(start_day + dt.timedelta(days=i)).strftime('%m/%d/%Y')},1,2,0.5,{c},100,7", 1,
             HEADER, delivered) for i, c in enumerate(closes)]


def test_bar_stream_restatements_update_later_averages(spark):
    run = tempfile.mkdtemp(prefix="bar-stream-")
    d0 = dt.date(2021, 1, 4)
    t0 = dt.datetime(2021, 3, 1)
    batches = [
        _delivery(10, t0, [float(i) for i in range(1, 31)], d0),
        # A later file restates days 5-9; an older re-delivery of day 1 arrives last and must lose.
        _delivery(11, t0 + dt.timedelta(days=5), [50.0, 51.0, 52.0, 53.0, 54.0], d0 + dt.timedelta(days=4)),
        _delivery(12, t0 - dt.timedelta(days=5), [99.0], d0),
    ]
    schema = "file_id long, line_no int, line string, contract_id long, header string, delivered_at timestamp"
    flat = _stage(spark, batches, os.path.join(run, "src"), schema)
    contracts = spark.createDataFrame([(1, "T", "%T 1!")], "contract_id long, symbol string, vendor_ticker string")
    stream = spark.readStream.schema(spark.createDataFrame([], schema).schema).option(
        "maxFilesPerTrigger", 1).parquet(flat)
    q = bar_stream.start(spark, stream, contracts, os.path.join(run, "store"))
    q.awaitTermination()
    allrows = spark.createDataFrame([r for b in batches for r in b], schema)
    files = allrows.select("file_id", "contract_id", "header", "delivered_at").distinct()
    b = feeds.latest_bars(feeds.kept_lines(feeds.parse_feeds(files, allrows.select("file_id", "line_no", "line"),
                                                             contracts)))
    from barflow.operators import indicators as ind

    want = ind.sma(b.select("contract_id", "date", "close"), ("contract_id",), "date", "close", (20, 50))
    cols = ["contract_id", "date", "close", "sma_20", "sma_50"]
    ok, msg = rows_match(_rows(bar_stream.read_sma(spark, os.path.join(run, "store")), cols), _rows(want, cols))
    assert ok, msg
    first = bar_stream.read_bars(spark, os.path.join(run, "store")).where("date = '2021-01-04'").collect()[0]
    assert first["close"] == 1.0 and first["file_id"] == 10


def test_replayed_bar_batches_lose_nothing(spark):
    schema = "file_id long, line_no int, line string, contract_id long, header string, delivered_at timestamp"
    contracts = spark.createDataFrame([(1, "T", "%T 1!")], "contract_id long, symbol string, vendor_ticker string")
    root = os.path.join(tempfile.mkdtemp(prefix="bar-replay-"), "store")
    store, day = bar_stream.BarStore(root), dt.date(2021, 1, 4)
    nothing_kept = [(9, 1, "not a bar", 1, HEADER, dt.datetime(2021, 3, 1))]
    batches = [nothing_kept, _delivery(10, dt.datetime(2021, 3, 1), [1.0, 2.0, 3.0], day),
               _delivery(11, dt.datetime(2021, 3, 2), [5.0, 6.0], day + dt.timedelta(days=2))]
    for number, rows in enumerate(batches):
        for _ in range(2):  # the second time as after a stop before the batch was committed
            bar_stream.process_batch(spark, store, contracts, spark.createDataFrame(rows, schema), number)
    closes = [r["close"] for r in bar_stream.read_bars(spark, root).orderBy("date").collect()]
    assert closes == [1.0, 2.0, 5.0, 6.0]
    assert bar_stream.read_sma(spark, root).count() == 4

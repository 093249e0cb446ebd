"""Reading vendor CSV files from storage (small made-up files)."""

import datetime as dt
import os
import tempfile

from barflow.operators.series import stack_feeds
from barflow.sources.csv_feeds import FeedSpec, load_bars, normalize_columns, read_feed, read_feed_files, tag_symbol, typed_bars


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_three_feeds_with_different_headers(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    a = _write(folder, "NY 11.csv",
               "Date,%SB 1!.Default Open,%SB 1!.Default High,%SB 1!.Default Low,%SB 1!.Default Close,"
               "VOL (%SB 1!).Volume,OpenInterest.Default\n"
               "7/2/2021,17.1,17.5,17.0,17.4,120,900\n7/1/2021,17.0,17.2,16.9,17.1,0,880\n"
               "2/30/2021,1,1,1,1,1,1\n")
    b = _write(folder, "NY 16.csv",
               "Date, VOL (%SFQ 1!).Volume, %SFQ 1!.Default Close, %SFQ 1!.Default Open, %SFQ 1!.Default High, "
               "%SFQ 1!.Default Low, OpenInterest.Default\n7-1-21, 50, 450.5, 449, 451, 448, 70\n"
               "7/2/21,NA,451,450,452,449,71\n")
    c = _write(folder, "LDN 5.csv",
               "Date,%W 1!-ICE.Default Open,%W 1!-ICE.Default High,%W 1!-ICE.Default Low,"
               "%W 1!-ICE.Default Close,VOL (%W 1!-ICE).Volume,OpenInterest.Default\n07/01/2021,1,2,0.5,1.5,10,5\n")
    specs = [FeedSpec(a, 1, "SB", "%SB 1!"), FeedSpec(b, 2, "SF", "%SFQ 1!"), FeedSpec(c, 3, "W", "%W 1!-ICE")]
    files, lines, _ = read_feed_files(spark, specs)
    assert files.count() == 3 and lines.count() == 6
    bars = {(r["symbol"], r["date"]): r for r in load_bars(spark, specs).collect()}
    assert set(bars) == {("SB", dt.date(2021, 7, 1)), ("SB", dt.date(2021, 7, 2)), ("SF", dt.date(2021, 7, 1)),
                         ("W", dt.date(2021, 7, 1))}
    sf = bars[("SF", dt.date(2021, 7, 1))]
    assert (sf["open"], sf["close"], sf["volume"]) == (449.0, 450.5, 50.0)
    assert bars[("SB", dt.date(2021, 7, 1))]["volume"] == 0.0


def test_read_rename_tag_stack(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    a = _write(folder, "a.csv", "Date,%A.Default Open,%A.Default High,%A.Default Low,%A.Default Close,"
                                "VOL (%A).Volume,OpenInterest.Default\n7/1/21,1,2,0.5,1.5,10,NA\n7/2/21,1,2,0.5,1.6,10,4\n")
    b = _write(folder, "b.csv", "Date,OpenInterest.Default,%B.Default Close,%B.Default Open,%B.Default High,"
                                "%B.Default Low,VOL (%B).Volume\n07/01/2021,3,9,8,10,7,0\n")
    fa = tag_symbol(normalize_columns(read_feed(spark, a), "%A"), "A")
    fb = tag_symbol(normalize_columns(read_feed(spark, b), "%B"), "B")
    out = {(r["symbol"], r["date"]): r for r in typed_bars(stack_feeds(fa, fb)).collect()}
    assert set(out) == {("A", dt.date(2021, 7, 2)), ("B", dt.date(2021, 7, 1))}
    assert out[("B", dt.date(2021, 7, 1))]["close"] == 9.0 and out[("B", dt.date(2021, 7, 1))]["volume"] == 0.0


def test_file_names_that_end_alike_stay_apart(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    head = "Date,%T.Default Open,%T.Default High,%T.Default Low,%T.Default Close,VOL (%T).Volume,OpenInterest.Default\n"
    paths = [_write(folder, name, head + "7/1/2021,1,2,0.5,1.5,10,5\n") for name in ("5.csv", "15.csv")]
    specs = [FeedSpec(os.path.relpath(paths[0]), 1, "A", "%T"), FeedSpec("file://" + paths[1], 2, "B", "%T")]
    files, lines, _ = read_feed_files(spark, specs)
    assert files.count() == 2 and lines.count() == 2
    assert sorted(r["symbol"] for r in load_bars(spark, specs).collect()) == ["A", "B"]

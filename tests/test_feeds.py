"""Feed parsing on small made-up files, including dirty lines."""

import datetime as dt

from barflow.sources import feeds

HEADER = ("Date,%T 1!.Default Open,%T 1!.Default High,%T 1!.Default Low,%T 1!.Default Close,"
          "VOL (%T 1!).Volume,OpenInterest.Default")
SHUFFLED = ("Date, VOL (%T 1!).Volume, %T 1!.Default Close, %T 1!.Default Open, %T 1!.Default High, "
            "%T 1!.Default Low, OpenInterest.Default")


def tables(spark):
    contracts = spark.createDataFrame([(1, "T", "%T 1!")], "contract_id long, symbol string, vendor_ticker string")
    t0 = dt.datetime(2021, 7, 1, 12)
    files = spark.createDataFrame([
        (10, 1, HEADER, t0), (11, 1, SHUFFLED, t0 + dt.timedelta(days=1)),
        (12, 1, HEADER.replace("Low", "Lo"), t0), (13, 99, HEADER, t0),
        (14, 1, HEADER + ",Date", t0)],
        "file_id long, contract_id long, header string, delivered_at timestamp")
    lines = spark.createDataFrame([
        (10, 1, "7/1/2021,1.0,2.0,0.5,1.5,100,7"),
        (10, 2, "07/02/2021, 1.5 ,2.5,1.0,2.0,0,8"),
        (10, 3, "7-5-2021,2,3,1,2.5,100,9"),
        (10, 4, "7/6/21,2,3,1,2.5,100,9"),
        (10, 5, "2/30/2021,2,3,1,2.5,100,9"),
        (10, 6, "junk,2,3,1,2.5,100,9"),
        (10, 7, "7/7/2021,NA,3,1,2.5,100,9"),
        (10, 8, "7/8/2021,2,3,1,2.5,100"),
        (10, 9, "7/9/2021,2,3,1,2.5,,9"),
        (10, 10, "7/1/2021,1.0,2.0,0.5,1.5,100,7"),
        (11, 1, "7/1/2021,500,9.9,9.0,10.0,8.0,70"),
        (12, 1, "7/1/2021,1,2,0.5,1.5,100,7"),
        (13, 1, "7/1/2021,1,2,0.5,1.5,100,7"),
        (14, 1, "7/1/2021,1,2,0.5,1.5,100,7,7/1/2021"),
    ], "file_id long, line_no int, line string")
    return files, lines, contracts


def test_header_checks(spark):
    files, _, contracts = tables(spark)
    bad = {r["file_id"]: (r["n_missing"], r["n_unknown"], r["n_repeated"])
           for r in feeds.header_problems(feeds.file_specs(files, contracts)).collect()}
    assert bad == {12: (1, 1, 0), 13: (7, 7, 0), 14: (0, 0, 1)}


def test_every_line_is_kept_or_quarantined_once(spark):
    files, lines, contracts = tables(spark)
    classified = feeds.parse_feeds(files, lines, contracts)
    kept = {(r["file_id"], r["line_no"]) for r in feeds.ingested_bars(classified).collect()}
    rejected = {(r["file_id"], r["line_no"]): r["reason"] for r in feeds.quarantined_lines(classified).collect()}
    assert not kept & set(rejected)
    assert len(kept) + len(rejected) == lines.count()
    assert rejected == {(10, 5): "bad_date", (10, 6): "bad_date", (10, 7): "missing", (10, 8): "field_count",
                        (10, 9): "missing", (12, 1): "bad_header", (13, 1): "bad_header", (14, 1): "bad_header"}


def test_dates_and_values_parse(spark):
    files, lines, contracts = tables(spark)
    bars = {(r["file_id"], r["line_no"]): r for r in feeds.ingested_bars(feeds.parse_feeds(files, lines, contracts))
            .collect()}
    assert bars[(10, 2)]["date"] == dt.date(2021, 7, 2) and bars[(10, 2)]["open"] == 1.5
    assert bars[(10, 2)]["volume"] == 0.0
    assert bars[(10, 3)]["date"] == dt.date(2021, 7, 5)
    assert bars[(10, 4)]["date"] == dt.date(2021, 7, 6)
    shuffled = bars[(11, 1)]
    assert (shuffled["volume"], shuffled["close"], shuffled["open"], shuffled["high"], shuffled["low"]) == \
        (500.0, 9.9, 9.0, 10.0, 8.0)


def test_latest_delivery_wins(spark):
    files, lines, contracts = tables(spark)
    b = feeds.latest_bars(feeds.kept_lines(feeds.parse_feeds(files, lines, contracts)))
    first = b.where("date = '2021-07-01'").collect()
    assert len(first) == 1 and first[0]["file_id"] == 11 and first[0]["close"] == 9.9
    assert b.count() == 4

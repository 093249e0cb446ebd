"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash cells, and a
row belongs to the next point clockwise from the hash of its key.  No shard
takes more than its share: rows that find a shard full continue clockwise to
the next one with room.  Because the shares add up to the number of rows,
shard sizes differ by one row at most, while a change of the number of shards
moves only the rows of the points that appear or vanish and of the overflow.

Spark counts the rows of each cell; the placement itself needs nothing but
those counts (``cells`` numbers, whatever the size of the table) and yields,
for each cell, which ranks go to which shard.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the ring, and points that each shard owns on it.
CELLS = 4096
POINTS = 64


def ring_owners(shards: int, cells: int = CELLS, points: int = POINTS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order.

    A point's place depends on its shard and number alone, so a further shard
    adds points and leaves the others where they are.
    """
    return sorted((zlib.crc32(f"shard {s} point {p}".encode()) % cells, s)
                  for s in range(shards) for p in range(points))


def place_cells(counts: dict[int, int], shards: int, cells: int = CELLS,
                points: int = POINTS) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of every cell to shards of bounded load.

    Returns ``(cell, first, end, shard, slot)``: the rows of rank ``first`` to
    ``end`` (exclusive) of a cell go to ``shard`` and take its places from
    ``slot`` on.  Shards first fill with rows of their own points, then the
    overflow continues clockwise.
    """
    ring = ring_owners(shards, cells, points)
    places = [cell for cell, _ in ring]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    dealt, overflow = [], []

    def give(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - filled[shard])
        if taken:
            dealt.append((cell, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    for cell, rows in sorted(counts.items()):
        at = bisect.bisect_left(places, cell) % len(ring)
        if (first := give(cell, 0, rows, ring[at][1])) < rows:
            overflow.append((cell, first, rows, at))
    for cell, first, rows, at in overflow:
        while first < rows:
            at = (at + 1) % len(ring)
            first = give(cell, first, rows, ring[at][1])
    return dealt


def assign_shards(df: DataFrame, key: str, shards: int, text: str | None = None,
                  cells: int = CELLS, points: int = POINTS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within
    the shard) to every row of ``df``.

    Rows without a key hash by ``text`` (if given), so that many of them do
    not meet in one cell.  Rows with the same key are told apart by their
    other values' hash; wholly equal rows are interchangeable.  Input columns
    named ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    spread = F.xxhash64(F.col(key))
    if text:
        spread = F.when(F.col(key).isNull(), F.xxhash64(F.col(text))).otherwise(spread)
    placed = df.drop("shard", "slot").withColumns({"__cell": F.pmod(spread, F.lit(cells)).cast("int"),
                                                   "__spread": spread})
    counts = {r["__cell"]: r["count"] for r in placed.groupBy("__cell").count().collect()}
    schema = "__ring_cell int, __first int, __end int, shard int, __slot long"
    deal = df.sparkSession.createDataFrame(place_cells(counts, shards, cells, points), schema)
    order: list[Column] = [F.col("__spread"), F.col(key), *([F.crc32(F.col(text))] if text else [])]
    ranked = placed.withColumn("__rank", F.row_number().over(Window.partitionBy("__cell").orderBy(*order)) - 1)
    # The deal has one row per cell and split, so its size is bounded by the ring, not by the data.
    return (ranked.join(F.broadcast(deal), (F.col("__cell") == F.col("__ring_cell"))
                        & (F.col("__rank") >= F.col("__first")) & (F.col("__rank") < F.col("__end")))
            .withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__first"))
            .drop("__cell", "__ring_cell", "__first", "__end", "__slot", "__rank", "__spread"))

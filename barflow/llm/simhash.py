"""Near-duplicate documents by SimHash, found through covering anchors.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles.  Fingerprints that differ in 3 bits or fewer are linked.

Candidates meet at anchors, the codewords of a covering code.  Of two linked
fingerprints, one 32-bit half differs in one bit at most.  The halves are
covered by the perfect Hamming code of 31 bits times one free bit: every half
lies within distance 1 of an anchor (the covering radius), so if two halves
differ in one bit at most, both lie within distance 2 (radius plus threshold)
of an anchor.  Each fingerprint is therefore copied to all anchors within
distance 2, about 33 for both halves, and compared with the others there by
its full 64 bits.  No link is lost, and there are 2^28 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.storage import stored
from barflow.session import ship_package

SHINGLE = 3
BITS = 3
SEED = 42
#: Shingles hashed at a time, so that a long text needs no more memory than a short one.
STEP = 1 << 16
#: Fingerprint copies that one task's group holds on average.
GROUP = 200_000
#: Anchors with up to so many fingerprints are compared all at once.
SMALL = 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> bytes:
    """The 8-byte fingerprint of a UTF-8 text; zero without words."""
    words = (text or b"").lower().split()
    n = max(len(words) - shingle + 1, min(len(words), 1))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, STEP):
        some = words[start:start + STEP + shingle - 1]
        parts = zip(*(some[i:] for i in range(shingle))) if len(words) >= shingle else [some]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(p), SEED) for p in parts])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > n).tobytes()


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(``key``, ``fingerprint`` as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join([fingerprint(x.as_py(), shingle) for x in batch.column(1).cast(pa.binary())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.frombuffer(prints, ">i8").astype(np.int64))],
                                             names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (row of ``prints``, anchor) within covering radius plus threshold."""
    rows, found = [], []
    every = np.arange(len(prints))
    masks = [sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)]
    flip = np.concatenate([[0], 1 << np.arange(31, dtype=np.uint64)]).astype(np.uint64)
    for half in (0, 1):
        bits = prints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        code, free = bits & np.uint64(0x7FFFFFFF), bits & np.uint64(1 << 31)
        off = sum((np.bitwise_count(code & np.uint64(m)).astype(np.uint64) & np.uint64(1)) << np.uint64(j)
                  for j, m in enumerate(masks))  # the position of the bit by which it misses a codeword
        side = np.uint64(half << 32)
        nearest = code ^ flip[off]
        for anchor in (nearest | free, nearest | free ^ np.uint64(1 << 31)):
            rows.append(every)
            found.append(anchor | side)
        for first in range(1, 32):  # two bits whose positions add up to the missing one
            second = off ^ np.uint64(first)
            at = (off > 0) & (second > first)
            rows.append(every[at])
            found.append((code[at] ^ flip[first] ^ flip[second[at]]) | free[at] | side)
    return np.concatenate(rows), np.concatenate(found)


def joined(prints: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(root, others) for the connected fingerprints of one anchor.

    A search from each root removes what it reaches, so a dense group is
    joined without listing its pairs.
    """
    left = np.arange(len(prints))
    while len(left) > 1:
        root, left = left[0], left[1:]
        edge = [root]
        while edge and len(left):
            near = np.bitwise_count(prints[left] ^ prints[edge.pop()]) <= bits
            if near.any():
                yield root, left[near]
                edge.extend(left[near])
                left = left[~near]


def compare(group: pd.DataFrame, bits: int = BITS) -> pd.DataFrame:
    """Edges that connect the fingerprints of each anchor of ``group``."""
    group = group.sort_values("anchor", kind="stable")
    anchor, prints = group["anchor"].to_numpy(), group["fingerprint"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    a, b = [], []
    small = np.repeat(sizes <= SMALL, sizes)
    for step in range(1, min(SMALL, int(sizes.max()))):
        near = ((anchor[step:] == anchor[:-step]) & small[step:]
                & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= bits))
        a.append(prints[:-step][near])
        b.append(prints[step:][near])
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        own = prints[start:start + size]
        for root, others in joined(own, bits):
            a.append(np.full(len(others), own[root]))
            b.append(own[others])
    edges = pd.DataFrame({"a": np.concatenate(a or [prints[:0]]).view(np.int64),
                          "b": np.concatenate(b or [prints[:0]]).view(np.int64)})
    return edges.drop_duplicates()


def link_fingerprints(distinct: DataFrame, bits: int = BITS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within ``bits`` (up to 3) of each other."""
    if bits > BITS:
        raise ValueError(f"the anchors cover up to {BITS} differing bits")
    groups = max(1, distinct.count() * 33 // GROUP)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = frame["fingerprint"].to_numpy()
            for start in range(0, len(prints), GROUP // 33):
                own = prints[start:start + GROUP // 33]
                rows, found = anchors(own.view(np.uint64))
                yield pd.DataFrame({"anchor": found.view(np.int64), "fingerprint": own[rows]})

    copies = distinct.select("fingerprint").mapInPandas(spread, "anchor long, fingerprint long")
    return (copies.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
            .groupBy("part").applyInPandas(lambda g: compare(g, bits), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    bits: int = BITS) -> DataFrame:
    """(``key``, ``fingerprint`` as 16 hex digits, ``component_id``) of every row.

    ``component_id`` is the smallest key that links reach from the row, itself
    included.  Null, empty and blank texts have fingerprint zero and are linked
    like others; rows without a key get a component like others but never name
    one.  Equal fingerprints are compared once, however many documents share
    them.  An empty table stays empty.
    """
    ship_package(docs.sparkSession)
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    forms = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(link_fingerprints(forms, bits))
    linked = forms.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    classes = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(classes, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key, then the smallest hash of its text.

    Rows without a key come after those with one.  Rows that share a key or have
    none are told apart by their texts, so a text that resembles no other always
    stays.  Input columns named ``__row`` are replaced.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    marked = docs.withColumn("__row", row)
    kept = near_duplicates(marked, "__row", text).filter(F.col("__row") == F.col("component_id")).select("__row").distinct()
    return marked.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")

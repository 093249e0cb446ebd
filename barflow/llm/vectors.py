"""Near-duplicate embeddings by randomised-rotation binary codes.

A random rotation turns a unit vector into signs (its binary code) and one
correction factor, the inner product of the vector with its own code.  The
code's product with another vector, divided by the factor, estimates the
cosine without bias, and its error has a known bound.  Pairs whose bound
reaches the threshold are computed exactly in double precision; the others are
dismissed on their codes.

Candidates meet in buckets of equal code bits.  There are as many tables of
buckets as it takes for a pair at the threshold to share one with the asked
probability; pairs of higher cosine are found more surely.  Equal vectors are
compared once, with their number as weight.  A bucket of very many vectors is
dealt to blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.hashing import mix
from barflow.llm.storage import stored
from barflow.session import ship_package

COSINE = 0.9
#: Probability that a pair at the threshold shares a bucket.
RECALL = 0.98
#: Vectors that a bucket holds on average.
BUCKET = 50
#: Vectors of a bucket that are compared in one task; larger buckets are dealt to blocks of about this size.
BLOCK = 2000
#: Standard errors by which an estimate may miss.
CONFIDENCE = 4.0
#: Vectors compared with a bucket at a time.
STEP = 512
#: Pairs computed exactly at a time.
PIECE = 1 << 16


@lru_cache(maxsize=256)
def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every worker."""
    return np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))[0]


def table_shape(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """(bits of a bucket's key, number of tables) for so many vectors."""
    bits = min(30, max(6, ceil(log2(max(vectors, 1) / BUCKET + 1))))
    same = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - same))


def bucket_keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The key of every vector in every table, from the signs of further rotations."""
    size = vectors.shape[1]
    needed = ceil(bits * tables / size)
    signs = np.concatenate([vectors @ rotation(size, 1 + i) > 0 for i in range(needed)], axis=1)[:, :bits * tables]
    return signs.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_pairs(vectors: np.ndarray, cosine: float, split: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, j) with i < j for all unit vectors at ``cosine`` or more, in pieces of up to ``PIECE`` pairs.

    With ``split`` only pairs of one of the first ``split`` vectors and one of the others count.
    """
    size = vectors.shape[1]
    if len(vectors) < 2:
        return
    turned = vectors @ rotation(size, 0)
    codes = np.where(turned > 0, 1.0, -1.0) / np.sqrt(size)
    factor = (codes * turned).sum(1)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0) / max(size - 1, 1)) / factor
    for start in range(0, split or len(vectors), STEP):
        own = slice(start, min(start + STEP, split or len(vectors)))
        other = split or start
        estimate = codes[own] @ turned[other:].T / factor[own, None]
        i, j = np.nonzero(estimate + error[own, None] >= cosine)
        i, j = i + start, j + other
        i, j = i[j > i], j[j > i]
        for at in range(0, len(i), PIECE):
            a, b = i[at:at + PIECE], j[at:at + PIECE]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
            if near.any():
                yield a[near], b[near]


def unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of every i and j; ``root`` holds the lowest place of each place's group."""
    while True:
        apart = root[i] != root[j]
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        a, b = root[i], root[j]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def compare(group: pd.DataFrame, cosine: float, bits: int, tables: int) -> pd.DataFrame:
    """(``a``, ``b``, ``links``) for the linked vectors of one table's buckets, or of two blocks of a bucket.

    ``b`` is a vector that ``a`` is connected with, ``links`` counts the
    vectors that this table is the first to link with ``a``.
    """
    out = [np.zeros((3, 0), np.int64)]
    for _, own in group.groupby("size"):
        own = own.sort_values(["table", "bucket", "side", "first"])
        table, bucket, side = (own[x].to_numpy() for x in ("table", "bucket", "side"))
        vectors = unit(np.stack(own["embedding"].to_numpy()).astype(np.float64))
        keys = bucket_keys(vectors, bits, tables)
        first, weight = own["first"].to_numpy(), own["copies"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (bucket[1:] != bucket[:-1])])
        for start, end in zip(starts, np.r_[starts[1:], len(own)]):
            ids, copies, earlier = first[start:end], weight[start:end], keys[start:end, :table[start]]
            root, links, linked = np.arange(len(ids)), np.zeros(len(ids)), np.zeros(len(ids), bool)
            # Vectors of side 0 stay among themselves, those of sides 1 and 2 meet only the other side.
            split = int((side[start:end] == 1).sum())
            if split == len(ids) or side[start] == 2:
                continue
            for i, j in close_pairs(vectors[start:end], cosine, split):
                unite(root, i, j)
                linked[i] = linked[j] = True
                new = np.ones(len(i), bool)
                for at in range(table[start]):
                    new &= earlier[i, at] != earlier[j, at]
                links += np.bincount(i[new], copies[j[new]], len(ids)) + np.bincount(j[new], copies[i[new]], len(ids))
            if linked.any():
                out.append(np.stack([ids[linked], ids[root[linked]], links[linked].astype(np.int64)]))
    return pd.DataFrame(dict(zip(("a", "b", "links"), np.concatenate(out, axis=1))))


def deal(own: pd.DataFrame, blocks: np.ndarray) -> Iterator[pd.DataFrame]:
    """Add ``cell`` and ``side``: a vector of a bucket with several blocks goes to the cells of its block and each block."""
    block = (mix(own["first"].to_numpy().astype(np.int64).view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
    for other in range(blocks.max(initial=0)):
        there = blocks > other
        cell = np.where(blocks > 1, np.minimum(block, other) * blocks + np.maximum(block, other), -1)
        side = np.where(block == other, 0, np.where(block < other, 1, 2))
        yield own.assign(cell=cell, side=side)[there]


def link_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE,
                 recall: float = RECALL) -> DataFrame:
    """(``key``, ``n_links``, ``component_id``) of every row.

    ``n_links`` counts the other vectors at ``cosine`` or more, and
    ``component_id`` is the smallest key that links reach, itself included.
    Vectors that are null, empty, zero or have null or non-finite components,
    and vectors of different lengths, link with nothing.
    """
    ship_package(vectors.sparkSession)
    values = F.col(embedding)
    usable = F.coalesce(F.exists(values, lambda x: x != 0) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select(key, F.when(usable, values).alias("embedding"))
    forms = stored(rows.filter("embedding is not null").groupBy("embedding").agg(
        F.min(key).alias("first"), F.count("*").alias("copies")), "vectors")
    bits, tables = table_shape(forms.count(), cosine, recall)

    def keyed(frames):
        for frame in frames:
            for size, own in frame.groupby(frame["embedding"].map(len)):
                yield size, own, bucket_keys(unit(np.stack(own["embedding"].to_numpy()).astype(np.float64)), bits, tables)

    def sizes(frames):
        for size, _, keys in keyed(frames):
            for table in range(tables):
                bucket, n = np.unique(keys[:, table], return_counts=True)
                yield pd.DataFrame({"size": size, "table": table, "bucket": bucket, "n": n})

    large: dict[tuple[int, int], dict[int, int]] = {}
    for size, table, bucket, n in (forms.mapInPandas(sizes, "size int, table int, bucket long, n long")
                                   .groupBy("size", "table", "bucket").agg(F.sum("n").alias("n"))
                                   .filter(F.col("n") > BLOCK).collect()):
        large.setdefault((size, table), {})[bucket] = ceil(n / BLOCK)

    def spread(frames):
        for size, own, keys in keyed(frames):
            for table in range(tables):
                blocks = pd.Series(keys[:, table]).map(large.get((size, table), {})).fillna(1).to_numpy().astype(np.int64)
                yield from deal(own.assign(size=size, table=table, bucket=keys[:, table]), blocks)

    kind = forms.schema["embedding"].dataType.simpleString()
    copies = forms.mapInPandas(spread, f"embedding {kind}, first long, copies long, size int, table int, bucket long, "
                                       "cell long, side int")
    # Buckets of a table travel in groups of about 64, which are far fewer to start a task's function for.
    groups = max(1, (1 << bits) // 64)
    part = F.when(F.col("cell") < 0, F.pmod(F.xxhash64("bucket"), F.lit(groups))).otherwise(F.col("bucket"))
    found = stored(copies.withColumn("part", part).groupBy("table", "part", "cell")
                   .applyInPandas(lambda g: compare(g.drop(columns=["part", "cell"]), cosine, bits, tables),
                                  "a long, b long, links long"), "vector-links")
    roots = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    classes = (forms.join(links, "first", "left").join(roots.withColumnRenamed("node", "first"), "first", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "first").alias("component_id")))
    return (rows.join(classes, "embedding", "left")
            .select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", F.col(key)).alias("component_id")))

"""Byte-level BPE encoding and decoding in two tiers.

A text is split into pre-tokens (words with the blank before them, numbers,
runs of other marks, white space).  A minimal perfect hash of the vocabulary
resolves every pre-token that is itself a token.  The others are merged from
their bytes: a heap yields the adjacent pair with the lowest rank, and the
bytes are linked so that a merge costs two new pairs.

Splitting, hashing and the first tier run on whole batches as array
operations; the second tier sees each distinct pre-token of a batch once and
remembers the frequent ones.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.llm.hashing import RangeHasher, mix, text_chunks
from barflow.session import ship_package

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Code points that count as white space in pre-tokens.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that an apostrophe takes along.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Pre-tokens outside the vocabulary that a worker remembers before it starts anew.
REMEMBERED = 400_000


def character_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or other."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            kinds[code] = LETTER if category == "L" else NUMBER
    kinds[WHITE] = SPACE
    return kinds


def split_points(codes: np.ndarray, first: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, as a mask over code points; ``first`` marks the starts of texts."""
    kind = kinds[codes]
    before = np.r_[np.uint8(OTHER), kind[:-1]]
    last = np.r_[first[1:], True]
    after = np.where(last, SPACE, np.r_[kind[1:], np.uint8(SPACE)])
    space = kind == SPACE
    starts = first | (kind != before)
    # The last of several white-space characters before a word stands apart from those before it.
    starts |= space & (after != SPACE)
    # A blank there goes with the word.
    blank = (codes == 32) & (after != SPACE) & ~last
    joined = np.r_[False, blank[:-1]] & ~first
    starts &= ~joined
    # An apostrophe alone before letters takes an ending along; the rest of the letters starts anew.
    for at in np.flatnonzero((codes == 39) & starts & (after == LETTER)):
        tail = codes[at + 1:at + 3]
        for ending in ENDINGS:
            n = len(ending)
            if len(tail) >= n and all(tail[i] == ord(c) for i, c in enumerate(ending)) and not first[at + 1:at + 1 + n].any():
                starts[at + 1] = False
                if at + 1 + n < len(codes):
                    starts[at + 1 + n] = True
                    # A blank that ends this piece already starts one; nothing else changes behind it.
                break
    return starts


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: each key has a slot of its own in 0 to n - 1.

    Keys fall into buckets; the largest first, each bucket gets the first seed
    that sends all its keys to free slots.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.size = len(keys)
        self.buckets = max(1, self.size // 3)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=self.buckets))
        self.seeds = np.zeros(self.buckets, np.uint64)
        self.keys = np.zeros(self.size, np.uint64)
        self.values = np.zeros(self.size, np.uint32)
        free = np.ones(self.size, bool)
        groups = sorted((order[a:b] for a, b in zip(np.r_[0, ends[:-1]], ends) if b > a), key=len, reverse=True)
        tries = np.arange(1, 257, dtype=np.uint64)
        for group in groups:
            own, start = keys[group], np.uint64(0)
            while True:
                slots = self.slot(own[:, None], start + tries[None])
                good = free[slots].all(0)
                for i in np.flatnonzero(good):
                    if len(set(slots[:, i].tolist())) == len(group):
                        break
                else:
                    start += np.uint64(256)
                    continue
                break
            at = slots[:, i]
            free[at] = False
            self.seeds[int(own[0] % np.uint64(self.buckets))] = start + tries[i]
            self.keys[at], self.values[at] = own, group

    def slot(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(known, index) of each key."""
        slots = self.slot(keys, self.seeds[(keys % np.uint64(self.buckets)).astype(np.int64)])
        return self.keys[slots] == keys, self.values[slots]


class BytePairCodec:
    """Encoder and decoder for a rank file: a base64 token and its rank on each line."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines()) if t}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.hasher, self.kinds = RangeHasher(), character_kinds()
        known = list(self.ranks)
        ends = np.cumsum([len(t) for t in known])
        data = np.frombuffer(b"".join(known), np.uint8)
        self.perfect = PerfectHash(self.hasher(data, np.r_[0, ends[:-1]], ends))
        self.ids = np.array([self.ranks[t] for t in known], np.uint32)
        self.merged: dict[int, np.ndarray] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # of the part that starts at each byte
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, stop = heapq.heappop(heap)
            middle = end[at]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has been merged since
            end[at], end[middle] = stop, 0
            if stop < n:
                before[stop] = at
                if (rank := ranks.get(piece[at:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, at, end[stop]))
            if (left := before[at]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))
        out, at = [], 0
        while at < n:
            out.append(ranks[piece[at:end[at]]])
            at = end[at]
        return out

    def encode_chunk(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts of a chunk, end of each text's ids)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        lead = (data & 0xC0) != 0x80
        places = np.flatnonzero(lead)
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        first = np.zeros(len(data) + 1, bool)
        first[np.r_[0, ends]] = True
        starts = places[split_points(codes, first[places], self.kinds)]
        stops = np.r_[starts[1:], len(data)]
        keys = self.hasher(data, starts, stops)
        known, found = self.perfect.find(keys)
        counts = np.ones(len(keys), np.int64)
        missing = np.flatnonzero(~known)
        if not len(missing):
            ids = self.ids[found]
        else:
            distinct, example, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            if len(self.merged) + len(distinct) > REMEMBERED:
                self.merged.clear()
            text, merged, lists = data.tobytes(), self.merged, []
            for key, at in zip(distinct.tolist(), missing[example].tolist()):
                if (own := merged.get(key)) is None:
                    own = merged[key] = np.array(self.merge(text[starts[at]:stops[at]]), np.uint32)
                lists.append(own)
            sizes = np.array([len(x) for x in lists])
            counts[missing] = sizes[which]
            ids = np.repeat(self.ids[found], counts)
            flat, offsets = np.concatenate(lists), np.r_[0, np.cumsum(sizes)[:-1]]
            into = (np.cumsum(counts) - counts)[missing]
            n = sizes[which]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            ids[np.repeat(into, n) + step] = flat[np.repeat(offsets[which], n) + step]
        total = np.r_[0, np.cumsum(counts)]
        return ids, total[np.searchsorted(starts, ends)]

    def encode_batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text, in order; null counts as empty."""
        row, held = 0, []
        for data, ends, rows in text_chunks(texts):
            ids, stops = self.encode_chunk(data, ends)
            for at, own in enumerate(rows.tolist()):
                if own != row:
                    yield np.concatenate(held)
                    row, held = own, []
                held.append(ids[stops[at - 1] if at else 0:stops[at]])
        if held:
            yield np.concatenate(held)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_CODECS: dict[str, BytePairCodec] = {}


def codec(ranks: bytes) -> BytePairCodec:
    """The codec for a rank file's content, built once in each Python process."""
    name = hashlib.sha256(ranks).hexdigest()
    if name not in _CODECS:
        _CODECS[name] = BytePairCodec(ranks)
    return _CODECS[name]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``ids``, ``decoded``): token ids of every text and the text decoded from them.

    Null and empty texts have no ids.  The rank file (under 1 MB) reaches the
    workers as a broadcast value.
    """
    return encoded(docs, ranks, key, text, "ids array<int>, decoded binary", lambda c, ids: (ids.astype(np.int32), c.decode(ids)),
                   (pa.list_(pa.int32()), pa.binary()), ("ids", "decoded"))


def digest_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``) of every text's encoding."""
    def digests(c: BytePairCodec, ids: np.ndarray) -> tuple:
        return (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(c.decode(ids)).hexdigest())

    return encoded(docs, ranks, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests,
                   (pa.int64(), pa.string(), pa.string()), ("n_tokens", "ids_sha256", "decoded_sha256"))


def encoded(docs: DataFrame, ranks: bytes, key: str, text: str, schema: str, result, kinds: tuple, names: tuple) -> DataFrame:
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):  # results leave in small batches
                part = batch.slice(start, 512)
                columns = zip(*(result(own, ids) for ids in own.encode_batch(part.column(1))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=[key, *names])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, {schema}")

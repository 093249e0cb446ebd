"""Ranked lexical search over an index of document blocks.

The index holds a row for every block of about a megabyte of text, with the
block's terms, the documents that hold them and how often.  It needs no shuffle
to build and answers any queries later.

A search first turns the lists of the queried terms into impacts, their exact
parts of a score, and computes for every pair of terms that stand next to each
other in a query the highest impact that both reach in one document of the
block.  These pair lists are stored.  The queries then run over them by
MaxScore: a query's terms are grouped in such pairs, and the sum of the pairs'
joint maxima bounds what any document of the block can score.  That is less
than the sum of the terms' own maxima, since rare words seldom peak together.
Blocks below the score of a query's present last place are skipped, and inside
a block only documents that can still reach it are looked up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.storage import stored
from barflow.session import ship_package

#: Lowers A-Z and blanks every ASCII character that is neither letter nor digit.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))
#: Bytes of text in one block, and of query text searched at once.
BLOCK = 1 << 20
QUERIES = 1 << 20
#: Stands for a missing key, behind all others.
NO_KEY = np.iinfo(np.int64).max

INDEX = "keys binary, lengths binary, terms binary, ends binary, docs binary, times binary, n_docs long, n_terms long"
LISTS = "keys binary, ids binary, ends binary, docs binary, impacts binary, pairs binary, joint binary"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERMS).split()


def row(schema: str, *values) -> pa.RecordBatch:
    """One row of arrays, packed as bytes, and numbers."""
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_pydict({name: [v.tobytes() if isinstance(v, np.ndarray) else v] for name, v in zip(names, values)})


def index_block(keys: list[int | None], counted: list[Counter]) -> pa.RecordBatch:
    """The index row of some documents, given the counts of their terms."""
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(t, len(number)) for own in counted for t in own], np.int64)
    docs = np.repeat(np.arange(len(counted), dtype=np.int32), [len(own) for own in counted])
    times = np.array([n for own in counted for n in own.values()], np.int64)
    order = np.argsort(ids, kind="stable")
    lengths = np.array([own.total() for own in counted], np.int64)
    return row(INDEX, np.array([NO_KEY if k is None else k for k in keys], np.int64), lengths, b" ".join(number),
               np.cumsum(np.bincount(ids, minlength=len(number))), docs[order], times[order],
               int((lengths > 0).sum()), int(lengths.sum()))


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of all rows of ``docs``; ``key`` is an integer column."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counted, held = [], [], 0
        for batch in batches:
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                own = value.as_py()
                keys.append(k)
                counted.append(Counter(terms_of(own)))
                held += len(own or b"")
                if held >= BLOCK or len(keys) >= BLOCK // 64:
                    yield index_block(keys, counted)
                    keys, counted, held = [], [], 0
        if keys:
            yield index_block(keys, counted)

    return stored(docs.select(F.col(key).cast("long"), text).mapInArrow(run, INDEX), "search-index")


class Queries:
    """Some queries, their distinct terms, and the pairs that neighbours form in them."""

    def __init__(self, items: pa.Array, texts: list[str | None]) -> None:
        self.items = items
        self.number: dict[bytes, int] = {}
        self.pairs: dict[tuple[int, int], int] = {}
        own = []
        for text in texts:
            counts = Counter(terms_of((text or "").encode()))
            own.append((np.array([self.number.setdefault(t, len(self.number)) for t in counts], np.int64),
                        np.array([*counts.values()], np.int64)))
        #: Terms and their counts by query, and two ways to pair neighbours.
        self.terms = own
        self.pairings = [self.paired(first) for first in (0, 1)]

    def paired(self, first: int) -> tuple[np.ndarray, ...]:
        """Every second two neighbours from term ``first`` on, and the terms or counts left alone."""
        pairs, singles = [], []
        for q, (ids, counts) in enumerate(self.terms):
            left = counts.copy()
            for i in range(first, len(ids) - 1, 2):
                both = min(counts[i], counts[i + 1])
                pairs.append((q, self.pairs.setdefault((int(ids[i]), int(ids[i + 1])), len(self.pairs)), both))
                left[i:i + 2] -= both
            singles += [(q, t, n) for t, n in zip(ids, left) if n]
        return np.array(pairs, np.int64).reshape(-1, 3), np.array(singles, np.int64).reshape(-1, 3)


def term_documents(index: DataFrame, queries: Queries) -> dict[int, int]:
    """Number of documents with each queried term."""
    shared = index.sparkSession.sparkContext.broadcast(queries.number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found = shared.value, Counter()
        for batch in batches:
            for terms, ends in zip(batch.column(0), batch.column(1)):
                sizes = np.diff(np.frombuffer(ends.as_py(), np.int64), prepend=0)
                for term, size in zip(terms.as_py().split(b" "), sizes.tolist()):
                    if term in number:
                        found[number[term]] += size
        yield pa.RecordBatch.from_pydict({"id": pa.array([*found], pa.int64()), "docs": pa.array([*found.values()], pa.int64())})

    rows = index.select("terms", "ends").mapInArrow(run, "id long, docs long").groupBy("id").agg(F.sum("docs").alias("docs"))
    return {r["id"]: r["docs"] for r in rows.collect()}  # one row for each queried term at most


def pair_lists(index: DataFrame, queries: Queries) -> DataFrame:
    """The stored impacts of all queried terms in every block, and the joint maxima of all pairs."""
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    weights = np.zeros(len(queries.number), np.int64)
    for term, docs in term_documents(index, queries).items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs + 1)))
    partners: dict[int, list[tuple[int, int]]] = {}
    for (a, b), pair in queries.pairs.items():
        partners.setdefault(a, []).append((b, pair))
    shared = spark.sparkContext.broadcast((queries.number, partners, weights, n_docs, n_terms))

    def block(keys, lengths, terms, ends, docs, times) -> pa.RecordBatch | None:
        number, partners, weights, n_docs, n_terms = shared.value
        lengths, ends, times = (np.frombuffer(x, np.int64) for x in (lengths, ends, times))
        docs = np.frombuffer(docs, np.int32)
        places = [(number[t], i) for i, t in enumerate(terms.split(b" ")) if t in number]
        if not places:
            return None
        lists, dense, joint = {}, np.zeros(len(lengths), np.int64), []
        spread = 12 * (75 + 25 * lengths * n_docs // n_terms)
        for term, i in places:
            own = slice(ends[i - 1] if i else 0, ends[i])
            lists[term] = docs[own], weights[term] * (1_000_000_000 * times[own] // (1000 * times[own] + spread[docs[own]]))
        top = {term: impacts.max() for term, (_, impacts) in lists.items()}
        for a in lists.keys() & partners.keys():
            dense[lists[a][0]] = lists[a][1]
            for b, pair in partners[a]:
                if b in lists:
                    joint.append((pair, max(top[a], top[b], (dense[lists[b][0]] + lists[b][1]).max())))
            dense[lists[a][0]] = 0
        joint = np.array(joint, np.int64).reshape(-1, 2)
        return row(LISTS, keys, np.array([*lists], np.int64), np.cumsum([len(d) for d, _ in lists.values()]),
                   np.concatenate([d for d, _ in lists.values()]), np.concatenate([i for _, i in lists.values()]),
                   np.ascontiguousarray(joint[:, 0]), np.ascontiguousarray(joint[:, 1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                if (found := block(*(v.as_py() for v in values))) is not None:
                    yield found

    return stored(index.drop("n_docs", "n_terms").filter("n_terms > 0").mapInArrow(run, LISTS), "search-lists")


class Ranking:
    """The best documents of every query over the blocks seen so far."""

    def __init__(self, queries: Queries, k: int) -> None:
        self.queries, self.k = queries, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]
        #: The score that a document has to reach.
        self.least = np.ones(len(queries.terms), np.int64)
        self.groups = [[np.split(x, np.searchsorted(x[:, 0], np.arange(1, len(queries.terms)))) for x in pairing]
                       for pairing in queries.pairings]
        self.members = np.array([*queries.pairs], np.int64).reshape(-1, 2)

    def add(self, keys, ids, ends, docs, impacts, pairs, joint) -> None:
        """Take in one block of the pair lists."""
        keys, ids, ends, impacts, pairs, joint = (np.frombuffer(x, np.int64) for x in (keys, ids, ends, impacts, pairs, joint))
        docs, starts = np.frombuffer(docs, np.int32), np.r_[0, ends[:-1]]
        top = np.zeros(len(self.queries.number), np.int64)
        top[ids] = np.maximum.reduceat(impacts, starts)
        both = top[self.members].max(1)
        both[pairs] = joint
        lists = {t: (docs[a:b], impacts[a:b]) for t, a, b in zip(ids.tolist(), starts.tolist(), ends.tolist())}
        bounds = np.stack([sum(np.bincount(x[:, 0], x[:, 2] * high[x[:, 1]], len(self.least)) for x, high in zip(pairing, (both, top)))
                           for pairing in self.queries.pairings]).astype(np.int64)
        for q in np.flatnonzero(bounds.min(0) >= self.least).tolist():
            self.search(q, int(bounds[:, q].argmin()), keys, lists, both, top)

    def search(self, q: int, pairing: int, keys: np.ndarray, lists: dict, both: np.ndarray, top: np.ndarray) -> None:
        """Score the documents of a block that can reach ``least``, the highest joint maxima first."""
        pairs, singles = (x[q] for x in self.groups[pairing])
        groups = [(n * both[p], [(t, n) for t in self.members[p].tolist()]) for _, p, n in pairs.tolist()]
        groups += [(n * top[t], [(t, n)]) for _, t, n in singles.tolist()]
        groups = sorted((g for g in groups if g[0]), key=lambda g: -g[0])
        rest, least, found = sum(g[0] for g in groups), self.least[q], None
        scores = np.zeros(len(keys), np.int64)
        for high, members in groups:
            if found is None and rest < least:
                found = np.flatnonzero(scores)  # no other document can reach the last place
            if found is not None:
                found = found[scores[found] + rest >= least]
                if not len(found):
                    return
            for term, n in members:
                if term not in lists:
                    continue
                docs, impacts = lists[term]
                if found is None:
                    scores[docs] += n * impacts
                else:
                    at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores[found] += np.where(docs[at] == found, n * impacts[at], 0)
            rest -= high
        found = np.arange(len(keys)) if found is None else found
        found = found[scores[found] >= least]
        score, key = np.r_[self.best[q][0], scores[found]], np.r_[self.best[q][1], keys[found]]
        order = np.lexsort((key, -score))[:self.k]
        self.best[q] = score[order], key[order]
        if len(order) == self.k:
            self.least[q] = score[order[-1]]


def search_lists(lists: DataFrame, queries: Queries, item: str, kind: str, k: int) -> DataFrame:
    """(``item``, ``key``, ``score``): the best ``k`` documents of every task for each query."""
    shared = lists.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(shared.value, k)
        for batch in batches:
            for values in zip(*batch.columns):
                ranking.add(*(v.as_py() for v in values))
        sizes = [len(s) for s, _ in ranking.best]
        at = np.repeat(np.arange(len(sizes)), sizes)
        keys = np.concatenate([key for _, key in ranking.best])
        yield pa.RecordBatch.from_arrays([
            pa.array(at), shared.value.items.take(pa.array(at)), pa.array(keys, mask=keys == NO_KEY),
            pa.array(np.concatenate([s for s, _ in ranking.best]))], names=["query", item, "key", "score"])

    return lists.mapInArrow(run, f"query long, `{item}` {kind}, key long, score long")


def query_slices(queries: DataFrame, item: str, text: str) -> Iterator[Queries]:
    """All queries in slices of about ``QUERIES`` bytes, read one after the other."""
    items, texts, held = [], [], 0
    kind = queries.select(item).limit(0).toArrow().schema.field(0).type
    for r in queries.select(item, text).toLocalIterator():
        items.append(r[0])
        texts.append(r[1])
        held += len(r[1] or "") + 64
        if held >= QUERIES:
            yield Queries(pa.array(items, kind), texts)
            items, texts, held = [], [], 0
    if items:
        yield Queries(pa.array(items, kind), texts)


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", query: str = "text") -> DataFrame:
    """(``item``, ``rank``, ``key``, ``score``): the ``k`` documents that score highest for each query.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A
    term counts ``floor(1000 * ln((2N + 2) / (2df + 1)))`` times ``1e9 tf //
    (1000 tf + 12 m)`` with ``m = 75 + 25 n N // L``, for N documents with L terms,
    df of them with the term, and a document of n terms that has it tf times;
    terms that a query repeats count each time.  Only scores above 0 are listed,
    equal ones by rising key.

    Every row of ``docs`` is a document of its own, repeated rows too.  Rows without
    a key rank behind equal scores.  Null and blank texts are never found, and
    null or blank queries find nothing, as does an empty table.  Repeated queries
    are each answered.  Other columns are ignored, whatever their names.
    """
    index, kind = index_documents(docs, key, text), queries.schema[item].dataType.simpleString()
    found = []
    for own in query_slices(queries, item, query):
        if own.number:
            best = search_lists(pair_lists(index, own), own, item, kind, k)
            rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key")))
            found.append(best.withColumn("rank", rank).filter(F.col("rank") <= k).select(item, "rank", F.col("key").alias(key), "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], f"`{item}` {kind}, rank int, `{key}` long, score long")
    return reduce(DataFrame.unionByName, found)

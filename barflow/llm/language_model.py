"""A bigram language model whose counts live in a log-frequency Bloom filter.

A word pair seen c times is entered at the levels 1 to 1 + floor(log2 c).  To
read a count, levels are probed until one is missing; the count is then at
least 2^(level - 1).  Probabilities mix this estimate with the single word's
smoothed probability:

    P(w | v) = a * count(v w) / count(v) + (1 - a) * (count(w) + 1) / (N + V + 1)

The filter is split by the pairs' hashes into blocks, each sized for all pairs
that it gets and held by a task of its own.  Texts are scored in runs: a run
sends each block its distinct pairs once and gets their estimates back.  Word
counts are exact: the most frequent words travel to every worker, all others
are asked for like pairs.  The filled blocks stay in a table, so that a model
also scores texts that come later.

Words are lower-cased (A-Z) and hashed to 64 bits; a text ends with one end
mark, which is counted as a word and is also what the first word follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.hashing import RangeHasher, mix, text_chunks
from barflow.llm.storage import stored
from barflow.session import ship_package

#: Bits that the filter has for each pair and level.
BITS_EACH = 9
PROBES = 3
#: Blocks of the filter at least, and bytes of text for each if that gives more.
BLOCKS, BLOCK_TEXT = 1024, 4 << 20
#: Bytes of text that are scored as one run, about; a longer text is not cut.
RUN = 8 << 20
#: Runs that a task reads at once.
RUNS_READ = 2
#: Words whose exact counts travel to every worker, at most.
FREQUENT = 400_000
#: Weight of the pair estimate, chosen on texts set aside from the training ones.
PAIR_WEIGHT = 0.4
REQUEST = "run long, pairs boolean, block int, hashes binary, counts binary"
ANSWER = "run long, pairs boolean, block int, found binary"
END = np.uint64(0)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


class LanguageModel(NamedTuple):
    """What the training texts leave, as two tables that can be written and read back like any other.

    ``words`` has each word's hash and count.  ``parts`` has the filter's blocks
    and the rare words' counts by block, with the settings they were made by.
    """

    words: DataFrame
    parts: DataFrame


def hashed_words(texts: pa.Array, hasher: RangeHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word hashes, row of each word) for runs of texts; the end mark has hash 0.

    A text that comes in several runs has its end mark in the last one.
    """
    held = None
    for data, ends, rows in text_chunks(texts):
        lower = np.where((data >= 65) & (data <= 90), data + 32, data)
        word = ~SPACE[lower]
        first = np.zeros(len(data) + 1, bool)
        first[np.r_[0, ends]] = True
        start = word & (first[:-1] | ~np.r_[False, word[:-1]])
        stop = word & (first[1:] | ~np.r_[word[1:], False])
        starts, stops = np.flatnonzero(start), np.flatnonzero(stop) + 1
        hashes = hasher(lower, starts, stops) | np.uint64(1)
        row = rows[np.searchsorted(ends, starts, side="right")]
        if held is not None:
            yield add_ends(*held, rows[0])
        held = (hashes, row, rows)
    if held is not None:
        yield add_ends(*held, None)


def add_ends(hashes: np.ndarray, row: np.ndarray, rows: np.ndarray, following: int | None) -> tuple[np.ndarray, np.ndarray]:
    done = np.unique(rows)
    done = done[done != following] if following is not None else done
    at = np.searchsorted(row, done, side="right")
    return np.insert(hashes, at, END), np.insert(row, at, done)


def pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; the first follows an end mark."""
    return mix(np.r_[END, words[:-1]] * np.uint64(3) + words)


def count_words(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``): counts of each batch's distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            found = [words for words, _ in hashed_words(batch.column(0), hasher)]
            word, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long")


def text_runs(texts: DataFrame, kind: str) -> DataFrame:
    """(``run``, ``bytes``, ``ids``, ``texts``, ``training``): the rows of ``texts`` in lists of about ``RUN`` bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            number = np.cumsum(size) // RUN
            starts = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
            cuts = pa.array(np.r_[starts, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(size, starts)),
                                              *[pa.ListArray.from_arrays(cuts, column) for column in batch.columns]],
                                             names=["bytes", "ids", "texts", "training"])

    runs = texts.mapInArrow(pack, f"bytes long, ids array<{kind}>, texts array<string>, training array<boolean>")
    # Readers hold a whole row group, so each has few of these long rows.
    return stored(runs.select(F.monotonically_increasing_id().alias("run"), "*"), "text-runs",
                  **{"parquet.block.row.count.limit": RUNS_READ})


def run_words(texts: pa.Array, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of a run, and the row of each."""
    words, rows = zip(*hashed_words(texts, hasher))
    return np.concatenate(words), np.concatenate(rows)


def look_up(words: np.ndarray, known: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(counts, whether known) of words by the sorted hashes ``known`` and their counts ``times``."""
    if not len(known):
        return np.zeros(len(words)), np.zeros(len(words), bool)
    own = words.view(np.int64)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    found = known[at] == own
    return np.where(found, times[at], 0).astype(float), found


def block_requests(hashes: np.ndarray, counts: np.ndarray, blocks: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(block, hashes, counts) of sorted hashes; the top bits of a hash are its block."""
    shift = np.uint64(64 - (blocks.bit_length() - 1))
    cuts = np.r_[0, np.searchsorted(hashes, np.arange(1, blocks, dtype=np.uint64) << shift), len(hashes)]
    for block in np.flatnonzero(cuts[1:] > cuts[:-1]):
        part = slice(cuts[block], cuts[block + 1])
        yield int(block), hashes[part].tobytes(), counts[part].astype(np.uint32).tobytes()


def levels(counts: np.ndarray) -> np.ndarray:
    """1 + floor(log2 count), 0 for a count of 0."""
    return np.frexp(counts.astype(np.float64))[1]


def probe_places(pair: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """Bit numbers, within its block of ``size`` bits, that a pair has at a level."""
    first = mix(pair + np.uint64(level))
    step = mix(first) | np.uint64(1)
    for i in range(PROBES):
        yield (first + np.uint64(i) * step) % np.uint64(size)


def fill_block(pair: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The bits of a block that holds every pair at all its levels."""
    bits = np.zeros(max(64, -(-int(level.sum()) * BITS_EACH // 8) * 8), bool)
    for at in range(1, int(level.max(initial=0)) + 1):
        for places in probe_places(pair[level >= at], at, len(bits)):
            bits[places] = True
    return bits


def pair_levels(bits: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Highest level of each pair, by probing one after another; 0 if the first is missing."""
    found, left, level = np.zeros(len(pair), np.uint8), np.arange(len(pair)), 1
    while len(left):
        hit = np.ones(len(left), bool)
        for places in probe_places(pair[left], level, len(bits)):
            hit &= bits[places]
        left = left[hit]
        found[left] = level
        level += 1
    return found


def learn_block(group: pd.DataFrame) -> tuple[bytes, bytes]:
    """What a block keeps of the counts sent to it: the filter's bits, or the words' hashes and counts."""
    item, at = np.unique(np.frombuffer(b"".join(group["hashes"]), np.uint64), return_inverse=True)
    counts = np.bincount(at, np.frombuffer(b"".join(group["counts"]), np.uint32), len(item)).astype(np.int64)
    if group["pairs"].iloc[0]:
        return b"", np.packbits(fill_block(item, levels(counts))).tobytes()
    return item[counts > 0].tobytes(), counts[counts > 0].tobytes()


def probe_block(group: pd.DataFrame, known: bytes, held: bytes) -> pd.DataFrame:
    """For every request to a block, the levels of its pairs (a byte each) or the counts of its words (8 bytes each)."""
    item, at = np.unique(np.frombuffer(b"".join(group["hashes"]), np.uint64), return_inverse=True)
    if not group["pairs"].iloc[0]:
        found = look_up(item, np.frombuffer(known, np.int64), np.frombuffer(held, np.int64))[0].astype(np.int64)
    elif held:
        found = pair_levels(np.unpackbits(np.frombuffer(held, np.uint8)).view(bool), item)
    else:
        found = np.zeros(len(item), np.uint8)
    ends = np.cumsum(group["hashes"].map(len).to_numpy() // 8)
    return group[["run", "pairs", "block"]].assign(found=[x.tobytes() for x in np.split(found[at], ends[:-1])])


def answer_block(group: pd.DataFrame) -> pd.DataFrame:
    """Fill a block and answer the requests that filled it."""
    return probe_block(group, *learn_block(group))


def answer_and_keep(group: pd.DataFrame) -> pd.DataFrame:
    """The same, and the block itself as a row without a run."""
    known, held = learn_block(group)
    part = group[["pairs", "block"]].head(1).assign(run=None, hashes=[known], found=[held])
    return pd.concat([probe_block(group, known, held).assign(hashes=None), part])[["run", "pairs", "block", "hashes", "found"]]


def answer_from_part(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
    """Answer requests from a block that was filled earlier; one that wasn't knows nothing."""
    if asked.empty:
        return pd.DataFrame({"run": [], "pairs": [], "block": [], "found": []})
    return probe_block(asked, *(part[["known", "held"]].iloc[0] if len(part) else (b"", b"")))


def frequent_words(vocabulary: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and counts of the words above the lowest frequency that no more than ``most`` words reach."""
    frequency = F.floor(F.log2("n") * 16).cast("int")
    steps = sorted(vocabulary.groupBy(frequency.alias("frequency")).count().collect(), reverse=True)
    reach = np.cumsum([n for _, n in steps])
    lowest = max([f for (f, _), total in zip(steps, reach) if total <= most][-1:], default=1 << 30)
    top = vocabulary.filter(frequency >= lowest).select("word", "n").toArrow()
    word, n = (top.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(word)
    return word[order], n[order]


def requests(runs: DataFrame, shared: Broadcast, blocks: int) -> DataFrame:
    """What each run asks each block: its distinct pairs or rare words, and how often its training texts have them."""

    # A run's arrays are freed before the next run's are made, as each is a call of its own.
    def ask(run: int, own: pa.Array, learn: np.ndarray, hasher: RangeHasher) -> Iterator[pa.RecordBatch]:
        words, row = run_words(own, hasher)
        learn = learn[row]
        del row
        rare = ~look_up(words, *shared.value)[1]
        for paired in (True, False):
            hashes, counted = (pairs(words), learn) if paired else (words[rare], learn[rare])
            item, at = np.unique(hashes, return_inverse=True)
            found = list(block_requests(item, np.bincount(at, counted, len(item)), blocks))
            del hashes, counted, item, at
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run] * len(found), pa.int64()), pa.array([paired] * len(found))]
                    + [pa.array(x, t) for x, t in zip(zip(*found), (pa.int32(), pa.binary(), pa.binary()))],
                    names=["run", "pairs", "block", "hashes", "counts"])

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for run, own, learn in zip(*batch.columns):
                yield from ask(run.as_py(), own.values, learn.values.to_numpy(zero_copy_only=False), hasher)

    return runs.select("run", "texts", "training").mapInArrow(ask_all, REQUEST)


def score_runs(runs: DataFrame, answers: DataFrame, shared: Broadcast, total: int, distinct: int,
               key: str, kind: str, weight: float) -> DataFrame:
    """Scores of all texts of the runs, from the answers that the blocks gave them."""
    whole = float(total + distinct + 1)

    def score(run: pa.Table, answers: pa.Table) -> pa.Table:
        (ids,), (own,) = (run.column(name).combine_chunks() for name in ("ids", "texts"))
        words, row = run_words(own.values, RangeHasher())
        answers = answers.sort_by("block")
        level, times = (np.frombuffer(b"".join(answers.filter(pc.equal(answers["pairs"], of))["found"].to_pylist()), form)
                        for of, form in ((True, np.uint8), (False, np.int64)))
        level = level[np.unique(pairs(words), return_inverse=True)[1]]
        counts, known = look_up(words, *shared.value)
        counts[~known] = times[np.unique(words[~known], return_inverse=True)[1]]
        # The first word of a run follows an end mark, as the run's last token is one.
        before = np.r_[counts[-1], counts[:-1]]
        double = np.minimum(before, np.where(level > 0, np.exp2(level - 1.0), 0)) / np.maximum(before, 1.0)
        tokens, seen, logs, scores = (np.bincount(row, value, len(own.values)) for value in (
            np.ones(len(words)), counts > 0, np.log10(counts + 1),
            np.log10(weight * double + (1 - weight) * (counts + 1) / whole)))
        return pa.table(
            [ids.values, pa.array(tokens.astype(np.int64)), pa.array(seen.astype(np.int64)),
             pa.array(np.full(len(tokens), total, np.int64)), pa.array(logs - tokens * np.log10(whole)), pa.array(scores)],
            names=[key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # One run and its answers at a time reach a worker.
    return runs.select("run", "ids", "texts").groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(
        score, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def learn_and_score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                    frequent: int = FREQUENT, weight: float = PAIR_WEIGHT) -> tuple[LanguageModel, DataFrame]:
    """A model of the rows for which ``training`` holds, and the scores of all rows as :func:`score_documents` gives them.

    Each filter block is filled, kept and probed by one task, so that the
    pairs of the texts are sent once for both.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(key, F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    vocabulary = stored(count_words(texts.filter("training")).groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = spark.sparkContext.broadcast(frequent_words(vocabulary, frequent))
    runs = text_runs(texts, kind)
    size = runs.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    blocks = max(BLOCKS, 1 << (size // BLOCK_TEXT).bit_length())
    found = stored(requests(runs, shared, blocks).groupBy("pairs", "block").applyInPandas(
        answer_and_keep, "run long, pairs boolean, block int, hashes binary, found binary"), "run-counts")
    parts = found.filter("run IS NULL").select("pairs", "block", F.col("hashes").alias("known"), F.col("found").alias("held"),
                                               F.lit(blocks).alias("blocks"), F.lit(frequent).alias("frequent"))
    answers = found.filter("run IS NOT NULL").select("run", "pairs", "block", "found")
    return LanguageModel(vocabulary, parts), score_runs(runs, answers, shared, total, distinct, key, kind, weight)


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                    frequent: int = FREQUENT, weight: float = PAIR_WEIGHT) -> DataFrame:
    """Score every text by a model of the rows for which ``training`` holds.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (single words, exact counts) and
    ``score`` (the pair model), both log10 probabilities, for every row.  Null
    texts count as empty, which still have an end mark.  An empty table has no
    scores.
    """
    return learn_and_score(docs, training, key, text, frequent, weight)[1]


def score_texts(model: LanguageModel, docs: DataFrame, key: str = "doc_id", text: str = "text",
                weight: float = PAIR_WEIGHT) -> DataFrame:
    """Score texts, new ones too, by a model learnt earlier; the columns are those of :func:`score_documents`.

    Every filter block is sent to one task, with all that the texts ask of it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    total, distinct = model.words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    blocks, frequent = model.parts.select("blocks", "frequent").first() or (BLOCKS, FREQUENT)
    shared = spark.sparkContext.broadcast(frequent_words(model.words, frequent))
    runs = text_runs(docs.select(key, F.col(text).alias("text"), F.lit(False).alias("training")), kind)
    answers = requests(runs, shared, blocks).groupBy("pairs", "block").cogroup(
        model.parts.groupBy("pairs", "block")).applyInPandas(answer_from_part, ANSWER)
    return score_runs(runs, stored(answers, "run-counts"), shared, total, distinct, key, kind, weight)

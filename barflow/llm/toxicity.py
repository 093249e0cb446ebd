"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, the other on what toxic texts keep
saying and ordinary ones don't.  Each window of a text, a word between two
phrases that both compressors know, is compressed without and with the toxic
dictionary.  The bytes saved, as a share of the word, are the distance; a
text's largest share is set against a threshold calibrated on the labelled
sample.

The phrases around the word give both compressors something to match, so that
the difference of the two lengths is what the toxic dictionary knows of the
word itself and not the cost of a first match.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import ship_package

#: Labelled texts that the model learns from, at most: ordinary and toxic.
SAMPLE = (8000, 1500)
#: Bytes of the ordinary and the toxic dictionary.
ORDINARY_SIZE, TOXIC_SIZE = 2048, 4096
#: Longest word, in bytes, that can enter the toxic dictionary.
LONGEST = 40
#: Words whose distance a worker remembers before it starts anew.
REMEMBERED = 300_000


@dataclass
class ToxicityModel:
    """Dictionary contents and threshold; a few kilobytes that go to the workers with the task."""

    ordinary: bytes
    toxic: bytes
    threshold: float = 0.5
    _seen: dict = field(default_factory=dict, repr=False)
    _compressors: tuple = field(default=(), repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_seen": {}, "_compressors": ()}

    def saved(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves on the window around ``word``."""
        if not self._compressors:
            settings = zstd.ZstdCompressionParameters(
                window_log=15, chain_log=13, hash_log=13, search_log=5, min_match=6, target_length=32,
                strategy=zstd.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
            self._compressors = tuple(
                zstd.ZstdCompressor(compression_params=settings,
                                    dict_data=zstd.ZstdCompressionDict(x, dict_type=zstd.DICT_TYPE_RAWCONTENT))
                for x in (self.ordinary, self.toxic + self.ordinary))
        window = self.ordinary[-32:-16] + b" " + word + b" " + self.ordinary[-16:]
        plain, known = (len(c.compress(window)) for c in self._compressors)
        return plain - known

    def distance(self, text: bytes | None) -> float:
        """The largest share of a word that the toxic dictionary saves."""
        if not self.toxic or not text:
            return 0.0
        most, seen = 0.0, self._seen
        for word in set(text.lower().split()):
            share = seen.get(word)
            if share is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                share = seen[word] = max(0, self.saved(word)) / (len(word) + 2)
            if share > most:
                most = share
        return most

    def score(self, text: bytes | None) -> float:
        """0 to 1; 0.5 at the threshold, 0 where the toxic dictionary saves nothing."""
        found = self.distance(text)
        return found / (found + self.threshold)


def train_ordinary(texts: list[bytes]) -> bytes:
    """Dictionary content trained on passages of ordinary texts.

    Where there are too few for the trainer, the passages are the content.
    """
    passages = [text[i:i + 200] for text in texts for i in range(0, len(text), 200)]
    passages = random.Random(0).sample(passages, min(len(passages), 20_000))
    try:
        return zstd.train_dictionary(ORDINARY_SIZE, passages, k=64, d=8).as_bytes()[-ORDINARY_SIZE * 3 // 4:]
    except zstd.ZstdError:
        return (b" ".join(passages) + b" " * 64)[-ORDINARY_SIZE:]


def train_toxic(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Dictionary content of the words that toxic texts share and ordinary ones lack, the most frequent last.

    A word counts once for each pair of words around its first place in a
    text, so that copies of one text count once.
    """
    known: set[bytes] = set()
    for text in ordinary:
        known.update(text.split())
    places: set[tuple[bytes, bytes, bytes]] = set()
    for text in toxic:
        words = text.split()
        first = {w: (a, w, b) for a, w, b in zip([b"", *words][-2::-1], words[::-1], [b"", *words[:0:-1]])}
        places.update(place for w, place in first.items() if w not in known and len(w) <= LONGEST)
    often = max(2, min(5, len(toxic) // 8), len(toxic) // 100)
    shared = sorted((n, w) for w, n in Counter(w for _, w, _ in places).items() if n >= often)
    content = b" ".join([b"", *[w for _, w in shared], b""])
    return content[-TOXIC_SIZE:] if shared else b""


def fit(texts: Iterable[tuple[bytes, int]]) -> ToxicityModel:
    """Learn from (UTF-8 text, label) pairs, a bounded sample.

    Without texts of both classes nothing can be told apart and all scores are 0.
    """
    groups: tuple[list, list] = ([], [])
    for text, label in sorted(set(texts)):
        groups[label].append(text.lower())
    if not groups[0] or not groups[1]:
        return ToxicityModel(b"", b"")
    for texts_of_class in groups:
        random.Random(0).shuffle(texts_of_class)
    held = [own[:len(own) // 3] for own in groups]
    rest = [own[len(own) // 3:] for own in groups]
    model = ToxicityModel(train_ordinary(groups[0]), train_toxic(groups[1], groups[0]))
    if all(held):
        model.threshold = calibrate(ToxicityModel(model.ordinary, train_toxic(rest[1], rest[0])), *held)
    return model


def calibrate(model: ToxicityModel, ordinary: list[bytes], toxic: list[bytes]) -> float:
    """The threshold that errs least on texts the model hasn't seen, each class counting the same.

    It lies midway between the values it parts, or stays as it is if no value does better than chance.
    """
    found = sorted((model.distance(text), label) for label, texts in enumerate((ordinary, toxic)) for text in texts)
    error, best = 1.0, (1.0, model.threshold)
    for (value, label), (after, _) in zip(found, [*found[1:], (1.0, 1)]):
        error += 1 / len(toxic) if label else -1 / len(ordinary)
        if after > value and error < best[0]:
            best = (error, (value + after) / 2)
    return best[1]


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column,
                    sample: tuple[int, int] = SAMPLE) -> list[tuple[bytes, int]]:
    """Texts and labels of up to ``sample`` usable rows of each class, the same ones in every run."""
    ordinary, toxic = ((labels.filter(usable & (F.col("toxic") == label)).select("doc_id", "toxic").distinct()
                        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)) for label, most in enumerate(sample))
    # The sample's ids: two numbers a row, and as many rows as ``sample`` allows.
    texts = docs.select("doc_id", "text").join(F.broadcast(ordinary.unionByName(toxic)), "doc_id")
    return [(bytes(r["text"]), r["toxic"]) for r in
            texts.filter("text is not null").select(F.col("text").cast("binary").alias("text"), "toxic").collect()]


def learn(docs: DataFrame, labels: DataFrame, folds: int = 5) -> ToxicityModel:
    """Fit on labelled rows outside the held-out fold (remainder 0 of the id's CRC-32)."""
    return fit(labelled_sample(docs, labels, F.crc32(F.col("doc_id").cast("string")) % folds != 0))


def score_texts(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``score``) of every row; null, empty and blank texts score 0."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(x.as_py()) for x in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, unchanged; null and empty texts stay."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(x.as_py()) < 0.5 for x in batch.column(at).cast(pa.binary())],
                                        pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

"""Tokens, embeddings, language model and toxicity on small rows."""

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from barflow.llm import bpe, language_model, toxicity, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n\n  a", "It's we'll  DON'T 'tis", "naïve café 東京都 🙂🙂 ½ ²3", "tab\tand\r\nline    end  ",
         "supercalifragilistic" * 30, "a" * 3000, "x  ", "1234567 12a3", "é ‍ ok", "same", "same",
         "long text with words, marks; and numbers 42. " * 5000]


def test_tokens_equal_those_of_a_known_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    known = tiktoken.Encoding(
        "known", pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""", special_tokens={},
        mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("ab 'sté\n\t1２,.🙂  ", k=rng.randrange(80))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(0))
    out = {r["doc_id"]: r for r in bpe.encode_documents(docs, ranks).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        assert out[i]["ids"] == known.encode_ordinary(text or "")
        assert bytes(out[i]["decoded"]) == (text or "").encode()
    assert bpe.digest_documents(docs.limit(0), ranks).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 32))
    rows = [centres[i % 40] + rng.standard_normal(32) * rng.choice([0.1, 0.3, 0.4]) for i in range(600)]
    rows += [rows[0]] * 5 + [rows[1] * 1e-3]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    bad = [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31]
    data += [(1000 + i, v) for i, v in enumerate(bad)]
    out = {r["vec_id"]: r for r in vectors.link_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    whole = np.stack(rows)
    whole /= np.linalg.norm(whole, axis=1, keepdims=True)
    near = whole @ whole.T >= 0.9
    links = near.sum(1) - 1
    found = np.array([out[i]["n_links"] for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    root = np.arange(len(rows))
    for _ in range(50):
        root = np.array([root[near[i]].min() for i in range(len(rows))])
    assert np.mean([out[i]["component_id"] == root[i] for i in range(len(rows))]) > 0.95
    assert all(out[1000 + i]["n_links"] == 0 and out[1000 + i]["component_id"] == 1000 + i for i in range(len(bad)))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = np.r_[rng.standard_normal(32) + rng.standard_normal((300, 32)) * 0.2, rng.standard_normal((100, 32))]
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, vectors.link_vectors(docs).collect()))
    monkeypatch.setattr(vectors, "BLOCK", 40)
    assert sorted(map(tuple, vectors.link_vectors(docs).collect())) == whole
    assert max(n for _, n, _ in whole) > 200


def test_links_of_a_bucket_come_in_bounded_pieces():
    close = vectors.unit(1 + np.random.default_rng(9).standard_normal((900, 16)) * 0.01)
    pieces = [len(i) for i, _ in vectors.close_pairs(close, 0.9)]
    assert sum(pieces) == 900 * 899 // 2 and max(pieces) <= 1 << 16


def test_no_vectors(spark):
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("frequent", [3, 400_000])
def test_word_scores_are_exact_whatever_is_broadcast(spark, frequent):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["The", "cat", "sat", "On", "mat", "é"], k=rng.randrange(30))) + f" only{i}" for i in range(80)]
    texts += [None, "", " \n", "never seen words", "the " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [[*WORD.findall((t or "").lower()), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 3 for w in own)
    whole = sum(counts.values()) + len(counts) + 1
    out = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") % 3 != 0, frequent=frequent).collect()}
    assert len(out) == len(texts)
    for i, own in enumerate(tokens):
        assert (out[i]["n_tokens"], out[i]["n_known"]) == (len(own), sum(w in counts for w in own))
        assert out[i]["train_tokens"] == sum(counts.values())
        assert out[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / whole) for w in own), rel=1e-9)
        assert out[i]["score"] <= 0


def test_pair_scores_do_not_depend_on_what_is_broadcast(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(60)], k=40)) + f" only{i} w1" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    few, all_ = ({r["doc_id"]: r["score"] for r in language_model.score_documents(
        docs, F.col("doc_id") % 3 != 0, frequent=frequent).collect()} for frequent in (3, 400_000))
    assert few == pytest.approx(all_, rel=1e-12)


def test_a_stored_model_scores_texts_as_when_it_was_learnt(spark, tmp_path):
    rng = random.Random(7)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(80)], k=50)) + f" only{i}" for i in range(90)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, scores = language_model.learn_and_score(docs, F.col("doc_id") % 3 != 0, frequent=20)
    for name, table in model._asdict().items():
        table.write.parquet(f"{tmp_path}/{name}")
    again = language_model.LanguageModel(*[spark.read.parquet(f"{tmp_path}/{name}") for name in model._fields])
    want = {r["doc_id"]: tuple(r) for r in scores.collect()}
    later = {r["doc_id"]: tuple(r) for r in language_model.score_texts(again, docs).collect()}
    assert later.keys() == want.keys() and all(later[i] == pytest.approx(want[i]) for i in want)
    new = spark.createDataFrame([(500, "words never seen"), (501, texts[1])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_model.score_texts(again, new).collect()}
    assert found[500]["n_known"] == 1 and found[501]["base_score"] == pytest.approx(want[1][4])
    assert language_model.score_texts(again, new.limit(0)).count() == 0


def test_a_reader_of_long_runs_holds_few_of_them(spark):
    words = "word " * (language_model.RUN // 5 + 1)
    docs = spark.range(5, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit(words).alias("text"), F.lit(True).alias("training"))
    runs = language_model.text_runs(docs, "bigint")
    files = [pq.ParquetFile(name.removeprefix("file:")).metadata for name in runs.inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == runs.count() == 5 and max(groups) <= language_model.RUNS_READ


def test_pair_scores_match_exact_counts_within_the_quantisation(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(30)], k=60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, F.col("doc_id") < 50).collect()}
    tokens = [[*t.split(), None] for t in texts]
    single = Counter(w for own in tokens[:50] for w in own)
    double = Counter(x for own in tokens[:50] for x in zip([None, *own], own))
    whole, weight = sum(single.values()) + len(single) + 1, language_model.PAIR_WEIGHT

    def exact(own, count):
        return sum(math.log10(weight * count(double[v, w]) / max(single[v], 1) + (1 - weight) * (single[w] + 1) / whole)
                   for v, w in zip([None, *own], own))

    for i, own in enumerate(tokens):
        low = exact(own, lambda n: 2 ** (n.bit_length() - 1) if n else 0)
        # The filter may take a few unseen pairs for seen ones, never the other way round.
        assert low - 1e-9 <= out[i] <= low + 6


def test_a_block_holds_every_pair_however_many():
    pair = np.random.default_rng(3).integers(0, 1 << 63, 300_000).astype(np.uint64)
    ask = pd.DataFrame({"run": [1, 2], "pairs": True, "block": 0, "hashes": [pair[:200_000].tobytes(), pair.tobytes()],
                        "counts": [np.ones(200_000, np.uint32).tobytes(), np.r_[np.zeros(200_000), np.ones(50_000), np.zeros(50_000)]
                                   .astype(np.uint32).tobytes()]})
    out = language_model.answer_block(ask)
    first, second = (np.frombuffer(x, np.uint8) for x in out["found"])
    assert (first >= 1).all() and (second[:250_000] >= 1).all()
    assert (second[250_000:] > 0).mean() < 0.04


def test_pairs_raise_the_score_of_unseen_texts(spark):
    rng = random.Random(4)
    after = {f"w{i}": [f"w{rng.randrange(200)}" for _ in range(3)] for i in range(200)}
    texts = []
    for _ in range(600):
        own = [f"w{rng.randrange(200)}"]
        while len(own) < 60:
            own.append(rng.choice(after[own[-1]]))
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    unseen = language_model.score_documents(docs, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0").collect()
    assert all(r["score"] > r["base_score"] for r in unseen)


def test_no_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert language_model.score_documents(docs, F.lit(False)).count() == 2
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0


def labelled_texts(n, seed):
    """Texts made up for the test; "vile" words stand for insults."""
    rng = random.Random(seed)
    vile = [f"{a}{b}" for a in ("grubnak", "zorfle", "blixet") for b in ("ous", "ing", "wit")]
    plain = [a + b + c for a in ("ca", "mo", "ti", "re") for b in ("len", "rit", "som") for c in ("dar", "pel", "", "ung")]
    for i in range(n):
        words, toxic = rng.choices(plain, k=40), int(i % 4 == 0)
        if toxic:
            for word in rng.choices(vile, k=3):
                words.insert(rng.randrange(len(words)), word)
        yield " ".join(words), toxic


def test_toxic_words_are_told_apart_on_held_out_texts(spark):
    model = toxicity.fit((t.encode(), y) for t, y in labelled_texts(1200, 1))
    rows = [(i, t, y) for i, (t, y) in enumerate(labelled_texts(400, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows]) > 0.95
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {i for i in scores if scores[i] < 0.5}


def test_odd_texts_have_scores(spark):
    model = toxicity.fit((t.encode(), y) for t, y in labelled_texts(400, 1))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, model).collect()}
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2] == 0
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_one_class_alone_teaches_nothing():
    assert toxicity.fit([(b"some text", 0)]).score(b"some text") == 0
    assert toxicity.fit([]).score(b"some text") == 0

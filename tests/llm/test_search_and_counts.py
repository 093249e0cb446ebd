"""Ranked search, source divergence and prefix token counts against brute force on small rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm import divergence, search, token_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [f"{a}{b}" for a in ("Wheat", "sugar", "café", "x1", "東京") for b in ("", "s", "2", "É")]


def sentences(seed, n, longest=60):
    rng = random.Random(seed)
    return [rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))],
                                                                k=rng.randrange(longest))) for _ in range(n)]


def best(docs, queries, k):
    """All scores of all documents, without an index or bounds."""
    terms = [(key, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)))) for key, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    held, out = Counter(t for _, c in terms for t in c), []
    for item, text in queries:
        asked, scores = Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))), []
        for key, own in terms:
            m = 75 + 25 * own.total() * n_docs // n_terms
            scores.append((-sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                                * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t, n in asked.items() if own[t]),
                           key is None, key))
        out += [(item, r + 1, key, -s) for r, (s, _, key) in enumerate(sorted(scores)[:k]) if s < 0]
    return Counter(out)


@pytest.mark.parametrize("block", [1 << 20, 2000])
def test_search_finds_what_scoring_all_documents_finds(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    docs = [*enumerate(sentences(1, 400)), (7, "sugar x1"), (7, "sugar x1"), (900, None), (901, " -- "), (902, "Wheat " * 50_000),
            (None, "sugar café")]
    queries = [*enumerate(sentences(2, 12, 12)), (50, None), (51, "..."), (52, "unknown"), (53, "Wheat wheat WHEAT sugar")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"rank": F.lit("old"), "score": F.lit(0)})
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("score", F.lit(1))
    found = Counter(map(tuple, search.best_documents(table, asked, 5).collect()))
    assert found == best(docs, queries, 5)


def test_search_of_nothing(spark):
    some = spark.createDataFrame([(1, "sugar")], "doc_id long, text string")
    asked = some.withColumnRenamed("doc_id", "item_id")
    assert search.best_documents(some.limit(0), asked).count() == 0
    assert search.best_documents(some, asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_queries_are_answered_in_slices(spark, monkeypatch):
    docs = spark.createDataFrame([*enumerate(sentences(3, 50))], "doc_id long, text string")
    asked = docs.limit(9).withColumnRenamed("doc_id", "item_id")
    whole = sorted(map(tuple, search.best_documents(docs, asked, 3).collect()))
    monkeypatch.setattr(search, "QUERIES", 500)
    assert sorted(map(tuple, search.best_documents(docs, asked, 3).collect())) == whole


def divergence_of(rows, least, top):
    """Shares and distances of all kept terms for all groups, one by one."""
    n, held, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        n[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    for lang, source in n:
        kept = [t for t, c in held[lang].items() if c >= least]
        whole = Counter()
        for (other, _), c in n.items():
            if other == lang:
                whole.update(c)

        def share(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}

        def ranked(part, values):
            values = sorted((-v, item.encode(), item) for item, v in values)
            return {(lang, source, part, item, -v, i + 1) for i, (v, _, item) in enumerate(values)}

        p, q = share(n[lang, source]), share(whole)
        out |= ranked("pair", [(s, sum((p[t] - r[t]) ** 2 // r[t] for t in kept)) for (g, s), c in n.items()
                               if g == lang and s != source for r in [share(c)]])
        out |= {r for r in ranked("term", [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if n[lang, source][t] and p[t] > q[t]])
                if r[-1] <= top}
    return out


def test_divergence_equals_that_of_all_terms_one_by_one(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", "", None]), t) for t in sentences(5, 120)]
    rows += [("fr", "alone", "one"), ("it", "a", None), ("it", "b", "..."), ("en", "b", "sugar " * 100_000), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1))
    found = [tuple(r) for r in divergence.diverging_sources(docs, top=6).collect()]
    assert len(found) == len(set(found)) and set(found) == divergence_of(rows, 3, 6)
    assert divergence.diverging_sources(docs.limit(0)).count() == 0


def test_prefix_counts_equal_encoding_every_prefix(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, spec, rng = Tokenizer.from_file(path), token_counts.read_tokenizer(path), random.Random(6)
    texts = [None, "", " \n", "It's we'll  DON'T 'tis ''s", "naïve café 東京都 🙂🙂 ½ ²3", "İstanbul ΣΑΣ", "été",
             "a<|endoftext|>b !!<|startoftext|>'s <|ENDOFTEXT|>", "x\x1cy\x85z​q </w>", "a" * 300, "same", "same"]
    texts += ["".join(rng.choices("ab 'sté\n\t1２,.🙂  lrvm<|>́ΣßÅ", k=rng.randrange(30))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("counts", F.lit("old"))
    counted = token_counts.prefix_counts(docs, spec)
    for r in counted.collect():
        text = texts[r["doc_id"]] or ""
        want = [len(e.ids) for e in known.encode_batch([text[:i] for i in range(len(text) + 1)], add_special_tokens=False)]
        assert r["n_bytes"] == len(text.encode()) and len(r["counts"]) == len(want)
        assert all(a is None or a == b for a, b in zip(r["counts"], want)) and r["counts"][-1] is not None
        assert "́" in text or "İ" in text or None not in r["counts"]
    assert token_counts.prefix_counts(docs.limit(0), spec).count() == 0


def test_texts_are_cut_to_a_budget_without_encoding_again(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, texts = Tokenizer.from_file(path), [*sentences(7, 40), None, "short", "unbroken" * 40_000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    counted = docs.join(token_counts.prefix_counts(docs, token_counts.read_tokenizer(path)), "doc_id")
    cut = {r[0]: r[1] for r in counted.select("doc_id", token_counts.truncated(F.col("text"), F.col("counts"), 12)).collect()}
    for i, text in enumerate(texts):
        if text is None:
            assert cut[i] is None
            continue
        assert text.startswith(cut[i]) and len(known.encode(cut[i], add_special_tokens=False).ids) <= 12
        longer = [text[:n] for n in range(len(cut[i]) + 1, min(len(text), len(cut[i]) + 40) + 1)]
        assert all(len(known.encode(t, add_special_tokens=False).ids) > 12 for t in longer)

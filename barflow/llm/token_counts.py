"""Exact token counts of every prefix of a text, for a BPE tokenizer with word ends.

The counts come from prefix dynamic programming instead of merging.  A token
sequence is what the merges produce exactly if each two neighbours are, so the
last token of a prefix is the one that may follow the last token of what stands
before it, and the prefix holds one token more than that.  One pass over a word
therefore gives the count of every prefix of it.

With the counts stored, questions about budgets need no tokenizer: the last
count is the text's own, :func:`longest_prefix` says where to cut, and
:func:`truncated` cuts.  Both are plain Spark expressions.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import ship_package

#: Ends a token that ends a word.
END = "</w>"
WHITE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Pieces that are merged separately.
PIECE = rf"(?:'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+)"
PIECES = regex.compile(PIECE)
#: Pieces with the white space character behind them, and other white space.
PARTS = regex.compile(rf"{PIECE}[{WHITE}]?|[{WHITE}]+")
WORDS = regex.compile(rf"[^{WHITE}]+|[{WHITE}]+")
BLANK = regex.compile(rf"[{WHITE}]")
CLUSTERS = regex.compile(r"\X")
#: Pieces that a worker remembers before it starts anew, and the longest of them.
REMEMBERED = 400_000
LONGEST = 200
#: Characters of text whose counts leave a worker together.
STEP = 1 << 20


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: b for b in prints} | {b: 256 + i for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts of all prefixes for one tokenizer file."""

    def __init__(self, spec: str) -> None:
        parts = json.loads(spec)
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(parts["model"]["merges"])}
        self.made = {a + b: (a, b) for a, b in reversed(self.ranks)}
        tokens = parts["model"]["vocab"]
        self.longest = max(map(len, tokens))
        #: Tokens inside words and, without their ending, tokens at the end of words.
        self.inner = {t for t in tokens if not t.endswith(END)}
        self.final = {t[:-len(END)] for t in tokens if t.endswith(END)}
        specials = [t["content"] for t in parts.get("added_tokens", [])]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.letters = byte_letters()
        #: Counts of words and of their pieces, and the steps of the last piece.
        self.known: dict[str, bytes] = {}
        self.steps = ("", [""], [0], [])
        self.edge = lru_cache(None)(self.edge)
        self.merged = lru_cache(None)(self.merged)
        self.follows = lru_cache(1 << 18)(self.follows)

    def edge(self, token: str, side: int) -> list[tuple[str, int, int]]:
        """What stands at the left (0) or right (1) end of ``token`` while it is merged.

        (symbol, rank of the merge that makes it, rank of the merge that uses it up).
        """
        out, gone = [], len(self.ranks)
        while token in self.made:
            made = self.ranks[self.made[token]]
            out.append((token, made, gone))
            token, gone = self.made[token][side], made
        return [*out, (token, -1, gone)]

    def apart(self, left: str, right: str, until: int) -> bool:
        """Whether no merge of a rank below ``until`` joins symbols across the border of two tokens."""
        for a, made_a, gone_a in self.edge(left, 1):
            for b, made_b, gone_b in self.edge(right, 0):
                rank = self.ranks.get((a, b), until)
                # Of equal merges the left one comes first.
                if rank < until and made_a < rank and made_b < rank and rank < gone_a and rank <= gone_b:
                    return False
        return True

    def merged(self, token: str) -> bool:
        """Whether the merges make ``token`` of its letters."""
        if token not in self.made:
            return True
        a, b = self.made[token]
        return self.merged(a) and self.merged(b) and self.apart(a, b, self.ranks[a, b])

    def follows(self, left: str, right: str) -> bool:
        """Whether the merges leave ``right`` as it is behind ``left`` ("": at the start of a piece)."""
        return self.merged(right) and (not left or self.apart(left, right, len(self.ranks)))

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of every non-empty prefix of one piece, as if the word ended there."""
        if piece.isascii() and piece.isprintable():
            own = self.letter_counts(piece)
        else:
            own = self.letter_counts(piece.encode().decode("latin-1").translate(self.letters))
            own = [own[e - 1] for e in accumulate(len(c.encode()) for c in piece)]
        if piece[0] == "'" and piece[1:].isalpha():  # cut short, the letters of an ending are a piece of their own
            own[1:-1] = [own[0] + self.piece_counts(piece[1:k])[-1] for k in range(2, len(piece))]
        return own

    def letter_counts(self, text: str) -> list[int]:
        """Tokens of every non-empty prefix of ``text``, a piece in the letters of the vocabulary.

        The steps that the piece before has in common with this one are kept.
        """
        before, last, counts, found = self.steps
        same = len(commonprefix((before, text)))
        del last[same + 1:], counts[same + 1:], found[same:]
        inner, final, follows, reach = self.inner, self.final, self.follows, self.longest
        for end in range(same + 1, len(text) + 1):
            # Exactly one token fits; most often it is the one before with one more letter.
            start = end - 1 - len(last[-1])
            if (token := text[start:end]) not in inner or not follows(last[start], token):
                for start in range(max(0, end - reach), end):
                    if (token := text[start:end]) in inner and follows(last[start], token):
                        break
            counts.append(counts[start] + 1)
            last.append(token)
            if token not in final or not follows(last[start], token + END):
                for start in range(max(0, end - reach), end):
                    if (token := text[start:end]) in final and follows(last[start], token + END):
                        break
            found.append(counts[start] + 1)
        self.steps = (text, last, counts, found)
        return found[:]

    def normal_counts(self, word: str) -> list[int]:
        """Tokens of every non-empty prefix of a normal-form word without special tokens."""
        out = []
        for piece in PIECES.findall(word):
            base = out[-1] if out else 0
            out += [base + n for n in self.piece_counts(piece)]
        return out

    def plain_counts(self, word: str) -> list[int]:
        """Like ``normal_counts`` for any word; -1 where a cut would split a composed character."""
        if (normal := normalised(word)) is not None:
            return self.normal_counts(normal)
        clusters = CLUSTERS.findall(word)
        forms = [lowered(unicodedata.normalize("NFC", c)) for c in clusters]
        counts, out, at = self.normal_counts("".join(forms)), [], 0
        for cluster, form in zip(clusters, forms):
            own = counts[at:at + len(form)]
            out += own if normalised(cluster) is not None else [-1] * (len(cluster) - 1) + own[-1:]
            at += len(form)
        return out

    def word_counts(self, word: str) -> list[int]:
        """Tokens of every non-empty prefix of a word; special tokens in it count as one."""
        out, at, before = [], 0, 0
        for match in self.specials.finditer(word):
            start, stop = match.span()
            base = out[before - 1] if before else 0
            if start > at:
                own = self.plain_counts(word[at:start])
                out += [n if n < 0 else (out[at - 1] if at else 0) + n for n in own]
                before, base = at, out[at - 1] if at else 0
            # Cut short, a special token is ordinary text that continues what stands before it.
            out += [base + self.plain_counts(word[before:k])[-1] for k in range(start + 1, stop)]
            out.append((out[start - 1] if start else 0) + 1)
            at = before = stop
        if at < len(word):
            base = out[at - 1] if at else 0
            out += [n if n < 0 else base + n for n in self.plain_counts(word[at:])]
        return out

    def part_counts(self, part: str) -> bytes:
        """Counts of a part as ``PARTS`` finds it; white space adds no token."""
        if BLANK.match(part):
            return bytes(4 * len(part))
        piece = part[:-1] if BLANK.match(part, len(part) - 1) else part
        own = self.piece_counts(piece)
        return array("i", own if piece is part else [*own, own[-1]]).tobytes()

    def learn(self, parts: set[str]) -> None:
        """Remember the counts of ``parts``, in an order in which neighbours begin alike."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for part in sorted(parts - self.known.keys()):
            if len(part) <= LONGEST:
                self.known[part] = self.part_counts(part)

    def odd_counts(self, text: str) -> tuple[list[str], list[bytes]]:
        """Parts and their counts of a text with special tokens or characters written as several."""
        words = WORDS.findall(text)
        return words, [bytes(4 * len(w)) if BLANK.match(w) else array("i", self.word_counts(w)).tobytes() for w in words]

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text the token count of every prefix, the empty one first."""
        normal = [None if self.specials.search(text) else normalised(text) for text in texts]
        split = [PARTS.findall(text or "") for text in normal]
        self.learn(set(chain.from_iterable(split)))
        for text, form, parts in zip(texts, normal, split):
            if form is None:
                parts, found = self.odd_counts(text)
            else:
                found = [self.known.get(p) or self.part_counts(p) for p in parts]
            counts = np.frombuffer(b"".join(found), np.int32)
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            totals = counts[np.cumsum(sizes) - 1]
            counts = np.where(counts < 0, -1, counts + np.repeat(np.cumsum(totals) - totals, sizes))
            yield np.r_[0, counts].astype(np.int32)


def lowered(text: str) -> str:
    """Lower-cased letter by letter, so that a final sigma is an ordinary one."""
    return text.replace("\u03A3", "\u03C3").lower()


def normalised(text: str) -> str | None:
    """Composed and lower-cased; None if that changes which characters the text has beyond their case."""
    if text.isascii():
        return text.lower()
    lower = lowered(text)
    return lower if len(lower) == len(text) and unicodedata.is_normalized("NFC", text) else None


@lru_cache(2)
def counter(spec: str) -> PrefixCounter:
    """The counter of a tokenizer file's content, built once in each Python process."""
    return PrefixCounter(spec)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def prefix_counts(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_bytes``, ``counts``) of every row of ``docs``, repeated rows included.

    ``counts`` holds one number more than the text has characters: its element
    ``i`` (from 0) is the token count of the first ``i`` characters taken as a text
    of their own, without special tokens around it.  It is null where a cut
    would split a character written as several.  Null and empty texts have the
    single count 0, and an empty table stays empty.  Other columns of ``docs``
    are left out, whatever their names.

    ``spec`` is the content of the tokenizer file (a few MB), which reaches the
    workers as a broadcast value.  A worker holds the counts of about a million
    characters, or of one longer text.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def packed(keys: pa.Array, texts: list[str], counts: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(counts)
        ends = np.r_[0, np.cumsum([len(c) for c in counts])].astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, mask=values < 0))
        return pa.RecordBatch.from_arrays([keys, pa.array([len(t.encode()) for t in texts], pa.int64()), lists], names=[key, "n_bytes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for batch in batches:
            start, texts, held = 0, [], 0
            for row, value in enumerate(batch.column(1)):
                texts.append(value.as_py() or "")
                held += len(texts[-1])
                if held >= STEP or row + 1 == batch.num_rows:
                    yield packed(batch.column(0).slice(start, len(texts)), texts, list(count(texts)))
                    start, texts, held = row + 1, [], 0

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_bytes long, counts array<int>")


def total_tokens(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1).cast("long")


def longest_prefix(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    return F.array_max(F.transform(counts, lambda n, i: F.when(n <= budget, i)))


def truncated(text: Column, counts: Column, budget: int) -> Column:
    """``text`` cut to its longest prefix with at most ``budget`` tokens; null stays null."""
    return F.substring(text, F.lit(1), longest_prefix(counts, budget))

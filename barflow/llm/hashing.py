"""64-bit hashes of many byte ranges at once, for work on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: An odd base and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text hashed at a time.
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (one to one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RangeHasher:
    """Hash byte ranges of a text by differences of one running polynomial sum."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) < len(data) + 1:
            steps = np.full(max(len(data), CHUNK) + 1, BASE, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = INVERSE
            self.inverses = np.multiply.accumulate(steps)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, end of each piece, row of each piece) for runs of whole texts.

    A run holds about ``CHUNK`` bytes.  A text longer than that comes in
    several runs, cut before single blanks between two other characters, so
    that no word or token is ever cut; only a text without such a blank stays
    in one piece.
    """
    parts, rows, size = [], [], 0
    for row, value in enumerate(texts.cast(pa.large_binary())):
        text = value.as_py() or b""
        while text is not None:
            piece, text = cut(text)
            parts.append(piece)
            rows.append(row)
            size += len(piece)
            if size >= CHUNK:
                yield joined(parts), np.cumsum([len(p) for p in parts]), np.array(rows)
                parts, rows, size = [], [], 0
    if parts:
        yield joined(parts), np.cumsum([len(p) for p in parts]), np.array(rows)


def joined(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), np.uint8)


def cut(text: bytes) -> tuple[bytes, bytes | None]:
    """The first piece of a text and what is left, None if nothing is."""
    at = CHUNK
    while 0 < at < len(text) - 1:
        at = text.find(b" ", at, len(text) - 1)
        if at < 0:
            break
        if text[at - 1] > 32 and 32 < text[at + 1] and text[at - 1] < 128 and text[at + 1] < 128:
            return text[:at], text[at:]
        at += 1
    return text, None

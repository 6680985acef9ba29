"""Hashes of all words of whole Arrow columns of text, without a Python object for any word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes hashed at once
STEP = 0x9E3779B97F4A7C15
SPACES = b" \t\n\x0b\x0c\r"
#: All ASCII characters but letters and digits.
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Finds words between `breaks`, bytes of ASCII characters, and hashes them with A-Z in lower case.

    The hash is a polynomial of the word's bytes, so running sums over a stretch of text give
    the hashes of all words in it. Different words get different 64-bit hashes but for a
    chance of about n * n / 2**65 among n of them.
    """

    def __init__(self, breaks: bytes):
        self.breaks = np.zeros(256, bool)
        self.breaks[list(breaks)] = True
        lower = np.array([ord(chr(byte).lower()) if byte < 128 else byte for byte in range(256)], np.uint64)
        self.values = mix(lower + np.uint64(1)) | np.uint64(1)
        self.grow(PIECE)

    def grow(self, size: int) -> None:
        self.up = np.cumprod(np.full(size, STEP, np.uint64))
        self.down = np.cumprod(np.full(size, pow(STEP, -1, 1 << 64), np.uint64))

    def hashes(self, data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and hash of each word; `firsts` are places where a new text begins."""
        if len(data) > len(self.up):
            self.grow(len(data))
        inside = ~self.breaks[data]
        fresh = np.zeros(len(data) + 1, bool)
        fresh[firsts] = fresh[-1] = True
        start = np.flatnonzero(inside & (fresh[:-1] | np.concatenate([[True], ~inside[:-1]])))
        stop = np.flatnonzero(inside & (fresh[1:] | np.concatenate([~inside[1:], [True]]))) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return start, mix((sums[stop] - sums[start]) * self.down[start])

    def words(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row and hash of every word in order, a piece of the column at a time; null texts have none.

        Pieces end between words, so only a word of over a megabyte makes a larger one.
        """
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or offsets[-1] == offsets[0]:
            return
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        at, end = int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = self.cut(data, offsets, at, end)
            first, last = np.searchsorted(offsets, [at, stop])
            start, hashes = self.hashes(data[at:stop], offsets[first:last] - at)
            yield np.searchsorted(offsets, start + at, "right") - 1, hashes
            at = stop

    def cut(self, data: np.ndarray, offsets: np.ndarray, at: int, end: int) -> int:
        """A place between words for the end of the piece that begins at `at`."""
        size = PIECE
        while at + size < end:
            text = int(offsets[np.searchsorted(offsets, at + size, "right") - 1])
            if text > at:
                return text
            spaces = np.flatnonzero(self.breaks[data[at : at + size]])
            if len(spaces):
                return at + int(spaces[-1]) + 1
            size *= 2
        return end

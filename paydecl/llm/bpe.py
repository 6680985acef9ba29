"""Byte-level BPE encoding and decoding as a reduction over a binary tree.

A text is halved until its parts are short, the parts are encoded, and neighbours are
joined. Tokens near a cut may be wrong, so a join encodes a window around it anew. The
window grows until it ends, on both sides, where a space or line feed follows a visible
character: the split pattern never matches across such a place, so no token beyond it can
depend on the other half.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is split before byte pairs merge; rank files do not hold it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
EDGE = re.compile(r"\S(?=[ \n])")
LEAF = 1 << 14
Encode = Callable[[str], list[int]]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoding(ranks: dict[bytes, int], special: dict[str, int] | None = None) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special or {})


def join(text: str, middle: int, left: list[int], right: list[int], encode: Encode, reach: int = 64) -> list[int]:
    """The tokens of a text from those of its parts before and after `middle`."""
    start = end = None
    while start is None or end is None:
        low, high = max(0, middle - reach), min(len(text), middle + reach)
        if start is None:
            edges = [found.end() for found in EDGE.finditer(text, low, middle)]
            start = edges[-1] if edges else 0 if low == 0 else None
        if end is None:
            found = EDGE.search(text, middle, high)
            end = found.end() if found else len(text) if high == len(text) else None
        reach *= 4
    before = len(left) - len(encode(text[start:middle]))
    after = len(encode(text[middle:end]))
    return left[:before] + encode(text[start:end]) + right[after:]


def encode_tree(text: str, encode: Encode, leaf: int = LEAF) -> list[int]:
    """The tokens of a text of any length."""
    if len(text) <= leaf:
        return encode(text)
    middle = len(text) // 2
    return join(text, middle, encode_tree(text[:middle], encode, leaf), encode_tree(text[middle:], encode, leaf), encode)


def decode_tree(ids: list[int], decode: Callable[[list[int]], bytes], leaf: int = LEAF) -> bytes:
    """The bytes of a list of tokens: those of its halves, one after the other."""
    if len(ids) <= leaf:
        return decode(ids)
    middle = len(ids) // 2
    return decode_tree(ids[:middle], decode, leaf) + decode_tree(ids[middle:], decode, leaf)


def encoded(ranks: dict[bytes, int], text: str = "text") -> Column:
    """The token ids of a text column; null and empty texts have none.

    Texts are read whole, and strings that look like special tokens are ordinary text.
    """

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        plain = encoding(ranks).encode_ordinary
        for column in texts:
            parts = [pa.array([encode_tree(value or "", plain) for value in column.slice(start, 128).to_pylist()], pa.list_(pa.int32())) for start in range(0, len(column), 128)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(encode, "array<int>")(F.col(text))


def decoded(ranks: dict[bytes, int], ids: str = "ids") -> Column:
    """The bytes that a column of token ids stands for; a null list stands for none."""

    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        plain = encoding(ranks).decode_bytes
        for column in lists:
            ids, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            yield pa.array([decode_tree(ids[start:end].tolist(), plain) for start, end in zip(ends[:-1], ends[1:])], pa.binary())

    return F.arrow_udf(decode, "binary")(F.col(ids))

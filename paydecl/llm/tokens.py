"""Token counts of texts of any length, by the vocabulary of a byte-level BPE tokenizer file.

A long text is encoded in overlapping chunks. Each chunk knows where its tokens end; two
neighbours are spliced at an end that both have, where a space or line feed follows a
visible character and so no token can depend on what lies beyond. If the overlap holds no
such place, it is widened; if half a chunk holds none, the chunk is lengthened until it
reaches one. So only a run of text without any such place is encoded at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paydecl.llm.bpe import EDGE, encoding

CHUNK = 1 << 15
OVERLAP = 256


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE .json file.

    Such files write each byte as a printable character: visible Latin-1 characters stand for
    themselves, the other bytes, in order, for those from U+0100 on. A file whose merges are
    not in the order of its ids raises ValueError, as ids then say nothing about merging.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(0x100) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(0x100 + k): byte for k, byte in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in content["model"]["merges"]]
    if content["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{path} is no byte-level BPE file with merges in the order of ids")
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}, special


def count_tokens(text: str, encode: Callable[[str], list[int]], lengths: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text; `lengths` has the bytes of each token."""

    def ends(part: str) -> np.ndarray:
        return np.cumsum(lengths[encode(part)])

    def tokens_before(place: int, start: int, found: np.ndarray) -> int | None:
        size = len(text[start:place].encode())
        k = int(np.searchsorted(found, size, "right"))
        return k if size == 0 or k and found[k - 1] == size else None

    total = start = counted = 0
    size, here = chunk, ends(text[:chunk])
    while start + size < len(text):
        width, spliced = overlap, None
        while spliced is None and width <= chunk // 2:
            follow = start + size - width
            there = ends(text[follow : follow + chunk])
            for found in EDGE.finditer(text, max(follow, counted), start + size):
                if tokens_before(found.end(), start, here) is not None and tokens_before(found.end(), follow, there) is not None:
                    spliced = found.end()
                    break
            width *= 2
        if spliced is None:
            size *= 2
            here = ends(text[start : start + size])
            continue
        total += tokens_before(spliced, start, here) - tokens_before(counted, start, here)
        start, counted, size, here = follow, spliced, chunk, there
    return total + len(here) - tokens_before(counted, start, here)


def token_count(ranks: dict[bytes, int], special: dict[str, int], text: str = "text") -> Column:
    """The number of tokens of each text; null and empty texts have none.

    Special tokens are added nowhere, but their strings inside a text count as one token.
    """

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoding(ranks, special)
        lengths = np.zeros(own.max_token_value + 1, np.int64)
        for token, rank in [*ranks.items(), *((name.encode(), k) for name, k in special.items())]:
            lengths[rank] = len(token)

        def encode(part: str) -> list[int]:
            return own.encode(part, allowed_special="all")

        for column in texts:
            yield pa.array([count_tokens(value, encode, lengths) if value else 0 for start in range(0, len(column), 256) for value in column.slice(start, 256).to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")(F.col(text))

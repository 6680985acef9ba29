"""Rule-based quality filter: base rules and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed byte n-grams: one counted over trusted
documents, one over the whole raw corpus. Its mean over a document's n-grams says how much
more the text looks like trusted text than like the average of the corpus, whatever its
length. Every document is then judged by fixed thresholds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.llm.common import WORD, merge_counts, ngram_slots, row_slices, saved

BITS = 16
WORDS = re.compile(WORD)
SYMBOLS = "#*$%&|<>"
VERDICT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, ratio double, kept boolean"
#: Least mean log ratio, in nats per n-gram, of a kept document.
LEAST_RATIO = -0.6


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", most_trusted: int = 20_000) -> np.ndarray:
    """The log of trusted over raw probability of each n-gram slot.

    `trusted` holds keys of trusted documents; at most about `most_trusted` of them, chosen by
    a hash of the key, are read. The raw side counts every document. Without a trusted
    document all ratios are 0.
    """
    ids = trusted.select(F.col(key).alias("_key")).dropna().distinct()
    n = ids.count()
    parts = 1_000_000
    sample = saved(ids.where(F.pmod(F.xxhash64("_key"), F.lit(parts)) < min(parts, parts * most_trusted // max(1, n) + 1)).withColumn("_trusted", F.lit(True)))
    marked = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(sample), "_key", "left").select("text", F.coalesce("_trusted", F.lit(False)).alias("trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in row_slices(batches):
            for value, good in zip(batch["text"].to_pylist(), batch["trusted"].to_pylist()):
                if value:
                    slots, n = np.unique(ngram_slots(value.encode(), BITS), return_counts=True)
                    total[0, slots] += n
                    if good:
                        total[1, slots] += n
        for good in (False, True):
            slots = np.flatnonzero(total[int(good)])
            yield pa.RecordBatch.from_pydict({"trusted": np.full(len(slots), good), "slot": slots, "n": total[int(good)][slots]})

    counts = merge_counts(marked.mapInArrow(count, "trusted boolean, slot long, n long"), ["trusted"]).toPandas()
    table = np.full((2, 1 << BITS), 0.5)
    table[counts["trusted"].astype(int), counts["slot"]] += counts["n"]
    if not counts["trusted"].any():
        return np.zeros(1 << BITS, np.float32)
    p = table / table.sum(axis=1)[:, None]
    return np.log(p[1] / p[0]).astype(np.float32)


def repeated_words(words: list[str], size: int = 5) -> int:
    """Words inside windows of `size` words that occur at least twice in the text."""
    windows = list(zip(*(words[k:] for k in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            inside += start + size - max(start, end)
            end = start + size
    return inside


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of a text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def verdict(ratios: np.ndarray, text: str = "text", least_ratio: float = LEAST_RATIO) -> Column:
    """A struct column with the measures of a text and whether it is kept.

    A document fails the base rules with fewer than 10 words, or when over a fifth of its
    words are in repeated five-word windows; so null and empty texts fail. Any other is kept
    if its mean log ratio is `least_ratio` or more.
    """
    names = [field.split()[0] for field in VERDICT.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            rows = []
            for start in range(0, len(column), 256):
                for value in column.slice(start, 256).to_pylist():
                    counts = measure(value)
                    failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
                    slots = ngram_slots((value or "").encode(), BITS)
                    ratio = float(ratios[slots].mean(dtype=np.float64)) if len(slots) else 0.0
                    rows.append((*counts, failed, ratio, not failed and ratio >= least_ratio))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return F.arrow_udf(judge, f"struct<{VERDICT.replace(' ', ': ').replace(',: ', ', ')}>")(F.col(text))

"""Scores of texts under a bigram model with interpolated modified Kneser-Ney smoothing.

Spark counts the bigrams. The model is a folder of sorted hash arrays, cut into shards by
hash, which every worker maps into memory: a lookup reads the pages that it needs, and no
process holds the model. So it has no size limit, and it keeps every bigram of the corpus.

A text is its words, with A-Z in lower case, and an end after them. The end also stands for
what precedes the first word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.llm.common import remove_at_end, saved, shared_folder
from paydecl.llm.words import SPACES, WordHasher, mix

END = np.uint64(0)
STRETCH = 1 << 21  # tokens counted at once
LOOKUP = 1 << 18  # tokens looked up at once
#: A word with at least this share of the tokens has its bigrams spread over all shards.
FREQUENT = 1 / (1 << 13)
PLACE = np.uint64((1 << 64) - (1 << 40))  # the bits of a bigram's hash that say where it is stored
#: What is known of a word: its count, the different words before it, and how many different words follow it once, twice, three, four and more times.
FACTS = ["tokens", "before", "once", "twice", "thrice", "four", "more"]
PAIRS = "shard long, contexts binary, words binary, times binary"
SUMS = ["n_words", *(f"before_{k}" for k in range(1, 5)), *FACTS]


def transitions(hasher: WordHasher, texts: pa.Array, stretch: int = STRETCH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, word before and word of every token of a column, about `stretch` tokens at a time."""
    last = np.full(len(texts), END)
    ready, n = [], 0
    for row, word in hasher.words(texts):
        if not len(row):
            continue
        first = np.flatnonzero(np.diff(row, prepend=-1))
        final = np.append(first[1:], len(row)) - 1
        before = np.concatenate([word[:1], word[:-1]])
        before[first] = last[row[first]]
        last[row[final]] = word[final]
        ready.append((row, before, word))
        n += len(row)
        if n >= stretch:
            yield tuple(map(np.concatenate, zip(*ready)))
            ready, n = [], 0
    ready.append((np.arange(len(texts)), last, np.full(len(texts), END)))
    yield tuple(map(np.concatenate, zip(*ready)))


def bigram_hash(before: np.ndarray, word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Bigrams with one first word are neighbours, unless that word is frequent."""
    own = mix(before * np.uint64(3) + mix(word + np.uint64(1)))
    spread = np.isin(before, frequent)
    return np.where(spread, own, (before & PLACE) | (own & ~PLACE))


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where in it each different key begins."""
    order = np.argsort(keys)
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(keys)])


def save(path: str, values: np.ndarray) -> None:
    """Write an array so that the file is whole whenever it exists, also if a task runs twice."""
    written = f"{path}.{uuid.uuid4()}"
    with open(written, "wb") as file:
        np.save(file, values)
    os.replace(written, path)


@lru_cache(4096)
def stored_shard(path: str) -> tuple[np.ndarray, np.ndarray] | None:
    """The sorted hashes of a shard and what is stored for them, mapped into memory; None if it is empty."""
    if not os.path.exists(f"{path}-keys.npy"):
        return None
    return tuple(np.load(f"{path}-{part}.npy", mmap_mode="r") for part in ("keys", "values"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(n) for n in counts)
    if min(n1, n2, n3) > 0:
        share = n1 / (n1 + 2 * n2)
        found = np.array([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3])
        if (found[1:] > 0).all():
            return found
    return np.array([0, 0.5, 1, 1.5])  # too few bigrams to estimate them


@dataclass(frozen=True)
class BigramModel:
    """The folder of the arrays, and the few numbers that all lookups share."""

    folder: str
    bits: int  # of a hash, that name its shard
    frequent: np.ndarray
    tokens: int  # in training
    n_words: int  # different ones among them
    bigrams: int  # different ones
    word_discounts: np.ndarray
    bigram_discounts: np.ndarray
    unseen: float  # words before it that a word gets from all discounts, whether it was seen or not

    def find(self, name: str, keys: np.ndarray, width: int) -> np.ndarray:
        """The stored integers for each hash; zeros for those that are not stored."""
        order, first = grouped(keys)
        wanted = keys[order[first]]
        found = np.zeros((len(wanted), width), np.int64)
        shards = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        for start, stop in zip(starts, np.append(starts[1:], len(shards))):
            shard = stored_shard(f"{self.folder}/{name}-{shards[start]}")
            if shard:
                stored, values = shard
                place = np.minimum(np.searchsorted(stored, wanted[start:stop]), len(stored) - 1)
                found[start:stop] = np.where((stored[place] == wanted[start:stop])[:, None], values[place].reshape(-1, width), 0)
        back = np.empty(len(keys), np.int64)
        back[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        return found[back]

    def log_probabilities(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 of the probability of each word after the one before it, and the word's training count."""
        if not self.tokens:
            return np.zeros(len(word)), np.zeros(len(word), np.int64)
        if not os.path.isdir(self.folder):
            raise FileNotFoundError(f"this worker does not see the model in {self.folder}")
        own = self.find("words", word, len(FACTS))
        tokens, contexts = own[:, :2].T
        facts, apart = np.roll(own, 1, axis=0), np.flatnonzero(before != np.roll(word, 1))
        facts[apart] = self.find("words", before[apart], len(FACTS))
        times = self.find("bigrams", bigram_hash(before, word, self.frequent), 1)[:, 0]
        alone = (contexts - self.word_discounts[np.minimum(contexts, 3)] + self.unseen) / self.bigrams
        left = facts[:, 2:] @ self.bigram_discounts[[1, 2, 3, 3, 3]]
        followed = facts[:, 0]  # every token has one after it
        after = (times - self.bigram_discounts[np.minimum(times, 3)] + left * alone) / np.maximum(1, followed)
        return np.log10(np.where(followed > 0, after, alone)), tokens


def frequent_words(texts: DataFrame) -> tuple[int, np.ndarray]:
    """All tokens of (text), and the sorted hashes of words that have a great share of them, at most 8192."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACES)
        for batch in batches:
            for _, _, word in transitions(hasher, batch["text"]):
                order, first = grouped(word)
                n = np.diff(np.append(first, len(word)))
                many = n >= len(word) * FREQUENT
                yield pa.RecordBatch.from_pydict({"word": pa.array([None, *word[order[first[many]]].view(np.int64).tolist()], pa.int64()), "n": np.append(len(word), n[many])})

    counts = saved(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = (counts.where("word is null").first() or {"n": 0})["n"]
    rows = counts.where(F.col("word").isNotNull() & (F.col("n") >= total * FREQUENT)).collect()
    return total, np.sort(np.array([row["word"] for row in rows], np.int64).view(np.uint64))


def count_pairs(batches: Iterator[pa.RecordBatch], bits: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The different bigrams of each stretch of text and their counts, packed by shard."""
    hasher = WordHasher(SPACES)
    for batch in batches:
        for _, before, word in transitions(hasher, batch["text"]):
            keys = bigram_hash(before, word, frequent)
            order, first = grouped(keys)
            times = np.diff(np.append(first, len(keys))).astype(np.int32)
            before, word, shard = before[order[first]], word[order[first]], keys[order[first]] >> np.uint64(64 - bits)
            starts = np.flatnonzero(np.diff(shard.astype(np.int64), prepend=-1))
            cut = [slice(a, b) for a, b in zip(starts, np.append(starts[1:], len(shard)))]
            yield pa.RecordBatch.from_pydict({"shard": shard[starts].astype(np.int64), "contexts": [before[c].tobytes() for c in cut], "words": [word[c].tobytes() for c in cut], "times": [times[c].tobytes() for c in cut]})


def store_pairs(pairs: pa.Table, folder: str, bits: int, frequent: np.ndarray) -> pa.Table:
    """Store the bigrams of one shard; returns what they say about their words."""
    before, word, times = (np.concatenate([np.frombuffer(value.as_buffer(), kind) for value in pairs[name]]) for name, kind in (("contexts", np.uint64), ("words", np.uint64), ("times", np.int32)))
    keys = bigram_hash(before, word, frequent)
    order, first = grouped(keys)
    times = np.add.reduceat(times[order], first, dtype=np.int64)
    keys, before, word = keys[order[first]], before[order[first]], word[order[first]]
    name = f"{folder}/bigrams-{int(keys[0] >> np.uint64(64 - bits))}"
    save(f"{name}-keys.npy", keys)
    save(f"{name}-values.npy", times.astype(np.int32 if times.max() < 1 << 31 else np.int64))
    words, place = np.unique(np.concatenate([word, before]), return_inverse=True)
    last, first = place[: len(word)], place[len(word) :]
    facts = [np.bincount(last, times, len(words)), np.bincount(last, minlength=len(words))]
    facts += [np.bincount(first[np.minimum(times, 5) == k], minlength=len(words)) for k in range(1, 6)]
    return pa.table({"word": words.view(np.int64)} | {fact: n.astype(np.int64) for fact, n in zip(FACTS, facts)})


def store_words(words: pa.Table, folder: str, bits: int) -> pa.Table:
    """Store the facts of one shard of words; returns their sums."""
    keys = words["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    facts = np.stack([words[fact].to_numpy() for fact in FACTS], axis=1)[order]
    name = f"{folder}/words-{int(keys[0] >> np.uint64(64 - bits))}"
    save(f"{name}-keys.npy", keys[order])
    save(f"{name}-values.npy", facts)
    sums = [len(keys), *(np.count_nonzero(facts[:, 1] == k) for k in range(1, 5)), *facts.sum(axis=0)]
    return pa.table({name: pa.array([int(n)]) for name, n in zip(SUMS, sums)})


def train(docs: DataFrame, text: str = "text", folder: str | None = None) -> BigramModel:
    """Count the bigrams of all texts and store them; null texts are empty ones.

    The arrays go to a new folder in `folder`, by default in the session's checkpoint folder.
    All machines must have it mounted at the same path, as workers map its files; another kind
    of address raises ValueError. The files go when the session's process ends.
    """
    spark = docs.sparkSession
    address = urlparse(f"{folder}/{uuid.uuid4()}" if folder else shared_folder(spark))
    if address.scheme not in ("", "file"):
        raise ValueError(f"workers can't map files in {address.geturl()}; name a folder that all machines mount")
    own = address.path
    os.makedirs(own)
    remove_at_end(spark, f"file://{own}")
    texts = docs.select(F.col(text).alias("text"))
    total, frequent = frequent_words(texts)
    shards = max(total // STRETCH, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bits = max(1, min(24, (shards - 1).bit_length()))
    pairs = texts.mapInArrow(partial(count_pairs, bits=bits, frequent=frequent), PAIRS)
    facts = pairs.groupBy("shard").applyInArrow(lambda rows: store_pairs(rows, own, bits, frequent), ", ".join(f"{name} long" for name in ["word", *FACTS]))
    words = facts.groupBy("word").agg(*(F.sum(fact).alias(fact) for fact in FACTS))
    sums = words.groupBy(F.shiftrightunsigned("word", 64 - bits)).applyInArrow(lambda rows: store_words(rows, own, bits), ", ".join(f"{name} long" for name in SUMS))
    found = {name: int(n or 0) for name, n in sums.agg(*(F.sum(name).alias(name) for name in SUMS)).first().asDict().items()}
    before = np.array([found[f"before_{k}"] for k in range(1, 5)])
    word_discounts = discounts(before)
    spare = before[:2] @ word_discounts[1:3] + (found["n_words"] - before[:2].sum()) * word_discounts[3]
    return BigramModel(own, bits, frequent, found["tokens"], found["n_words"], found["before"], word_discounts, discounts(np.array([found[name] for name in FACTS[2:6]])), spare / (found["n_words"] + 1))


def score(docs: DataFrame, model: BigramModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """Per row: the columns `keep`, n_tokens, n_known, train_tokens, base_score and score.

    `score` is the log10 probability of the text, its end included, so the perplexity is
    10 ** (-score / n_tokens). `base_score` is that of single words with one added to every
    count, and n_known counts the tokens that training had. Null texts are empty ones; rows are
    scored one by one, and other columns are ignored.
    """
    names = ["n_tokens", "n_known", "base", "score"]

    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(SPACES)
        for column in columns:
            sums = np.zeros((4, len(column)))
            for row, before, word in transitions(hasher, column, LOOKUP):
                logs, known = model.log_probabilities(before, word)
                for k, values in enumerate((None, known > 0, np.log10(known + 1), logs)):
                    sums[k] += np.bincount(row, values, len(column))
            yield pa.StructArray.from_arrays([pa.array(v.astype(np.int64) if k < 2 else v) for k, v in enumerate(sums)], names)

    measured = F.arrow_udf(measure, "struct<n_tokens: long, n_known: long, base: double, score: double>")(F.col(text))
    base = F.col("_m.base") - F.col("_m.n_tokens") * F.log10(F.lit(float(model.tokens + model.n_words + 1)))
    return docs.select(*keep, measured.alias("_m")).select(
        "*", "_m.n_tokens", "_m.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "_m.score",
    ).drop("_m")

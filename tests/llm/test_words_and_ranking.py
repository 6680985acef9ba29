"""Word hashes and ranked search against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paydecl.llm import lexical, words

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


@given(st.lists(st.none() | st.text(st.sampled_from("aAbÉ中 \n\x0b.-7"), max_size=30), max_size=12), st.sampled_from([4, 64]))
@settings(deadline=None)
def test_hashed_words(texts, piece):
    original, words.PIECE = words.PIECE, piece
    try:
        for breaks, pattern in ((words.SPACES, r"[^\x20\x09-\x0D]+"), (words.PUNCTUATION, TERM)):
            hasher = words.WordHasher(breaks)
            whole = pa.array([None, "z z", *texts], pa.string())
            found = [(int(r), int(h)) for rows, hashes in hasher.words(whole.slice(2)) for r, h in zip(rows, hashes)]
            expected = [(row, word) for row, text in enumerate(texts) for word in re.findall(pattern, lower(text or ""))]
            assert [row for row, _ in found] == [row for row, _ in expected]
            named = dict(zip((word for _, word in expected), (h for _, h in found)))
            assert [named[word] for _, word in expected] == [h for _, h in found] and len(set(named.values())) == len(named)
    finally:
        words.PIECE = original


def plain_search(docs, items, k=10):
    split = {i: Counter(re.findall(TERM, lower(text or ""))) for i, text in docs}
    lengths = {i: c.total() for i, c in split.items()}
    n, total = sum(v > 0 for v in lengths.values()), sum(lengths.values())
    df = Counter(term for c in split.values() for term in c)
    ranked = []
    for item, text in items:
        scores = {}
        for i, c in split.items():
            m = 25 + 75 * lengths[i] * n // max(1, total)
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in re.findall(TERM, lower(text or "")) if c[t])
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
        ranked += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return ranked


def test_ranked_search(spark):
    rng = random.Random(5)
    kinds = [f"t{k}" for k in range(3000)] + ["the", "Of", "é", "and"] * 300
    docs = [(k, " ".join(rng.choices(kinds, k=rng.randrange(80)))) for k in range(2000)]
    docs += [(2000, None), (2001, ""), (2002, "...")] + [(3000 + k, docs[7][1]) for k in range(30)]
    items = [(k, docs[k][1] + " the THE") for k in range(20)] + [(50, None), (51, "nowhere"), (52, "the of")]
    given_docs = spark.createDataFrame([(*row, 1) for row in docs] + [(None, "the", 1)], "doc_id long, text string, block int").repartition(5)
    given_items = spark.createDataFrame([(*row, 1) for row in items] + [(None, "the", 1)], "item_id long, text string, score int")
    original = lexical.BLOCK, lexical.BUNDLE
    for lexical.BLOCK, lexical.BUNDLE in ((64, 7), original):
        found = lexical.search(given_docs, given_items)
        assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items))
    assert lexical.search(given_docs.limit(0), given_items).isEmpty()
    assert lexical.search(given_docs, given_items.limit(0)).isEmpty()

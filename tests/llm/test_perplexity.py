"""The bigram model against a plain version of modified Kneser-Ney smoothing."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from paydecl.llm import perplexity

DOCS = "doc_id long, text string, score int"


def tokens(text):
    return [*(text or "").lower().split(), "</end>"]


def plain_model(texts):
    pairs, words = Counter(), Counter()
    for text in texts:
        words.update(tokens(text))
        pairs.update(zip(["</end>", *tokens(text)], tokens(text)))
    before, after = Counter(w for _, w in pairs), defaultdict(list)
    for (v, _), n in pairs.items():
        after[v].append(n)

    def discount(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]

    d1, d2 = discount(before.values()), discount(pairs.values())
    spare = sum(d1[min(3, n)] for n in before.values()) / len(pairs)

    def probability(v, w):
        p = max(0, before[w] - d1[min(3, before[w])]) / len(pairs) + spare / (len(words) + 1)
        if not after[v]:
            return p
        return (max(0, pairs[v, w] - d2[min(3, pairs[v, w])]) + sum(d2[min(3, n)] for n in after[v]) * p) / sum(after[v])

    return words, probability


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    kinds = [f"W{int(rng.paretovariate(0.7))}" for _ in range(5000)]
    return [None, "", *(" ".join(rng.choices(kinds, k=rng.randrange(60))) for _ in range(300))]


def test_scores(spark, corpus):
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(corpus)], DOCS).repartition(4)
    original = perplexity.STRETCH
    for perplexity.STRETCH in (500, original):
        model = perplexity.train(docs.where("doc_id % 3 > 0"))
        found = {r.doc_id: r for r in perplexity.score(docs, model, ["doc_id"]).collect()}
        words, probability = plain_model([text for k, text in enumerate(corpus) if k % 3])
        total = sum(words.values())
        assert len(found) == len(corpus)
        for k, text in enumerate(corpus):
            own = tokens(text)
            assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(own), sum(words[w] > 0 for w in own), total)
            assert found[k].base_score == pytest.approx(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in own))
            assert found[k].score == pytest.approx(sum(math.log10(probability(*pair)) for pair in zip(["</end>", *own], own)))


def test_probabilities_after_a_word_add_up_to_one(spark, corpus):
    model = perplexity.train(spark.createDataFrame([(1, text, 1) for text in corpus], DOCS))
    known = np.concatenate([np.load(f"{model.folder}/words-{k}-keys.npy") for k in range(1 << model.bits) if perplexity.os.path.exists(f"{model.folder}/words-{k}-keys.npy")])
    every = np.append(known, np.uint64(12345))  # the last one stands for all unknown words
    for before in (perplexity.END, known[5], np.uint64(999)):
        logs, _ = model.log_probabilities(np.full(len(every), before), every)
        assert (10**logs).sum() == pytest.approx(1)


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", 1)], DOCS)
    row = perplexity.score(docs, perplexity.train(docs.limit(0)), ["doc_id"]).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_a_folder_that_workers_cannot_map(spark):
    with pytest.raises(ValueError, match="mount"):
        perplexity.train(spark.createDataFrame([], DOCS), folder="viewfs://store/models")

"""Cases at which fixed limits would lose data: large vectors, long histories, unbroken text, many lines."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from paydecl.llm import chat, language, lines, mixing, search, tokens


def test_large_vectors_take_part(spark):
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(60, 20)), 2)
    vectors[3, 2] = 5000.5
    vectors[4] *= 1e7
    vectors[100 % 60] *= 1e6
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(0, [None] * 20), (61, [1e307] * 20), (62, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search.top_k(table.where("vec_id in (0, 4, 40)"), table).collect()
    whole = [[int(x) for x in np.floor(1024 * v)] for v in vectors]
    expected = []
    for q in (0, 4, 40):
        scores = {k: sum(a * b for a, b in zip(whole[q], v)) for k, v in enumerate(whole) if k != q}
        order = sorted(scores, key=lambda k: (-scores[k], k))[:10]
        expected += [(q, rank, k, scores[k]) for rank, k in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected


def made_up_turns(spark, turns):
    """Rows of one made-up conversation from (role, tokens)."""
    return spark.createDataFrame([(1, k, role, f"turn {k:05}", n) for k, (role, n) in enumerate(turns)], "conv_id long, turn long, role string, text string, tokens long")


def test_the_history_budget_alone_limits_repeats(spark):
    windows = chat.format_chats(made_up_turns(spark, [("user", 1)] * 200), budget=100, history=40).orderBy("stretch", "window").collect()
    assert [w.repeated for w in windows] == [0, 40, 40] and [len(chat.TURN.findall(w.text)) for w in windows] == [100, 100, 80]


def test_windows_go_on_past_a_thousand_turns(spark):
    assert chat.format_chats(made_up_turns(spark, [("user", 1)] * 2100), budget=10_000).count() == 1


@pytest.mark.parametrize("opening", ["system", "user"])
def test_stretches_give_the_windows_of_the_whole(spark, monkeypatch, opening):
    rng = random.Random(9)
    turns = made_up_turns(spark, [(opening, 5)] + [(rng.choice(["user", "assistant"]), rng.choice([0, 1, 7, 30])) for _ in range(700)])
    turns = turns.unionByName(turns.withColumn("conv_id", F.lit(None).cast("long")))
    content = lambda: [(r.conv_id, r.text, r.repeated, r.loss) for r in chat.format_chats(turns, budget=60, history=20).orderBy("conv_id", "stretch", "window").collect()]
    whole = content()
    monkeypatch.setattr(chat, "STRETCH", 50)
    assert chat.format_chats(turns, budget=60, history=20).select("stretch").distinct().count() > 5
    assert content() == whole


def test_only_unbroken_text_is_encoded_at_once():
    text = "some words " * 20_000 + "x" * 40_000 + " and more words" * 20_000
    longest = 0

    def encode(part):
        nonlocal longest
        longest = max(longest, len(part))
        return [1] * len(part)  # each character is a token

    assert tokens.count_tokens(text, encode, np.ones(2, np.int64)) == len(text)
    assert longest < 4 * 40_000


def test_numbers_are_no_letters(texts):
    model = language.train(texts([(1, "ein hund " * 9)]).withColumn("lang", F.lit("de")))
    found = language.identify(texts([(1, "½ ² ① 12"), (2, "½ ² é")]), model, ["doc_id"]).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "de"}


def test_weights_add_up(texts):
    docs = texts([(k, "w " * 20) for k in range(10)] + [(99, "")]).withColumn("source", F.when(F.col("doc_id") < 5, "a").when(F.col("doc_id") < 10, "b").otherwise("empty"))
    weights = mixing.mix(docs, entropy=5).groupBy("source").agg(F.max("weight").alias("w")).collect()
    assert abs(sum(r.w for r in weights) - 1) < 1e-9 and len(weights) == 3


def test_texts_with_very_many_lines(texts):
    n = 100_000
    shared = [f"this line number {k} is in all of the documents" for k in range(n)]
    own = [f"this line number {k} is in document one alone" for k in range(n)]
    mixed = [line for pair in zip(shared, own) for line in pair]
    began = time.time()
    docs = texts([(1, "\n".join(mixed)), (2, "\n".join(shared)), (3, "\n".join(shared))]).withColumnRenamed("source", "_lost")
    found = {r.doc_id: r for r in lines.drop_shared_lines(docs).select("doc_id", "n_dropped", "_lost", F.sha2("text", 256).alias("sha")).collect()}
    assert {k: r.n_dropped for k, r in found.items()} == {1: n, 2: n, 3: 0} and found[1]["_lost"] == "s"
    assert found[1].sha == hashlib.sha256("\n".join(own).encode()).hexdigest()
    assert time.time() - began < 120

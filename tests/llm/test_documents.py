"""Operators on documents against plain versions of what they promise."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paydecl.llm import bpe, jaccard, language, lines, mixing, quality, shards, tokens

ODD = [None, "", " \t\n", "one two", "a\n\nb", "ß É x" * 3]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def words(rng, n, kinds=4000):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


# ------------------------------------------------------------------ languages

GERMAN = "der hund und die katze schlafen heute nicht auf dem alten sofa weil es regnet "
ENGLISH = "the dog and the cat are not sleeping on that old sofa today because it rains "


def test_mixtures_and_unknown_texts(texts):
    model = language.train(texts([(1, GERMAN * 9), (2, ENGLISH * 9)]).withColumn("lang", F.when(F.col("doc_id") == 1, "de").otherwise("en")))
    found = {r.doc_id: r for r in language.identify(texts([(1, GERMAN * 3), (2, ENGLISH * 30 + GERMAN * 10), (3, None), (4, "12 %"), (5, "")]), model, ["doc_id"]).collect()}
    assert found[1].lang_pred == "de" and found[1].score == 1
    assert found[2].lang_pred == "en" and abs(found[2].languages["de"] - 0.25) < 0.05
    assert [found[k].lang_pred for k in (3, 4, 5)] == ["und"] * 3


def test_no_labels_give_an_empty_model(texts):
    model = language.train(texts([(1, "a")]).withColumn("lang", F.lit(None).cast("string")))
    assert language.identify(texts([(1, "abc def")]), model, ["doc_id"]).first().lang_pred == "und"


# ------------------------------------------------------------------ quality

@given(st.lists(st.sampled_from("ab"), max_size=40))
@settings(deadline=None)
def test_repeated_words(values):
    windows = [tuple(values[k : k + 5]) for k in range(len(values) - 4)]
    inside = {k + i for k, w in enumerate(windows) if Counter(windows)[w] > 1 for i in range(5)}
    assert quality.repeated_words(values) == len(inside)


def test_quality_keeps_clean_texts(texts):
    rng = random.Random(1)
    docs = texts([(k, words(rng, 60)) for k in range(60)] + [(k, " ".join(f"{rng.choice('XYZ')}$$%" for _ in range(60))) for k in range(60, 70)] + [(99, None)])
    ratios = quality.log_ratios(docs, docs.where("doc_id < 40"))
    kept = docs.withColumn("v", quality.verdict(ratios)).where("v.kept")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    assert not quality.log_ratios(docs, docs.limit(0)).any()


# ------------------------------------------------------------------ shared lines

@pytest.mark.parametrize("batches", [1, 4, 7])
def test_shared_lines(texts, batches):
    rng = random.Random(2)
    pool = [f"  Shared line number {k} É of the pool\t" for k in range(12)] + ["short", ""]
    rows = [(k, "\n".join(rng.choice(pool) for _ in range(5))) for k in range(30)] + [(100 + k, t) for k, t in enumerate(ODD)] + [(3, "again " * 9)]
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = []
    for doc, text in rows:
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        expected.append((doc, "\n".join(kept)))
    result = lines.drop_shared_lines(texts(rows), batches=batches)
    assert sorted((r.doc_id, r.text) for r in result.collect()) == sorted(expected)
    assert result.columns == ["doc_id", "text", "source", "size", "n_lines", "n_dropped"]


# ------------------------------------------------------------------ near copies

def groups_by_comparing_all(rows):
    sets = []
    for _, text in rows:
        w = quality.WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {x: min(rows[k][0] for k in range(len(rows)) if label[k] == x) for x in label}
    return sorted((doc, len(s), least[x]) for (doc, _), s, x in zip(rows, sets, label))


def test_near_copies_in_small_and_large_groups(texts, monkeypatch):
    monkeypatch.setattr(jaccard, "CLUSTER_ROWS", 20)  # so that the large group is dealt into blocks
    rng = random.Random(3)
    base, passage = words(rng, 120).split(), words(rng, 40)
    rows = [(k, t) for k, t in enumerate(ODD)] + [(50, "One TWO"), (51, "one two")]
    for k in range(60):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        rows.append((100 + k, " ".join(copy)))
    rows += [(200 + k, f"{words(rng, 60)} {passage}") for k in range(50)]
    result = jaccard.similar_groups(texts(rows))
    assert sorted(map(tuple, result.collect())) == groups_by_comparing_all(rows)
    left = {r.doc_id for r in jaccard.one_of_each_group(texts(rows), result).collect()}
    assert left == {found[2] for found in groups_by_comparing_all(rows)}


@pytest.mark.parametrize("visitors", [0, 4])
def test_versions_that_drift_apart_in_one_large_cluster(texts, monkeypatch, visitors):
    for name, value in {"CLUSTER_ROWS": 16, "BLOCK_ROWS": 8, "VISITORS": visitors, "HELD_BYTES": 5_000}.items():
        monkeypatch.setattr(jaccard, name, value)
    rng = random.Random(4)
    passage = words(rng, 60)
    rows = []
    for family in range(3):
        text = words(rng, 90).split()
        for version in range(30):
            rows.append((1000 * family + version, f"{' '.join(text)} {passage}"))
            text[rng.randrange(90)] = f"new{rng.random()}"
    rng.shuffle(rows)
    assert sorted(map(tuple, jaccard.similar_groups(texts(rows)).collect())) == groups_by_comparing_all(rows)


def test_common_phrases_bring_no_texts_together(texts, monkeypatch):
    monkeypatch.setattr(jaccard, "LONG_LIST", 4)
    rng = random.Random(5)
    phrases = [words(rng, 5) for _ in range(40)]
    rows = []
    for k in range(120):
        own = words(rng, 100).split()
        rows.append((k, f"{' '.join(own)} {rng.choice(phrases)} {words(rng, 9)} {rng.choice(phrases)}"))
        if k % 10 == 0:  # one near copy, and a group of them on long lists
            rows += [(1000 + 10 * k + n, f"{rows[-1][1]} new{n}") for n in range(1 if k else 9)]
    docs = texts(rows)
    level = np.zeros(1 << jaccard.SLOT_BITS, np.uint8)  # an order in which common n-grams are not the last
    pairs = jaccard.candidate_pairs(jaccard.first_grams(docs, level))
    clusters = jaccard.connected_components(pairs).groupBy("component").count().collect()
    assert max(r["count"] for r in clusters) == 10
    assert sorted(map(tuple, jaccard.similar_groups(docs).collect())) == groups_by_comparing_all(rows)


def test_only_ids_of_members_are_sent_to_all_tasks(texts, monkeypatch):
    sent = []
    monkeypatch.setattr(jaccard, "sized", lambda df, most_rows: sent.append(df.columns) or df)
    rng = random.Random(6)
    rows = [(k, words(rng, 50)) for k in range(3)]
    rows += [(10 + k, f"{text} more") for k, text in rows]
    assert sorted(map(tuple, jaccard.similar_groups(texts(rows)).collect())) == groups_by_comparing_all(rows)
    assert sent == [["doc_id"]]


# ------------------------------------------------------------------ tokens

@given(st.text(alphabet=st.sampled_from(list("ab1'é中 \n\t　 !s")), max_size=80))
@settings(deadline=None, max_examples=300)
def test_parts_join_to_the_tokens_of_the_whole(text):
    own = test_parts_join_to_the_tokens_of_the_whole.encoding
    ids = bpe.encode_tree(text, own.encode_ordinary, leaf=5)
    assert ids == own.encode_ordinary(text)
    assert bpe.decode_tree(ids, own.decode_bytes, leaf=3) == text.encode()


test_parts_join_to_the_tokens_of_the_whole.encoding = bpe.encoding(bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken"))


def test_counts_equal_those_of_the_tokenizers_library(texts):
    rng = random.Random(4)
    long = "".join(rng.choice(["word ", "Äpfel", " 12", "\n\n", "  ", "<|endoftext|>", "中文", "x" * 50]) for _ in range(20_000))
    rows = [(k, t) for k, t in enumerate([*ODD, long, "x" * 100_000, "a <|endoftext|> b"])]
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    expected = [(k, len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in rows]
    vocabulary = tokens.read_vocabulary(f"{TOKENIZERS}/byte_bpe_50k.json")
    assert sorted(map(tuple, texts(rows).select("doc_id", tokens.token_count(*vocabulary)).collect())) == expected


# ------------------------------------------------------------------ shards and mixtures

def test_shards_are_even_whole_and_without_gaps(texts):
    rng = random.Random(5)
    rows = [(k, "copy " * 40) for k in range(700)] + [(k, "x" * rng.randrange(400)) for k in range(700, 2000)] + [(9999, None)]
    placed = shards.shard(texts(rows), 4, cell_rows=100).toPandas()
    assert sorted(placed.doc_id) == [k for k, _ in rows]
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in placed.groupby("shard"))


def test_columns_with_any_name_stay(texts):
    docs = texts([(k, "text") for k in range(9)]).withColumnRenamed("source", "_row").withColumn("_key", F.col("doc_id"))
    placed = shards.shard(docs, 2)
    assert placed.columns == ["doc_id", "text", "_row", "_key", "size", "shard", "slot"]
    assert all(r["_row"] == "s" and r["_key"] == r.doc_id for r in placed.collect())


def test_equal_texts_share_a_shard_where_sizes_allow(texts):
    placed = shards.shard(texts([(k, f"text {k // 4} " * 5) for k in range(4000)]), 4).toPandas()
    assert placed.groupby("text").shard.nunique().max() == 1
    assert shards.shard(texts([]), 4).count() == 0


def test_mixture_is_even_and_keeps_all(texts):
    rows = [(k, "w " * 20) for k in range(2000)] + [(9000, None)]
    docs = texts(rows).withColumn("source", F.when(F.col("doc_id") < 1500, "large").when(F.col("doc_id") < 1900, "middle").when(F.col("doc_id") < 2000, "small"))
    mixed = mixing.mix(docs, most_passes=3).toPandas()
    assert set(mixed.doc_id) == {k for k, _ in rows}
    runs = mixed.groupby("source").size() / docs.toPandas().groupby("source").size()
    assert runs["large"] == 1 and abs(runs["small"] - 3) < 0.1 and 1 < runs["middle"] < 2.2
    smaller = mixing.mix(docs, most_passes=3, budget=20_000)
    assert abs(smaller.agg(F.sum("n_tokens")).first()[0] - 20_000) < 1_500
    assert mixing.mix(docs.limit(0)).count() == 0


def test_exponent_reaches_the_target_entropy(spark):
    totals = spark.createDataFrame([(1000,), (100,), (10,)], "tokens long")
    a = mixing.find_exponent(totals, most_passes=1e9, entropy=0.9)
    p = np.array([1000, 100, 10.0]) ** a
    p /= p.sum()
    assert abs(-(p * np.log(p)).sum() - 0.9) < 1e-3

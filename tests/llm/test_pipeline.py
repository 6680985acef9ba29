"""Each stage of the corpus pipeline on made-up documents with nulls, empty and long texts, ties and repeated rows."""

import os
import random

import pytest

import corpus_pipeline as P
from paydecl.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _verdict string"
STAGES = dict(P.STAGES)


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(500)}" for _ in range(n))


@pytest.fixture
def docs(spark, tmp_path):
    shared = "this line stands in each of several documents"
    rows = [(k, f"{prose(k)}\n{shared}", "en", "a" if k % 3 else None, 9, "mine") for k in range(20)]
    rows += [(20, prose(1) + "\n" + shared, None, "b", None, None), (21, None, "en", "a", None, None), (22, "", None, None, 0, None)]
    rows += [(23, prose(23, 30_000), "en", "b", 9, None), (None, prose(24), "en", "a", 9, None), (5, f"{prose(5)}\n{shared}", "en", "a", 9, "mine")]
    spark.createDataFrame([(k, 1, 0) for k in range(24)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return spark.createDataFrame(rows, SCHEMA), str(tmp_path)


def test_stages(spark, docs):
    table, folder = docs
    kept = STAGES["quality rules"](spark, table, folder)
    assert kept.columns == table.columns and kept.count() == table.count() - 2
    cleaned = STAGES["line dedup"](spark, table, folder)
    assert cleaned.columns == table.columns and cleaned.count() == table.count()
    assert [r.doc_id for r in cleaned.where("text like '%several documents'").collect()] == [20]
    single = STAGES["near copies"](spark, table, folder)
    assert single.columns == table.columns
    ids = [r.doc_id for r in single.collect()]
    assert 20 not in ids and ids.count(5) == 1 and {21, 22, 23, None} <= set(ids) and len(ids) == table.count() - 2
    mixed = STAGES["source mixing"](spark, table, folder)
    assert mixed.columns == table.columns and {r.doc_id for r in mixed.collect()} == {r.doc_id for r in table.collect()}
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = STAGES["BPE encoding"](spark, table, folder).select("doc_id", bpe.decoded(ranks).alias("text")).collect()
    assert sorted((str(r.doc_id), bytes(r.text).decode()) for r in decoded) == sorted((str(r.doc_id), r.text or "") for r in table.collect())


def test_empty_table(spark, docs):
    table, folder = docs
    for _, stage in P.STAGES:
        assert stage(spark, table.limit(0), folder).count() == 0

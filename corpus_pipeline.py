"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept, and the folder with the other
tables. A job that writes each stage's result and reads it again can be resumed after any
stage; `run` chains them in one session.

A null in any column but the text changes nothing, and other columns of any name stay until the
last stage. A null or empty text fails the quality rules; the later stages keep such a document.
Repeated rows stay apart until the near copies, where rows equal in id and text become one. An
empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydecl.llm import bpe, jaccard, lines, mixing, quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled as good are the trusted ones."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    verdict = quality.verdict(quality.log_ratios(docs, trusted))
    return docs.select(F.struct("*").alias("document"), verdict.alias("verdict")).where("verdict.kept").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that at least three of them share."""
    cleaned = lines.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return jaccard.one_of_each_group(docs, jaccard.similar_groups(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture shows them: small sources up to twice, all at least once."""
    return mixing.mix(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the ranks of byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", bpe.encoded(ranks).alias("ids"))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
    return docs

"""One job per corpus operator, over the whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydecl.llm import audit, bpe, chat, jaccard, language, lexical, lines, mixing, perplexity, quality, search, shards, tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model, ["doc_id", held_out.alias("held_out")])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality filter for every document."""
    docs = table(spark, folder, "documents")
    trusted = table(spark, folder, "labels").where("quality = 1")
    ratios = quality.log_ratios(docs, trusted)
    return docs.select("doc_id", quality.verdict(ratios).alias("_v")).select("doc_id", "_v.*")


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of what they decode to.

    `ranks_path` is a .tiktoken file, byte_bpe_50k.tiktoken in TOKENIZER_DIR by default.
    """
    ranks = bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = table(spark, folder, "documents").select("doc_id", bpe.encoded(ranks).alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decoded(ranks).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str, vocabulary_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over `limit` tokens.

    `vocabulary_path` is a byte-level BPE .json file, byte_bpe_50k.json in TOKENIZER_DIR by default.
    """
    vocabulary = tokens.read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.token_count(*vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def formatted_conversations(turns: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Formats conversations into training windows and digests what can be read back from them."""
    vocabulary = tokens.read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return chat.read_back(chat.format_chats(turns.withColumn("tokens", tokens.token_count(*vocabulary))))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return search.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents after lines in three or more of them were dropped."""
    cleaned = lines.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which documents are read so that no source leads by its size alone."""
    mixed = mixing.mix(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "n_tokens", "weight", "pass", "stream_block")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards with nearly equal bytes."""
    placed = shards.shard(table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.similar_groups(table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a bigram model that never saw the held-out seventh."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return perplexity.score(docs, perplexity.train(docs.where(~held_out)), ["doc_id", held_out.alias("held_out")])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))

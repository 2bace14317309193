"""Each text operator applied to its whole table, with digests of its output that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.llm import (
    byte_pair,
    chat_format,
    hard_negatives,
    jaccard_join,
    lexical_search,
    minhash_dedup,
    ngram_model,
    quality_classifier,
    quality_rules,
    source_mixing,
    token_files,
    url_filter,
    vector_search,
)
from ticketledger.llm.tables import written
from ticketledger.session import new_work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(divisor: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(-1))


def encode_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes that they decode to, as digests."""
    path = _vocabulary("byte_bpe_50k.tiktoken")
    encoded = byte_pair.encode_documents(_table(spark, tables, "documents").select("doc_id", "text"), path)
    decoded = byte_pair.decode_documents(encoded, path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out fold."""
    docs, held_out = _table(spark, tables, "documents"), _id_remainder(4) == 2
    labels = _table(spark, tables, "labels").select("doc_id", "quality").where(~held_out)
    model = quality_classifier.train_classifier(docs.join(labels, "doc_id"), "quality", "doc_id", metadata=("n_chars",))
    scored = quality_classifier.score_documents(docs, model, ["doc_id"], metadata=("n_chars",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mix_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized = _table(spark, tables, "documents").select("doc_id", "source", source_mixing.count_words().alias("size"))
    planned = source_mixing.plan_mix(written(sized, "sizes"), "doc_id")
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("finish_times")).alias("taken"), "source")


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Structure measures of every document and the verdict of fixed and adaptive rules."""
    judged = quality_rules.judge_documents(_table(spark, tables, "documents"), ["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def store_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document, written to seekable files and read back."""
    index = token_files.write_token_files(
        _table(spark, tables, "documents"), new_work_dir(spark, "token-files"), _vocabulary("word_bpe_49k.json"), end_id=1
    )
    tokens = token_files.read_tokens(index)
    return tokens.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Digests of all formatted conversations, read back from the formatted text and its loss mask."""
    formatted = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.formatted_text().alias("formatted"), chat_format.learned_text().alias("learned")
    )
    read = formatted.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def group_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share at least 90 % of their three-word runs, directly or through others."""
    return jaccard_join.near_duplicate_groups(_table(spark, tables, "documents"), n=3, percent=90)


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return vector_search.nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each page, by given URL rules and by those mined from their decisions."""
    judged = url_filter.filter_urls(_table(spark, tables, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of those outside the held-out fold."""
    docs, held_out = _table(spark, tables, "documents"), _id_remainder(7) == 2
    model = ngram_model.train_model(docs.where(~held_out).select("text"))
    scored = ngram_model.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def group_by_minhash(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share at least 85 % of their three-word runs, and the one of each group to keep."""
    return minhash_dedup.minhash_groups(_table(spark, tables, "documents"), n=3, percent=85)


def rank_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    return lexical_search.rank_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its five best positives."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)

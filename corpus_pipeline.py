"""From raw documents to token ids: filter, classify, remove near duplicates, mix sources, encode.

Every stage works on what the stage before it kept and is written as a table, so a lost
executor or a failed stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketledger.llm import byte_pair, jaccard_join, quality_classifier, quality_rules, source_mixing
from ticketledger.llm.tables import written

METADATA = ("n_chars",)


def apply_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the fixed rules and their group's adaptive limits."""
    return quality_rules.keep_documents(docs)


def apply_classifier(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier finds good.  It learns from all labelled documents, rejected ones included."""
    labelled = spark.read.parquet(f"{tables}/documents.parquet").join(spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality"), "doc_id")
    model = quality_classifier.train_classifier(labelled, "quality", "doc_id", metadata=METADATA)
    return quality_classifier.keep_documents(docs, model, metadata=METADATA)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs."""
    return jaccard_join.drop_near_duplicates(docs, n=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The sources in proportion to their weights; a document that is taken again is repeated."""
    return source_mixing.mix_documents(docs, "doc_id")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document's token ids in place of its text."""
    return byte_pair.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

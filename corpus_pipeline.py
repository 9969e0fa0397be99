"""From raw documents to training sequences.

Four stages, each working on all that the one before it kept: drop documents of low
quality, drop documents in no certain language, keep one document of each group of near
duplicates, and cut the rest into sequences of equal lengths. `run` writes each stage's
result as Parquet below spark.checkpoint.dir and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import language, length_buckets, quality, simhash, word_ids
from tillflow.sources.warehouse import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose lines are mostly good. Learns from the folder's `labels`."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.good_enough(docs, quality.learn(docs, labels))


def keep_certain_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose language is certain. Learns from their own `lang`."""
    return language.accepted(docs, language.learn(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    return simhash.keep_one(docs)


def cut_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the documents, with power-of-two lengths."""
    return length_buckets.decompose(docs, word_ids.read_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("language", keep_certain_language),
    ("near duplicates", keep_one_of_each),
    ("sequences", cut_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's `documents` and return the sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder), reads `<folder>/<table>.parquet` whole and returns one
small row per document, vector, query or piece. The operators' own modules give the full
results: texts, spans, ids and matrices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    embeddings,
    fill_in_middle,
    hilbert_shards,
    inner_products,
    language,
    length_buckets,
    licences,
    quality,
    sentencepiece_ids,
    simhash,
    token_matrices,
    word_ids,
)
from tillflow.llm.sampling import remainder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A fifth of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 0
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "accepted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document. A quarter of the labels is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = remainder("doc_id", 4) == 2
    scored = quality.score(docs, quality.learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = sentencepiece_ids.read_model()
    return sentencepiece_ids.decode(sentencepiece_ids.encode(_table(spark, folder, "documents"), model), model)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def packed_token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into rows of 2048 token ids."""
    return token_matrices.pack(_table(spark, folder, "documents"), word_ids.read_vocabulary())


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    docs = _table(spark, folder, "documents")
    return licences.scan(docs, licences.learn(docs))


def equal_length_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences whose lengths are powers of two, with a checksum of the ids."""
    pieces = length_buckets.decompose(_table(spark, folder, "documents"), word_ids.read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product, for every fiftieth vector."""
    return inner_products.top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts, form and digests of every document's fill-in-middle text, and of the text restored from it."""
    return fill_in_middle.digests(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards with equal counts, in the order of a curve over language, source and length.

    `size` is what a document takes in a shard: the bytes of its text and eight more."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    assigned = hilbert_shards.assign(sized, ["lang", "source", "n_chars"], 24, "doc_id")
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Each training-data operator applied to the stored tables.

Every function takes a session and the folder of the tables, and returns the
operator's result for all rows with its production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.llm import jaccard, language, licenses, lines, mixing, packing, quality, scoring, search, secrets, simhash
from watchlens.llm.text import whole_text


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """One of n folds, from the CRC-32 of the id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses as boilerplate, and a digest of what stays."""
    kept = lines.drop_shared_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(whole_text(F.col("text")), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in each document: counts of the base kinds and all spans."""
    found = secrets.scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(secrets.span_list(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality.quality_filter(docs, labels)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two of three folds."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    model = language.train(docs.where(~held_out))
    named = language.identify(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", search.to_integers(F.col("embedding")).alias("vector")
    )
    return search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.taken_words(*mixing.mix(_table(spark, tables_dir, "documents")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document's pieces in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize(_table(spark, tables_dir, "documents"), tokenizer)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard.near_duplicates(_table(spark, tables_dir, "documents"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of documents with close ones."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six of seven folds."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = _fold(7) == 2
    scored = scoring.score_texts(_table(spark, tables_dir, "documents"), ~held_out, ranks)
    return scored.withColumn("held_out", held_out)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))

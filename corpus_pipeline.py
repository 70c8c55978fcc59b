"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of the documents table.  ``run`` writes every stage's
result as Parquet under the session's shared folder and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.llm import jaccard, language, lines, mixing, packing
from watchlens.session import store

# Texts whose best language scores lower are in none of the known languages.
MIN_LANGUAGE_SCORE = 0.2


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters go."""
    named = language.identify(docs, language.train(docs))
    kept = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return named.where(kept).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _with_length(lines.drop_shared_lines(docs), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows that share an id one stays.  A document without an id is compared
    under a number made from its text, which comes after all usual ids.
    """
    made = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62))
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("bigint"), made))
    groups = jaccard.near_duplicates(named.select(F.col("_id").alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_id")).distinct()
    row = F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns))
    return named.join(first, "_id", "left_semi").groupBy("_id").agg(row.alias("_row")).select("_row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources as documents; a document comes once for each pass that takes it."""
    _, mixed = mixing.mix(docs)
    return _with_length(mixing.mixed_documents(docs, mixed), docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of a document: its token ids and their place in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs, tokenizer))


STAGES = [
    ("known_language", known_language),
    ("own_lines", own_lines),
    ("one_of_each", one_of_each),
    ("mixed_sources", mixed_sources),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace("_", "-"))
    return docs

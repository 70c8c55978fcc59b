"""Removal of lines that many documents share.

Boilerplate such as menus and notices repeats line by line.  Lines are
compared by a key: the line without white space at its ends and with A-Z in
lower case.  A key of at least ``min_chars`` characters found in at least
``min_docs`` documents stays only in the document with the largest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlens.llm.text import SPACES, lower_ascii, whole_text
from watchlens.session import store


def _lines(text: Column) -> Column:
    return F.split(whole_text(text), "\n")


def _key_hash(line: Column, min_chars: int) -> Column:
    """128-bit hash of a line's key; null where the key is too short to count."""
    key = F.btrim(line, F.lit(SPACES))
    return F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(lower_ascii(key))))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus two counts.

    Adds ``n_lines`` (lines before the removal) and ``n_dropped``.  Every
    other column passes through.  A null text is one empty line and stays
    null; a text that loses all its lines becomes empty.  Rows with one
    ``doc_id`` count as one document, but each loses its own lines only; rows
    without an id keep all their lines.

    Only line hashes and positions are shuffled, counts are combined before
    the shuffle, and each text moves once, to meet the positions it loses.
    """
    hashed = store(
        docs.select(
            F.col("doc_id").alias("_doc"),
            F.xxhash64("text").alias("_text"),
            F.transform(_lines(F.col("text")), lambda x: _key_hash(x, min_chars)).alias("_keys"),
        )
        .where(F.col("_doc").isNotNull() & F.exists("_keys", lambda k: k.isNotNull())),
        "line-hashes",
    )
    shared = (
        hashed.select("_doc", F.explode(F.array_distinct("_keys")).alias("_key"))
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.count_distinct("_doc").alias("_n"), F.max("_doc").alias("_keeper"))
        .where(F.col("_n") >= min_docs)
        .select("_key", "_keeper")
    )
    lost = (
        hashed.select("_doc", "_text", F.posexplode("_keys").alias("_pos", "_key"))
        .where(F.col("_key").isNotNull())
        .join(shared, "_key")
        .where(F.col("_doc") != F.col("_keeper"))
        .groupBy("_doc", "_text")
        .agg(F.collect_set("_pos").alias("_lost"))
    )
    lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lost"))
    return (
        docs.join(lost, (docs["doc_id"] == lost["_doc"]) & (F.xxhash64(docs["text"]) == lost["_text"]), "left")
        .withColumn("n_lines", F.size(lines).cast("bigint"))
        .withColumn("n_dropped", F.coalesce(F.size("_lost"), F.lit(0)).cast("bigint"))
        .withColumn(
            "text",
            F.when(F.col("_lost").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
            ),
        )
        .drop("_doc", "_text", "_lost")
    )

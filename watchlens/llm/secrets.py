"""Credentials in texts, with a ledger of the contents already scanned.

A text is addressed by the SHA-256 of its content.  The ledger, a Parquet
folder partitioned by rule version, holds the findings of every content ever
scanned, so that each run scans only contents that the current rules have not
seen, however many paths or historical versions carry them.  Findings are then
joined back to all paths.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from watchlens.llm.text import whole_text
from watchlens.session import new_work_path

SPAN = "struct<start:int,rank:int,kind:string,end:int>"
FINDINGS = T.StructType([
    T.StructField("blob", T.StringType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("end", T.IntegerType()),
    ]))),
    T.StructField("rules", T.StringType()),
])


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# In the order in which spans with one start are listed.
RULES = (
    # A name, a separator and a value; matches with short values are dropped
    # after matching, since they may cover the start of another candidate.
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),  # access key ids of 18 characters or more
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULE_VERSION = "1"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's leftmost non-overlapping matches, in code points.

    The pieces between matches and the matches themselves alternate, so a
    running sum of their lengths gives every position.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length).alias("hit"),
        F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length
        ).alias("size"),
    )
    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(
        F.filter(parts, lambda p: p["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["hit"]).alias("at"),
            F.when(
                p["size"] >= rule.min_chars,
                F.concat(
                    acc["out"],
                    F.array(
                        F.struct(
                            (acc["at"] + p["gap"]).alias("start"),
                            F.lit(rank).alias("rank"),
                            F.lit(rule.kind).alias("kind"),
                            (acc["at"] + p["gap"] + p["hit"]).alias("end"),
                        )
                    ).cast(f"array<{SPAN}>"),
                ),
            )
            .otherwise(acc["out"])
            .alias("out"),
        ),
        lambda acc: acc["out"],
    )
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings in a text as an array of (start, rank, kind, end), sorted."""
    text = whole_text(text)
    return F.sort_array(F.concat(*[_spans(text, rule, i) for i, rule in enumerate(rules)]))


def _scanned(spark, ledger: str, version: str) -> DataFrame:
    try:
        found = spark.read.schema(FINDINGS).parquet(ledger)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        found = spark.createDataFrame([], FINDINGS)
    return found.where(F.col("rules") == version).select("blob", "spans")


def scan_secrets(
    docs: DataFrame,
    ledger: str | None = None,
    key: str = "doc_id",
    rules: tuple[Rule, ...] = RULES,
    version: str = RULE_VERSION,
) -> DataFrame:
    """``docs`` with ``blob`` (content address) and ``spans`` (its findings).

    ``ledger`` is the ledger's folder; without one the run starts a new ledger
    under the session's shared folder.  ``key`` identifies a path or version.
    Of the rows that carry an unseen content, one with the smallest key is
    scanned.  Null texts count as empty, repeated rows pass through, and rows
    with a null key get the findings of their content like any other.

    A run stopped before its append to the ledger leaves it unchanged; two
    runs that scan a content at once add equal rows, which are merged on read.
    """
    spark = docs.sparkSession
    ledger = ledger or new_work_path(spark, "secret-ledger")
    address = F.sha2(whole_text(F.col("text")), 256)
    chosen = (
        docs.select(address.alias("blob"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_key"))
        .groupBy("blob")
        .agg(F.min("_key").alias("_key"))
        .join(_scanned(spark, ledger, version), "blob", "left_anti")
    )
    texts = docs.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_key"), address.alias("blob"), "text"
    )
    (
        texts.join(chosen, ["_key", "blob"], "left_semi")
        .select("blob", find_spans(F.col("text"), rules).alias("spans"), F.lit(version).alias("rules"))
        .write.mode("append")
        .partitionBy("rules")
        .parquet(ledger)
    )
    found = (
        _scanned(spark, ledger, version)
        .where(F.size("spans") > 0)
        .dropDuplicates(["blob"])
        .withColumnsRenamed({"blob": "_blob", "spans": "_spans"})
    )
    marked = docs.withColumn("blob", address)
    return (
        marked.join(found, marked["blob"] == found["_blob"], "left")
        .withColumn("spans", F.coalesce("_spans", F.array().cast(f"array<{SPAN}>")))
        .drop("_blob", "_spans")
    )


def span_list(spans: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )

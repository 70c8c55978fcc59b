"""Learned quality rules: an ordered decision list over text statistics.

Statistics of each text come from built-in functions alone.  Labelled texts
teach a decision list by sequential covering: a rule grows by adding the
threshold condition with the highest information gain, is pruned on rows held
back from growing, and takes the rows that it covers out of the training set.
The finished list is one ordered conditional expression that Spark evaluates
next to the statistics.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlens.llm.text import SPACE_PATTERN, whole_text
from watchlens.session import store

# Most labelled rows that a list is learned from: those with the smallest
# hashed ids.  They are collected as a few numbers each.
MAX_LABELLED = 20_000
# Candidate thresholds for each statistic: the cuts between so many quantiles.
CUTS = 24
# A rule must reach this share of low-quality rows among those it covers, both
# where it grew and on the rows held back.
MIN_PRECISION = 0.95
MAX_RULES = 12
MAX_CONDITIONS = 4


def _repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are sorted by hash and position, so equal windows are neighbours;
    the start positions of those with an equal neighbour are sorted again and
    the words that they cover counted once each.
    """
    n = F.size(words)
    windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
        )
    )

    def starts(w: Column) -> Column:
        equal = lambda i, j: F.get(w, j)["h"].eqNullSafe(F.get(w, i)["h"])
        return F.sort_array(
            F.transform(
                F.filter(w, lambda x, i: equal(i, i + 1) | ((i > 0) & equal(i, F.greatest(i - 1, F.lit(0))))),
                lambda x: x["i"],
            )
        )

    # Each step passes its array on as a lambda's argument, so it is made once.
    covered = lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))),
        F.lit(0),
        lambda a, x: a + x,
    )
    passed = F.transform(F.array(windows), starts)
    return F.when(n < 4, F.lit(0)).otherwise(F.get(F.transform(passed, covered), 0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts for each text; a null text counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words within three-word windows that
    occur at least twice; ``n_distinct_words``.
    """
    text = whole_text(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, SPACE_PATTERN), lambda w: w != "")
    counts = F.transform(
        F.array(words),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _repeated_window_words(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"),
        ),
    )
    return (
        docs.withColumn("_counts", F.get(counts, 0))
        .withColumn("n_symbols", F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"))
        .withColumn("n_dup_lines", F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), 0).cast("bigint"))
        .withColumns({
            c: F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words", "n_distinct_words")
        })
        .drop("_counts")
    )


def base_failed() -> Column:
    """Texts under 50 words, or with over half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _features() -> dict[str, Column]:
    """What conditions test: rates that do not depend on a text's length, and its length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words,
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    mask = np.ones(n, dtype=bool)
    for condition in rule:
        mask &= condition.holds(table)
    return mask


def _grow(table: dict[str, np.ndarray], low: np.ndarray, left: np.ndarray, candidates: list[Condition]) -> Rule:
    """Add conditions by FOIL's information gain until only low-quality rows are covered."""
    rule: Rule = ()
    mask = left.copy()
    while len(rule) < MAX_CONDITIONS and (mask & ~low).any():
        hits, total = (mask & low).sum(), mask.sum()
        best, chosen = 0.0, None
        for condition in candidates:
            covered = mask & condition.holds(table)
            p, n = (covered & low).sum(), covered.sum()
            if p:
                gain = p * (math.log2(p / n) - math.log2(hits / total))
                if gain > best:
                    best, chosen = gain, condition
        if chosen is None:
            break
        rule, mask = (*rule, chosen), mask & chosen.holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], low: np.ndarray, left: np.ndarray) -> Rule:
    """The leading part of the rule that does best on the rows held back."""

    def worth(part: Rule) -> float:
        covered = left & _covers(part, table, len(low))
        p, n = (covered & low).sum(), covered.sum()
        return (2 * p - n) / n if n else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(rows: list[tuple[float, ...]], names: list[str]) -> list[Rule]:
    """An ordered list of rules for low quality.

    ``rows`` hold the statistics in the order of ``names``, then the label (1
    for good).  Every third row prunes and the others grow.  Without rows of
    both labels the list is empty.
    """
    if not rows:
        return []
    data = np.array(rows, dtype=float)
    table = {name: data[:, i] for i, name in enumerate(names)}
    low = data[:, -1] < 0.5
    held = np.arange(len(low)) % 3 == 2
    candidates = [
        Condition(name, above, float(cut))
        for name in names
        for cut in np.unique(np.quantile(table[name], np.linspace(0, 1, CUTS + 1)[:-1]))
        for above in (True, False)
    ]
    left, rules = np.ones(len(low), dtype=bool), []
    while len(rules) < MAX_RULES and (left & low & ~held).any() and (left & ~low).any():
        rule = _grow(table, low, left & ~held, candidates)
        rule = _prune(rule, table, low, left & held)
        covered = left & _covers(rule, table, len(low))
        precision = [
            (covered & low & part).sum() / max((covered & part).sum(), 1) for part in (held, ~held)
        ]
        if not rule or min(precision) < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The list as one conditional expression: false where a rule holds, else true."""
    features, result = _features(), None
    for rule in rules:
        condition = F.lit(True)
        for part in rule:
            condition = condition & part.column(features)
        result = F.when(condition, False) if result is None else result.when(condition, False)
    return F.lit(True) if result is None else result.otherwise(True)


def quality_filter(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs``'s ids with their statistics, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 low); rows where
    either is null do not teach, and neither do texts that fail the base rule.
    With no usable labels only the base rule decides.
    """
    stats = store(
        text_statistics(docs.select("doc_id", "text")).drop("text").withColumn("base_failed", base_failed()),
        "text-statistics",
    )
    names = list(_features())
    chosen = (
        labels.where(F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").cast("double").alias("_quality"))
        .join(stats.where(~F.col("base_failed")), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
        .select(*[c.alias(n) for n, c in _features().items()], "_quality")
    )
    rules = learn_rules([tuple(row) for row in chosen.collect()], names)
    return stats.withColumn("kept", ~F.col("base_failed") & verdict(rules))

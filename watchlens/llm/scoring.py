"""Scores of texts under a language model trained on the corpus itself.

Tokens of the model are the corpus's most frequent words and, for all other
words, subword ids of a given tokenizer.  Each text is read in windows that
overlap, so that every token has a context and is scored once.  A word's
probability is interpolated between attention, its count in the corpus, since a
network of this size cannot learn rare words that the corpus still counts, and
its count so far in the text, which reaches back beyond a window.
Beside the model's score stands that of add-one smoothed word counts alone.

Word counts cover all training texts, and the network trains on all windows of
all training texts.  A short start on few windows tells its distributions apart;
from there every task takes gradient steps on its own texts, and the mean of
their moves, weighted by tokens, becomes the model.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlens.llm import attention
from watchlens.llm.attention import CONTEXT, WINDOW, Model
from watchlens.llm.subwords import WordEncoder, flatten
from watchlens.llm.words import find_words, hash_words, lower_words, slices
from watchlens.session import store

END = 1  # stands for the end of a text among the words' hashes
# Words whose counts are sent to every task; the counts of others are joined.
FREQUENT = 200_000
# Of these, the most frequent are tokens of the model, if they occur often enough to learn from.
WORD_TYPES = 16_000
MIN_COUNT = 20
# Windows that training starts with before all texts follow, from the texts with the smallest hashed ids.
TRAINING_WINDOWS = 16_384
SCORED_AT_ONCE = 256
LEARNED_AT_ONCE = 1024  # windows of one gradient step
# Token types whose sums travel in one batch.
TYPES_AT_ONCE = 4096
# What attention weighs in the probability of a word; the rest is the word's count.
ATTENTION_SHARE = 0.5
# What a text's own earlier words weigh once they are many, and how many make half of that.
REPEAT_SHARE = 0.2
REPEAT_WORDS = 20
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def ranks_encoder(path: str) -> WordEncoder:
    """Subword ids from a file of byte-pair ranks, one encoder for each worker process."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return WordEncoder(lambda words: flatten([encoding.encode_ordinary(" " + w) for w in words]))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``count`` over all texts; each text adds one end.  A-Z count as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.concatenate([np.zeros(0, np.uint64), *(hash_words(find_words(p.column(0))) for p in slices(batch, "text"))])
            codes, distinct = pd.factorize(hashes)
            counts = np.append(np.bincount(codes, minlength=len(distinct)), len(batch))
            words = np.append(distinct.view(np.int64), END)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts.astype(np.int64))], ["word", "count"])

    partial = docs.select("text").mapInArrow(count, "word bigint, count bigint")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


class Lexicon(NamedTuple):
    """Frequent words' hashes in order, their counts, and their numbers as tokens (-1: spelled in subwords)."""

    words: np.ndarray
    counts: np.ndarray
    types: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        codes, distinct = pd.factorize(hashes)  # most words repeat, and a search costs more than a code
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return at[codes], (self.words[at] == distinct)[codes]


def lexicon(counts: DataFrame) -> Lexicon:
    top = counts.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()
    words, number = top.column("word").to_numpy(), top.column("count").to_numpy()
    types = np.where((np.arange(len(words)) < WORD_TYPES) & (number >= MIN_COUNT), np.arange(len(words)), -1)
    order = np.argsort(words)
    return Lexicon(words[order], number[order], types[order])


def _tokens(texts: pa.Array, words: Lexicon, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token codes of all texts, the edges of each word in them, the words' hashes and the edges of each text in these.

    A code below WORD_TYPES is a frequent word, others are subword ids on top of it.
    """
    found = lower_words(find_words(texts))
    hashes = hash_words(found).view(np.int64)
    at, known = words.find(hashes)
    own = known & (words.types[at] >= 0) if len(words.words) else known
    spelled = np.flatnonzero(~own)
    ids, ends = ranks_encoder(path).spell(found, spelled)
    sizes = np.ones(len(hashes), dtype=np.int64)
    sizes[spelled] = np.diff(ends)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.empty(edges[-1], dtype=np.int64)
    is_word = np.repeat(own, sizes)
    codes[is_word] = words.types[at[own]] if own.any() else 0
    codes[~is_word] = ids.astype(np.int64) + WORD_TYPES
    return codes, edges, hashes, found.first


def windows_of(codes: np.ndarray, edges: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over each text and its end.

    Returns the windows (context, then the tokens to score), which of those
    tokens are real, and the text of each window.  Before a text stand ends.
    """
    sizes = np.diff(edges) + 1
    number = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), number)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * WINDOW
    place = first[:, None] + np.arange(-CONTEXT - 1, WINDOW)[None, :]
    inside = (place >= 0) & (place < sizes[text][:, None] - 1)
    at = np.where(inside, edges[:-1][text][:, None] + place, len(codes))
    return np.append(codes, end)[at], (place < sizes[text][:, None])[:, CONTEXT + 1:], text


def ends_among_words(first: np.ndarray) -> np.ndarray:
    """True at each text's end in a list of all texts' words and ends; ``first`` holds the texts' edges in the words."""
    mask = np.zeros(first[-1] + len(first) - 1, dtype=bool)
    mask[first[1:] + np.arange(len(first) - 1)] = True
    return mask


def log_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """log10 of the sum of two numbers, given as log10."""
    return np.maximum(a, b) + np.log10(1 + 10.0 ** -np.abs(a - b))


def earlier_copies(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each word occurs before its place in its own text."""
    codes, distinct = pd.factorize(hashes)
    key = text * max(len(distinct), 1) + codes
    order = np.argsort(key, kind="stable")
    new = np.append(True, np.diff(key[order]) != 0)[:len(key)]
    place = np.arange(len(key))
    out = np.empty(len(key), dtype=np.int64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


class Scorer(NamedTuple):
    """A trained model and what maps token codes to its types.

    Subwords that no training text held share one type evenly.
    """

    words: Lexicon
    path: str
    types: np.ndarray
    share: np.ndarray
    model: Model

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each word and, after a text's words, of its end; hashes and edges of the words."""
        codes, edges, hashes, first = _tokens(texts, self.words, self.path)
        end = len(self.types) - 1
        windows, real, _ = windows_of(codes, edges[first], end)
        scored = [np.zeros(0)]
        for i in range(0, len(windows), SCORED_AT_ONCE):
            part = windows[i:i + SCORED_AT_ONCE]
            logs = self.model.log_probabilities(self.types[part]) + self.share[part[:, CONTEXT + 1:]]
            scored.append(logs[real[i:i + SCORED_AT_ONCE]].astype(float))
        # Every text has one end more than it has tokens of words.
        starts = np.empty(len(hashes) + len(texts), dtype=np.int64)
        is_end = ends_among_words(first)
        starts[~is_end] = edges[:-1] + np.repeat(np.arange(len(texts)), np.diff(first))
        starts[is_end] = edges[first[1:]] + np.arange(len(texts))
        return np.add.reduceat(np.concatenate(scored), starts) if len(starts) else np.zeros(0), hashes, first


def _types(n_words: int, subwords: int, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token code's type, and log10 of its share of the type.

    Types are frequent words, the subwords ``seen``, all other subwords together, and the end.
    """
    other = n_words + len(seen)
    types = np.full(WORD_TYPES + subwords + 1, other)
    types[:n_words], types[seen], types[-1] = np.arange(n_words), n_words + np.arange(len(seen)), other + 1
    share = np.zeros(len(types), dtype=np.float32)
    share[types == other] = -np.log10(max(subwords - len(seen), 1))
    return types, share


def _touched(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of ``sums`` that are not zero, with their numbers."""
    touched = np.flatnonzero(sums.any(1))
    for i in range(0, len(touched), TYPES_AT_ONCE):
        rows = touched[i:i + TYPES_AT_ONCE]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array([r.tobytes() for r in sums[rows]], pa.binary())], ["type", "sums"])


def _all_lessons(docs: DataFrame, scorer: Scorer) -> np.ndarray:
    """What all windows of all ``docs`` teach the scorer's model: every task learns from its own texts, and their lessons add up."""
    shape = attention.Lesson.shape(scorer.model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lesson = attention.Lesson(scorer.model)
        for batch in batches:
            for part in slices(batch, "text"):
                codes, edges, _, first = _tokens(part.column(0), scorer.words, scorer.path)
                windows, real, _ = windows_of(codes, edges[first], len(scorer.types) - 1)
                for i in range(0, len(windows), LEARNED_AT_ONCE):
                    lesson.read(scorer.types[windows[i:i + LEARNED_AT_ONCE]], real[i:i + LEARNED_AT_ONCE])
        if lesson.tokens:
            yield from _touched(lesson.total())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.float32)
        for batch in batches:
            for row, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[row] += np.frombuffer(values.as_buffer(), np.float32)
        yield from _touched(sums)

    schema = "type bigint, sums binary"
    table = docs.select("text").mapInArrow(learn, schema).repartition("type").mapInArrow(add, schema).toArrow()
    sums = np.zeros(shape, np.float32)
    for batch in table.to_batches():
        for row, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[row] = np.frombuffer(values.as_buffer(), np.float32)
    return sums


def train_scorer(docs: DataFrame, counts: DataFrame, path: str) -> Scorer:
    """Train on ``docs`` (``doc_id``, ``text``), whose word counts are ``counts``."""
    words = lexicon(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, edges, _, first = _tokens(part.column(0), words, path)
                windows, real, text = windows_of(codes, edges[first], -1)
                # Of each text, up to four windows spread over its length.
                n = np.bincount(text, minlength=len(part))
                turn = np.arange(len(text)) - (np.cumsum(n) - n)[text]
                chosen = (turn * 4 // n[text] != (turn - 1) * 4 // n[text]) | (n[text] <= 4)
                rows = np.concatenate([windows[chosen], real[chosen].astype(np.int64)], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.int64()))], ["window"])

    picked = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_WINDOWS // 4)
    # Ids of a bounded number of texts: small enough for every executor.
    texts = docs.join(F.broadcast(picked), "doc_id", "left_semi").select("text")
    table = texts.mapInArrow(cut, "window array<bigint>").toArrow().column("window").combine_chunks()
    span = CONTEXT + 1 + WINDOW
    rows = table.flatten().to_numpy().reshape(-1, span + WINDOW)
    rows = rows[np.lexsort(rows.T[::-1])]  # the same order however tasks end
    windows, real = rows[:, :span], rows[:, span:].astype(bool)

    n_words = int((words.types >= 0).sum())
    subwords = sum(1 for _ in open(path, "rb"))
    types, share = _types(n_words, subwords, np.unique(windows[windows >= WORD_TYPES]))
    end = types[-1]
    windows = types[windows]  # -1, the end, is the last entry
    scored = np.bincount(windows[:, CONTEXT + 1:][real], minlength=end + 1).astype(float)
    # Frequent words count as in the whole corpus, the rest as in the windows.
    corpus = np.zeros(n_words)
    corpus[words.types[words.types >= 0]] = words.counts[words.types >= 0]
    scored[:n_words] = corpus * scored[:n_words].sum() / max(corpus.sum(), 1)
    model = Model(scored)
    if len(windows):
        attention.train(model, windows, real)
    # While the model learns from all texts, every subword has a type of its own.
    codes = np.concatenate([np.arange(n_words), WORD_TYPES + np.arange(subwords)])
    model.set_types(np.concatenate([types[codes], [end - 1, end]]))
    types, share = _types(n_words, subwords, codes[n_words:])
    end = types[-1]
    total = _all_lessons(docs, Scorer(words, path, types, share, model))
    # Now the subwords that no text held share one type.
    seen = np.flatnonzero(total[n_words:end - 1].any(1))
    kept = np.concatenate([np.arange(n_words), n_words + seen, [end - 1, end]])
    types, share = _types(n_words, subwords, WORD_TYPES + seen)
    model.set_types(kept)
    model.learn_all(total[np.concatenate([kept, np.arange(end + 1, len(total))])])
    return Scorer(words, path, types, share, model)


def score_texts(docs: DataFrame, learns: Column, path: str) -> DataFrame:
    """Score all ``docs`` (``doc_id``, ``text``), learning from the rows where ``learns`` holds.

    ``path`` is a file of byte-pair ranks.  Adds ``n_tokens`` (words and one
    end), ``n_known`` (those that occur in training texts), ``train_tokens``,
    ``base_score`` (log10, add-one smoothed word counts) and ``score`` (log10
    probability under the model).  Words of no training text count as one
    word, as they do in the base score.  Null and empty texts have the end alone.
    Without training texts every word is unknown and the model is untrained.
    """
    training = docs.where(learns).select("doc_id", "text")
    counts = store(word_counts(training), "word-counts")
    total, distinct = counts.select(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == END).select("count").first()
    end_count = ends[0] if ends else 0
    scorer = train_scorer(training, counts, path)
    unit = float(np.log10(total + distinct + 1))
    own, rest = float(np.log10(ATTENTION_SHARE)), float(np.log10(1 - ATTENTION_SHARE))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in slices(batch, "text"):
                attended, hashes, first = scorer.score(part.column(at))
                place, known = scorer.words.find(hashes)
                text = np.repeat(np.arange(len(part)), np.diff(first))
                logs = np.log10(scorer.words.counts[place[known]] + 1.0)
                is_end = ends_among_words(first)
                tokens = np.diff(first) + 1
                mixed, ends = attended[~is_end] + own, attended[is_end] + own
                # Of n words so far, those equal to this one weigh against all other evidence.
                before, copies = np.arange(len(text)) - first[text], earlier_copies(hashes, text)
                again = np.flatnonzero(copies)
                others = REPEAT_WORDS + (1 - REPEAT_SHARE) * before
                mixed[again] = log_sum(mixed[again], np.log10(REPEAT_SHARE * copies[again] / others[again]))
                # A word that is not known counts as unseen at first: all such words share one count.
                mixed = log_sum(mixed, np.full(len(mixed), rest - unit))
                mixed[known] = log_sum(mixed[known], np.log10(scorer.words.counts[place[known]]) - unit + rest)
                if end_count:
                    ends = log_sum(ends, np.log10(end_count + 1) - unit + rest)
                scores = ends + np.log10(1 - REPEAT_SHARE * (tokens - 1) / (tokens - 1 + REPEAT_WORDS))
                scores += np.bincount(text, mixed + np.log10(others / (before + REPEAT_WORDS)), len(part))
                base = np.bincount(text[known], logs, len(part)) + np.log10(end_count + 1) - tokens * unit
                found = np.bincount(text[known], minlength=len(part)) + (end_count > 0)
                rare = np.concatenate([[0], np.cumsum(np.bincount(text[~known], minlength=len(part)))]).astype(np.int32)
                columns = [pa.array(tokens), pa.array(found.astype(np.int64)), pa.array(base), pa.array(scores),
                           pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~known])),
                           pa.ListArray.from_arrays(pa.array(rare), pa.array(mixed[~known]))]
                kept = [c for i, c in enumerate(part.columns) if i != at]
                names = [n for i, n in enumerate(part.schema.names) if i != at]
                yield pa.RecordBatch.from_arrays([*kept, *columns], [*names, "n_tokens", "n_known", "base_score", "score", "_rare", "_attended"])

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, _rare array<bigint>, _attended array<double>"
    scored = store(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()),
        "scores",
    )
    # A rare word's score so far is that of an unseen one; its count adds the rest.
    counted = F.log10(F.col("count") + 1)
    gap = F.log10("count") - unit + rest - F.col("attended")
    gain = F.greatest(gap, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(gap)))
    rare = (
        scored.select("_row", F.explode(F.arrays_zip(F.col("_rare").alias("word"), F.col("_attended").alias("attended"))).alias("r"))
        .select("_row", "r.word", "r.attended").join(counts, "word").groupBy("_row")
        .agg(F.count("*").alias("_n"), F.sum(counted).alias("_log"), F.sum(gain).alias("_gain"))
    )
    return scored.join(rare, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_n", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_log", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_gain", F.lit(0.0))).alias("score"),
    )

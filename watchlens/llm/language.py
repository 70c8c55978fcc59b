"""Language identification with string kernels.

Two texts are as alike as the byte n-grams of one to four bytes present in
both (a blended spectrum kernel on presence, normalized by both sizes).  Labelled
texts give landmarks, whose kernel values describe any text (Nyström's
approximation), and one ridge regression for each language on top.  Texts are
scored in batches by matrix products.  A long text holds nearly every n-gram of
any language, so it is scored in pieces, whose mean by letters counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchlens.llm.words import text_bytes

UNDETERMINED = "und"
# n-grams are hashed to so many presence bits.
BITS = 8192
# Bytes of the longest piece of a text that has presence bits of its own.
PIECE = 4096
# The model learns from a piece of at most so many texts of each language, those
# with the smallest hashed ids, and of about so many texts in all.
TEXTS_EACH, TEXTS = 300, 60_000
LANDMARKS_EACH, LANDMARKS = 32, 6_400
RIDGE = 1e-3
# Pieces scored in one matrix product.
ROWS = 256

# Letters keep their bytes, A-Z as a-z; every other ASCII byte counts as a space.
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_PRIMES = np.array([2654435761, 2246822519, 3266489917, 668265263], dtype=np.uint32)


class Pieces(NamedTuple):
    """Pieces of texts: byte positions in ``data``, the text of each, and its number of letters' bytes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    letters: np.ndarray


def cut(texts: pa.Array) -> Pieces:
    """Every text in the fewest even pieces of at most PIECE bytes."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    n = np.maximum(-(-sizes // PIECE), 1)
    text = np.repeat(np.arange(len(texts)), n)
    turn = np.arange(len(text)) - (np.cumsum(n) - n)[text]
    start, end = (offsets[text] + (turn + i) * sizes[text] // n[text] for i in (0, 1))
    letters = np.append(0, np.cumsum(_FOLD[data] != 32))
    return Pieces(data, start, end, text, letters[end] - letters[start])


def presence(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 for each piece: which hashed n-grams it holds."""
    out = np.zeros((len(starts), BITS), dtype=np.float32)
    for row, start, end in zip(out, starts, ends):
        gram = folded = _FOLD[data[start:end]]
        row[(gram * _PRIMES[0]) >> np.uint32(19)] = 1
        for n in range(1, min(4, len(folded))):
            gram = gram[:-1] * np.uint32(257) + folded[n:]
            row[((gram ^ (gram >> np.uint32(15))) * _PRIMES[n]) >> np.uint32(19)] = 1
    return out


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both sizes."""
    sizes = np.sqrt(np.maximum(a.sum(1), 1))[:, None] * np.sqrt(np.maximum(b.sum(1), 1))[None, :]
    return (a @ b.T) / sizes


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A row for each text: the mean of its pieces' scores, by their letters."""
        pieces, out = cut(texts), np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(pieces.text), ROWS):
            own = slice(i, i + ROWS)
            rows = presence(pieces.data, pieces.start[own], pieces.end[own])
            np.add.at(out, pieces.text[own], _kernel(rows, self.landmarks) @ self.weights * pieces.letters[own, None])
        return out / np.maximum(np.bincount(pieces.text, pieces.letters, len(texts)), 1)[:, None]


def fit(rows: np.ndarray, labels: list[str]) -> Model:
    """Kernel ridge regression, one language against the rest, on landmark features."""
    languages = sorted(set(labels))
    labels_at = np.array([languages.index(x) for x in labels])
    each = min(LANDMARKS_EACH, max(1, LANDMARKS // len(languages)))
    chosen = np.concatenate([np.flatnonzero(labels_at == i)[:each] for i in range(len(languages))])
    landmarks = rows[chosen]
    # Among landmarks the kernel's inverse square root makes features whose
    # inner products approximate the kernel.
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = _kernel(rows, landmarks) @ whiten
    targets = np.eye(len(languages))[labels_at]
    weight = 1 / np.bincount(labels_at)[labels_at]  # every language counts alike
    gram = (features * weight[:, None]).T @ features + RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, (features * weight[:, None]).T @ targets)
    return Model(languages, landmarks, (whiten @ solved).astype(np.float32))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The presence bits of each text's piece with the most letters."""
    for batch in batches:
        for i in range(0, len(batch), ROWS):
            part = batch.slice(i, ROWS)
            pieces = cut(part.column(1))
            order = np.lexsort((-pieces.letters, pieces.text))
            best = order[np.unique(pieces.text, return_index=True)[1]]
            bits = np.packbits(presence(pieces.data, pieces.start[best], pieces.end[best]).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([b.tobytes() for b in bits])], ["lang", "bits"])


def train(labelled: DataFrame) -> Model | None:
    """A model from rows with ``doc_id``, ``text`` and ``lang``; None without usable rows.

    Only the chosen texts' presence bits, 1 kB each, reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    each = min(TEXTS_EACH, max(1, TEXTS // max(usable.select("lang").distinct().count(), 1)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.col("doc_id")), "doc_id")
    ids = (
        usable.select("doc_id", "lang")
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= each)
        .select("doc_id", "lang")
    )
    # About TEXTS ids at most: small enough for every executor.
    chosen = usable.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"], "left_semi")
    rows = sorted(
        (r["lang"], bytes(r["bits"])) for r in chosen.select("lang", "text").mapInArrow(_packed, "lang string, bits binary").collect()
    )
    if not rows:
        return None
    bits = np.unpackbits(np.frombuffer(b"".join(r[1] for r in rows), dtype=np.uint8)).reshape(len(rows), BITS)
    return fit(bits.astype(np.float32), [r[0] for r in rows])


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from 0 to 1, from the text alone.

    Texts that are null or without letters, and all texts if there is no
    model, are ``und`` with score 0.  Ties go to the first language by name.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for i in range(0, len(batch), ROWS):
                part = batch.slice(i, ROWS)
                letters = pc.fill_null(pc.match_substring_regex(part.column(at), r"\p{L}"), False)
                known = np.array(letters.to_pylist(), dtype=bool) & (model is not None)
                names, best = np.full(len(part), UNDETERMINED, dtype=object), np.zeros(len(part))
                if known.any():
                    scores = model.scores(part.column(at).filter(pa.array(known)))
                    names[known] = np.array(model.languages, dtype=object)[scores.argmax(1)]
                    best[known] = np.clip(scores.max(1), 0, 1)
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(best)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(predict, schema)

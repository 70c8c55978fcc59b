"""Stages from documents to training sequences on rows with repeated and missing ids."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _rows(texts):
    return [(i, text, "en", "a", len(text)) for i, text in texts]


def test_one_row_of_each_group_stays_and_missing_ids_do_not_matter(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "xyz")
    docs = spark.createDataFrame(_rows([(1, one), (1, one), (2, one), (3, two), (None, two), (None, three), (None, three)]), COLUMNS)
    got = corpus_pipeline.one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(1, one), (3, two), (None, three)])


def test_sequences_hold_the_tokens_of_every_text(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["the first pass", "another pass over the same document"]
    docs = spark.createDataFrame(_rows([(5, text) for text in texts]), COLUMNS)
    rows = corpus_pipeline.training_sequences(spark, docs, "").collect()
    expected = [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == sorted(expected)

"""Top-k search against brute force, languages on held-out texts, licences and language-model scores."""

from __future__ import annotations

import math
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchlens.llm import attention, language, licenses, scoring, search

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    data = [(i, random.normal(0, 1, 12).round(1).tolist()) for i in range(300)]
    data += [(300 + i, data[7][1]) for i in range(8)]
    odd = [(400, None), (401, [None] * 12), (402, [math.nan] * 12), (403, [math.inf] * 12)]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>").select(
        "vec_id", search.to_integers(F.col("embedding")).alias("vector")
    )
    got = search.top_k(table, table.where("vec_id % 50 = 0")).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in data}
    expected = []
    for q in range(0, 308, 50):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)]
    assert sorted(tuple(r) for r in got) == expected


def test_repeated_rows_take_one_place_among_the_best(spark):
    rows = [(0, [1])] + [(1, [9])] * 20 + [(i, [10 - i]) for i in range(2, 8)] * 2
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(2)
    got = search.top_k(table, table.where("vec_id = 0")).collect()
    assert sorted(tuple(r) for r in got) == [(0, i, i, 10 - i) for i in range(1, 6)]


def test_long_texts_with_many_words_keep_their_language(spark):
    random = np.random.default_rng(6)

    def text(letters, n):  # made-up words of a language that prefers some letters
        share = np.where(np.isin(list("abcdefghijklmnopqrstuvwxyz"), list(letters)), 4.0, 1.0)
        drawn = random.choice(list("abcdefghijklmnopqrstuvwxyz "), n, p=np.append(share, 12) / (share.sum() + 12))
        return "".join(drawn)

    kinds = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}
    rows = [(i, text(kinds[lang], 600), lang) for i, lang in enumerate(list(kinds) * 40)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    long = [(i, text(kinds[lang], 600_000), lang) for i, lang in enumerate(kinds)]
    found = language.identify(spark.createDataFrame(long, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.5 for r in found)


def test_every_labelled_language_can_be_predicted(spark):
    rows = [(i, f"word{chr(0x4E00 + i)}", f"l{i}") for i in range(230)]
    assert len(language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages) == 230


@pytest.mark.parametrize("text, names", [
    (licenses.GPL.replace("version 3", "version 2"), ["GPL-2.0"]),
    (licenses.GPL.replace("General", "Affero General"), ["AGPL-3.0"]),
    (licenses.GPL.replace("program", "library").replace("General", "Lesser General").replace("version 3", "version 2.1"), ["LGPL-2.1"]),
    (licenses.GPL.replace("version 3", "version 7"), []),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public\n"
     "License version 2 as published by the Free Software Foundation.", ["GPL-2.0"]),
    ("                                 Apache License\n                           Version 2.0, January 2004\n"
     "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", ["Apache-2.0"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.",
     ["GPL-3.0"]),
    ("# SPDX-License-Identifier: MIT", ["MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 OR Apache-2.0", ["GPL-2.0", "Apache-2.0"]),
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("Distributed under the MIT License", ["MIT"]),
    ("It is released under the terms of the GNU Lesser General Public License v3.", ["LGPL-3.0"]),
    ("Released under GPLv2.", ["GPL-2.0"]),
    ("Available under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    ("Distributed under the 3-clause BSD license.", ["BSD"]),
])
def test_licences_and_versions_are_told_apart(text, names):
    assert [f[0] for f in licenses.find_notices(text)] == names


@pytest.mark.parametrize("name, n", [("Apache-2.0", 3), ("MIT", 3), ("GPL-3.0", 4)])
def test_notices_are_found_in_place(name, n):
    own = [text for license_name, text in licenses.NOTICES if license_name == name]
    assert len(own) == n
    for notice in own:
        text = "Some words before.\n" + notice + "\nAnd some after it."
        found = licenses.find_notices(text)
        assert name in [f[0] for f in found]
        assert all(text[f[1]:f[2]].strip() for f in found)


def test_many_cues_take_little_time():
    start = time.process_time()
    assert licenses.find_notices("license\n" * 800) == []
    assert time.process_time() - start < 1


def test_prose_on_licences_is_no_notice():
    for text in (
        "The event was covered by MIT Technology Review.",
        "Funding was provided by MIT and others. Data provided by ISC.",
        "This file is not licensed under the MIT License.",
    ):
        assert licenses.find_notices(text) == []
    assert licenses.find_notices("The licence of the driver had expired.\nNo permission was asked.") == []
    assert licenses.find_notices("") == []


def test_model_learns_from_texts_outside_its_first_sample(spark, monkeypatch):
    monkeypatch.setattr(scoring, "TRAINING_WINDOWS", 4)  # one text
    rows = [(i, f"rare{chr(97 + i)}{'xyz'[i % 3]} " * 3) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scorer = scoring.train_scorer(docs, scoring.word_counts(docs), RANKS)
    codes = scoring._tokens(docs.toArrow().column("text").combine_chunks(), scorer.words, RANKS)[0]
    tokens, counts = np.unique(codes, return_counts=True)
    known = scorer.model.unigram[scorer.types]
    assert known[tokens] / known.min() == pytest.approx(2 * counts + 1, rel=1e-3)


def test_network_trains_on_texts_outside_its_start(spark, monkeypatch):
    monkeypatch.setattr(scoring, "TRAINING_WINDOWS", 4)  # one text
    started, train = {}, attention.train

    def keep_start(model, *args, **options):
        losses = train(model, *args, **options)
        started.update({name: w.copy() for name, w in model.weights.items()})
        return losses

    monkeypatch.setattr(attention, "train", keep_start)
    docs = spark.createDataFrame([(i, f"made up{i} text{i % 3} " * 30) for i in range(20)], "doc_id long, text string")
    weights = scoring.train_scorer(docs, scoring.word_counts(docs), RANKS).model.weights
    for name in ("query", "key", "value", "out", "place"):
        assert np.isfinite(weights[name]).all() and not np.array_equal(weights[name], started[name])


def test_lessons_of_all_parts_make_new_windows_likelier():
    random = np.random.default_rng(6)
    # Each token is mostly followed by the next number.
    steps = np.where(random.random((400, attention.CONTEXT + 1 + attention.WINDOW)) < 0.9, 1, 7)
    windows, real = np.cumsum(steps, axis=1) % 50, np.ones((400, attention.WINDOW), dtype=bool)
    model = attention.Model(np.ones(50))
    attention.train(model, windows[:20], real[:20], steps=20)
    before, total = model.log_probabilities(windows[300:]).mean(), 0
    for part in np.array_split(np.arange(300), 3):
        lesson = attention.Lesson(model)
        lesson.read(windows[part], real[part])
        total = total + lesson.total()
    model.learn_all(total)
    assert total[:50, :attention.MIXTURES].sum() == pytest.approx(300 * attention.WINDOW, rel=1e-4)
    assert model.log_probabilities(windows[300:]).mean() > before


def test_row_sums_of_rare_and_frequent_ids():
    random = np.random.default_rng(8)
    ids, values = random.integers(0, 40, 900) // random.integers(1, 30, 900), random.random((900, 3)).astype(np.float32)
    rows, sums = attention._row_sums(ids, values)
    assert sorted(rows) == sorted(set(ids))
    for row, total in zip(rows, sums):
        assert total == pytest.approx(values[ids == row].sum(0), rel=1e-4)


def test_learning_from_all_windows_makes_them_likelier():
    random = np.random.default_rng(4)
    # Each token is mostly followed by the next number.
    steps = np.where(random.random((300, attention.CONTEXT + 1 + attention.WINDOW)) < 0.9, 1, 7)
    windows, real = np.cumsum(steps, axis=1) % 50, np.ones((300, attention.WINDOW), dtype=bool)
    model = attention.Model(np.ones(50))
    likely = [model.log_probabilities(windows).mean()]
    for _ in range(8):
        sums = np.zeros((50, attention.SUMS), np.float32)
        for part in np.array_split(np.arange(300), 3):
            model.add_sums(sums, windows[part], real[part])
        model.learn(sums)
        likely.append(model.log_probabilities(windows).mean())
    assert all(np.diff(likely) > 0) and likely[-1] > likely[0] + 0.1


def test_sums_of_logarithms():
    sums = scoring.log_sum(np.log10([0.2, 1e-300, 0.5]), np.log10([0.4, 0.1, 1e-9]))
    assert sums == pytest.approx(np.log10([0.6, 0.1, 0.5 + 1e-9]))


def test_earlier_copies_count_within_each_text():
    texts = [[5, 7, 5, 5, 7], [], [7], [5, 5]]
    expected = [text[:i].count(word) for text in texts for i, word in enumerate(text)]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    assert scoring.earlier_copies(np.array(sum(texts, [])), owner).tolist() == expected
    assert scoring.earlier_copies(np.zeros(0, np.int64), np.zeros(0, np.int64)).tolist() == []


def test_each_text_has_one_end_after_its_words():
    # Three texts of two, no and one words.
    assert scoring.ends_among_words(np.array([0, 2, 2, 3])).tolist() == [False, False, True, True, False, True]
    assert scoring.ends_among_words(np.array([0])).tolist() == []

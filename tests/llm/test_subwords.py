"""The memory of words that were encoded before."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from watchlens.llm.subwords import WordEncoder, flatten


def test_words_of_a_large_vocabulary_are_encoded_once():
    seen = []

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        seen.extend(words)
        return flatten([[len(w), int(w[1:]) % 1000] for w in words])

    encoder = WordEncoder(encode)
    texts = [" ".join(f"w{i}" for i in range(start, start + 50_000)) for start in range(0, 300_000, 50_000)]
    for text in [*texts, *texts]:
        ids, edges = encoder(pa.array([text, None, text.split(" ")[7]]))
        assert edges.tolist() == [0, 100_000, 100_000, 100_002]
        numbers = [int(w[1:]) % 1000 for w in text.split(" ")]
        assert ids[1::2].tolist() == [*numbers, numbers[7]]
    assert len(seen) == len(set(seen)) == 300_000

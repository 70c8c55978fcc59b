"""A small causal self-attention language model in numpy.

One attention layer reads the previous tokens of a window.  What it reads and
the two latest tokens weigh a number of distributions over the vocabulary, and
their mixture is the probability of the next token.  So the cost of a
prediction does not depend on the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from typing import NamedTuple

import numpy as np

WIDTH = 16  # of the attention layer
MIXTURES = 32  # distributions over the vocabulary
CONTEXT = 8  # tokens that a window repeats from the one before
WINDOW = 32  # tokens scored with one window, after its context
SUMS = 5 * MIXTURES  # numbers that each type's learning from all texts needs
TABLES = ("embed", "direct", "before")  # parameters with a row for each token type
NETWORK = ("query", "key", "value", "out", "place")  # the other ones
AT_ONCE = 128  # windows whose arrays fit a processor's cache
LEAST = np.float32(1e-20)  # smaller shares would make products so small that processors slow down
OFTEN = 32  # an id with more rows than this is summed on its own


def _softmax(x: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
    np.exp(np.clip(x, -80, 80, out=x), out=x)
    if mask is not None:
        x *= mask
    x /= (x @ np.ones(x.shape[-1], x.dtype))[..., None]  # faster than sums of short rows
    return np.maximum(x, LEAST, out=x)


def _flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """All windows times one matrix, as a single product."""
    return (_flat(x) @ weights).reshape(*x.shape[:-1], -1)


def _row_sums(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and the sum of the value rows of each."""
    ids, values = ids.ravel().astype(np.int32), np.ascontiguousarray(_flat(values))
    order = np.argsort(ids)
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)])
    size = np.diff(np.append(first, len(ids)))
    by = np.argsort(-size, kind="stable")
    first, size = first[by], size[by]
    often = np.count_nonzero(size > OFTEN)
    out = values.take(order[first], 0)
    for i in range(often):
        out[i] = np.ones(size[i], values.dtype) @ values.take(order[first[i]:first[i] + size[i]], 0)
    for k in range(1, OFTEN):  # the next row of every id that has one
        more = np.count_nonzero(size > k)
        out[often:more] += values.take(order[first[often:more] + k], 0)
    return ids[first], out


class Gradients(NamedTuple):
    """Of the mean log loss of some windows; those of tables as (rows, values).

    ``counts`` are the tokens' expected counts in the distributions.  ``direct``
    and ``before`` have, for each type, how much of each distribution the tokens
    after it turned out to need, and how much was foreseen.
    """

    network: dict[str, np.ndarray]
    embed: tuple[np.ndarray, np.ndarray]
    counts: tuple[np.ndarray, np.ndarray]
    direct: tuple[np.ndarray, np.ndarray]
    before: tuple[np.ndarray, np.ndarray]
    tokens: int
    loss: float

    def steps(self) -> Iterator[tuple[str, np.ndarray | slice, np.ndarray]]:
        """The gradient of every parameter, with its rows."""
        yield from self.network_steps()
        for name, (rows, values) in (("direct", self.direct), ("before", self.before)):
            yield name, rows, (values[:, MIXTURES:] - values[:, :MIXTURES]) / np.float32(self.tokens)

    def network_steps(self) -> Iterator[tuple[str, np.ndarray | slice, np.ndarray]]:
        """Only those of the attention layer and what it reads."""
        for name, values in self.network.items():
            yield name, slice(None), values
        yield "embed", *self.embed


class Model:
    """``weights`` are trained by gradients; ``words`` holds each type's probability in every distribution.

    ``counts`` are the types' counts in the whole corpus, towards which the
    distributions are smoothed.
    """

    def __init__(self, counts: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        n = len(counts)
        normal = lambda *shape, scale=0.1: random.normal(0, scale, shape).astype(np.float32)
        self.unigram = ((counts + 0.5) / (counts + 0.5).sum()).astype(np.float32)
        self.weights = {
            "embed": normal(n, WIDTH), "place": normal(CONTEXT + WINDOW, WIDTH), "out": normal(WIDTH, MIXTURES),
            **{name: normal(WIDTH, WIDTH, scale=0.3) for name in ("query", "key", "value")},
            "direct": np.zeros((n, MIXTURES), np.float32), "before": np.zeros((n, MIXTURES), np.float32),
        }
        self.set_words(np.exp(random.normal(0, 1, (n, MIXTURES))) * self.unigram[:, None])

    def set_words(self, soft_counts: np.ndarray) -> None:
        self.words = (soft_counts / soft_counts.sum(0)).astype(np.float32)

    def forward(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """``ids`` has a window in each row; each position after the context looks at itself and those before it."""
        w, n = self.weights, ids.shape[1]
        x = w["embed"].take(ids, 0)
        x += w["place"][:n]
        q, k, v = np.split(_times(x, np.hstack([w["query"] * np.float32(WIDTH**-0.5), w["key"], w["value"]])), 3, axis=2)
        q = q[:, CONTEXT:]
        attention = _softmax(q @ k.transpose(0, 2, 1), np.tri(n, dtype=np.float32)[CONTEXT:])
        read = attention @ v
        logits = _times(read, w["out"])
        logits += w["direct"].take(ids[:, CONTEXT:], 0)
        logits += w["before"].take(ids[:, CONTEXT - 1:-1], 0)
        return x, q, k, v, attention, read, _softmax(logits)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """log10 of the probability of each row's tokens after the context, given those before them."""
        out = np.empty((len(windows), windows.shape[1] - CONTEXT - 1), np.float32)
        for i in range(0, len(windows), AT_ONCE):
            part = windows[i:i + AT_ONCE]
            mixture = self.forward(part[:, :-1])[-1]
            out[i:i + AT_ONCE] = np.einsum("blk,blk->bl", mixture, self.words.take(part[:, CONTEXT + 1:], 0))
        return np.log10(out)

    def gradients(self, windows: np.ndarray, real: np.ndarray) -> Gradients:
        """What the ``real`` tokens after the context of each window tell about all parameters."""
        w, tokens = self.weights, max(int(real.sum()), 1)
        shares = np.empty((*real.shape, 2 * MIXTURES), np.float32)  # needed, foreseen
        inputs = np.empty((len(windows), windows.shape[1] - 1, WIDTH), np.float32)
        network, loss = {name: np.zeros_like(w[name]) for name in NETWORK}, 0.0
        scale = np.float32(WIDTH**-0.5)
        for i in range(0, len(windows), AT_ONCE):
            part, used = windows[i:i + AT_ONCE], real[i:i + AT_ONCE]
            x, q, k, v, attention, read, mixture = self.forward(part[:, :-1])
            needed = mixture * self.words.take(part[:, CONTEXT + 1:], 0)
            p = needed @ np.ones(MIXTURES, np.float32)
            loss -= float(np.log(p[used]).sum())
            needed *= (used / p)[..., None].astype(np.float32)
            mixture *= used[..., None]
            shares[i:i + AT_ONCE, :, :MIXTURES], shares[i:i + AT_ONCE, :, MIXTURES:] = needed, mixture
            dz = mixture - needed
            d_read = _times(dz, w["out"].T)
            ds = d_read @ v.transpose(0, 2, 1)
            ds -= ((d_read * read) @ np.ones(WIDTH, np.float32))[..., None]
            ds *= attention
            d = np.zeros((*x.shape[:2], 3 * WIDTH), np.float32)  # of queries, keys and values
            d[:, CONTEXT:, :WIDTH] = (ds @ k) * scale
            d[..., WIDTH:2 * WIDTH] = ds.transpose(0, 2, 1) @ q
            d[..., 2 * WIDTH:] = attention.transpose(0, 2, 1) @ d_read
            inputs[i:i + AT_ONCE] = dx = _times(d, np.hstack([w["query"], w["key"], w["value"]]).T)
            for name, g in zip(("query", "key", "value"), np.split(_flat(x).T @ _flat(d), 3, axis=1)):
                network[name] += g
            network["out"] += _flat(read).T @ _flat(dz)
            network["place"][:dx.shape[1]] += dx.sum(0)
        inputs /= np.float32(tokens)
        return Gradients(
            {name: g / np.float32(tokens) for name, g in network.items()}, _row_sums(windows[:, :-1], inputs),
            _row_sums(windows[:, CONTEXT + 1:], shares[..., :MIXTURES]), _row_sums(windows[:, CONTEXT:-1], shares),
            _row_sums(windows[:, CONTEXT - 1:-2], shares), tokens, loss / tokens,
        )

    def add_sums(self, sums: np.ndarray, windows: np.ndarray, real: np.ndarray) -> Gradients:
        """Add what the ``real`` scored tokens of ``windows`` tell about each type to its row of ``sums``.

        A row holds the type's expected counts in the distributions, then, for
        the tokens that follow it next and second, how much of each distribution
        they turned out to need and how much was foreseen.
        """
        found, at = self.gradients(windows, real), 0
        for rows, values in (found.counts, found.direct, found.before):
            sums[rows, at:at + values.shape[1]] += values
            at += values.shape[1]
        return found

    def set_types(self, old: np.ndarray) -> None:
        """New types, each of which starts as the old type named in ``old``."""
        for name in TABLES:
            self.weights[name] = self.weights[name][old]
        self.unigram, self.words = self.unigram[old], self.words[old]

    def learn(self, sums: np.ndarray) -> None:
        """One step of expectation maximization from the ``sums`` of all texts.

        Distributions become the expected counts.  The weights of the two latest
        tokens move by half of the log ratio of what was needed to what was foreseen.
        """
        counts, *latest = np.split(sums, 5, axis=1)
        for name, needed, foreseen in (("direct", *latest[:2]), ("before", *latest[2:])):
            self.weights[name] = self.weights[name] + np.log((needed + 1) / (foreseen + 1)) / 2
        total = counts.sum(1) + 0.5
        self.unigram = (total / total.sum()).astype(np.float32)
        self.set_words(counts + 200 * self.unigram[:, None])

    def learn_all(self, total: np.ndarray) -> None:
        """Move the network by the mean of all lessons' moves and learn from their sums; ``total`` adds up ``Lesson.total``."""
        n = len(self.words)
        sums, rest = total[:n], total[n:].ravel()
        self.weights["embed"] = self.weights["embed"] + sums[:, SUMS:] / np.maximum(sums[:, :MIXTURES].sum(1, keepdims=True), 1)
        ends = np.cumsum([self.weights[name].size for name in NETWORK])
        for name, move in zip(NETWORK, np.split(rest[:ends[-1]], ends[:-1])):
            self.weights[name] = self.weights[name] + move.reshape(self.weights[name].shape) / max(rest[ends[-1]], 1)
        self.learn(sums[:, :SUMS])


class Adam:
    """Gradient steps on a model's weights, in the rows of tables that a batch touches."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.step = weights, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def move(self, gradients: Iterable[tuple[str, np.ndarray | slice, np.ndarray]], rate: float) -> None:
        self.step += 1
        for name, at, g in gradients:
            self.first[name][at] = m = 0.9 * self.first[name][at] + 0.1 * g
            self.second[name][at] = s = 0.99 * self.second[name][at] + 0.01 * g * g
            self.weights[name][at] -= rate / (1 - 0.9**self.step) * m / (np.sqrt(s / (1 - 0.99**self.step)) + 1e-6)


def train(
    model: Model, windows: np.ndarray, real: np.ndarray, steps: int = 640, rate: float = 0.05, batch: int = 128, seed: int = 5
) -> list[float]:
    """Adam on all weights, while the distributions follow as running expected counts.

    Returns the mean loss of each epoch.
    """
    random = np.random.default_rng(seed)
    adam, expected, weight, losses = Adam(model.weights), np.zeros_like(model.words), 1.0, []
    epochs = min(max(1, round(steps * batch / len(windows))), 10)
    steps = epochs * max(1, len(windows) // batch)
    for _ in range(epochs):
        total = []
        for rows in np.array_split(random.permutation(len(windows)), max(1, len(windows) // batch)):
            found = model.gradients(windows[rows], real[rows])
            adam.move(found.steps(), rate * (1 - 0.9 * (adam.step + 1) / steps))
            weight /= 0.995  # later counts weigh more, instead of earlier ones less
            types, share = found.counts
            expected[types] += share * np.float32(weight)
            if adam.step % 10 == 0:
                model.set_words(expected / weight + 200 * model.unigram[:, None])
            total.append(found.loss)
        losses.append(float(np.mean(total)))
    return losses


class Lesson:
    """What one part of a corpus teaches a model: an array that adds up over all parts.

    The attention layer and its embeddings take gradient steps on the part's
    windows, in a copy.  ``total`` turns them into moves weighted by the tokens
    behind them, so that the sum of all parts gives the mean move.  Beside them
    stand the sums of ``Model.add_sums``.
    """

    def __init__(self, model: Model, rate: float = 0.005):
        self.start, self.rate, self.tokens = model.weights, rate, 0
        self.model = copy(model)
        self.model.weights = {k: v if k in ("direct", "before") else v.copy() for k, v in model.weights.items()}
        self.adam = Adam({k: self.model.weights[k] for k in (*NETWORK, "embed")})
        self.sums = np.zeros(self.shape(model), np.float32)

    @staticmethod
    def shape(model: Model) -> tuple[int, int]:
        """A row for each type, then as many as the network's weights and the number of tokens fill."""
        size = sum(model.weights[name].size for name in NETWORK) + 1
        return len(model.words) + -(-size // (SUMS + WIDTH)), SUMS + WIDTH

    def read(self, windows: np.ndarray, real: np.ndarray) -> None:
        found = self.model.add_sums(self.sums, windows, real)
        self.adam.move(found.network_steps(), self.rate)
        self.tokens += found.tokens

    def total(self) -> np.ndarray:
        n, now = len(self.model.words), self.model.weights
        self.sums[:n, SUMS:] = (now["embed"] - self.start["embed"]) * self.sums[:n, :MIXTURES].sum(1, keepdims=True)
        moves = [(now[name] - self.start[name]).ravel() * np.float32(self.tokens) for name in NETWORK]
        rest = np.concatenate([*moves, [self.tokens]])
        self.sums[n:].reshape(-1)[:len(rest)] = rest
        return self.sums

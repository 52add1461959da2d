"""Quality rules learned as boosted trees over a document's statistics.

Fixed thresholds on symbols, repeated lines and the like each catch one kind of debris and
punish some good texts. Here trees of a few such thresholds are fitted one after another to
what the trees before them got wrong. All trees lie in flat node arrays, so a batch of
documents descends through all of them at once. More symbols, repetition or capitals never
raise a score, whatever the training labels happen to hold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campuslake.llm.text_batches import bounded, text_slices, texts_of

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER, DIGITS, STOPS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Rates that the trees see, with the sign of the change in quality that a rise may cause; 0 is free.
RATES = {
    "words": 0, "word length": 0, "symbols a word": -1, "repeated lines": -1, "repeated words": -1, "capitals": -1, "digits": 0,
    "stops a word": 0, "words a line": 0,
}
SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def repeated_words(texts: list[list[bytes]], window: int = 3) -> np.ndarray:
    """Words of each text inside windows that the text holds more than once, the first one included.

    Words are numbered anew in every text, so equal windows of two texts differ. Each
    further word of a window is joined to the number of the words before it.
    """
    number = count().__next__
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    numbers = [np.fromiter(map(defaultdict(number).__getitem__, words), dtype=np.int64, count=len(words)) for words in texts]
    words = np.concatenate([*numbers, np.zeros(0, dtype=np.int64)])
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = np.zeros(len(words), dtype=bool)
    starts = np.flatnonzero(owner[: max(0, len(words) - window + 1)] == owner[window - 1 :])
    windows = words[starts]
    for step in range(1, window):
        windows = np.unique(windows * (len(words) + 1) + words[starts + step], return_inverse=True)[1]
    again = starts[np.bincount(windows)[windows] > 1]
    for step in range(window):
        inside[again + step] = True
    return np.bincount(owner[inside], minlength=len(texts))


def statistics(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The COUNTS and the RATES of every text, one row each.

    Words are what ASCII white space separates; lines end at line feeds and repeat if they
    hold a word and equal an earlier one.
    """
    raw = [text.encode() for text in texts]
    words = [text.split() for text in raw]
    counts, other = np.zeros((len(texts), len(COUNTS)), dtype=np.int64), np.zeros((len(texts), 5))
    for i, (text, data) in enumerate(zip(texts, raw, strict=True)):
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        chars = len(text) - sum(map(text.count, SPACES))
        counts[i, :4] = len(words[i]), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines))
        other[i] = len(lines), chars, *(len(data) - len(data.translate(None, kind)) for kind in (UPPER, DIGITS, STOPS))
    counts[:, 4] = repeated_words(words)
    n_words, chars, symbols, repeats, again = counts.T.astype(float)
    per_word, per_line, per_char = (np.maximum(total, 1) for total in (n_words, other[:, 0], other[:, 1]))
    rates = [
        np.log1p(n_words), chars / per_word, symbols / per_word, repeats / per_line, again / per_word, other[:, 2] / per_char,
        other[:, 3] / per_char, other[:, 4] / per_word, n_words / per_line,
    ]
    return counts, np.column_stack(rates)


@dataclass
class BoostedTrees:
    """Nodes of all trees: rows go `below` where the feature is at most the threshold, else `above`.

    A leaf leads to itself, so all rows can take the same number of steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    bias: float
    depth: int

    def score(self, rates: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        node, rows = np.tile(self.roots, (len(rates), 1)), np.arange(len(rates))[:, None]
        for _ in range(self.depth):
            node = np.where(rates[rows, self.feature[node]] <= self.threshold[node], self.below[node], self.above[node])
        return 1 / (1 + np.exp(-np.clip(self.bias + self.value[node].sum(axis=1), -30, 30)))


def fit_trees(
    rates: np.ndarray, good: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, calm: float = 1.0
) -> BoostedTrees:
    """Boost on logistic loss with Newton steps; scores never move against a feature's sign.

    A split on a signed feature must order its two sides by the sign, and what lies below it
    stays on its side of their middle. `calm` holds back leaves with few rows. Without two different labels
    every row scores that label's value, or one half.
    """
    nodes: list[list[float]] = []
    roots, share = [], good.mean() if len(good) else 0.5
    bias = float(np.clip(np.log(max(share, 1e-13) / max(1 - share, 1e-13)), -30, 30))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rates.T] if len(good) else []
    binned = [np.searchsorted(cut, column) for cut, column in zip(cuts, rates.T, strict=False)]
    total = np.full(len(good), bias)

    def grow(rows: np.ndarray, low: float, high: float, left: int) -> int:
        own, slope, curve = len(nodes), error[rows], weight[rows]
        value = float(np.clip(slope.sum() / (curve.sum() + calm), low, high))
        nodes.append([0, 0.0, own, own, rate * value])
        best = (1e-6, 0, 0, 0.0, 0.0)
        for i, (cut, column) in enumerate(zip(cuts, binned, strict=True)) if left else ():
            g, h = (np.cumsum(np.bincount(column[rows], w, minlength=len(cut) + 1))[:-1] for w in (slope, curve))
            g2, h2 = slope.sum() - g, curve.sum() - h
            a, b = np.clip(g / (h + calm), low, high), np.clip(g2 / (h2 + calm), low, high)
            gain = (2 * g * a - (h + calm) * a**2) + (2 * g2 * b - (h2 + calm) * b**2) - (2 * slope.sum() * value - (curve.sum() + calm) * value**2)
            gain[(b - a) * signs[i] < 0] = 0
            if len(gain) and gain.max() > best[0]:
                at = int(gain.argmax())
                best = (float(gain[at]), i, at, float(a[at]), float(b[at]))
        _, i, at, a, b = best
        if best[0] > 1e-6:
            middle, sign = (a + b) / 2, signs[i]
            under = binned[i][rows] <= at
            below = grow(rows[under], middle if sign < 0 else low, middle if sign > 0 else high, left - 1)
            above = grow(rows[~under], middle if sign > 0 else low, middle if sign < 0 else high, left - 1)
            nodes[own] = [i, cuts[i][at], below, above, 0.0]
        return own

    for _ in range(trees if len(set(good.tolist())) > 1 else 0):
        chance = 1 / (1 + np.exp(-total))
        error, weight = good - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(good)), -np.inf, np.inf, depth))
        model = _flat(nodes, roots[-1:], 0.0, depth)
        node = np.full(len(good), roots[-1])
        for _ in range(depth):
            node = np.where(rates[np.arange(len(good)), model.feature[node]] <= model.threshold[node], model.below[node], model.above[node])
        total += model.value[node]
    return _flat(nodes, roots, bias, depth)


def _flat(nodes: list[list[float]], roots: list[int], bias: float, depth: int) -> BoostedTrees:
    table = np.array(nodes, dtype=float).reshape(-1, 5)
    feature, below, above = (table[:, i].astype(np.int64) for i in (0, 2, 3))
    return BoostedTrees(np.array(roots, dtype=np.int64), feature, table[:, 1], below, above, table[:, 4], bias, depth)


def fit_rules(texts: list[str], good: np.ndarray) -> BoostedTrees:
    """Trees over the statistics of labelled texts."""
    return fit_trees(statistics(texts)[1], good.astype(float), list(RATES.values()))


def apply_rules(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """doc_id, the COUNTS and the score (0 to 1) of every row; a null text counts as empty."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts, rates = statistics(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts.T), pa.array(model.score(rates))], names=["doc_id", *COUNTS, "score"]
            )

    return bounded(documents.select("doc_id", "text")).mapInArrow(judge, SCHEMA)

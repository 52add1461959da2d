"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. A line's evidence comes from its own shape (capitals,
symbols, separators, repeated words) and that of the lines before and after it; the chain
adds how well neighbouring labels fit together. The document score is the mean of the
lines' forward-backward marginals of "good", weighted by line length, so a short odd line
does not condemn a long text and a long block of debris does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campuslake.llm.text_batches import bounded, text_slices, texts_of

# Byte classes counted in every line; bytes above 127 belong to letters.
UPPER, LOWER, DIGIT, SPACE, STOP, MARK, BAR, SYMBOL = range(8)
ODDS_LIMIT = 30.0
LINE_BLOCK = 1 << 16


def _byte_classes() -> np.ndarray:
    classes = np.full(256, SYMBOL, dtype=np.int64)
    classes[128:] = LOWER
    for chars, kind in (
        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER), (b"abcdefghijklmnopqrstuvwxyz", LOWER), (b"0123456789", DIGIT),
        (b" \t\r\n\v\f", SPACE), (b".,;:'\"()-", STOP), (b"!?", MARK), (b"|", BAR),
    ):
        classes[list(chars)] = kind
    return classes


BYTE_CLASSES = _byte_classes()


def lines_of(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The lines of all texts, and how many each text has; an empty text is one empty line."""
    lines = [text.encode().split(b"\n") for text in texts]
    return [line for own in lines for line in own], np.array([len(own) for own in lines], dtype=np.int64)


def own_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What each line shows by itself, and its length."""
    data = np.frombuffer(b"\n".join(lines) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    lengths = np.diff(ends, prepend=-1) - 1
    line_of_byte = np.repeat(np.arange(len(ends)), lengths + 1)
    shares = np.bincount(line_of_byte * 8 + BYTE_CLASSES[data], minlength=8 * len(ends)).reshape(-1, 8).astype(float)
    shares[:, SPACE] -= 1
    words = np.empty((len(ends), 2))
    for i, line in enumerate(lines):
        found = line.split()
        words[i] = len(found), len(set(found))
    total = np.maximum(lengths, 1)[:, None]
    own = np.column_stack([
        np.sqrt(shares / total),
        1 - words[:, 1] / np.maximum(words[:, 0], 1),
        np.log1p(words[:, 0]) / 5,
        (lengths == 0).astype(float),
    ])
    return own, lengths


def neighbours(own: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the lines before and after each line in its text, zeros at the ends."""
    first = np.zeros(len(own), dtype=bool)
    first[np.cumsum(counts) - counts] = True
    last = np.append(first[1:], True)
    return np.where(first[:, None], 0.0, np.roll(own, 1, axis=0)), np.where(last[:, None], 0.0, np.roll(own, -1, axis=0))


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of every text, line lengths, and lines per text.

    Features are the line's own followed by those of its neighbours in the same text
    and a constant.
    """
    lines, counts = lines_of(texts)
    own, lengths = own_features(lines)
    return np.column_stack([own, *neighbours(own, counts), np.ones(len(own))]), lengths, counts


@dataclass
class LineChain:
    """Weights of the evidence for "good" and the scores of neighbouring labels.

    `links[a, b]` is the score of label a followed by label b, 1 being good. `slope` and
    `shift` turn the log odds of a document's mean marginal into those of its label.
    """

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, evidence: list[float]) -> list[float]:
        """Probability of "good" for each line of one text, by forward-backward.

        With two labels the recursion only needs the odds of good to bad.
        """
        (bb, bg), (gb, gg) = np.exp(self.links).tolist()
        ahead, odds = [], 1.0
        for own in reversed(evidence):
            ahead.append(odds)
            odds *= own
            odds = (gb + gg * odds) / (bb + bg * odds)
        result, odds = [], 0.0
        for i, own in enumerate(evidence):
            odds = own if i == 0 else own * (bg + gg * odds) / (bb + gb * odds)
            both = odds * ahead[-1 - i]
            result.append(both / (1 + both))
        return result

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        mean = np.clip(self.mean_marginals(texts), 1e-9, 1 - 1e-9)
        return 1 / (1 + np.exp(-(self.slope * np.log(mean / (1 - mean)) + self.shift)))

    def line_evidence(self, lines: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, list[float]]:
        """Length of every line and the odds of "good" from its features.

        The sum over all features is that of three dot products, one for the line and one
        for each neighbour. So features exist for LINE_BLOCK lines at a time only.
        """
        sides = self.weights[:-1].reshape(3, -1).T
        lengths, pulls = np.empty(len(lines), dtype=np.int64), np.empty((len(lines), 3))
        for at in range(0, len(lines), LINE_BLOCK):
            own, lengths[at : at + LINE_BLOCK] = own_features(lines[at : at + LINE_BLOCK])
            pulls[at : at + LINE_BLOCK] = own @ sides
        before, after = neighbours(pulls, counts)
        total = pulls[:, 0] + before[:, 1] + after[:, 2] + self.weights[-1]
        return lengths, np.exp(np.clip(total, -ODDS_LIMIT, ODDS_LIMIT)).tolist()

    def mean_marginals(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean over the lines of every text."""
        lines, counts = lines_of(texts)
        lengths, evidence = self.line_evidence(lines, counts)
        scores, start = np.empty(len(texts)), 0
        for i, count in enumerate(counts.tolist()):
            weight = lengths[start : start + count] + 1e-6
            scores[i] = np.dot(self.marginals(evidence[start : start + count]), weight) / weight.sum()
            start += count
        return scores


def fit_line_chain(texts: list[str], good: np.ndarray, steps: int = 300, rate: float = 0.1, penalty: float = 1e-4) -> LineChain:
    """Maximum likelihood of the chain with every line labelled as its document is.

    Documents advance line by line together, longest first, so one step of the
    recursions is a vector operation over all documents that still have lines. Without
    two different labels nothing can be learned: every text then scores that label's
    value, or one half when there is no label at all.
    """
    width = line_features([""])[0].shape[1]
    weights, links = np.zeros(width), np.zeros((2, 2))
    if len(set(good.tolist())) < 2:
        weights[-1] = 0.0 if not len(good) else (ODDS_LIMIT if good[0] else -ODDS_LIMIT)
        return LineChain(weights, links)
    features, _, counts = line_features(texts)
    labels_of_texts, order = good.astype(float), np.argsort(-counts, kind="stable")
    starts, counts, good = (np.cumsum(counts) - counts)[order], counts[order], good[order].astype(float)
    active = [int(np.searchsorted(-counts, -t, side="left")) for t in range(counts[0])]
    row = [starts[:n] + t for t, n in enumerate(active)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, links)]
    labels = np.empty(len(features))
    for t, n in enumerate(active):
        labels[row[t]] = good[:n]
    for step in range(1, steps + 1):
        own = np.exp(np.clip(features @ weights, -ODDS_LIMIT, ODDS_LIMIT))
        (bb, bg), (gb, gg) = np.exp(links)
        forward, behind = np.empty(len(own)), np.ones(len(own))
        forward[row[0]] = own[row[0]]
        for t in range(1, len(row)):
            odds = forward[row[t] - 1]
            forward[row[t]] = own[row[t]] * (bg + gg * odds) / (bb + gb * odds)
        pairs = np.zeros((2, 2))
        for t in range(len(row) - 1, 0, -1):
            odds = own[row[t]] * behind[row[t]]
            behind[row[t] - 1] = (gb + gg * odds) / (bb + bg * odds)
            left = forward[row[t] - 1]
            joint = np.array([[np.full_like(odds, bb), bg * odds], [gb * left, gg * left * odds]])
            truth = good[: active[t]]
            pairs += np.array([[(1 - truth).sum(), 0], [0, truth.sum()]]) - (joint / joint.sum((0, 1))).sum(2)
        both = forward * behind
        slopes = ((labels - both / (1 + both)) @ features, pairs)
        for value, slope, (mean, square) in zip((weights, links), slopes, moments, strict=True):
            slope = slope / len(features) - penalty * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    chain = LineChain(weights, links)
    return _calibrated(chain, np.clip(chain.mean_marginals(texts), 1e-6, 1 - 1e-6), labels_of_texts)


def _calibrated(chain: LineChain, mean: np.ndarray, good: np.ndarray, penalty: float = 1e-2) -> LineChain:
    """Fit slope and shift by Newton steps of a logistic regression."""
    design = np.column_stack([np.log(mean / (1 - mean)), np.ones(len(mean))])
    fit = np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        curve = (design * (chance * (1 - chance) + 1e-6)[:, None]).T @ design / len(mean) + penalty * np.eye(2)
        fit = fit + np.linalg.solve(curve, design.T @ (good - chance) / len(mean) - penalty * (fit - [1.0, 0.0]))
    return LineChain(chain.weights, chain.links, max(float(fit[0]), 0.1), float(fit[1]))


def score_quality(documents: DataFrame, model: LineChain) -> DataFrame:
    """doc_id and the quality score (0 to 1) of every row; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(texts_of(batch)))], names=["doc_id", "score"]
            )

    return bounded(documents.select("doc_id", "text")).mapInArrow(score, "doc_id long, score double")

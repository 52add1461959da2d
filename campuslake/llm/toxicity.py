"""Toxicity from averaged subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, so a misspelt or inflected
insult lies close to the forms seen in training. A span of a few words is the mean of its
words, a linear softmax turns it into a probability, and a document is as toxic as its
most toxic span; averaging a whole document would drown one insult in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campuslake.llm.text_batches import bounded, text_slices, texts_of

SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
SPAN_WORDS = 8
# Everything in ASCII that is neither letter nor digit separates words.
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def spaced_words(text: str) -> bytes:
    """Lower-case words with one space before, between and after them."""
    return b" " + b" ".join(text.lower().encode().translate(SEPARATORS).split()) + b" "


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hash buckets of the n-grams of each size in spaced words.

    An n-gram may begin or end with the space beside its word but not span two words.
    """
    spaces = np.flatnonzero(data == 32)
    seen = np.cumsum(data == 32)
    room = np.append(spaces, len(data))[seen] - np.arange(len(data))
    codes = data.astype(np.uint32)
    hashes = codes
    for size in range(2, max(SIZES) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in SIZES:
            at = np.flatnonzero(room[: len(hashes)] >= size - 1)
            at = at[at + size <= len(data)]
            yield at, (hashes[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of the spaces that a word follows."""
    return np.flatnonzero((data[:-1] == 32) & (data[1:] != 32))


def spans_of(words_per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every span and first span of every text; spans never cross texts."""
    spans = -(-words_per_text // SPAN_WORDS)
    first_span = np.cumsum(spans) - spans
    within = np.arange(spans.sum()) - np.repeat(first_span, spans)
    return np.repeat(np.cumsum(words_per_text) - words_per_text, spans) + within * SPAN_WORDS, first_span


@dataclass
class SubwordClassifier:
    """`pull` is each bucket's embedding projected on the softmax's toxic-minus-clean axis."""

    pull: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets the bias alone."""
        spaced = [spaced_words(text) for text in texts]
        data = np.frombuffer(b"".join(spaced), dtype=np.uint8)
        result = np.full(len(texts), self.bias)
        starts = word_starts(data)
        if len(starts):
            sums, counts = np.zeros(len(data), dtype=np.float32), np.zeros(len(data), dtype=np.float32)
            for at, buckets in subwords(data):
                sums[at] += self.pull[buckets]
                counts[at] += 1
            words = np.add.reduceat(sums, starts) / np.maximum(np.add.reduceat(counts, starts), 1)
            text_ends = np.cumsum([len(text) for text in spaced])
            per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
            first_word, first_span = spans_of(per_text)
            sizes = np.diff(np.append(first_word, len(words)))
            spans = np.add.reduceat(words, first_word) / sizes
            filled = per_text > 0
            result[filled] += np.maximum.reduceat(spans, first_span[filled])
        return 1 / (1 + np.exp(-np.clip(result, -30, 30)))


def fit_subword_classifier(
    texts: list[str], toxic: np.ndarray, width: int = 8, steps: int = 200, rate: float = 6.0, seed: int = 7
) -> SubwordClassifier:
    """Learn n-gram vectors and softmax together from document labels.

    Which span earned a document its label is unknown. Training starts from the plain
    mean of a document's spans and shifts the weight, step by step, to the most toxic
    one. Steps follow the gradient scaled by its overall size, so n-grams that many
    documents share move first and those of a single document hardly at all. Without two
    different labels every text scores that label's value, or one half.
    """
    rng = np.random.default_rng(seed)
    if len(set(toxic.tolist())) < 2:
        bias = 30.0 * (2 * int(toxic[0]) - 1) if len(toxic) else 0.0
        return SubwordClassifier(np.zeros(1 << BUCKET_BITS, dtype=np.float32), bias)
    ids: dict[bytes, int] = {}
    tokens = [[ids.setdefault(word, len(ids)) for word in spaced_words(text).split()] for text in texts]
    kept = [i for i, words in enumerate(tokens) if words]
    toxic = toxic[kept].astype(float)
    words = np.concatenate([np.array(tokens[i]) for i in kept])
    first_word, first_span = spans_of(np.array([len(tokens[i]) for i in kept]))
    span_sizes = np.diff(np.append(first_word, len(words)))
    span_text = np.repeat(np.arange(len(kept)), np.diff(np.append(first_span, len(first_word))))

    data = np.frombuffer(b" " + b" ".join(ids) + b" ", dtype=np.uint8)
    starts = word_starts(data)
    found = [(np.searchsorted(starts, at, side="right") - 1, buckets) for at, buckets in subwords(data)]
    owner, bucket = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    used, bucket = np.unique(bucket, return_inverse=True)
    n_subwords = np.maximum(np.bincount(owner, minlength=len(ids)), 1)

    vectors = rng.normal(0, 0.01, (len(used), width))
    axis, bias = rng.normal(0, 1, width), np.zeros(1)
    parameters = (vectors, axis, bias)
    means, scales = [np.zeros_like(p) for p in parameters], [0.0] * 3
    for step in range(1, steps + 1):
        word_pull = np.bincount(owner, (vectors @ axis)[bucket], minlength=len(ids)) / n_subwords
        span_pull = np.add.reduceat(word_pull[words], first_word) / span_sizes
        focus = 8 * step / steps * (span_pull - np.maximum.reduceat(span_pull, first_span)[span_text])
        focus = np.exp(focus)
        focus /= np.add.reduceat(focus, first_span)[span_text]
        pull = np.add.reduceat(focus * span_pull, first_span)
        error = (toxic - 1 / (1 + np.exp(-np.clip(pull + bias, -30, 30)))) / len(toxic)

        word_weight = np.bincount(words, np.repeat(error[span_text] * focus / span_sizes, span_sizes), minlength=len(ids))
        weight = np.bincount(bucket, (word_weight / n_subwords)[owner], minlength=len(used))
        slopes = (weight[:, None] * axis, weight @ vectors, np.array([error.sum()]))
        for i, (value, slope) in enumerate(zip(parameters, slopes, strict=True)):
            means[i] = 0.9 * means[i] + 0.1 * slope
            scales[i] = 0.9 * scales[i] + 0.1 * float((slope**2).sum())
            value += (rate if i == 0 else 0.05) * means[i] / (np.sqrt(scales[i]) + 1e-9)
    pull = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    pull[used] = vectors @ axis
    return SubwordClassifier(pull, float(bias[0]))


def score_toxicity(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """doc_id and the toxicity score (0 to 1) of every row; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(texts_of(batch)).astype(float))], names=["doc_id", "score"]
            )

    return bounded(documents.select("doc_id", "text")).mapInArrow(score, "doc_id long, score double")

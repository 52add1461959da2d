"""Exact token counts of whole texts under a public tokenizer file.

Texts travel to the tokenizer in batches of even size in bytes, and only the counts
return. SentencePiece slows down and needs much memory on a very long text, so such a text
is cut first, at places where no piece of the vocabulary can reach across.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campuslake.llm.text_batches import bounded, text_slices, texts_of

CHUNK_CHARS = 20_000
WORD_START = "▁"


@lru_cache(maxsize=4)
def sentencepiece_model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=4)
def _cuts_at_spaces(path: str) -> bool:
    """Whether the space before a word always starts a piece, and starts every text.

    Then `a b` has the tokens of `a` followed by those of `b`.
    """
    model = sentencepiece_model(path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return (
        all(WORD_START not in piece.lstrip(WORD_START) for piece in pieces)
        and model.encode("a", out_type=str)[0].startswith(WORD_START)
        and model.encode("a  b ") != model.encode("a b")
    )


def safe_chunks(text: str, size: int = CHUNK_CHARS) -> list[str]:
    """Cut before words, dropping the one space there, once a chunk has `size` characters.

    The cut needs text on both sides of the space: a chunk must not end in a space, which
    would belong to the same piece as the dropped one, nor be empty.
    """
    chunks, start = [], 0
    while len(text) - start > size:
        space = re.compile(rf"(?<=[^ {WORD_START}]) (?=.)", re.DOTALL).search(text, start + size)
        if not space:
            break
        chunks.append(text[start : space.start()])
        start = space.end()
    return [*chunks, text[start:]]


def _sentencepiece_lengths(path: str) -> Callable[[list[str]], list[int]]:
    def lengths(texts: list[str]) -> list[int]:
        model = sentencepiece_model(path)
        if not _cuts_at_spaces(path):
            return [len(ids) for ids in model.encode(texts, num_threads=1)]
        chunks = [safe_chunks(text) for text in texts]
        counts = np.array([len(ids) for ids in model.encode([c for own in chunks for c in own], num_threads=1)])
        return np.add.reduceat(counts, np.cumsum([0, *map(len, chunks[:-1])])).tolist()

    return lengths


def _tokenizers_lengths(path: str) -> Callable[[list[str]], list[int]]:
    @lru_cache(maxsize=1)
    def model():
        from tokenizers import Tokenizer

        loaded = Tokenizer.from_file(path)
        loaded.no_truncation()
        loaded.no_padding()
        return loaded

    return lambda texts: [len(found.ids) for found in model().encode_batch(texts, add_special_tokens=False)]


def count_tokens(documents: DataFrame, tokenizer: str, batch_bytes: int = 1 << 20) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row; a null text is empty.

    `tokenizer` is a .model (SentencePiece) or .json file at the same path on every
    executor. No special tokens are added, and nothing is truncated or padded.
    """
    sentencepiece_file = tokenizer.endswith(".model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = (_sentencepiece_lengths if sentencepiece_file else _tokenizers_lengths)(tokenizer)
        for batch in text_slices(batches, "text", batch_bytes):
            texts = texts_of(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(lengths(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return bounded(documents.select("doc_id", "text")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")

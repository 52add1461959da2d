"""SentencePiece encoding and decoding over a lattice of vocabulary pieces.

Every distinct word is cut into all its substrings up to the longest piece, the substrings
are joined to the piece table by hash, and the edges so found are grouped by word and folded
into one path. The model's pieces are merges ranked by score, so the fold takes edges from
the best score down and accepts one when it unites exactly two neighbouring parts; that is
the path SentencePiece itself takes.

The lattice lives in numpy arrays inside Arrow functions. Words of all texts of a batch are
folded together, and words seen before are taken from a bounded store.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from campuslake.llm.text_batches import bounded, text_slices, texts_of
from campuslake.llm.token_counts import WORD_START, sentencepiece_model

SLOT_BITS = 20
STORED_WORDS = 200_000
BASE = np.uint64(0x100000001B3)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PieceTable:
    """Vocabulary pieces by hash, with their ranks, and the ids of single characters."""

    def __init__(self, path: str) -> None:
        model = sentencepiece_model(path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.characters = {ord(self.texts[i]): i for i in plain if len(self.texts[i]) == 1}
        merged = sorted((i for i in plain if len(self.texts[i]) > 1), key=lambda i: (-model.get_score(i), i))
        self.longest = max((len(self.texts[i]) for i in merged), default=1)
        hashes = np.array([self._hash(self.texts[i]) for i in merged], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ranks = hashes[order], np.arange(len(merged))[order]
        self.merged = np.array(merged, dtype=np.int64)
        self.slots = np.zeros(1 << SLOT_BITS, dtype=bool)
        self.slots[(self.hashes * SPREAD) >> np.uint64(64 - SLOT_BITS)] = True
        values = {i: bytes([value]) for value, i in self.bytes.items()}
        silent = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        spelled = [b"" if i in silent else values.get(i) or text.replace(WORD_START, " ").encode() for i, text in enumerate(self.texts)]
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled_sizes = np.array([len(s) for s in spelled])
        self.spelled_starts = np.cumsum(self.spelled_sizes) - self.spelled_sizes
        # Where no piece holds a line break, words can be divided there too.
        lines = not any("\n" in self.texts[i] for i in merged)
        self.words = re.compile(rf"{WORD_START}+[^{WORD_START}\n]*|[^{WORD_START}\n]+|\n" if lines else rf"{WORD_START}*[^{WORD_START}]+|{WORD_START}+")

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for letter in text:
            value = (value * int(BASE) + ord(letter) + 1) % (1 << 64)
        return value

    def edges(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and rank of every substring that is a piece.

        `room` is the number of characters from each position to the end of its word.
        """
        letters = codes.astype(np.uint64) + np.uint64(1)
        starts, hashes, found = np.arange(len(codes)), letters, []
        for length in range(2, self.longest + 1):
            kept = room[starts] >= length
            starts, hashes = starts[kept], hashes[kept]
            hashes = hashes * BASE + letters[starts + length - 1]
            likely = np.flatnonzero(self.slots[(hashes * SPREAD) >> np.uint64(64 - SLOT_BITS)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
            real = self.hashes[at] == hashes[likely]
            found.append((starts[likely[real]], np.full(real.sum(), length), self.ranks[at[real]]))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as packed 32-bit numbers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        sizes = np.array([len(word) for word in words])
        ends = np.cumsum(sizes)
        starts, lengths, ranks = self.edges(codes, np.repeat(ends, sizes) - np.arange(len(codes)))
        word = np.searchsorted(ends, starts, side="right")
        order = np.lexsort((starts, ranks, word))
        starts, stops, ranks, word = starts[order], (starts + lengths)[order], ranks[order], word[order]

        # Parts begin as single characters: following[i] is where the part at i ends.
        following = np.append(np.arange(1, len(codes) + 1), 0)
        begins = np.ones(len(codes) + 1, dtype=bool)
        distinct, place = np.unique(codes, return_inverse=True)
        ids = np.array([self.characters.get(int(code), -1) for code in distinct], dtype=np.int64)[place]
        turn = np.arange(len(word)) - np.searchsorted(word, word)
        by_turn = np.argsort(turn, kind="stable")
        bounds = np.cumsum(np.bincount(turn)) if len(turn) else []
        for low, high in zip([0, *bounds[:-1]], bounds, strict=True):
            edge = by_turn[low:high]
            left, stop = starts[edge], stops[edge]
            middle = following[left]
            united = begins[left] & (middle < stop) & (following[middle] == stop)
            left, middle, stop = left[united], middle[united], stop[united]
            begins[middle] = False
            following[left] = stop
            ids[left] = self.merged[ranks[edge[united]]]
        begins = begins[:-1]
        spelled = np.unique(np.searchsorted(ends, np.flatnonzero(begins & (ids < 0)), side="right")).tolist()
        packed, cuts = ids[begins].astype(np.int32).tobytes(), (4 * np.cumsum(begins)[ends - 1]).tolist()
        result = [packed[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)]
        for i in spelled:
            result[i] = self._spell_out(words[i], result[i], begins[ends[i] - sizes[i] : ends[i]])
        return result

    def _spell_out(self, word: str, packed: bytes, begins: np.ndarray) -> bytes:
        """Replace characters outside the vocabulary by their UTF-8 bytes."""
        ids: list[int] = []
        for at, piece in zip(np.flatnonzero(begins).tolist(), np.frombuffer(packed, dtype=np.int32).tolist(), strict=True):
            ids += [piece] if piece >= 0 else [self.bytes.get(b, self.unknown) for b in word[at].encode()] if self.bytes else [self.unknown]
        return np.array(ids, dtype=np.int32).tobytes()


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    return PieceTable(path)


def encode_texts(texts: list[str], table: PieceTable, store: dict[str, bytes]) -> list[bytes]:
    """Packed ids of every text; `store` keeps the words encoded so far."""
    found = [table.words.findall(WORD_START + text.replace(" ", WORD_START)) if text else [] for text in texts]
    missing = list({word for words in found for word in words if word not in store})
    if len(store) + len(missing) > STORED_WORDS:
        store.clear()
        missing = list({word for words in found for word in words})
    if missing:
        store.update(zip(missing, table.encode_words(missing), strict=True))
    return [b"".join([store[word] for word in words]) for words in found]


def decode_ids(ids: np.ndarray, sizes: np.ndarray, table: PieceTable) -> list[str]:
    """The texts that the pieces spell, given end to end with the number of each text.

    The space that stands before every text goes. Unknown ids and control pieces are
    empty, and bytes that form no character become U+FFFD.
    """
    known = np.where((ids >= 0) & (ids < len(table.spelled_sizes)), ids, table.unknown)
    lengths = table.spelled_sizes[known]
    ends = np.cumsum(lengths)
    raw = table.spelled[np.repeat(table.spelled_starts[known] - ends + lengths, lengths) + np.arange(lengths.sum())].tobytes()
    cuts = np.append(0, ends)[np.append(0, np.cumsum(sizes))].tolist()
    return [raw[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:], strict=False)]


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """doc_id and piece_ids of every row; a null text has no pieces.

    `model` is a SentencePiece file of merge pieces at the same path on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, store = piece_table(model), {}
        for batch in text_slices(batches, "text", 1 << 20):
            packed = encode_texts(texts_of(batch), table, store)
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "piece_ids"])

    return bounded(documents.select("doc_id", "text")).mapInArrow(encode, "doc_id long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, piece_ids and the text that they spell; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in text_slices(batches, "piece_ids", 1 << 20):
            column = batch.column("piece_ids")
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            texts = decode_ids(pc.fill_null(column.flatten(), -1).to_numpy(zero_copy_only=False), sizes, table)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(texts, pa.string())], names=["doc_id", "piece_ids", "text"])

    return bounded(encoded.select("doc_id", "piece_ids")).mapInArrow(decode, "doc_id long, piece_ids array<int>, text string")

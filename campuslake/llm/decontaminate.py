"""Documents that contain benchmark passages, also slightly edited ones.

By the q-gram lemma a passage of m characters with at most k edits still shares m - q + 1 -
k * q of its q-grams with the text, all on nearby diagonals (place in the text minus place
in the passage). So q-grams found in the benchmark are counted per passage and diagonal
band, bands overlap by half so that no match is cut in two, and only regions that reach the
bound are aligned. Passages shorter than a q-gram are looked up as whole words, unedited.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.text_batches import bounded, keep_where, text_slices, texts_of

GRAM = 12
EDIT_SHARE = 15
FILTER_BITS = 22
# Repeats of up to so many characters are cut to the length that any passage can span.
PERIODS = (1, 2, 3, 4)
PAIR_BLOCK = 1 << 20
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 2 << 20
# Chinese and Japanese characters: written without spaces, each may begin or end a word.
UNSPACED = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32000))


def plain(text: str) -> bytes:
    """Lower case with single spaces: differences that are not edits."""
    return " ".join(text.lower().split()).encode()


def edit_budget(length: int) -> int:
    """One edit in EDIT_SHARE bytes, or as many as still leave a shared q-gram to find."""
    return max(0, min(length // EDIT_SHARE, (length - GRAM) // GRAM))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on."""
    base, codes = np.uint64(0x100000001B3), data.astype(np.uint64)
    two = codes[:-1] * base + codes[1:]
    four = two[:-2] * base**np.uint64(2) + two[2:]
    eight = four[:-4] * base**np.uint64(4) + four[4:]
    return (eight[:-4] * base**np.uint64(4) + four[8:]) * np.uint64(0x9E3779B97F4A7C15)


def edits_within(passage: bytes, region: bytes, budget: int) -> int | None:
    """Fewest edits that turn the passage into some part of the region, or None if over budget.

    Row by row over the passage, all places of the region at once; the region is no wider
    than the diagonal band around the match.
    """
    if passage in region:
        return 0
    letters, steps = np.frombuffer(region, dtype=np.uint8), np.arange(len(region) + 1)
    cost = np.zeros(len(region) + 1, dtype=np.int64)
    for row, letter in enumerate(passage, 1):
        after = cost + 1
        after[1:] = np.minimum(after[1:], cost[:-1] + (letters != letter))
        after[0] = row
        cost = np.minimum.accumulate(after - steps) + steps
        if cost.min() > budget:
            return None
    return int(cost.min())


def shortened(text: bytes, reach: int) -> bytes:
    """The text with every long repeat (`-----`, `=-=-=-`) cut to `reach` bytes and a few more.

    Any part of up to `reach` bytes occurs before if and only if it does after, so no
    match is lost or gained, and a line of a million dashes costs no more than a short one.
    """
    for period in PERIODS:
        if len(text) <= 2 * (reach + period):
            break
        data = np.frombuffer(text, dtype=np.uint8)
        same, step = data[period:] == data[:-period], reach // 2
        if same[: len(same) // step * step].reshape(-1, step).all(axis=1).any():
            ends = np.flatnonzero(np.concatenate([[True], ~same, [True]]))
            kept = np.ones(len(data), dtype=bool)
            spare = (np.diff(ends) - 1 - reach) // period * period
            for run in np.flatnonzero(spare > 0):
                kept[ends[run] + period : ends[run] + period + spare[run]] = False
            text = data[kept].tobytes()
    return text


@dataclass
class PassageIndex:
    """The q-grams of a block of benchmark passages, sorted by hash."""

    ids: list[int]
    passages: list[bytes]

    def __post_init__(self) -> None:
        parts = [gram_hashes(np.frombuffer(p, dtype=np.uint8)) for p in self.passages]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])[order]
        self.offset = np.concatenate([np.arange(len(p)) for p in parts])[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        self.lengths = lengths = np.array([len(p) for p in self.passages])
        self.budgets = np.array([edit_budget(n) for n in lengths.tolist()])
        self.bounds = lengths - GRAM + 1 - self.budgets * GRAM
        self.reach = int((lengths + 4 * (self.budgets + 1)).max()) + GRAM
        self.letters = np.stack([np.bincount(np.frombuffer(p, dtype=np.uint8), minlength=256) for p in self.passages])

    def matches(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """Text number, passage id and edits of every passage found in a text."""
        texts = [shortened(text, self.reach) for text in texts]
        joined = b"\n".join([*texts, b"\n" * GRAM])
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        hashes = gram_hashes(np.frombuffer(joined, dtype=np.uint8))
        places = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[places], side="left")
        found = np.searchsorted(self.hashes, hashes[places], side="right") - low
        owners, bands, counts = self._bands(places, low, found, len(joined))
        enough = counts >= self.bounds[owners]
        owners, bands = owners[enough], bands[enough]
        begins = bands * (self.budgets[owners] + 1) - len(joined)
        inside = np.searchsorted(starts, begins + self.lengths[owners] // 2, side="right") - 1
        # Neighbouring bands of a passage in one text are aligned as one region.
        first = np.ones(len(owners), dtype=bool)
        first[1:] = (np.diff(owners) != 0) | (np.diff(bands) > 1) | (np.diff(inside) != 0)
        runs = np.flatnonzero(first)
        lasts = begins[np.append(runs[1:], len(owners))[: len(runs)] - 1]
        best: dict[tuple[int, int], int] = {}
        for passage, text, begin, end in zip(owners[runs].tolist(), inside[runs].tolist(), begins[runs].tolist(), lasts.tolist(), strict=True):
            if best.get((text, passage)) == 0 or not 0 <= text < len(texts):
                continue
            budget, length = int(self.budgets[passage]), len(self.passages[passage])
            region = joined[max(begin - budget, starts[text]) : min(end + 2 * (budget + 1) + length + budget, starts[text + 1] - 1)]
            # Every letter that the region lacks takes an edit.
            if np.maximum(self.letters[passage] - np.bincount(np.frombuffer(region, dtype=np.uint8), minlength=256), 0).sum() > budget:
                continue
            edits = edits_within(self.passages[passage], region, budget)
            if edits is not None:
                best[text, passage] = min(edits, best.get((text, passage), edits))
        return [(text, self.ids[passage], edits) for (text, passage), edits in best.items()]


    def _bands(self, places: np.ndarray, low: np.ndarray, found: np.ndarray, shift: int) -> tuple[np.ndarray, ...]:
        """Passage, diagonal band and number of shared q-grams.

        Pairs of equal q-grams are listed for PAIR_BLOCK of them at a time, or for one place.
        """
        span = 2 * shift + 4
        keys, counts, start, ends = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0, np.cumsum(found)
        while start < len(places):
            done = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + PAIR_BLOCK, side="right")))
            own = found[start:stop]
            entry = np.repeat(low[start:stop] - np.cumsum(own) + own, own) + np.arange(own.sum())
            owner = self.owner[entry]
            band = (np.repeat(places[start:stop], own) - self.offset[entry] + shift) // (self.budgets[owner] + 1)
            new, n = np.unique(np.concatenate([owner * span + band + 1, owner * span + band]), return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), minlength=len(keys)).astype(np.int64)
            start = stop
        return keys // span, keys % span - 1, counts


class WordIndex:
    """Passages too short for a q-gram, by their number of characters."""

    def __init__(self, ids: list[int], passages: list[bytes]) -> None:
        self.ids: dict[str, set[int]] = defaultdict(set)
        for number, passage in zip(ids, passages, strict=True):
            self.ids[passage.decode()].add(number)
        self.sorted = {n: np.array(sorted(p for p in self.ids if len(p) == n)) for n in {len(p) for p in self.ids}}
        self.joins = np.array([unicodedata.category(chr(code))[0] in "LMN" for code in range(0x110000)])
        for low, high in UNSPACED:
            self.joins[low:high] = False

    def matches(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """Text number, passage id and 0 edits of every passage that stands between word boundaries."""
        lines = [text.decode() for text in texts]
        codes = np.frombuffer("\n".join(["", *lines, "\n" * GRAM]).encode("utf-32-le"), dtype=np.uint32)
        starts = np.cumsum([1, *(len(line) + 1 for line in lines)])
        word = self.joins[codes]
        border = np.concatenate([[True], ~(word[1:] & word[:-1])])
        found = set()
        for length, passages in self.sorted.items():
            places = np.flatnonzero(border[:-length] & border[length:])
            parts = np.lib.stride_tricks.sliding_window_view(codes, length)[places].view(f"<U{length}")[:, 0]
            nearest = passages[np.minimum(np.searchsorted(passages, parts), len(passages) - 1)]
            hits = np.flatnonzero(nearest == parts)
            owners = np.searchsorted(starts, places[hits], side="right") - 1
            found |= {(text, item) for text, part in set(zip(owners.tolist(), parts[hits].tolist(), strict=True)) for item in self.ids[part]}
        return [(text, item, 0) for text, item in sorted(found)]


@dataclass
class PassageSearch:
    """Benchmark passages with their ids; each task builds its indexes once, when it first searches."""

    ids: list[int]
    passages: list[bytes]

    @cached_property
    def indexes(self) -> list[PassageIndex | WordIndex]:
        result = []
        for index, short in ((PassageIndex, False), (WordIndex, True)):
            own = [(item, passage) for item, passage in zip(self.ids, self.passages, strict=True) if (len(passage) < GRAM) == short]
            if own:
                result.append(index(*map(list, zip(*own, strict=True))))
        return result

    def matches(self, texts: list[str]) -> list[tuple[int, int, int]]:
        """Text number, passage id and edits of every passage found in a text."""
        texts = [plain(text) for text in texts]
        return [match for index in self.indexes for match in index.matches(texts)]

    def absent(self, texts: list[str]) -> np.ndarray:
        """Whether each text is free of all passages."""
        free = np.ones(len(texts), dtype=bool)
        free[[text for text, _, _ in self.matches(texts)]] = False
        return free


def passage_searches(benchmark: DataFrame) -> Iterator[PassageSearch]:
    """The benchmark in blocks of BLOCK_BYTES, so that what travels to the executors is bounded however large it grows."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        kept = sorted((row["item_id"] or 0, text) for row in own if (text := plain(row["text"])))
        if kept:
            yield PassageSearch(*map(list, zip(*kept, strict=True)))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and edits for every benchmark item found in a document.

    Case and white space are ignored, and about one edit in EDIT_SHARE characters is
    allowed. Items shorter than a q-gram must occur as whole words without an edit. Null and
    empty texts match nothing. Each block of the benchmark takes one pass over the documents.
    """
    schema = "doc_id long, item_id long, edits int"

    def searched(known: PassageSearch) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text", SLICE_BYTES):
                found = known.matches(texts_of(batch))
                rows, items, edits = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(edits, pa.int32())],
                    names=["doc_id", "item_id", "edits"],
                )

        return bounded(documents.select("doc_id", "text")).mapInArrow(search, schema)

    results = [searched(known) for known in passage_searches(benchmark)]
    return reduce(DataFrame.unionByName, results) if results else documents.sparkSession.createDataFrame([], schema)


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item is found."""
    for known in passage_searches(benchmark):
        documents = keep_where(documents, known.absent, SLICE_BYTES)
    return documents

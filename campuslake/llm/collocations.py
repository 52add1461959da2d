"""Phrases whose words belong together, mined per language from a weighted de Bruijn graph.

Nodes are word sequences and edges are the longest grams, each leading from its first words
to its last ones. Every word of the corpus starts exactly one edge, cut short where its
piece of text ends. So only edges are counted over the corpus, and the count of any
shorter phrase is the flow through its node: the edges that begin with it, plus the
corrections from pieces that end inside it. Where all of a node's flow runs into one longer
phrase the path has no branch, and the node is compacted into that phrase.

A phrase can only be frequent if all words, pairs and triples in it are. Those are counted
first, and frequent ones set a bit in tables of fixed size. An edge ends where a bit is
unset, which changes no frequent count but keeps most of the rare edges out of the
shuffle. Two entries on one bit only cost a few edges more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.places import with_places
from campuslake.llm.text_batches import bounded, text_slices
from campuslake.session import work_dir

LONGEST = 5
UNKNOWN = "und"
SLICE_BYTES = 4 << 20
HELD_PHRASES = 1 << 18
# The tables have 2**PAIR_BITS and 2**TRIPLE_BITS bits and are put together from parts of 2**PART_BITS.
PAIR_BITS = 26
TRIPLE_BITS = 24
PART_BITS = 15
MIX = np.uint64(0x9E3779B97F4A7C15)
# A byte that no UTF-8 text holds stands for the end of a piece.
END = b"\xff"


def _folded() -> bytes:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(b".,;:!?\n\v\f\r")] = END[0]
    table[9] = 32
    return table.tobytes()


FOLDED = _folded()


def numbered_words(texts: list[bytes]) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """All words in order, the distinct ones, and each word's number among them; 0 ends a piece.

    Only A-Z are lower-cased, and only spaces and tabs separate words inside a piece.
    """
    words = (END + END.join(texts)).translate(FOLDED).replace(END, b" " + END + b" ").split()
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    return words, list(numbers), ids


def word_hashes(lang: str, distinct: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in distinct], dtype=np.uint64)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Slices of the texts, each divided by language."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        texts: defaultdict[str, list[bytes]] = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
            if text:
                texts[UNKNOWN if lang is None else lang].append(text)
        yield from texts.items()


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of words and of neighbouring pairs with their counts in a slice."""
    for lang, texts in by_language(batches):
        _, distinct, ids = numbered_words(texts)
        hashes = word_hashes(lang, distinct)
        both = (ids[:-1] > 0) & (ids[1:] > 0)
        pairs, found = np.unique((hashes[ids[:-1]] * MIX + hashes[ids[1:]])[both], return_counts=True)
        keys, counts = np.concatenate([hashes[1:], pairs]), np.concatenate([np.bincount(ids)[1:], found])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])


def _table(parts: DataFrame, size_bits: int) -> np.ndarray:
    """The whole table, from rows of part (from 0) and bits."""
    table = np.zeros((1 << (size_bits - PART_BITS), 1 << (PART_BITS - 3)), dtype=np.uint8)
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


def is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set; its highest bits say which one that is."""
    place = keys >> np.uint64(61 - (len(table).bit_length() - 1))
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A table of all words and pairs of neighbours seen at least min_count times."""
    frequent = bounded(texts).mapInArrow(_count_neighbours, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    place = F.shiftrightunsigned("key", 64 - PAIR_BITS) + 1
    part = (F.bitmap_bucket_number(place) - 1).alias("part")
    return _table(frequent.groupBy(part).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")), PAIR_BITS)


@dataclass
class Neighbours:
    """The words of a slice: which are common, and which follow on the one before as a frequent pair."""

    lang: str
    texts: list[bytes]
    pairs: np.ndarray

    def __post_init__(self) -> None:
        self.words, distinct, self.ids = numbered_words(self.texts)
        self.hashes = word_hashes(self.lang, distinct)
        self.common = is_set(self.pairs, self.hashes)[self.ids] & (self.ids > 0)
        self.follows = np.append(self.common[:-1] & self.common[1:], False)
        near = np.flatnonzero(self.follows)
        self.follows[near] = is_set(self.pairs, self.keys(near, 2))
        # Places of three words of which both pairs are frequent.
        self.threes = np.flatnonzero(self.follows[:-1] & self.follows[1:])

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the words from each place on."""
        keys = self.hashes[self.ids[at]]
        for step in range(1, length):
            keys = keys * MIX + self.hashes[self.ids[at + step]]
        return keys


def frequent_triples(texts: DataFrame, pairs: np.ndarray, min_count: int) -> np.ndarray:
    """A table of all triples seen at least min_count times.

    Every task counts into one array, whose cells stop at 255: enough to tell, as long as
    the sums are only held against that much.
    """
    enough, cells = min(min_count, 255), 1 << PART_BITS

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = np.zeros(1 << TRIPLE_BITS, dtype=np.uint8)
        for lang, own in by_language(batches):
            near = Neighbours(lang, own, pairs)
            places, n = np.unique(near.keys(near.threes, 3) >> np.uint64(64 - TRIPLE_BITS), return_counts=True)
            tallies[places] = np.minimum(tallies[places] + n, 255)
        filled = np.flatnonzero(tallies.reshape(-1, cells).any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int64()), pa.array([tallies[i * cells : (i + 1) * cells].tobytes() for i in filled], pa.binary())], names=["part", "cells"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: defaultdict[int, np.ndarray] = defaultdict(lambda: np.zeros(cells, dtype=np.int64))
        for batch in batches:
            for part, tallies in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                sums[part] += np.frombuffer(tallies, dtype=np.uint8)
        bits = [np.packbits(total >= enough, bitorder="little").tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(bits, pa.binary())], names=["part", "bits"])

    tallied = bounded(texts).mapInArrow(tally, "part long, cells binary")
    return _table(tallied.repartition("part").mapInArrow(add, "part long, bits binary"), TRIPLE_BITS)


def edges_of(near: Neighbours, triples: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, one place and count of every distinct edge.

    An edge starts at each common word and takes in up to LONGEST words while each
    follows on the ones before. Nodes are numbered exactly: edges of one length are told
    apart by the number of the node they leave and by their last word.
    """
    third = np.zeros(len(near.ids), dtype=bool)
    third[near.threes] = is_set(triples, near.keys(near.threes, 3))
    at = np.flatnonzero(near.common)
    node = near.ids[at]
    for length in range(1, LONGEST + 1):
        on = near.follows[at] if length == 1 else third[at + length - 2] & (length < LONGEST)
        _, first, counts = np.unique(node[~on], return_index=True, return_counts=True)
        yield length, at[~on][first], counts
        at = at[on]
        node = np.unique(node[on] * (near.ids.max(initial=0) + 1) + near.ids[at + length], return_inverse=True)[1]


def in_few_tasks(texts: DataFrame) -> DataFrame:
    """The texts in at most two partitions per core.

    Every task hands over each common phrase once. Tasks by file size grow in number with the
    corpus, as the frequent phrases do, and the rows handed over with the product of both.
    """
    return texts.coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)


def count_edges(texts: DataFrame, pairs: np.ndarray, triples: np.ndarray, most_held: int = HELD_PHRASES) -> DataFrame:
    """lang, phrase and n of every edge; a null phrase counts all words.

    A task adds up its slices before it hands over the counts. Where it would hold over
    most_held of them, it hands over the smaller half early and keeps adding to the others.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, defaultdict[bytes | None, int]] = defaultdict(lambda: defaultdict(int))
        for lang, own in by_language(batches):
            near, counts = Neighbours(lang, own, pairs), held[lang]
            counts[None] += np.count_nonzero(near.ids)
            for length, places, n in edges_of(near, triples):
                for place, times in zip(places.tolist(), n.tolist(), strict=True):
                    counts[b" ".join(near.words[place : place + length])] += times
            if sum(map(len, held.values())) > most_held:
                few = np.median([n for counts in held.values() for n in counts.values()])
                for name, counts in held.items():
                    yield _counted(name, {phrase: n for phrase, n in counts.items() if n <= few})
                    held[name] = defaultdict(int, {phrase: n for phrase, n in counts.items() if n > few})
        yield from map(_counted, held, held.values())

    return bounded(texts).mapInArrow(find, "lang string, phrase string, n long")


def _counted(lang: str, counts: dict[bytes | None, int]) -> pa.RecordBatch:
    phrases = pa.array(list(counts), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), phrases, pa.array(list(counts.values()), pa.int64())], names=["lang", "phrase", "n"])


def mine_collocations(documents: DataFrame, min_count: int = 100, keep: int = 2_000) -> DataFrame:
    """The `keep` strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z only) and split into pieces at `.,;:!?` and line breaks. A
    phrase of 2 to LONGEST words counts with at least min_count occurrences (a) inside pieces. Cut in two
    parts with l and r occurrences among the language's n words it scores floor(1000 a n / (l r));
    the weakest cut counts, the first one where several tie. Phrases inside a longer one that
    is as frequent are left out. Ranks go by score, then a, then phrase. Null texts are
    empty, and a null lang is `und`. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "collocations")
    texts = documents.select("lang", "text")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = frequent_pairs(texts, min_count)
    found = count_edges(in_few_tasks(texts), pairs, frequent_triples(texts, pairs, min_count))
    edges = written(found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "edges")
    totals = written(edges.where("phrase is null").select("lang", "n"), "totals")
    words = F.size(F.split("phrase", " "))
    begins = F.expr("transform(sequence(1, size(split(phrase, ' '))), k -> substring_index(phrase, ' ', k))")
    flows = edges.where("phrase is not null").select("lang", F.explode(begins).alias("phrase"), "n")
    nodes = written(
        flows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).withColumn("words", words), "nodes"
    )
    parts = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    unbranched = nodes.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "n").distinct()
    phrases = nodes.where("words > 1").join(unbranched, ["lang", "phrase", "n"], "left_anti")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")
    })
    for side, size in (("left", "l"), ("right", "r")):
        cuts = cuts.join(nodes.select("lang", F.col("phrase").alias(side), F.col("n").alias(size)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n")}
    scored = cuts.withColumnRenamed("n", "a").join(totals, "lang").withColumn(
        "score", F.call_function("div", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), exact["l"] * exact["r"])
    )
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    ranked = with_places(weakest, "lang", [F.desc("score"), F.desc("a"), "phrase"], f"{folder}/groups").where(F.col("place") < keep)
    return ranked.select("lang", (F.col("place") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")

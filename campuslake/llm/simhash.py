"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Copies share a fingerprint, so documents are first reduced to distinct fingerprints. Those
are packed into tiles by the population counts of their two 32-bit halves. Two
fingerprints differ in at least as many bits as their counts do, so only tiles whose
counts differ by no more than the radius are compared, each pair exactly: exclusive-or and
bit count in numpy. A comparison returns a spanning forest of the links it found, never
all pairs of a large group, and connected components join the forests.

The comparison is exact and therefore quadratic in the distinct fingerprints of
neighbouring tiles; everything else grows with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.components import smallest_reachable
from campuslake.llm.text_batches import bounded, text_slices, texts_of
from campuslake.session import work_dir

SEED = 42
TILE_ROWS = 32_768
BLOCK_ROWS = 1_024
HOT_SHARE = 256


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit i is set when it is set in over half of the shingles' XXH64 hashes.

    Only A-Z are lower-cased and only ASCII white space separates words. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: count - 1] + 1).tolist()]
    stops = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops, strict=True)], dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, a hash of the text (content), and its fingerprint as a long holding the 64 bits."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            bits = np.array([fingerprint(text, shingle_words) for text in texts_of(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array(bits.view(np.int64))], names=["doc_id", "content", "bits"]
            )

    texts = documents.select("doc_id", F.xxhash64("text").alias("content"), "text")
    return bounded(texts).mapInArrow(compute, "doc_id long, content long, bits long")


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of linked positions; root always points straight at a tree's top."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        if len(left):
            root[np.maximum(a, b)] = np.minimum(a, b)
            while not np.array_equal(above := root[root], root):
                root = above
    return root


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (right counted on from left) of links that connect what the radius does."""
    root = np.arange(len(left) + len(right))
    for i in range(0, len(left), BLOCK_ROWS):
        rows = left[i : i + BLOCK_ROWS, None]
        for j in range(0, len(right), BLOCK_ROWS):
            near = np.bitwise_count(rows ^ right[None, j : j + BLOCK_ROWS]) <= radius
            if near.any():
                a, b = np.nonzero(near)
                root = _merge(root, a + i, b + j + len(left))
    below = np.flatnonzero(root != np.arange(len(root)))
    return below, root[below]


def _tiles(classes: DataFrame, radius: int) -> tuple[DataFrame, DataFrame]:
    """Packed tiles, and pairs of tiles whose half counts are within the radius.

    Tiles have about TILE_ROWS fingerprints: a crowded pair of counts is divided by hash.
    There are at most 33 * 33 pairs of counts, so the table of their sizes is small.
    """
    cell = classes.withColumns({
        "high": F.bit_count(F.shiftrightunsigned("bits", 32)), "low": F.bit_count(F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)))
    })
    sizes = cell.groupBy("high", "low").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))
    tiles = (
        cell.join(F.broadcast(sizes), ["high", "low"])
        .withColumn("part", F.pmod(F.xxhash64("bits"), "parts"))
        .groupBy("high", "low", "part")
        .agg(F.collect_list("bits").alias("bits"))
        .select(F.struct("high", "low", "part").alias("tile"), "bits")
    )
    names = sizes.select("high", "low", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    steps = F.array(*[
        F.struct(F.lit(h).alias("h"), F.lit(w).alias("w"))
        for h in range(-radius, radius + 1) for w in range(-radius, radius + 1) if abs(h) + abs(w) <= radius
    ])
    near = names.select(F.struct("high", "low", "part").alias("tile"), F.explode(steps).alias("by"))
    others = names.select(F.col("high").alias("h2"), F.col("low").alias("l2"), F.struct("high", "low", "part").alias("other"))
    pairs = near.join(
        others, (F.col("tile.high") + F.col("by.h") == F.col("h2")) & (F.col("tile.low") + F.col("by.w") == F.col("l2"))
    ).where(F.col("tile") <= F.col("other"))
    return tiles, pairs.select("tile", "other")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id, content and group of every row.

    Fingerprints link at `radius` or fewer differing bits; component_id is the smallest
    doc_id reachable over links. Null and empty texts have fingerprint 0 and link like
    any other. Rows without a doc_id are grouped like all others; a group without any has a
    null component_id. `group` tells groups apart in any case, and `content` (a hash of the text) rows that
    share a doc_id. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "simhash")
    fingerprints(documents, shingle_words).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bits, others = (batch.column(c)[i].values.to_numpy() for c in ("bits", "others"))
                a, b = spanning_links(bits.view(np.uint64), others.view(np.uint64), radius)
                both = np.concatenate([bits, others])
                apart = both[a] != both[b]
                yield pa.RecordBatch.from_arrays([pa.array(both[a][apart]), pa.array(both[b][apart])], names=["a", "b"])

    tiles, pairs = _tiles(classes, radius)
    compared = pairs.join(tiles, "tile").join(
        tiles.select(F.col("tile").alias("other"), F.col("bits").alias("others")), "other"
    )
    links = bounded(compared.select("bits", "others")).mapInArrow(compare, "a long, b long")
    grouped = classes.join(smallest_reachable(links).withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "copies", "first_doc", F.coalesce("component", "bits").alias("group")
    )
    labelled = grouped.drop("first_doc").join(grouped.groupBy("group").agg(F.min("first_doc").alias("component_id")), "group")
    labelled.write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    # A fingerprint with over 1/HOT_SHARE of all rows would crowd one task of the join;
    # there are fewer than HOT_SHARE of them, so they are broadcast.
    total = marked.count()
    hot = F.broadcast(labelled.where(F.col("copies") * HOT_SHARE > total).drop("copies"))
    cold = labelled.where(F.col("copies") * HOT_SHARE <= total).drop("copies")
    found = marked.join(hot, "bits").unionByName(marked.join(hot.select("bits"), "bits", "left_anti").join(cold, "bits"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "content", "group")

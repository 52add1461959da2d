"""Exact nearest vectors by inner product, in blocks sorted by length.

Vectors are rotated onto the directions that hold most of the corpus (the singular vectors
of all rows), so the first coordinates carry most of a product. By the Cauchy-Schwarz
inequality the rest adds at most the product of the remaining lengths: a pair whose bound
stays under the query's current k-th best score is never multiplied out, and a block of
short vectors is skipped at once. The longest vectors are searched first, which gives every
query a floor before the other blocks are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.text_batches import bounded
from campuslake.session import work_dir

BLOCK_ROWS = 4_096
QUERY_BLOCK_BYTES = 8 << 20
BANDS = 24
QUERY_ROWS = 128
ROUNDING = 1e-6
PACKED = "block int, longest double, ids binary, data binary"


def _whole_vectors(vectors: DataFrame, query: Column, scale: float, folder: str) -> DataFrame:
    """Usable vectors as floor(scale * x), with their squared length and width; exact copies once."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, rows = [], []
            for i, row in enumerate(batch.column("embedding")):
                values = row.values.cast(pa.float64()) if row.is_valid else None
                if values is not None and values.null_count == 0 and np.isfinite(values.to_numpy()).all():
                    kept.append(i)
                    rows.append(np.floor(scale * values.to_numpy()))
            chosen = batch.select(["vec_id", "query"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array([float(r @ r) for r in rows], pa.float64()), pa.array(map(len, rows), pa.int32()),
                 pa.array(rows, pa.list_(pa.float64()))],
                names=["vec_id", "query", "square", "width", "whole"],
            )

    known = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", F.coalesce(query, F.lit(False)).alias("query"), "embedding")
    # Only rows whose vec_id repeats are compared with each other; all others stay in place.
    known.groupBy("vec_id").count().where("count > 1").select("vec_id").write.parquet(folder)
    repeated = vectors.sparkSession.read.parquet(folder)
    rows = known.join(repeated, "vec_id", "left_anti").unionByName(known.join(repeated, "vec_id", "left_semi").distinct())
    return bounded(rows).mapInArrow(convert, "vec_id long, query boolean, square double, width int, whole array<double>")


def _blocks(rows: DataFrame, count: int, width: int, block_rows: int) -> DataFrame:
    """About block_rows vectors a row, in ranges of descending length.

    Shorter vectors are filled up with zeros. Single precision holds whole numbers below
    2**24 exactly and halves what is sent.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, squares, whole = [], [], []
        for batch in batches:
            ids += batch.column("vec_id").to_pylist()
            squares += batch.column("square").to_pylist()
            whole += [row.values.to_numpy() for row in batch.column("whole")]
        if ids:
            order = np.lexsort((ids, -np.array(squares)))
            matrix = np.zeros((len(ids), width))
            for target, i in zip(matrix, order, strict=True):
                target[: len(whole[i])] = whole[i]
            kind = np.float32 if np.abs(matrix).max(initial=0) < 1 << 24 else np.float64
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([float(np.sqrt(max(squares)))]),
                 pa.array([np.array(ids, dtype=np.int64)[order].tobytes()]), pa.array([matrix.astype(kind).tobytes()])],
                names=["block", "longest", "ids", "data"],
            )

    parts = max(1, -(-count // block_rows))
    return rows.repartitionByRange(parts, F.desc("square"), "vec_id").select("vec_id", "square", "whole").mapInArrow(pack, PACKED)


def _unpack(ids: bytes, data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, dtype=np.int64)
    item = len(data) // max(1, len(names) * width)
    return names, np.frombuffer(data, dtype=np.float32 if item == 4 else np.float64).reshape(len(names), width).astype(np.float64)


def _directions(blocks: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, strongest first, from their summed outer products."""

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for ids, data in zip(batch.column("ids").to_pylist(), batch.column("data").to_pylist(), strict=True):
                matrix = _unpack(ids, data, width)[1]
                total += matrix.T @ matrix
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    sums = (
        blocks.select("ids", "data").mapInArrow(outer, "i int, row array<double>")
        .select("i", F.posexplode("row").alias("j", "product"))
        .groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    )
    products = np.zeros((width, width))
    products[sums["i"], sums["j"]] = sums["product"]
    return np.linalg.eigh(products)[1][:, ::-1]


def best_products(
    queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], floors: np.ndarray, k: int, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vec_id and score of the k best rows of each query, none below its floor.

    Rows come in descending length. Equal scores go to the smaller vec_id, and a query
    never finds itself.
    """
    (query_ids, wanted), (row_ids, matrix) = queries, rows
    lead = max(1, matrix.shape[1] // 4)
    turned, lengths = matrix @ directions, np.linalg.norm(matrix, axis=1)
    rest = np.linalg.norm(turned[:, lead:], axis=1)
    # No partial sum of a product exceeds the product of the lengths, so single precision is exact here.
    kind = np.float32 if lengths.max(initial=0) * np.linalg.norm(wanted, axis=1).max(initial=0) < 1 << 24 else np.float64
    rounding = max(ROUNDING, 8 * (lead + 8) * np.finfo(kind).eps)
    answers, ahead = matrix.astype(kind).T, np.column_stack([turned[:, :lead], rest]).astype(kind).T
    found = []
    for at in range(0, len(wanted), QUERY_ROWS):
        part, floor = wanted[at : at + QUERY_ROWS], floors[at : at + QUERY_ROWS]
        own = np.linalg.norm(part, axis=1)
        long_enough = (lengths * own.max() * (1 + ROUNDING) + ROUNDING >= floor.min()).sum()
        aimed = part @ directions
        aimed = np.column_stack([aimed[:, :lead], np.linalg.norm(aimed[:, lead:], axis=1)]).astype(kind)
        margin = rounding * (1 + own * lengths.max(initial=0))
        hopeful = aimed @ ahead[:, :long_enough] >= (floor - margin).astype(kind)[:, None]
        if np.count_nonzero(hopeful) * 8 < hopeful.size:
            i, j = np.divmod(np.flatnonzero(hopeful), long_enough)
            scores = np.einsum("nd,nd->n", part[i], matrix[j])
            kept = scores >= floor[i]
            i, j, scores = i[kept], j[kept], scores[kept]
        else:
            products = part.astype(kind) @ answers[:, :long_enough]
            kept = products >= floor.astype(kind)[:, None]
            if np.count_nonzero(kept) > 4 * k * len(part) and long_enough > k:
                products[query_ids[at : at + QUERY_ROWS, None] == row_ids[:long_enough]] = -np.inf
                kept = products >= np.maximum(floor, np.partition(products, -k, axis=1)[:, -k])[:, None]
            i, j = np.divmod(np.flatnonzero(kept), long_enough)
            scores = products[i, j].astype(np.float64)
        other = query_ids[at + i] != row_ids[j]
        i, j, scores = i[other], j[other], scores[other]
        found.append(_first_k(i + at, row_ids[j], scores, k))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _first_k(i: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query number i, ties to the smaller vec_id."""
    order = np.lexsort((ids, -scores, i))
    i, ids, scores = i[order], ids[order], scores[order]
    best = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[best], ids[best], scores[best]


def _raised(floors: np.ndarray, i: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The floors, raised to the lowest score of each query that has k of them."""
    least = np.full(len(floors), np.inf)
    np.minimum.at(least, i, scores)
    return np.where(np.bincount(i, minlength=len(floors)) == k, np.maximum(floors, least), floors)


def top_products(vectors: DataFrame, query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k largest inner products per query.

    `query` marks the rows that ask; every other usable row may answer. Components become
    floor(scale * x), and scores are exact while they stay below 2**53. Vectors that are
    null or hold a null or non-finite component take no part, nor do rows without a vec_id. Exact
    copies of a row count once. Rows that share a vec_id with different vectors answer and
    ask each by itself, but never find each other. Queries meet all rows block by block,
    except blocks whose longest vector can't reach any query's floor. A task keeps the best
    answers of one block of queries, so its memory does not grow with the rows.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "top-products")
    _whole_vectors(vectors, query, scale, f"{folder}/repeated").write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    count, asked, width = whole.agg(F.count(F.lit(1)), F.count_if("query"), F.max("width")).first()
    schema = "query_id long, vec_id long, score long"
    if not asked or not width:
        none = spark.createDataFrame([], schema)
        return none.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    _blocks(whole, count, width, BLOCK_ROWS).write.parquet(f"{folder}/rows")
    blocks = spark.read.parquet(f"{folder}/rows")
    directions = _directions(blocks, width)
    # Two numbers per block, in descending length.
    numbers, longest = map(np.array, zip(*blocks.select("block", "longest").orderBy("block").collect(), strict=True))
    first = blocks.where(F.col("block") == int(numbers[0])).first()

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give every query the k-th best score among the longest vectors."""
        head = _unpack(first["ids"], first["data"], width)
        for batch in batches:
            floors, reached = [], []
            for ids, data in zip(batch.column("ids").to_pylist(), batch.column("data").to_pylist(), strict=True):
                queries = _unpack(ids, data, width)
                i, _, scores = best_products(queries, head, np.full(len(queries[0]), -np.inf), k, directions)
                floor = _raised(np.full(len(queries[0]), -np.inf), i, scores, k)
                floors.append(floor.tobytes())
                own = np.linalg.norm(queries[1], axis=1).max()
                reached.append(numbers[: (longest * own * (1 + ROUNDING) + ROUNDING >= floor.min()).sum()].tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(floors, pa.binary()), pa.array(reached, pa.list_(pa.int32()))], names=[*batch.schema.names, "floors", "reached"]
            )

    asking_rows = max(BLOCK_ROWS, QUERY_BLOCK_BYTES // (4 * width))
    _blocks(whole.where("query"), asked, width, asking_rows).mapInArrow(
        with_floors, f"{PACKED}, floors binary, reached array<int>"
    ).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries is followed by the blocks of rows it has to meet."""

        def answer() -> pa.RecordBatch:
            i, ids, scores = _first_k(*map(np.concatenate, zip(*found, strict=True)), k)
            return pa.RecordBatch.from_arrays(
                [pa.array(i + (block << 32)), pa.array(asking[0][i]), pa.array(ids), pa.array(scores.astype(np.int64))],
                names=["query_row", "query_id", "vec_id", "score"],
            )

        found = []
        for batch in batches:
            for part in batch.to_pylist():
                vectors = _unpack(part["ids"], part["data"], width)
                if part["floors"] is not None:
                    if found:
                        yield answer()
                    block, asking, floors, found = part["block"], vectors, np.frombuffer(part["floors"]), []
                    continue
                found.append(best_products(asking, vectors, floors, k, directions))
                # The best so far are merged whenever as many new ones have come.
                if len(found) == 1 or sum(len(i) for i, _, _ in found[1:]) >= len(found[0][0]):
                    found = [_first_k(*map(np.concatenate, zip(*found, strict=True)), k)]
                    floors = _raised(floors, found[0][0], found[0][2], k)
        if found:
            yield answer()

    # A block of queries goes once to each band of row blocks, and every row block once to each block of queries that reaches it.
    reached = queries.select("block", F.explode("reached").alias("row_block")).withColumn("band", F.col("row_block") % BANDS)
    asking = queries.join(F.broadcast(reached.select("block", "band").distinct()), "block").select(
        "block", "band", F.lit(-1).alias("row_block"), "ids", "data", "floors"
    )
    answering = blocks.select(F.col("block").alias("row_block"), "ids", "data").join(F.broadcast(reached), "row_block").select(
        "block", "band", "row_block", "ids", "data", F.lit(None).cast("binary").alias("floors")
    )
    # Four partitions for each pair of block and band, so that few tasks get two of them.
    parts = 4 * BANDS * -(-asked // asking_rows)
    ordered = asking.unionByName(answering).repartition(parts, "block", "band").sortWithinPartitions("block", "band", "row_block")
    found = bounded(ordered.select("block", "ids", "data", "floors")).mapInArrow(search, f"query_row long, {schema}")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

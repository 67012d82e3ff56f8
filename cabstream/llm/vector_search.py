"""Exact top-k search by inner product, pruned by segment statistics.

A vector is cut into segments. The sum of a segment and the length of what is
left after taking out its mean bound the segment's part of any inner product
from above, and so the distance from below. Bounds are taken over few long
segments first and then over more short ones; only vectors that no bound rules
out are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstream.llm.stored import store

BLOCK = 4096
SEGMENTS = (4, 16)
_EXACT = float(1 << 53)
_LONG = np.iinfo(np.int64)


def scaled(vectors: pa.Array, scale: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that take part, and their components as floor(scale * x).

    Null vectors and those with null, infinite or undefined components are left out.
    """
    rows, out = [], []
    for i, vector in enumerate(vectors):
        if vector.is_valid and not vector.values.null_count:
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(values).all():
                rows.append(i)
                out.append(np.floor(scale * values))
    return np.array(rows, np.int64), out


def _blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Blocks of up to 4,096 vectors of one length: their ids, positions and components, packed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows, values = scaled(batch.column(1), scale)
            by_width: dict[int, list[int]] = {}
            for i, v in enumerate(values):
                by_width.setdefault(len(v), []).append(i)
            for width, members in by_width.items():
                for start in range(0, len(members), BLOCK):
                    part = members[start:start + BLOCK]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([width], pa.int32()), pa.array([[ids[rows[i]] for i in part]], pa.list_(pa.int64())),
                         pa.array([np.concatenate([values[i] for i in part]).tobytes()], pa.binary())],
                        ["width", "ids", "vectors"])

    packed = vectors.mapInArrow(pack, "width int, ids array<bigint>, vectors binary")
    return packed.withColumn("block", F.monotonically_increasing_id())


def _queries(blocks: DataFrame, every: int) -> DataFrame:
    """The vectors whose id is divisible by ``every``, packed likewise, with the place of each."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for width, ids, packed, block in zip(*batch.columns, strict=True):
                matrix = _matrix(packed, len(ids), width.as_py())
                group = held.setdefault(width.as_py(), [])
                group += [(i, block.as_py(), at, matrix[at].tobytes()) for at, i in enumerate(ids.as_py())
                          if i is not None and i % every == 0]
                while len(group) >= BLOCK:
                    yield _packed_queries(width.as_py(), group[:BLOCK])
                    del group[:BLOCK]
        for width, group in held.items():
            if group:
                yield _packed_queries(width, group)

    return blocks.select("width", "ids", "vectors", "block").mapInArrow(
        pick, "of_width int, query_ids array<bigint>, blocks array<bigint>, places array<bigint>, queries binary")


def _packed_queries(width: int, group: list) -> pa.RecordBatch:
    longs = [pa.array([[g[i] for g in group]], pa.list_(pa.int64())) for i in range(3)]
    return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), *longs, pa.array([b"".join(g[3] for g in group)], pa.binary())],
                                      ["of_width", "query_ids", "blocks", "places", "queries"])


def _met(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of vectors beside every block of queries of the same length.

    Most vectors have one length, so the blocks of a length are dealt to the cells of a grid, about as many rows and
    columns as the square root of the blocks on either side. Each cell is a join of its own.
    """
    down, across = (max(1, math.isqrt(side.count())) for side in (blocks, queries))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = blocks.withColumn("row", F.pmod(F.xxhash64("block"), F.lit(down)).cast("int")).withColumn("column", every(across))
    right = (queries.withColumn("of_column", F.pmod(F.monotonically_increasing_id(), F.lit(across)).cast("int"))
             .withColumn("of_row", every(down)))
    same = (F.col("width") == F.col("of_width")) & (F.col("row") == F.col("of_row")) & (F.col("column") == F.col("of_column"))
    return left.join(right, same).select("width", "ids", "vectors", "block", "query_ids", "blocks", "places", "queries")


def _matrix(packed: pa.Scalar, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.float64).reshape(rows, width)


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Each segment's sum, scaled by its length, and spread; the product of two such rows bounds the inner product."""
    width = matrix.shape[1]
    starts = np.unique(np.linspace(0, width, min(segments, width), endpoint=False).astype(int))
    lengths = np.diff([*starts, width])
    means = np.add.reduceat(matrix, starts, axis=1) / lengths
    spread = np.sqrt(np.add.reduceat((matrix - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1))
    return np.concatenate([means * np.sqrt(lengths), spread], axis=1)


def best_matches(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, list[int]]]:
    """For each query: its number, the rows of its k best vectors (ties to the smaller id) and their scores.

    ``own`` is the row that is the query itself, or -1.
    """
    n, width = vectors.shape
    exact = width == 0 or np.abs(queries).max() * np.abs(vectors).max() * width < _EXACT
    if not exact or not width:
        whole = [[int(x) for x in row] for row in vectors]
        for q, query in enumerate(queries):
            parts = [int(x) for x in query]
            scores = [min(max(sum(a * b for a, b in zip(parts, row, strict=True)), _LONG.min), _LONG.max) for row in whole]
            order = sorted((r for r in range(n) if r != own[q]), key=lambda r: (-scores[r], ids[r]))[:k]
            yield q, np.array(order, int), [scores[r] for r in order]
        return
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    for q, query in enumerate(queries):
        bounds = levels[0][1] @ levels[0][0][q]
        if own[q] >= 0:
            bounds[own[q]] = -np.inf
        alive = np.arange(n)
        if n > k:
            likely = np.argpartition(-bounds, k - 1)[:k]
            least = np.sort(vectors[likely] @ query)[0] if own[q] not in likely else -np.inf
            slack = 1e-9 * (1 + np.abs(bounds[likely]).max()) if np.isfinite(least) else 0
            alive = np.flatnonzero(bounds >= least - slack)
            for of_queries, of_vectors in levels[1:]:
                alive = alive[of_vectors[alive] @ of_queries[q] >= least - slack]
        alive = alive[alive != own[q]]
        scores = vectors[alive] @ query
        best = np.lexsort((ids[alive], -scores))[:k]
        yield q, alive[best], [int(x) for x in scores[best]]


def top_matches(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of each vector whose id is divisible by ``every``, over all other rows.

    ``vectors`` needs vec_id and embedding. A score is the inner product of
    components floor(scale * x), as whole numbers; beyond 64 bits it is the
    nearest 64-bit number. Returns query_id, rank from 1, vec_id and score; ties
    go to the smaller vec_id. Vectors with null or non-finite components take no
    part, those of another length don't match, and neither do rows without an id.
    Rows that repeat an id are searched one by one. Every block of queries meets
    every block of vectors once; no other pairs of rows are formed.
    """
    blocks = store(_blocks(vectors.where("vec_id is not null").select("vec_id", "embedding"), scale), "vector-blocks")
    queries = store(_queries(blocks, every), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, packed, block, query_ids, blocks_of, places, wanted in zip(*batch.columns, strict=True):
                ids, asked = np.array(ids.as_py(), np.int64), query_ids.as_py()
                homes, places = np.array(blocks_of.as_py()), np.array(places.as_py())
                own = np.where(homes == block.as_py(), places, -1)
                rows = [(asked[q], int(homes[q]), int(places[q]), int(ids[r]), score) for q, found, scores in best_matches(
                    _matrix(wanted, len(asked), width.as_py()), _matrix(packed, len(ids), width.as_py()), ids, own, k)
                    for r, score in zip(found, scores, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)],
                                                 ["query_id", "block", "place", "vec_id", "score"])

    met = _met(blocks, queries)
    found = met.mapInArrow(search, "query_id bigint, block bigint, place bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id", "block", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Exact top-k search by inner product, with block-at-a-time pruning.

Documents (integer vectors) are ordered so that similar ones are neighbours, and
cut into ranges of blocks. A block's greatest and least value of each component
bound the inner product of any of its documents with a query. Each query takes a
range's blocks by falling bound and scores them through the stored block, until
the next bound falls below its k-th best score. Scores found in earlier ranges
carry over to the next.

Queries come to the tasks in portions of bounded size, one pass over the documents
for each. Only each task's best documents per query are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biocatalog.llm.storage import stored
from biocatalog.llm.vectors import in_blocks, matrix_of

BLOCK_ROWS = 32
RANGE_ROWS = 4096
# Queries of one pass, in bytes of their vectors.
PORTION_BYTES = 32 << 20
# Blocks that a query scores first in each range; each later step takes GROWTH times as many.
FIRST_BLOCKS, GROWTH = 4, 8
# Integers up to this size are exact as floating-point numbers.
EXACT = 2.0**53


def neighbours_together(x: np.ndarray) -> np.ndarray:
    """An order in which each run of ``BLOCK_ROWS`` vectors is a narrow box: the
    vectors are halved along their widest component, again and again."""
    done, waiting = [], [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= BLOCK_ROWS:
            done.append(rows)
            continue
        part = x[rows]
        half = (len(rows) // BLOCK_ROWS + 1) // 2 * BLOCK_ROWS
        cut = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], half)
        waiting += [rows[cut[half:]], rows[cut[:half]]]
    return np.concatenate(done)


def document_ranges(documents: DataFrame) -> DataFrame:
    """``vec_id, row, x`` as stored ranges of blocks. Vectors whose first
    components have equal signs come to the same ranges."""
    signs = F.aggregate(F.slice("x", 1, 16), F.lit(0), lambda bits, c: bits * 2 + (c > 0).cast("int"))
    near = documents.withColumn("signs", signs).repartitionByRange("signs", "row").drop("signs")
    return stored(in_blocks(near, RANGE_ROWS, neighbours_together), "search-ranges")


class _Range:
    """The blocks of one document range, and bounds of their scores."""

    def __init__(self, ids: bytes, rows: bytes, x: bytes, width: int):
        self.x = matrix_of(x, width)
        self.ids, self.rows = np.frombuffer(ids, np.int64), np.frombuffer(rows, np.int64)
        starts = np.arange(0, len(self.x), BLOCK_ROWS)
        self.greatest, self.least = (reduce.reduceat(self.x, starts).astype(float) for reduce in (np.maximum, np.minimum))
        self.length = float(np.sqrt((self.x.astype(float) ** 2).sum(1).max()))
        self.floats = self.x.astype(float)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No document of a block scores higher than this (queries x blocks)."""
        values = queries.astype(float)
        found = np.maximum(values, 0) @ self.greatest.T + np.minimum(values, 0) @ self.least.T
        largest = np.maximum(np.abs(self.greatest), np.abs(self.least)).max(initial=0)
        return found + np.abs(values).sum(1)[:, None] * (largest * 1e-12)  # rounding

    def scores(self, places: np.ndarray, query: np.ndarray) -> np.ndarray:
        length = self.length * float(np.sqrt((query.astype(float) ** 2).sum()))
        if length < EXACT:
            return (self.floats[places] @ query.astype(float)).astype(np.int64)
        if length >= 2.0**63:
            raise OverflowError("a score does not fit 64 bits; scale the vectors by less")
        return self.x[places] @ query

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, best: tuple[np.ndarray, np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best scores and ids of ``best`` and this range."""
        order, at, step = np.argsort(-bounds), 0, FIRST_BLOCKS
        while at < len(order):
            kth = best[0][-1] if len(best[0]) == count else -np.inf
            blocks = order[at : at + step]
            blocks = blocks[bounds[blocks] >= kth]
            if not len(blocks):
                break
            places = (blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
            places = places[places < len(self.x)]
            scores = self.scores(places, query)
            good = (scores >= kth) & (self.rows[places] != own)
            scores, ids = np.append(best[0], scores[good]), np.append(best[1], self.ids[places[good]])
            first = np.lexsort((ids, -scores))[:count]
            best = scores[first], ids[first]
            at, step = at + step, step * GROWTH
        return best


def _portions(queries: DataFrame, width: int) -> Iterator[list[tuple[bytes, bytes, bytes]]]:
    """All queries, as packed blocks that together hold at most ``PORTION_BYTES``."""
    portion, size = [], 0
    for block in in_blocks(queries, max(1, PORTION_BYTES // (16 * width))).toLocalIterator():
        if portion and size + len(block.x) > PORTION_BYTES:
            yield portion
            portion, size = [], 0
        portion.append((bytes(block.vec_id), bytes(block.row), bytes(block.x)))
        size += len(block.x)
    if portion:
        yield portion


def most_similar(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """For each vector for which ``is_query`` holds, the ``count`` other vectors
    with the greatest inner product: ``query_id, rank, vec_id, score``; of equal
    scores the smaller ``vec_id`` comes first.

    ``vectors``: columns ``vec_id`` and ``x``, as :func:`vectors.scaled` gives
    them. Every row but the query's own is searched, equal vectors and repeated
    ids included. A vector without an id cannot be named in a result, so it takes
    no part. Fewer vectors than ``count`` give fewer rows."""
    spark = vectors.sparkSession
    known = vectors.filter(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint"), F.monotonically_increasing_id().alias("row"), "x")
    known = stored(known, "search-vectors")
    first = known.first()
    found = spark.createDataFrame([], "query_row bigint, query_id bigint, vec_id bigint, score bigint")
    if first is not None:
        width, ranges = len(first.x), document_ranges(known)
        # A task goes through many ranges, so that its scores carry over.
        ranges = ranges.coalesce(2 * spark.sparkContext.defaultParallelism)
        for portion in _portions(known.filter(is_query), width):
            found = found.union(stored(_best(_search(ranges, portion, width, count), count), "search-found"))
    ranked = found.withColumn("rank", F.row_number().over(_by_score()))
    return ranked.select("query_id", "rank", "vec_id", "score")


def _by_score():
    return Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")


def _best(found: DataFrame, count: int) -> DataFrame:
    return found.withColumn("rank", F.row_number().over(_by_score())).filter(F.col("rank") <= count).drop("rank")


def _search(ranges: DataFrame, portion: list[tuple[bytes, bytes, bytes]], width: int, count: int) -> DataFrame:
    """Each task's best documents for the queries of one portion."""
    shared = ranges.sparkSession.sparkContext.broadcast(portion)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = (np.concatenate([np.frombuffer(block[i], np.int64) for block in shared.value]) for i in (0, 1))
        queries = np.concatenate([matrix_of(block[2], width) for block in shared.value])
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for packed in zip(*(batch.column(c) for c in ("vec_id", "row", "x"))):
                documents = _Range(*(value.as_py() for value in packed), width)
                for at in range(0, len(queries), 1024):
                    bounds = documents.bounds(queries[at : at + 1024])
                    for i, own in enumerate(bounds, at):
                        best[i] = documents.search(queries[i], rows[i], own, best[i], count)
        each = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in best])
        columns = [rows[each], ids[each], *(np.concatenate([b[i] for b in best]) for i in (1, 0))]
        yield pa.record_batch([pa.array(c) for c in columns], names=["query_row", "query_id", "vec_id", "score"])

    return ranges.mapInArrow(search, "query_row bigint, query_id bigint, vec_id bigint, score bigint")

"""Embedding vectors as integers, and as matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scaled(vectors: DataFrame, key: str, factor: int, shift: int = 0, column: str = "embedding") -> DataFrame:
    """``key`` and ``x``, each component as ``floor(factor * c) + shift``.

    Vectors that are null or hold null or non-finite components take no part;
    nor do vectors of another length than most (of equally common lengths, the
    greatest counts). Repeated rows stay; other columns are ignored."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    x = F.transform(column, lambda c: F.floor(c.cast("double") * factor).cast("bigint") + shift)
    rows = vectors.filter(F.col(column).isNotNull() & F.coalesce(finite, F.lit(False))).select(F.col(key), x.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().filter("length > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).select("length").limit(1)
    return rows.join(F.broadcast(usual), F.size("x") == F.col("length"), "left_semi")


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long integer lists as a matrix, one row each."""
    if not len(column):
        return np.zeros((0, 0), np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrix_of(values: bytes, width: int) -> np.ndarray:
    return np.frombuffer(values, np.int64).reshape(-1, width)


def in_blocks(rows: DataFrame, block_rows: int = 4096, order: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Rows of 64-bit integers and integer lists ``x`` in blocks of at most
    ``block_rows`` rows: each column becomes the bytes of its values. ``order``
    gives the order of a block's rows from its matrix."""
    names = rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                part = batch.slice(at, block_rows)
                columns = [matrix(part.column(c)) if c == "x" else part.column(c).to_numpy() for c in names]
                if order:
                    places = order(columns[names.index("x")])
                    columns = [c[places] for c in columns]
                yield pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns], names=names)

    return rows.mapInArrow(pack, ", ".join(f"{c} binary" for c in names))

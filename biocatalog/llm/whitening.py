"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

The centred distinct vectors are the rows of a matrix X that only Spark holds, in
blocks. Each step takes the products Xv and X'u in one pass over the blocks and
leaves one vector of the embedding's width. A left vector u is as long as the
table, so it is kept as the right-hand vector w that gives it, u = Xw: every
inner product of left vectors follows from w and X'Xw. Both sides are fully
orthogonalised against all earlier vectors. The small bidiagonal matrix that
remains has the singular values of X, and its right singular vectors lead to the
components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.storage import stored
from biocatalog.llm.vectors import in_blocks, matrix, matrix_of

# Relative accuracy at which a singular vector is settled.
TOLERANCE = 1e-14


def _sums(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``work(block)``, a vector, over all blocks. Tasks add up their own
    blocks, so the shuffle and the result hold a few vectors only."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = work(matrix_of(block.as_py(), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "value"])

    rows = blocks.mapInArrow(add, f"i int, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)], np.int64 if kind == "bigint" else np.float64)


def _orthogonalised(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in others:
            vector = vector - (other @ vector) * other
    return vector


def singular_vectors(product: Callable[[np.ndarray], np.ndarray], width: int, count: int, size: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of X above rounding error and their
    right singular vectors (as columns). ``product(w)`` gives X'Xw; ``size`` is
    the root of X's summed squares.

    Where the vectors reached so far are closed under X, the next step starts
    from a new direction, so equal singular values are all found. It ends when
    the wanted vectors are settled, at the latest after ``width`` steps."""
    random = np.random.default_rng(0)
    right: list[np.ndarray] = []  # v
    left: list[tuple[np.ndarray, np.ndarray]] = []  # w and X'Xw of each u = Xw
    bidiagonal = np.zeros((width, width + 1))
    fresh, beta = random.standard_normal(width), 0.0
    while len(right) < width:
        k = len(right)
        v = _orthogonalised(fresh, right)
        v /= np.linalg.norm(v)
        right.append(v)
        w = v - beta * left[-1][0] if beta else v
        image = product(w)
        for _ in range(2):
            for other, other_image in left:
                share = other_image @ w
                w, image = w - share * other, image - share * other_image
        alpha = np.sqrt(max(w @ image, 0.0))
        if alpha <= 1e-12 * size:  # v adds nothing to X
            alpha, w, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, image = w / alpha, image / alpha
        left.append((w, image))
        bidiagonal[k, k] = alpha
        rest = _orthogonalised(image - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        closed = beta <= 1e-12 * size
        fresh, beta = (random.standard_normal(width), 0.0) if closed else (rest, beta)
        bidiagonal[k, k + 1] = beta
        p, values, _ = np.linalg.svd(bidiagonal[: k + 1, : k + 1])
        if k >= count and not closed:
            gaps = np.minimum(np.abs(np.diff(values, prepend=np.inf)), np.abs(np.diff(values, append=0)))[:count]
            if (beta * np.abs(p[k, :count]) <= TOLERANCE * np.maximum(gaps, 1e-300)).all():
                break
    steps = len(right)
    _, values, q = np.linalg.svd(bidiagonal[:steps, :steps])
    kept = min(count, int((values > 1e-10 * max(size, 1e-300)).sum()))
    components, _ = np.linalg.qr(np.array(right).T @ q[:kept].T)
    return values[:kept], components


def whiten(vectors: DataFrame, key: str, components: int = 16) -> DataFrame:
    """Whitened coordinates of integer vectors (columns ``key`` and ``x``, as
    :func:`vectors.scaled` gives them) along their leading principal components.

    Mean and covariance are those of the distinct vectors, so that copies don't
    weigh more. Returns for each row and component (numbered from 1 by falling
    variance): ``n`` distinct vectors; ``deviation``, the exact sum over
    dimensions of (n*x - S)^2 with S the sums over distinct vectors (null where it
    exceeds 64 bits); ``whitened``, the projection over its standard deviation;
    ``explained``, the component's share of the variance; ``identity_error``, the
    largest entry by which the covariance of ``whitened`` differs from the
    identity. Components without variance are left out, so fewer than two
    distinct vectors give no rows."""
    vectors = stored(vectors.select(key, "x"), "whitening-vectors")
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    distinct = stored(in_blocks(vectors.select("x").distinct()), "whitening-blocks")
    first = vectors.first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = len(first.x)
    totals = _sums(distinct, width, lambda b: np.append(b.sum(0), len(b)), "bigint")
    n, total = int(totals[-1]), totals[:-1]
    whole, part = total // n, (total % n) / n

    def centred(block: np.ndarray) -> np.ndarray:
        return (block - whole) - part

    spread = float(_sums(distinct, width, lambda b: np.array([(centred(b) ** 2).sum()]))[0])

    def product(w: np.ndarray) -> np.ndarray:
        def work(block: np.ndarray) -> np.ndarray:
            rows = centred(block)
            return rows.T @ (rows @ w)

        return _sums(distinct, width, work)

    values, axes = singular_vectors(product, width, min(components, width), np.sqrt(spread)) if spread else (np.zeros(0), np.zeros((width, 0)))
    scale = axes * (np.sqrt(n) / values)
    count = len(values)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)

    def square(block: np.ndarray) -> np.ndarray:
        rows = centred(block) @ scale
        return (rows.T @ rows).ravel()

    error = float(np.abs(_sums(distinct, width, square).reshape(count, count) / n - np.eye(count)).max())
    explained = values**2 / spread

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            rows = len(x)
            if not rows:
                continue
            apart = n * (x - whole) - (total % n)
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 - 2.0**12
            deviation = pa.array((apart * apart).sum(1), mask=~fits)
            each = np.repeat(np.arange(rows), count)
            yield pa.record_batch(
                [
                    batch.column(key).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)),
                    deviation.take(pa.array(each)),
                    pa.array((centred(x) @ scale).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * count, error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, schema)

"""Arrow batches of texts as numpy arrays: bytes, spans and span hashes.

Operators that run numpy inside Spark tasks share these helpers. A batch is
cut into slices of a few megabytes first, so a task's memory stays the same
however many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once (one longer text is handled alone).
SLICE_BYTES = 2 << 20
# Bytes hashed at once.
BLOCK = 1 << 18

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)

# Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Lower-case form of each byte; only A-Z change.
LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the n+1 offsets at which
    they start and end. A null is an empty text."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    joined = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] else np.zeros(0, np.uint8)
    return joined, offsets - offsets[0]


def by_slices(
    text: str, work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch], limit: int = SLICE_BYTES
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that calls ``work(rows, bytes, offsets)``
    on slices of at most ``limit`` text bytes (one row at least)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
                yield work(batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                first = last

    return run


def spans(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of bytes of one kind within a text, as starts, ends and row
    numbers. Bytes of kind 0 separate runs and belong to none."""
    if not len(kind):
        return (np.zeros(0, np.int64),) * 3
    edge = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    kept = kind[starts] != 0
    starts, ends = starts[kept], ends[kept]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can serve as a key."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


POWERS, INVERSES = _powers(BASE), _powers(_INVERSE)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes: a polynomial in an odd base, taken
    from running sums, so its cost depends on the bytes and not on the spans."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = int(np.searchsorted(ends, low + BLOCK, "right"))
        if last <= first:  # one span longer than a block
            total = 0
            for at in range(int(low), int(ends[first]), BLOCK):
                part = data[at : min(at + BLOCK, int(ends[first]))].astype(np.uint64) + np.uint64(1)
                total += int((part * POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(BASE, at - int(low), 1 << 64)
            out[first] = total % (1 << 64)
            first += 1
            continue
        block = data[low : ends[last - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * POWERS[: len(block)], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[b] - sums[a]) * INVERSES[a]
        first = last
    return mix(out)


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one entry or one row of entries per byte) over each
    text; 0 for an empty text."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=np.float64)
    return out

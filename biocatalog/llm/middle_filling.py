"""Fill-in-middle transformation of whole texts, in pieces of bounded size.

A text is cut into units (a run of letters, or any other character) and, at two
places that follow from the document's id, into prefix, middle and suffix. Each
part leaves its task as pieces keyed by row and output position. The pieces are
repartitioned by row and sorted within partitions, so that each document streams
by in output order, piece after piece, and no task holds a whole text. For the
way back the same partitions are sorted once more, by original position.

Per document: a null text counts as empty; a null id is hashed as an empty
number. Rows are told apart by their place in the input, so repeated ids and
repeated rows each give their own result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from biocatalog.llm.batches import text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Each form's output: markers, each followed by its part. Parts are numbered in text order.
FORMS = {"psm": [(PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)], "spm": [(SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)], "plain": [(b"", 0)]}
PLAIN_SHARE, SPM_SHARE = 10, 20  # of 100 documents, and of 100 transformed ones
SEED = "1"
PIECE_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
# Step of positions from one part to the next; a part has fewer pieces.
PART = 1 << 40

FACTS = "n bigint, form string, prefix_chars bigint, middle_chars bigint"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FIRST = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters


def _windows(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Where units start, as flags for one stretch of the text after the other."""
    for at in range(0, len(data), PIECE_BYTES):
        part = data[at : at + PIECE_BYTES]
        letter = _LETTER[part]
        before = np.empty(len(part), bool)
        before[0] = at > 0 and _LETTER[data[at - 1]]
        before[1:] = letter[:-1]
        yield at, _FIRST[part] & ~(letter & before)


def count_units(data: np.ndarray) -> int:
    return sum(int(np.count_nonzero(starts)) for _, starts in _windows(data))


def unit_offset(data: np.ndarray, units: int) -> int:
    """The byte at which the text's first ``units`` units end."""
    for at, starts in _windows(data):
        here = int(np.count_nonzero(starts))
        if units < here:
            return at + int(np.flatnonzero(starts)[units])
        units -= here
    return len(data)


def _characters(data: np.ndarray) -> int:
    return sum(int(np.count_nonzero(_FIRST[data[at : at + PIECE_BYTES]])) for at in range(0, len(data), PIECE_BYTES))


def cut(data: np.ndarray, doc_id: object) -> tuple[int, str, list[int]]:
    """Number of units, form, and the byte offsets at which prefix, middle and
    suffix start and end."""
    n = count_units(data)
    digest = hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    stretches = (data[at : at + PIECE_BYTES + 2].tobytes() for at in range(0, len(data), PIECE_BYTES))
    marked = any(marker in text for text in stretches for marker in (PREFIX, SUFFIX, MIDDLE))
    if n == 0 or marked or third % 100 >= 100 - PLAIN_SHARE:
        return n, "plain", [0, len(data), len(data), len(data)]
    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, "spm" if fourth % 100 < SPM_SHARE else "psm", [0, unit_offset(data, low), unit_offset(data, high), len(data)]


def _pieces(data: np.ndarray, start: int, end: int) -> Iterator[bytes]:
    """The bytes from ``start`` to ``end`` in pieces that hold whole characters."""
    while start < end:
        stop = min(start + PIECE_BYTES, end)
        while stop < end and not _FIRST[data[stop]]:
            stop -= 1
        yield data[start:stop].tobytes()
        start = stop


class _Batches:
    """Rows gathered into Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.size = schema, [], 0

    def add(self, *row: object, size: int = 100) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.size += size
        if self.size > BATCH_BYTES:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*self.rows), self.schema.types)], schema=self.schema)
        self.rows, self.size = [], 0


_PIECE_COLUMNS = [("row", pa.int64()), ("at", pa.int64()), ("piece", pa.binary())]
_FACT_COLUMNS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]


def output_pieces(docs: DataFrame) -> DataFrame:
    """The transformed texts as pieces, each document's in output order within
    one partition: ``row, doc_id, at, piece`` and, with the first piece, the
    facts ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars``."""
    kind = docs.schema["doc_id"].dataType

    schema = pa.schema([*_PIECE_COLUMNS, ("doc_id", to_arrow_type(kind)), *_FACT_COLUMNS])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Batches(schema)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, (row, doc_id) in enumerate(zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist())):
                text = data[offsets[i] : offsets[i + 1]]
                n, form, ends = cut(text, doc_id)
                chars = [None, None] if form == "plain" else [_characters(text[ends[p] : ends[p + 1]]) for p in (0, 1)]
                facts = (n, form, *chars)
                for place, (marker, part) in enumerate(FORMS[form]):
                    at = place * PART
                    for piece in _pieces(text, ends[part], ends[part + 1]) if ends[part] < ends[part + 1] else [b""]:
                        piece = marker + piece
                        yield from out.add(row, at, piece, doc_id, *facts, size=len(piece) + 100)
                        marker, at, facts = b"", at + 1, (None,) * 4
        yield from out.rest()

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    pieces = numbered.mapInArrow(emit, f"row bigint, at bigint, piece binary, doc_id {kind.simpleString()}, {FACTS}")
    return pieces.repartition("row").sortWithinPartitions("row", "at")


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bool, bool]]:
    """Rows one by one, each with whether it begins and ends its document."""
    held, first = None, True
    for batch in batches:
        for piece in batch.to_pylist():
            if held is not None:
                last = piece["row"] != held["row"]
                yield held, first, last
                first = last
            held = piece
    if held is not None:
        yield held, first, True


class _Restorer:
    """Splits an output into its parts by the markers it meets, which may lie
    across two pieces, and tells the original position of each stretch."""

    def __init__(self, form: str):
        self.places = {marker: part * PART for marker, part in FORMS[form] if marker}
        self.at, self.held = 0, b""

    def feed(self, piece: bytes, last: bool) -> Iterator[tuple[int, bytes]]:
        text = self.held + piece
        while self.places and (found := min((i, m) for m in [*self.places, b""] if (i := text.find(m) if m else len(text)) >= 0))[1]:
            yield from self._stretch(text[: found[0]])
            text, self.at = text[found[0] + len(found[1]) :], self.places.pop(found[1])
        keep = 0 if last or not self.places else min(2, len(text))
        self.held = text[len(text) - keep :]
        yield from self._stretch(text[: len(text) - keep])

    def _stretch(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        if text:
            yield self.at, text
            self.at += 1


def digests(pieces: DataFrame) -> DataFrame:
    """Per document the facts of :func:`output_pieces`, the SHA-256 of its output
    and that of the text restored from output and form alone."""
    kind = pieces.schema["doc_id"].dataType
    facts_of = [("doc_id", to_arrow_type(kind)), *_FACT_COLUMNS, ("output_sha256", pa.string())]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Batches(pa.schema([*_PIECE_COLUMNS, *facts_of]))
        for piece, first, last in _by_document(batches):
            if first:
                facts, output, restorer = piece, hashlib.sha256(), _Restorer(piece["form"])
            output.update(piece["piece"])
            for at, text in restorer.feed(piece["piece"], last):
                yield from out.add(piece["row"], at, text, None, *(None,) * 5, size=len(text) + 100)
            if last:  # the facts follow the text
                yield from out.add(piece["row"], 3 * PART, b"", facts["doc_id"], *(facts[c] for c, _ in _FACT_COLUMNS), output.hexdigest())
        yield from out.rest()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Batches(pa.schema([*facts_of, ("restored_sha256", pa.string())]))
        for piece, first, last in _by_document(batches):
            text = hashlib.sha256() if first else text
            text.update(piece["piece"])
            if last:
                yield from out.add(*(piece[c] for c, _ in facts_of), text.hexdigest())
        yield from out.rest()

    result = f"doc_id {kind.simpleString()}, {FACTS}, output_sha256 string"
    restored = pieces.mapInArrow(restore, f"row bigint, at bigint, piece binary, {result}")
    return restored.sortWithinPartitions("row", "at").mapInArrow(finish, f"{result}, restored_sha256 string")


def transformed(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and the whole transformed ``text`` of each document."""
    piece = F.struct("at", F.decode("piece", "UTF-8").alias("text"))
    whole = pieces.groupBy("row").agg(F.first("doc_id", True).alias("doc_id"), F.first("form", True).alias("form"), F.array_sort(F.collect_list(piece)).alias("all"))
    return whole.select("doc_id", "form", F.array_join(F.transform("all", lambda p: p["text"]), "").alias("text"))

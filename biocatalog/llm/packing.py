"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a remainder.
The rest are placed by the sum-of-squares rule: each goes where the squared
counts of open sequences per free length become smallest, which keeps open
sequences of many different free lengths and so finds exact fits.
"""

from __future__ import annotations

import base64
import re
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.batches import by_slices
from biocatalog.llm.storage import stored

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = (0).to_bytes(4, "little")
# Text that the vocabulary's tokenizer reads as one token, numbered after all others.
SPECIAL = "<|endoftext|>"
# Words whose tokens a task remembers.
REMEMBERED = 100_000
_BLANKS = re.compile(r"\s\s|^\s")
_encoders: dict[int, "Encoder"] = {}


class Encoder(dict):
    """Token ids of texts, as little-endian 32-bit numbers.

    Where white space stands alone, the vocabulary never merges across its left
    edge. Such texts are encoded word by word, each with the blank or line feed
    before it, and words seen before are looked up."""

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.special = len(table).to_bytes(4, "little")
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def ids(self, text: str) -> bytes:
        found = array("I", self.encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            found.byteswap()
        return found.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.ids(word if word.startswith("\n") else " " + word)
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return self.special.join(map(self._encode, text.split(SPECIAL)))

    def _encode(self, text: str) -> bytes:
        if not text or _BLANKS.search(text):
            return self.ids(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, words))


def pieces(docs: DataFrame, ranks: bytes, length: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and a closing 0, cut from its end into pieces
    of ``length`` tokens; the first piece may be shorter. Columns: ``doc_id,
    piece, start, length, ids_crc32`` and, if asked for, ``ids``. A null text is
    empty, so its only piece is the closing 0."""

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        key = zlib.crc32(ranks)
        encoder = _encoders.get(key) or _encoders.setdefault(key, Encoder(ranks))
        at, numbers, starts, lengths, checks, ids = [], [], [], [], [], []
        for row, text in enumerate(rows.column("text").to_pylist()):
            tokens = encoder.encode(text or "") + END
            count = len(tokens) // 4
            cuts = [0, *range(count % length or length, count + 1, length)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                part = tokens[4 * a : 4 * b]
                at.append(row), numbers.append(number), starts.append(a), lengths.append(b - a), checks.append(zlib.crc32(part))
                if keep_ids:
                    ids.append(np.frombuffer(part, "<i4"))
        columns = [rows.column("doc_id").take(pa.array(at, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(checks, pa.int64())]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        return pa.record_batch(columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids, names + ["ids"] * keep_ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(by_slices("text", work), schema)


class OpenSequences:
    """Open sequences of one task, by free length, filled by the sum-of-squares rule."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)  # open sequences per free length
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.next = 0

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``size`` tokens."""
        # Filling a sequence of free length g changes the sum of squares by
        # 2 * (counts[g - size] - counts[g]) + 2; a full sequence no longer counts.
        before, after = self.counts[size:], self.counts[: self.length + 1 - size]
        change = 2 * (after - before) + 2
        change[0] = 1 - 2 * before[0]
        change[before == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * after[-1] + 1 if size < self.length else 0  # a new sequence
        free = size + int(np.argmin(change))
        if free == self.length:
            number, self.next = self.next, self.next + 1
        else:
            number = self.open[free].pop()
            self.counts[free] -= 1
        if free > size:
            self.open[free - size].append(number)
            self.counts[free - size] += 1
        return number, self.length - free


def place_pieces(found: DataFrame, length: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most
    ``length`` tokens. Tasks pack independent random shares of the pieces, the
    longer ones first; sequence ids are unique across them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base, sequences = TaskContext.get().partitionId() << 40, OpenSequences(length)
        for batch in batches:
            placed = np.array([sequences.place(size) for size in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.record_batch([*batch.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])], [*batch.schema.names, "sequence_id", "offset"])

    # By row number, so that rows without an id or with the same one are spread too.
    numbered = found.withColumn("_row", F.monotonically_increasing_id())
    dealt = numbered.repartition("_row").sortWithinPartitions(F.desc("length"), "_row").drop("_row")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema.fields)
    return dealt.mapInArrow(pack, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, ranks: bytes, length: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Every document's pieces with their place in the training sequences:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` (and ``ids``).

    ``ranks`` is the content of a byte-level vocabulary's rank file. Repeated
    rows are packed as often as they occur; other columns are ignored."""
    return place_pieces(stored(pieces(docs, ranks, length, keep_ids), "packing-pieces"), length)

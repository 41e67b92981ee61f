"""Language of a text by prediction by partial matching.

For each language, context trees of order 2, 1 and 0 count which symbol follows
which. A symbol unseen after the longest context costs an escape and is looked
up after the next shorter one, without the symbols ruled out before; at last all
remaining symbols are equally likely (method C with exclusions). The statistics
are frozen after learning, so every context's exact code lengths are worked out
once, and the language that gives a text the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.batches import LOWER, by_slices, sums_by_row

# Symbols: bytes, with those that tell languages apart poorly put together.
BITS = 7
SIZE = 1 << BITS
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Symbol of each byte: 0 blanks and controls, 1 digits, 2 other ASCII signs,
    3 to 28 letters, then the 64 trailing bytes of UTF-8 and its leading bytes
    (the two-byte ones singly, the others in five groups)."""
    byte = LOWER.astype(int)
    table = np.where(byte <= 32, 0, np.where((byte >= 48) & (byte <= 57), 1, 2))
    table = np.where((byte >= 97) & (byte <= 122), byte - 94, table)
    table = np.where((byte >= 128) & (byte < 192), byte - 128 + 29, table)
    table = np.where((byte >= 192) & (byte < 224), np.maximum(byte - 194, 0) + 93, table)
    return np.where(byte >= 224, 123 + np.searchsorted([0xE3, 0xEA, 0xEE, 0xF0], byte, "right"), table).astype(np.int32)


SYMBOLS = _symbols()


def codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte's symbol with the two before it in the same text, as one number.
    Before a text stand blanks."""
    now = SYMBOLS[data]
    one, two = np.zeros_like(now), np.zeros_like(now)
    one[1:], two[2:] = now[:-1], now[:-2]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    one[starts] = two[starts] = 0
    seconds = starts[starts + 1 < len(data)] + 1
    two[seconds] = 0
    return (two << 2 * BITS) | (one << BITS) | now


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each context of two, from counts of the same
    shape (size, size, size)."""
    counts = counts.astype(np.float32)
    bits = np.zeros(counts.shape, np.float32)
    open_ = np.ones(counts.shape, bool)  # symbols not yet coded or ruled out
    for seen in (counts, counts.sum(axis=0)[None], counts.sum(axis=(0, 1))[None, None]):
        seen = np.where(open_, seen, np.float32(0))
        known, distinct = seen.sum(axis=2, keepdims=True), (seen > 0).sum(axis=2, keepdims=True)
        whole = known + distinct
        here = seen > 0
        left = open_.sum(axis=2, keepdims=True) > distinct  # else no escape is needed
        whole = np.where(left, whole, known)
        bits -= np.where(here, np.log2(np.where(here, seen, 1) / np.maximum(whole, 1)), 0).astype(np.float32)
        escape = np.where(known > 0, np.log2(np.maximum(distinct, 1) / np.maximum(whole, 1)), 0)
        open_ &= ~here
        bits -= np.where(open_, escape, 0).astype(np.float32)
    rest = open_.sum(axis=2, keepdims=True)
    return bits + np.where(open_, np.log2(np.maximum(rest, 1)), 0).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    bits: np.ndarray  # by symbol code and language

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of each text (the first in a tie), and its
        probability if all are equally likely beforehand."""
        lengths = sums_by_row(self.bits[codes(data, offsets)], offsets)
        best = lengths.argmin(axis=1)
        chances = np.exp2(-np.clip(lengths - lengths.min(axis=1, keepdims=True), 0, 1000))
        return best, 1 / chances.sum(axis=1)


def learn(labelled: DataFrame) -> LanguageModel:
    """Context statistics of all labelled documents (``text``, ``lang``); those
    without text or language teach nothing. The model takes 8 MB a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
            found, names = codes(data, offsets), rows.column("lang").dictionary_encode()
            owner = np.repeat(names.indices.to_numpy(zero_copy_only=False), np.diff(offsets))
            for number, name in enumerate(names.dictionary.to_pylist()):
                totals[name] = totals.get(name, 0) + np.bincount(found[owner == number], minlength=SIZE**3).astype(np.int32)
            return rows

        for _ in by_slices("text", work)(batches):
            pass
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), at.astype(np.int32), total[at].astype(np.int64)], ["lang", "code", "n"])

    rows = labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, code int, n bigint")
    # At most SIZE^3 rows a language, in practice some ten thousand.
    table = rows.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    lang, code, n = (table[c].to_numpy() for c in ("lang", "code", "n"))
    languages = sorted(set(lang.tolist()))
    bits = np.zeros((SIZE**3, len(languages)), np.float32)
    for number, name in enumerate(languages):
        counts = np.bincount(code[lang == name], n[lang == name], SIZE**3).astype(np.float32)
        bits[:, number] = code_lengths(counts.reshape(SIZE, SIZE, SIZE)).ravel()
    return LanguageModel(languages, bits)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text. A text that is null or
    has no letter is ``und`` with score 0, as is every text if the model has no
    language. Other columns are ignored."""

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        names, scores = np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows)
        if model.languages:
            best, chance = model.predict(data, offsets)
            raw = data.tobytes()
            plain = sums_by_row((SYMBOLS[data] >= 3) & (data < 128), offsets) > 0
            for row in np.flatnonzero(~plain):
                plain[row] = any(map(str.isalpha, raw[offsets[row] : offsets[row + 1]].decode("utf-8", "ignore")))
            names[plain], scores[plain] = np.array(model.languages, object)[best[plain]], chance[plain]
        return pa.record_batch([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(by_slices("text", work), f"doc_id {kind}, lang_pred string, score double")

"""Log-probabilities of texts from a weighted automaton with failure arcs.

Words and an end mark are the tokens. The automaton's states are the histories of
two tokens, one token and none that occur in the training texts. An arc leaves a
state for each token that followed it there. Its weight mixes how often that
happened with the token's weight after the shorter history. For all other tokens a
failure arc leads to the state of the shorter history, at a cost. A text is read
from left to right and its score is the sum of the weights on its way.

Every pair and triple that occurs counts, so the automaton grows with the texts. It
is never held in one place: a task builds the states and arcs that its texts use.

Texts are cut into slices of a few megabytes. A slice asks for each of its
tokens, pairs and triples once, in buckets by hash; a bucket adds up what all
slices have and answers each of them. However common a word or pair is, a bucket
gets it once from each slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.batches import BASE, IS_SPACE, LOWER, by_slices, mix, span_hashes, spans
from biocatalog.llm.storage import stored

END = np.uint64(0x656E64)
# Occurrences that the shorter history's probabilities weigh, after one token and after two.
PAIR_PRIOR, TRIPLE_PRIOR = 1000.0, 5.0
# Text bytes of a slice.
SCORE_BYTES = 6 << 20
# Bits of a code. A billion codes leave one in 70 million lookups to chance.
CODE_BITS = 56
# Buckets: one for so many tokens, and no fewer than the least.
BUCKET_TOKENS, LEAST_BUCKETS = 1 << 19, 512


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, A-Z in lower case, with an end mark after each text;
    and the n+1 positions at which the texts' tokens start and end."""
    data = LOWER[data]
    starts, ends, rows = spans((~IS_SPACE[data]).astype(np.uint8), offsets)
    cuts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(offsets) - 1) + 1)]).astype(np.int64)
    found = np.full(cuts[-1], END)
    found[np.arange(len(starts)) + rows] = span_hashes(data, starts, ends)
    return found, cuts


def packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, compressed."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def grams(found: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all tokens (odd), of the pairs and of the triples that end with
    them (even), and where triples end. The first token of a text follows an end
    mark and ends no triple."""
    pairs = mix(np.concatenate([[END], found[:-1]]) * np.uint64(BASE) + found)
    inner = np.ones(len(found), bool)
    inner[cuts[:-1]] = False
    at = np.flatnonzero(inner)
    triples = mix(pairs[at - 1] * np.uint64(BASE) + found[at])
    codes = np.concatenate([found, pairs, triples]) >> np.uint64(64 - CODE_BITS)
    codes[: len(found)] |= np.uint64(1)
    codes[len(found) :] &= ~np.uint64(1)
    return codes, at


@dataclass
class Automaton:
    """States and arcs by the number of their token, pair or triple. ``arcs`` are
    log10 weights; ``failures`` those of the arcs to the shorter history. What does
    not occur in training has no arc, and as a state costs nothing to leave."""

    occurs: np.ndarray
    arcs: np.ndarray
    failures: np.ndarray

    def follow(self, state: np.ndarray, arc: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Weight of each step from a state: that of its arc, or that of the failure
        arc and the step from the ``shorter`` history."""
        return np.where(self.occurs[arc], self.arcs[arc], self.failures[state] + shorter)


@dataclass
class Way:
    """Numbers of the token, pair and triple that end at each place of the texts.
    The states on the way through the automaton: the token ``before`` each place, and
    the pair before each triple. Triples end ``at`` all but the texts' first places."""

    token: np.ndarray
    pair: np.ndarray
    triple: np.ndarray
    before: np.ndarray
    at: np.ndarray

    @classmethod
    def through(cls, found: np.ndarray, cuts: np.ndarray) -> Way:
        codes, at = grams(found, cuts)
        numbers, n = np.unique(codes, return_inverse=True)[1], len(found)
        before = np.concatenate([numbers[:1], numbers[: n - 1]])
        before[cuts[:-1]] = numbers[cuts[1:] - 1]  # texts start after an end mark
        return cls(numbers[:n], numbers[n : 2 * n], numbers[2 * n :], before, at)

    def automaton(self, counts: np.ndarray, total: int, distinct: int) -> Automaton:
        """The states and arcs on the way, from their counts in the training texts
        with ``total`` tokens, ``distinct`` ones among them."""
        chance = np.zeros(len(counts))
        chance[self.token] = (counts[self.token] + 1) / (total + distinct + 1)
        chance[self.pair] = (counts[self.pair] + PAIR_PRIOR * chance[self.token]) / (counts[self.before] + PAIR_PRIOR)
        history = self.pair[self.at - 1]
        chance[self.triple] = (counts[self.triple] + TRIPLE_PRIOR * chance[self.pair[self.at]]) / (counts[history] + TRIPLE_PRIOR)
        prior = np.full(len(counts), TRIPLE_PRIOR)
        prior[self.token] = PAIR_PRIOR
        return Automaton(counts > 0, np.log10(chance), np.log10(prior / (counts + prior)))

    def weights(self, model: Automaton) -> np.ndarray:
        """Log10 probability of each token. A state knows two tokens at most, so the
        steps of all places are taken together."""
        steps = model.follow(self.before, self.pair, model.arcs[self.token])
        steps[self.at] = model.follow(self.pair[self.at - 1], self.triple, steps[self.at])
        return steps


def _slices(docs: DataFrame, trained: Column) -> DataFrame:
    """One row per slice of texts: its documents and their tokens."""

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        found, cuts = tokens(data, offsets)
        words, numbers = np.unique(found, return_inverse=True)
        ids = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("doc_id"))
        learnt = rows.column("trained").to_numpy(zero_copy_only=False).astype(np.uint8)
        parts = [packed(learnt), packed(np.diff(cuts)), packed(np.diff(words, prepend=np.uint64(0))), packed(numbers.astype(np.int32))]
        return pa.record_batch([ids, *(pa.array([p], pa.binary()) for p in parts), pa.array([len(found)])], ["doc_ids", "trained", "sizes", "words", "numbers", "n"])

    schema = f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, trained binary, sizes binary, words binary, numbers binary, n bigint"
    rows = docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    return rows.mapInArrow(by_slices("text", work, SCORE_BYTES), schema).withColumn("slice", F.monotonically_increasing_id())


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a slice, where its texts start and end, and which of them train."""
    words = np.cumsum(unpacked(row["words"], np.uint64), dtype=np.uint64)
    cuts = np.concatenate([[0], np.cumsum(unpacked(row["sizes"], np.int64))])
    return words[unpacked(row["numbers"], np.int32)], cuts, unpacked(row["trained"], np.uint8)


def _counts(slices: DataFrame, buckets: int) -> DataFrame:
    """For each slice and bucket, how often the training texts have each of the
    slice's codes, in the codes' order; and once per bucket the ``tokens`` and
    ``distinct`` tokens of the training texts."""
    edges = np.array([(k << CODE_BITS) // buckets for k in range(1, buckets)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found, cuts, trained = _read(row)
                codes, at = grams(found, cuts)
                learnt = np.repeat(trained, np.diff(cuts)).astype(np.uint64)
                codes = np.sort(codes << np.uint64(1) | np.concatenate([learnt, learnt, learnt[at]]))
                known = codes >> np.uint64(1)
                starts = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))
                counts = np.add.reduceat(codes & np.uint64(1), starts).astype(np.int64)
                known = known[starts]
                ends = [0, *np.searchsorted(known, edges).tolist(), len(known)]
                full = [(b, low, high) for b, (low, high) in enumerate(zip(ends, ends[1:])) if high > low]
                yield pa.record_batch(
                    [
                        pa.array([row["slice"]] * len(full), pa.int64()),
                        pa.array([b for b, _, _ in full], pa.int64()),
                        pa.array([packed(np.diff(known[low:high], prepend=np.uint64(0))) for _, low, high in full], pa.binary()),
                        pa.array([packed(counts[low:high]) for _, low, high in full], pa.binary()),
                    ],
                    ["slice", "bucket", "codes", "counts"],
                )

    def answer(asked: pa.Table) -> pa.Table:
        codes = [np.cumsum(unpacked(c, np.uint64), dtype=np.uint64) for c in asked["codes"].to_pylist()]
        known, at = np.unique(np.concatenate(codes), return_inverse=True)
        sums = np.bincount(at, np.concatenate([unpacked(c, np.int64) for c in asked["counts"].to_pylist()])).astype(np.int64)
        single = sums[(known & np.uint64(1)) == 1]
        ends = np.cumsum([len(c) for c in codes])
        once = [0] * (len(codes) - 1)
        return pa.table(
            {
                "slice": asked["slice"],
                "bucket": asked["bucket"],
                "counts": pa.array([packed(part) for part in np.split(sums[at], ends[:-1])], pa.binary()),
                "tokens": pa.array([int(single.sum()), *once], pa.int64()),
                "distinct": pa.array([int((single > 0).sum()), *once], pa.int64()),
            }
        )

    asked = slices.drop("doc_ids", "n").mapInArrow(ask, "slice bigint, bucket bigint, codes binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(answer, "slice bigint, bucket bigint, counts binary, tokens bigint, distinct bigint")


def score(docs: DataFrame, trained: Column) -> DataFrame:
    """Per document: ``doc_id, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (each token on its own) and ``score`` (after
    the tokens before it), both log10. A null text is empty and has the end mark only.

    The documents where ``trained`` is true (null: not) are the training texts.
    One model, learnt from all of them, scores every document. Repeated rows count
    as often as they occur; other columns are ignored."""
    slices = stored(_slices(docs, trained), "scoring-slices")
    size = slices.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = stored(_counts(slices, max(LEAST_BUCKETS, size // BUCKET_TOKENS)), "scoring-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def work(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found, cuts, _ = _read(texts.drop_columns("doc_ids").to_pylist()[0])
        way = Way.through(found, cuts)
        counts = np.concatenate([unpacked(c, np.int64) for c in answers.sort_by("bucket")["counts"].to_pylist()])
        model = way.automaton(counts, total, distinct)
        return pa.table(
            {
                "doc_id": texts["doc_ids"].combine_chunks().flatten(),
                "n_tokens": np.diff(cuts),
                "n_known": np.add.reduceat(model.occurs[way.token].astype(np.int64), cuts[:-1]),
                "train_tokens": np.full(len(cuts) - 1, total, np.int64),
                "base_score": np.add.reduceat(model.arcs[way.token], cuts[:-1]),
                "score": np.add.reduceat(way.weights(model), cuts[:-1]),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    answers = counts.select("slice", "bucket", "counts")
    return slices.drop("n").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(work, schema)

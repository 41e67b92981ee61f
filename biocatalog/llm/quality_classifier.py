"""Text quality by support vectors over naive-Bayes-weighted n-grams.

A text's features are the distinct unigrams and bigrams of its tokens (runs of
letters, of digits or of other visible characters), and trigrams of one token
three times over, which any token shares with a sixteenth of the others. Each is
scaled by the log ratio of its frequency in good and in poor texts, and a linear
hinge-loss model is fitted to the scaled features by dual coordinate descent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from biocatalog.llm.batches import BASE, IS_SPACE, by_slices, mix, span_hashes, spans

# Features are numbered by this many bits of their hash.
FEATURE_BITS = 18
# Labelled documents that a model is fitted to, about; the rest are not needed.
SAMPLE_DOCUMENTS = 12_000

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
KIND = np.where(IS_SPACE, 0, np.where(_LETTER, 1, np.where(_DIGIT, 2, 3))).astype(np.uint8)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, as row numbers and feature numbers in
    ascending order."""
    starts, ends, rows = spans(KIND[data], offsets)
    single = span_hashes(data, starts, ends)
    together = rows[:-1] == rows[1:]
    pair = mix(single[:-1] * np.uint64(BASE) + single[1:])[together]
    again = together & (single[:-1] == single[1:])
    thrice = np.flatnonzero(again[:-1] & again[1:])
    hashes = np.concatenate([single, pair, mix(single[thrice] & np.uint64(15))])
    owners = np.concatenate([rows, rows[:-1][together], rows[thrice]])
    codes = np.unique((owners.astype(np.int64) << FEATURE_BITS) | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return codes >> FEATURE_BITS, codes & ((1 << FEATURE_BITS) - 1)


@dataclass
class QualityModel:
    """Feature weights, and the logistic curve that turns a margin into a score."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, rows: np.ndarray, found: np.ndarray, texts: int) -> np.ndarray:
        """Probability-like scores of ``texts`` texts with the given features."""
        norm = np.sqrt(np.maximum(1, np.bincount(rows, minlength=texts)))
        margins = np.bincount(rows, self.weights[found], minlength=texts) / norm + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed share of all features in good and in
    poor texts."""
    size = 1 << FEATURE_BITS
    counts = [np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == side] or [[]]).astype(np.int64), minlength=size) + 1.0 for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 42) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model by dual coordinate descent:
    each text's dual variable is moved to its optimum within [0, cost], and the
    weights follow. A rarer class weighs as much as the other."""
    weights, bias = np.zeros(len(ratios)), 0.0
    values = [ratios[t] / math.sqrt(max(1, len(t))) for t in texts]
    sides = np.where(good, 1.0, -1.0)
    limits = cost * np.where(good, len(good) / (2 * max(1, good.sum())), len(good) / (2 * max(1, (~good).sum())))
    duals, curvature = np.zeros(len(texts)), [v @ v + 1.0 for v in values]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(texts)):
            gradient = sides[i] * (weights[texts[i]] @ values[i] + bias) - 1
            moved = min(max(duals[i] - gradient / curvature[i], 0.0), limits[i])
            if step := (moved - duals[i]) * sides[i]:
                duals[i] = moved
                weights[texts[i]] += step * values[i]
                bias += step
    return weights * ratios, bias


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that best gives the labels of texts
    from their margins (Newton's method with smoothed targets)."""
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, found = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (p - targets) + 1e-3 * found
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2), slope)
        found = found - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(found[0]), 1e-3), float(found[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, seed: int = 42) -> QualityModel:
    """A model from documents (``doc_id, text``) and ``labels`` (``doc_id`` and
    ``quality``: 1 good, 0 poor; rows with another value or none are left out).

    About ``sample`` labels are used, picked by a hash of their id; a fifth of
    their documents sets the score curve. With one class only, every text scores
    as that class, and 0.5 without labels."""
    labels = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = min(1.0, sample / max(1, labels.count()))
    few = labels.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    picked = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "quality")

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        at, found = features(data, offsets)
        cuts = np.searchsorted(at, np.arange(len(offsets)))
        texts = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found, pa.int32()))
        return pa.record_batch([rows.column("quality").cast(pa.int32()), texts], ["quality", "features"])

    table = picked.mapInArrow(by_slices("text", work), "quality int, features array<int>").toArrow()
    good = table["quality"].to_numpy() == 1
    texts = [np.asarray(x.values) for x in table["features"]]
    if not len(good) or good.all() or not good.any():
        shift = 0.0 if not len(good) else 30.0 if good.all() else -30.0
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), shift=shift)
    held = np.arange(len(good)) % 5 == 0
    if good[held].all() or not good[held].any() or good[~held].all() or not good[~held].any():
        held = np.zeros(len(good), bool)
    learn = np.flatnonzero(~held)
    ratios = log_count_ratios([texts[i] for i in learn], good[learn])
    weights, bias = fit_hinge([texts[i] for i in learn], good[learn], ratios, seed=seed)
    judged = np.flatnonzero(held) if held.any() else learn
    margins = np.array([weights[texts[i]].sum() / math.sqrt(max(1, len(texts[i]))) + bias for i in judged])
    return QualityModel(weights.astype(np.float32), bias, *fit_curve(margins, good[judged]))


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """The documents with each whole text's score from 0 (poor) to 1 (good). A
    null text counts as empty and gets the score of a text without features. An
    input column of the same name is replaced."""
    docs = docs.drop(column)
    schema = StructType([*docs.schema.fields, StructField(column, DoubleType())])

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        found = model.scores(*features(data, offsets), rows.num_rows)
        return pa.record_batch([*rows.columns, pa.array(found)], [*rows.schema.names, column])

    return docs.mapInArrow(by_slices("text", work), schema)

"""Document quality from a factorisation machine.

The machine's features are the hashed words of a text, binned statistics of
its structure, and its stated length.  Every pair of features interacts
through low-rank factors.  The pair sum over factors v and values x is
half of (sum v x)^2 - sum (v x)^2, so a text is scored in time linear in
its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceworks.llm.labelled import TRAINING_ROWS, training_documents
from paceworks.llm.textbatch import text_slices, word_hashes

WORD_SLOTS = 1 << 15
FACTORS = 8
BINS = 16
STATISTICS = ("length", "upper", "digit", "symbol", "stop", "line", "other_script", "distinct", "top_word",
              "word_length", "stated_length")
FEATURES = WORD_SLOTS + BINS * len(STATISTICS)

#: Byte classes that the structure statistics count.
_CLASSES = np.zeros(256, np.int64)
_CLASSES[[b for b in range(33, 127)]] = 4
_CLASSES[[ord(c) for c in ".,;:'\"-()?"]] = 5
_CLASSES[[ord(c) for c in "0123456789"]] = 3
_CLASSES[range(65, 91)] = 2
_CLASSES[range(97, 123)] = 1
_CLASSES[10] = 6
_CLASSES[range(128, 256)] = 7


@dataclass
class Features:
    """Sparse rows: feature ids and values, and where each row starts (one more than rows)."""

    ids: np.ndarray
    values: np.ndarray
    starts: np.ndarray


def _binned(share: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 in bins that are finer near 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * BINS, BINS - 1).astype(np.int64)


def text_features(texts: pa.Array, stated_length: pa.Array) -> Iterator[Features]:
    """Features of the texts, slice by slice, in their order."""
    stated = np.nan_to_num(stated_length.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False), nan=-1.0)
    for part in text_slices(texts):
        n = len(part)
        size = np.diff(part.starts)
        rows = np.repeat(np.arange(n), size)
        kinds = np.bincount(rows * 8 + _CLASSES[part.data], minlength=8 * n).reshape(n, 8)
        hashes, owner = word_hashes(part.data, part.starts)
        keys, counts = np.unique(owner * WORD_SLOTS + (hashes % np.uint64(WORD_SLOTS)).astype(np.int64),
                                 return_counts=True)
        owner, slots = keys // WORD_SLOTS, keys % WORD_SLOTS
        weight = 1 + np.log(counts)
        norm = np.sqrt(np.bincount(owner, weight * weight, minlength=n))
        words = np.bincount(owner, counts, minlength=n)
        top = np.zeros(n)
        np.maximum.at(top, owner, counts)
        letters = np.maximum(kinds[:, 1] + kinds[:, 2], 1)
        chars, some = np.maximum(size, 1), np.maximum(words, 1)
        told = stated[part.first:part.first + n]
        bins = np.stack([
            np.minimum(np.log2(1 + size), BINS - 1).astype(np.int64), _binned(kinds[:, 2] / letters),
            _binned(kinds[:, 3] / chars), _binned(kinds[:, 4] / chars), _binned(kinds[:, 5] / chars),
            _binned(kinds[:, 6] / some), _binned(kinds[:, 7] / chars),
            _binned(np.bincount(owner, minlength=n) / some), _binned(top / some),
            np.minimum(size / some, BINS - 1).astype(np.int64),
            np.where(told < 0, 0, np.minimum(1 + np.log2(1 + np.maximum(told, 0)), BINS - 1)).astype(np.int64),
        ], axis=1)
        structure = WORD_SLOTS + np.arange(len(STATISTICS)) * BINS + bins
        order = np.argsort(np.concatenate([owner, np.repeat(np.arange(n), len(STATISTICS))]), kind="stable")
        ids = np.concatenate([slots, structure.ravel()])[order]
        values = np.concatenate([weight / norm[owner], np.full(structure.size, 0.5)])[order]
        per_row = np.bincount(owner, minlength=n) + len(STATISTICS)
        yield Features(ids.astype(np.int32), values.astype(np.float32), np.concatenate([[0], np.cumsum(per_row)]))


@dataclass
class FactorisationMachine:
    """Bias, one weight per feature and ``FACTORS`` factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: Features) -> np.ndarray:
        """The probability of label 1 for each row."""
        at = rows.starts[:-1]
        scaled = self.factors[rows.ids] * rows.values[:, None]
        sums = np.add.reduceat(scaled, at, axis=0)
        squares = np.add.reduceat(scaled * scaled, at, axis=0)
        linear = np.add.reduceat(self.weights[rows.ids] * rows.values, at)
        total = self.bias + linear + 0.5 * (sums * sums - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(rows: list[tuple[float, np.ndarray, np.ndarray]], epochs: int = 12, batch: int = 64, rate: float = 0.1,
        seed: int = 7) -> FactorisationMachine:
    """Fit a machine by stochastic gradient steps with per-feature rates.

    Without rows, or with a single label, the machine scores every text by
    the share of label 1 (0.5 without rows).
    """
    random = np.random.default_rng(seed)
    labels = np.array([row[0] for row in rows])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    machine = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32),
                                   np.zeros((FEATURES, FACTORS), np.float32))
    if len(set(labels)) < 2:
        return machine
    machine.factors = random.normal(0, 0.02, (FEATURES, FACTORS)).astype(np.float32)
    weight_step, factor_step = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for low in range(0, len(rows), batch):
            chosen = [rows[i] for i in order[low:low + batch]]
            ids, values = (np.concatenate([row[k] for row in chosen]) for k in (1, 2))
            size = np.array([len(row[1]) for row in chosen])
            part = Features(ids, values, np.concatenate([[0], np.cumsum(size)]))
            error = machine.scores(part) - np.array([row[0] for row in chosen])
            scaled = machine.factors[ids] * values[:, None]
            sums = np.add.reduceat(scaled, part.starts[:-1], axis=0)
            slope = np.repeat(error, size) * values
            change = np.bincount(ids, slope, minlength=FEATURES)
            weight_step += change * change
            machine.weights -= (rate * change / np.sqrt(weight_step)).astype(np.float32)
            pair = slope[:, None] * (np.repeat(sums, size, axis=0) - scaled)
            used, place = np.unique(ids, return_inverse=True)
            change = np.stack([np.bincount(place, pair[:, k], minlength=len(used)) for k in range(FACTORS)], axis=1)
            factor_step[used] += change * change
            machine.factors[used] -= (rate * change / np.sqrt(factor_step[used])).astype(np.float32)
            machine.bias -= rate * 0.1 * float(error.mean())
    return machine


def train_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents; only their features reach the driver."""

    def features(batches):
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            done = 0
            for part in text_features(batch.column("text"), batch.column("n_chars")):
                n = len(part.starts) - 1
                yield pa.record_batch({
                    "label": pa.array(label[done:done + n]),
                    "ids": pa.ListArray.from_arrays(part.starts.astype(np.int32), part.ids),
                    "values": pa.ListArray.from_arrays(part.starts.astype(np.int32), part.values)})
                done += n

    sample = training_documents(documents, labels, "quality", max_rows)
    table = sample.mapInArrow(features, "label double, ids array<int>, values array<float>").toArrow()
    rows = [(label.as_py(), ids.values.to_numpy(), values.values.to_numpy())
            for label, ids, values in zip(table["label"], table["ids"], table["values"])]
    rows.sort(key=lambda row: (len(row[1]), row[0], row[1].tobytes()))
    return fit(rows)


def quality_score(machine: FactorisationMachine, text: Column, n_chars: Column) -> Column:
    """A column with the score of each text, 0 to 1.

    A NULL text scores like an empty one; a NULL length is a feature of its
    own.  Equal rows get equal scores.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        parts = [machine.scores(part) for part in text_features(texts, lengths)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored(text, n_chars.cast("double"))

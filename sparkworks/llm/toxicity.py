"""Toxicity scores from a classifier chain of linear models.

The categories are predicted one after the other.  Each model sees the words of
a document and the probabilities of all earlier categories.  Those
probabilities come from out-of-fold predictions while training, so a later
model learns from earlier predictions as good as the ones it meets in use.

Features are whether a word, or the first four or five bytes of a word, occurs
in the document; the prefixes catch inflected forms.  A feature enters a model
only if a likelihood-ratio test ties it to the category, which keeps the
weights of chance words at zero however long a document is.

Training reads at most about ``max_rows`` labelled documents, chosen by a hash
of their id: a bound that keeps the fit inside one task.  Scoring covers every
document.  Null and empty texts have no features and get the base rate; rows
whose label is null are left out of training; without any labelled row every
probability is 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm import textscan as ts

FEATURE_BITS = 22
#: Least likelihood-ratio statistic of a feature: about five and a half standard deviations.
LEAST_EVIDENCE = 30.0
FOLDS = 3
_PREFIXES = (4, 5)
#: Features tested at once, which bounds the memory of the test.
_PIECE = 1 << 18


class LinearModel(NamedTuple):
    """Weights of the selected features, of earlier categories' log-odds, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    intercept: float

    def score(self, rows: np.ndarray, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probabilities of documents given as (row, feature) pairs."""
        at = np.searchsorted(self.features, features).clip(max=max(len(self.features) - 1, 0))
        known = self.features[at] == features if len(self.features) else np.zeros(len(features), bool)
        total = np.bincount(rows[known], self.weights[at[known]], minlength=len(earlier))
        return _sigmoid(total + _log_odds(earlier) @ self.chain + self.intercept)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.log(p / (1 - p))


def document_features(part: ts.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a slice, sorted."""
    words = ts.split_words(part.data, part.bounds, ts.ALPHANUMERIC)
    rows = np.repeat(np.arange(part.rows.num_rows), np.diff(words.bounds))
    sums = ts.prefix_sums(ts.BYTE_CODES[ts.FOLD[part.data]])
    codes = [words.codes] + [
        ts.range_codes(sums, words.starts, np.minimum(words.ends, words.starts + n)) + np.uint64(n)
        for n in _PREFIXES]
    pairs = np.concatenate([(rows.astype(np.uint64) << np.uint64(FEATURE_BITS))
                            | (c >> np.uint64(64 - FEATURE_BITS)) for c in codes])
    pairs = np.unique(pairs)
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), \
        (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _evidence(rows: np.ndarray, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Features whose presence depends on the label by a likelihood-ratio test."""
    n, positive = len(labels), labels.sum()
    seen = np.bincount(features, minlength=1 << FEATURE_BITS)
    both = np.bincount(features, labels[rows], minlength=1 << FEATURE_BITS)
    return np.concatenate([at + np.flatnonzero(
        _likelihood_ratio(seen[at:at + _PIECE], both[at:at + _PIECE], positive, n) >= LEAST_EVIDENCE)
        for at in range(0, len(seen), _PIECE)])


def _likelihood_ratio(seen: np.ndarray, both: np.ndarray, positive: float, n: int) -> np.ndarray:
    """The statistic of each feature from the rows with it, and the positive ones among them."""
    total = np.zeros(len(seen))
    for observed, row_sum, column_sum in (
            (both, seen, positive), (seen - both, seen, n - positive),
            (positive - both, n - seen, positive), (n - positive - seen + both, n - seen, n - positive)):
        expected = np.maximum(row_sum * (column_sum / n), 1e-9)
        total += 2 * observed * np.log(np.maximum(observed, 1e-9) / expected)
    return total


def fit_linear(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, earlier: np.ndarray,
               steps: int = 300, penalty: float = 0.5) -> LinearModel:
    """Logistic regression on the selected features by accelerated gradient descent."""
    chosen = _evidence(rows, features, labels)
    at = np.searchsorted(chosen, features).clip(max=max(len(chosen) - 1, 0))
    known = chosen[at] == features if len(chosen) else np.zeros(len(features), bool)
    r, c, k, n = rows[known], at[known], len(chosen), len(labels)
    extra = np.column_stack([_log_odds(earlier), np.ones(n)])
    rate = max(labels.mean(), 1e-3)
    weights = np.zeros(k + extra.shape[1])
    weights[-1] = np.log(rate / max(1 - rate, 1e-3))
    # Steps are scaled by each coefficient's own bound on the curvature.
    per_row = np.bincount(r, minlength=n) + np.abs(extra).sum(axis=1)
    curve = np.concatenate([np.bincount(c, per_row[r], minlength=k), np.abs(extra).T @ per_row]) / 4
    pull = np.full(len(weights), penalty)
    pull[-1] = 0
    ahead, momentum = weights.copy(), 1.0
    for _ in range(steps):
        error = _sigmoid(np.bincount(r, ahead[c], minlength=n) + extra @ ahead[k:]) - labels
        slope = np.concatenate([np.bincount(c, error[r], minlength=k), extra.T @ error]) + pull * ahead
        step = ahead - slope / (curve + pull + 1e-9)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = step + (momentum - 1) / following * (step - weights)
        weights, momentum = step, following
    return LinearModel(chosen, weights[:k], weights[k:-1], float(weights[-1]))


def fit_chain(rows: np.ndarray, features: np.ndarray, labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels``; later ones see out-of-fold predictions of earlier ones."""
    n, categories = labels.shape
    fold = np.arange(n) % FOLDS
    earlier, models = np.zeros((n, 0)), []
    for category in range(categories):
        y = labels[:, category]
        models.append(fit_linear(rows, features, y, earlier))
        if category + 1 < categories:
            unseen = np.full(n, y.mean())
            for k in range(FOLDS if n >= 2 * FOLDS else 0):
                train, place = fold != k, np.cumsum(fold != k) - 1
                inside = train[rows]
                model = fit_linear(place[rows[inside]], features[inside], y[train], earlier[train])
                unseen[~train] = model.score(rows, features, earlier)[~train]
            earlier = np.column_stack([earlier, unseen])
    return models


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
                   max_rows: int = 12_000, id_col: str = "doc_id",
                   text_col: str = "text") -> list[LinearModel]:
    """Fit the chain on labelled documents; ``labels`` has one 0/1 column per category."""
    y = [F.col(c).cast("double").alias(f"_y{i}") for i, c in enumerate(categories)]
    known = labels.where(" and ".join(f"`{c}` is not null" for c in [id_col, *categories]))
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = (known.select(F.col(id_col).alias("_id"), F.array(*y).alias("labels"))
              .where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    texts = chosen.join(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), "_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            rows, found = document_features(part)
            offsets = np.searchsorted(rows, np.arange(part.rows.num_rows + 1))
            yield pa.record_batch({
                "id": part.rows.column("_id").cast(pa.int64()), "labels": part.rows.column("labels"),
                "features": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by("id").combine_chunks()
        lists = table["features"].combine_chunks()
        labels_of = np.array(table["labels"].to_pylist(), float)
        rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        for i, m in enumerate(fit_chain(rows, lists.flatten().to_numpy().astype(np.int64), labels_of)):
            yield pa.record_batch({
                "category": pa.array([i], pa.int32()), "features": pa.array([m.features.tolist()], pa.list_(pa.int64())),
                "weights": pa.array([m.weights.tolist()], pa.list_(pa.float64())),
                "chain": pa.array([m.chain.tolist()], pa.list_(pa.float64())), "intercept": pa.array([m.intercept])})

    fitted = (texts.mapInArrow(features, "id long, labels array<double>, features array<int>")
              .repartition(1)
              .mapInArrow(fit, "category int, features array<long>, weights array<double>, "
                               "chain array<double>, intercept double").collect())
    return [LinearModel(np.array(m.features, np.int64), np.array(m.weights, float),
                        np.array(m.chain, float), m.intercept) for m in sorted(fitted, key=lambda m: m.category)]


def chain_probabilities(models: list[LinearModel], part: ts.Slice) -> np.ndarray:
    """Probability of each category (column) for each row of a slice."""
    rows, features = document_features(part)
    earlier = np.zeros((part.rows.num_rows, 0))
    for model in models:
        earlier = np.column_stack([earlier, model.score(rows, features, earlier)])
    return earlier


def score_toxicity(docs: DataFrame, models: list[LinearModel], categories: Sequence[str],
                   threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``p_<category>`` for each category, and ``rejected``.

    A document is rejected when the last category's probability reaches ``threshold``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = [f"p_{c}" for c in categories]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            p = chain_probabilities(shared.value, part)
            p = p if p.shape[1] else np.zeros((part.rows.num_rows, len(names)))
            yield pa.record_batch({"doc_id": part.rows.column("doc_id")}
                                  | {n: pa.array(p[:, i]) for i, n in enumerate(names)}
                                  | {"rejected": pa.array(p[:, -1] >= threshold)})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, ", ".join([f"doc_id {kind}", *(f"`{n}` double" for n in names), "rejected boolean"]))


def remove_toxic(docs: DataFrame, models: list[LinearModel], threshold: float = 0.5,
                 text_col: str = "text") -> DataFrame:
    """The documents whose last category stays below ``threshold``, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches, text_col):
            p = chain_probabilities(shared.value, part)
            yield part.rows.filter(pa.array(p[:, -1] < threshold)) if p.shape[1] else part.rows

    return docs.mapInArrow(keep, docs.schema)

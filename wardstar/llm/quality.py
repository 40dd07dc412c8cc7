"""NBSVM quality classifier: an SVM on Naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of word 1-2-grams and word-shape 1-3-grams. Shape features detect
all-caps text, symbol noise, lists and repetition even in out-of-vocabulary words. Each binary
feature is scaled by its log-count ratio between the two classes, the vector is L2-normalized,
and a hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.arrays import (
    hashes_to_buckets,
    distinct_per_row,
    mix64,
    is_run_start,
    offsets_to_row_indices,
    row_sums,
)
from wardstar.llm.labelled import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    LabelledTexts,
    Sample,
    sigmoid,
)
from wardstar.llm.tasks import map_batches, map_text_column, sliced, slice_text_by_bytes
from wardstar.llm.words import (
    WordSpans,
    build_byte_mask,
    hash_ngrams,
    split_on_whitespace,
)

FEATURE_BITS = 20

_WORD_ORDERS = 1, 2
_SHAPE_ORDERS = 1, 2, 3
_LENGTH_CLASSES = np.array([2, 5, 20])
_CALIBRATION_STRIDE = 5
_TOLERANCE = 0.05

# In a word shape, letters and digits map to their class and other ASCII characters to themselves.
_CHARACTER_CLASS = np.select(
    [
        build_byte_mask(string.ascii_uppercase),
        build_byte_mask(string.digits),
        build_byte_mask(string.ascii_lowercase) | (np.arange(256) >= 0x80),
    ],
    [ord("A"), ord("0"), ord("a")],
    np.arange(256),
)


def _shapes(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character classes, length bucket and adjacent-repeat flag."""
    is_repeat = ~is_run_start(hashes) & ~is_run_start(
        offsets_to_row_indices(words.offsets)
    )
    first = _CHARACTER_CLASS[words.data[words.starts]]
    last = _CHARACTER_CLASS[words.data[words.ends - 1]]
    length_bucket = np.searchsorted(_LENGTH_CLASSES, words.ends - words.starts)
    return mix64(
        (first << 16 | last << 8 | length_bucket << 1 | is_repeat).astype(np.uint64)
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text, and the row offsets."""
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.offsets)
    streams = (hashes, _WORD_ORDERS), (_shapes(words, hashes), _SHAPE_ORDERS)
    ngrams = [
        hash_ngrams(tokens, words.offsets, n)
        for tokens, orders in streams
        for n in orders
    ]
    return distinct_per_row(
        np.concatenate([row_indices[positions] for _, positions in ngrams]),
        np.concatenate(
            [
                hashes_to_buckets(ngram_hashes, FEATURE_BITS)
                for ngram_hashes, _ in ngrams
            ]
        ),
        len(texts),
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: log-count ratios, SVM weights and bias, and Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the signed SVM margin of each text. Positive values favor label 1."""
        features, offsets = extract_ngram_features(texts)
        scaled = self.ratios[features]
        norms = np.sqrt(row_sums(scaled * scaled, offsets, np.float64))
        dot_products = row_sums(scaled * self.weights[features], offsets, np.float64)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(self.slope * self.margins(texts) + self.intercept)

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability of label 1, computed without truncating the text.

        Null and empty texts have no n-grams and are scored from the bias alone. Scoring is
        deterministic. The model's size is fixed by `FEATURE_BITS`, so it is broadcast.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        return map_text_column(
            text, lambda texts: pa.array(model.value.probabilities(texts)), "double"
        )


def _add_counts(
    counts: np.ndarray, texts: pa.Array, labels: np.ndarray, delta: int
) -> None:
    features, offsets = extract_ngram_features(texts)
    np.add.at(
        counts.reshape(-1),
        labels[offsets_to_row_indices(offsets)] << FEATURE_BITS | features,
        delta,
    )


def _count_partition_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in sliced(batches):
        _add_counts(counts, batch["text"], batch["label"].to_numpy(), 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "n_0": counts[0, seen], "n_1": counts[1, seen]}
    )


def count_features_by_class(labelled_df: DataFrame) -> np.ndarray:
    """Return the document frequency of each feature, indexed by (label, feature)."""
    totals = (
        map_batches(
            labelled_df,
            _count_partition_features,
            "feature bigint, n_0 bigint, n_1 bigint",
        )
        .groupBy("feature")
        .agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))
        .toArrow()
    )
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    counts[:, totals["feature"].to_numpy()] = (
        totals["n_0"].to_numpy(),
        totals["n_1"].to_numpy(),
    )
    return counts


def log_count_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to class 0."""
    frequencies = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize half their squared norm plus `cost` times hinge loss.

    Each row is an array of feature indices. Dual variables are optimized one at a time within
    `[0, cost]`, until no projected gradient exceeds the tolerance during a full epoch.
    """
    vectors = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
    signs = (2.0 * labels - 1).tolist()
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = signs[i] * (float(weights.take(rows[i]) @ vectors[i]) + bias) - 1
            if (gradient > 0 and duals[i] > 0) or (gradient < 0 and duals[i] < cost):
                max_violation = max(max_violation, abs(gradient))
                curvature = float(vectors[i] @ vectors[i]) + 1
                new_dual = min(max(duals[i] - gradient / curvature, 0.0), cost)
                step, duals[i] = (new_dual - duals[i]) * signs[i], new_dual
                weights[rows[i]] += step * vectors[i]
                bias += step
    return weights, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, with a prior to regularize small samples."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([3.0, 0.0])
    # Using this upper bound on the Hessian guarantees that every step reduces the loss.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-6:
        step = inv_hessian @ (
            design.T @ (sigmoid(design @ params) - labels) + params - prior
        )
        params = params - step
    return float(params[0]), float(params[1])


def fit_on_sample(counts: np.ndarray, sample: Sample, cost: float) -> QualityModel:
    """Fit the SVM, then calibrate it on rows held out from both training and the feature counts."""
    is_held_out = (
        np.arange(len(sample.labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    train = sample.texts.filter(~is_held_out)
    held_out = sample.texts.filter(is_held_out)
    counts = counts.copy()
    for batch in slice_text_by_bytes(held_out):
        _add_counts(counts, held_out[batch], sample.labels[is_held_out][batch], -1)
    ratios = log_count_ratios(counts)
    feature_batches = (
        extract_ngram_features(train[batch]) for batch in slice_text_by_bytes(train)
    )
    rows = [
        row
        for features, offsets in feature_batches
        for row in np.split(features, offsets[1:-1])
    ]
    weights, bias = dual_coordinate_descent(
        rows, sample.labels[~is_held_out], ratios, cost
    )
    model = QualityModel(ratios, weights, bias)
    margins = [
        margin
        for batch in slice_text_by_bytes(held_out)
        for margin in model.margins(held_out[batch])
    ]
    slope, intercept = _calibrate(np.array(margins), sample.labels[is_held_out])
    return replace(model, slope=slope, intercept=intercept + sample.prior_shift())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train a classifier for the 0/1 column `label` of `labels`, joined to `docs` on `doc_id`.

    Spark counts the n-grams of all labelled rows. The SVM is fitted on at most `sample_rows` of
    them, with at most `sample_bytes` of text. Rows with a null id or label are ignored, and rows
    are not deduplicated. If there are no labelled rows, every text scores 0.5.
    """
    labelled = LabelledTexts(docs, labels, label)
    sample = labelled.sample(sample_rows, sample_bytes)
    return fit_on_sample(count_features_by_class(labelled.rows()), sample, cost)

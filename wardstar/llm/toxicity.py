"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is lowercased, wrapped in boundary markers and added to the text's bag with its character
n-grams of length three to five; consecutive repeats of a word count once. The bag's embeddings are
averaged and fed to a linear softmax, and both layers are trained jointly. A misspelled insult
shares most of its n-grams with the spelling seen in training, so it gets a similar vector.

Every bag is padded with a fixed number of zero vectors. Without this smoothing, the mean of a short
text is so noisy that one spurious subword could flag it, and short texts would dominate the gradient.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from wardstar.llm.arrays import (
    hashes_to_buckets,
    combine_hashes,
    downcast_integers,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from wardstar.llm.labelled import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    LabelledTexts,
    Sample,
    sigmoid,
)
from wardstar.llm.tasks import map_text_column
from wardstar.llm.words import split_alphanumeric_words

BUCKET_BITS = 20
SHORTEST_RUN, LONGEST_RUN = 3, 5
ZERO_VECTORS = 1024
THRESHOLD = 0.5

_BATCH_ROWS = 128
# A bag averages thousands of vectors, so embeddings need a much higher learning rate than the softmax.
_EMBEDDING_RATE = 60.0
_OUTPUT_RATE = 0.3
_BIAS_RATE = 0.5
_DAMPING = 0.5
_WEIGHT_DECAY = 0.2
_EPSILON = 1e-12


def _hash_subwords(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its character n-grams, with per-word offsets."""
    offsets = lengths_to_offsets(ends - starts + 2)
    padded = data.take(concat_ranges(starts - 1, ends - starts + 2), mode="clip")
    padded[offsets[:-1]], padded[offsets[1:] - 1] = ord("<"), ord(">")
    characters = np.frombuffer(padded.tobytes().decode().encode("utf-32-le"), "<u4")
    offsets = np.append(np.flatnonzero(characters == ord("<")), len(characters))
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(characters)
    )
    buckets = np.empty((len(characters), LONGEST_RUN - SHORTEST_RUN + 1), np.int32)
    ngram_hashes = characters.astype(np.uint64)
    for length in range(2, LONGEST_RUN + 1):
        ngram_hashes = combine_hashes(ngram_hashes, np.roll(characters, 1 - length))
        if length >= SHORTEST_RUN:
            buckets[:, length - SHORTEST_RUN] = hashes_to_buckets(
                ngram_hashes, BUCKET_BITS
            )
    n_ngrams = np.clip(remaining_chars - SHORTEST_RUN + 1, 0, buckets.shape[1])
    # No n-gram starts at the end marker, so reuse that slot for the whole word.
    buckets[offsets[1:] - 1, 0], n_ngrams[offsets[1:] - 1] = (
        hashes_to_buckets(word_hashes, BUCKET_BITS),
        1,
    )
    return (
        buckets[np.arange(buckets.shape[1]) < n_ngrams[:, None]],
        lengths_to_offsets(n_ngrams)[offsets],
    )


@dataclass(frozen=True)
class SubwordBags:
    """Subword bags for a batch, stored in two levels: words per text and subwords per word."""

    words: np.ndarray
    text_offsets: np.ndarray
    subwords: np.ndarray
    word_offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SubwordBags":
        """Build the bags for `texts`, extracting n-grams only once per distinct word."""
        spans = split_alphanumeric_words(pc.utf8_lower(texts))
        codes, word_hashes = pd.factorize(spans.hashes())
        span_indices = np.empty(len(word_hashes), np.int64)
        span_indices[codes] = np.arange(len(codes))
        starts = spans.starts[span_indices]
        ends = spans.ends[span_indices]
        subwords, offsets = _hash_subwords(spans.data, starts, ends, word_hashes)
        keep_mask = is_run_start(codes) | is_run_start(
            offsets_to_row_indices(spans.offsets)
        )
        words = codes[keep_mask].astype(np.int32)
        text_offsets = lengths_to_offsets(keep_mask)[spans.offsets]
        sizes = np.maximum(row_sums(np.diff(offsets)[words], text_offsets), 1)
        return cls(words, text_offsets, subwords, offsets, sizes)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-subword values over each bag, including its zero-vector padding."""
        per_word = row_sums(values.take(self.subwords), self.word_offsets)
        totals = row_sums(per_word.take(self.words), self.text_offsets, np.float64)
        return totals / (self.sizes + ZERO_VECTORS)

    def spread(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate per-text errors through `average` to get per-subword gradients."""
        per_occurrence = np.repeat(
            errors / (self.sizes + ZERO_VECTORS), np.diff(self.text_offsets)
        )
        per_word = np.bincount(self.words, per_occurrence)
        return np.bincount(
            self.subwords, np.repeat(per_word, np.diff(self.word_offsets))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding per hash bucket, plus the softmax weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, computed on the full text without truncation.

        A null, empty or wordless text maps to the zero vector and is scored by the biases alone.
        Identical texts get identical scores. Both layers are linear, so the output layer is applied
        before averaging and only a fixed-size array with one value per bucket is broadcast.
        """
        sc = SparkSession.active().sparkContext
        log_odds = sc.broadcast(self.embeddings @ (self.output[1] - self.output[0]))
        bias = float(self.biases[1] - self.biases[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(SubwordBags.of(texts).average(log_odds.value) + bias)
            )

        return map_text_column(text, predict_proba, "double")


def _build_mini_batches(
    sample: Sample,
) -> list[tuple[SubwordBags, np.ndarray, np.ndarray]]:
    """Build (bags, buckets, labels) batches, with subwords stored as indices into `buckets`."""
    n_batches = -(-len(sample.labels) // _BATCH_ROWS)
    batches = []
    for batch_index in range(n_batches):
        bags = SubwordBags.of(sample.texts[batch_index::n_batches])
        local_ids, buckets = pd.factorize(bags.subwords, sort=True)
        compact_bags = replace(
            bags,
            words=downcast_integers(bags.words),
            subwords=downcast_integers(local_ids),
        )
        batches.append((compact_bags, buckets, sample.labels[batch_index::n_batches]))
    pa.default_memory_pool().release_unused()
    return batches


def fit_on_sample(sample: Sample, dimensions: int, steps: int) -> ToxicityModel:
    """Train both layers with mini-batch gradient descent on the cross-entropy loss.

    The softmax uses Adagrad. Embeddings use RMSProp with weight decay at every step, so a subword
    keeps a non-zero vector only if its gradients consistently point the same way. Otherwise, noise
    from the many benign words in a long text would mask its few toxic ones.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output = np.random.default_rng(0).normal(size=(2, dimensions)).astype(np.float32)
    biases = np.zeros(2)
    embedding_sq_grads = np.zeros(len(embeddings), np.float32)
    output_sq_grads = np.full(dimensions, _EPSILON)
    bias_sq_grads = 1.0
    # With two classes, the logit gradients are equal and opposite.
    class_signs = np.array([-1.0, 1.0])
    batches = _build_mini_batches(sample)
    for step in range(steps if batches else 0):
        bags, buckets, labels = batches[step % len(batches)]
        vectors = embeddings.take(buckets, axis=0)
        direction = output[1] - output[0]
        errors = (
            sigmoid(bags.average(vectors @ direction) + biases @ class_signs) - labels
        )
        bias_sq_grads += errors.sum() ** 2
        biases -= _BIAS_RATE * class_signs * errors.sum() / np.sqrt(bias_sq_grads)
        if not len(buckets):
            continue

        subword_grads = bags.spread(errors).astype(np.float32)
        output_grads = subword_grads @ vectors
        output_sq_grads += output_grads**2
        output -= _OUTPUT_RATE * np.outer(
            class_signs, output_grads / np.sqrt(output_sq_grads)
        )

        learning_rate = _EMBEDDING_RATE * (1 - step / steps)
        embedding_sq_grads[buckets] = (
            0.9 * embedding_sq_grads[buckets] + 0.1 * subword_grads**2
        )
        rms = np.sqrt(embedding_sq_grads[buckets])
        scaled_grads = subword_grads / (rms + _DAMPING * rms.mean() + _EPSILON)
        vectors -= np.outer(
            learning_rate * scaled_grads, direction / np.linalg.norm(direction)
        )
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) + _EPSILON
        embeddings[buckets] = (
            vectors * np.maximum(1 - learning_rate * _WEIGHT_DECAY / norms, 0)[:, None]
        )
    return ToxicityModel(embeddings, output, biases + [0, sample.prior_shift()])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    dimensions: int = 8,
    steps: int = 300,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a text classifier for the 0/1 column `label` of `labels`, joined to `docs` on `doc_id`.

    The model is fitted on at most `sample_rows` labelled rows with at most `sample_bytes` of text,
    and its odds are corrected to the class priors of all labelled rows. Rows with a null id or
    label are ignored, and rows are not deduplicated. If there are no toxic examples, every text
    scores close to 0.
    """
    sample = LabelledTexts(docs, labels, label).sample(sample_rows, sample_bytes)
    if not sample.labels.any():
        return replace(
            fit_on_sample(sample, dimensions, 0), biases=np.log([1, _EPSILON])
        )
    return fit_on_sample(sample, dimensions, steps)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, preserving all columns."""
    return docs.where(model.score("text") < threshold)

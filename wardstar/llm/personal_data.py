"""Detect and redact PII with patterns and a semi-Markov conditional random field (CRF).

Pattern matches are treated as certain. The CRF scores whole candidate segments and predicts
boundaries and kinds jointly, catching what the patterns miss: spelt-out addresses, national phone
numbers, mistyped card numbers, national ID numbers, access keys and names following a title.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from wardstar.llm.identifier_patterns import (
    PREFILTER_PATTERN,
    PATTERN_KINDS,
    Span,
    find_pattern_spans,
)
from wardstar.llm.semi_markov import OUTSIDE, decode_best_segments, compute_marginals
from wardstar.llm.span_examples import (
    Example,
    generate_synthetic_examples,
    sample_passages,
)
from wardstar.llm.span_features import FEATURE_BITS, MAX_SPAN_TOKENS, TokenWindows
from wardstar.llm.tasks import map_text_column

PII_KINDS = (*PATTERN_KINDS, "national_id", "person", "secret")

_N_LABELS = len(PII_KINDS) + 1
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_BATCH_SIZE = 100
_LEARNING_RATE = 0.5


def _score_segments(
    weights: np.ndarray, allowed: np.ndarray, features: np.ndarray
) -> np.ndarray:
    scores = np.full((*allowed.shape, _N_LABELS), -np.inf)
    scores[:, 0, OUTSIDE] = 0
    scores[allowed, 1:] = sum(weights.take(column, axis=0) for column in features.T)
    return scores


def _merge_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start and merge those that overlap, keeping the first span's kind."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _drop_covered_spans(spans: list[Span], covering_spans: list[Span]) -> list[Span]:
    covering_spans = _merge_overlapping_spans(covering_spans)
    starts = [covering_span.start for covering_span in covering_spans]
    nearest = ((span, bisect_right(starts, span.start) - 1) for span in spans)
    return [span for span, i in nearest if i < 0 or covering_spans[i].end < span.end]


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF with a weight per hashed span feature and kind, and per label transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return the entity spans of the highest-scoring labelling, keyed by text index."""
        windows = TokenWindows(texts)
        segments = decode_best_segments(
            windows.offsets,
            lambda tokens: _score_segments(self.weights, *windows.candidates(tokens)),
            self.transitions,
        )
        spans_by_row = defaultdict(list)
        for first, last, label in segments.tolist():
            span = Span(
                PII_KINDS[label - 1],
                int(windows.starts[first]),
                int(windows.ends[last]),
            )
            spans_by_row[int(windows.texts[first])].append(span)
        return spans_by_row

    def _find(self, texts: pa.Array) -> dict[int, list[tuple[Span, bool]]]:
        """Return `(span, by_pattern)` pairs for texts that may contain PII, keyed by text index."""
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).tolist()
        pattern_spans = {
            row: list(find_pattern_spans(texts[row].as_py())) for row in candidate_rows
        }
        spans_by_row = {
            row: [(span, True) for span in spans]
            for row, spans in pattern_spans.items()
        }
        for row, spans in self.decode(texts).items():
            model_spans = _drop_covered_spans(spans, pattern_spans.get(row, []))
            spans_by_row.setdefault(row, []).extend(
                (span, False) for span in model_spans
            )
            spans_by_row[row].sort(
                key=lambda pair: (PII_KINDS.index(pair[0].kind), pair[0])
            )
        return spans_by_row

    def _span_lists(self, texts: pa.Array) -> pa.Array:
        span_lists = [()] * len(texts)
        for row, spans in self._find(texts).items():
            span_lists[row] = [(*span, by_pattern) for span, by_pattern in spans]
        return pa.array(span_lists, pa.list_(_SPAN_ARROW_TYPE))

    def _changed_texts(self, texts: pa.Array) -> pa.Array:
        changed = [None] * len(texts)
        for row, spans in self._find(texts).items():
            text, parts, prev_end = texts[row].as_py(), [], 0
            for kind, start, end in _merge_overlapping_spans(span for span, _ in spans):
                parts += text[prev_end:start], f"[{kind.upper()}]"
                prev_end = end
            changed[row] = "".join(parts) + text[prev_end:] if parts else None
        return pa.array(changed, pa.string())

    def spans(self, text: Column | str = "text") -> Column:
        """Return the PII spans in each full text as `kind`, `start`, `end` and `by_pattern`.

        Offsets are in code points. Spans are sorted by kind, in `PII_KINDS` order, then by start.
        All pattern matches are kept, and the CRF adds spans not contained in them. A null or empty
        text has no spans.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        return map_text_column(
            text, lambda texts: model.value._span_lists(texts), _SPANS_TYPE
        )

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each PII span with a placeholder such as `[EMAIL]`. Nulls are preserved.

        Overlapping spans share one placeholder. Only changed texts are sent back from Python.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        changed = map_text_column(
            text, lambda texts: model.value._changed_texts(texts), "string"
        )
        return coalesce(changed, text)


class _MiniBatch:
    """A batch of training examples as token windows, with features and gold label counts."""

    def __init__(self, examples: Sequence[Example]):
        windows = TokenWindows(
            pa.array([example.text for example in examples], pa.string())
        )
        self.offsets = windows.offsets
        self.allowed, features = windows.candidates(np.arange(len(windows.texts)))
        self.buckets, bucket_indices = np.unique(features, return_inverse=True)
        self.features = bucket_indices.reshape(features.shape).astype(np.int32)

        rows = windows.texts.tolist()
        token_by_start = {
            key: i for i, key in enumerate(zip(rows, windows.starts.tolist()))
        }
        token_by_end = {
            key: i for i, key in enumerate(zip(rows, windows.ends.tolist()))
        }
        gold_scores = np.full((*self.allowed.shape, _N_LABELS), -np.inf)
        gold_scores[:, 0, OUTSIDE] = 0
        for row, example in enumerate(examples):
            for kind, start, end in _merge_overlapping_spans(example.spans):
                first = token_by_start.get((row, start), len(rows))
                last = token_by_end.get((row, end), -1)
                if (
                    0 <= last - first < MAX_SPAN_TOKENS
                    and self.allowed[last, last - first]
                ):
                    gold_scores[first : last + 1] = -np.inf
                    gold_scores[last, last - first, PII_KINDS.index(kind) + 1] = 0
        zero_transitions = np.zeros((_N_LABELS, _N_LABELS))
        segments, self.true_transitions = compute_marginals(
            self.offsets, gold_scores, zero_transitions
        )
        self.true_segments = segments[self.allowed, 1:] > 0.5

    def gradients(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus gold counts for the features in `buckets` and the transitions."""
        scores = _score_segments(
            model.weights[self.buckets], self.allowed, self.features
        )
        segments, transitions = compute_marginals(
            self.offsets, scores, model.transitions
        )
        errors = segments[self.allowed, 1:] - self.true_segments
        grads_by_kind = [
            np.bincount(
                self.features.ravel(), np.repeat(column, self.features.shape[1])
            )
            for column in errors.T
        ]
        return np.column_stack(grads_by_kind), transitions - self.true_transitions


def fit_span_model(examples: Sequence[Example], epochs: int = 3) -> SpanModel:
    """Maximize the likelihood of the labelled spans with Adagrad, ignoring non-candidate spans."""
    weights = np.zeros((1 << FEATURE_BITS, len(PII_KINDS)), np.float32)
    model = SpanModel(weights, np.zeros((_N_LABELS, _N_LABELS)))
    weight_accum = np.full_like(weights, 0.1)
    transition_accum = np.ones_like(model.transitions)
    starts = range(0, len(examples), _BATCH_SIZE)
    batches = [_MiniBatch(examples[start : start + _BATCH_SIZE]) for start in starts]
    for batch in batches * epochs:
        weight_grad, transition_grad = batch.gradients(model)
        weight_accum[batch.buckets] += weight_grad**2
        transition_accum += transition_grad**2
        weights[batch.buckets] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[batch.buckets])
        )
        model.transitions[:] -= (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
        )
    return model


def fit_to_corpus(docs: DataFrame) -> SpanModel:
    """Fit a model on synthetic examples from a bounded corpus sample. The corpus may be empty."""
    return fit_span_model(generate_synthetic_examples(sample_passages(docs)))


def redact(
    docs: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Redact PII in the `text` column, keeping all rows, including duplicates.

    If `length_column` exists, it is recomputed where the text changes. Other columns are unchanged.
    """
    updates = {"text": model.redacted("text")}
    if length_column in docs.columns:
        length = F.length(updates["text"]).cast(docs.schema[length_column].dataType)
        is_changed = updates["text"] != col("text")
        updates[length_column] = when(is_changed, length).otherwise(col(length_column))
    return docs.withColumns(updates)

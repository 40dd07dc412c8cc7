"""Inference in a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation splits a token sequence into labelled segments of bounded length. Its score is the
sum of the segment scores and the transition scores between adjacent labels. Label 0 means outside
any entity, and also serves as the start and end state of a sequence.

Segment scores are indexed by (last token, length - 1, label), with -inf for invalid segments.
Sequences are packed into one array, delimited by `offsets`, and vectorized per time step.
"""

from collections.abc import Callable, Iterator

import numpy as np

from wardstar.llm.arrays import concat_ranges, run_offsets

OUTSIDE = 0

_TOKENS_PER_BATCH = 4096


def _steps(positions: np.ndarray) -> Iterator[slice]:
    bounds = run_offsets(positions).tolist()
    return map(slice, bounds, bounds[1:])


def _compute_incoming_scores(
    forward: np.ndarray,
    tokens: np.ndarray,
    pos: int,
    max_length: int,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the prefix score before each segment ending at `tokens`, by length and label."""
    scores = forward.take(
        tokens[:, None] - 1 - np.arange(max_length), axis=0, mode="clip"
    )
    scores[:, pos : pos + 1], scores[:, pos + 1 :] = transitions[OUTSIDE], -np.inf
    return scores


def decode_best_segments(
    offsets: np.ndarray,
    score_fn: Callable[[np.ndarray], np.ndarray],
    transitions: np.ndarray,
) -> np.ndarray:
    """Viterbi-decode each sequence and return a (first token, last token, label) row per entity.

    `score_fn` returns the segment scores for the given token indices. It is called once per batch.
    """
    positions = concat_ranges(0, np.diff(offsets))
    order = np.argsort(positions, kind="stable")
    # Best prefix score and the backpointer to its last label, indexed by (token, next label).
    forward = np.zeros((len(positions), len(transitions)))
    prev_label, length_idx = np.zeros((2, *forward.shape), np.int8)
    for batch_start in range(0, len(order), _TOKENS_PER_BATCH):
        batch = order[batch_start : batch_start + _TOKENS_PER_BATCH]
        scores = score_fn(batch)
        for step in _steps(positions[batch]):
            tokens = batch[step]
            incoming = _compute_incoming_scores(
                forward, tokens, positions[tokens[0]], scores.shape[1], transitions
            )
            totals = incoming + scores[step]
            outgoing = totals.max(axis=1)[:, :, None] + transitions
            length_idx[tokens], prev_label[tokens] = totals.argmax(
                axis=1
            ), outgoing.argmax(axis=1)
            forward[tokens] = outgoing.max(axis=1)

    segments = [np.zeros((0, 3), np.int64)]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    labels = OUTSIDE
    while len(ends):
        labels = prev_label[ends, labels]
        starts = ends - length_idx[ends, labels]
        segments.append(np.column_stack([starts, ends, labels])[labels != OUTSIDE])
        ends = starts[positions[starts] > 0] - 1
        labels = labels[positions[starts] > 0]
    return np.concatenate(segments)


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of `scores` along axis 1."""
    total = np.logaddexp.reduce(scores, axis=1)
    return total, np.exp(scores - np.where(np.isfinite(total), total, 0)[:, None])


def compute_marginals(
    offsets: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each segment and the expected count of each transition.

    The forward pass stores softmax weights, which the backward pass uses to propagate marginals.
    """
    positions = concat_ranges(0, np.diff(offsets))
    order = np.argsort(positions, kind="stable")
    steps = [order[step] for step in _steps(positions[order])]
    n, max_length, n_labels = scores.shape
    forward = np.zeros((n, n_labels))
    segment_probs = np.zeros(scores.shape)
    pair_probs = np.zeros((n, n_labels, n_labels))
    for pos, tokens in enumerate(steps):
        totals = (
            _compute_incoming_scores(forward, tokens, pos, max_length, transitions)
            + scores[tokens]
        )
        end_scores, segment_probs[tokens] = _logsumexp_and_softmax(totals)
        forward[tokens], pair_probs[tokens] = _logsumexp_and_softmax(
            end_scores[:, :, None] + transitions
        )

    next_label_probs = np.zeros((n, n_labels))
    expected_counts = np.zeros((n_labels, n_labels))
    next_label_probs[offsets[1:][np.diff(offsets) > 0] - 1, OUTSIDE] = 1
    for pos, tokens in reversed(list(enumerate(steps))):
        pair_marginals = pair_probs[tokens] * next_label_probs[tokens][:, None, :]
        expected_counts += pair_marginals.sum(axis=0)
        segment_probs[tokens] *= pair_marginals.sum(axis=2)[:, None, :]
        lookback = min(pos, max_length)
        next_label_probs[tokens[:, None] - 1 - np.arange(lookback)] += segment_probs[
            tokens, :lookback
        ]
        expected_counts[OUTSIDE] += segment_probs[tokens, lookback:].sum(axis=(0, 1))
    return segment_probs, expected_counts

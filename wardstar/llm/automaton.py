"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each n-gram that can be a history is a state, and each observed n-gram is an arc from its history.
If a state has no arc for a token, its failure arc backs off to the next shorter history, weighted
by the state's remaining probability mass. The root has an arc for every token.

At the root, a token has probability (count + 1) / (N + V + 1). Given a longer history `h`, it is

    (count(h, token) + prior(h) * P(token | shorter history)) / (count(h) + prior(h))

which is the hierarchical Dirichlet smoothing of MacKay and Peto (1995). The prior weight grows as a
power of the history's count, like its number of distinct continuations. Probabilities therefore sum
to one using only raw counts, and the sub-automaton for any text can be built independently.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from wardstar.llm.arrays import combine_hashes, mix64

PRIOR_WEIGHT, PRIOR_GROWTH = 8.0, 0.75

_ROOT_STATE = 0
_LANE_TOKENS = 128


class Ngrams(NamedTuple):
    """The distinct n-grams of one order in a token stream, sorted by their hashed `keys`.

    `histories` and `suffixes` index into the next lower order, and identify each n-gram without its
    last and first token respectively. `ending_at` holds the n-gram ending at each token, or -1.
    """

    keys: np.ndarray
    last_tokens: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    ending_at: np.ndarray

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram that end at a token in `selection`."""
        return np.bincount(self.ending_at[selection] + 1, minlength=len(self.keys) + 1)[
            1:
        ]


def ngrams_by_order(
    tokens: np.ndarray, word_keys: np.ndarray, order: int
) -> Iterator[Ngrams]:
    """Yield the n-grams of orders 1 to `order`. Tokens are indices into the sorted `word_keys`.

    Each text is terminated by the end token, which is also the history of a text's first token. It
    never appears in the middle of an n-gram.
    """
    root = np.zeros(len(word_keys), np.int32)
    yield Ngrams(
        word_keys, np.arange(len(word_keys), dtype=np.int32), root, root, tokens
    )
    keys = word_keys
    ending_at = tokens
    positions = np.arange(len(tokens))
    for n in range(2, order + 1):
        if n > 2:
            positions = positions[tokens[positions - (n - 2)] != tokens[-1]]
        hashes = combine_hashes(
            keys[ending_at[positions - 1]], word_keys[tokens[positions]]
        )
        keys, ngram_ids = np.unique(hashes, return_inverse=True)
        end_positions = np.empty(len(keys), np.int32)
        end_positions[ngram_ids] = positions
        histories = ending_at[end_positions - 1]
        suffixes = ending_at[end_positions]
        ending_at = np.full(len(tokens), -1, np.int32)
        ending_at[positions] = ngram_ids
        yield Ngrams(keys, tokens[end_positions], histories, suffixes, ending_at)


class BackoffAutomaton:
    """The states and arcs for a subset of n-grams, built from their full training corpus counts."""

    def __init__(
        self,
        ngram_counts: Iterable[tuple[Ngrams, np.ndarray]],
        order: int,
        end: int,
        root_total: int,
    ):
        # Values for the previous order's n-grams: their own states, their next states, etc.
        states = next_states = np.array([_ROOT_STATE], np.int32)
        priors = totals = probabilities = None
        failures = [states]
        failure_weights = [np.zeros(1)]
        labels, targets, weights = [], [], []
        for n, (ngrams, counts) in enumerate(ngram_counts, 1):
            state_ids = sum(map(len, failures)) + np.arange(len(counts), dtype=np.int32)
            if n == 1:
                probabilities = (counts + 1) / root_total
                is_arc = np.ones(len(counts), bool)
            else:
                smoothed = (
                    counts + priors[ngrams.histories] * probabilities[ngrams.suffixes]
                )
                probabilities = smoothed / totals[ngrams.histories]
                is_arc = counts > 0
            is_history = (
                (n < order) & (counts > 0) & ((n == 1) | (ngrams.last_tokens != end))
            )
            next_states = np.where(is_history, state_ids, next_states[ngrams.suffixes])
            sources = states[ngrams.histories[is_arc]].astype(np.int64)
            labels.append(sources << 32 | ngrams.last_tokens[is_arc])
            targets.append(next_states[is_arc])
            weights.append(np.log10(probabilities[is_arc]))
            if n < order:
                priors = PRIOR_WEIGHT * np.maximum(counts, 1) ** PRIOR_GROWTH
                totals = counts + priors
                failures.append(states[ngrams.suffixes])
                failure_weights.append(np.log10(priors / totals))
                states = state_ids
        self._order = order
        self._arcs = pd.Index(mix64(np.concatenate(labels).view(np.uint64)))
        self._targets = np.concatenate(targets)
        self._weights = np.concatenate(weights)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's next state and its log10 probability given the current state."""
        states, weights = states.astype(np.int64), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current = states[pending]
            arcs = self._arcs.get_indexer(
                mix64((current << 32 | tokens[pending]).view(np.uint64))
            )
            weights[pending] += np.where(
                arcs < 0, self._failure_weights[current], self._weights[arcs]
            )
            states[pending] = np.where(
                arcs < 0, self._failures[current], self._targets[arcs]
            )
            pending = pending[arcs < 0]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream of texts, in one forward pass.

        The stream is split into lanes processed in lockstep. A state depends on fewer than `order`
        tokens, so each lane recovers its initial state by reading the tokens that precede it.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT_STATE)
        weights = np.empty((len(starts), _LANE_TOKENS))
        for offset in range(1 - self._order, _LANE_TOKENS):
            lane_tokens = tokens.take(starts + offset, mode="wrap")
            states, weights[:, max(offset, 0)] = self.step(states, lane_tokens)
        return weights.ravel()[: len(tokens)]

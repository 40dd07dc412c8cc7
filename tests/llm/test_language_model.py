"""Tests for the backoff automaton and corpus scoring against the reference smoothing formula."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, odd_rows
from tests.support import collect_rows
from wardstar.llm import queries
from wardstar.llm.arrays import mix64
from wardstar.llm.automaton import (
    PRIOR_GROWTH,
    PRIOR_WEIGHT,
    BackoffAutomaton,
    ngrams_by_order,
)
from wardstar.llm.language_model import score_documents

END = b" "


def compute_reference_scores(rows: list[tuple], order: int) -> list[tuple]:
    """Compute expected scores for `(doc_id, text, is_train)` rows from in-memory n-gram counts."""

    def extract_longest_ngrams(text: str | None) -> list[tuple]:
        tokens = [END, *re.findall(rb"\S+", (text or "").encode().lower()), END]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for _, text, is_train in rows
        if is_train
        for ngram in extract_longest_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    root_total = len(train_ngrams) + sum(len(ngram) == 1 for ngram in counts) + 1

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / root_total
        prior = PRIOR_WEIGHT * max(counts[ngram[:-1]], 1) ** PRIOR_GROWTH
        return (counts[ngram] + prior * compute_probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    def score_row(doc_id: int | None, text: str | None, is_train: bool) -> tuple:
        ngrams = extract_longest_ngrams(text)
        n_known = sum(ngram[-1:] in counts for ngram in ngrams)
        log_probs = (
            sum(math.log10(compute_probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        return (
            doc_id,
            is_train,
            len(ngrams),
            n_known,
            len(train_ngrams),
            *map(pytest.approx, log_probs),
        )

    return [score_row(*row) for row in rows]


def by_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: str(row[0]))


def generate_repetitive_rows() -> list[tuple]:
    rng = random.Random(1)
    vocabulary = "a a a A b b c d É é".split()
    return [
        (n, " ".join(rng.choices([*vocabulary, f"w{n}"], k=n * 7 % 90)))
        for n in range(60)
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_transition_probabilities_sum_to_one_for_each_state(order):
    tokens = np.append(np.random.default_rng(1).integers(0, 6, 300), 0).astype(np.int32)
    keys = np.sort(mix64(np.arange(7, dtype=np.uint64)))
    train_mask = np.ones(len(tokens), bool)
    ngram_counts = (
        (ngrams, ngrams.count(train_mask))
        for ngrams in ngrams_by_order(tokens, keys, order)
    )
    automaton = BackoffAutomaton(
        ngram_counts, order, end=0, root_total=len(tokens) + 6 + 1
    )
    states = np.zeros(1, np.int64)
    for _ in range(order + 1):
        states, log_probs = automaton.step(
            np.repeat(states, 7), np.tile(np.arange(7), len(states))
        )
        assert (10**log_probs).reshape(-1, 7).sum(axis=1) == pytest.approx(1)
        states = np.unique(states)


@pytest.mark.parametrize(
    "order, more_rows, layout",
    [(3, odd_rows, {}), (1, list, {}), (4, list, {"block_tokens": 250, "fan_out": 2})],
    ids=["odd rows", "unigrams", "through relays"],
)
def test_scores_match_reference_formula(spark, order, more_rows, layout):
    rows = generate_repetitive_rows() + more_rows()
    scores_df = score_documents(
        documents(spark, rows), col("doc_id") % 3 > 0, order, **layout
    )
    expected = compute_reference_scores(
        [(doc_id, text, (doc_id or 0) % 3 > 0) for doc_id, text in rows], order
    )
    assert by_id(collect_rows(scores_df)) == by_id(expected)


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    scores_df = score_documents(documents(spark, [(1, "a b")]), lit(False))
    assert collect_rows(scores_df) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), lit(True)).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    scores_pdf = queries.language_model_scores(spark, sample_data).toArrow().to_pandas()
    assert scores_pdf.held_out.equals(
        scores_pdf.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2)
    )
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert (
        scores_pdf.score[scores_pdf.held_out].sum()
        > scores_pdf.base_score[scores_pdf.held_out].sum()
    )

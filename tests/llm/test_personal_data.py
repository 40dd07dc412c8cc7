"""Tests for PII patterns and the semi-Markov CRF. All names, numbers, addresses and keys are fake."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, odd_rows, generate_text
from tests.support import write_input_rows, collect_rows
from wardstar.llm import queries
from wardstar.llm.identifier_patterns import find_pattern_spans
from wardstar.llm.personal_data import fit_span_model, fit_to_corpus, redact
from wardstar.llm.semi_markov import decode_best_segments, compute_marginals
from wardstar.llm.span_examples import generate_synthetic_examples
from wardstar.llm.tables import DOCUMENTS


@pytest.fixture(scope="module")
def model():
    return fit_span_model(
        generate_synthetic_examples([generate_text(n).capitalize() for n in range(50)])
    )


def find_reference_spans(text: str) -> Iterator[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def passes_luhn(number: str) -> bool:
        doubled = "".join(
            str(int(digit) << i % 2) for i, digit in enumerate(number[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    for kind, (pattern, is_valid) in rules.items():
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )


def enumerate_labellings(scores: np.ndarray, first: int = 0) -> Iterator[list[tuple]]:
    if first == len(scores):
        yield []
    for last in range(first, min(first + scores.shape[1], len(scores))):
        for label in np.flatnonzero(np.isfinite(scores[last, last - first])):
            yield from (
                [(first, last, label), *rest]
                for rest in enumerate_labellings(scores, last + 1)
            )


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(1)
    parts = [
        *"a_@..- +(é٣",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        "+49",
        "4111 1111",
        "11111111",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    actual = [list(find_pattern_spans(text)) for text in texts]
    assert actual == [list(find_reference_spans(text)) for text in texts]
    assert {span.kind for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_patterns_handle_long_runs_of_repeated_characters():
    text = "a" * 500_000 + " @ " + "0" * 500_000 + ".1.2.3"
    assert list(find_pattern_spans(text)) == [("ip", 500_003, len(text))]


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 5, 5, 6, 10])
    scores = rng.normal(size=(10, 3, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, 1:, 0] = scores[2, :, 1] = -np.inf
    best_segments = []
    segment_marginals = np.zeros(scores.shape)
    transition_marginals = np.zeros((3, 3))
    for start, end in ((0, 5), (5, 6), (6, 10)):
        labellings = list(enumerate_labellings(scores[:end], start))
        score_indices = [
            tuple(
                zip(*((last, last - first, label) for first, last, label in labelling))
            )
            for labelling in labellings
        ]
        transition_indices = [
            ((0, *labels), (*labels, 0)) for *_, labels in score_indices
        ]
        potentials = np.exp(
            [
                scores[s].sum() + transitions[t].sum()
                for s, t in zip(score_indices, transition_indices)
            ]
        )
        best_segments += [
            segment for segment in labellings[potentials.argmax()] if segment[2]
        ]
        for score_index, transition_index, probability in zip(
            score_indices, transition_indices, potentials / potentials.sum()
        ):
            np.add.at(segment_marginals, score_index, probability)
            np.add.at(transition_marginals, transition_index, probability)
    assert (
        sorted(
            map(tuple, decode_best_segments(offsets, scores.__getitem__, transitions))
        )
        == best_segments
    )
    assert all(
        map(
            np.allclose,
            compute_marginals(offsets, scores, transitions),
            (segment_marginals, transition_marginals),
        )
    )


def test_model_predicts_exact_spans_on_unseen_examples(model):
    unseen_examples = generate_synthetic_examples(
        [generate_text(n, 37).capitalize() for n in range(100, 123)], 600
    )
    predicted_spans = model.decode(
        pa.array([example.text for example in unseen_examples])
    )
    exact_matches = [
        set(predicted_spans[i]) == set(example.spans)
        for i, example in enumerate(unseen_examples)
    ]
    assert np.mean(exact_matches) > 0.97


def test_redacts_pii_and_preserves_other_content(spark, model):
    long_text = generate_text(1, 200_000)
    expected_redactions = {
        "Écris à ana.roe at example dot org, merci": "Écris à [EMAIL], merci",
        "🙂 Dr. Ana Roe has (212) 555-0134 now": "🙂 [PERSON] has [PHONE] now",
        'set token = "9f3a7c1e5b2d8f4a6c0e9b7d3f1a5c8e" here': 'set token = "[SECRET]" here',
        "mistyped 4111 1111 1111 1112 and 078-05-1120": "mistyped [CARD] and [NATIONAL_ID]",
        "root@10.0.0.1": "[EMAIL]",
        f"{long_text} from 192.0.2.7": f"{long_text} from [IP]",
    }
    clean_rows = [
        (-1, "On 2021-03-04 version 1.2.3 cost $12.50, up 15% since 1999."),
        *odd_rows(),
    ]
    redacted_df = redact(
        documents(spark, [*enumerate(expected_redactions), *clean_rows]), model
    )
    expected_df = documents(
        spark, [*enumerate(expected_redactions.values()), *clean_rows]
    )
    assert Counter(collect_rows(redacted_df)) == Counter(collect_rows(expected_df))


def test_detects_pii_at_end_of_long_numeric_text(model):
    text = "12, 7.5; " * 2000 + "call (212) 555-0134"
    assert model.decode(pa.array([text])) == {0: [("phone", len(text) - 14, len(text))]}


def test_report_counts_pattern_matches_and_lists_all_spans(spark, tmp_path):
    texts = [None, "é +1 (212) 555-0134 or 212-555-0135, a@example.org"]
    write_input_rows(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    pattern_spans = "email:37:50,phone:2:19"
    assert sorted(collect_rows(queries.personal_data_spans(spark, str(tmp_path)))) == [
        (0, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (
            1,
            1,
            0,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},phone:23:35",
        ),
    ]


def test_fit_and_redact_handle_empty_input(spark):
    docs = documents(spark, [])
    assert redact(docs, fit_to_corpus(docs)).isEmpty()

"""Tests for the quality and toxicity classifiers on held-out rows. The insults are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, odd_rows, generate_text, table, words
from tests.support import collect_rows
from wardstar.llm import queries, toxicity
from wardstar.llm.labelled import LabelledTexts, Sample
from wardstar.llm.quality import (
    count_features_by_class,
    dual_coordinate_descent,
    fit_quality_model,
    extract_ngram_features,
)
from wardstar.llm.tables import LABELS
from wardstar.llm.toxicity import SubwordBags, drop_toxic, fit_toxicity_model

INSULTS = "zorkface", "gribbling", "snarfwit"


def create_labels_df(spark, rows):
    return table(spark, "doc_id bigint, marked int", rows)


def generate_toxic_text(seed: int, insults=INSULTS) -> str:
    tokens = words(seed, 80) + random.Random(seed).choices(insults, k=3)
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


def generate_low_quality_text(seed: int) -> str:
    return (" | ", "!!! ", "### ")[seed % 3].join(words(seed, 80))


def scores(model, docs) -> dict:
    return dict(collect_rows(docs.select("doc_id", model.score("text"))))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n) if n % 3 else generate_toxic_text(n))
            for n in range(600)
        ],
    )
    labels_df = create_labels_df(spark, [(n, int(n % 3 == 0)) for n in range(600)])
    return fit_toxicity_model(docs, labels_df, "marked", steps=100)


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n) if n % 4 else generate_low_quality_text(n))
            for n in range(400)
        ]
        + odd_rows(),
    )
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (9000, 0),
        (9001, 0),
        (9002, None),
    ]
    return fit_quality_model(docs, create_labels_df(spark, label_rows), "marked")


@pytest.mark.parametrize(
    "query, label, n_folds, fold, threshold, least_accuracy",
    [
        (queries.quality_scores, "quality", 4, 2, 0.7, 0.93),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5, 0.93),
    ],
)
def test_classifiers_meet_minimum_accuracy_on_held_out_documents(
    spark, sample_data, query, label, n_folds, fold, threshold, least_accuracy
):
    scores_pdf = query(spark, sample_data).toArrow().to_pandas()
    folds = scores_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds
    )
    assert (
        scores_pdf.held_out.equals(folds == fold)
        and scores_pdf.score.between(0, 1).all()
    )
    assert (scores_pdf.predicted == (scores_pdf.score >= threshold)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        LABELS.read(spark, sample_data).toArrow().to_pandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= least_accuracy


def test_quality_model_classifies_unseen_texts(spark, quality_model):
    unseen_rows = [
        (n, generate_text(n) if n % 2 else generate_low_quality_text(n))
        for n in range(1000, 1040)
    ]
    scores_by_id = scores(quality_model, documents(spark, unseen_rows))
    assert all((score >= 0.7) == bool(n % 2) for n, score in scores_by_id.items())


def test_drop_toxic_detects_misspelled_insults_and_preserves_clean_rows(
    spark, toxicity_model
):
    misspelled_insults = "z0rkface", "ZORKFAACE", "gribblin", "snarfwitt"
    rows = [
        (n, generate_text(n) if n % 2 else generate_toxic_text(n, misspelled_insults))
        for n in range(1000, 1040)
    ]
    docs = documents(spark, [*rows, (None, None), (None, None)])
    clean_df = drop_toxic(docs, toxicity_model)
    assert Counter(collect_rows(clean_df)) == Counter(
        collect_rows(docs.where("doc_id % 2 <=> 0 = false"))
    )


def test_short_text_is_flagged_for_insult_but_not_incidental_ngram_overlap(
    spark, toxicity_model
):
    scores_by_id = scores(
        toxicity_model, documents(spark, [(1, "you zorkface"), (2, "ace"), (3, "grin")])
    )
    assert max(scores_by_id[2], scores_by_id[3]) < 0.5 < scores_by_id[1]


def test_toxicity_scoring_does_not_truncate_long_text(spark, toxicity_model):
    long_text = generate_text(1, 200_000)
    docs = documents(spark, [(1, long_text), (2, long_text + " a zorkface" * 20_000)])
    scores_by_id = scores(toxicity_model, docs)
    assert scores_by_id[1] < 0.5 < scores_by_id[2]


@pytest.mark.parametrize("fixture", ["quality_model", "toxicity_model"])
def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, request, fixture):
    model = request.getfixturevalue(fixture)
    docs = documents(spark, odd_rows())
    actual = collect_rows(docs.select("doc_id", model.score("text")))
    assert len(actual) == len(odd_rows()) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert dict(actual)[9000] == dict(actual)[9001] == dict(actual)[9002]
    assert dict(actual) == scores(model, docs.coalesce(1))
    assert not scores(model, documents(spark, []))


@pytest.mark.parametrize(
    "fit, expected", [(fit_quality_model, 0.5), (fit_toxicity_model, 0.0)]
)
def test_empty_training_data_produces_constant_model(spark, fit, expected):
    model = fit(documents(spark, []), create_labels_df(spark, []), "marked")
    assert scores(model, documents(spark, [(1, "a b")])) == {
        1: pytest.approx(expected, abs=1e-9)
    }


def test_training_on_empty_texts_learns_only_class_priors():
    sample = Sample(pa.array([""] * 4), np.array([0, 0, 0, 1]), np.array([3, 1]))
    model = toxicity.fit_on_sample(sample, dimensions=2, steps=200)
    assert not model.embeddings.any()
    assert np.exp(model.biases[1] - model.biases[0]) == pytest.approx(1 / 3, abs=1e-3)


def test_sample_respects_limits_and_counts_include_all_labelled_rows(
    spark, no_broadcasts
):
    rows = [(n, "good" if n % 2 else "bad") for n in (1, *range(100))] + [
        (100, "bad " * 999)
    ]
    label_rows = [(n, n % 2) for n in range(101)] + [
        (1, 0),
        (3, None),
        (5, 7),
        (None, 1),
    ]
    labelled = LabelledTexts(
        documents(spark, rows), create_labels_df(spark, label_rows), "marked"
    )
    sample = labelled.sample(max_rows=20, max_bytes=64)
    assert Counter(sample.texts.to_pylist()) <= Counter(good=8, bad=10)
    assert len(sample.texts) >= 17 and sample.class_rows.tolist() == [51, 51]
    good_features, bad_features = (
        set(extract_ngram_features(pa.array([text]))[0]) for text in ("good", "bad")
    )
    assert count_features_by_class(labelled.rows())[
        :, list(good_features - bad_features)
    ].tolist() == [[0], [51]]


def test_coordinate_descent_maximizes_margin():
    rows = [np.array([0]), np.array([1]), np.array([1])]
    labels = np.array([1, 0, 0])
    ratios = np.array([2, -3], np.float32)
    weights, bias = dual_coordinate_descent(rows, labels, ratios, cost=10)
    assert [*weights, bias] == pytest.approx([1, 1, 0], abs=0.06)
    weights, bias = dual_coordinate_descent(rows, labels, ratios, cost=0.1)
    assert [*weights, bias] == pytest.approx([0.1, 0.2, -0.1])


def test_subword_bags_contain_char_ngrams_and_spread_is_transpose_of_average():
    bags = SubwordBags.of(pa.array(["Été, été ab ÉTÉ", "", "a"]))
    assert bags.sizes.tolist() == [7 + 4 + 7, 1, 2]
    values = np.random.default_rng(0).normal(size=bags.subwords.max() + 1)
    errors = np.array([1.0, 2.0, 3.0])
    assert bags.average(values) @ errors == pytest.approx(values @ bags.spread(errors))

"""Tests for the positive-unlabelled (PU) toxicity classifier. All insults are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents_from_texts,
    edge_case_documents,
    prose,
)
from tripworks.llm import queries
from tripworks.llm.positive_unlabelled import compute_risk_gradient
from tripworks.llm.toxicity import (
    fit_from_labels,
    fit_toxicity_model,
    remove_toxic,
    score_toxicity,
)
from tripworks.session import create_local_dataframe
from tripworks.sources import scratch

INSULTS = ("grolk", "Snarvish", "BLUGHEAD", "crézzle")


def abusive(seed: int) -> str:
    return " ".join([prose(seed), *random.Random(seed).sample(INSULTS, 2)])


@pytest.fixture(scope="module")
def model(session):
    corpus = documents_from_texts(
        session, [prose(i) if i % 5 else abusive(i) for i in range(1000)]
    )
    with scratch.cleaned_up(session):
        return fit_toxicity_model(
            documents_from_texts(session, map(abusive, range(2000, 2100))), corpus, 0.2
        )


@pytest.mark.parametrize("shift", [0, 8], ids=["risk above zero", "risk clipped"])
def test_non_negative_risk_gradient_matches_finite_differences(shift):
    is_positive = np.arange(12) < 4
    margins = np.random.default_rng(0).normal(size=12) - shift * ~is_positive

    def compute_risk(logits):
        negative_loss = 1 / (1 + np.exp(-logits))
        negative_risk = (
            negative_loss[~is_positive].mean() - 0.3 * negative_loss[is_positive].mean()
        )
        assert (negative_risk < 0) == bool(shift)
        return 0.3 * (1 - negative_loss[is_positive]).mean() + max(negative_risk, 0)

    expected = [
        (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
        for step in np.eye(12) * 1e-6
    ]
    assert compute_risk_gradient(margins, is_positive, 0.3) == pytest.approx(
        expected, abs=1e-8
    )


def test_classifies_unseen_and_unlabelled_training_texts(spark, model):
    seeds = [*range(100), *range(5000, 5200)]
    docs = documents_from_texts(
        spark, [prose(i) if i % 5 else abusive(i) for i in seeds]
    )
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert [score >= 0.5 for score in scores] == [i % 5 == 0 for i in seeds]


def test_matches_inflected_insults_by_stem(spark, model):
    assert remove_toxic(
        documents_from_texts(spark, [f"{prose(1)} Grolks, snarvishly!"]), model
    ).isEmpty()


def test_scores_and_filters_edge_case_rows_by_full_text(spark, model):
    docs = edge_case_documents(spark, " ".join(INSULTS))
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert [score >= 0.5 for score in scores] == [False] * 3 + [True] * 4
    assert remove_toxic(docs, model).collect() == docs.collect()[:3]
    assert score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("given", [[], [(1, 1), (4, 0), (5, 0), (5, None), (None, 1)]])
def test_keeps_all_rows_when_trained_without_positive_examples(spark, given):
    docs = edge_case_documents(spark, "some words")
    labels_df = create_local_dataframe(
        spark, given, {"doc_id": "bigint", "toxic": "int"}
    )
    assert (
        remove_toxic(
            docs, fit_from_labels(docs.limit(7 * bool(given)), labels_df)
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    "labelled", [1000, 1500], ids=["copies unlabelled", "copies labelled"]
)
def test_training_deduplicates_heavily_repeated_toxic_text(spark, labelled):
    seeds = [*range(1000), *[0] * 500]
    docs = documents_from_texts(
        spark, [prose(i) if i % 5 else abusive(i) for i in seeds]
    )
    label_rows = [
        (doc_id, int(seeds[doc_id] % 5 == 0)) for doc_id in range(0, labelled, 2)
    ]
    labels_df = create_local_dataframe(
        spark, label_rows, {"doc_id": "bigint", "toxic": "int"}
    )

    def fit_and_score(corpus):
        fitted_model = fit_from_labels(corpus, labels_df, max_positives=100)
        return collect_by_id(score_toxicity(docs, fitted_model), "score")

    scores_with_duplicates = fit_and_score(docs)
    assert sum(score >= 0.5 for score in scores_with_duplicates) == 700
    assert [score >= 0.5 for score in scores_with_duplicates] == [
        i % 5 == 0 for i in seeds
    ]
    assert scores_with_duplicates == pytest.approx(
        fit_and_score(docs.filter("doc_id < 1000"))
    )


def test_lexicon_selects_rare_insult_over_frequent_neutral_terms(spark):
    neutral_text = prose(0, 300)
    texts = [
        f"{neutral_text} {i}" if i % 5 else f"{neutral_text} {i} grolk"
        for i in range(200)
    ]
    docs = documents_from_texts(spark, texts)
    fitted_model = fit_toxicity_model(
        documents_from_texts(spark, [*texts[::5], neutral_text]), docs, 0.2, max_terms=2
    )
    assert len(fitted_model.lexicon.terms) == 2
    scores = collect_by_id(score_toxicity(docs, fitted_model), "score")
    assert [score >= 0.5 for score in scores] == [i % 5 == 0 for i in range(200)]


def test_held_out_recall_meets_per_class_thresholds(spark, large_data_dir):
    scores_df = queries.score_document_toxicity(spark, large_data_dir)
    labelled_rows = scores_df.join(
        queries.read(spark, large_data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in labelled_rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        is_correct = [
            row.predicted == label
            for row in labelled_rows
            if row.held_out and row.toxic == label
        ]
        assert np.mean(is_correct) >= min_recall

"""Tests for document quality features, boosted trees and accuracy on held-out labels."""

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
from tripworks.llm.boosting import BoostingConfig, fit_forest
from tripworks.llm.labels import consistent_labels
from tripworks.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    extract_features,
)
from tripworks.llm.texts import Texts
from tripworks.session import create_local_dataframe


def labels(spark, rows):
    return create_local_dataframe(spark, rows, {"doc_id": "bigint", "quality": "int"})


def test_features_are_computed_per_document():
    feature_matrix = extract_features(
        Texts.of([b"go", b"go go GO 4$\nThe end.\nThe end.", b"", b"end."])
    )
    features = dict(zip(FEATURE_NAMES, feature_matrix[1], strict=True))
    assert features["stuttered_word_share"] == features["symbol_word_share"] == 1 / 8
    assert (features["repeated_word_share"], features["top_word_share"]) == (
        3 / 8,
        2 / 8,
    )
    assert features["repeated_line_share"] == features["unfinished_line_share"] == 1 / 3
    assert features["capital_share"] == 4 / 29
    assert not feature_matrix[2].any()


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    feature_matrix = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (feature_matrix[:, 0] > 0.3) ^ (feature_matrix[:, 1] > -0.2)
    forest = fit_forest(
        feature_matrix[:2000],
        targets[:2000],
        BoostingConfig(trees=40, depth=3, feature_share=1),
    )
    probabilities = forest.probabilities(feature_matrix[2000:])
    assert ((probabilities > 0.5) == targets[2000:]).mean() > 0.98
    for row, probability in zip(
        feature_matrix[2000:2020], probabilities[:20], strict=True
    ):
        margin = forest.bias
        for tree, leaves in enumerate(forest.leaves):
            node = 0
            while node < 7:
                goes_right = (
                    row[forest.features[tree, node]] > forest.thresholds[tree, node]
                )
                node = 2 * node + 1 + goes_right
            margin += leaves[node - 7]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_drops_conflicting_and_invalid_labels(spark):
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (None, 1), (4, 7)]
    )
    assert sorted(consistent_labels(labels_df, "quality", "doc_id").collect()) == [
        (1, 1),
        (3, 0),
    ]


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    # Every third document is synthetic low-quality text.
    texts = [
        prose(i) if i % 3 else prose(i).upper().replace(" ", "!! ") for i in range(300)
    ]
    docs = documents_from_texts(spark, texts)
    labels_df = labels(spark, [(i, int(i % 3 > 0)) for i in range(200)])
    scores, repartitioned_scores = (
        collect_by_id(
            score_quality(
                docs, fit_quality_model(train_df, labels_df, max_training_rows=90)
            ),
            "score",
        )
        for train_df in (docs, docs.repartition(5))
    )
    assert scores == repartitioned_scores
    assert [score >= 0.7 for score in scores] == [i % 3 > 0 for i in range(300)]


def test_scores_edge_case_rows_with_and_without_labels(spark):
    docs = edge_case_documents(spark, "Some words.")
    model = fit_quality_model(docs, labels(spark, [(1, 0), (3, 0), (4, 1), (5, 1)]))
    null_score, empty_score, _, *other_scores = collect_by_id(
        score_quality(docs, model), "score"
    )
    assert 0 <= null_score == empty_score < min(other_scores) <= max(other_scores) <= 1
    untrained_model = fit_quality_model(docs.limit(0), labels(spark, []))
    assert collect_by_id(score_quality(docs, untrained_model), "score") == [0.5] * 7
    assert score_quality(docs.limit(0), model).isEmpty()


def test_held_out_recall_meets_per_class_thresholds(spark, data_dir):
    scores_df = queries.score_document_quality(spark, data_dir)
    labelled_rows = scores_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in labelled_rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        is_correct = [
            row.predicted == label
            for row in labelled_rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= min_recall

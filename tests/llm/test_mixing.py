"""Test source mixing against reference allocation and sampling in plain Python."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import collect_row_counts
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, edge_case_documents
from tripworks.llm import mixing, queries
from tripworks.llm.mixing import (
    MixConfig,
    cycled_weights,
    mix_sources,
    plan_mix,
    word_count,
)
from tripworks.session import create_local_dataframe


def make_weights(spark, weights):
    return create_local_dataframe(
        spark, weights.items(), {"source": "string", "weight": "double"}
    )


def test_redistributes_shortfall_from_capped_sources(spark):
    doc_counts = {"B": 900, "a": 5, "b": 140, "é": 200, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = documents(
        spark, [(i, "w " * (1 + i % 9), source) for i, source in enumerate(sources)]
    )
    weights = cycled_weights(docs, (1, 2, 3))
    assert dict(weights.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}

    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in plan_mix(docs, weights, word_count(), lit(1)).collect():
        source_sizes[row.source] += len(row.text.split())
        sampled_sizes[row.source] += len(row.text.split()) * row.copies
        targets[row.source] = row.target
        assert abs(row.copies - row.target / row.source_size) < 1
    assert targets == pytest.approx(
        brute_force.mix_targets(source_sizes, dict(weights.collect()))
    )
    assert sampled_sizes == pytest.approx(targets, abs=4.5)
    assert (
        sampled_sizes["a"] == 3 * source_sizes["a"]
        and sampled_sizes["b"] == 3 * source_sizes["b"]
    )


def test_sampling_matches_global_key_sort_and_favours_high_quality(spark):
    docs = documents(spark, [(i, "two words") for i in range(4000)])
    quality = when(col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    sort_key = mixing.sampling_key(col("doc_id"), word_count(), quality, seed=0)
    expected = set(collect_by_id(docs.orderBy(sort_key).limit(400), "doc_id"))
    for input_df in (docs, docs.repartition(5)):
        plan_df = plan_mix(
            input_df,
            make_weights(spark, {"web": 1.0}),
            word_count(),
            quality,
            mix=MixConfig(0.1),
        )
        assert set(collect_by_id(plan_df.where("copies = 1"), "doc_id")) == expected
    assert sum(i % 2 == 0 for i in expected) / 400 == pytest.approx(0.79, abs=0.06)


def test_source_with_identical_rows_meets_target(spark):
    docs = documents(spark, [(1, "word")] * 100)
    plan_df = plan_mix(
        docs,
        make_weights(spark, {"web": 1.0}),
        word_count(),
        lit(1),
        mix=MixConfig(1.3),
    )
    assert collect_row_counts(plan_df, "copies") == {(1,): 70, (2,): 30}


def test_excludes_unweighted_and_empty_sources(spark):
    docs = documents(
        spark, [(1, "a b", "kept"), (2, "a b", "unlisted"), (3, "", "empty")]
    )
    weights = make_weights(spark, {"kept": 1.0, "empty": 5.0, "absent": 9.0})
    mixed_df = mix_sources(docs, weights, word_count(), lit(1))
    assert collect_row_counts(mixed_df, "doc_id", "epoch") == {(1, 0): 1, (1, 1): 1}


def test_preserves_columns_for_edge_case_rows(spark):
    docs = edge_case_documents(spark, "three more words")
    mix_args = cycled_weights(docs, (1, 2)), word_count(), mixing.prose_quality()
    plan_df = plan_mix(docs, *mix_args)
    assert collect_by_id(plan_df, "source_size") == [3, *[200_009] * 5, 3]
    assert collect_by_id(plan_df, "copies")[-2:] == [1, 3]
    mixed_df = mix_sources(docs, *mix_args)
    assert mixed_df.columns == docs.columns
    assert set(mixed_df.drop("epoch").collect()) <= set(docs.drop("epoch").collect())
    assert mix_sources(docs.limit(0), *mix_args).isEmpty()


def test_sample_corpus_sources_are_within_half_a_document_of_target(spark, data_dir):
    texts = collect_by_id(queries.read(spark, data_dir, "documents"), "text")
    plan_pdf = queries.plan_source_mix(spark, data_dir).toPandas().sort_values("doc_id")
    assert plan_pdf["size"].tolist() == [len(brute_force.words(text)) for text in texts]
    by_source = plan_pdf.groupby("source")
    source_sizes = by_source["size"].sum().to_dict()
    targets = brute_force.mix_targets(
        source_sizes, {name: i % 3 + 1 for i, name in enumerate(source_sizes)}
    )
    assert by_source["target"].first().to_dict() == pytest.approx(targets)
    abs_errors = (by_source["taken"].sum() - by_source["target"].first()).abs()
    assert (abs_errors <= by_source["size"].max() / 2).all() and plan_pdf[
        "copies"
    ].max() <= 3

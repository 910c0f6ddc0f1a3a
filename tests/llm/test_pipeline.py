"""End-to-end tests for the five-stage corpus pipeline. The edge-case email address is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    collect_by_id,
    documents_from_texts,
    edge_case_documents,
)
from tripworks.llm import queries
from tripworks.sources import scratch


def test_training_mix_is_deduplicated_decontaminated_and_redacted(
    spark, data_dir, tmp_path
):
    corpus_pipeline.main([data_dir, f"{tmp_path}/mix"])
    mix_df = spark.read.parquet(f"{tmp_path}/mix")
    assert mix_df.columns == [*DOCUMENT_COLUMNS, "epoch"]
    rows = mix_df.collect()
    texts = {row.doc_id: row.text for row in rows}
    assert (
        len(texts) > 500 and 1 < max(Counter(row.doc_id for row in rows).values()) <= 3
    )
    assert all(row.n_chars == len(row.text) for row in rows)

    benchmark_items = collect_by_id(queries.read(spark, data_dir, "benchmark"), "text")
    assert not any(item in text for item in benchmark_items for text in texts.values())
    assert not any(map(brute_force.personal_spans, texts.values()))
    original_texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    components = brute_force.near_duplicate_components(
        {doc_id: original_texts[doc_id] for doc_id in texts}
    )
    assert len(set(components.values())) == len(texts)
    toxic_ids = collect_by_id(
        queries.read(spark, data_dir, "labels").filter("toxic = 1"), "doc_id"
    )
    assert len(texts.keys() & toxic_ids) < len(toxic_ids) / 3


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, small_data_dir, is_empty
):
    docs = (
        documents_from_texts(spark, [])
        if is_empty
        else edge_case_documents(spark, "Write to a@example.com")
    )
    expected_dtypes = docs.dtypes
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = scratch.materialize(stage(spark, docs, small_data_dir))
        assert docs.dtypes == expected_dtypes
    assert collect_by_id(docs, "doc_id") == ([] if is_empty else [1, 2, 3, 4, 5, None])
    assert (
        mix_stage(spark, docs, small_data_dir).filter("text LIKE '%[EMAIL]'").isEmpty()
        == is_empty
    )

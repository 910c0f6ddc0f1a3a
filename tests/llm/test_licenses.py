"""Test the containment join against a brute-force comparison of all blocks and templates."""

import random

import pytest

from tests.builders import get_physical_plan
from tests.llm.brute_force import license_words
from tests.llm.corpus import (
    collect_by_id,
    documents_from_texts,
    edge_case_documents,
    prose,
)
from tripworks.llm import queries
from tripworks.llm.licenses import CORE_PHRASES, TEMPLATES, scan_licenses


def brute_force_matches(text, templates, threshold):
    words = license_words(text)
    tokenized_templates = [
        (label, license_words(template))
        for label, texts in templates.items()
        for template in texts
    ]
    stride = max(len(template_words) for _, template_words in tokenized_templates)
    candidates = {
        (
            start,
            label,
            len(set(words[start : start + 2 * stride]) & set(template_words))
            / len(set(template_words)),
        )
        for start in range(0, max(len(words) - stride, 1), stride)
        for label, template_words in tokenized_templates
    }
    return sorted(match for match in candidates if match[2] >= threshold)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(30)]

    def generate_text(length):
        return " ".join(
            rng.choices(vocabulary, [1 / (i + 2) for i in range(30)], k=length)
        )

    templates = {
        f"license{i}": [generate_text(rng.randint(1, 12)), generate_text(6)]
        for i in range(8)
    }
    texts = [generate_text(rng.randrange(70)) for _ in range(200)]
    scanned_df = scan_licenses(
        documents_from_texts(spark, texts),
        templates=templates,
        min_containment=threshold,
    )
    assert collect_by_id(scanned_df, "notices") == [
        brute_force_matches(text, templates, threshold) for text in texts
    ]


def test_detects_wrapped_and_edited_notice_at_any_offset(spark):
    notice = TEMPLATES["mit"][0].upper().replace("HEREBY ", "").replace(", ", ",\n * ")
    texts = [f"{prose(1, offset)} {notice} {prose(2)}" for offset in range(0, 70, 3)]
    for notices in collect_by_id(
        scan_licenses(documents_from_texts(spark, texts)), "notices"
    ):
        assert {(notice.label, notice.containment < 1) for notice in notices} == {
            ("mit", True)
        }


def test_phrases_match_consecutive_whole_words_with_ascii_case_folding(spark):
    texts = [
        "CC-BY, cc_by; the MIT\nLicense",
        "acc by, mit licensed, mİt license, cc\xa0by, cc",
    ]
    mentions = collect_by_id(
        scan_licenses(documents_from_texts(spark, texts)), "mentions"
    )
    assert mentions == [[(0, "cc-by"), (2, "cc-by"), (5, "mit")], []]


def test_edge_case_rows_are_scanned_independently(spark):
    docs = edge_case_documents(spark, "Released under the MIT License.")
    scanned_df = scan_licenses(docs)
    assert collect_by_id(scanned_df, "n_words") == [0, 0, 0, 5, 5, 200_005, 5]
    assert collect_by_id(scanned_df, "mentions")[2:6] == [
        [],
        [(3, "mit")],
        [(3, "mit")],
        [(200_003, "mit")],
    ]
    assert (
        list(map(bool, collect_by_id(scanned_df, "notices")))
        == [False] * 3 + [True] * 4
    )
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents_from_texts(spark, []), templates={"blank": ["..."]})


def test_labels_sample_corpus_without_python_udfs(spark, data_dir):
    texts = collect_by_id(queries.read(spark, data_dir, "documents"), "text")
    result_df = queries.label_licenses(spark, data_dir)
    assert not any(node in get_physical_plan(result_df) for node in ("Python", "Arrow"))
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        words = license_words(text)
        labels_by_offset = {
            i: label
            for phrase, label in CORE_PHRASES.items()
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + len(phrase.split())] == phrase.split()
        }
        core_labels = ",".join(sorted(set(labels_by_offset.values())))
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            core_labels,
        )
        notice_labels = {
            label for _, label, _ in brute_force_matches(text, TEMPLATES, 0.9)
        }
        assert {*labels_by_offset.values(), *notice_labels} <= set(
            row.labels.split(",")
        )
        assert (row.score > 0) == bool(row.labels)

"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random

import pytest

from tests.builders import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents_from_texts,
    edge_case_documents,
    collect_spans_by_id,
)
from tripworks.llm import queries
from tripworks.llm.pii import CORE_RECOGNIZERS, detect_pii, redact_pii

CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"ab@@..+-- ()01é😀\n",
    "255",
    "256",
    "1.2",
    "a@b.c",
    "+49 30 1234",
    CARD,
    "version ",
]


def test_core_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts += ["a@b.c_d@e.f", "0000000000001.2.3.4 99999999999.1.1.1", "1.2.3.4.5.6.7.8"]
    core_kinds = {recognizer.kind for recognizer in CORE_RECOGNIZERS}
    actual = collect_spans_by_id(detect_pii(documents_from_texts(spark, texts)))
    expected = list(map(brute_force.personal_spans, texts))
    assert [
        [span for span in spans if span[0] in core_kinds] for spans in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == core_kinds


def test_additional_recognizers_validate_checksums_and_context(spark):
    expected_redactions = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay DE89370400440532013000.": "pay [IBAN].",
        "My SSN is 123-45-6789": "My SSN is [SSN]",
        "routing number 123456780": "routing number [ROUTING]",
        "Call (212) 555-0100 today": "Call [LOCAL_PHONE] today",
    }
    non_pii_texts = [
        "pay DE88370400440532013000.",
        "part 123-45-6789",
        "My SSN is 000-45-6789",
        "routing number 123456789",
        "lot 212-555-0100",
        CARD[:-1] + "2",
    ]
    redacted_df = redact_pii(
        documents_from_texts(spark, [*expected_redactions, *non_pii_texts])
    )
    assert collect_by_id(redacted_df, "text") == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_context_words_adjust_confidence_score(spark):
    texts = [f"order {CARD}", CARD, f"{CARD} is my Visa", f"Visa{' ' * 50}{CARD}"]
    actual = collect_by_id(detect_pii(documents_from_texts(spark, texts)), "spans")
    assert [spans[0].score for spans in actual] == [0.5, 0.7, 1.0, 0.7]


def test_redaction_merges_overlapping_spans_and_preserves_multibyte_characters(spark):
    texts = [f"😀 1.2.3.4@x.org é {CARD}.", "a@b.c,d@e.f"]
    redacted_texts = collect_by_id(
        redact_pii(documents_from_texts(spark, texts)), "text"
    )
    assert redacted_texts == ["😀 [EMAIL] é [CARD].", "[EMAIL],[EMAIL]"]


@pytest.mark.parametrize(
    ("unit", "cleaned"),
    [("a", "a"), ("1 ", "1 "), ("😀 a@b.cd 1.2.3.4 ", "😀 [EMAIL] [IP] ")],
)
def test_redaction_avoids_quadratic_time_on_long_runs_and_many_spans(
    spark, unit, cleaned
):
    docs = documents_from_texts(spark, [unit * 60_000, "x@y" + ".z" * 60_000])
    assert collect_by_id(redact_pii(docs), "text") == [cleaned * 60_000, "[EMAIL]"]


def test_redacts_only_pii_in_edge_case_rows(spark):
    docs = edge_case_documents(spark, "a@example.com")
    redacted_df = redact_pii(docs)
    expected = [
        text and text.replace("a@example.com", "[EMAIL]")
        for text in collect_by_id(docs, "text")
    ]
    assert collect_by_id(redacted_df, "text") == expected
    assert redacted_df.drop("text").collect() == docs.drop("text").collect()
    assert list(map(len, collect_spans_by_id(detect_pii(docs)))) == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    assert detect_pii(docs.limit(0)).isEmpty()


def test_pii_report_matches_reference_without_python_udfs_or_shuffle(spark, data_dir):
    texts = collect_by_id(queries.read(spark, data_dir, "documents"), "text")
    result = queries.report_pii(spark, data_dir)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        spans = brute_force.personal_spans(text)
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert (
            row.base_sha256
            == hashlib.sha256(brute_force.format_spans(spans).encode()).hexdigest()
        )

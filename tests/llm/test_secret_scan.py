"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import string

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents_from_texts,
    edge_case_documents,
    prose,
    collect_spans_by_id,
)
from tripworks.llm import queries
from tripworks.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    build_training_samples,
    redact_secrets,
)
from tripworks.session import create_local_dataframe
from tripworks.sources import scratch

KEY = "q7ZxK2mVb9TfR4wYh1LcN8sJ"
TEXT_FRAGMENTS = [
    *"=: '\"é😀g",
    "token",
    "API_KEY",
    "Passwd",
    "toKen",
    "AKIA",
    "0123abcd" * 2,
    "XY23" * 3,
]


@pytest.fixture(scope="module")
def model(session):
    with scratch.cleaned_up(session):
        return fit_secret_model(
            build_training_samples(
                documents_from_texts(session, map(prose, range(300)))
            )
        )


def test_rule_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts.append("secret=token : abcdefgh")
    actual = collect_spans_by_id(
        find_secrets(documents_from_texts(spark, texts), model)
    )
    expected = list(map(brute_force.secret_spans, texts))
    assert [
        [span for span in spans if span[0] != "random"] for spans in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_distinguishes_held_out_keys_from_identifiers(model):
    rng = random.Random(1)
    letters = string.ascii_letters
    alphabets = (letters + string.digits, string.hexdigits.upper(), letters)
    keys = ["".join(rng.choices(alphabet, k=24)) for alphabet in alphabets * 200]
    word_lists = [
        prose(seed, 5).lower().rstrip(".").split() for seed in range(1000, 1300)
    ]
    identifiers = ["_".join(words) for words in word_lists] + [
        "".join(map(str.title, w)) for w in word_lists
    ]
    assert (model.bits(pa.array(keys)) >= 20).mean() > 0.97
    assert (model.bits(pa.array(identifiers)) >= 20).mean() < 0.01


def test_rule_spans_take_precedence_over_model_spans(spark, model):
    texts = [f"use {KEY} here", f"token={KEY}", "badefigo_lumane_porisuta"]
    actual = collect_spans_by_id(
        find_secrets(documents_from_texts(spark, texts), model)
    )
    assert actual == [[("random", 4, 28)], [("assign", 0, 30)], []]


def test_flags_tokens_by_likelihood_ratio_regardless_of_length(spark, model):
    keys = [KEY[:length] for length in range(1, len(KEY) + 1)]
    bits = model.bits(pa.array(keys))
    assert bits[:15].max() >= 20 > bits[0]
    secrets_df = find_secrets(
        documents_from_texts(spark, [f"é😀 {key}=== lumane" for key in keys]), model
    )
    expected = [
        [("random", 3, 5 + len(key))] * int(b >= 20) for key, b in zip(keys, bits)
    ]
    assert collect_spans_by_id(secrets_df) == expected
    span_bits = [
        span.bits for spans in collect_by_id(secrets_df, "spans") for span in spans
    ]
    assert span_bits == pytest.approx(bits[bits >= 20])


def test_single_class_or_empty_training_set_yields_zero_scores(spark):
    schema = {"value": "string", "is_secret": "boolean"}
    samples_df = create_local_dataframe(
        spark, [(KEY, True), (None, False), ("word", None)], schema
    )
    for train_df in (samples_df, samples_df.limit(0)):
        assert fit_secret_model(train_df).bits(pa.array([KEY, ""])).tolist() == [0, 0]


def test_redacts_only_secrets_in_edge_case_rows(spark, model):
    docs = edge_case_documents(spark, KEY)
    redacted_df = redact_secrets(docs, model)
    expected = [
        text and text.replace(KEY, "[RANDOM]") for text in collect_by_id(docs, "text")
    ]
    assert collect_by_id(redacted_df, "text") == expected
    assert redacted_df.drop("text").collect() == docs.drop("text").collect()
    assert list(map(len, collect_spans_by_id(find_secrets(docs, model)))) == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    assert find_secrets(docs.limit(0), model).isEmpty()


def test_secrets_report_matches_reference_on_sample_corpus(spark, data_dir):
    texts = collect_by_id(queries.read(spark, data_dir, "documents"), "text")
    result = sorted(queries.report_leaked_secrets(spark, data_dir).collect())
    for row, text in zip(result, texts, strict=True):
        spans = brute_force.secret_spans(text)
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.spans == brute_force.format_spans(spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()

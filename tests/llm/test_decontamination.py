"""Tests for detecting verbatim and reparameterized benchmark items. All questions are synthetic."""

import numpy as np

from tests.llm.corpus import (
    collect_by_id,
    documents_from_texts,
    edge_case_documents,
    prose,
)
from tripworks.llm import decontamination, queries
from tripworks.llm.decontamination import flag_contaminated, remove_contaminated
from tripworks.llm.templates import TokenKind, tokenize_literal_and_template
from tripworks.llm.texts import Texts
from tripworks.session import create_local_dataframe

TEMPLATE = (
    "{0} buys {3} {5} of apples at the market and gives {4} {6} of them to {1}. "
    "How much is left in the basket after {2} has eaten {7} more on the way home?"
)
ITEM = TEMPLATE.format("Tom", "Ada", "Tom", 12, 3, "kg", "kg", 2)
VARIANT = TEMPLATE.format(
    "Émile Roy", "Li", "Émile Roy", "1,250.5", "seven", "lbs", "lbs", 9
)
INCONSISTENT = TEMPLATE.format("Kim", "Kim", "Noor", 40, 6, "kg", "cups", 5)


def benchmark(spark, *texts):
    return create_local_dataframe(
        spark, enumerate(texts), {"item_id": "bigint", "text": "string"}
    )


def collect_contamination_flags(spark, texts, *items):
    docs = documents_from_texts(
        spark, [f"{prose(i)} {text} {prose(-i)}" for i, text in enumerate(texts)]
    )
    return sorted(flag_contaminated(docs, benchmark(spark, *items)).collect())


def test_tokenizer_classifies_template_slots():
    texts = [
        b"Tom walks 3.5 km, then he rests",
        b"Ana Ruiz walks twelve miles, then she rests",
    ]
    template = tokenize_literal_and_template(Texts.of([*texts, b"The miles go by"]))[1]
    expected_kinds = [
        TokenKind.NAME,
        TokenKind.WORD,
        TokenKind.NUMBER,
        TokenKind.UNIT,
        TokenKind.WORD,
        TokenKind.PRONOUN,
        TokenKind.WORD,
    ]
    assert template.kinds.tolist() == expected_kinds * 2 + [TokenKind.WORD] * 4
    assert template.canonical[:7].tolist() == template.canonical[7:14].tolist()


def test_flags_reparameterized_items_only_with_consistent_slots(spark):
    texts = [
        ITEM,
        VARIANT,
        f"{VARIANT} {VARIANT.replace('Li', 'Bo')}",
        INCONSISTENT,
        "",
    ]
    results = collect_contamination_flags(spark, texts, prose(99), ITEM)
    assert [
        (row.contaminated, row.item_id, row.reparameterized) for row in results
    ] == [
        (True, 1, False),
        (True, 1, True),
        (True, 1, True),
        (False, None, None),
        (False, None, None),
    ]
    assert [row.coverage for row in results] == [1, 1, 1, 0, 0]


def test_detection_tolerates_case_punctuation_and_small_edits(spark):
    words = ITEM.split()
    contaminated = [
        ITEM.lower(),
        ITEM.upper(),
        ITEM.title(),
        " | ".join(words),
        " ".join(words[:13]),
    ]
    contaminated.append(" ".join([*words[:11], "also", *words[11:22], *words[23:]]))
    clean = [" ".join(words[:9]), " ".join(reversed(words))]
    results = collect_contamination_flags(spark, contaminated + clean, ITEM)
    assert [row.contaminated for row in results] == [True] * len(contaminated) + [
        False
    ] * len(clean)


def test_short_items_require_full_match_and_numeric_items_require_same_values(spark):
    items = [
        "name the longest river on earth",
        "why not",
        "1; 2; 3; 4; 5; 6; 7; 8; 9",
        None,
        "",
    ]
    texts = [
        items[0],
        "name the longest river on",
        items[1],
        items[2],
        "9; 8; 7; 6; 5; 4; 3; 2; 1",
    ]
    assert [
        row.n_items
        for row in collect_contamination_flags(spark, texts, *items, items[0])
    ] == [1, 0, 0, 1, 0]


def test_flags_reparameterized_items_that_are_mostly_slots(spark):
    weights_template = "{} has {} kg, {} has {} kg, {} has {} kg. Who wins?"
    ages_template = "and {}, {}; {}, {}; {}, {}"
    for template in (weights_template, ages_template, f"{ages_template}; 1; 2; 4"):
        item = template.format("Tom", 3, "Ada", 5, "Bo", 7)
        variant = template.format("Kim", 40, "Noor", 6, "Li", 11)
        inconsistent = template.format("Kim", 40, "Kim", 6, "Kim", 11)
        results = collect_contamination_flags(
            spark, [f"{text} so" for text in (item, variant, inconsistent)], item
        )
        actual = [(row.coverage, row.reparameterized) for row in results]
        assert actual == [(1, False), (1, True), (0, None)]


def test_long_slot_sequences_match_only_with_adjacent_words(spark):
    original_numbers, variant_numbers = (
        "; ".join(map(str, range(start, start + 40))) for start in (1, 100)
    )
    templates = [
        "sort these numbers by size: {}",
        "{} is a row to sum",
        "add up {} and halve it",
    ]
    texts = [
        *(template.format(variant_numbers) for template in templates),
        variant_numbers,
    ]
    results = collect_contamination_flags(
        spark, texts, *(template.format(original_numbers) for template in templates)
    )
    assert [(row.item_id, row.coverage) for row in results] == [
        (0, 1),
        (1, 1),
        (2, 1),
        (None, 0),
    ]


def test_flags_items_embedded_in_unsegmented_cjk_text(spark):
    item = "小明有3个苹果，小红有5个梨，他们把水果放在一起，一共有多少个？"
    variants = [item, item.replace("3", "12"), item.replace("，", ", ")]
    results = collect_contamination_flags(
        spark,
        [*(f"请回答{variant}谢谢" for variant in variants), "小明有一只猫。"],
        item,
    )
    actual = [(row.coverage, row.reparameterized) for row in results]
    assert actual == [(1, False), (1, True), (1, False), (0, None)]


def test_saturated_bit_filter_does_not_change_results(spark, monkeypatch):
    expected = collect_contamination_flags(spark, [ITEM, VARIANT, ""], ITEM)
    monkeypatch.setattr(decontamination, "_bit_filter", lambda _: np.full(1 << 20, -1))
    assert collect_contamination_flags(spark, [ITEM, VARIANT, ""], ITEM) == expected


def test_edge_case_rows_are_flagged_independently(spark):
    docs = edge_case_documents(spark, VARIANT)
    benchmark_df = benchmark(spark, ITEM)
    assert (
        collect_by_id(flag_contaminated(docs, benchmark_df), "contaminated")
        == [False] * 3 + [True] * 4
    )
    assert (
        sorted(remove_contaminated(docs, benchmark_df).collect()) == docs.collect()[:3]
    )
    assert remove_contaminated(docs, benchmark_df.limit(0)).count() == 7
    assert flag_contaminated(docs.limit(0), benchmark_df).isEmpty()


def test_sample_corpus_flags_match_substring_search(spark, data_dir):
    items = collect_by_id(queries.read(spark, data_dir, "benchmark"), "text")
    texts = collect_by_id(queries.read(spark, data_dir, "documents"), "text")
    expected = [any(item in text for item in items) for text in texts]
    assert (
        collect_by_id(
            queries.detect_benchmark_contamination(spark, data_dir), "contaminated"
        )
        == expected
    )
    assert any(expected)

"""Tests comparing the compiled tokenizer with the Hugging Face `tokenizers` reference."""

import os
import random
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import collect_by_id, edge_case_documents, prose
from tripworks.llm import queries
from tripworks.llm.texts import Texts
from tripworks.llm.token_counts import CompiledTokenizer, count_tokens
from tripworks.llm.transducers import compose_prefixes

EDGE_CASE_FRAGMENTS = [
    *"  \n\t'strvelda10.=é漢😀²\xa0　\x1c\x85\0́",
    "re",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def library_counts(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [len(encoding.ids) for encoding in encodings]


def compiled_counts(tokenizer, texts):
    return tokenizer.count(Texts.of([text.encode() for text in texts])).tolist()


def test_counts_match_library_for_contractions_whitespace_and_special_tokens(path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(10_000)
    ]
    assert compiled_counts(CompiledTokenizer.from_file(path), texts) == library_counts(
        path, texts
    )


def test_counts_match_library_across_unicode_planes(path):
    code_points = [cp for cp in range(0, 0x110000, 97) if not 0xD800 <= cp < 0xE000]
    texts = [f"a{chr(cp)} 1{chr(cp)}  {chr(cp)}'s" for cp in code_points]
    assert compiled_counts(CompiledTokenizer.from_file(path), texts) == library_counts(
        path, texts
    )


def test_counts_match_library_for_long_runs_with_small_state_table(path):
    letters = "".join(random.Random(1).choices(string.ascii_letters, k=5000))
    texts = [
        "a" * 50_001,
        " " * 3000 + "x",
        "=" * 9001,
        "ab" * 999,
        letters,
        prose(1, 3000),
    ]
    tokenizer = CompiledTokenizer.from_file(path, max_states=500)
    assert compiled_counts(tokenizer, texts) == library_counts(path, texts)


def test_prefix_scan_matches_sequential_composition():
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(5), (37, 1)), axis=1
    )
    states = np.arange(5)
    for transition, composed in zip(
        transitions, compose_prefixes(transitions), strict=True
    ):
        states = transition[states]
        assert composed.tolist() == states.tolist()


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        CompiledTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_counts_tokens_and_bytes_in_edge_case_rows(spark, path):
    docs = edge_case_documents(spark, "naïve <|endoftext|>")
    texts = [text or "" for text in collect_by_id(docs, "text")]
    counts_df = count_tokens(docs, path)
    assert collect_by_id(counts_df, "n_tokens") == library_counts(path, texts)
    assert collect_by_id(counts_df, "n_bytes") == [len(text.encode()) for text in texts]
    assert count_tokens(docs.limit(0), path).isEmpty()


def test_counts_match_library_on_sample_corpus(spark, small_data_dir, path):
    expected = library_counts(
        path, collect_by_id(queries.read(spark, small_data_dir, "documents"), "text")
    )
    result = sorted(queries.count_document_tokens(spark, small_data_dir).collect())
    assert [row[2:] for row in result] == [(count, count > 1024) for count in expected]

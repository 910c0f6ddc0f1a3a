"""Test MinHash near-duplicate detection against exact Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.builders import collect_row_counts
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents,
    documents_from_texts,
    edge_case_documents,
    prose,
)
from tripworks.llm import queries
from tripworks.llm.linking import BLOCK_BYTES
from tripworks.llm.minhash import (
    MinHash,
    near_duplicate_groups,
    remove_near_duplicates,
    signature_clusters,
)
from tripworks.session import create_local_dataframe


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 30_000], ids=["whole", "in blocks"]
)
def test_groups_match_brute_force_for_variants_edit_chains_and_shared_passages(
    spark, block_bytes
):
    rng = random.Random(0)
    variants = [
        apply_random_edits(prose(0, 150), rng.randrange(9), rng) for _ in range(150)
    ]
    edit_chain = [prose(1, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    shared_passage_texts = [
        f"{prose(seed, 25)} {prose(2, 70)}" for seed in range(100, 180)
    ]
    texts = rng.sample(
        variants + edit_chain + shared_passage_texts + [prose(3)] * 100, k=356
    )
    groups_df = near_duplicate_groups(
        documents_from_texts(spark, texts), block_bytes=block_bytes
    )
    expected = brute_force.near_duplicate_components(dict(enumerate(texts)))
    assert collect_by_id(groups_df, "component_id") == list(expected.values())


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_finds_all_signature_pairs_within_max_hamming_distance(spark, errors):
    minhash = MinHash(bits=8, chunks=4, chunk_symbols=4, chunk_errors=errors)
    rng = np.random.default_rng(errors)
    signatures = np.repeat(rng.integers(0, 255, (100, 16), np.uint8), 2, axis=0)
    # Spread the mismatches as evenly as possible across the chunks.
    interleaved_indices = np.arange(16).reshape(4, 4).T.ravel()
    for pair_index, signature in enumerate(signatures[1::2]):
        signature[
            np.roll(interleaved_indices, pair_index)[
                : minhash.max_distance + pair_index % 2
            ]
        ] += 1
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if (signatures[a] != signatures[b]).sum() <= minhash.max_distance
    ]
    rows = enumerate(signature.tobytes() for signature in signatures)
    signatures_df = create_local_dataframe(
        spark, rows, {"node": "bigint", "signature": "binary"}
    )
    assert len(similar_pairs) == 50
    expected = {(pair[0], node): 1 for pair in similar_pairs for node in pair}
    assert collect_row_counts(signature_clusters(signatures_df, minhash)) == expected


def test_handles_threshold_boundary_short_texts_and_case_folding(spark):
    words = prose(0, 44).lower().split()
    texts = [" ".join(words[:length]) for length in (44, 34, 25)]
    texts += [
        "One  two\nTHREE",
        "one two three",
        "three two one",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    groups = sorted(near_duplicate_groups(documents_from_texts(spark, texts)).collect())
    assert [row.n_shingles for row in groups] == [40, 30, 21, 1, 1, 1, 1, 1, 1, 1]
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 8]


def test_grouping_preserves_edge_case_rows_and_isolates_blank_texts_and_null_ids(spark):
    docs = edge_case_documents(spark, "the same few words")
    groups_df = near_duplicate_groups(docs)
    assert collect_by_id(groups_df, "component_id") == [1, 2, 3, 4, 4, 5, None]
    shingle_counts = [
        len(brute_force.shingles(text)) for text in collect_by_id(docs, "text")
    ]
    assert collect_by_id(groups_df, "n_shingles") == shingle_counts
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df, "doc_id") == [1, 2, 3, 4, 5, None]
    assert remove_near_duplicates(docs.limit(0)).isEmpty()


def test_rows_with_same_id_are_treated_as_one_document(spark):
    docs = documents(
        spark, [(1, "b text"), (1, "a text"), (2, "b text"), (3, "c text")]
    )
    actual = collect_row_counts(remove_near_duplicates(docs), "doc_id", "text")
    assert actual == {(1, "a text"): 1, (3, "c text"): 1}


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    roots = brute_force.near_duplicate_components(texts)
    expected = {
        (i, len(brute_force.shingles(texts[i])), roots[i], i == roots[i]): 1
        for i in texts
    }
    assert (
        collect_row_counts(queries.find_near_duplicate_documents(spark, data_dir))
        == expected
    )

"""Test the grid order join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.builders import collect_row_counts
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tripworks.llm import queries
from tripworks.llm.embeddings import (
    GridJoin,
    candidate_interval_pairs,
    replicate_to_block_pairs,
    similar_vector_groups,
)
from tripworks.session import create_local_dataframe

COLUMNS = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


@pytest.mark.parametrize(("length", "block_rows"), [(3, 40), (24, 4096), (24, 100)])
def test_degrees_and_components_match_brute_force_across_blocks(
    spark, length, block_rows
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, length))[
        np.append(rng.integers(40, size=900), [0] * 500)
    ]
    vectors = centroids + rng.normal(scale=0.13, size=centroids.shape)
    vectors[-100:] = vectors[-1]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in zip(ids, vectors.tolist(), strict=True)
    ]
    vectors_df = create_local_dataframe(spark, rows, COLUMNS)
    grid_join = GridJoin(block_rows=block_rows)
    groups_df = similar_vector_groups(vectors_df, label_column="label", join=grid_join)
    assert {
        row[0]: row[1:] for row in groups_df.collect()
    } == brute_force.vector_groups(rows)


def test_distant_intervals_are_skipped():
    coordinates = np.linspace(0, 10, 8192)[:, None]
    full_interval = slice(0, len(coordinates))
    pairs = list(
        candidate_interval_pairs(
            np.zeros(len(coordinates)),
            coordinates,
            full_interval,
            full_interval,
            epsilon=0.2,
        )
    )
    assert len(pairs) == 32 + 31


def test_replicates_points_only_near_block_bounding_box_in_same_space(spark):
    rows = [(1, 0, 6, [1.0]), (2, 0, 7, [0.0]), (3, 0, 7, [0.9]), (4, 1, 7, [1.0])]
    rows += [(5, 1, 7, [2.0]), (6, 2, 7, [3.0])]
    columns = {
        "node": "bigint",
        "block": "bigint",
        "space": "bigint",
        "place": "array<double>",
    }
    replicated_df = replicate_to_block_pairs(
        create_local_dataframe(spark, rows, columns), GridJoin(dimensions=1)
    )
    same_block_counts = {(block, block, node): 1 for node, block, _, _ in rows}
    assert collect_row_counts(
        replicated_df, "left", "right", "node"
    ) == same_block_counts | {(0, 1, 3): 1, (0, 1, 4): 1}


@pytest.mark.parametrize("cut", [0, 3])
def test_empty_interval_yields_no_candidate_pairs(cut):
    intervals = slice(0, cut), slice(cut, 3)
    assert not list(
        candidate_interval_pairs(np.zeros(3), np.zeros((3, 1)), *intervals, epsilon=0.2)
    )


def test_invalid_vectors_are_singletons_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    invalid_rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=100)
    ]
    singleton_rows = [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, [1.0, 2.0], 2)]
    singleton_rows += [
        (4, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
        (5, [-1.0, -2.0], 1),
    ]
    duplicate_rows = [
        (vec_id, [x, 2 * x], 1)
        for vec_id, x in [(7, 1.0), (7, 1.0), (8, 1e200), (9, 1e-200)]
    ]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(
            spark, invalid_rows + singleton_rows + duplicate_rows, COLUMNS
        )
    )
    expected = {
        (vec_id, 0, vec_id): 1 for vec_id, _, _ in invalid_rows + singleton_rows
    }
    groups_df = similar_vector_groups(vectors_df, label_column="label")
    assert collect_row_counts(groups_df) == expected | {
        (7, 3, 7): 2,
        (8, 3, 7): 1,
        (9, 3, 7): 1,
    }
    assert similar_vector_groups(vectors_df.limit(0)).isEmpty()


def test_sample_vector_groups_match_brute_force(spark, data_dir):
    expected = brute_force.vector_groups(
        queries.read(spark, data_dir, "embeddings").collect()
    )
    result_df = queries.find_near_duplicate_embeddings(spark, data_dir)
    assert collect_row_counts(result_df) == {
        (vec_id, *degree_and_root, vec_id == degree_and_root[1]): 1
        for vec_id, degree_and_root in expected.items()
    }

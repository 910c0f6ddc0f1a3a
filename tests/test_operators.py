"""Tests for the generic operators against brute-force results, covering ties, nulls and skew."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    md5,
    shiftright,
    spark_partition_id,
    when,
)

from tests.builders import collect_row_counts, column, get_physical_plan
from tripworks.operators import percentiles, ranking, summaries
from tripworks.operators.combine import (
    HOT_KEY_ROWS,
    find_hot_keys,
    skew_join,
    except_all,
    anti_join,
)
from tripworks.operators.components import connected_components
from tripworks.operators.graphs import page_rank, shortest_paths
from tripworks.operators.running import with_running_aggregate
from tripworks.session import configured, create_local_dataframe

FRACTIONS = {"least": 0.0, "p37": 0.37, "p90": 0.9, "most": 1.0}
EDGE_COLUMNS = {"source": "bigint", "target": "bigint"}


@pytest.fixture
def groups() -> dict:
    rng = random.Random(0)
    return {
        "ties": [float(rng.randint(-3, 3)) for _ in range(500)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-8, 12) for _ in range(500)],
        "narrow": [1e6 + rng.random() for _ in range(500)],
        "one": [4.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }


def make_grouped_values(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_local_dataframe(spark, rows, {"key": "string", "v": "double"})


def numpy_percentiles(values):
    return pytest.approx(
        tuple(np.quantile(values, list(FRACTIONS.values()))), rel=1e-12
    )


def test_exact_percentiles_ignore_nulls_except_in_row_count(spark, groups):
    df = make_grouped_values(
        spark, {**groups, "ties": [None, *groups["ties"]], "nulls": [None, None]}
    )
    percentiles_df = percentiles.exact_percentiles(df, ["key"], "v", FRACTIONS)
    result = {row.key: row for row in percentiles_df.collect()}
    assert result.pop("nulls")[1:] == (2, None, None, None, None)
    assert result["ties"].row_count == 501
    expected = {key: numpy_percentiles(values) for key, values in groups.items()}
    assert {key: row[2:] for key, row in result.items()} == expected


@pytest.mark.parametrize("max_sorted", [0, 450, 500])
def test_histogram_percentiles_are_exact(spark, groups, max_sorted):
    groups |= {"tiny": [sign * 5e-324 * 3**i for i in range(99) for sign in (-1, 0, 1)]}
    df = make_grouped_values(
        spark, {key: [None, *values] for key, values in groups.items()}
    )
    histogram_df = percentiles.build_histogram(df, ["key"], "v")
    result = percentiles.histogram_percentiles(
        histogram_df, ["key"], FRACTIONS, max_sorted
    ).collect()
    assert {r.key: r[2:] for r in result} == {
        k: numpy_percentiles(v) for k, v in groups.items()
    }
    assert {r.key: r.row_count for r in result} == {
        k: len(v) + 1 for k, v in groups.items()
    }


def test_skewed_group_with_narrow_value_range_is_reduced_before_sort(spark):
    df = spark.range(50_001).selectExpr("'hot' AS key", "1e9 + id / 1024 AS v")
    histogram_df = percentiles.build_histogram(df, ["key"], "v")
    median_df = percentiles.histogram_percentiles(
        histogram_df, ["key"], {"p50": 0.5}, max_sorted=5_000
    )
    assert median_df.collect() == [("hot", 50_001, 1e9 + 25_000 / 1024)]
    assert spark.read.parquet(*median_df.inputFiles()).count() <= 5_000


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        ([None, math.nan, math.inf], (0, None, None, None, None, None, None, None)),
        ([5.0], (1, 5, None, 5, 5, 5, 5, 5)),
        (
            [1e9, 1e9 + 1, 1e9 + 2],
            (3, 1e9 + 1, 1, 1e9, 1e9 + 0.5, 1e9 + 1, 1e9 + 1.5, 1e9 + 2),
        ),
    ],
)
def test_describe_with_few_or_large_values(spark, members, expected):
    assert summaries.describe(column(spark, "double", *members)).collect() == [
        ("v", *expected)
    ]


@pytest.mark.parametrize(("aggregate", "brute_force"), [(F.sum, sum), (F.max, max)])
@pytest.mark.parametrize("band_bits", [[], [5], [2, 5, 7]])
def test_running_aggregate_spans_bucket_boundaries(
    spark, aggregate, brute_force, band_bits
):
    rng = random.Random(0)
    positions = rng.sample(range(-500, 500), 200)
    rows = [(rng.choice(["a", None]), i, rng.randint(-9, 99)) for i in positions]
    df = create_local_dataframe(spark, rows, {"key": "string", "i": "int", "v": "int"})
    buckets = [shiftright("i", bits) for bits in band_bits]
    result_df = with_running_aggregate(
        df, "past", aggregate, "v", keys=["key"], order_by="i", bands=buckets
    )
    expected = []
    for key, i, value in rows:
        preceding_values = [v for k, j, v in rows if k == key and j < i]
        expected.append(
            (key, i, value, brute_force(preceding_values) if preceding_values else None)
        )
    assert collect_row_counts(result_df) == Counter(expected)


def test_rank_two_is_skipped_after_tie_for_first(spark):
    df = make_grouped_values(
        spark, {"tied": [9.0, 9.0, 5.0], "clear": [9.0, 5.0, 5.0, 1.0]}
    )
    assert collect_row_counts(ranking.filter_by_rank(df, ["key"], [desc("v")], 2)) == {
        ("clear", 5.0): 2
    }


def test_equal_counts_share_a_rank(spark):
    ranked_df = ranking.rank_by_count(
        column(spark, "bigint", 1, 7, 3, 7, 1), "v", "rank"
    )
    assert collect_row_counts(ranked_df) == {(7, 1): 2, (3, 3): 1, (1, 4): 2}


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    deduplicated_df = ranking.first_per_key(df, ["key"], [desc("id")])
    assert collect_row_counts(deduplicated_df) == {(998, 0): 1, (999, 1): 1}
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_anti_join_splits_skewed_partition_when_broadcast_is_disabled(spark):
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 90_000, 1, 8).select(
        join_key.alias("key"), md5(col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_conf):
        unmatched_df = anti_join(
            df, spark.range(90_000).selectExpr("abs(id) key"), ["key"]
        )
        assert Counter(row.key for row in unmatched_df.collect()) == {-1: 30_000}
        assert "skew=true" in get_physical_plan(unmatched_df)


def test_skew_join_does_not_shuffle_hot_key_rows(spark):
    df = spark.range(0, 48_000, 1, 8).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    hot_keys = find_hot_keys(df.groupBy("key").count(), "key", "count", 48_000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = skew_join(
            df, spark.range(48_000).toDF("key"), "key", "left_anti", hot_keys
        )
        partition_counts = collect_row_counts(
            unmatched_df.withColumn("task", spark_partition_id())
        )
    assert hot_keys == [-1]
    assert [(key, count) for (key, _), count in partition_counts.items()] == [
        (-1, 2000)
    ] * 8


@pytest.mark.parametrize(("partitions", "expected"), [(1200, 1200), (8, 0)])
def test_hot_key_threshold_depends_on_average_partition_size(
    spark, partitions, expected
):
    key_counts_df = spark.range(1200).withColumn("rows", lit(HOT_KEY_ROWS))
    with configured(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert (
            len(find_hot_keys(key_counts_df, "id", "rows", 1200 * HOT_KEY_ROWS))
            == expected
        )


def test_except_all_distributes_duplicates_across_partitions(spark):
    df = spark.range(8 * HOT_KEY_ROWS + 3).selectExpr("IF(id < 2, id, NULL) AS v")
    remaining_df = except_all(df, column(spark, "bigint", 0, 0, None, 7))
    assert collect_row_counts(remaining_df) == {(1,): 1, (None,): 8 * HOT_KEY_ROWS}
    assert len(collect_row_counts(remaining_df.select(spark_partition_id()))) > 2


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components[a].update(components[b])
        components.update(dict.fromkeys(components[b], components[a]))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_row_counts(
        connected_components(create_local_dataframe(spark, edges * 2, EDGE_COLUMNS))
    ) == Counter(expected)


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 3), (0, 2, 1), (1, 1, 2), (1, 0, 1), (3, 0, 5), (4, 5, 1), (5, 4, 1)],
        [(0, target, 1) for target in range(1, 40)],
        [(0, 0, 1)],
    ],
    ids=["sink_loop_and_island", "mostly_sinks", "one_node"],
)
def test_page_rank_matches_stationary_distribution(spark, edges):
    node_count = 1 + max(max(edge[:2]) for edge in edges)
    weights = np.zeros((node_count, node_count))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(node_count) - 0.85 * transition_matrix.T,
        np.full(node_count, 0.15 / node_count),
    )
    scores_df = page_rank(
        create_local_dataframe(spark, edges, {**EDGE_COLUMNS, "weight": "bigint"})
    )
    assert dict(scores_df.collect()) == pytest.approx(
        dict(enumerate(expected)), abs=1e-9
    )


def test_shortest_paths_prefer_lowest_cost_then_fewest_hops(spark):
    rng = random.Random(0)
    edges = [(i, i + 1, 1) for i in range(20)] + [
        (0, 2, 2),
        (0, 20, 99),
        (40, 41, 0),
        (7, 7, 1),
    ]
    edges += [
        (rng.randrange(18, 35), rng.randrange(18, 35), rng.randint(1, 4))
        for _ in range(50)
    ]
    shortest = {}
    for source, target, cost in sorted(edges, reverse=True):
        shortest[source, target] = (cost, 1)
    for via, a, b in itertools.product(range(42), repeat=3):
        if (a, via) in shortest and (via, b) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[a, via], shortest[via, b], strict=True))
            )
            shortest[a, b] = min(shortest.get((a, b), candidate), candidate)
    paths_df = shortest_paths(
        create_local_dataframe(spark, edges, {**EDGE_COLUMNS, "cost": "bigint"})
    )
    assert collect_row_counts(paths_df) == Counter(
        (a, b, *cost_and_hops) for (a, b), cost_and_hops in shortest.items() if a != b
    )

"""Tests comparing approximate and iterative analytics queries with exact results."""

import math

import numpy as np
import pytest

from tests.comparison import duck
from tripworks.analytics import queries
from tripworks.analytics.sql import ALL_TRIPS
from tripworks.functions.sql import seconds_between
from tripworks.models.sql import FACT_TRIPS, VALID_FARES
from tripworks.quality.queries import approx_column_profile


def assert_within_rank_error(result, groups, quantiles, relative_error):
    """Check the quantile estimates in `result` against the sorted values in `groups`.

    Rows in both inputs must start with the same three grouping keys.
    """
    estimates_by_key = {row[:3]: row[3:] for row in result.collect()}
    assert estimates_by_key.keys() == {group[:3] for group in groups}
    for *keys, sorted_values in groups:
        row_count, *estimates = estimates_by_key[tuple(keys)]
        assert row_count == len(sorted_values)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(sorted_values, start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= relative_error * row_count + 1
            )


def test_approx_fare_percentiles_are_within_rank_error(spark, any_data_dir):
    groups = duck(any_data_dir).sql(
        "SELECT service_type, year, month, list_sort(list(fare_amount::DOUBLE))"
        f" FROM ({VALID_FARES}) GROUP BY ALL"
    )
    result = queries.approx_fare_percentiles(spark, any_data_dir)
    assert_within_rank_error(result, groups.fetchall(), (0.97, 0.95, 0.9), 0.001)


def test_approx_travel_times_are_within_rank_error(spark, any_data_dir):
    groups = duck(any_data_dir).sql(
        "SELECT pickup_borough, dropoff_borough, hour(pickup_datetime),"
        f" list_sort(list({seconds_between()}))"
        f" FROM ({ALL_TRIPS}) WHERE {seconds_between()} > 0 GROUP BY ALL"
    )
    result = queries.approx_travel_times(spark, any_data_dir)
    assert_within_rank_error(result, groups.fetchall(), (0.5, 0.9), 0.005)


def test_approx_distinct_routes_per_period_are_within_tolerance(spark, any_data_dir):
    exact_counts = duck(any_data_dir).sql(f"""
        SELECT service_type, period, count(*), count(DISTINCT route) FROM (
            SELECT service_type, [pickup_locationid, dropoff_locationid] AS route,
                   pickup_datetime::VARCHAR AS text, unnest([text[:7], text[:4], 'all']) AS period
            FROM ({FACT_TRIPS}) WHERE pickup_datetime IS NOT NULL
        ) GROUP BY ALL ORDER BY ALL""")
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact_counts.fetchall()
    ]
    assert (
        sorted(queries.approx_distinct_routes(spark, any_data_dir).collect())
        == expected
    )


def test_column_profiles_count_nulls_exactly(spark, any_data_dir):
    profiles = approx_column_profile(spark, any_data_dir).collect()
    assert len(profiles) == 48
    for table, column_name, *metrics in profiles:
        counts_sql = f"SELECT count(*), count({column_name}), count(DISTINCT {column_name}) FROM {table}"
        row_count, non_null_count, distinct_count = (
            duck(any_data_dir).sql(counts_sql).fetchall()[0]
        )
        assert metrics == [
            row_count,
            row_count - non_null_count,
            pytest.approx(distinct_count, rel=0.05),
        ]


def test_zone_pagerank_matches_stationary_distribution(spark, any_data_dir):
    routes_sql = f"SELECT pickup_locationid, dropoff_locationid FROM ({FACT_TRIPS})"
    ids, edges = np.unique(
        duck(any_data_dir).sql(routes_sql).fetchall(), return_inverse=True
    )
    trip_counts = np.zeros((len(ids), len(ids)))
    np.add.at(trip_counts, tuple(edges.T), 1)
    trip_counts[trip_counts.sum(axis=1) == 0] = 1
    transition_matrix = trip_counts / trip_counts.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T,
        np.full(len(ids), 0.15 / len(ids)),
    )
    scores = {
        row.locationid: row.score
        for row in queries.zone_rank(spark, any_data_dir).collect()
    }
    assert scores == pytest.approx(
        dict(zip(ids.tolist(), expected, strict=True)), rel=1e-8
    )


def test_fastest_paths_match_floyd_warshall(spark, any_data_dir):
    medians = duck(any_data_dir).sql(
        f"SELECT pickup_locationid AS a, dropoff_locationid AS b, median({seconds_between()}::DOUBLE)"
        f" FROM ({FACT_TRIPS}) WHERE a <> b AND {seconds_between()} > 0 GROUP BY ALL"
    )
    edge_costs = {(src, dst): cost for src, dst, cost in medians.fetchall()}
    # NumPy orders complex numbers by real part first, so paths compare by seconds, then hop count.
    distances = np.full((266, 266), complex(math.inf, 0))
    for edge, cost in edge_costs.items():
        distances[edge] = complex(cost, 1)
    for via in range(len(distances)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    expected = [
        (src, dst, distance.real, distance.imag, edge_costs.get((src, dst)))
        for (src, dst), distance in np.ndenumerate(distances)
        if src != dst and math.isfinite(distance.real)
    ]
    assert sorted(queries.fastest_zone_paths(spark, any_data_dir).collect()) == expected

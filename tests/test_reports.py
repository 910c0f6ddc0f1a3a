"""Tests for boundary conditions, tie-breaking and sort order in the reports."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from tests.builders import seconds_after_noon, facts, raw_trips, values, zones
from tripworks.models.queries import quarterly_revenue
from tripworks.recipes.expressions import cast_values_strictly
from tripworks.recipes.relational import trips_latest_first
from tripworks.reports import marts, products, queries, trips
from tripworks.schemas import GREEN, YELLOW
from tripworks.session import configured, create_local_dataframe
from tripworks.sources.dataset import get_table_path


def test_distance_band_upper_bound_is_inclusive(spark):
    raw_df = raw_trips(
        spark, GREEN, *({"trip_distance": d} for d in (-1, 1, 3, 10, 10.01, None))
    )
    bands_df = trips.trips_by_distance_band(raw_df, GREEN, "2021-01-01", "2021-02-01")
    assert values(bands_df.select("trips")) == [2, 1, 0, 1, 1]


def test_daily_trip_count_respects_time_zone(spark):
    raw_df = raw_trips(spark, YELLOW, {"pickup": datetime(2024, 10, 14, 22, 30)})
    counts_df = trips.trips_on_day(
        raw_df, YELLOW, date(2024, 10, 15), ["UTC", "Europe/Berlin"]
    )
    assert values(counts_df.select("trips")) == [0, 1]


def test_daily_trip_count_matches_sql(spark, data_dir):
    utc_count = queries.count_trips_on_day(spark, data_dir).first().trips
    query = "SELECT * FROM yellow_trips WHERE date(tpep_pickup_datetime) = '2024-10-15'"
    assert spark.sql(query).count() == utc_count > 0


def test_unmatched_zones_are_ranked_as_one_null_group(spark):
    raw_df = raw_trips(
        spark, YELLOW, *({"pulocationid": z} for z in ("99", None, "2", "3", "1"))
    )
    ranked_zones = trips.rarest_pickup_zones(raw_df, zones(spark)).collect()
    assert ranked_zones == [(1, "Zone 1", 1), (2, "Zone 2", 2), (3, None, 2)]


def test_top_pickup_zones_threshold_is_exclusive(spark):
    totals = {"1": 100, "2": 100.01, "4": 300}
    raw_df = raw_trips(
        spark, GREEN, *({"pulocationid": z, "total_amount": totals[z]} for z in totals)
    )
    top_zones_df = trips.top_pickup_zones(
        raw_df, GREEN, zones(spark), seconds_after_noon(0).date(), 100
    )
    assert values(top_zones_df) == ["Zone 4", "Zone 2"]


def test_recent_trips_default_to_30_day_lookback(spark):
    facts_df = facts(
        spark, *({"pickup": datetime.now() - timedelta(days=d)} for d in (-9, 29, 32))
    )
    assert marts.get_recent_trips(facts_df).count() == 2


def test_best_and_worst_quarters_break_ties_by_earliest_quarter(spark):
    schema = {
        "service_type": "string",
        "year": "int",
        "quarter": "int",
        "yoy_growth": "double",
    }
    rows = [("Green", 2020, 4, 0.0), ("Green", 2020, 2, 0.0), ("Green", 2020, 1, None)]
    result_df = marts.get_best_and_worst_quarters(
        create_local_dataframe(spark, rows, schema), 2020
    )
    assert result_df.collect() == [("Green", "2020/Q2", 0, "2020/Q2", 0)]


def test_average_prices_are_rounded_once_and_sorted_descending(spark):
    prices = {
        "a": ["-1", "-1.01"],
        "b": ["x"],
        "c": ["1", "1.01"],
        "d": ["1", "1.009999999"],
    }
    rows = [(brand, price) for brand in prices for price in prices[brand]]
    products_df = create_local_dataframe(
        spark, rows, {"brand": "string", "price": "string"}
    )
    assert products.compute_average_price_by_brand(products_df).collect() == [
        ("c", Decimal("1.01")),
        ("d", Decimal("1.00")),
        ("a", Decimal("-1.01")),
        ("b", None),
    ]


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (quarterly_revenue, lambda row: (row.service_type, row.year or 0, row.quarter)),
        (
            trips_latest_first,
            lambda row: seconds_after_noon(0) - (row.pickup_datetime or datetime.min),
        ),
    ],
)
def test_ordered_queries_return_sorted_rows(spark, small_data_dir, query, key):
    sort_keys = [key(row) for row in query(spark, small_data_dir).collect()]
    assert sort_keys == sorted(sort_keys)


def test_average_price_avoids_double_rounding(spark):
    prices_by_mean = {
        "1.00": ["1.0049999999999999"],
        "-1.00": ["-1.0049999999999999"],
        "0.01": ["1.5", "-1.49"],
        "-0.01": ["-1.5", "1.49"],
        "0.00": ["-0.004999999999999999999"],
        "9000000000000000.01": ["9000000000000000.005"] * 3,
    }
    rows = [
        (mean, price) for mean, prices in prices_by_mean.items() for price in prices
    ]
    products_df = create_local_dataframe(
        spark, rows, {"brand": "string", "price": "string"}
    )
    assert dict(products.compute_average_price_by_brand(products_df).collect()) == {
        m: Decimal(m) for m in prices_by_mean
    }


def test_longest_trip_day_handles_large_distances_and_ignores_nan(spark):
    distances = [5.0, 1e17, float("nan")]
    days = [seconds_after_noon(86_400 * day) for day in range(3)]
    rows = [
        {"pickup": day, "trip_distance": d}
        for day, d in zip(days, distances, strict=True)
    ]
    raw_df = raw_trips(spark, GREEN, *rows)
    longest_df = trips.longest_trip_day(raw_df, GREEN, [day.date() for day in days])
    assert longest_df.collect() == [(date(2021, 1, 16), 1e17)]


def test_strict_cast_raises_on_overflow_with_ansi_mode_disabled(spark, tmp_path):
    archive_df = create_local_dataframe(spark, [(40_000,)], {"data_year": "int"})
    archive_df.write.parquet(get_table_path(str(tmp_path), "archive_tripdata"))
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(ArithmeticException, match="CAST_OVERFLOW"):
            cast_values_strictly(spark, str(tmp_path)).collect()

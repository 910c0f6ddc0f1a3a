"""Tests for the business logic and physical plans of the staging, fact and mart models."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from tests.builders import (
    seconds_after_noon,
    collect_row_counts,
    facts,
    get_physical_plan,
    raw_trips,
    values,
    zones,
)
from tripworks.models import marts
from tripworks.models.facts import (
    ROUTE_COLUMNS,
    ZONE_NAME_COLUMNS,
    build_facts_from_raw,
    fhv_trips,
    read_facts,
)
from tripworks.models.staging import (
    read_staged,
    stage_fhv,
    stage_trips,
    sample_staged_trips,
)
from tripworks.schemas import FHV, GREEN, METERED_SERVICES, YELLOW


def test_staging_deduplicates_by_raw_vendor_id_and_pickup_second(spark):
    trips = [
        {"pickup": seconds_after_noon(0.1), "dropoff": None},
        {"pickup": seconds_after_noon(0.9), "pulocationid": "9"},
        {"pickup": seconds_after_noon(0.5), "pulocationid": "10"},
        {"vendorid": "01"},
        {"vendorid": None},
        {"pickup": None},
        {"pickup": None},
    ]
    for ordered_trips in (trips, trips[::-1]):
        staged_df = stage_trips(raw_trips(spark, GREEN, *ordered_trips), GREEN)
        row_counts = collect_row_counts(staged_df, "vendorid", "pickup_datetime")
        assert row_counts == {
            (1, seconds_after_noon(0.9)): 1,
            (1, seconds_after_noon(0)): 1,
            (1, None): 1,
        }


@pytest.mark.parametrize(
    "name", ["vendorid", "fare_amount", "payment_type_description", "extra"]
)
def test_column_pruning_preserves_staged_records(spark, awkward_dir, name):
    full_df = read_staged(spark, awkward_dir, GREEN)
    pruned_df = read_staged(spark, awkward_dir, GREEN, ["tripid", name])
    assert collect_row_counts(pruned_df) == collect_row_counts(full_df, "tripid", name)


def test_staging_limits_rows_only_when_sampling(spark):
    raw_df = raw_trips(
        spark,
        GREEN,
        *({"pickup": seconds_after_noon(i // 2), "extra": -i} for i in range(202))
    )
    staged_rows = sorted(stage_trips(raw_df, GREEN).collect())
    assert len(staged_rows) == 101
    assert sorted(sample_staged_trips(raw_df, GREEN).collect()) == staged_rows[:100]


def test_facts_drop_unknown_zones_after_deduplication(spark):
    zone_ids = [None, "99", "264", "2.0"]
    unknown_zone_trips = [
        {"pickup": seconds_after_noon(i), "dolocationid": zone}
        for i, zone in enumerate(zone_ids)
    ]
    assert facts(
        spark,
        *unknown_zone_trips,
        {"pickup": seconds_after_noon(1), "dropoff": seconds_after_noon(700)}
    ).isEmpty()


def test_services_can_share_trip_id_and_differ_in_ehail_fee(spark):
    raw_by_service = {
        service: raw_trips(spark, service, {}) for service in METERED_SERVICES
    }
    facts_df = build_facts_from_raw(raw_by_service, zones(spark))
    assert list(collect_row_counts(facts_df, "tripid").values()) == [2]
    fees = collect_row_counts(
        marts.monthly_zone_revenue(facts_df),
        "service_type",
        "revenue_monthly_ehail_fee",
    )
    assert fees == {("Green", None): 1, ("Yellow", Decimal(0)): 1}


def test_yoy_growth_uses_previous_available_year(spark):
    totals = {2018: 100, 2020: 150}
    trips = [
        {"pickup": datetime(year, 2, 1), "total_amount": totals[year]}
        for year in totals
    ]
    growth = collect_row_counts(
        marts.quarterly_revenue(facts(spark, *trips)), "year", "yoy_growth"
    )
    assert growth == {(2018, 0): 1, (2020, 0.5): 1}


def test_fare_percentiles_interpolate_between_valid_fares(spark):
    trips = [
        {"pickup": seconds_after_noon(fare), "fare_amount": fare} for fare in range(5)
    ]
    disputed_trip = {
        "pickup": seconds_after_noon(9),
        "fare_amount": 99,
        "payment_type": 4,
    }
    mart_df = marts.monthly_fare_percentiles(facts(spark, *trips, disputed_trip))
    assert mart_df.first().p90 == pytest.approx(3.7)


@pytest.mark.parametrize(("seconds", "expected"), [(600, [600]), (60, [60, 600])])
def test_routes_with_same_zone_names_are_deduplicated_only_if_p90_matches(
    spark, seconds, expected
):
    raw_df = raw_trips(
        spark, FHV, {}, {"dolocationid": "3", "dropoff": seconds_after_noon(seconds)}
    )
    mart_df = marts.travel_time_p90(
        fhv_trips(stage_fhv(raw_df), zones(spark)), zones(spark)
    )
    assert sorted(values(mart_df.select("trip_duration_p90"))) == expected


def test_travel_times_are_computed_without_zone_names(spark):
    fhv_df = fhv_trips(stage_fhv(raw_trips(spark, FHV, {})), zones(spark)).drop(
        *ZONE_NAME_COLUMNS
    )
    mart_df = marts.travel_time_p90(fhv_df, zones(spark))
    assert mart_df.collect() == [(2021, 1, "North", "Zone 1", "North", "Zone 2", 600)]


def test_facts_use_one_shuffle_per_service(spark, data_dir):
    plan = get_physical_plan(read_facts(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("row_number(), 1, Partial") == 2


def test_read_facts_prunes_columns_and_pushes_down_date_filter(spark, data_dir):
    routes_df = read_facts(
        spark, data_dir, ROUTE_COLUMNS, services=[YELLOW], start="2024-10-01"
    )
    assert "fare_amount" not in get_physical_plan(routes_df)
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual", get_physical_plan(routes_df)
    )

"""Tests for full warehouse builds and incremental refreshes."""

from datetime import datetime

import pytest

from tests.builders import (
    seconds_after_noon,
    collect_row_counts,
    get_physical_plan,
    raw_trips,
    zones,
)
from tests.comparison import assert_matches_sql, duck
from tripworks.ingest.trip_table import TripTable, WarehouseTripTable
from tripworks.models import sql as model_sql
from tripworks.models.staging import stage_trips
from tripworks.operators import combine
from tripworks.plans.build import build_star_schema
from tripworks.plans.refresh import RevenueTables, filter_by_pickup_month
from tripworks.schemas import GREEN, SERVICES, YELLOW
from tripworks.session import configured
from tripworks.sources import catalog, scratch
from tripworks.sources.dataset import read_table, get_table_sql_ref


def test_downstream_models_are_skipped_on_error_but_not_on_warning(spark, database):
    def build_with_unknown_dropoff_zone(invalid_service):
        tables = {
            service: f"{database}.{service.table}" for service in SERVICES.values()
        }
        for service, table in tables.items():
            invalid_trips = (
                [{"pickup": seconds_after_noon(1), "dolocationid": "99"}]
                if service is invalid_service
                else []
            )
            catalog.replace_table(raw_trips(spark, service, {}, *invalid_trips), table)
        results = build_star_schema(tables, zones(spark), database)
        return {result.model: result[2:] for result in results}

    warning_results = build_with_unknown_dropoff_zone(YELLOW)
    assert warning_results["stage_yellow"] == ("built", 2, 1, 0)
    assert {result[0] for result in warning_results.values()} == {"built"}

    error_results = build_with_unknown_dropoff_zone(GREEN)
    assert error_results["stage_green"] == ("built", 2, 0, 1)
    assert [
        name
        for name, result in error_results.items()
        if result == ("skipped", None, None, None)
    ] == [
        "fact_trips",
        "monthly_zone_revenue",
        "quarterly_revenue",
        "monthly_fare_percentiles",
    ]
    assert spark.table(f"{database}.fact_trips").count() == 2


def test_every_built_model_can_be_read_from_another_session(
    spark, database, awkward_dir
):
    raw_tables = {
        service: get_table_sql_ref(spark, awkward_dir, service.table)
        for service in SERVICES.values()
    }
    zones_df = read_table(spark, awkward_dir, "zone_lookup")
    reader_session = spark.newSession()
    for result in build_star_schema(raw_tables, zones_df, database, enforce=False):
        model_df = reader_session.table(f"{database}.{result.model}")
        expected_sql = getattr(model_sql, result.model.upper())
        columns = duck(awkward_dir).sql(expected_sql).columns
        assert_matches_sql(model_df.select(columns), awkward_dir, expected_sql)


def build_metered(spark, database, trips, **options):
    tables = {service: f"{database}.{service.table}" for service in (GREEN, YELLOW)}
    for service, table in tables.items():
        catalog.replace_table(raw_trips(spark, service, *trips), table)
    build_star_schema(tables, zones(spark), database, **options)


def test_facts_are_written_to_few_compressed_files_without_extra_shuffle(
    spark, database, write_plans
):
    trips = [{"pickup": datetime(2020, 1 + i % 6, 1 + i // 6)} for i in range(120)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        build_metered(spark, database, trips)
    facts_df = spark.table(f"{database}.fact_trips")
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        list(collect_row_counts(facts_df, "service_type", "pickup_month").values())
        == [20] * 12
    )
    assert (
        "Exchange hashpartitioning" not in write_plans[f"{database}.fact_trips__draft"]
    )
    assert len(facts_df.inputFiles()) < 2 * (6 + shuffle_partitions)
    assert all(path.endswith(".zstd.parquet") for path in facts_df.inputFiles())


@pytest.mark.parametrize("trial_rows", [None, 3])
def test_hot_pickup_keys_are_deduplicated_before_shuffle(
    spark, database, monkeypatch, trial_rows
):
    monkeypatch.setattr(combine, "HOT_KEY_ROWS", 10)
    hot_key_trips = [
        {"pickup": time, "fare_amount": 30.0 - i}
        for time in (None, seconds_after_noon(0))
        for i in range(20)
    ]
    other_trips = [
        {"pickup": seconds_after_noon(seconds)}
        for seconds in (-1, -0.5, 0.5, 1, 3599.5, 3600, 3600)
    ]
    build_metered(spark, database, hot_key_trips + other_trips, trial_rows=trial_rows)
    staged_df = spark.table(f"{database}.stage_yellow")
    expected_df = stage_trips(
        raw_trips(spark, YELLOW, *hot_key_trips, *other_trips), YELLOW
    )
    assert expected_df.count() == 6
    assert collect_row_counts(staged_df) == collect_row_counts(
        expected_df.orderBy("tripid").limit(trial_rows or 6)
    )
    assert get_physical_plan(staged_df).count("row_number(), 1, Partial") == 1


def test_insert_computes_fingerprints_after_shuffle(spark, database, write_plans):
    table = TripTable(f"{database}.trips", GREEN)
    fingerprinted_df = table.stamp(
        scratch.materialize(raw_trips(spark, GREEN, {}, {}, {"pickup": None}))
    )
    table.insert(fingerprinted_df)
    post_shuffle_plan, _, pre_shuffle_plan = write_plans[table.name].partition(
        "Exchange"
    )
    assert "md5" in post_shuffle_plan and "md5" not in pre_shuffle_plan
    assert collect_row_counts(spark.table(table.name)) == collect_row_counts(
        fingerprinted_df
    )
    assert all(
        path.endswith(".zstd.parquet") for path in spark.table(table.name).inputFiles()
    )


def test_retrying_interrupted_refresh_matches_full_rebuild(
    spark, database, monkeypatch
):
    march, april, may = (datetime(2020, month, 5) for month in (3, 4, 5))
    existing_trips = [
        {"pickup": march},
        {"pickup": april},
        {"pickup": may},
        {"pickup": None},
    ]
    new_trips = [
        {"pickup": april, "fare_amount": 1},
        {"pickup": may, "dropoff": may, "dolocationid": "264"},
        {"pickup": None, "dropoff": may, "dolocationid": "264"},
        {"pickup": march, "vendorid": None},
        {},
    ]
    initial_raw, incremental_raw, full_raw = (
        {GREEN: raw_trips(spark, GREEN, *t)}
        for t in (existing_trips, new_trips, existing_trips + new_trips)
    )
    tables = RevenueTables(f"{database}.facts", f"{database}.mart")
    tables.build(initial_raw, zones(spark))
    unchanged_files = [
        f for f in spark.table(tables.facts).inputFiles() if "2020-03" in f
    ]

    def fail_on_mart_write(df, name, *args, write=catalog.replace_partitions):
        if name == tables.mart:
            raise InterruptedError
        write(df, name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "replace_partitions", fail_on_mart_write)
        tables.refresh(full_raw, incremental_raw, zones(spark))
    refreshed_partitions = tables.refresh(full_raw, incremental_raw, zones(spark))

    rebuilt_tables = RevenueTables(f"{database}.all_facts", f"{database}.whole_mart")
    rebuilt_tables.build(full_raw, zones(spark))
    assert {month for _, month in refreshed_partitions} == {
        "2020-04-01",
        "2020-05-01",
        "2021-01-01",
        None,
    }
    assert collect_row_counts(spark.table(tables.facts)) == collect_row_counts(
        spark.table(rebuilt_tables.facts)
    )
    assert collect_row_counts(spark.table(tables.mart)) == collect_row_counts(
        spark.table(rebuilt_tables.mart)
    )
    assert spark.table(tables.mart).count() == 3
    assert unchanged_files and set(unchanged_files) < set(
        spark.table(tables.facts).inputFiles()
    )


@pytest.mark.parametrize(
    ("kind", "skipping"),
    [(None, "Pushed"), (TripTable, "Partition"), (WarehouseTripTable, "Partition")],
)
def test_pickup_month_filter_uses_pushdown_or_partition_pruning(
    spark, database, kind, skipping
):
    included_pickups = [
        datetime(2020, 4, 1),
        datetime(2020, 4, 30, 23, 59, 59, 999_999),
        datetime.max,
        None,
    ]
    excluded_pickups = [datetime(2020, 3, 31, 23, 59, 59), datetime(2020, 5, 1)]
    raw_df = scratch.materialize(
        raw_trips(
            spark, GREEN, *({"pickup": t} for t in included_pickups + excluded_pickups)
        )
    )
    if kind:
        table = kind(f"{database}.trips", GREEN)
        table.insert(table.stamp(raw_df))
        raw_df = spark.table(table.name)
    filtered_df = filter_by_pickup_month(
        raw_df, GREEN, ["2020-04-01", None, "9999-12-01"]
    )
    assert collect_row_counts(filtered_df, GREEN.pickup) == {
        (time,): 1 for time in included_pickups
    }
    assert f"{skipping}Filters: [" in get_physical_plan(
        filtered_df
    ) and f"{skipping}Filters: []" not in get_physical_plan(filtered_df)

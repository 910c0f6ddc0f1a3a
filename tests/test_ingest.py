"""Tests for ingestion reruns, malformed files and table layouts. Malformed lines are synthetic."""

from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOON,
    seconds_after_noon,
    collect_row_counts,
    csv_line,
    write_monthly_file,
    get_physical_plan,
    raw_trips,
    values,
)
from tripworks.ingest import lake, layout
from tripworks.ingest.trip_table import TripTable, WarehouseTripTable
from tripworks.reports.trips import vendors_in_period
from tripworks.schemas import YELLOW
from tripworks.sources import catalog
from tripworks.sources.trip_files import find_files

TRIP = csv_line(YELLOW)
OTHER_TRIP = csv_line(YELLOW, vendorid="2")
CORRECTED_FARE = csv_line(YELLOW, fare_amount=11)


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize(
    "twin", [{"dropoff": NOON}, {"vendorid": f"1{NOON}", "dropoff": None}]
)
def test_merge_deduplicates_by_fingerprint_across_partitions(
    spark, database, twin, reverse
):
    trips = [{"pickup": NOON, "dropoff": None}, {"pickup": None, **twin}]
    table = WarehouseTripTable(f"{database}.trips", YELLOW)
    for trip in reversed(trips) if reverse else trips:
        table.merge(table.stamp(raw_trips(spark, YELLOW, trip)))
    assert spark.table(table.name).count() == 1


def test_merge_is_idempotent_with_null_and_outlier_timestamps(spark, database):
    edge_cases = [
        {},
        {},
        {"pickup": None, "dropoff": None},
        {"dropoff": seconds_after_noon(9_000_000)},
    ]
    edge_cases += [
        {"vendorid": "a:b", "pickup": None, "dropoff": None},
        {"vendorid": f"{seconds_after_noon(-9e6)}"},
    ]
    table = TripTable(f"{database}.trips", YELLOW)
    batches = [edge_cases[:1], edge_cases, edge_cases]
    merge_results = [
        table.merge(table.stamp(raw_trips(spark, YELLOW, *batch))) for batch in batches
    ]
    assert [sum(insert_counts.values()) for insert_counts in merge_results] == [1, 4, 0]
    assert spark.table(table.name).count() == 5


def test_merge_prunes_unrelated_partitions(spark, database):
    table = TripTable(f"{database}.trips", YELLOW)
    table.insert(
        table.stamp(raw_trips(spark, YELLOW, {"pickup": datetime(2019, 5, 5)}))
    )
    (old_file,) = spark.table(table.name).inputFiles()
    with open(urlparse(old_file).path, "wb") as file:
        file.write(b"spoiled, so that reading it would fail")
    assert sum(table.merge(table.stamp(raw_trips(spark, YELLOW, {}))).values()) == 1


def test_reloading_month_overwrites_only_that_month(spark, database, tmp_path):
    write_monthly_file(tmp_path, YELLOW, "2021-01", TRIP, b"cut\xff")
    write_monthly_file(tmp_path, YELLOW, "2021-02", TRIP, b"cut")
    lake.land_files(spark, str(tmp_path), database, [YELLOW])
    write_monthly_file(tmp_path, YELLOW, "2021-01")
    write_monthly_file(tmp_path, YELLOW, "2021-02", TRIP, OTHER_TRIP)
    lake.land_files(spark, str(tmp_path), database, [YELLOW], ["2021-02"])
    assert sorted(lake.lake_summary(spark, database, [YELLOW]).collect()) == [
        ("yellow", "2021-01", 1, 1, NOON, NOON),
        ("yellow", "2021-02", 2, 0, NOON, NOON),
    ]
    rejected = collect_row_counts(
        spark.table(f"{database}.rejected_lines"), "filename", "line_bytes"
    )
    assert rejected == {("yellow_tripdata_2021-01.csv.gz", b"cut\xff"): 1}


def test_day_partitioned_table_is_clustered_and_supports_partition_pruning(
    spark, database
):
    midnight = datetime(2021, 1, 15)
    trips = [
        {"vendorid": str(i % 7), "dropoff": seconds_after_noon(i)} for i in range(50)
    ]
    trips += [{"vendorid": "midnight", "dropoff": midnight}, {"dropoff": None}]
    raw_df = raw_trips(spark, YELLOW, *trips)
    table_df = layout.write_partitioned_by_day(
        raw_df, f"{database}.t", YELLOW.dropoff, "dropoff_date", ["vendorid"]
    )
    assert table_df.count() == 52
    for file in table_df.inputFiles():
        vendors = pq.ParquetFile(urlparse(file).path).read()["vendorid"].to_pylist()
        assert vendors == sorted(vendors)
    vendors = vendors_in_period(table_df, YELLOW, date(2021, 1, 1), date(2021, 1, 15))
    assert values(vendors) == ["midnight"]
    assert "PartitionFilters: [isnotnull(dropoff_date" in get_physical_plan(vendors)

"""Tests for data quality checks and audits using deliberately invalid data."""

from collections import Counter
from datetime import date

from tests.builders import (
    seconds_after_noon,
    collect_row_counts,
    column,
    get_physical_plan,
    raw_trips,
    zones,
)
from tripworks.models.staging import read_staged
from tripworks.models.zones import read_zones
from tripworks.quality import queries
from tripworks.quality.audits import (
    audit_monthly_deliveries,
    find_fingerprint_collisions,
    count_trips_lost_to_staging,
)
from tripworks.quality.checks import (
    ERROR,
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from tripworks.quality.linkage import find_linked_trip_records
from tripworks.quality.quarantine import quarantine_invalid_trips
from tripworks.quality.suite import get_model_checks
from tripworks.schemas import GREEN, YELLOW
from tripworks.sources.dataset import read_trips


def test_checks_detect_violations_and_pass_valid_rows(spark):
    checks = [
        Unique("v"),
        NotNull("v", severity=ERROR),
        Relationship("v", column(spark, "int", 1, 2, None), "v"),
        AcceptedValues("v", [1, 2]),
    ]

    def get_check_results(*values):
        results = run_checks("model", column(spark, "int", *values), checks).collect()
        return {row.check_name: (row.failures, row.status) for row in results}

    assert set(get_check_results(1, 2).values()) == {(0, "pass")}
    assert get_check_results(1, 7, 7, 7, None, None) == {
        "unique": (1, "warn"),
        "not_null": (2, "error"),
        "relationships": (3, "warn"),
        "accepted_values": (1, "warn"),
    }


def test_row_counts_are_validated_only_when_expected_total_is_given(spark, awkward_dir):
    totals = (
        queries.rows_per_file(spark, awkward_dir).filter("filename IS NULL").collect()
    )
    green_count = next(row.parsed_rows for row in totals if row.service == "green")
    comparison_df = queries.rows_per_file(
        spark, awkward_dir, {"green": green_count, "fhv": 1}
    )
    results = collect_row_counts(
        comparison_df.dropna(subset="as_expected"), "service", "filename", "as_expected"
    )
    assert results == {("green", None, True): 1, ("fhv", None, False): 1}


def test_fingerprint_collisions_include_ambiguous_ids_but_not_duplicates(spark):
    trip = {"pulocationid": "1", "dolocationid": "23"}
    colliding_trip = {"pulocationid": "12", "dolocationid": "3"}
    collisions_df = find_fingerprint_collisions(
        raw_trips(spark, YELLOW, {}, {}, trip, trip, colliding_trip), YELLOW
    )
    actual = collect_row_counts(collisions_df, "kind", "row_count", "distinct_records")
    assert actual == {("five_fields", 3, 2): 1, ("seven_fields", 3, 2): 1}


def test_deduplicated_trip_counts_as_lost_only_if_route_differs(spark):
    duplicates = [
        {},
        {},
        {"fare_amount": 11},
        {"pulocationid": "01", "pickup": seconds_after_noon(0.5)},
    ]
    other_trips = [
        {"dolocationid": "9"},
        {"pickup": seconds_after_noon(1)},
        {"vendorid": "2"},
        {"vendorid": None},
    ]
    audit_df = count_trips_lost_to_staging(
        raw_trips(spark, YELLOW, *duplicates, *other_trips), YELLOW
    )
    assert audit_df.collect() == [("yellow", date(2021, 1, 1), 3, 3, 1, 0.25)]


def test_delivery_audit_flags_missing_months_and_compares_volume_across_gaps(spark):
    rows_per_month = {"2020-11": 3, "2021-02": 1, "2021-03": 2, "2021-04": 5}
    filenames = [
        f"green_tripdata_{month}.csv" for month in Counter(rows_per_month).elements()
    ]
    audit_df = audit_monthly_deliveries(
        column(spark, "string", *filenames).toDF("filename")
    )
    assert [row[1:] for row in sorted(audit_df.collect())] == [
        (date(2020, 11, 1), 3, "usual"),
        (date(2020, 12, 1), 0, "missing"),
        (date(2021, 1, 1), 0, "missing"),
        (date(2021, 2, 1), 1, "low"),
        (date(2021, 3, 1), 2, "usual"),
        (date(2021, 4, 1), 5, "high"),
    ]


def test_quarantine_preserves_rows_and_is_idempotent(spark, small_data_dir, database):
    raw_df = read_trips(spark, small_data_dir, GREEN)
    zones_df = read_zones(spark, small_data_dir)
    quarantine_invalid_trips(raw_df, GREEN, zones_df, database)
    valid_df, quarantined_df = quarantine_invalid_trips(
        raw_df, GREEN, zones_df, database
    )
    assert collect_row_counts(valid_df) + collect_row_counts(
        quarantined_df.drop("reason")
    ) == collect_row_counts(raw_df)


def test_record_linkage_groups_corrections_transitively(spark):
    timestamps = [
        (seconds_after_noon(-(step // 2)), seconds_after_noon(600 + (step + 1) // 2))
        for step in range(60)
    ]
    corrections = [
        {"pickup": pickup, "dropoff": dropoff} for pickup, dropoff in timestamps
    ]
    unrelated_trips = [
        {"vendorid": "01"},
        {"dolocationid": None},
        {"pickup": seconds_after_noon(5), "dropoff": seconds_after_noon(6)},
    ]
    linked_df = find_linked_trip_records(
        raw_trips(spark, YELLOW, *corrections, *corrections, *unrelated_trips), YELLOW
    )
    assert collect_row_counts(linked_df) == Counter(
        ("1", "1", "2", *pair, *min(timestamps), 60) for pair in timestamps
    )


def test_five_model_checks_use_two_scans(spark, small_data_dir):
    checks = get_model_checks(zones(spark))["stage_green"]
    report_df = run_checks(
        "stage_green", read_staged(spark, small_data_dir, GREEN), checks
    )
    assert get_physical_plan(report_df).count("FileScan") == 2
    assert report_df.count() == 5

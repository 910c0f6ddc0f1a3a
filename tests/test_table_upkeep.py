"""Tests for month withdrawal and table compaction, including recovery from interrupted runs."""

from contextlib import contextmanager

import pytest

from tests.builders import seconds_after_noon, collect_row_counts, raw_trips
from tripworks.ingest.compaction import compact_table
from tripworks.ingest.layout import append_deliveries
from tripworks.ingest.trip_table import TripTable
from tripworks.ingest.withdrawal import withdraw_month
from tripworks.schemas import GREEN
from tripworks.sources import catalog

JANUARY, FEBRUARY, MARCH = (f"green_tripdata_2021-0{month}.csv" for month in (1, 2, 3))
SECONDS_PER_DAY = 86_400


@contextmanager
def stopped_while_overwriting(spark, partition_column, partition_value):
    """Simulate an overwrite that fails after dropping a partition, before writing its new files."""

    def drop_partition_then_fail(df, table_name):
        catalog.drop_partitions(
            spark, table_name, [partition_column], [(partition_value,)]
        )
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "overwrite_partitions", drop_partition_then_fail)
        yield


def test_withdrawn_trips_are_restored_from_next_file_despite_interruption(
    spark, database
):
    table = TripTable(f"{database}.trips", GREEN)
    filenames = [JANUARY, FEBRUARY, FEBRUARY, MARCH, f"{MARCH}.gz"]
    distinct_trip = {"filename": MARCH, "vendorid": "2"}
    deliveries = table.stamp(
        raw_trips(spark, GREEN, *({"filename": f} for f in filenames), distinct_trip)
    )
    table.merge(deliveries, file_by_file=True)

    def count_stored_trips():
        return collect_row_counts(spark.table(table.name), "filename", "vendorid")

    with stopped_while_overwriting(spark, table.partition, "2021-01-01"):
        withdraw_month(table, deliveries, 2021, 1)
    assert withdraw_month(table, deliveries, 2021, 1) == ({}, {})
    assert count_stored_trips() == {(FEBRUARY, "1"): 2, (MARCH, "2"): 1}

    assert withdraw_month(table, deliveries, 2021, 2) == ({FEBRUARY: 2}, {MARCH: 1})
    assert count_stored_trips() == {(MARCH, "1"): 1, (MARCH, "2"): 1}


def test_compaction_reaches_target_file_count_per_partition_despite_interruption(
    spark, database
):
    table_name = f"{database}.trips"
    trips = [
        *({"filename": file} for file in [JANUARY, JANUARY, FEBRUARY, MARCH]),
        *({"filename": file, "pickup": None} for file in [JANUARY, MARCH]),
        *[{"pickup": seconds_after_noon(SECONDS_PER_DAY)}] * 4,
    ]
    append_deliveries(raw_trips(spark, GREEN, *trips), table_name, GREEN.pickup, "day")
    original_rows = collect_row_counts(spark.table(table_name))
    original_files = set(spark.table(table_name).inputFiles())
    assert len(original_files) == 6

    with stopped_while_overwriting(spark, "day", "2021-01-15"):
        compact_table(spark, table_name, rows_per_file=3)
    assert set(
        collect_row_counts(compact_table(spark, table_name, rows_per_file=3))
    ) == {
        (seconds_after_noon(0).date(), 2, 2, False),
        (None, 1, 1, False),
        (seconds_after_noon(SECONDS_PER_DAY).date(), 1, 1, False),
    }
    (unchanged_file,) = original_files & set(spark.table(table_name).inputFiles())
    assert "day=2021-01-16" in unchanged_file
    assert collect_row_counts(spark.table(table_name)) == original_rows

"""Tests for external tables over monthly trip files."""

from decimal import Decimal

from tests.builders import NOON, csv_line, write_monthly_file, get_physical_plan
from tripworks.schemas import GREEN, YELLOW
from tripworks.sources.external import register_months, summarize_months
from tripworks.sources.trip_files import find_files


def test_summary_uses_single_aggregation_and_includes_empty_tables(
    spark, database, tmp_path
):
    # The truncated line is synthetic.
    write_monthly_file(
        tmp_path,
        GREEN,
        "2021-01",
        csv_line(GREEN, pickup=NOON, total_amount=2.5),
        b"1,2",
    )
    write_monthly_file(tmp_path, YELLOW, "2021-01")
    table_names = register_months(spark, find_files(spark, str(tmp_path)), database)
    summary_df = summarize_months(spark, database, table_names)
    assert (
        get_physical_plan(summary_df).count("Exchange hashpartitioning(table_name") == 1
    )
    assert "SinglePartition" not in get_physical_plan(summary_df)
    assert sorted(summary_df.collect()) == [
        ("green_tripdata_2021_01_ext", 1, 1, NOON, NOON, Decimal("2.50")),
        ("yellow_tripdata_2021_01_ext", 0, 0, None, None, None),
    ]
    assert summarize_months(spark, database, []).isEmpty()

"""Import another publisher's yearly trip tables, mapping their column names to ours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripworks.schemas import Service
from tripworks.sources import catalog

# Source-to-target column mapping. Pickup and dropoff timestamps are renamed per service.
RENAMED_COLUMNS = {
    "vendor_id": "vendorid",
    "rate_code": "ratecodeid",
    "imp_surcharge": "improvement_surcharge",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}


def conform_trips(archive_df: DataFrame, service: Service) -> DataFrame:
    """Filter the archive to one service and rename columns to match that service's schema."""
    timestamp_renames = {
        "pickup_datetime": service.pickup,
        "dropoff_datetime": service.dropoff,
    }
    trips_df = archive_df.filter(col("service") == service.name)
    return trips_df.withColumnsRenamed({**RENAMED_COLUMNS, **timestamp_renames})


def import_archive(
    archive_df: DataFrame, service: Service, table: str, years: Sequence[int]
) -> DataFrame:
    """Overwrite a table with a service's first year, append the rest, and return the table."""
    trips_df = conform_trips(archive_df, service)
    first_df, *remaining_dfs = (
        trips_df.filter(col("data_year") == year) for year in years
    )
    catalog.replace_table(first_df, table)
    for year_df in remaining_dfs:
        catalog.append_table(year_df, table)
    return archive_df.sparkSession.table(table)

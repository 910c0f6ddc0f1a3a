"""The zone dimension and helpers for joining it to trips.

These joins use no broadcast hints. Spark broadcasts the small zone lookup table automatically,
and would fall back to a shuffle join with skew handling if it exceeded the broadcast threshold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from tripworks.functions.parsing import whole_number
from tripworks.schemas import Columns
from tripworks.sources import scratch
from tripworks.sources.dataset import read_table
from tripworks.sources.seeds import read_seed, write_seed

UNKNOWN_BOROUGH = "Unknown"
ZONE_TYPES: Columns = {"locationid": "bigint"}


def read_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a CSV file with a header row, casting `locationid` to bigint."""
    return read_seed(spark, path, ZONE_TYPES)


def restore_zone_file(spark: SparkSession, data_dir: str) -> str:
    """Export a dataset's zone lookup as a seed CSV in a scratch directory and return the path."""
    path = scratch.generate_temp_path(spark, "zones")
    write_seed(read_table(spark, data_dir, "zone_lookup"), path)
    return path


def dim_zones(zone_lookup: DataFrame) -> DataFrame:
    """Cast location IDs and relabel `Boro` service zones `Green`, as green cabs serve them."""
    return zone_lookup.select(
        col("locationid").try_cast("bigint").alias("locationid"),
        "borough",
        "zone",
        replace("service_zone", lit("Boro"), lit("Green")).alias("service_zone"),
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone dimension of a dataset."""
    return dim_zones(read_table(spark, data_dir, "zone_lookup"))


def filter_known_zones(zones: DataFrame) -> DataFrame:
    """Keep the zones whose borough is neither null nor `Unknown`."""
    return zones.filter(col("borough") != UNKNOWN_BOROUGH)


def with_location_ids(raw_df: DataFrame) -> DataFrame:
    """Add integer `pickup_locationid` and `dropoff_locationid` columns to raw trips."""
    return raw_df.withColumns(
        {
            "pickup_locationid": whole_number("pulocationid"),
            "dropoff_locationid": whole_number("dolocationid"),
        }
    )


def join_zone(
    trips: DataFrame, zones: DataFrame, role: str, how: str = "inner"
) -> DataFrame:
    """Look up `<role>_locationid` and add `<role>_borough` and `<role>_zone`."""
    zone_names = zones.select(
        col("locationid").alias("_zone_id"),
        col("borough").alias(f"{role}_borough"),
        col("zone").alias(f"{role}_zone"),
    )
    return trips.join(
        zone_names, col(f"{role}_locationid") == col("_zone_id"), how
    ).drop("_zone_id")


def join_pickup_dropoff_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner join trips to `zones` on pickup and dropoff location, adding borough and zone names."""
    return join_zone(join_zone(trips, zones, "pickup"), zones, "dropoff")

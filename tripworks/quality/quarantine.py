"""Split raw trips into valid rows and quarantined rows with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from tripworks.functions.amounts import PAYMENT_TYPES, usable
from tripworks.functions.columns import first_match
from tripworks.functions.parsing import whole_number
from tripworks.schemas import Service
from tripworks.sources.catalog import replace_table


def with_rejection_reason(
    raw_df: DataFrame, service: Service, zones: DataFrame
) -> DataFrame:
    """Add the first rule that each trip violates as `reason`, which is null for valid trips."""
    trips = raw_df
    for column in ("pulocationid", "dolocationid"):
        zone_ids = zones.select(col("locationid").alias(f"listed_{column}"))
        trips = trips.join(
            zone_ids, whole_number(column) == col(f"listed_{column}"), "left"
        )
    rules = {
        "bad_time": col(service.dropoff) >= col(service.pickup),
        "bad_zone": isnotnull("listed_pulocationid") & isnotnull("listed_dolocationid"),
        "bad_distance": usable("trip_distance") > 0,
        "bad_fare": usable("fare_amount") > 0,
        "bad_payment": col("payment_type").isin(*PAYMENT_TYPES),
    }
    reason = first_match({name: _is_violated(rule) for name, rule in rules.items()})
    return trips.select(*raw_df.columns, reason.alias("reason"))


def quarantine_invalid_trips(
    raw_df: DataFrame, service: Service, zones: DataFrame, database: str
) -> tuple[DataFrame, DataFrame]:
    """Replace the tables `<service>_accepted` and `<service>_quarantine`, and return both."""
    flagged_df = with_rejection_reason(raw_df, service, zones)
    prefix = f"{database}.{service.name}"
    return (
        replace_table(
            flagged_df.filter(isnull("reason")).drop("reason"), f"{prefix}_accepted"
        ),
        replace_table(flagged_df.filter(isnotnull("reason")), f"{prefix}_quarantine"),
    )


def _is_violated(rule: Column) -> Column:
    """Return true where `rule` evaluates to false or null."""
    return ~coalesce(rule, lit(False))

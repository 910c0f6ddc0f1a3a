"""Data quality check definitions for the warehouse models."""

from pyspark.sql import DataFrame

from tripworks.functions.amounts import PAYMENT_TYPES
from tripworks.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)

PAYMENT_TYPE_CHECK = AcceptedValues("payment_type", tuple(PAYMENT_TYPES))
REVENUE_NOT_NULL_CHECK = NotNull("revenue_monthly_total_amount", severity=ERROR)


def get_model_checks(zones: DataFrame) -> dict[str, list[Check]]:
    """Return the configured checks, keyed by model name."""

    def build_staging_checks(dropoff_severity: str) -> list[Check]:
        return [
            Unique("tripid"),
            NotNull("tripid"),
            Relationship("pickup_locationid", zones, "locationid"),
            Relationship(
                "dropoff_locationid", zones, "locationid", severity=dropoff_severity
            ),
            PAYMENT_TYPE_CHECK,
        ]

    return {
        "stage_green": build_staging_checks(ERROR),
        "stage_yellow": build_staging_checks(WARN),
        "monthly_zone_revenue": [REVENUE_NOT_NULL_CHECK],
    }

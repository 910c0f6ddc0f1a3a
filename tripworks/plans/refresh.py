"""Incremental refresh of the fact table and the monthly revenue mart.

Duplicates share the same pickup second, so each service and pickup month can be recomputed
independently. Both tables are partitioned that way, and a refresh overwrites only the pickup months
that contain new rows. It reads raw trips rather than stored facts, because deduplication may drop a
new row in favor of an old one that never reached the fact table.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from tripworks.functions.times import in_months, month_start
from tripworks.models.facts import build_facts_from_raw
from tripworks.models.marts import monthly_zone_revenue
from tripworks.operators.combine import union_all
from tripworks.schemas import Service
from tripworks.sources import catalog
from tripworks.sources.scratch import held_briefly

MONTH_COLUMN = "pickup_month"
PARTITION_BY = ("service_type", MONTH_COLUMN)

RawTrips = Mapping[Service, DataFrame]


@dataclass(frozen=True)
class RevenueTables:
    """The names of a fact table and the monthly revenue mart derived from it."""

    facts: str
    mart: str

    def build(self, raw_trips: RawTrips, zones: DataFrame) -> None:
        """Fully rebuild both tables."""
        facts = catalog.replace_table(
            _build_facts(raw_trips, zones), self.facts, PARTITION_BY
        )
        catalog.replace_table(_build_revenue_mart(facts), self.mart, PARTITION_BY)

    def refresh(
        self, raw_trips: RawTrips, new_trips: RawTrips, zones: DataFrame
    ) -> set[catalog.Partition]:
        """Recompute the months affected by `new_trips` from `raw_trips`, which must include them.

        Returns the overwritten partitions. They depend only on the arguments, so an interrupted or
        completed refresh is safe to rerun.
        """
        partitions = catalog.get_distinct_partitions(
            union_all(
                with_month(df.filter(isnotnull("vendorid")), service.pickup).select(
                    lit(service.label).alias("service_type"), MONTH_COLUMN
                )
                for service, df in new_trips.items()
            ),
            PARTITION_BY,
        )
        affected_trips = {
            service: filter_by_pickup_month(
                df, service, [m for s, m in partitions if s == service.label]
            )
            for service, df in raw_trips.items()
        }
        with held_briefly(_build_facts(affected_trips, zones)) as facts:
            catalog.replace_partitions(facts, self.facts, PARTITION_BY, partitions)
            catalog.replace_partitions(
                _build_revenue_mart(facts), self.mart, PARTITION_BY, partitions
            )
        return partitions


def filter_by_pickup_month(
    raw_df: DataFrame, service: Service, months: Collection[str | None]
) -> DataFrame:
    """Filter trips to `months`, using partition pruning if possible and row group skipping if not."""
    partition_cols = [
        name for name in (MONTH_COLUMN, "pickup_date") if name in raw_df.columns
    ]
    return raw_df.filter(
        in_months(partition_cols[0] if partition_cols else service.pickup, months)
    )


def with_month(df: DataFrame, time_col: str) -> DataFrame:
    """Derive the month partition column from `time_col`, unless it is already present."""
    return (
        df
        if MONTH_COLUMN in df.columns
        else df.withColumn(MONTH_COLUMN, month_start(time_col))
    )


def _build_facts(raw_trips: RawTrips, zones: DataFrame) -> DataFrame:
    return with_month(build_facts_from_raw(raw_trips, zones), "pickup_datetime")


def _build_revenue_mart(facts: DataFrame) -> DataFrame:
    return with_month(monthly_zone_revenue(facts), "revenue_month")

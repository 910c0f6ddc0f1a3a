"""Revenue by payment type, location and time. Window functions run on aggregates, not trip rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    isnotnull,
    lit,
    unix_date,
    year,
    zeroifnull,
)

from tripworks.functions.amounts import ratio
from tripworks.functions.columns import first_match
from tripworks.functions.times import date_of, month_start
from tripworks.operators.combine import union_all
from tripworks.schemas import AMOUNT_SUM_TYPE


def payment_mix(facts: DataFrame) -> DataFrame:
    """Compute each payment type's trip share, fares and tips per service and month."""
    service_month_window = Window.partitionBy("service_type", "pickup_month")
    return (
        facts.groupBy(
            "service_type",
            month_start("pickup_datetime").alias("pickup_month"),
            "payment_type_description",
        )
        .agg(
            count("*").alias("trips"),
            F.sum("fare_amount").alias("fares"),
            F.sum("tip_amount").alias("tips"),
        )
        .select(
            "service_type",
            "pickup_month",
            "payment_type_description",
            "trips",
            (col("trips") / F.sum("trips").over(service_month_window)).alias(
                "trip_share"
            ),
            "fares",
            "tips",
            ratio("tips", "fares").alias("tip_rate"),
        )
    )


def revenue_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by year, borough and zone name, with subtotals and a grand total.

    `level` distinguishes subtotal rows from groups whose year or name is null in the source data.
    """
    group_keys = ["year", "pickup_borough", "pickup_zone"]
    zone_totals = (
        facts.withColumn("year", year("pickup_datetime").cast("bigint"))
        .groupBy(group_keys)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    agg_exprs = [
        zeroifnull(F.sum("trips")).alias("trips"),
        F.sum("revenue").cast(AMOUNT_SUM_TYPE).alias("revenue"),
    ]
    level = first_match(
        {"zone": grouping_id() == 0, "borough": grouping_id() == 1}, "year"
    )
    grouping_sets = zone_totals.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    )
    subtotals = grouping_sets.agg(level.alias("level"), *agg_exprs)
    # Unlike rollup(), a global aggregate returns a grand total row even for empty input.
    grand_total = zone_totals.agg(lit("all").alias("level"), *agg_exprs)
    return union_all([subtotals, grand_total]).select(
        "level", *group_keys, "trips", "revenue"
    )


def daily_revenue_trend(facts: DataFrame) -> DataFrame:
    """Compute daily revenue per zone with rolling 7-day, rolling 30-day and year-to-date totals."""
    daily_window = Window.partitionBy("pickup_locationid").orderBy(
        unix_date("pickup_date")
    )
    ytd_window = Window.partitionBy("pickup_locationid", year("pickup_date")).orderBy(
        "pickup_date"
    )
    windows = {
        "revenue_7d": daily_window.rangeBetween(-6, 0),
        "revenue_30d": daily_window.rangeBetween(-29, 0),
        "revenue_ytd": ytd_window,
    }
    totals = {
        name: F.sum("revenue").over(window).cast(AMOUNT_SUM_TYPE)
        for name, window in windows.items()
    }
    return (
        facts.filter(isnotnull("pickup_datetime"))
        .groupBy("pickup_locationid", date_of("pickup_datetime").alias("pickup_date"))
        .agg(
            count("*").alias("trips"),
            zeroifnull(F.sum("total_amount")).alias("revenue"),
        )
        .withColumns(totals)
    )

"""Reports on a paginated product catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    when,
)

from tripworks.functions.columns import evaluate_once
from tripworks.functions.parsing import decimal_number
from tripworks.schemas import AMOUNT_TYPE
from tripworks.sources.documents import explode_records


def extract_product_records(
    pages: DataFrame, fields: Sequence[str] = ("brand", "price")
) -> DataFrame:
    """Flatten (`doc_id`, `body`) pages into one record per product, with the given fields."""
    return explode_records(pages, "products", fields)


def compute_average_price_by_brand(records: DataFrame) -> DataFrame:
    """Return the average price per brand, rounded to cents and sorted in descending order.

    Prices are parsed to 22 decimal places, and non-numeric values are ignored. A direct sum could
    overflow the maximum decimal precision, so the integer and fractional parts are summed
    separately and only then combined as an integer number of half cents.
    """
    price = evaluate_once(decimal_number("price", "decimal(38,22)"))
    floor_sql, ceil_sql = (
        f"(wholes * 200 + {round_func}(fractions * 200))"
        for round_func in ("floor", "ceil")
    )
    half_cents_sql = f"IF({floor_sql} < 0, {ceil_sql}, {floor_sql})"
    # Use integer division to round half up exactly once; decimal division would round twice.
    avg_cents = expr(
        f"sign({half_cents_sql})::int * ((abs({half_cents_sql}) + prices) div (2 * prices))"
    )
    avg_price = when(
        col("prices") > 0, (avg_cents * expr("0.01")).try_cast(AMOUNT_TYPE)
    )
    return (
        records.select("brand", price.alias("price"))
        .groupBy("brand")
        .agg(
            expr("sum(CAST(price div 1 AS decimal(18,0))) AS wholes"),
            expr("sum(price % 1) AS fractions"),
            count("price").alias("prices"),
        )
        .select("brand", avg_price.alias("avg_price"))
        .orderBy(desc_nulls_last("avg_price"), asc_nulls_last("brand"))
    )

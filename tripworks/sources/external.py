"""Register monthly CSV files in the catalog so that they can be queried in place.

Each file gets a persistent view over its raw lines, because Spark's built-in CSV tables replace
invalid UTF-8 bytes and miss errors in columns that a query doesn't select. Views store no data, so
replacing or dropping one leaves its file untouched.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tripworks.functions.amounts import cents
from tripworks.operators.combine import union_all
from tripworks.schemas import AMOUNT_TYPE, SERVICES, TIMESTAMP_TYPE, Columns
from tripworks.session import create_local_dataframe
from tripworks.sources.catalog import replace_view
from tripworks.sources.csv_rows import build_parse_sql
from tripworks.sources.trip_files import TripFile, build_data_lines_sql

_LINE_COLUMNS: Columns = {
    "table_name": "string",
    "is_sound": "boolean",
    "pickup": TIMESTAMP_TYPE,
    "amount": AMOUNT_TYPE,
}


def register_months(
    spark: SparkSession, files: Iterable[TripFile], database: str
) -> list[str]:
    """Create or replace a view like `green_tripdata_2021_01_ext` per file and return the names.

    Each data line is parsed into a row using the service's schema, and extra fields are ignored.
    Malformed lines have `fault` and `line_bytes` set.
    """
    view_names = []
    for file in files:
        name = f"{file.service.table}_{file.month.replace('-', '_')}_ext"
        query = build_parse_sql(
            build_data_lines_sql(spark, [file]), file.service.columns, extra_fields=True
        )
        replace_view(spark, f"{database}.{name}", query)
        view_names.append(name)
    return view_names


def summarize_months(
    spark: SparkSession, database: str, view_names: Sequence[str]
) -> DataFrame:
    """Count valid and malformed rows per green or yellow view, and aggregate the valid rows."""

    def select_summary_columns(name: str) -> DataFrame:
        is_valid = isnull("fault")
        return spark.table(f"{database}.{name}").select(
            lit(name).alias("table_name"),
            is_valid.alias("is_sound"),
            when(is_valid, col(SERVICES[name.partition("_")[0]].pickup)).alias(
                "pickup"
            ),
            when(is_valid, cents("total_amount")).alias("amount"),
        )

    # Null placeholder rows keep empty views in the result without affecting the aggregates.
    placeholder_df = create_local_dataframe(
        spark, [(name, None, None, None) for name in view_names], _LINE_COLUMNS
    )
    return (
        union_all(
            [placeholder_df, *map(select_summary_columns, dict.fromkeys(view_names))]
        )
        .groupBy("table_name")
        .agg(
            count_if("is_sound").alias("sound_rows"),
            count_if(~col("is_sound")).alias("error_rows"),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
            F.sum("amount").alias("total_amount"),
        )
    )

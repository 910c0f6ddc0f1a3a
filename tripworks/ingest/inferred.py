"""Load CSV files with headers, inferring a single schema across all files."""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode

from tripworks.functions.macro import quoted
from tripworks.functions.parsing import narrowest_type, parse_as
from tripworks.schemas import TIMESTAMP_TYPE, Columns
from tripworks.sources import catalog, csv_rows, scratch
from tripworks.sources.trip_files import TripFile, read_data_lines, read_header

log = logging.getLogger(__name__)

# Maps the exact set of types inferred for a column's values to their common type.
# Any other combination falls back to string.
_COMMON_TYPES = {
    frozenset({"bigint"}): "bigint",
    frozenset({"double"}): "double",
    frozenset({"bigint", "double"}): "double",
    frozenset({"timestamp"}): TIMESTAMP_TYPE,
}


def load_inferred(
    spark: SparkSession,
    files: Sequence[TripFile],
    timestamp_cols: Collection[str],
    table: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite a table with the files' rows plus a `filename` column, and return the table.

    Fields map by position to `names`, which defaults to the most common header, lowercased.
    `timestamp_cols` are parsed as timestamps, with null for invalid values. Every other column
    gets the narrowest type that fits its values across all files, so a single `1.0` widens an
    integer column to double. Lines with invalid UTF-8 or the wrong field count are written to
    `<table>_skipped`.
    """
    names = names or infer_header_names(spark, files)
    timestamp_names = {name.lower() for name in timestamp_cols}
    if missing_cols := timestamp_names - {name.lower() for name in names}:
        raise ValueError(f"the files have no column {', '.join(sorted(missing_cols))}")
    raw_df = csv_rows.parse_typed(
        read_data_lines(spark, files), dict.fromkeys(names, "string")
    )
    with scratch.held_briefly(raw_df) as parsed_df:
        skipped_df = catalog.replace_table(
            csv_rows.get_malformed_lines(parsed_df), f"{table}_skipped"
        )
        for filename, line_count in sorted(
            skipped_df.groupBy("filename").count().collect()
        ):
            log.warning(
                "skipped %d lines of %s; see %s_skipped", line_count, filename, table
            )
        valid_df = csv_rows.get_valid_rows(parsed_df)
        types = infer_types(
            valid_df, [name for name in names if name.lower() not in timestamp_names]
        )
        cast_exprs = [
            f"{parse_as.sql(quoted(n), types.get(n, TIMESTAMP_TYPE))} AS {quoted(n)}"
            for n in names
        ]
        return catalog.replace_table(
            valid_df.selectExpr("filename", *cast_exprs), table
        )


def infer_types(df: DataFrame, names: Sequence[str]) -> Columns:
    """Infer the narrowest type for each string column; `string` if it has no non-null values."""
    values_df = df.select(posexplode(array(*map(quoted, names)).cast("array<string>")))
    types_df = (
        values_df.filter("col IS NOT NULL")
        .select("pos", narrowest_type("col"))
        .distinct()
    )
    observed_types = defaultdict(set)
    for position, sql_type in types_df.collect():
        observed_types[names[position]].add(sql_type)
    return {
        name: _COMMON_TYPES.get(frozenset(observed_types[name]), "string")
        for name in names
    }


def infer_header_names(spark: SparkSession, files: Sequence[TripFile]) -> list[str]:
    """Return the most common lowercased header whose column names are non-empty and unique."""
    headers = (
        tuple(name.lower() for name in read_header(spark, file)) for file in files
    )
    header_counts = Counter(
        h for h in headers if h and all(h) and len(set(h)) == len(h)
    )
    if not header_counts:
        raise ValueError("none of the files has a usable header")
    return list(max(sorted(header_counts), key=header_counts.get))

"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

import math
import os
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripworks.sources.dataset import TABLES, get_table_path


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = get_table_path(data_dir, name)
        file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match the SQL result, in any row order and within float tolerance."""
    actual = result_df.toArrow()
    expected = duck(data_dir).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted

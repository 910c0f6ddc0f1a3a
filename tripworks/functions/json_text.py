"""Strict, lossless JSON parsing and serialization.

On its own, `from_json` ignores content after the first value, returns partial results for a
truncated object, and converts numbers to doubles, so `9.90` becomes `9.9`. These helpers accept
only a single complete object and preserve the original text of its numbers.
"""

import secrets
from collections.abc import Mapping
from json import dumps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from tripworks.functions.columns import ColumnOrName, as_column, evaluate_once
from tripworks.schemas import Columns, to_ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TEXT_TAG = "s"
NUMBER_TAG = "#"

_SENTINEL = f"seal_{secrets.token_hex(8)}"

_CHARACTERS = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_STRING = f'"{_CHARACTERS}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_NEXT_NUMBER = rf'\G((?:(?>[^"0-9-]+)|{_STRING})*+)({_NUMBER})(?=\s*[,\]}}])'


def quote_numbers(json_col: ColumnOrName, tag: str = "") -> Column:
    """Convert every JSON number to a string of its original text, prefixed with `tag`."""
    return regexp_replace(json_col, _UP_TO_NEXT_NUMBER, f'$1"{tag}$2"')


def tag_scalars(json_col: ColumnOrName) -> Column:
    """Prefix keys and strings with `TEXT_TAG`, and quote numbers with a `NUMBER_TAG` prefix.

    This preserves a value's JSON type when it is read as a string: `"true"` differs from `true`,
    `"1"` from `1`, and `"{}"` from an object. Invalid JSON stays invalid.
    """
    tagged_json = regexp_replace(json_col, f'"({_CHARACTERS}"?)', f'"{TEXT_TAG}$1')
    return quote_numbers(tagged_json, NUMBER_TAG)


def with_json_object(
    df: DataFrame, output_col: str, json_col: ColumnOrName, schema: Columns
) -> DataFrame:
    """Parse `json_col` into a struct column, which is null unless it is one complete object.

    The first field in `schema` must be a string or an array of strings.
    """
    first_key, sql_type = next(iter(schema.items()))
    sentinel = {first_key: _SENTINEL if sql_type == "string" else [_SENTINEL]}
    return _parse_with_sentinel(
        df, output_col, json_col, f"struct<{to_ddl(schema)}>", dumps(sentinel)
    )


def with_json_array(
    df: DataFrame, output_col: str, json_col: ColumnOrName
) -> DataFrame:
    """Parse `json_col` into a string array column, which is null unless it is one complete array."""
    return _parse_with_sentinel(
        df, output_col, json_col, "array<string>", dumps([_SENTINEL])
    )


def _parse_with_sentinel(
    df: DataFrame,
    output_col: str,
    json_col: ColumnOrName,
    sql_type: str,
    sentinel_json: str,
) -> DataFrame:
    """Parse JSON as the first element of a two-element array that must end with a sentinel.

    Trailing content after the value displaces the sentinel. The input cannot forge the sentinel
    or the array's key, because both use a random token.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), as_column(json_col), lit(f",{sentinel_json}]}}")
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    parsed = from_json(
        wrapped, f"{_SENTINEL} array<{sql_type}>, damage string", options
    )
    elements = col(output_col)[_SENTINEL]
    has_sentinel = (size(elements) == 2) & get(elements, 1).cast("string").contains(
        _SENTINEL
    )
    is_complete = col(output_col).damage.isNull() & has_sentinel
    return df.withColumn(output_col, evaluate_once(parsed)).withColumn(
        output_col, when(is_complete, get(elements, 0))
    )


def encode_json(columns: Mapping[str, ColumnOrName]) -> Column:
    """Serialize columns as one JSON object with the given keys, keeping null fields."""
    fields = [as_column(column).alias(key) for key, column in columns.items()]
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    return to_json(struct(*fields), options)

"""Parse CSV lines into rows. Each parser replaces the `line` column and keeps all others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import is_valid_utf8

from tripworks.functions.columns import evaluate_once
from tripworks.functions.csv_text import split_fields, strip_invalid_utf8
from tripworks.functions.macro import Macro, let, literal, quoted
from tripworks.functions.parsing import INTEGER_TYPES, is_number, parse_as
from tripworks.schemas import TIMESTAMP_TYPE, Columns

NOT_UTF8 = "not_utf8"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
INVALID_VALUE = "unreadable_value"

_VALID_UTF8_LINE = "try_validate_utf8(line)"
_PARSED_COLUMNS = (
    "typed.*",
    "fault",
    "IF(fault IS NULL, NULL, binary(line)) AS line_bytes",
)
_ASSERT_VALID_LINE = """
    isnull(assert_true(fault IS NULL, concat(filename, ' has a faulty line: ', fault)))"""


def parse_typed(
    lines_df: DataFrame, columns: Columns, *, extra_fields: bool = False
) -> DataFrame:
    """Parse the declared columns by position, setting `fault` and `line_bytes` on malformed lines.

    With `extra_fields`, fields after the last declared column are ignored. A line that isn't valid
    UTF-8 yields all-null values.
    """
    return _parse(
        lines_df,
        _VALID_UTF8_LINE,
        columns,
        _build_first_error_expr(columns, extra_fields),
    )


def build_parse_sql(
    lines_sql: str,
    columns: Columns,
    *,
    extra_fields: bool = False,
    strict: bool = False,
) -> str:
    """Build the SQL equivalent of `parse_typed`, or of `parse_or_fail` if `strict`.

    `lines_sql` must be a query that returns `filename` and `line`.
    """
    validated_expr = _build_validated_row_expr(
        _VALID_UTF8_LINE, columns, _build_first_error_expr(columns, extra_fields)
    )
    subquery = f"(SELECT *, {validated_expr} FROM ({lines_sql}))"
    if strict:
        return f"SELECT filename, typed.* FROM {subquery} WHERE {_ASSERT_VALID_LINE}"
    return f"SELECT filename, {', '.join(_PARSED_COLUMNS)} FROM {subquery}"


def parse_or_fail(
    lines_df: DataFrame, columns: Columns, *, extra_fields: bool = False
) -> DataFrame:
    """Like `parse_typed`, but a malformed line fails any query, whichever columns it selects."""
    parsed_df = parse_typed(lines_df, columns, extra_fields=extra_fields)
    return parsed_df.filter(_ASSERT_VALID_LINE).drop("fault", "line_bytes")


def parse_lenient(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Parse leniently, stripping invalid UTF-8 bytes and using null for missing or invalid values.

    Only a line with too many fields gets a `fault`, since its values cannot be mapped to columns.
    """
    error_expr = f"IF(size(fields) > {len(columns)}, '{TOO_MANY_FIELDS}', NULL)"
    return _parse(lines_df, strip_invalid_utf8.sql("line"), columns, error_expr)


def parse_strings(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse each valid UTF-8 line into string columns. Only missing fields are null."""
    valid_utf8_df = lines_df.filter(is_valid_utf8("line"))
    split_df = valid_utf8_df.withColumn("line", evaluate_once(split_fields("line")))
    field_exprs = [
        f"get(line, {position}) AS {quoted(name)}"
        for position, name in enumerate(column_names)
    ]
    return split_df.selectExpr("*", *field_exprs).drop("line")


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed without errors."""
    return parsed_df.filter("fault IS NULL").drop("fault", "line_bytes")


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the filename, error code and raw bytes of each malformed line."""
    return parsed_df.filter("fault IS NOT NULL").select(
        "filename", "fault", "line_bytes"
    )


@Macro
def faulty_column(line: str, columns: Columns) -> str:
    """Return the name of a line's first missing column, or else its first unparseable one.

    The result is null if the line is valid, isn't UTF-8 or has too many fields.
    """
    cast_failure_cases = " ".join(
        f"WHEN {_build_cast_failure_expr(name, position, sql_type)} THEN {literal(name)}"
        for position, (name, sql_type) in enumerate(columns.items())
        if sql_type != "string"
    )
    first_missing = f"get(array({', '.join(map(literal, columns))}), size(fields))"
    name = f"CASE WHEN size(fields) != {len(columns)} THEN {first_missing} {cast_failure_cases} END"
    return _bind_parsed_fields(f"try_validate_utf8({line})", columns, name)


def _parse(
    lines_df: DataFrame, line_expr: str, columns: Columns, error_expr: str
) -> DataFrame:
    passthrough_columns = [quoted(name) for name in lines_df.columns if name != "line"]
    return lines_df.selectExpr(
        "*", _build_validated_row_expr(line_expr, columns, error_expr)
    ).selectExpr(*passthrough_columns, *_PARSED_COLUMNS)


def _build_validated_row_expr(line_expr: str, columns: Columns, error_expr: str) -> str:
    """Build SQL that parses each line once. `error_expr` can reference `fields` and `typed`."""
    result_expr = _bind_parsed_fields(
        line_expr, columns, f"named_struct('typed', typed, 'fault', {error_expr})"
    )
    return f"inline(array({result_expr}))"


def _bind_parsed_fields(line_expr: str, columns: Columns, body_expr: str) -> str:
    fields_expr = (
        f"transform({split_fields.sql(line_expr)}, text -> IF(text = '', NULL, text))"
    )
    typed_fields = ", ".join(
        f"{parse_as.sql(f'get(fields, {position})', sql_type)} AS {quoted(name)}"
        for position, (name, sql_type) in enumerate(columns.items())
    )
    return let.sql(
        "fields", fields_expr, let.sql("typed", f"struct({typed_fields})", body_expr)
    )


def _build_first_error_expr(columns: Columns, extra_fields: bool) -> str:
    cast_failures = [
        _build_cast_failure_expr(name, position, sql_type)
        for position, (name, sql_type) in enumerate(columns.items())
        if sql_type != "string"
    ]
    return f"""
        CASE WHEN NOT is_valid_utf8(line) THEN '{NOT_UTF8}'
             WHEN size(fields) < {len(columns)} THEN '{TOO_FEW_FIELDS}'
             WHEN size(fields) > {len(columns)} AND NOT {extra_fields} THEN '{TOO_MANY_FIELDS}'
             WHEN {" OR ".join(cast_failures) or "false"} THEN '{INVALID_VALUE}' END"""


def _build_cast_failure_expr(name: str, position: int, sql_type: str) -> str:
    """Build a predicate that is true when a non-empty field failed to cast.

    An amount that overflows its type becomes null but does not count as a failure.
    """
    raw_field = f"get(fields, {position})"
    cast_failed = f"typed.{quoted(name)} IS NULL AND {raw_field} IS NOT NULL"
    return (
        cast_failed
        if sql_type in (*INTEGER_TYPES, TIMESTAMP_TYPE)
        else f"{cast_failed} AND NOT {is_number.sql(raw_field)}"
    )

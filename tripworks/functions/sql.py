"""Helpers for the `sql` modules, which define a DuckDB reference implementation of each query.

The reference queries read a dataset's tables through views of the same names. They share no code
with the Spark jobs, and the tests compare the results of the two.
"""

from collections.abc import Iterable

NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse a string as an integer."""
    is_integer = f"regexp_full_match({text}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast({text} AS {sql_type}) END"


def parse_number(text: str, sql_type: str = "DOUBLE") -> str:
    """Parse a string as a number."""
    is_number = f"regexp_full_match({text}, {NUMBER_PATTERN})"
    return f"CASE WHEN {is_number} THEN try_cast({text} AS {sql_type}) END"


def time(text: str) -> str:
    """Parse a string as a timestamp, returning null unless it round-trips to the same string."""
    parsed = f"try_cast({text} AS TIMESTAMP)"
    return f"CASE WHEN {format_timestamp(parsed)} = {text} THEN {parsed} END"


def parse_as_type(text: str, sql_type: str) -> str:
    """Parse a string as the declared column type."""
    if sql_type == "string":
        return text
    if sql_type == "timestamp_ntz":
        return time(text)
    return (
        parse_integer(text, sql_type)
        if sql_type.endswith("int")
        else parse_number(text, sql_type)
    )


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp with second precision."""
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def cents(amount: str) -> str:
    """Round a double to two decimal places via its string form."""
    return f"try_cast({amount}::VARCHAR AS DECIMAL(18,2))"


def valid_amount(amount: str) -> str:
    """Return a double unchanged, or null if it is NaN, infinite or overflows `DECIMAL(18,2)`."""
    return f"CASE WHEN isfinite({amount}) AND abs({amount}) < 1e16 THEN {amount} END"


def total(amount: str) -> str:
    """Sum amounts that are already rounded to two decimal places."""
    return f"sum({amount})::DECIMAL(28,2)"


def seconds_between(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> str:
    """Return the number of whole seconds between two timestamps."""
    return f"date_sub('second', {start}, {end})"


def union(queries: Iterable[str]) -> str:
    """Union queries by column name, keeping duplicates."""
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)

"""Strict parsers for string values. Invalid input returns null.

Spark's built-in casts are too lenient for ingestion: they accept `NaN`, `1d` or a date without a
time component. Each parser therefore validates the characters before casting.
"""

from tripworks.functions.macro import Macro
from tripworks.schemas import AMOUNT_TYPE, TIMESTAMP_TYPE

INTEGER_TYPES = ("int", "bigint")

_TIME_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z'"


@Macro
def whole_number(text: str, sql_type: str = "bigint") -> str:
    """Parse an integer with optional sign and surrounding spaces: `017` is 17, `17.0` is null."""
    return f"IF({_consists_of(text, '0123456789 +-')}, try_cast({text} AS {sql_type}), NULL)"


@Macro
def is_number(text: str) -> str:
    """Check whether a string is numeric, with optional sign, fraction and exponent."""
    return f"{_try_parse_double(text)} IS NOT NULL"


@Macro
def number(text: str) -> str:
    """Parse a number as a double, returning null on overflow."""
    return f"""
        CASE WHEN {_is_short_without_exponent(text)} OR abs({_try_parse_double(text)}) < double('inf')
            THEN try_cast({text} AS double) END"""


@Macro
def decimal_number(text: str, sql_type: str = AMOUNT_TYPE) -> str:
    """Parse a string directly as a decimal, rounding half away from zero."""
    # Scaling a decimal by a huge exponent would stall the task, so range-check it as a double first.
    return f"""
        CASE WHEN {_is_short_without_exponent(text)} THEN try_cast({text} AS {sql_type})
             WHEN abs({_try_parse_double(text)}) < 1e-40 THEN CAST(0 AS {sql_type})
             WHEN abs({_try_parse_double(text)}) < 1e40 THEN try_cast({text} AS {sql_type}) END"""


@Macro
def parse_time(text: str) -> str:
    """Parse a timestamp that exactly matches `yyyy-MM-dd HH:mm:ss` and has a valid date."""
    return (
        f"IF({text} RLIKE {_TIME_PATTERN}, try_cast({text} AS {TIMESTAMP_TYPE}), NULL)"
    )


@Macro
def parse_as(text: str, sql_type: str) -> str:
    """Parse a string as the declared column type."""
    if sql_type == "string":
        return text
    if sql_type in INTEGER_TYPES:
        return whole_number.sql(text, sql_type)
    if sql_type == "double":
        return number.sql(text)
    if sql_type.startswith("decimal"):
        return decimal_number.sql(text, sql_type)
    if sql_type == TIMESTAMP_TYPE:
        return parse_time.sql(text)
    raise ValueError(f"text cannot be read as {sql_type}")


@Macro
def narrowest_type(text: str) -> str:
    """Infer a value's type, trying `bigint`, `double`, `timestamp` and `string` in that order."""
    return f"""
        CASE WHEN {whole_number.sql(text)} IS NOT NULL THEN 'bigint'
             WHEN {is_number.sql(text)} THEN 'double'
             WHEN {parse_time.sql(text)} IS NOT NULL THEN 'timestamp' ELSE 'string' END"""


def _consists_of(text: str, allowed_chars: str) -> str:
    return f"btrim({text}, '{allowed_chars}') = ''"


def _is_short_without_exponent(text: str) -> str:
    """Check that a numeric string is short and has no exponent, which bounds its magnitude."""
    return f"(octet_length({text}) < 40 AND {_consists_of(text, '0.123456789-')})"


def _try_parse_double(text: str) -> str:
    return f"IF({_consists_of(text, '0.123456789-+eE ')}, try_cast({text} AS double), NULL)"

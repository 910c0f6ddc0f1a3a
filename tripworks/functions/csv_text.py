"""Expressions for parsing individual CSV lines, including malformed ones.

Spark's CSV reader replaces undecodable bytes and, because of column pruning, checks only the
columns a query uses, so it cannot validate a file. These expressions work on the raw line.
A line never contains a line feed, so that character is a safe placeholder while rewriting it.
"""

from tripworks.functions.macro import Macro, literal

_FIELD_AND_COMMA = r'\G((?:[^",]++|"[^"]*+"?+)*+),'
# Matches a quoted span at the start of a field or directly after the previous span. A closing quote
# immediately followed by another quote is an escaped quote, which the second group restores.
_QUOTED_SPAN = r'(?:\G|(?<=\n))"([^"]*+)"?+(?=("?))'


@Macro
def split_fields(line: str) -> str:
    """Split a line on unquoted commas and unquote the fields, without trimming them.

    `""` inside quotes is an escaped quote, and an unclosed quote extends to the end of the line.
    """
    separated = rf"regexp_replace({line}, {literal(_FIELD_AND_COMMA)}, '$1\n')"
    unquoted = f"regexp_replace({separated}, {literal(_QUOTED_SPAN)}, '$1$2')"
    return (
        rf"""IF(contains({line}, '"'), split({unquoted}, '\n'), split({line}, ','))"""
    )


@Macro
def field_count(line: str) -> str:
    """Count the fields in a line: the number of unquoted commas plus one."""
    return f"size({split_fields.sql(line)})"


@Macro
def strip_invalid_utf8(line: str) -> str:
    """Remove invalid UTF-8 bytes, keeping replacement characters (U+FFFD) already in the input."""
    marked = rf"make_valid_utf8(replace({line}, '�', '\n'))"
    stripped = rf"replace(replace({marked}, '�'), '\n', '�')"
    return f"IF(is_valid_utf8({line}), {line}, {stripped})"

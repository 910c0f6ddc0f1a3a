"""Hash keys for rows without a natural key. Callers control each field's string format."""

from collections.abc import Sequence

from tripworks.functions.macro import Macro, literal

NULL_MARKER = "_null_"


@Macro
def joined_text(fields: Sequence[str], separator: str = "", null: str = "") -> str:
    """Concatenate fields as strings, substituting the `null` placeholder for null values."""
    string_exprs = (
        f"coalesce(CAST({field} AS string), {literal(null)})" for field in fields
    )
    return f"concat_ws({literal(separator)}, {', '.join(string_exprs)})"


@Macro
def fingerprint_hex(fields: Sequence[str], separator: str = "") -> str:
    """Return the hex MD5 of the concatenated fields, treating nulls as empty strings.

    Without a separator, the fields (1, 23) and (12, 3) produce the same fingerprint.
    """
    return f"md5({joined_text.sql(fields, separator)})"


@Macro
def fingerprint_binary(fields: Sequence[str], separator: str = "") -> str:
    """Return `fingerprint_hex` as 16 bytes."""
    return f"unhex({fingerprint_hex.sql(fields, separator)})"


@Macro
def surrogate_key(fields: Sequence[str]) -> str:
    """Return the hex MD5 of the fields joined by `-`, distinguishing nulls from empty strings."""
    return f"md5({joined_text.sql(fields, '-', NULL_MARKER)})"

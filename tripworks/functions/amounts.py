"""Column expressions for monetary amounts, distances and payment codes."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from tripworks.functions.columns import ColumnOrName, as_column
from tripworks.functions.macro import Macro
from tripworks.schemas import AMOUNT_TYPE

# Maps the payment codes reported by taxi meters to the labels used in the models.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
UNKNOWN_PAYMENT_LABEL = "EMPTY"


@Macro
def finite(amount: str) -> str:
    """Return a double unchanged, or null if it is NaN or infinite."""
    return f"IF(abs({amount}) < double('inf'), {amount}, NULL)"


@Macro
def usable(amount: str) -> str:
    """Return a double unrounded, or null if it is NaN, infinite or overflows `AMOUNT_TYPE`."""
    return f"IF(abs({amount}) < 1e16, {amount}, NULL)"


@Macro
def hundredths(amount: str) -> str:
    """Convert a double to integer hundredths, rounding half away from zero; null if not `usable`.

    Spark casts a double to a decimal via its string form, so 1.005 rounds to 1.01. That cast is
    slow, so it is used only where it can matter: near a rounding tie and for very large amounts.
    """
    rounded = f"rint({amount} * 100D)"
    return f"""
        IF(abs({amount}) < 1e9 AND abs({rounded} - {amount} * 100D) < 0.25D,
           bigint({rounded}), bigint(try_cast({amount} AS {AMOUNT_TYPE}) * 100))"""


@Macro
def from_hundredths(count: str) -> str:
    """Convert integer `hundredths` to a decimal with scale 2."""
    return f"CAST({count} * 0.01 AS {AMOUNT_TYPE})"


@Macro
def cents(amount: str) -> str:
    """Round a double to a decimal with scale 2, half away from zero; null if not `usable`."""
    return from_hundredths.sql(hundredths.sql(amount))


@Macro
def amount_text(amount: str) -> str:
    """Format an amount to two decimal places without trailing zeros, as in `12` and `0.5`."""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM CAST({cents.sql(amount)} AS string)))"


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division loses precision; null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def growth_ratio(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of `previous`, or 0 if `previous` is null or 0."""
    current = as_column(current)
    previous = as_column(previous)
    return when(previous != 0, ratio(current - previous, previous)).otherwise(0.0)


@Macro
def payment_description(code: str) -> str:
    """Map a payment code to its label; null and unrecognized codes map to `EMPTY`."""
    cases = " ".join(
        f"WHEN {key} THEN '{label}'" for key, label in PAYMENT_TYPES.items()
    )
    return f"CASE try_cast({code} AS bigint) {cases} ELSE '{UNKNOWN_PAYMENT_LABEL}' END"

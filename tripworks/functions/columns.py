"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR in a balanced tree to limit its depth; false if there are none."""
    conditions = list(conditions) or [lit(False)]
    if mid := len(conditions) // 2:
        return any_of(conditions[:mid]) | any_of(conditions[mid:])
    return conditions[0]


def first_match(cases: Mapping[object, Column], default: object = None) -> Column:
    """Return the key of the first case whose condition is true, or `default` if none is."""
    (value, condition), *remaining_cases = cases.items()
    result = when(condition, value)
    for value, condition in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Catalyst pushes a filter below a projection by inlining the projected expression wherever the
    filter references it. It does not push down predicates on the output of a generator.
    """
    return explode(array(expression))

"""Macros for building expressions as SQL strings.

Every `Column` operator costs a dozen Py4J calls, which adds up to seconds when an expression is
applied to twenty columns. Such expressions are defined as macros so that the whole projection
can be passed to a single `selectExpr` call.
"""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql.functions import expr


class Macro[**P]:
    """Decorator for a function that builds a SQL expression from others, such as column names.

    Calling the macro returns a `Column`. Its `sql` method returns a string for use in other macros.
    """

    def __init__(self, template: Callable[P, str]) -> None:
        self._template = template
        update_wrapper(self, template)

    def __call__(self, *args: P.args, **kwargs: P.kwargs) -> Column:
        return expr(self._template(*args, **kwargs))

    def sql(self, *args: P.args, **kwargs: P.kwargs) -> str:
        """Return the expression as a parenthesized SQL string."""
        return f"({self._template(*args, **kwargs)})"


@Macro
def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`.

    This also excludes the body from whole-stage code generation, which helps when it parses many
    fields: one generated method would be too large for the JVM to compile, and four times slower.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or None as NULL."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """Quote an identifier so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"

"""Declarative column checks. Each returns its violations and passes if there are none."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tripworks.operators.combine import union_all

PASS = "pass"
WARN = "warn"
ERROR = "error"


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for one column, with the severity to report if it fails."""

    name: ClassVar[str]
    column: str
    _: KW_ONLY
    severity: str = WARN

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per failure."""


class RowCheck(Check):
    """A check that evaluates each row independently, so it can share a scan with others."""

    @abstractmethod
    def counted(self, df: DataFrame, temp_col: str) -> tuple[DataFrame, Column]:
        """Return `df`, with `temp_col` added if needed, and an aggregate that counts failures."""


@dataclass(frozen=True)
class Unique(Check):
    """Non-null values must be unique."""

    name = "unique"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the duplicate values with their `n_records`."""
        counts = _count_by_value(df.filter(col(self.column).isNotNull()), self.column)
        return counts.filter(col("n_records") > 1)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """The column must not contain nulls."""

    name = "not_null"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows where the column is null."""
        return df.filter(col(self.column).isNull())

    def counted(self, df: DataFrame, temp_col: str) -> tuple[DataFrame, Column]:
        """Count the rows where the column is null."""
        return df, count_if(isnull(self.column))


@dataclass(frozen=True)
class Relationship(RowCheck):
    """Referential integrity: every non-null value must exist in a column of a parent table."""

    name = "relationships"
    parent: DataFrame
    parent_column: str

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows whose value is missing from the parent table."""
        value = col(self.column)
        parent_keys = self.parent.select(self.parent_column).toDF("_listed")
        return df.filter(value.isNotNull()).join(
            parent_keys, value == col("_listed"), "left_anti"
        )

    def counted(self, df: DataFrame, temp_col: str) -> tuple[DataFrame, Column]:
        """Count the rows whose value has no match among the parent's distinct keys."""
        parent_keys = self.parent.select(self.parent_column).distinct().toDF(temp_col)
        joined_df = df.join(parent_keys, col(self.column) == col(temp_col), "left")
        return joined_df, count(self.column) - count(temp_col)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Every non-null value must be one of `values`."""

    name = "accepted_values"
    values: Collection[object]

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the unexpected values with their `n_records`."""
        return _count_by_value(
            df.filter(~col(self.column).isin(*self.values)), self.column
        )

    def counted(self, df: DataFrame, temp_col: str) -> tuple[DataFrame, Column]:
        """Count the distinct unexpected values."""
        value = col(self.column)
        return df, count_distinct(when(~value.isin(*self.values), value))


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the failure count and status of each check.

    All row checks share one scan. Any other check, such as uniqueness, needs its own scan.
    """

    def build_result(check: Check, failures: Column) -> Column:
        return struct(
            lit(model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            lit(check.severity).alias("severity"),
            failures.alias("failures"),
            when(failures == 0, PASS).otherwise(check.severity).alias("status"),
        )

    scans = []
    row_check_results = []
    row_check_df = df
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_check_df, failures = check.counted(row_check_df, f"_check_{index}")
            row_check_results.append(build_result(check, failures))
        else:
            scans.append((check.violations(df), [build_result(check, count("*"))]))
    if row_check_results:
        scans.append((row_check_df, row_check_results))
    reports = (
        scan_df.agg(array(results).alias("results")) for scan_df, results in scans
    )
    return union_all(reports).select(inline("results"))


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_records"))

"""Tests for temporary config overrides and concurrent jobs in a shared SparkSession."""

from contextlib import ExitStack

import pytest

from tripworks.session import configured, run_concurrently

SETTING = "spark.tripworks.test"


def test_overlapping_overrides_restore_original_config(spark):
    with ExitStack() as outer_stack:
        outer_stack.enter_context(configured(spark, {SETTING: "a"}))
        with configured(spark, {SETTING: "b"}):
            outer_stack.close()
            assert spark.conf.get(SETTING) == "b"
    assert spark.conf.get(SETTING, None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [9, 1, 5]
    ) == [9, 1, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])

"""Build and validate the whole star schema in one run."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tripworks.models import facts, marts, staging, zones
from tripworks.plans.refresh import PARTITION_BY, with_month
from tripworks.quality.checks import ERROR, WARN, Check, run_checks
from tripworks.quality.suite import get_model_checks
from tripworks.schemas import GREEN, METERED_SERVICES, YELLOW, Columns, Service
from tripworks.session import configured, run_concurrently
from tripworks.sources import catalog
from tripworks.sources.scratch import held_briefly

VIEW = "view"
TABLE = "table"
BUILT = "built"
SKIPPED = "skipped"

RESULT_COLUMNS: Columns = {
    "model": "string",
    "kind": "string",
    "status": "string",
    "row_count": "bigint",
    "warnings": "bigint",
    "errors": "bigint",
}

# Each write task sorts its rows by partition, so they should fit in memory once decompressed.
_SMALL_INPUT_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


class TableModel(NamedTuple):
    """A materialized model and the function that builds it from the models named in `inputs`.

    Setting `monthly_by` to a time column partitions the table so that `RevenueTables` can refresh
    it. If `in_time_order` is set, the model preserves the time ordering of the staged trips, and
    the partitioned write needs no shuffle.
    """

    name: str
    inputs: list[str]
    define: Callable[..., DataFrame]
    monthly_by: str | None = None
    in_time_order: bool = False


class ModelResult(NamedTuple):
    """The build result for one model. The counts are None if it was skipped."""

    model: str
    kind: str
    status: str
    row_count: int | None = None
    warnings: int | None = None
    errors: int | None = None


# The tables in a layer depend only on earlier layers, so they are built concurrently.
LAYERS = (
    [TableModel("dim_zones", ["zone_lookup"], zones.dim_zones)],
    [
        TableModel(
            "fact_trips",
            ["stage_green", "stage_yellow", "dim_zones"],
            lambda green, yellow, dim: facts.fact_trips(
                {GREEN: green, YELLOW: yellow}, dim
            ),
            "pickup_datetime",
            in_time_order=True,
        ),
        TableModel("fhv_trips", ["stage_fhv", "dim_zones"], facts.fhv_trips),
    ],
    [
        TableModel(
            "monthly_zone_revenue",
            ["fact_trips"],
            marts.monthly_zone_revenue,
            "revenue_month",
        ),
        TableModel("quarterly_revenue", ["fact_trips"], marts.quarterly_revenue),
        TableModel(
            "monthly_fare_percentiles", ["fact_trips"], marts.monthly_fare_percentiles
        ),
        TableModel(
            "travel_time_p90", ["fhv_trips", "dim_zones"], marts.travel_time_p90
        ),
    ],
)


def build_star_schema(
    raw_tables: Mapping[Service, str],
    zone_lookup: DataFrame,
    database: str,
    *,
    enforce: bool = True,
    trial_rows: int | None = None,
    on_check: Callable[[Row], object] = lambda result: None,
) -> list[ModelResult]:
    """Replace a database's staging views and tables, validating each before it is used.

    `raw_tables` maps each service to the SQL reference of its raw table. A model that fails an
    error-level check is still built, but its downstream models are skipped and keep their existing
    data, unless `enforce` is False. Warnings never block the build. Rerun an interrupted build to
    complete it. For a quick trial run, `trial_rows` limits each metered staging view to a
    deterministic subset of that many trips. `on_check` is called with each check result.
    """
    spark = zone_lookup.sparkSession
    available_models = {
        "zone_lookup": catalog.replace_table(zone_lookup, f"{database}.zone_lookup")
    }
    checks = get_model_checks(available_models["zone_lookup"])

    def validate_and_register(name: str, kind: str, df: DataFrame) -> ModelResult:
        result = _validate_model(name, kind, df, checks.get(name, []), on_check)
        if not (enforce and result.errors):
            available_models[name] = df
        return result

    def build_view(service: Service) -> ModelResult:
        name = staging.staging_model_name(service)
        raw_table = raw_tables[service]
        skewed_hours = (
            staging.find_skewed_hours(spark, raw_table, service)
            if service in METERED_SERVICES
            else []
        )
        query = staging.build_staging_sql(raw_table, service, trial_rows, skewed_hours)
        df = catalog.replace_view(spark, f"{database}.{name}", query)
        if name in checks:
            # Stage only once, so the facts are built from the same rows that were validated.
            df = exit_stack.enter_context(held_briefly(df))
        return validate_and_register(name, VIEW, df)

    def build_table(table: TableModel) -> ModelResult:
        if not all(name in available_models for name in table.inputs):
            return ModelResult(table.name, TABLE, SKIPPED)
        df = table.define(*(available_models[name] for name in table.inputs))
        return validate_and_register(
            table.name, TABLE, _materialize_table(table, df, database)
        )

    with configured(spark, catalog.PACK_HASHES), ExitStack() as exit_stack:
        results = run_concurrently(spark, build_view, raw_tables)
        for layer in LAYERS:
            results += run_concurrently(spark, build_table, layer)
    return results


def _materialize_table(table: TableModel, df: DataFrame, database: str) -> DataFrame:
    name = f"{database}.{table.name}"
    if table.monthly_by is None:
        return catalog.replace_table(df, name)
    with_month_df = with_month(df, table.monthly_by)
    with configured(
        df.sparkSession, _SMALL_INPUT_PARTITIONS_CONF if table.in_time_order else {}
    ):
        return catalog.replace_table(
            with_month_df, name, PARTITION_BY, arranged=table.in_time_order
        )


def _validate_model(
    name: str, kind: str, df: DataFrame, checks: Sequence[Check], on_check: Callable
) -> ModelResult:
    row_count = df.count()
    check_results = run_checks(name, df, checks).collect() if checks else []
    for result in check_results:
        on_check(result)
    status_counts = Counter(check.status for check in check_results)
    return ModelResult(
        name, kind, BUILT, row_count, status_counts[WARN], status_counts[ERROR]
    )

"""Subcommand handlers. A return value of 1 means a data check failed."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tripworks.ingest import (
    archive,
    compaction,
    inferred,
    lake,
    layout,
    loading,
    withdrawal,
)
from tripworks.ingest.database import DatabaseTripTable, copy_files_to_database
from tripworks.ingest.trip_table import TripTable, WarehouseTripTable
from tripworks.models.zones import read_zone_list
from tripworks.operators.combine import union_all
from tripworks.plans import build, chain, refresh
from tripworks.quality import files as file_audits
from tripworks.quality.checks import ERROR, run_checks
from tripworks.quality.suite import get_model_checks
from tripworks.reports import products
from tripworks.schemas import GREEN, METERED_SERVICES, PRODUCT_COLUMNS, SERVICES
from tripworks.session import create_local_dataframe
from tripworks.sources import catalog, external, filesystem, scratch, strict
from tripworks.sources.csv_rows import (
    parse_lenient,
    parse_strings,
    get_valid_rows,
    build_parse_sql,
)
from tripworks.sources.dataset import get_table_sql_ref
from tripworks.sources.documents import load_arrays, read_documents
from tripworks.sources.jdbc import URL_CONFIG_KEY, Database
from tripworks.sources.parquet_files import write_even_files
from tripworks.sources.seeds import read_inferred
from tripworks.sources.trip_files import (
    build_data_lines_sql,
    find_file,
    find_files,
    extract_month,
    read_data_lines,
    read_file_lines,
)
from tripworks.streaming import jobs, messages
from tripworks.streaming.arrivals import load_arriving_files
from tripworks.streaming.lateness import count_late_events
from tripworks.streaming.runs import BacklogRun, LiveRun, Run
from tripworks.streaming.sinks import DatabaseSink, Sink, TableSink
from tripworks.streaming.topics import FolderTopic, KafkaTopic, Topic

log = logging.getLogger(__name__)

FILE_AUDITS = {
    "counts": file_audits.rows_per_file,
    "encoding": file_audits.find_invalid_utf8,
    "short-rows": file_audits.find_short_rows,
    "types": file_audits.infer_column_types,
}

STREAM_JOBS = {
    "copy-events": jobs.copy_messages,
    "copy-trips": jobs.copy_messages,
    "window-counts": jobs.count_per_window,
    "late-counts": count_late_events,
    "sessions": jobs.count_sessions,
    "sliding-demand": jobs.count_sliding_demand,
    "zone-revenue": jobs.sum_zone_revenue,
    "dedupe-trips": jobs.dedupe_trips,
}


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one monthly file into its service's trip table."""
    (table,) = _build_trip_tables(args, [args.service])
    outcome = loading.load_month(
        spark, args.files, table, *map(int, args.month.split("-"))
    )
    _output_result(
        create_local_dataframe(spark, [outcome], loading.OUTCOME_COLUMNS), args
    )


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a range of monthly files into the trip tables."""
    tables = _build_trip_tables(args, args.services)
    if args.jdbc:
        tables = [
            DatabaseTripTable(t.service.table, t.service, _get_database(spark))
            for t in tables
        ]
    outcomes = loading.backfill(spark, args.files, tables, args.first, args.last)
    _output_result(
        create_local_dataframe(spark, outcomes, loading.OUTCOME_COLUMNS), args
    )
    return int(any(outcome.status == loading.FAILED for outcome in outcomes))


def run_withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a monthly file from its trip table; the folder must hold only the loaded files."""
    (table,) = _build_trip_tables(args, [args.service])
    changes = withdrawal.withdraw_file(
        spark, args.files, table, *map(int, args.month.split("-"))
    )
    rows = [
        (name, change, n)
        for change, counts in changes._asdict().items()
        for name, n in counts.items()
    ]
    columns = {"filename": "string", "change": "string", "row_count": "bigint"}
    _output_result(create_local_dataframe(spark, sorted(rows), columns), args)


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of a partitioned table in place."""
    table = f"{args.database}.{args.table}"
    _output_result(
        compaction.compact_table(spark, table, args.rows_per_file).filter("rewritten"),
        args,
    )


def run_chain(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a range of green and yellow files, then rebuild and check their facts and marts."""
    tables = _build_trip_tables(args, [service.name for service in METERED_SERVICES])
    zones_df = read_zone_list(spark, args.zones)
    report = chain.run_pipeline(
        args.files, tables, zones_df, args.database, args.first, args.last
    )
    _output_result(report.months.orderBy("service_type", "pickup_month"), args)
    has_failed_files = any(file.status == loading.FAILED for file in report.files)
    return int(
        has_failed_files or any(check.status == ERROR for check in report.checks)
    )


def run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each monthly file as it arrives in a folder."""
    tables = _build_trip_tables(args, args.services)
    load_log = f"{args.database}.load_log"
    query = load_arriving_files(
        spark, args.files, tables, load_log, _build_run_mode(args), args.batch_size
    )
    query.awaitTermination()


def run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest monthly files into a Parquet data lake, quarantining malformed lines."""
    services = [SERVICES[name] for name in args.services]
    lake.land_files(spark, args.files, args.database, services, args.months)
    _output_result(
        lake.lake_summary(spark, args.database, services).orderBy(
            "service", "file_month"
        ),
        args,
    )


def run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the green and yellow tables with selected years of a third-party archive."""
    archive_df = _read_source(spark, args, "archive_tripdata")
    for service in METERED_SERVICES:
        archive.import_archive(
            archive_df, service, f"{args.database}.{service.table}", args.years
        )


def run_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a folder of Parquet files as a new external table."""
    folder = filesystem.qualify_path(spark, args.folder)
    catalog.register_parquet_folder(spark, f"{args.database}.{args.table}", folder)


def run_external(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or replace a persistent view that reads a service's monthly files in place."""
    service = SERVICES[args.service]
    lines_sql = build_data_lines_sql(spark, find_files(spark, args.files, [service]))
    query = build_parse_sql(
        lines_sql, service.columns, extra_fields=True, strict=args.strict
    )
    catalog.replace_view(spark, f"{args.database}.{args.table}", query)


def run_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register each monthly file as a separate persistent table, leaving the file in place."""
    for name in external.register_months(
        spark, find_files(spark, args.files), args.database
    ):
        log.info("registered %s.%s", args.database, name)


def run_validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Parse monthly files strictly and report where and why each malformed file fails."""
    report_df = scratch.materialize(
        strict.build_validation_report(spark, find_files(spark, args.files))
    )
    _output_result(report_df.orderBy("filename"), args)
    return int(not report_df.filter(report_df.status == strict.FAILED).isEmpty())


def run_infer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a service's files into one table, inferring the schema across all of them."""
    files = find_files(spark, args.files, [SERVICES[args.service]])
    if not files:
        raise FileNotFoundError(f"{args.files} has no {args.service} files")
    inferred.load_inferred(spark, files, args.times, f"{args.database}.{args.table}")


def run_arrays(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON files that each contain an array of products into a typed table."""
    load_arrays(
        read_documents(spark, args.pages),
        PRODUCT_COLUMNS,
        f"{args.database}.{args.table}",
    )


def run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a CSV file with a header and infer its schema; `--output` writes it as Parquet."""
    _output_result(read_inferred(spark, args.source, args.times), args)


def run_layout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table with daily partitions, sorting each file by the clustering columns."""
    target = f"{args.database}.{args.table}"
    layout.write_partitioned_by_day(
        spark.table(args.source), target, args.time, args.day, args.cluster_by
    )


def run_audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit monthly files without loading them."""
    audit_df = FILE_AUDITS[args.audit](
        read_file_lines(spark, find_files(spark, args.files))
    )
    if not args.expect:
        _output_result(audit_df, args)
        return 0
    expected_counts = dict(args.expect)
    comparison_df = scratch.materialize(
        file_audits.compare_totals(audit_df, expected_counts)
    )
    _output_result(comparison_df, args)
    return int(comparison_df.filter("as_expected").count() < len(expected_counts))


def run_build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and check the star schema."""
    raw_tables = {
        service: _resolve_source_name(spark, args, service.table)
        for service in SERVICES.values()
    }
    zones_df = (
        read_zone_list(spark, args.zones)
        if args.zones
        else _read_source(spark, args, "zone_lookup")
    )
    results = build.build_star_schema(
        raw_tables,
        zones_df,
        args.database,
        enforce=args.enforce,
        trial_rows=args.trial_rows,
    )
    _output_result(create_local_dataframe(spark, results, build.RESULT_COLUMNS), args)
    return int(args.enforce and any(result.errors for result in results))


def run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run all data quality checks on the existing models without rebuilding them."""
    checks = get_model_checks(spark.table(f"{args.database}.zone_lookup"))
    tables = {model: f"{args.database}.{model}" for model in checks}
    built_models = [
        model for model, table in tables.items() if spark.catalog.tableExists(table)
    ]
    for model in checks.keys() - built_models:
        log.error("%s has not been built", tables[model])
    if not built_models:
        return 1
    report_df = scratch.materialize(
        union_all(
            run_checks(model, spark.table(tables[model]), checks[model])
            for model in built_models
        )
    )
    _output_result(report_df.orderBy("model", "column_name", "check_name"), args)
    return int(
        len(built_models) < len(checks)
        or not report_df.filter(report_df.status == ERROR).isEmpty()
    )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh the existing fact table and revenue mart for one month's files."""
    raw_dfs = {
        service: _read_source(spark, args, service.table)
        for service in METERED_SERVICES
    }
    incoming_dfs = {
        s: df.filter(extract_month("filename") == args.month)
        for s, df in raw_dfs.items()
    }
    table_names = [
        f"{args.database}.{name}" for name in ("fact_trips", "monthly_zone_revenue")
    ]
    zones_df = spark.table(f"{args.database}.dim_zones")
    partitions = refresh.RevenueTables(*table_names).refresh(
        raw_dfs, incoming_dfs, zones_df
    )
    _output_result(
        create_local_dataframe(
            spark, partitions, dict.fromkeys(refresh.PARTITION_BY, "string")
        ),
        args,
    )


def run_copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a JDBC table with the valid rows from a service's files."""
    service = SERVICES[args.service]
    files = find_files(spark, args.files, [service])
    if not files:
        raise FileNotFoundError(f"{args.files} has no {service.name} files")
    copy_files_to_database(spark, files, service, _get_database(spark), args.table)


def run_repartition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repartition Parquet data into a given number of evenly sized files."""
    stats = write_even_files(spark.read.parquet(args.source), args.target, args.count)
    _output_result(
        create_local_dataframe(
            spark, [astuple(stats)], {"files": "bigint", "mean_bytes": "double"}
        ),
        args,
    )


def run_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the average price per brand in downloaded catalog pages, or list their products."""
    pages_df = read_documents(spark, args.pages)
    if args.fields:
        _output_result(products.extract_product_records(pages_df, args.fields), args)
    else:
        _output_result(
            products.compute_average_price_by_brand(
                products.extract_product_records(pages_df)
            ),
            args,
        )


def run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the rows of a monthly green trip file to a topic as JSON messages."""
    lines_df = read_data_lines(
        spark, [find_file(spark, args.files, GREEN, args.month)]
    ).select("line")
    if args.clean:
        trips_df = messages.clean_trips(
            get_valid_rows(parse_lenient(lines_df, GREEN.columns))
        )
    else:
        trips_df = parse_strings(lines_df, GREEN.columns)
    _build_topic(args).publish(messages.encode(trips_df))


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that reads from a topic and writes to a table."""
    topic = _build_topic(args, args.batch_size)
    options = dict(args.parameters)
    if args.job.startswith("copy"):
        options["fields"] = (
            messages.EVENT_COLUMNS
            if args.job == "copy-events"
            else messages.GREEN_ROW_COLUMNS
        )
        options["rejects"] = _build_sink(spark, args, f"{args.table}_rejects")
    elif args.job == "zone-revenue":
        options["zones"] = spark.table(f"{args.database}.dim_zones")
    elif args.job == "late-counts" and args.jdbc:
        raise SystemExit(
            "late-counts keeps its state in a catalog table and cannot use --jdbc"
        )
    STREAM_JOBS[args.job](
        spark,
        topic,
        _build_sink(spark, args, args.table),
        _build_run_mode(args),
        **options,
    )
    if not args.backlog:
        spark.streams.awaitAnyTermination()


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a dataset."""
    _output_result(args.name(spark, args.data, **args.parameters), args)


def _build_trip_tables(
    args: argparse.Namespace, service_names: Sequence[str]
) -> list[TripTable]:
    table_cls = WarehouseTripTable if args.by_day else TripTable
    return [
        table_cls(f"{args.database}.{SERVICES[name].table}", SERVICES[name])
        for name in service_names
    ]


def _read_source(spark: SparkSession, args: argparse.Namespace, name: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM {_resolve_source_name(spark, args, name)}")


def _resolve_source_name(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> str:
    return (
        get_table_sql_ref(spark, args.data, name)
        if args.data
        else f"{args.source}.{name}"
    )


def _build_topic(args: argparse.Namespace, batch_size: int | None = None) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, batch_size)
    return FolderTopic(args.topic, batch_size)


def _get_database(spark: SparkSession) -> Database:
    if url := spark.conf.get(URL_CONFIG_KEY, None):
        return Database(url)
    raise SystemExit(f"set {URL_CONFIG_KEY} to the address of the database")


def _build_sink(spark: SparkSession, args: argparse.Namespace, table: str) -> Sink:
    if args.jdbc:
        return DatabaseSink(_get_database(spark), table)
    return TableSink(f"{args.database}.{table}", args.period)


def _build_run_mode(args: argparse.Namespace) -> Run:
    if args.backlog:
        return BacklogRun(args.checkpoint, args.starting, final=not args.keep_open)
    return LiveRun(args.checkpoint, args.starting)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)

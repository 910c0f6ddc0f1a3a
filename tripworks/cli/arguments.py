"""The options of each subcommand, checked before any session is started."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

import tripworks
from tripworks.cli import commands
from tripworks.cli.named import Query, named_queries, read_parameters
from tripworks.ingest.compaction import ROWS_PER_FILE
from tripworks.schemas import METERED_SERVICES, SERVICES
from tripworks.sources.jdbc import URL_CONFIG_KEY
from tripworks.streaming.sinks import PERIOD_WIDTHS
from tripworks.streaming.topics import EARLIEST, LATEST


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Read a command line, exiting with 2 and a hint if it is wrong."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "set" in args:
        job = args.name if args.command == "query" else commands.STREAM_JOBS[args.job]
        try:
            args.parameters = read_parameters(job, args.set)
        except ValueError as error:
            parser.error(str(error))
    if args.command == "audit" and args.expect and args.audit != "counts":
        parser.error("--expect goes with the audit of counts")
    return args


def _month(text: str) -> str:
    try:
        return datetime.strptime(text, "%Y-%m").strftime("%Y-%m")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text} is not a month like 2021-03"
        ) from None


def _total(text: str) -> tuple[str, int]:
    service, _, rows = text.partition("=")
    if service in SERVICES and rows.isdecimal():
        return service, int(rows)
    raise argparse.ArgumentTypeError(f"{text} is not a total like green=1500")


def _named_query(name: str) -> Query:
    if query := named_queries().get(name):
        return query
    raise argparse.ArgumentTypeError(f"no query is called {name}; see `tripworks list`")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripworks", description=tripworks.__doc__)
    named = parser.add_subparsers(dest="command", required=True)
    metered = [service.name for service in METERED_SERVICES]
    files, target, layout, source, topic, resumable, tunable, report = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    files.add_argument("--files", required=True, help="folder of monthly CSV files")
    target.add_argument(
        "--database", required=True, help="catalog database to write to"
    )
    target.add_argument("--location", help="folder for that database, if it is new")
    layout.add_argument(
        "--by-day", action="store_true", help="use decimals and daily partitions"
    )
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument("--data", help="data set folder that holds the raw tables")
    origin.add_argument("--source", help="catalog database that holds the raw tables")
    topic.add_argument(
        "--topic", required=True, help="folder of messages, or a Kafka topic's name"
    )
    topic.add_argument(
        "--kafka", metavar="SERVERS", help="the Kafka servers that hold the topic"
    )
    resumable.add_argument(
        "--checkpoint", required=True, help="shared folder to save progress in"
    )
    resumable.add_argument(
        "--backlog", action="store_true", help="stop at the end of the input"
    )
    resumable.add_argument(
        "--batch-size",
        type=int,
        help="most files, or Kafka messages, between saves of progress",
    )
    tunable.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="parameters; lists take commas",
    )
    report.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    report.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        sub = named.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        )
        sub.set_defaults(run=run)
        return sub

    sub = command(commands.run_load, files, target, layout, report)
    sub.add_argument("service", choices=metered)
    sub.add_argument("month", type=_month)

    sub = command(commands.run_backfill, files, target, layout, report)
    sub.add_argument("first", type=_month)
    sub.add_argument("last", type=_month)
    sub.add_argument(
        "--jdbc", action="store_true", help=f"write to the database in {URL_CONFIG_KEY}"
    )
    sub.add_argument("--services", nargs="+", choices=metered, default=metered)

    sub = command(commands.run_withdraw, files, target, layout, report)
    sub.add_argument("service", choices=metered)
    sub.add_argument("month", type=_month)

    sub = command(commands.run_compact, target, report)
    sub.add_argument("table", help="partitioned table to compact")
    sub.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    sub = command(commands.run_chain, files, target, report)
    sub.set_defaults(by_day=False)
    sub.add_argument("first", type=_month)
    sub.add_argument("last", type=_month)
    sub.add_argument("--zones", required=True, help="CSV file of the zone list")

    sub = command(commands.run_watch, files, target, layout, resumable)
    sub.set_defaults(starting=EARLIEST, keep_open=False)
    sub.add_argument("--services", nargs="+", choices=metered, default=metered)

    sub = command(commands.run_land, files, target, report)
    sub.add_argument(
        "--services", nargs="+", choices=list(SERVICES), default=list(SERVICES)
    )
    sub.add_argument(
        "--months", nargs="+", type=_month, help="default: all that have a file"
    )

    sub = command(commands.run_import, source, target)
    sub.add_argument("years", nargs="+", type=int)

    sub = command(commands.run_register, target)
    sub.add_argument("folder", help="folder of Parquet files")
    sub.add_argument("--table", required=True, help="table to create")

    sub = command(commands.run_external, files, target)
    sub.add_argument("service", choices=list(SERVICES))
    sub.add_argument("--table", required=True, help="view to create or replace")
    sub.add_argument(
        "--strict", action="store_true", help="let a bad line fail every query"
    )

    command(commands.run_catalog, files, target)
    command(commands.run_validate, files, report)

    sub = command(commands.run_infer, files, target)
    sub.add_argument("service", choices=list(SERVICES))
    sub.add_argument("--times", nargs="+", default=[], help="columns to read as times")
    sub.add_argument("--table", required=True, help="table to create or replace")

    sub = command(commands.run_arrays, target)
    sub.add_argument(
        "pages", help="JSON file, or folder of them, with one array per file"
    )
    sub.add_argument("--table", required=True, help="table to create or replace")

    sub = command(commands.run_convert, report)
    sub.add_argument("source", help="CSV file, or folder of them, with a header")
    sub.add_argument("--times", nargs="+", default=[], help="columns to read as times")

    sub = command(commands.run_layout, target)
    sub.add_argument("source", help="table to read, with its database")
    sub.add_argument("--time", required=True, help="time column to partition by")
    sub.add_argument(
        "--day", required=True, help="name for the column that holds its day"
    )
    sub.add_argument(
        "--cluster-by", nargs="+", default=[], help="columns to sort each file by"
    )
    sub.add_argument("--table", required=True, help="table to create or replace")

    sub = command(commands.run_audit, files, report)
    sub.add_argument("audit", choices=list(commands.FILE_AUDITS))
    sub.add_argument(
        "--expect", nargs="+", type=_total, metavar="SERVICE=ROWS", default=[]
    )

    sub = command(commands.run_build, source, target, report)
    sub.add_argument(
        "--zones", help="CSV file of the zone list; default: the raw zone_lookup"
    )
    sub.add_argument(
        "--trial-rows", type=int, help="stage only this many green and yellow trips"
    )
    sub.add_argument(
        "--no-enforce",
        dest="enforce",
        action="store_false",
        help="build past checks in error",
    )

    sub = command(commands.run_check, report)
    sub.add_argument(
        "--database", required=True, help="catalog database that holds the models"
    )

    sub = command(commands.run_refresh, source, target, report)
    sub.add_argument("month", type=_month)

    sub = command(commands.run_copy, files)
    sub.add_argument("service", choices=list(SERVICES))
    sub.add_argument(
        "--table", required=True, help=f"table of the database in {URL_CONFIG_KEY}"
    )

    sub = command(commands.run_repartition, report)
    sub.add_argument("source", help="Parquet file or folder")
    sub.add_argument("target", help="new folder to write to")
    sub.add_argument("--count", type=int, default=4, help="how many files to write")

    sub = command(commands.run_products, report)
    sub.add_argument(
        "pages", help="JSON file, or folder of them, with one page per file"
    )
    sub.add_argument(
        "--fields", nargs="+", help="list these fields instead of the mean prices"
    )

    sub = command(commands.run_publish, files, topic)
    sub.add_argument("month", type=_month)
    sub.add_argument(
        "--clean", action="store_true", help="send seven typed fields with defaults"
    )

    sub = command(commands.run_stream, topic, target, resumable, tunable)
    sub.add_argument("job", choices=list(commands.STREAM_JOBS))
    sub.add_argument("--starting", choices=[EARLIEST, LATEST], default=EARLIEST)
    sub.add_argument(
        "--period", choices=list(PERIOD_WIDTHS), default="day", help="of keyed tables"
    )
    sub.add_argument(
        "--keep-open", action="store_true", help="leave a backlog's windows open"
    )
    sub.add_argument("--table", required=True, help="table to write to")
    sub.add_argument(
        "--jdbc", action="store_true", help=f"write to the database in {URL_CONFIG_KEY}"
    )

    sub = command(commands.run_query, tunable, report)
    sub.add_argument(
        "name", type=_named_query, help="such as models.monthly_zone_revenue"
    )
    sub.add_argument("--data", required=True, help="data set folder")

    named.add_parser("list", help="List the queries.")
    return parser

"""Command-line interface. Exits with status 1 if a check fails or a source is stale."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lodgemart.functions.dates import ALL_DATES, DateRange
from lodgemart.models.catalog import FCT_BOOKINGS
from lodgemart.models.dimensions import CALENDAR
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.incremental import LOOKBACK
from lodgemart.plans import maintenance
from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build_from
from lodgemart.plans.delivery import (
    deliver_marts,
    extract_sources,
    merge_fact_in_database,
)
from lodgemart.plans.results import BuildFailed, BuildResult
from lodgemart.plans.snapshots import (
    BOOKING_SNAPSHOT,
    PROPERTY_SNAPSHOT,
    StaleCaptureError,
)
from lodgemart.quality.diagnostics import check_freshness
from lodgemart.quality.inspection import validate_sources
from lodgemart.queries import QUERIES
from lodgemart.reports.analyst import ANALYST_QUERIES, query_marts, run_standard_reports
from lodgemart.session import start_session
from lodgemart.sources import landing, schemas
from lodgemart.sources.database import BrokenKey, Database, IncompleteLoad
from lodgemart.sources.tables import (
    Sources,
    with_captured_at,
    read_listings,
    read_source,
    stream_feed,
    stream_source,
)
from lodgemart.sources.warehouse import (
    ConcurrentModificationError,
    TableNotFoundError,
    Warehouse,
)
from lodgemart.streaming import intake, live_tables, monitors

MAX_DISPLAY_ROWS = 50
LOCATION_HELP = {
    "sources": "folder with one <table>.parquet per source",
    "warehouse": "root folder of the warehouse",
    "path": "file or folder to read",
}
SNAPSHOTS = {
    "properties": (PROPERTY_SNAPSHOT, schemas.PROPERTIES),
    "bookings": (BOOKING_SNAPSHOT, schemas.BOOKINGS),
}
PRICED_FEED_JOBS = {
    "validate": intake.validate_messages,
    "booking-fact": live_tables.upsert_booking_fact,
    "revenue": live_tables.track_channel_revenue,
}
FEED_JOBS = {
    "activity": monitors.count_channel_activity,
    "cancellations": monitors.watch_cancellations,
    "silences": monitors.watch_silences,
    "requests": monitors.watch_requests,
}
KEYED_TABLES = (
    FCT_BOOKINGS,
    maintenance.STORED_SPANS,
    maintenance.STORED_NIGHTS,
    live_tables.REVENUE_LEDGER,
    live_tables.STAY_LEDGER,
    live_tables.LIVE_NIGHTS,
    monitors.CANCELLATION_WINDOWS,
    monitors.REQUESTS,
)
# Releases don't record file sort order, so these tables are compacted using their own definitions.
SORTED_LOGS = (monitors.CANCELLATIONS, monitors.REQUEST_EVENTS)

_TIMESTAMP_ARG = {"type": datetime.fromisoformat, "required": True, "metavar": "TIME"}
_DATE_RANGE_ARG = {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")}
_OCCUPANCY_WINDOW_ARG = {
    **_DATE_RANGE_ARG,
    "default": astuple(ALL_DATES),
    "help": "the days of the calendar for which occupancy is kept",
}


class DataQualityError(RuntimeError):
    """Raised when a command completes but the data fails a quality or freshness check."""


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build or update the star schema from a folder of sources."""
    warehouse = Warehouse(spark, args.warehouse)
    _report_build_result(
        build_from(
            _load_sources(warehouse, args), warehouse, _parse_build_options(args)
        ),
        args,
    )


def _load_sources(warehouse: Warehouse, args: Namespace) -> Sources:
    spark, source_dir = warehouse.spark, args.sources
    bookings = landing.read_landed_bookings(warehouse) if args.landed else None
    capture = (
        with_captured_at(read_listings(spark, source_dir), args.captured_at)
        if args.captured_at
        else None
    )
    return Sources.today(
        spark,
        source_dir,
        landing.read_stored_fee_rates(warehouse),
        bookings=bookings,
        captures=capture,
    )


def _report_build_result(result: BuildResult, args: Namespace) -> None:
    _write_or_show(result.report(), args)
    if result.clipped_stays:
        print(
            f"the daily fact leaves out nights of {result.clipped_stays} stays",
            file=sys.stderr,
        )


def _build_database(spark: SparkSession, args: Namespace) -> None:
    """Build from the raw schema of the database at LODGEMART_JDBC_URL, and write the marts back to it."""
    database = Database.from_environment()
    warehouse = Warehouse(spark, args.warehouse)
    result = build_from(
        extract_sources(database, warehouse, args.captured_at),
        warehouse,
        _parse_build_options(args),
    )
    deliver_marts(warehouse, database)
    _report_build_result(result, args)


def _merge_database(spark: SparkSession, args: Namespace) -> None:
    """Merge recently changed bookings into the database's fact table, and replace its dimension tables."""
    database = Database.from_environment()
    warehouse = Warehouse(spark, args.warehouse)
    sources = extract_sources(
        database, warehouse, args.captured_at, copy_bookings=False
    )
    lookback = timedelta(days=args.lookback_days)
    merge_fact_in_database(
        database, sources, warehouse, lookback=lookback, full_refresh=args.full_refresh
    )


def _fold(spark: SparkSession, args: Namespace) -> None:
    """Compact merged changes into their base tables and compact appended files to speed up reads."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in KEYED_TABLES:
        table.fold(warehouse)
    for table in (*SORTED_LOGS, *warehouse.tables()):
        maintenance.compact(warehouse, table)


def _drift(spark: SparkSession, args: Namespace) -> None:
    """Build with a full refresh, and list the bookings that it corrects."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        maintenance.refresh_booking_fact(
            _load_sources(warehouse, args), warehouse, _parse_build_options(args)
        ),
        args,
    )


def _rekey(spark: SparkSession, args: Namespace) -> None:
    """Repair the booking fact's guest and property foreign keys after the dimensions have changed."""
    bookings = read_source(spark, args.sources, "raw_bookings")
    _write_or_show(
        maintenance.rekey_booking_fact(Warehouse(spark, args.warehouse), bookings), args
    )


def _nights(spark: SparkSession, args: Namespace) -> None:
    """Store the occupied nights; on later runs, update them and list what changed."""
    warehouse = Warehouse(spark, args.warehouse)
    bookings = stage_bookings(read_source(spark, args.sources, "raw_bookings"))
    if maintenance.STORED_NIGHTS.base in warehouse:
        _write_or_show(
            maintenance.refresh_nights(warehouse, bookings, _get_occupancy_range(args)),
            args,
        )
    else:
        maintenance.store_nights(warehouse, bookings, _get_occupancy_range(args))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run all data quality checks on the sources without modifying a warehouse."""
    validation = validate_sources(
        Sources.today(spark, args.sources),
        _get_occupancy_range(args),
        DateRange(*args.calendar),
    )
    _write_or_show(validation.report.orderBy("passed", "relation", "column_name"), args)
    if not validation.passed:
        raise DataQualityError("some checks failed")


def _freshness(spark: SparkSession, args: Namespace) -> None:
    """Report whether the booking source is fresh, late or stale."""
    freshness = check_freshness(
        read_source(spark, args.sources, "raw_bookings"), "updated_at", [args.as_of]
    )
    _write_or_show(freshness, args)
    if freshness.first().status == "error":
        raise DataQualityError("the booking source is stale")


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Load fee rates from CSV for use by later builds and streaming jobs."""
    _write_or_show(
        landing.load_fee_rates(Warehouse(spark, args.warehouse), args.path), args
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Load the numbered lines of booking exports into the typed raw table that `build --landed` reads."""
    lines = read_source(spark, args.sources, "booking_export_lines")
    _write_or_show(landing.land_bookings(Warehouse(spark, args.warehouse), lines), args)


def _land_files(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV booking files into the typed raw table that `build --landed` reads."""
    _write_or_show(
        landing.land_booking_files(Warehouse(spark, args.warehouse), args.path), args
    )


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet snapshot of a source to its history table."""
    snapshot, schema = SNAPSHOTS[args.of]
    source_df = spark.read.schema(schema).parquet(args.path)
    _write_or_show(
        snapshot.take(Warehouse(spark, args.warehouse), source_df, args.captured_at),
        args,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "captures":
        job = intake.record_captures(
            stream_source(spark, args.sources, "property_captures"), warehouse
        )
    elif args.job == "nights":
        job = live_tables.track_occupied_nights(
            stream_feed(spark, args.sources), warehouse, _get_occupancy_range(args)
        )
    elif args.job in FEED_JOBS:
        job = FEED_JOBS[args.job](stream_feed(spark, args.sources), warehouse)
    else:
        fee_rates = landing.read_stored_fee_rates(warehouse) or read_source(
            spark, args.sources, "channel_fee_rates"
        )
        job = PRICED_FEED_JOBS[args.job](
            stream_feed(spark, args.sources), warehouse, fee_rates
        )
    job.start(args.every).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run ad hoc SQL or a predefined analyst query against the published marts."""
    parameters = dict(parameter.split("=", 1) for parameter in args.set)
    _write_or_show(
        query_marts(
            Warehouse(spark, args.warehouse),
            ANALYST_QUERIES.get(args.text, args.text),
            **parameters,
        ),
        args,
    )


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Run the three standard reports against the published marts."""
    _write_or_show(run_standard_reports(spark, args.warehouse), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Compute one model, check or report directly from the sources."""
    _write_or_show(QUERIES[args.name](spark, args.sources), args)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the files and folders no longer referenced by any published table."""
    print(*Warehouse(spark, args.warehouse).unused_paths(), sep="\n")


def _add_merge_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--full-refresh", action="store_true", help="reload the booking fact"
    )
    parser.add_argument(
        "--lookback-days", type=float, default=LOOKBACK.days, metavar="DAYS"
    )


def _add_date_range_options(parser: ArgumentParser) -> None:
    parser.add_argument("--occupancy-window", **_OCCUPANCY_WINDOW_ARG)
    parser.add_argument(
        "--calendar",
        default=astuple(CALENDAR),
        help="the days of dim_date",
        **_DATE_RANGE_ARG,
    )


def _get_occupancy_range(args: Namespace) -> DateRange:
    return DateRange(*args.occupancy_window) & DateRange(*args.calendar)


def _add_build_options(parser: ArgumentParser) -> None:
    _add_merge_options(parser)
    _add_date_range_options(parser)
    parser.add_argument(
        "--policy",
        type=DataQualityPolicy,
        choices=list(DataQualityPolicy),
        default=DataQualityPolicy.STRICT,
        help="for dirty rows",
    )
    parser.add_argument(
        "--only",
        nargs="+",
        default=(),
        metavar="RELATION",
        help="just these and their parents",
    )


def _parse_build_options(args: Namespace) -> BuildOptions:
    return BuildOptions(
        policy=args.policy,
        full_refresh=args.full_refresh,
        lookback=timedelta(days=args.lookback_days),
        occupancy_window=DateRange(*args.occupancy_window),
        calendar=DateRange(*args.calendar),
        only=args.only,
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _create_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lodgemart", description="A dimensional warehouse for short-term rentals."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *locations: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(location, help=LOCATION_HELP[location])
        if handler not in (_merge_database, _fold, _stream, _unused):
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )
        return subparser

    for name, handler in (("build", _build), ("drift", _drift)):
        build_parser = add_command(name, handler, "sources", "warehouse")
        build_parser.add_argument(
            "--landed",
            action="store_true",
            help="take the landed bookings as the source",
        )
        build_parser.add_argument(
            "--captured-at",
            help="capture raw_properties",
            **_TIMESTAMP_ARG | {"required": False},
        )
        _add_build_options(build_parser)
    build_db_parser = add_command("build-database", _build_database, "warehouse")
    merge_db_parser = add_command("merge-database", _merge_database, "warehouse")
    for db_parser in (build_db_parser, merge_db_parser):
        db_parser.add_argument("--captured-at", **_TIMESTAMP_ARG)
    _add_build_options(build_db_parser)
    _add_merge_options(merge_db_parser)
    add_command("fold", _fold, "warehouse")
    add_command("rekey", _rekey, "sources", "warehouse")
    _add_date_range_options(add_command("nights", _nights, "sources", "warehouse"))
    _add_date_range_options(add_command("check", _check, "sources"))
    add_command("freshness", _freshness, "sources").add_argument(
        "--as-of", **_TIMESTAMP_ARG
    )
    add_command("seed", _seed, "path", "warehouse")
    add_command("land", _land, "sources", "warehouse")
    add_command("land-files", _land_files, "path", "warehouse")
    snapshot_parser = add_command("snapshot", _snapshot, "path", "warehouse")
    snapshot_parser.add_argument("--of", choices=SNAPSHOTS, default="properties")
    snapshot_parser.add_argument("--captured-at", **_TIMESTAMP_ARG)
    stream_parser = add_command("stream", _stream, "sources", "warehouse")
    stream_parser.add_argument(
        "job", choices=["captures", "nights", *PRICED_FEED_JOBS, *FEED_JOBS]
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help='such as "5 minutes"'
    )
    _add_date_range_options(stream_parser)
    add_command("reports", _reports, "warehouse")
    sql_parser = add_command("sql", _sql, "warehouse")
    sql_parser.add_argument(
        "text", help=f"SQL, or one of: {', '.join(ANALYST_QUERIES)}"
    )
    sql_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="fill a :NAME marker",
    )
    query_parser = add_command("query", _query, "sources")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    add_command("unused", _unused, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _create_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or start_session(), args)
    except (
        BrokenKey,
        BuildFailed,
        ConcurrentModificationError,
        IncompleteLoad,
        TableNotFoundError,
        StaleCaptureError,
        DataQualityError,
    ) as error:
        if isinstance(error, BuildFailed):
            _write_or_show(error.result.report(), args)
        print(error, file=sys.stderr)
        return 1
    return 0

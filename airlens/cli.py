"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from airlens.jobs import catalog, database_load, end_to_end, ingest, publish, upkeep
from airlens.jobs.load import Load, LoadRefused
from airlens.jobs.reporting import log
from airlens.operators import pull, stations
from airlens.plans import (
    ingestion,
    loading,
    maintenance,
    models,
    quality,
    reports,
    streams,
    trends,
)
from airlens.schemas import FAULT_REVIEWS, POLLUTANT_THRESHOLDS
from airlens.session import build_session
from airlens.sources.database import Database
from airlens.sources.folders import Folder
from airlens.sources.landing import Landing, stream_day_responses
from airlens.sources.literals import literal_rows
from airlens.sources.staging import scan_staged_lines, stream_staged_lines
from airlens.sources.versioned import list_obsolete_folders
from airlens.sources.views import register_lookups, register_views
from airlens.sources.warehouse import Warehouse
from airlens.standards import (
    CORE_PARAMETERS,
    LIMIT_UNIT,
    LOOKBACK_DAYS,
    MICRO_BATCH_BYTES,
    TARGET_CITIES,
    PullScope,
)
from airlens.streaming.loading import WarehouseLoader
from airlens.streaming.readings import (
    BreachAlerter,
    CityScoreUpdater,
    StationActivityTracker,
)
from airlens.streaming.replies import (
    LatestReadingsUpdater,
    ReadingIngest,
    RequestHealthTracker,
)
from airlens.streaming.runner import stream_measurements

QUERIES = {
    name: function
    for module in (
        ingestion,
        loading,
        maintenance,
        reports,
        trends,
        quality,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and "data_dir" in inspect.signature(function).parameters
}

_FOLDER_HELP = {
    "landing": "folder of the landed replies and the saved catalog",
    "staging": "folder of the staging CSV, or one CSV file to read",
    "warehouse": "folder of the warehouse",
    "reports": "folder for quarantined input and other findings",
    "runs": "folder that gets one subfolder per run date and scope",
    "reviews": "Parquet table of analysts' verdicts on readings",
    "inbox": "folder in which new files arrive",
    "output": "folder for the results",
    "tables": "folder of a warehouse or of a stream's output",
}
_OPTIONS = {
    **{
        name: {"required": True, "metavar": "FOLDER", "help": text}
        for name, text in _FOLDER_HELP.items()
    },
    "database": {
        "default": "air_quality",
        "help": "name of the warehouse in SQL (default: %(default)s)",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "last date of the lookback (default: today in UTC)",
    },
    "lookback_days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days before it (default: %(default)s)",
    },
    "cities": {"nargs": "+", "default": TARGET_CITIES, "help": "cities to pull"},
    "parameters": {
        "nargs": "+",
        "default": CORE_PARAMETERS,
        "help": "pollutants to pull",
    },
    "search": {
        "default": "delhi",
        "help": "text in a station's name or locality (default: %(default)s)",
    },
    "load_id": {
        "required": True,
        "help": "name of this load; repeat it to finish a load that stopped",
    },
    "merge": {
        "action": "store_true",
        "help": "replace overlapping data instead of refusing known stations",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "batch_bytes": {
        "type": int,
        "default": MICRO_BATCH_BYTES,
        "help": "input per micro-batch (default: %(default)s)",
    },
    "numbered": {
        "action": "store_true",
        "help": "each record starts with its line_no, so files may come in any order",
    },
    "limit": {
        "nargs": 3,
        "action": "append",
        "required": True,
        "metavar": ("POLLUTANT", "WHO", "NATIONAL"),
        "help": f"a pollutant's limits in {LIMIT_UNIT}, or 'none'; may be repeated",
    },
}
_DATA_HELP = (
    "folder with landing/, staging/ and warehouse/, or with each table as NAME.parquet"
)
_SCOPE_OPTIONS = ("run_date", "lookback_days", "cities", "parameters")
_STREAM_OPTIONS = ("interval", "batch_bytes")
_WAREHOUSE_OPTIONS = ("warehouse", "database")
_QUERY_OPTIONS = {
    "city": {},
    "parameter": {},
    "text": {},
    "dates": {"nargs": "+", "type": date.fromisoformat},
    "cutoff": {"type": date.fromisoformat},
}

_Command = Callable[[argparse.Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _build_scope(args: argparse.Namespace) -> PullScope:
    scope_options = {
        name: getattr(args, name) for name in _SCOPE_OPTIONS if name in args
    }
    return PullScope(
        **{**scope_options, "run_date": args.run_date or datetime.now(UTC).date()}
    )


def _warehouse(args: argparse.Namespace, must_exist: bool = True) -> Warehouse:
    if must_exist and not args.warehouse.exists():
        raise SystemExit(f"there is no warehouse in {args.warehouse.path}")
    warehouse = Warehouse(args.warehouse, args.database)
    warehouse.create_tables()
    return warehouse


@_register_command("refresh-catalog", "landing", "reports")
def _refresh_catalog(args: argparse.Namespace) -> DataFrame:
    """Rebuild the catalog from the landed station listing and show the cities with the most stations."""
    landing = Landing(args.landing)
    catalog_df = catalog.refresh_station_catalog(
        landing.station_responses, landing.catalog_folder, args.reports
    )
    return stations.top_cities_by_stations(stations.city_station_summary(catalog_df))


@_register_command(
    "trial-pull", "landing", "reports", "search", "run_date", "lookback_days"
)
def _trial_pull(args: argparse.Namespace) -> None:
    """Dry-run the pull on three stations without writing to staging."""
    ingest.trial_pull(
        Landing(args.landing), args.reports, _build_scope(args), args.search
    )


@_register_command("ingest", "landing", "staging", "reports", *_SCOPE_OPTIONS)
def _ingest(args: argparse.Namespace) -> None:
    """Start or resume ingestion of landed API responses into the staging CSV."""
    ingest.ingest_readings(
        Landing(args.landing), args.staging, args.reports, _build_scope(args)
    )
    ingest.profile_staging(args.staging, args.reports)


@_register_command("load", "staging", *_WAREHOUSE_OPTIONS, "load_id", "merge")
def _load(args: argparse.Namespace) -> None:
    """Load the staging CSV into the warehouse, creating the warehouse if needed."""
    load = Load(
        scan_staged_lines(args.staging),
        _warehouse(args, must_exist=False),
        args.load_id,
    )
    load.run(merge=args.merge)
    load.report()


@_register_command("load-database", "staging", "reports")
def _load_database(args: argparse.Namespace) -> None:
    """Load the staging CSV into the relational database at AIRLENS_JDBC_URL."""
    database = Database.from_environment(args.spark)
    database_load.load_database(scan_staged_lines(args.staging), database, args.reports)


@_register_command(
    "run", "landing", "runs", *_WAREHOUSE_OPTIONS, *_SCOPE_OPTIONS, "merge"
)
def _run(args: argparse.Namespace) -> DataFrame:
    """Ingest, load and publish the views in one restartable run, and show the city ranking."""
    warehouse = Warehouse(args.warehouse, args.database)
    return end_to_end.run_pipeline(
        Landing(args.landing), args.runs, warehouse, _build_scope(args), args.merge
    )


@_register_command(
    "roll-forward", "landing", "runs", *_WAREHOUSE_OPTIONS, *_SCOPE_OPTIONS
)
def _roll_forward(args: argparse.Namespace) -> None:
    """Incrementally update an existing warehouse: ingest, merge, archive, and refresh the daily means and views."""
    counts = end_to_end.run_incremental_update(
        Landing(args.landing), args.runs, _warehouse(args), _build_scope(args)
    )
    log.info("readings: %s", counts)


@_register_command("set-limits", *_WAREHOUSE_OPTIONS, "limit")
def _set_limits(args: argparse.Namespace) -> DataFrame:
    """Atomically upsert pollutant limits and show all limits."""
    rows = [
        (
            name,
            *(None if limit == "none" else Decimal(limit) for limit in limits),
            LIMIT_UNIT,
        )
        for name, *limits in args.limit
    ]
    warehouse = _warehouse(args)
    upkeep.upsert_limits(
        warehouse,
        literal_rows(args.spark, POLLUTANT_THRESHOLDS, rows),
        datetime.now(UTC).isoformat(),
    )
    return warehouse.thresholds.read().orderBy("parameter")


@_register_command("retract", *_WAREHOUSE_OPTIONS, "reviews")
def _retract(args: argparse.Namespace) -> None:
    """Remove readings that analysts confirmed as sensor faults from the warehouse."""
    upkeep.retract_faulty_readings(
        _warehouse(args),
        args.spark.read.schema(FAULT_REVIEWS).parquet(args.reviews.path),
    )


@_register_command("refresh-daily", "staging", *_WAREHOUSE_OPTIONS, "load_id")
def _refresh_daily(args: argparse.Namespace) -> None:
    """Append staged readings for known stations and refresh the stored daily means."""
    upkeep.append_and_refresh(
        scan_staged_lines(args.staging), _warehouse(args), args.load_id
    )


@_register_command("expire", *_WAREHOUSE_OPTIONS, "run_date", "lookback_days")
def _expire(args: argparse.Namespace) -> None:
    """Archive readings older than the lookback window."""
    upkeep.archive_old_readings(
        _warehouse(args), _build_scope(args).run_date, args.lookback_days
    )


@_register_command("compact", *_WAREHOUSE_OPTIONS)
def _compact(args: argparse.Namespace) -> None:
    """Compact the small files left by repeated loads."""
    warehouse = _warehouse(args)
    warehouse.locations.compact()
    warehouse.measurements.compact()


@_register_command("list-retired", "tables")
def _list_retired(args: argparse.Namespace) -> None:
    """List folders that contain only superseded rows and can be deleted."""
    for name in args.tables.names():
        for path in list_obsolete_folders(args.tables / name):
            print(path)


@_register_command("publish", *_WAREHOUSE_OPTIONS, "output")
def _publish(args: argparse.Namespace) -> None:
    """Publish the six report views and the two lookups, and write the report and dashboard extracts."""
    warehouse = _warehouse(args)
    register_views(args.spark, args.database)
    register_lookups(args.spark, args.database)
    tables = (
        warehouse.measurements.read(),
        warehouse.locations.read(),
        warehouse.thresholds.read(),
    )
    publish.write_report_extracts(*tables, args.output / "reports")
    publish.write_dashboard_extracts(*tables, args.output / "dashboard")


@_register_command(
    "stream-ingest", "landing", "output", "cities", "parameters", *_STREAM_OPTIONS
)
def _stream_ingest(args: argparse.Namespace) -> None:
    """Append flattened readings as daily responses arrive."""
    landing = Landing(args.landing)
    targets = stations.target_stations(landing.station_catalog, args.cities)
    job = ReadingIngest(
        args.output,
        pull.select_target_sensors(targets, landing.sensor_listings, args.parameters),
    )
    job.start(
        stream_day_responses(landing.days_folder, args.batch_bytes), args.interval
    ).awaitTermination()


@_register_command("stream-latest", "landing", "output", *_STREAM_OPTIONS)
def _stream_latest(args: argparse.Namespace) -> None:
    """Maintain the latest value per sensor and day as daily responses arrive."""
    responses = stream_day_responses(
        Landing(args.landing).days_folder, args.batch_bytes
    )
    LatestReadingsUpdater(args.output).start(
        responses, args.interval
    ).awaitTermination()


@_register_command("stream-health", "landing", "output", *_STREAM_OPTIONS)
def _stream_health(args: argparse.Namespace) -> None:
    """Maintain hourly counts of successful, rate-limited and failed requests."""
    responses = stream_day_responses(
        Landing(args.landing).days_folder, args.batch_bytes
    )
    RequestHealthTracker(args.output).start(responses, args.interval).awaitTermination()


@_register_command(
    "stream-load", "inbox", "numbered", *_WAREHOUSE_OPTIONS, "output", *_STREAM_OPTIONS
)
def _stream_load(args: argparse.Namespace) -> None:
    """Load staging files into the warehouse as they arrive."""
    job = WarehouseLoader(args.output, _warehouse(args, must_exist=False))
    job.start(
        stream_staged_lines(args.inbox, args.numbered, args.batch_bytes), args.interval
    ).awaitTermination()


@_register_command(
    "stream-scores", "inbox", *_WAREHOUSE_OPTIONS, "output", *_STREAM_OPTIONS
)
def _stream_scores(args: argparse.Namespace) -> None:
    """Update daily city scores as Parquet files of readings arrive."""
    warehouse = _warehouse(args)
    job = CityScoreUpdater(
        args.output, warehouse.locations.read(), warehouse.thresholds.read()
    )
    job.start(
        stream_measurements(args.inbox, args.batch_bytes), args.interval
    ).awaitTermination()


@_register_command(
    "stream-alerts", "inbox", *_WAREHOUSE_OPTIONS, "output", *_STREAM_OPTIONS
)
def _stream_alerts(args: argparse.Namespace) -> None:
    """Raise an alert when a station exceeds the national standard for three consecutive days."""
    warehouse = _warehouse(args)
    job = BreachAlerter(
        args.output, warehouse.locations.read(), warehouse.thresholds.read()
    )
    job.start(
        stream_measurements(args.inbox, args.batch_bytes), args.interval
    ).awaitTermination()


@_register_command(
    "stream-silence", "inbox", *_WAREHOUSE_OPTIONS, "output", *_STREAM_OPTIONS
)
def _stream_silence(args: argparse.Namespace) -> DataFrame:
    """Track when each station last reported, and show those that are not active."""
    locations = _warehouse(args).locations.read()
    job = StationActivityTracker(args.output)
    job.start(
        stream_measurements(args.inbox, args.batch_bytes), args.interval
    ).awaitTermination()
    return job.states(locations).filter("state <> 'active'")


@_register_command("sql", *_WAREHOUSE_OPTIONS)
def _sql(args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement against the warehouse's tables, report views and lookups."""
    _warehouse(args)
    register_views(args.spark, args.database)
    register_lookups(args.spark, args.database)
    args.spark.catalog.setCurrentDatabase(args.database)
    return args.spark.sql(args.statement)


@_register_command("query")
def _query(args: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    options = {name: getattr(args, name) for name in _QUERY_OPTIONS if name in args}
    if "run_date" in args:
        options["scope"] = _build_scope(args)
    return QUERIES[args.name](args.spark, args.data, **options)


def _add_options(parser: argparse.ArgumentParser, names: Sequence[str]) -> None:
    for name in names:
        parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder instead",
    )


def _add_query(parser: argparse.ArgumentParser, query: Callable) -> None:
    parser.add_argument("--data", required=True, metavar="FOLDER", help=_DATA_HELP)
    for name, parameter in inspect.signature(query).parameters.items():
        if name in _QUERY_OPTIONS:
            parser.add_argument(
                f"--{name}", default=parameter.default, **_QUERY_OPTIONS[name]
            )
        elif name == "scope":
            _add_options(parser, _SCOPE_OPTIONS)
    _add_result_options(parser)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airlens", description="Air-quality jobs and reports on Spark."
    )
    parser.set_defaults(show=20, save=None)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        _add_options(
            commands.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            ),
            options,
        )

    commands.choices["sql"].add_argument("statement")
    _add_result_options(commands.choices["sql"])
    queries = commands.choices["query"].add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in QUERIES.items():
        _add_query(
            queries.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            ),
            query,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or in a new one if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    args.spark = spark or build_session()
    for name in _FOLDER_HELP.keys() & vars(args).keys():
        setattr(args, name, Folder(args.spark, getattr(args, name)))

    try:
        result = _COMMANDS[args.command][0](args)
    except LoadRefused as exc:
        raise SystemExit(
            f"load refused: {exc}; use --merge to replace overlapping data"
        ) from exc
    except upkeep.EditRefused as exc:
        raise SystemExit(f"edit refused: {exc}") from exc
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)

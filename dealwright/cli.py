"""Command-line interface for running loads, reports, streams and SQL on a folder of tables."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from dealwright.catalog import QUERIES
from dealwright.functions.times import time_literal
from dealwright.operators.enrichment import ModelLoader
from dealwright.plans.changes import sync_and_refresh
from dealwright.plans.landing import land_records
from dealwright.plans.raw_zone import PageFiles, RawZone
from dealwright.plans.summaries import compute_load_totals
from dealwright.plans.sync import (
    FULL,
    INCREMENTAL,
    SyncSettings,
    run_sync,
    get_stored_pages,
)
from dealwright.reports.views import register_views
from dealwright.schemas import LOADABLE_TABLES, TABLES
from dealwright.session import build_session
from dealwright.sources.json_lines import read_page_lines
from dealwright.sources.warehouse import Warehouse
from dealwright.streaming import activities, pages
from dealwright.streaming.runner import StreamSettings, read_file_stream
from dealwright.text.sentiment import model_scorer

# Streaming job name -> (job function, table that defines the schema of its input files).
STREAMS = {
    "upsert_pages": (pages.upsert_pages, "api_pages"),
    "change_feed": (pages.append_new_versions, "api_pages"),
    "load_monitor": (pages.monitor_loads, "api_pages"),
    "deal_patterns": (activities.track_deal_patterns, "activities"),
    "silence_alerts": (activities.track_silences, "activities"),
    "weekly_manager_report": (activities.track_weekly_report, "activities"),
}

# Parameters that accept a user-supplied model. The named loader runs once per task and returns the model.
_MODEL_OPTIONS = {
    "scorer": "returns a function from a text to its sentiment, from -1 to 1",
    "speech_model": "returns a function from a recording's URL to its transcript",
    "load_model": "returns a function from a prompt to a language model's reply",
}

# The parameter that identifies each model in its cached responses. Defaults to the model's MODULE:FUNCTION.
_MODEL_NAMES = {"scorer": "model", "speech_model": "speech_name"}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load step failed and 2 for invalid arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealwright").setLevel(logging.INFO)
    try:
        warehouse = Warehouse(
            build_session(), options.folder, options.output, options.as_of
        )
        return options.command(warehouse, options) or 0
    except FileNotFoundError as error:
        parser.error(str(error))


def _run_sync(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Load landed pages into the warehouse."""
    settings = SyncSettings(
        **{field.name: getattr(options, field.name) for field in fields(SyncSettings)}
    )
    landed_pages = (
        PageFiles([options.pages], "json")
        if options.pages
        else get_stored_pages(warehouse, settings)
    )
    if options.fetched_after:
        landed_pages = landed_pages.read(warehouse.spark).filter(
            f"fetched_at > {time_literal(options.fetched_after)}"
        )
    if options.refresh_patterns:
        result, _ = sync_and_refresh(warehouse, settings, landed_pages)
    else:
        result = run_sync(warehouse, settings, landed_pages)
    compute_load_totals(warehouse, result).show()
    return 1 if result.errors else 0


def _run_land(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Split JSON Lines responses into one raw row per record."""
    land_records(
        read_page_lines(warehouse.spark, options.pages), warehouse.new_path("raw")
    )


def _run_rejects(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the failed pages and records with missing keys that were quarantined during loads."""
    _deliver(RawZone(warehouse).rejects(), options)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a batch job or report."""
    query = QUERIES[options.query]
    kwargs = {
        **vars(options),
        "spark": warehouse.spark,
        "output": warehouse.output,
        "as_of": warehouse.now(),
    }
    query_params = inspect.signature(query).parameters
    for option in _MODEL_OPTIONS:
        if kwargs.get(option):
            name, load_model = kwargs[option]
            kwargs[option] = (
                model_scorer(load_model) if option == "scorer" else load_model
            )
            if option in _MODEL_NAMES:
                kwargs[_MODEL_NAMES[option]] = kwargs.get(_MODEL_NAMES[option]) or name
    _deliver(
        query(**{name: kwargs[name] for name in query_params if name in kwargs}),
        options,
    )


def _run_sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Query the tables and analysis views in SQL."""
    register_views(warehouse)
    _deliver(warehouse.spark.sql(options.statement), options)


def _run_stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    job, table = STREAMS[options.job]
    source_df = read_file_stream(warehouse.spark, options.source, table, options.format)
    job(
        source_df, warehouse, StreamSettings(options.checkpoint, options.interval)
    ).awaitTermination()


def _run_compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact table changes into new snapshots, partitioning or bucketing large tables."""
    for table in options.tables:
        warehouse.compact(table)


def _deliver(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    sync = _add_command(commands, "sync", _run_sync)
    sync.add_argument("--mode", choices=(FULL, INCREMENTAL), default=INCREMENTAL)
    sync.add_argument(
        "--hours-back",
        type=_parse_positive_float,
        default=24,
        help="how far an incremental load looks back",
    )
    sync.add_argument(
        "--since-last-run",
        action="store_true",
        help="look back to each entity's last completed load",
    )
    sync.add_argument(
        "--only-new-pages",
        action="store_true",
        help="skip the pages that earlier runs have taken",
    )
    sync.add_argument(
        "--history",
        action="store_true",
        help="also keep each deal's successive versions",
    )
    sync.add_argument("--entities", nargs="+", choices=LOADABLE_TABLES)
    sync.add_argument(
        "--dictionaries", action=argparse.BooleanOptionalAction, default=True
    )
    sync.add_argument("--backfill", action=argparse.BooleanOptionalAction, default=True)
    sync.add_argument(
        "--refresh-patterns", action=argparse.BooleanOptionalAction, default=True
    )
    sync.add_argument(
        "--run-key",
        help="names the run; starting it again skips its completed entities",
    )
    sync.add_argument(
        "--pages", help="JSON Lines responses to load instead of the table api_pages"
    )
    sync.add_argument(
        "--fetched-after",
        type=_parse_timestamp,
        help="skip older pages without parsing their bodies",
    )

    _add_command(commands, "land", _run_land).add_argument(
        "--pages", required=True, help="JSON Lines responses"
    )
    _add_command(commands, "rejects", _run_rejects, returns_rows=True)

    queries = commands.add_parser("run", help=_run.__doc__).add_subparsers(
        required=True, dest="query", metavar="NAME"
    )
    for name, query in QUERIES.items():
        _add_query_options(
            _add_command(queries, name, _run, query.__doc__, returns_rows=True), query
        )

    _add_command(commands, "sql", _run_sql, returns_rows=True).add_argument("statement")

    stream = _add_command(commands, "stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    stream.add_argument("--format", choices=("parquet", "json"), default="parquet")
    stream.add_argument(
        "--checkpoint", required=True, help="a shared folder for this job's progress"
    )
    stream.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when all input is done'
    )

    keyed = [name for name, table in TABLES.items() if table.key]
    _add_command(commands, "compact", _run_compact).add_argument(
        "tables", nargs="+", choices=keyed, metavar="TABLE"
    )
    return parser


def _add_command(
    subparsers: argparse.Action,
    name: str,
    handler: Callable,
    summary: str | None = None,
    returns_rows: bool = False,
) -> argparse.ArgumentParser:
    summary = (summary or handler.__doc__).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(command=handler)
    parser.add_argument("--folder", required=True, help="the folder of tables")
    parser.add_argument(
        "--output", help="write here instead, and leave the folder untouched"
    )
    parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the present time; by default the real one, in UTC",
    )
    if returns_rows:
        parser.add_argument(
            "--save",
            help="write the whole result to this new folder instead of showing its top",
        )
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Expose the query's model parameters and parameters with scalar defaults as CLI options."""
    for name, parameter in inspect.signature(query).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name in _MODEL_OPTIONS:
            parser.add_argument(
                flag,
                type=_resolve_model_loader,
                metavar="MODULE:FUNCTION",
                help=_MODEL_OPTIONS[name],
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, (int, float, str, datetime)) and name != "as_of":
            arg_type = (
                _parse_timestamp if isinstance(default, datetime) else type(default)
            )
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def _resolve_model_loader(name: str) -> tuple[str, ModelLoader]:
    try:
        return name, pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive datetime, converting to UTC if it has an offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_positive_float(text: str) -> float:
    if not float(text) > 0:
        raise argparse.ArgumentTypeError("must be a positive number")
    return float(text)

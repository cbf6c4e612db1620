"""Run the warehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from flightloom.feeds import CSV_FEEDS, JSON_FEEDS
from flightloom.operators.deliveries import resent_files
from flightloom.operators.frames import union_all
from flightloom.operators.masking import ENGINEER_ROLE, READABLE_LAYERS
from flightloom.plans import load
from flightloom.plans.build import build_warehouse, check_star, refresh_warehouse
from flightloom.plans.catalog import Catalog
from flightloom.plans.dashboard import overview_tiles, refresh_dashboard
from flightloom.plans.diagnose import REPORTS
from flightloom.plans.enrich import LanguageModel, enrich
from flightloom.plans.publish import build_inventory, publish
from flightloom.plans.staging import get_flight_versions, rebuild_schedule_history
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import STAGED_TABLES
from flightloom.queries.registry import QUERIES, get_query_description
from flightloom.schema import DEFAULT_CALENDAR, Calendar
from flightloom.session import build_session
from flightloom.sources.csv_files import list_validation_errors
from flightloom.sources.landing import read_landing, stream_landing
from flightloom.sources.tables import LEXICON, read_table, stream_table
from flightloom.streaming.cycles import AVAILABLE_NOW, REFRESH_INTERVAL
from flightloom.streaming.service import follow

ROWS_SHOWN = 50

_CSV_FEEDS = {feed.table: feed for feed in CSV_FEEDS}
_JSON_FEEDS = {feed.table: feed for feed in JSON_FEEDS}


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.catalog_prefix)


def _read_deliveries(
    spark: SparkSession, args: Namespace, as_stream: bool = False
) -> dict[str, DataFrame]:
    """The CSV and the JSON deliveries from a landing folder or staged tables, if one is given."""
    if args.landing:
        read = stream_landing if as_stream else read_landing
        return {kind: read(spark, args.landing, kind) for kind in STAGED_TABLES}
    if args.staged:
        read = stream_table if as_stream else read_table
        return {
            kind: read(spark, args.staged, table)
            for kind, table in STAGED_TABLES.items()
        }
    return {}


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(ROWS_SHOWN, truncate=60)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Load new files, then rebuild the staging and curated layers."""
    warehouse = _warehouse(spark, args)
    if args.history:
        warehouse.attach_history(args.history)
    calendar = Calendar(args.calendar_start, args.calendar_days)
    print(
        build_warehouse(
            warehouse, _read_deliveries(spark, args), args.as_of, calendar
        ).asDict()
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load any new files, and take all newly loaded rows into the star, keeping its keys."""
    print(
        refresh_warehouse(
            _warehouse(spark, args), _read_deliveries(spark, args)
        ).asDict()
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream new files through every layer, and keep the audit log and the live tables current."""
    warehouse = _warehouse(spark, args)
    every = AVAILABLE_NOW if args.once else timedelta(seconds=args.seconds)
    follow(
        warehouse, _read_deliveries(spark, args, as_stream=True), args.as_of.year, every
    )


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Append a bulk export of any size to a raw table, all or nothing: CSV, or one JSON array."""
    raw = _warehouse(spark, args).raw
    if args.feed in _CSV_FEEDS:
        load.backfill(raw, args.path, _CSV_FEEDS[args.feed])
    elif not load.load_export(raw, args.path, _JSON_FEEDS[args.feed]):
        print(f"{args.path} is not one well-formed JSON array.")
        return 1
    return 0


def _reshred(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a JSON feed's typed raw table from its landed documents."""
    load.rebuild_typed_table(_warehouse(spark, args).raw, _JSON_FEEDS[args.feed])


def _history(spark: SparkSession, args: Namespace) -> None:
    """Store every version of each flight with the period in which it was in force."""
    warehouse = _warehouse(spark, args)
    rebuild_schedule_history(
        warehouse.schedule_history, get_flight_versions(warehouse.raw_feeds())
    )
    Catalog.register(warehouse)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run the grain and orphan checks. The exit code is 1 if either finds rows."""
    report = check_star(_warehouse(spark, args))
    print(report.asDict())
    return 0 if report.passed else 1


def _diagnose(spark: SparkSession, args: Namespace) -> None:
    """Report on what the warehouse's checks find, and on the rows that it rejects or loses."""
    _write_or_show(REPORTS[args.report](_warehouse(spark, args)), args.output)


def _faults(spark: SparkSession, args: Namespace) -> None:
    """List every fault in the delivered CSV files, for their senders to repair."""
    _write_or_show(
        list_validation_errors(_read_deliveries(spark, args)[load.CSV]), args.output
    )


def _resent(spark: SparkSession, args: Namespace) -> None:
    """List the delivered files that repeat an earlier one under a new name."""
    _write_or_show(
        resent_files(union_all(_read_deliveries(spark, args).values())), args.output
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store the dashboard's result sets and show its overview tiles."""
    warehouse = _warehouse(spark, args)
    target = warehouse.dashboard(args.role)
    star = warehouse.curated.snapshot().read
    lexicon = read_table(spark, args.data_dir, LEXICON)
    results = refresh_dashboard(target, star, warehouse.clean, lexicon, args.role)
    Catalog.register(warehouse)
    _write_or_show(overview_tiles(results))


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Ask a language model of yours about all alerts, delays, schedules and maintenance records."""
    warehouse = _warehouse(spark, args)
    model = LanguageModel(args.model, resolve_name(args.model), args.batch_size)
    _write_or_show(enrich(warehouse.replies, warehouse.clean, model), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the copy that a role may read."""
    warehouse = _warehouse(spark, args)
    copy = publish(warehouse, args.role)
    Catalog.register(warehouse)
    _write_or_show(build_inventory(copy, args.role))


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that only outdated tables or killed jobs refer to. Nothing is removed."""
    for folder in _warehouse(spark, args).unused_folders():
        print(folder)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the raw, stg and curated names, as their owner or under a role."""
    _write_or_show(
        Catalog.register(_warehouse(spark, args)).sql(args.text, args.role), args.output
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one named query straight on a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _build_delivery_parser(required: bool) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group(required=required)
    source.add_argument("--landing", help="folder with a subfolder of files per feed")
    source.add_argument(
        "--staged", help="data folder with the two tables of staged files"
    )
    return options


def _build_parser() -> ArgumentParser:
    located = ArgumentParser(add_help=False)
    located.add_argument("warehouse", help="the warehouse's folder")
    located.add_argument(
        "--catalog-prefix", default="", help="goes before the layer names"
    )

    delivered = _build_delivery_parser(required=True)
    maybe_delivered = _build_delivery_parser(required=False)

    dated = ArgumentParser(add_help=False)
    dated.add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now())

    written = ArgumentParser(add_help=False)
    written.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )

    parser = ArgumentParser("flightloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added

    build = command(_build, located, maybe_delivered, dated)
    build.add_argument(
        "--history", help="data folder whose feed tables the raw layer starts from"
    )
    build.add_argument(
        "--calendar-start", type=date.fromisoformat, default=DEFAULT_CALENDAR.start
    )
    build.add_argument("--calendar-days", type=int, default=DEFAULT_CALENDAR.days)

    command(_refresh, located, maybe_delivered)

    stream = command(_follow, located, delivered, dated)
    stream.add_argument(
        "--seconds", type=float, default=REFRESH_INTERVAL.total_seconds()
    )
    stream.add_argument("--once", action="store_true", help="stop after catching up")

    backfill = command(_backfill, located)
    backfill.add_argument("feed", choices=_CSV_FEEDS | _JSON_FEEDS)
    backfill.add_argument("path", help="a file, or for CSV also a folder or a pattern")

    command(_reshred, located).add_argument("feed", choices=_JSON_FEEDS)
    command(_history, located)
    command(_check, located)
    command(_unused, located)
    command(_diagnose, located, written).add_argument("report", choices=REPORTS)
    command(_faults, delivered, written)
    command(_resent, delivered, written)

    dashboard = command(_dashboard, located)
    dashboard.add_argument("data_dir", help="data folder with the lexicon")
    dashboard.add_argument(
        "--role", choices=READABLE_LAYERS, default=ENGINEER_ROLE, help="its viewers"
    )

    asked = command(_enrich, located, written)
    asked.add_argument("model", help="module:function that loads the model")
    asked.add_argument("--batch-size", type=int, default=LanguageModel.batch_size)

    command(_publish, located).add_argument("role", choices=READABLE_LAYERS)

    statement = command(_sql, located, written)
    statement.add_argument("text")
    statement.add_argument(
        "--role", help="refuse what it may not read, and mask crew ids for it"
    )

    query = command(_query, written)
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:29}{get_query_description(name)}" for name in QUERIES
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the names below"
    )
    query.add_argument("data_dir")
    return parser


def _configure_logging(spark: SparkSession) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    # This logger prints a harmless stack trace whenever files are read through a glob pattern.
    noisy = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        noisy, "ERROR"
    )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit code."""
    args = _build_parser().parse_args(arguments)
    spark = build_session()
    _configure_logging(spark)
    return args.run(spark, args) or 0

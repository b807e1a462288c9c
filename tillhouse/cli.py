"""Command-line interface. Run with `python -m tillhouse <command>` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.merges import MERGES
from tillhouse.operators.validation import ValidationError
from tillhouse.plans import star
from tillhouse.plans.backfill import backfill_feed
from tillhouse.plans.bronze import EmptyExtractError
from tillhouse.plans.exports import exports_to_silver
from tillhouse.plans.migration import migrate_snapshots
from tillhouse.plans.refresh import DailyLoad
from tillhouse.reports import REPORTS
from tillhouse.runtime.session import build_session
from tillhouse.settings import Settings
from tillhouse.sources.feed import FEED_TABLE
from tillhouse.sources.stock_client import LoginError
from tillhouse.storage import formats
from tillhouse.storage.lake import Lake, MissingSnapshotError
from tillhouse.streaming.alerts import OrdersDuringOutage
from tillhouse.streaming.products import ProductsUpsert
from tillhouse.streaming.revenue import CategoryRevenue, StoreHourlyRevenue
from tillhouse.streaming.silver import FeedToSilver, OrdersToSilver, StreamedOrders

MAX_DISPLAY_ROWS = 50

LAYERS = ("bronze", "silver", "gold")

STREAMS = {
    job.name: job
    for job in (
        FeedToSilver,
        OrdersToSilver,
        StoreHourlyRevenue,
        OrdersDuringOutage,
        ProductsUpsert,
        CategoryRevenue,
    )
}

Command = Callable[[SparkSession, Settings, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    settings = Settings.load(options.config)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = options.command(spark, settings, options)
    except (
        EmptyExtractError,
        LoginError,
        MissingSnapshotError,
        ValidationError,
    ) as error:
        raise SystemExit(f"tillhouse: {error}") from error
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _refresh(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Run or resume the daily load for one date."""
    feed = settings.feed(spark) if "bronze" in options.layers else None
    load = DailyLoad.at(
        spark, settings.source, settings.root, feed, settings.warehouse, settings.rules
    )
    streamed = {"orders": StreamedOrders(settings.root, options.run_date)}
    load = replace(
        load,
        feed_fields=settings.feed_fields,
        streamed=streamed if options.streamed_orders else {},
    )
    if "bronze" in options.layers:
        load.run_bronze(
            options.run_date, star.get_source_tables(options.tables), options.reload
        )
    if "silver" in options.layers:
        load.run_silver(options.run_date, star.get_source_tables(options.tables))
    if "gold" not in options.layers:
        return load.row_counts([options.run_date], gold_tables=[])
    load.run_gold(options.run_date, options.tables)
    return load.row_counts([options.run_date], options.tables)


def _backfill(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Backfill the out-of-stock feed for dates missing from silver."""
    lake = Lake(spark, settings.root)
    rules = settings.rules.get(FEED_TABLE, ())
    date_range = (options.first, options.last)
    return backfill_feed(
        lake, settings.feed(spark), *date_range, rules, settings.feed_fields
    )


def _import(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Load schemaless CSV database exports into typed silver tables."""
    exports = dict(export.split("=", 1) for export in options.exports)
    return exports_to_silver(
        Lake(spark, settings.root), exports, options.run_date, settings.rules
    )


def _merge(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Merge a folder of changed rows into an incremental table."""
    return MERGES[options.name](spark, options.changes, settings.root)


def _migrate(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Copy snapshots from year-day-month folders into the lake."""
    layer = getattr(Lake(spark, settings.root), options.layer)
    return migrate_snapshots(
        options.old_root, layer, options.table, options.entry, options.format
    )


def _report(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Run a report, audit or model on the source tables."""
    report = REPORTS[options.name]
    params = inspect.signature(report).parameters
    kwargs = {
        name: getattr(settings, name) for name in {"root", "feed_fields"} & set(params)
    }
    for name, _, raw_value in (assignment.partition("=") for assignment in options.set):
        default = params[name].default if name in params else None
        if not isinstance(default, date | int | float | str):
            raise SystemExit(
                f"{options.name} has no parameter {name} that can be set here"
            )
        parse = date.fromisoformat if isinstance(default, date) else type(default)
        kwargs[name] = parse(raw_value)
    if "run_date" in params and "run_date" not in kwargs:
        raise SystemExit(
            f"{options.name} stores dated output, so it needs --set run_date=..."
        )
    return report(spark, settings.tables(spark, options.silver), **kwargs)


def _stream(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    """Run a streaming job that ingests files from an inbox folder."""
    job_class = STREAMS[options.name]
    kwargs_by_job = {
        CategoryRevenue: {"catalog": settings.source},
        FeedToSilver: {"fields": settings.feed_fields},
    }
    job = job_class(
        spark, options.inbox, settings.root, **kwargs_by_job.get(job_class, {})
    )
    job.start(options.every).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="Load and analyse the warehouse."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--config", default="tillhouse.toml", help="the settings file"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("run_date", type=date.fromisoformat)
    refresh.add_argument(
        "--reload", action="store_true", help="extract the sources afresh"
    )
    refresh.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    refresh.add_argument(
        "--tables", nargs="+", choices=star.GOLD_TABLES, default=star.GOLD_TABLES
    )
    refresh.add_argument(
        "--streamed-orders",
        action="store_true",
        help="take orders from `stream orders_to_silver`",
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)

    import_ = add_command("import", _import)
    import_.add_argument("run_date", type=date.fromisoformat)
    import_.add_argument("exports", nargs="+", metavar="TABLE=PATH")

    merge = add_command("merge", _merge, _format_job_list(MERGES))
    merge.add_argument("name", choices=MERGES, metavar="name")
    merge.add_argument(
        "changes", help="a folder of Parquet exports with the changed rows"
    )

    migrate = add_command("migrate", _migrate)
    migrate.add_argument("old_root")
    migrate.add_argument("layer", choices=["bronze", "silver"])
    migrate.add_argument("table")
    migrate.add_argument(
        "--entry", help="the table's file or folder in each dated folder"
    )
    migrate.add_argument("--format", default=formats.PARQUET, choices=formats.READABLE)

    report = add_command("report", _report, _format_job_list(REPORTS))
    report.add_argument("name", choices=REPORTS, metavar="name")
    report.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    report.add_argument(
        "--silver", type=date.fromisoformat, help="read this date, not the source"
    )

    stream = add_command("stream", _stream, _format_job_list(STREAMS))
    stream.add_argument("name", choices=STREAMS, metavar="name")
    stream.add_argument(
        "inbox", help="a folder with one subfolder of Parquet files per table"
    )
    stream.add_argument(
        "--every", help='keep running, and look for files e.g. every "1 minute"'
    )
    return parser


def _format_job_list(jobs: dict[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )

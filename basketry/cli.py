"""Command-line interface for the order pipeline. Run it with `python -m basketry` or through `spark-submit`."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas
from basketry.plans import publish, sql_access
from basketry.plans.export import export_snapshot
from basketry.plans.fetch import FetchReport, stage_responses
from basketry.plans.load import LoadReport, load_staged
from basketry.plans.refresh import RefreshReport, refresh
from basketry.plans.retry import RETRY_DELAY, with_retry
from basketry.quality import repair
from basketry.quality.unify import unify_products
from basketry.session import build_session
from basketry.sources import endpoints
from basketry.sources.datasets import stream_parquet
from basketry.sources.staging import StagingFolder
from basketry.storage.table_set import TableSet
from basketry.storage.warehouse import DEFAULT_DATABASE, Warehouse
from basketry.streaming.activity import CustomerActivity, HourlyIntake
from basketry.streaming.job import DEFAULT_INTERVAL
from basketry.streaming.order_tables import AppendOrders, UpsertOrders
from basketry.streaming.sales import DepartmentTotals, TopProducts
from basketry.streaming.snapshots import (
    ContinuousLoader,
    PollingRefresh,
    RecurringRefresh,
)

_QUERY_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "insights",
    "mining",
    "models",
    "streaming",
)
_FEED_JOBS = {
    job.name: job
    for job in (
        AppendOrders,
        UpsertOrders,
        DepartmentTotals,
        TopProducts,
        HourlyIntake,
        CustomerActivity,
    )
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"basketry.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _fetch_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.responses:
        return spark.read.schema(schemas.RESPONSE_SCHEMA).parquet(args.responses)
    requests = endpoints.build_requests(spark, args.endpoints)
    return with_retry(
        partial(endpoints.fetch, requests, strict=args.strict),
        args.retries,
        args.retry_delay,
    )


def _fetch(spark: SparkSession, args: Namespace) -> FetchReport:
    """Fetch orders from the endpoints, then clean and stage them."""
    return stage_responses(
        _fetch_responses(spark, args), args.staging, strict=args.strict
    )


def _load(spark: SparkSession, args: Namespace) -> LoadReport:
    """Replace the snapshot with the pending data in the staging folder."""
    load = partial(
        load_staged,
        args.staging,
        _get_warehouse(spark, args),
        args.loaded_at,
        strict=args.strict,
    )
    return with_retry(load, args.retries, args.retry_delay)


def _refresh(spark: SparkSession, args: Namespace) -> RefreshReport:
    """Fetch and stage orders, then load them as the new snapshot."""
    options = {
        "strict": args.strict,
        "retries": args.retries,
        "retry_delay": args.retry_delay,
    }
    return refresh(
        _fetch_responses(spark, args),
        args.staging,
        _get_warehouse(spark, args),
        args.loaded_at,
        **options,
    )


def _poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the endpoints and refresh the snapshot at a fixed interval."""
    job = PollingRefresh(args.endpoints, _get_warehouse(spark, args))
    job.run(job.ticks(), args.interval, args.retries, args.retry_delay)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder, resuming from its checkpoint."""
    if args.job == ContinuousLoader.name:
        staging = StagingFolder(spark, args.source)
        job = ContinuousLoader(staging, Warehouse(spark, args.target, args.database))
        stream = staging.arrivals()
    elif args.job == RecurringRefresh.name:
        job = RecurringRefresh(Warehouse(spark, args.target, args.database))
        stream = stream_parquet(spark, args.source, schemas.RESPONSE_SCHEMA)
    else:
        job = _FEED_JOBS[args.job](TableSet(spark, args.target))
        stream = stream_parquet(spark, args.source, schemas.DELIVERY_SCHEMA)
    job.run(
        stream, None if args.once else args.interval, args.retries, args.retry_delay
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert deliveries into the snapshot."""
    warehouse = _get_warehouse(spark, args)
    deliveries = spark.read.schema(schemas.DELIVERY_SCHEMA).parquet(args.deliveries)
    return (
        repair.merge_deliveries(warehouse.snapshot(), deliveries, warehouse)
        .groupBy("action")
        .count()
    )


def _deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a deduplicated snapshot to another warehouse folder and point the database at it."""
    deduplicated = repair.deduplicate(
        _get_warehouse(spark, args).snapshot(),
        Warehouse(spark, args.target, args.database),
    )
    return (
        deduplicated.stacked()
        .groupBy("table_name", "copies")
        .count()
        .orderBy("table_name", "copies")
    )


def _unify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the order lines to a new folder with a canonical id and name for each product."""
    return unify_products(
        _get_warehouse(spark, args).snapshot().lines, args.target
    ).filter("product_id <> canonical_id")


def _export(spark: SparkSession, args: Namespace) -> str:
    """Back up the snapshot as JSON in a new folder. Load that folder to restore it."""
    return f"{export_snapshot(_get_warehouse(spark, args).snapshot(), args.target).count()} orders exported"


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard panels."""
    _get_warehouse(spark, args).register()
    return publish.combine_dashboard_panels(
        publish.publish_dashboard(spark, args.target, args.database)
    )


def _reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish every report that is not yet up to date with the snapshot."""
    warehouse = _get_warehouse(spark, args)
    version = warehouse.store.latest()
    snapshot_id = f"{warehouse.store.root.path}@{version.number}"
    return publish.publish_reports(
        warehouse.snapshot(version), snapshot_id, args.target, args.database
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query on the snapshot."""
    _get_warehouse(spark, args).register()
    return sql_access.run_query(spark, args.text)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data folder, or on a warehouse folder if it needs only the snapshot."""
    return all_queries()[args.name](spark, args.data)


def _superseded(spark: SparkSession, args: Namespace) -> str:
    """List folders from earlier loads that the snapshot no longer references."""
    return "\n".join(TableSet(spark, args.warehouse).superseded())


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    options = {
        "--endpoints": {
            "nargs": "+",
            "metavar": "URL",
            "help": "addresses to ask; @FILE reads them from a file",
        },
        "--responses": {
            "help": "Parquet of recorded responses, in place of --endpoints"
        },
        "--deliveries": {"required": True, "help": "Parquet of the typed feed"},
        "--staging": {"required": True, "help": "the staging folder"},
        "--warehouse": {"required": True, "help": "the folder of the snapshot tables"},
        "--database": {"default": DEFAULT_DATABASE},
        "--source": {"required": True, "help": "the folder in which input arrives"},
        "--target": {"required": True, "help": "the folder for the results"},
        "--data": {"required": True, "help": "a data folder or a warehouse folder"},
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing its first rows"
        },
        "--loaded-at": {
            "type": datetime.fromisoformat,
            "help": "load time in UTC; by default, now",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on a failed request, a bad response or a bad file",
        },
        "--retries": {"type": int, "default": 1},
        "--retry-delay": {
            "type": _seconds,
            "default": RETRY_DELAY,
            "metavar": "SECONDS",
        },
        "--interval": {
            "type": _seconds,
            "default": DEFAULT_INTERVAL,
            "metavar": "SECONDS",
        },
        "--once": {
            "action": "store_true",
            "help": "process what is waiting, then stop",
        },
        "endpoints": {"nargs": "+", "metavar": "URL"},
        "job": {"choices": [RecurringRefresh.name, ContinuousLoader.name, *_FEED_JOBS]},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "text": {"help": "the query"},
    }
    warehouse_args = ["--warehouse", "--database"]
    retry_args = ["--retries", "--retry-delay"]
    commands = {
        _fetch: ["--staging", "--strict", *retry_args],
        _load: ["--staging", *warehouse_args, "--loaded-at", "--strict", *retry_args],
        _refresh: [
            "--staging",
            *warehouse_args,
            "--loaded-at",
            "--strict",
            *retry_args,
        ],
        _poll: ["endpoints", *warehouse_args, "--interval", *retry_args],
        _stream: [
            "job",
            "--source",
            "--target",
            "--database",
            "--interval",
            "--once",
            *retry_args,
        ],
        _merge: ["--deliveries", *warehouse_args],
        _deduplicate: [*warehouse_args, "--target"],
        _unify: [*warehouse_args, "--target", "--output"],
        _export: [*warehouse_args, "--target"],
        _dashboard: [*warehouse_args, "--target"],
        _reports: [*warehouse_args, "--target"],
        _sql: ["text", *warehouse_args, "--output"],
        _query: ["name", "--data", "--output"],
        _superseded: ["--warehouse"],
    }
    parser = ArgumentParser(
        prog="basketry", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler, output=None)
        if handler in (_fetch, _refresh):
            source_group = subparser.add_mutually_exclusive_group(required=True)
            for name in ("--endpoints", "--responses"):
                source_group.add_argument(name, **options[name])
        for name in arg_names:
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and display or write its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basketry").setLevel(logging.INFO)
    result = args.run(spark or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(100, truncate=60)
    elif result is not None:
        print(result)

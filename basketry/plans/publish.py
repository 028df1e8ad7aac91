"""Publishing reports as result tables, so that a dashboard reads a few rows instead of the snapshot."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketry.plans.sql_access import read_database
from basketry.reports.library import REPORTS, get_shared_aggregates
from basketry.reports.products import per_product_sales, build_sales_reports
from basketry.session import run_concurrently
from basketry.snapshot import Snapshot
from basketry.storage import catalog
from basketry.storage.scratch import cached
from basketry.storage.table_set import TableSet
from basketry.storage.warehouse import DEFAULT_DATABASE


class Panel(NamedTuple):
    """A dashboard chart's source report and the columns it plots."""

    report: str
    label: str
    amount: str
    detail: str | None = None


PANELS = {
    "orders_by_day": Panel("orders_by_day", "day_name", "total_orders"),
    "top_products": Panel(
        "top_products", "product_name", "total_ordered", "department"
    ),
    "department_volume": Panel(
        "department_volume", "department", "total_products_sold"
    ),
    "reorder_rate": Panel(
        "category_reorder_rate", "product_category", "reorder_rate_pct"
    ),
    "first_vs_repeat": Panel("first_vs_repeat", "order_type", "total"),
    "peak_hours": Panel(
        "peak_hours_as_written", "day_name", "total_orders", "peak_hour"
    ),
}


def _register_tables(results: TableSet, database: str, prefix: str) -> None:
    version = results.latest()
    catalog.create_database(results.spark, database, results.root.path)
    for name, (folder,) in version.folders.items():
        table = catalog.qualified(database, f"{prefix}_{name}")
        catalog.register_external_table(
            results.spark,
            table,
            version.schema(name),
            results.root / folder,
            f"Published {prefix}",
        )


def publish_dashboard(
    spark: SparkSession, target_dir: str, database: str = DEFAULT_DATABASE
) -> TableSet:
    """Compute all panels from one snapshot and overwrite the `<database>.panel_<name>` tables in one transaction.

    The line table is scanned once for all panels that depend on it.
    """
    snapshot = read_database(spark, database)
    panels = TableSet(spark, target_dir)
    with cached(
        per_product_sales(snapshot.lines)
    ) as sales, panels.transaction() as txn:
        sales_reports = build_sales_reports(sales)

        def publish_panel(name: str, report: str) -> None:
            txn.replace(
                name,
                (
                    sales_reports[report]
                    if report in sales_reports
                    else REPORTS[report](snapshot)
                ),
            )

        run_concurrently(
            spark,
            *(
                partial(publish_panel, name, panel.report)
                for name, panel in PANELS.items()
            ),
        )
    _register_tables(panels, database, "panel")
    return panels


def combine_dashboard_panels(panels: TableSet) -> DataFrame:
    """Union all published panels into a long-format DataFrame of (`panel`, `label`, `detail`, `amount`)."""
    version = panels.latest()
    panel_dfs = (
        panels.read(name, version=version).select(
            lit(name).alias("panel"),
            col(panel.label).alias("label"),
            (col(panel.detail) if panel.detail else lit(None))
            .cast("string")
            .alias("detail"),
            col(panel.amount).cast("double").alias("amount"),
        )
        for name, panel in PANELS.items()
    )
    return reduce(DataFrame.union, panel_dfs)


def publish_reports(
    snapshot: Snapshot,
    snapshot_id: str,
    target_dir: str,
    database: str = DEFAULT_DATABASE,
    reports: Mapping[str, Callable[[Snapshot], DataFrame]] = REPORTS,
) -> DataFrame:
    """Publish each report as the table `<database>.report_<name>` and return one status row per report.

    Each report is committed with `snapshot_id` as soon as it is written. An interrupted run therefore
    resumes with the missing reports, and a new id republishes all of them.
    """
    spark = snapshot.orders.sparkSession
    results = TableSet(spark, target_dir)

    def publish_report(name: str) -> None:
        with results.transaction() as txn:
            row_count = txn.replace(name, reports[name](snapshot)).count()
            txn.notes[name] = {"snapshot_id": snapshot_id, "rows": row_count}

    previous_metadata = results.latest().notes
    stale_reports = [
        name
        for name in reports
        if previous_metadata.get(name, {}).get("snapshot_id") != snapshot_id
    ]
    with ExitStack() as cache_stack:
        for aggregate in get_shared_aggregates(snapshot):
            cache_stack.enter_context(cached(aggregate))
        run_concurrently(
            spark, *(partial(publish_report, name) for name in stale_reports)
        )
    _register_tables(results, database, "report")

    current_metadata = results.latest().notes
    summary = {
        "report": list(reports),
        "table_name": [f"report_{name}" for name in reports],
        "status": [
            "published" if name in stale_reports else "current" for name in reports
        ],
        "row_count": [current_metadata[name]["rows"] for name in reports],
    }
    return spark.createDataFrame(pa.table(summary))

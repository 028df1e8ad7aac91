"""Tests for table publishing, SQL access and the CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from basketry import cli
from basketry.plans import publish, sql_access
from basketry.reports.library import REPORTS
from basketry.sources.datasets import DELIVERIES, dataset_path, read_snapshot
from basketry.sources.endpoints import FetchError
from basketry.storage.table_set import TableSet
from basketry.storage.warehouse import unique_database_name
from tests.made_up import make_orders_json, raw_line, raw_order
from tests.support import collect_tuples


def test_publishing_resumes_with_missing_reports(spark, odd_dir, tmp_path):
    database = unique_database_name()

    def run_publish(snapshot_id, second_report):
        reports = {"overview": REPORTS["overview"], "top_users": second_report}
        statuses = publish.publish_reports(
            read_snapshot(spark, odd_dir), snapshot_id, str(tmp_path), database, reports
        )
        return [row.status for row in statuses.collect()]

    def raise_interrupted(snapshot):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_publish("first", raise_interrupted)
    assert run_publish("first", REPORTS["top_users"]) == ["current", "published"]
    assert run_publish("second", REPORTS["top_users"]) == ["published", "published"]


def test_dashboard_is_replaced_after_load(
    spark, warehouse, odd_dir, empty_dir, tmp_path
):
    for data_dir, expected_count in ((odd_dir, 10), (empty_dir, 0)):
        warehouse.replace(read_snapshot(spark, data_dir))
        publish.publish_dashboard(spark, str(tmp_path / "panels"), warehouse.database)
        assert (
            spark.table(f"{warehouse.database}.panel_top_products").count()
            == expected_count
        )


def test_sql_access_runs_queries_and_rejects_ddl(spark, odd_dir):
    database = unique_database_name()
    sql_access.register_snapshot_views(spark, odd_dir, database)
    query = f"SELECT count(*), round_even(33 / 8, 2) FROM {database}.orders WHERE order_id = :wanted; "
    assert collect_tuples(sql_access.run_query(spark, query, {"wanted": 1})) == [
        (30, 4.12)
    ]
    with pytest.raises(ParseException):
        sql_access.run_query(spark, f"DROP VIEW {database}.orders")


def test_cli_end_to_end(spark, odd_dir, tmp_path, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    (tmp_path / "endpoint").write_text(
        make_orders_json(raw_order(1, raw_line("Rye Bread"), raw_line("Rye Bread")))
    )
    database = unique_database_name()
    source_args = [
        "--endpoints",
        (tmp_path / "endpoint").as_uri(),
        "--staging",
        tmp_path / "staging",
        "--retries",
        0,
    ]
    warehouse_args = ["--warehouse", tmp_path / "warehouse", "--database", database]

    assert "orders_cleaned=1" in run_cli("fetch", *source_args)
    assert "line_rows=2" in run_cli(
        "load", *source_args[2:], *warehouse_args, "--loaded-at", "2025-03-05T12:00"
    )
    assert "2025-03-05 12:00:00" in run_cli(
        "query", "verify_load", "--data", tmp_path / "warehouse"
    )
    assert "outcome='replaced'" in run_cli(
        "refresh", *source_args, *warehouse_args, "--strict"
    )
    assert "Rye Bread" in run_cli(
        "sql", f"SELECT product_name FROM {database}.order_products", *warehouse_args
    )
    assert "Rye Bread" in run_cli(
        "dashboard", *warehouse_args, "--target", tmp_path / "panels"
    )
    run_cli(
        "query",
        "top_products",
        "--data",
        tmp_path / "warehouse",
        "--output",
        tmp_path / "top",
    )
    assert collect_tuples(pq.read_table(tmp_path / "top")) == [
        ("Rye Bread", "dairy", 2)
    ]
    assert "order_products" in run_cli(
        "deduplicate", *warehouse_args, "--target", tmp_path / "repaired"
    )
    assert "updated" in run_cli(
        "merge", "--deliveries", dataset_path(odd_dir, DELIVERIES), *warehouse_args
    )
    run_cli(
        "stream",
        "hourly_intake",
        "--source",
        f"{odd_dir}/{DELIVERIES}*",
        "--target",
        tmp_path / "intake",
        "--once",
    )
    assert not TableSet(spark, str(tmp_path / "intake")).read("hourly_intake").isEmpty()


def test_strict_fetch_fails_on_malformed_response_and_stages_nothing(spark, tmp_path):
    with pytest.raises(FetchError):
        cli.main(
            [
                "fetch",
                "--endpoints",
                "data:,{}",
                "data:,17",
                "--staging",
                str(tmp_path),
                "--strict",
            ],
            spark,
        )
    assert not any((tmp_path / "batches").iterdir())


def test_cli_publishes_reports_once_per_load(
    spark, warehouse, empty_dir, tmp_path, capsys
):
    for _ in range(2):
        warehouse.replace(read_snapshot(spark, empty_dir))
    warehouse_args = ["--warehouse", warehouse.store.root.path]
    for status in ("published", "current"):
        cli.main(
            [
                "reports",
                *warehouse_args,
                "--database",
                warehouse.database,
                "--target",
                str(tmp_path / "reports"),
            ],
            spark,
        )
        assert capsys.readouterr().out.count(status) == len(REPORTS)
    cli.main(["superseded", *warehouse_args], spark)
    assert capsys.readouterr().out.splitlines() == warehouse.store.superseded() != []

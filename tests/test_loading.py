"""Staging and loading: effects on warehouse tables and staged files, including failure handling."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from basketry import schemas
from basketry.functions.clock import utc_now
from basketry.plans.fetch import order_headers, stage_responses
from basketry.plans.load import BadFileError, load_staged
from basketry.plans.refresh import refresh
from basketry.plans.retry import with_retry
from basketry.quality import load_checks, repair
from basketry.snapshot import LINES, Snapshot
from basketry.sources.datasets import read_deliveries, read_snapshot
from basketry.sources.endpoints import FetchError
from basketry.storage.warehouse import Warehouse
from tests.made_up import (
    make_orders_json,
    make_df,
    line_row,
    order_row,
    raw_line,
    raw_order,
    response,
)
from tests.support import settings, collect_tuples

OLD_ORDER_ID = 900


@pytest.fixture
def loaded(spark, warehouse):
    orders = [order_row(OLD_ORDER_ID)]
    lines = [line_row(OLD_ORDER_ID)]
    warehouse.replace(
        Snapshot(
            make_df(spark, schemas.ORDER_TABLE_SCHEMA, orders),
            make_df(spark, schemas.LINE_TABLE_SCHEMA, lines),
        )
    )
    return warehouse


def read_order_ids(warehouse):
    """Return the sorted order IDs of each table, read through the catalog."""
    tables = (
        warehouse.spark.table(f"{warehouse.database}.{name}")
        for name in ("orders", "order_products")
    )
    return [sorted(row.order_id for row in table.collect()) for table in tables]


def stage(directory, file_name, *order_ids):
    (directory / file_name).write_text(
        json.dumps(
            [raw_order(order_id, raw_line()) for order_id in order_ids], indent=2
        )
    )


def names(directory, pattern="*.*"):
    return sorted(path.name for path in directory.glob(pattern))


def fail_line_table_writes(monkeypatch, times):
    write_table = Warehouse.write_table
    failures = iter(range(times))

    def flaky_write_table(self, draft, spec, df):
        if spec is LINES and next(failures, None) is not None:
            raise OSError("disk full")
        return write_table(self, draft, spec, df)

    monkeypatch.setattr(Warehouse, "write_table", flaky_write_table)


def test_load_skips_without_files_and_truncates_on_empty_batch(loaded, staging_dir):
    assert load_staged(str(staging_dir), loaded).outcome == "skipped"
    assert read_order_ids(loaded) == [[OLD_ORDER_ID], [OLD_ORDER_ID]]
    stage(staging_dir, "nothing.json")
    assert load_staged(str(staging_dir), loaded).outcome == "replaced"
    assert read_order_ids(loaded) == [[], []]


def test_initial_load_creates_tables_without_input(spark, warehouse, staging_dir):
    load_staged(str(staging_dir), warehouse)
    assert read_order_ids(warehouse) == [[], []]
    load_checks.check_schemas(warehouse.snapshot())
    assert (
        "CURRENT_DEFAULT"
        in spark.table(f"{warehouse.database}.orders").schema["ingested_at"].metadata
    )


def test_raw_order_is_stored_as_is_with_ingestion_timestamp(warehouse, staging_dir):
    (staging_dir / "raw.json").write_text(
        make_orders_json(raw_order(1, raw_line(" Milk "), raw_line(None)))
    )
    start_time = utc_now()
    load_staged(str(staging_dir), warehouse)
    orders, lines = warehouse.snapshot()
    assert collect_tuples(orders.select("total_products", "order_day_name")) == [
        (0, "unknown")
    ]
    assert sorted(collect_tuples(lines.select("product_name"))) == [
        (" Milk ",),
        ("unknown",),
    ]
    assert start_time <= orders.first().ingested_at <= utc_now()


@pytest.mark.parametrize(
    "text", ["", "17", '[{"order_id": "3.7"}]', '[{"order_dow": 256}]']
)
def test_strict_load_fails_before_making_changes(loaded, staging_dir, text):
    stage(staging_dir, "good.json", 1)
    # Intentionally invalid test data.
    (staging_dir / "bad.json").write_text(text)
    with pytest.raises(BadFileError, match="bad.json"):
        load_staged(str(staging_dir), loaded, strict=True)
    assert read_order_ids(loaded) == [[OLD_ORDER_ID], [OLD_ORDER_ID]]
    assert names(staging_dir) == ["bad.json", "good.json"]


def test_failure_between_table_writes_rolls_back(loaded, staging_dir, monkeypatch):
    stage(staging_dir, "orders.json", 1)
    fail_line_table_writes(monkeypatch, times=2)
    with pytest.raises(OSError, match="disk full"):
        with_retry(lambda: load_staged(str(staging_dir), loaded), delay=timedelta(0))
    assert read_order_ids(loaded) == [[OLD_ORDER_ID], [OLD_ORDER_ID]]
    assert names(staging_dir) == ["orders.json"]
    assert loaded.store.superseded() == []


def test_retry_recovers_from_transient_write_failure(
    loaded, staging_dir, monkeypatch, caplog
):
    stage(staging_dir, "orders.json", 1)
    fail_line_table_writes(monkeypatch, times=1)
    with_retry(lambda: load_staged(str(staging_dir), loaded), delay=timedelta(0))
    assert "disk full" in caplog.text
    assert read_order_ids(loaded) == [[1], [1]]
    assert names(staging_dir) == []


def test_load_succeeds_after_cache_eviction(loaded, staging_dir, monkeypatch):
    write_table = Warehouse.write_table

    def write_and_clear_cache(self, *args):
        result = write_table(self, *args)
        self.spark.catalog.clearCache()
        return result

    monkeypatch.setattr(Warehouse, "write_table", write_and_clear_cache)
    stage(staging_dir, "orders.json", 1)
    assert load_staged(str(staging_dir), loaded) == ("replaced", 1, 0, 1, 1)
    assert names(staging_dir) == []


def test_archive_failure_only_logs_warning(loaded, staging_dir, caplog):
    stage(staging_dir, "orders.json", 1)
    (staging_dir / "_archive").write_text("a file where the archive folder should be")
    assert load_staged(str(staging_dir), loaded).outcome == "replaced"
    assert "could not be retired" in caplog.text
    assert names(staging_dir) == ["orders.json"]
    for order_id in (2, 3):
        stage(staging_dir, f"later{order_id}.json", order_id)
        assert load_staged(str(staging_dir), loaded).files_found == 1
        assert read_order_ids(loaded) == [[order_id], [order_id]]


def test_reader_snapshot_is_isolated_from_later_load(loaded, staging_dir):
    old_snapshot = loaded.snapshot()
    stage(staging_dir, "orders.json", 1)
    load_staged(str(staging_dir), loaded)
    assert [df.first().order_id for df in old_snapshot] == [OLD_ORDER_ID, OLD_ORDER_ID]
    assert len(loaded.store.superseded()) == 2


def test_refresh_loads_batches_and_removes_them_from_staging(
    spark, loaded, staging_dir
):
    response_rows = [
        response(1, make_orders_json(raw_order(1, raw_line(), raw_line("")))),
        response(2, make_orders_json(raw_order(2**32))),
    ]
    responses = make_df(spark, schemas.RESPONSE_SCHEMA, response_rows)
    with pytest.raises(FetchError):
        refresh(responses, str(staging_dir), loaded, strict=True)
    assert read_order_ids(loaded) == [[OLD_ORDER_ID], [OLD_ORDER_ID]]
    for _ in range(2):
        report = refresh(responses, str(staging_dir), loaded)
        assert (report.fetch[:3], report.load) == ((2, 1, 1), ("replaced", 1, 0, 1, 1))
        assert read_order_ids(loaded) == [[1], [1]]
        assert names(staging_dir, "batches/*") == []


def test_refresh_truncates_on_empty_response_but_not_on_fetch_failure(
    spark, loaded, staging_dir
):
    refresh(
        make_df(spark, schemas.RESPONSE_SCHEMA, [response(1, None, status_code=None)]),
        str(staging_dir),
        loaded,
    )
    assert read_order_ids(loaded) == [[OLD_ORDER_ID], [OLD_ORDER_ID]]
    refresh(
        make_df(spark, schemas.RESPONSE_SCHEMA, [response(2, "{}")]),
        str(staging_dir),
        loaded,
    )
    assert read_order_ids(loaded) == [[], []]


def test_output_is_sorted_by_key_and_hot_key_spans_multiple_files(
    spark, warehouse, tmp_path
):
    key = when(col("id") % 2 == 0, 500).otherwise(col("id") % 1000)
    literal_columns = {
        name: lit(value)
        for name, value in (order_row() | line_row()).items()
        if name != "products"
    }
    key_columns = dict.fromkeys(["user_id", "order_id", "product_id"], key)
    df = spark.range(8000, numPartitions=16).withColumns(literal_columns | key_columns)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert warehouse.replace(Snapshot(df, df)) == (8000, 8000)
    paths = sorted(tmp_path.rglob("order_products-*/*.parquet"))
    ids_per_file = [pq.read_table(path)["order_id"].to_pylist() for path in paths]
    stored_ids = [order_id for order_ids in ids_per_file for order_id in order_ids]
    assert stored_ids == sorted(stored_ids)
    assert max(map(len, ids_per_file)) < 2000


def test_merge_deliveries_is_idempotent(spark, warehouse, odd_dir):
    deliveries = read_deliveries(spark, odd_dir)
    repair.merge_deliveries(read_snapshot(spark, odd_dir), deliveries, warehouse)
    first_snapshot = warehouse.snapshot()
    rejected_df = warehouse.store.read("rejected_deliveries")
    assert (
        rejected_df.count()
        == deliveries.filter("order_id IS NULL OR order_id <= 0").count()
        > 0
    )
    repair.merge_deliveries(first_snapshot, deliveries, warehouse)
    assert sorted(collect_tuples(warehouse.snapshot().stacked()), key=repr) == sorted(
        collect_tuples(first_snapshot.stacked()), key=repr
    )


def test_deduplicate_is_idempotent(spark, warehouse, odd_dir):
    repair.deduplicate(read_snapshot(spark, odd_dir), warehouse)
    load_checks.check_schemas(warehouse.snapshot())
    second_pass = repair.deduplicate(warehouse.snapshot(), Warehouse.trial(spark))
    assert collect_tuples(second_pass.stacked().select("copies").distinct()) == [(1,)]


def test_verify_load_reports_column_with_type_mismatch(spark, odd_dir):
    orders, lines = read_snapshot(spark, odd_dir)
    with pytest.raises(
        load_checks.SchemaMismatchError, match="order_products.*reordered"
    ):
        load_checks.verify_load(
            Snapshot(orders, lines.withColumn("reordered", lit(True)))
        )


def test_previews_show_ten_stored_rows(spark, odd_dir):
    for preview_fn, df in zip(
        (load_checks.preview_orders, load_checks.preview_products),
        read_snapshot(spark, odd_dir),
    ):
        preview_df = preview_fn(df)
        assert preview_df.count() == 10
        assert preview_df.exceptAll(df.select(*preview_df.columns)).isEmpty()


def test_hidden_and_special_character_json_files_are_loaded_or_rejected(
    loaded, staging_dir
):
    for order_id, file_name in enumerate(
        ["a.json", "_b.json", ".c.json", "orders_10:20.json", "[d]*.json"]
    ):
        stage(staging_dir, file_name, order_id)
    # Intentionally truncated test file.
    (staging_dir / "_bad.json").write_text("[{")
    with pytest.raises(BadFileError, match="_bad.json"):
        load_staged(str(staging_dir), loaded, strict=True)
    assert load_staged(str(staging_dir), loaded) == ("replaced", 6, 1, 5, 5)
    assert read_order_ids(loaded)[0] == [0, 1, 2, 3, 4]
    assert names(staging_dir) == []


def test_staging_appends_late_response_and_overwrites_only_rerun_response(
    spark, loaded, staging_dir
):
    for order_id_by_response in ({1: 1, 2: 2}, {3: 3}, {3: 3}, {2: 20}):
        response_rows = [
            response(response_id, make_orders_json(raw_order(order_id)))
            for response_id, order_id in order_id_by_response.items()
        ]
        stage_responses(
            make_df(spark, schemas.RESPONSE_SCHEMA, response_rows), str(staging_dir)
        )
    assert load_staged(str(staging_dir), loaded) == ("replaced", 1, 0, 3, 0)
    assert read_order_ids(loaded)[0] == [1, 3, 20]


def test_truncated_batch_is_skipped_and_archived_as_rejected(loaded, staging_dir):
    batch_dir = staging_dir / "batches" / "orders_1"
    batch_dir.mkdir(parents=True)
    # The last line is intentionally truncated.
    (batch_dir / "part.json").write_text(
        '{"orders":[]}\n{"orders":[]}\n{"orders":[{"order_'
    )
    assert load_staged(str(staging_dir), loaded) == ("skipped", 1, 1, 0, 0)
    assert read_order_ids(loaded) == [[OLD_ORDER_ID], [OLD_ORDER_ID]]
    assert names(staging_dir, "_archive/refused-*/batches/*") == ["orders_1"]

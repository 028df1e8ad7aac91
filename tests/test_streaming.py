"""Streaming jobs reach the same final state regardless of arrival order, trigger boundaries, restarts and crashes."""

import json
import random
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketry import schemas
from basketry.sources import datasets
from basketry.statements import get_statement
from basketry.storage.table_set import TableSet
from basketry.streaming.activity import CustomerActivity, HourlyIntake
from basketry.storage.merged_table import MergedTable, id_range_partition
from basketry.streaming.novelty import filter_new_deliveries
from basketry.streaming.order_tables import AppendOrders, UpsertOrders
from basketry.streaming.sales import DepartmentTotals, TopProducts
from basketry.streaming.snapshots import PollingRefresh, RecurringRefresh
from tests import made_up
from tests.made_up import make_orders_json, raw_line, raw_order, response
from tests.support import assert_matches_sql, settings, collect_tuples


class LandingFolder:
    """A streaming source directory that receives one Parquet file at a time."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def receive(self, rows):
        pq.write_table(
            made_up.table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        return datasets.stream_parquet(self.spark, str(self.folder), self.schema)


def crash_after(job, method_name, stream):
    """Run the job, injecting a failure after `apply` (before its commit) or `committed` (before Spark's commit)."""
    original_method = getattr(job, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise RuntimeError("power cut")

    setattr(job, method_name, call_then_fail)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream)


def read_order_ids(warehouse):
    return sorted(
        row.order_id
        for row in warehouse.spark.table(f"{warehouse.database}.orders").collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        AppendOrders,
        UpsertOrders,
        DepartmentTotals,
        TopProducts,
        HourlyIntake,
        CustomerActivity,
    ],
)
def test_feed_job_handles_out_of_order_data_and_crashes(spark, odd_dir, tmp_path, job):
    def create_job():
        return job(TableSet(spark, str(tmp_path / "tables")))

    rows = pq.read_table(
        datasets.dataset_path(odd_dir, datasets.DELIVERIES)
    ).to_pylist()
    random.Random(2).shuffle(rows)
    landing = LandingFolder(spark, tmp_path / "feed", schemas.DELIVERY_SCHEMA)
    for batch, crash_point in zip(
        (rows[::3], rows[1::3], [], rows[2::3]), (None, "committed", None, "apply")
    ):
        stream = landing.receive(batch)
        if crash_point:
            crash_after(create_job(), crash_point, stream)
        create_job().catch_up(stream)
    assert_matches_sql(
        create_job().result(), odd_dir, get_statement(f"stream_{job.name}")
    )


def test_department_is_dropped_when_correction_removes_its_last_order(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "feed", schemas.DELIVERY_SCHEMA)
    job = DepartmentTotals(TableSet(spark, str(tmp_path / "tables")))
    for delivery_id, minute, department in (
        (1, 10, "first"),
        (2, 20, "corrected"),
        (3, 0, "late and older"),
    ):
        order = raw_order(1, raw_line(department=department))
        job.catch_up(landing.receive([made_up.delivery(delivery_id, minute, order)]))
    assert collect_tuples(job.result()) == [("corrected", 1, 1, 0, 0.0)]


def test_job_retries_failed_micro_batches_and_persists_state(spark, tmp_path):
    attempts = Counter()

    class FailsOncePerBatch(CustomerActivity):
        def apply(self, batch, batch_id, txn):
            super().apply(batch, batch_id, txn)
            attempts[batch_id] += 1
            if attempts[batch_id] == 1:
                raise OSError("storage is unavailable")

    landing = LandingFolder(spark, tmp_path / "feed", schemas.DELIVERY_SCHEMA)
    for order_id in (1, 2):
        landing.receive([made_up.delivery(order_id, 0, raw_order(order_id))])
    per_file_stream = datasets.stream_parquet(
        spark, str(landing.folder), schemas.DELIVERY_SCHEMA, bytes_per_trigger=1
    )
    job = FailsOncePerBatch(TableSet(spark, str(tmp_path / "tables")))
    job.run(per_file_stream, interval=None, retry_delay=timedelta(0))
    assert attempts == {0: 2, 1: 2}
    assert job.result().first().total_orders == 2
    assert any(tmp_path.rglob("*.changelog"))


def test_deduplication_reads_only_matching_id_partitions(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    high_id = 2**30
    seen = MergedTable(tables, "seen", key_range=id_range_partition("delivery_id"))
    for ids, expected, dirs_read in (
        ([1, 2, 2], [1, 2], 0),
        ([high_id], [high_id], 0),
        ([high_id, high_id + 7], [high_id + 7], 1),
    ):
        with tables.transaction() as txn:
            new_deliveries = filter_new_deliveries(
                spark.createDataFrame(zip(ids), "delivery_id long"), seen
            )
            assert (
                len({path.rpartition("/")[0] for path in new_deliveries.inputFiles()})
                == dirs_read
            )
            assert (
                sorted(row.delivery_id for row in new_deliveries.collect()) == expected
            )
            seen.update(txn, new_deliveries)


def test_repeated_corrections_read_only_affected_partition_and_bound_manifest_size(
    spark, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    high_id = 2**30
    job = DepartmentTotals(tables)

    def run_batch(batch_id, *order_ids):
        rows = [
            made_up.delivery(
                batch_id, batch_id, raw_order(n, raw_line(department=f"d{batch_id}"))
            )
            for n in order_ids
        ]
        with tables.transaction() as txn:
            job.apply(
                job.prepare(made_up.make_df(spark, schemas.DELIVERY_SCHEMA, rows)),
                batch_id,
                txn,
            )
        return sum(map(len, tables.latest().folders.values()))

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        run_batch(0, 1, high_id)
        # Corrupt the other order's partition so that any attempt to read it fails.
        (other_partition_file,) = tmp_path.glob(
            "data/order_contributions-*/key_range=16/*.parquet"
        )
        other_partition_file.write_bytes(b"destroyed")
        folder_counts = [run_batch(batch_id, 1) for batch_id in range(1, 51)]
    assert sorted(collect_tuples(job.result().select("department", "total_items"))) == [
        ("d0", 1),
        ("d50", 1),
    ]
    assert folder_counts[-1] < max(folder_counts) <= MergedTable.max_portions + 2


def test_append_orders_deduplicates_replays_after_compaction(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    job = AppendOrders(tables)
    job.stored = {
        name: replace(table, max_portions=2) for name, table in job.stored.items()
    }
    for batch_id in range(5):
        rows = [made_up.delivery(n, 0, raw_order(n, raw_line())) for n in (0, batch_id)]
        with tables.transaction() as txn:
            job.apply(
                made_up.make_df(spark, schemas.DELIVERY_SCHEMA, rows), batch_id, txn
            )
        assert (
            max(map(len, tables.latest().folders.values())) <= 2
            and not tables.latest().notes
        )
    assert sorted(collect_tuples(job.result().select("delivery_id", "line_rows"))) == [
        (n, 1) for n in range(5)
    ]


def test_merged_table_compaction_preserves_content(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    sums = MergedTable(
        tables,
        "sums",
        lambda df: df.groupBy("key").sum("id").toDF("key", "id"),
        max_portions=3,
    )
    folder_counts = []
    for _ in range(5):
        with tables.transaction() as txn:
            sums.update(txn, spark.range(4).selectExpr("id % 2 AS key", "id"))
        folder_counts.append(len(tables.latest().folders["sums"]))
    assert folder_counts == [1, 2, 3, 1, 2]
    assert sorted(collect_tuples(sums.read())) == [(0, 10), (1, 20)]


def test_snapshot_reflects_latest_successful_refresh(spark, warehouse, tmp_path):
    landing = LandingFolder(spark, tmp_path / "responses", schemas.RESPONSE_SCHEMA)

    def make_response(order_id, minute, **kwargs):
        return response(
            order_id,
            make_orders_json(raw_order(order_id, raw_line())),
            minute,
            **kwargs,
        )

    def refresh_and_read_ids(*responses):
        RecurringRefresh(warehouse).catch_up(landing.receive(responses))
        return read_order_ids(warehouse)

    assert refresh_and_read_ids(make_response(1, 0), make_response(2, 40)) == [2]
    crash_after(
        RecurringRefresh(warehouse),
        "committed",
        landing.receive([make_response(3, 40)]),
    )
    assert refresh_and_read_ids(
        make_response(4, 10), make_response(5, 50, status_code=503)
    ) == [2, 3]
    assert warehouse.snapshot().lines.count() == 2
    assert refresh_and_read_ids(response(6, "{}", 60)) == []
    assert refresh_and_read_ids(make_response(7, 40)) == []
    assert collect_tuples(
        warehouse.store.read("rejected_responses").select("response_id", "reason")
    ) == [(5, "http_error")]


def test_polling_loads_latest_endpoint_response(warehouse, tmp_path):
    endpoint = tmp_path / "endpoint"
    job = PollingRefresh([endpoint.as_uri()], warehouse)
    query = job.start(job.ticks(), timedelta(seconds=1))
    try:
        for order_id in (1, 2):
            endpoint.write_text(make_orders_json(raw_order(order_id)))
            deadline = time.monotonic() + 120
            while collect_tuples(warehouse.snapshot().orders.select("order_id")) != [
                (order_id,)
            ]:
                assert query.isActive and time.monotonic() < deadline, str(
                    query.exception()
                )
                time.sleep(0.5)
    finally:
        query.stop()

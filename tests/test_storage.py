"""Tests for commits, retention and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from basketry.session import run_concurrently, with_defaults
from basketry.storage.scratch import materialize, scratch_path, scratch_scope
from basketry.storage.table_set import TableSet


def exists(path):
    return Path(path.removeprefix("file:")).exists()


def commit(tables, num_rows):
    with tables.transaction() as txn:
        txn.replace("current", tables.spark.range(num_rows))
        txn.append("log", tables.spark.range(1))


def test_retention_removes_only_own_files_unreferenced_by_recent_versions(
    spark, tmp_path
):
    commit(TableSet(spark, str(tmp_path)), 1)
    tables = TableSet(spark, str(tmp_path))
    for num_rows in (2, 3, 4):
        commit(tables, num_rows)
    tables.discard_own_superseded(keep_versions=2)
    folders = [
        tables.root / tables.version(version).folders["current"][0]
        for version in (1, 2, 3, 4)
    ]
    assert list(map(exists, folders)) == [True, False, True, True]
    assert tables.superseded(keep_versions=2) == folders[:1]
    assert (tables.read("current").count(), tables.read("log").count()) == (4, 4)


def test_write_is_invisible_until_transaction_commits(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    with tables.transaction() as txn:
        txn.replace("numbers", spark.range(3))
        with pytest.raises(LookupError):
            tables.read("numbers")
    assert tables.read("numbers").count() == 3


def test_scratch_scope_deletes_only_own_tables_across_threads(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside").inputFiles()
        )
        assert all(map(exists, scoped_files))
    assert not any(map(exists, scoped_files))
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="application", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_defaults_respect_user_settings_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with with_defaults(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key) == "0"

"""Space for intermediate tables, in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketry.storage.files import ManagedFolder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    shared_path = _shared_folder(spark)
    if (app_id, shared_path) not in _application_folders:
        folder = ManagedFolder(spark, shared_path, f"basketry-{app_id}")
        folder.discard_at_exit()
        _application_folders[app_id, shared_path] = folder.path
    return _application_folders[app_id, shared_path]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when the enclosing `scratch_scope` or the application ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running applications."""
    folder = ManagedFolder(spark, _application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table, and return that table.

    The table survives executor loss and truncates the lineage. Unlike `checkpoint()`, it also gives Spark
    accurate size statistics and allows column pruning downstream.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized = materialize(df, prefix)
    return materialized, materialized.count()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()

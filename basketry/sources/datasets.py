"""Readers for a data directory, which holds Parquet datasets (files or directories) for each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketry import schemas
from basketry.snapshot import TABLES, Snapshot
from basketry.storage.table_set import TableSet

ORDERS, LINES = "basket_orders", "basket_lines"
DELIVERIES = "raw_orders"
RESPONSES = "api_responses"
STAGED_FILES = "staged_files"

SCHEMAS = {
    ORDERS: schemas.ORDER_TABLE_SCHEMA,
    LINES: schemas.LINE_TABLE_SCHEMA,
    DELIVERIES: schemas.DELIVERY_SCHEMA,
    RESPONSES: schemas.RESPONSE_SCHEMA,
    STAGED_FILES: schemas.STAGED_FILE_SCHEMA,
}

# By default a file stream skips a newly added file whose modification time is over a week older than the latest file's.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset within a data directory."""
    return f"{data_dir}/{name}.parquet"


def _read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def snapshot_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the order and line table paths. For a warehouse directory, these point to its latest load."""
    store = TableSet(spark, data_dir)
    table_folders = store.latest().folders
    if all(spec.name in table_folders for spec in TABLES):
        return [
            store.root / folder
            for spec in TABLES
            for folder in table_folders[spec.name]
        ]
    return [dataset_path(store.root.path, name) for name in (ORDERS, LINES)]


def read_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Read the stored order and line tables."""
    table_paths = zip(TABLES, snapshot_paths(spark, data_dir), strict=True)
    return Snapshot(
        *(spark.read.schema(spec.schema).parquet(path) for spec, path in table_paths)
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored order table."""
    path, _ = snapshot_paths(spark, data_dir)
    return spark.read.schema(SCHEMAS[ORDERS]).parquet(path)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored line table."""
    _, path = snapshot_paths(spark, data_dir)
    return spark.read.schema(SCHEMAS[LINES]).parquet(path)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned feed, one row per delivery of an order."""
    return _read_dataset(spark, data_dir, DELIVERIES)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded API responses from the order endpoints."""
    return _read_dataset(spark, data_dir, RESPONSES)


def read_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured contents of the staging directory, one row per file."""
    return _read_dataset(spark, data_dir, STAGED_FILES)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Stream existing and new Parquet files from a path. A large backlog is split across several micro-batches."""
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=bytes_per_trigger, **MAX_FILE_AGE_OPTIONS)
        .parquet(path)
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset in a data directory as a stream."""
    # The braces make the path a glob pattern, which the file source accepts for both single files and directories.
    return stream_parquet(
        spark, dataset_path(data_dir, "{" + name + "}"), SCHEMAS[name]
    )

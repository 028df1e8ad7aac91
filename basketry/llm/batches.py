"""Apply Python functions to DataFrame text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.session import set_defaults

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, as arrays derived from text are several times its size.

    A text is never split: one that exceeds the limit just ends its batch.
    """
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def to_string_array(texts: pa.Array) -> np.ndarray:
    """Bulk-convert an Arrow array to a NumPy array of Python objects."""
    return texts.to_numpy(zero_copy_only=False)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch. The columns it returns may have any number of rows."""
    set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in map(func, filter(len, batches)):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused and would otherwise retain their peak memory allocation across tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_column(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace the `text` column with the columns `func` computes from it, one output row per input row."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def transform_batch(batch: pa.RecordBatch) -> Columns:
        return [*(batch[name] for name in passthrough_cols), *func(batch["text"])]

    return map_batches(
        df,
        transform_batch,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )

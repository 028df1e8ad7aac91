"""Vector expressions for Spark MLlib."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values, via JSON since Spark has no built-in for this."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(column.alias(name) for name, column in fields.items()))
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]

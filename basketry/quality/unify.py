"""Canonicalize products that are stored under multiple ids or name variants."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, octet_length

from basketry.functions.text import trim_whitespace
from basketry.operators.graphs import connected_components
from basketry.operators.joins import join_lookup
from basketry.operators.voting import compute_mode_by_key
from basketry.schemas import LINE_TABLE_SCHEMA, UNKNOWN
from basketry.session import register_module_by_value
from basketry.storage.scratch import materialize

register_module_by_value(__name__)

# The lookup contains name strings, so it needs a lower broadcast row limit than a numeric-only lookup.
_BROADCAST_NAME_BYTES = 32 << 20


def _normalize_name(name: Column) -> Column:
    @arrow_udf("string")
    def to_lowercase_nfc(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                name and unicodedata.normalize("NFC", name.lower())
                for name in names.to_pylist()
            ],
            names.type,
        )

    return to_lowercase_nfc(name)


def canonical_products(lines: DataFrame) -> DataFrame:
    """Return the `canonical_id`, `canonical_name` and `line_count` for each known `product_id`.

    Ids that share a normalized name (trimmed, lowercased, NFC) are grouped transitively. Blank and unknown names
    never match. Each group uses its smallest id and its most frequent name, with ties broken by the smallest name.
    """
    name_counts = (
        lines.filter(col("product_id") != 0)
        .groupBy("product_id", "product_name")
        .count()
    )
    trimmed_names = name_counts.withColumn(
        "name", trim_whitespace(col("product_name"))
    ).drop("product_name")
    names = materialize(
        trimmed_names.withColumn("form", _normalize_name(col("name"))), "product-names"
    )
    valid_names = names.filter(~col("form").isin("", UNKNOWN))
    min_ids = valid_names.groupBy("form").agg(F.min("product_id").alias("first_id"))
    edges = materialize(
        valid_names.join(min_ids, "form").select("product_id", "first_id"), "name-links"
    )
    id_mapping = connected_components(edges, "product_id", "first_id").toDF(
        "product_id", "canonical_id"
    )

    def add_canonical_id(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, id_mapping, ["product_id"], "left")
        return joined.withColumn("canonical_id", coalesce("canonical_id", "product_id"))

    canonical_names = compute_mode_by_key(
        add_canonical_id(valid_names),
        "canonical_id",
        "name",
        col("count"),
        "canonical_name",
    )
    products = add_canonical_id(
        names.groupBy("product_id").agg(F.sum("count").alias("line_count"))
    )
    return products.join(canonical_names, "canonical_id", "left").fillna(
        UNKNOWN, ["canonical_name"]
    )


def unify_products(lines: DataFrame, target_dir: str) -> DataFrame:
    """Write all lines to a new Parquet table with canonical ids and names; lines without a product are unchanged.

    Returns `canonical_products` plus `group_lines`, the new table's row count for each canonical id.
    """
    products = materialize(canonical_products(lines), "canonical-products")
    max_row_bytes = 64 + (
        products.agg(F.max(octet_length("canonical_name"))).first()[0] or 0
    )
    joined = join_lookup(
        lines,
        products,
        ["product_id"],
        "left",
        broadcast_rows=_BROADCAST_NAME_BYTES // max_row_bytes,
    )
    canonical_columns = {
        f"product_{suffix}": coalesce(f"canonical_{suffix}", f"product_{suffix}")
        for suffix in ("id", "name")
    }
    joined.withColumns(canonical_columns).select(
        *LINE_TABLE_SCHEMA.names
    ).write.parquet(target_dir)
    rewritten = lines.sparkSession.read.schema(LINE_TABLE_SCHEMA).parquet(target_dir)
    group_counts = rewritten.groupBy(col("product_id").alias("canonical_id")).agg(
        count("*").alias("group_lines")
    )
    return products.join(group_counts, "canonical_id").select(
        "product_id", "canonical_id", "canonical_name", "line_count", "group_lines"
    )

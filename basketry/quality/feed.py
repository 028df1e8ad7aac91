"""Data quality profiling and order version history for the raw, uncleaned feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from basketry.functions.text import trim_whitespace
from basketry.operators.deliveries import has_order_id
from basketry.operators.sequences import OrderedGroups, number_block
from basketry.operators.skew import HOT_KEY_THRESHOLD, hot_keys
from basketry.schemas import (
    DOUBLE,
    ORDER_GAP_COLUMN,
    LONG,
    RAW_LINE_SCHEMA,
    RAW_ORDER_SCHEMA,
    MAX_STORED_VALUES,
    TEXT,
)

# Upper bounds for fields with a known valid range; other integer fields use the maximum storable value.
MAX_EXPECTED_VALUES = {"order_dow": 6, "order_hour_of_day": 23, "reordered": 1}

_QUALITY_METRICS = ("null_values", "empty_values", "padded_values", "odd_values")


def _build_quality_checks(field: StructField) -> dict[str, Column]:
    value = col(field.name)
    checks = {"null_values": value.isNull()}
    if isinstance(field.dataType, ArrayType):
        checks["empty_values"] = size(value) == 0
    elif field.dataType == TEXT:
        trimmed = trim_whitespace(value)
        checks |= {
            "empty_values": trimmed == "",
            "padded_values": (trimmed != "") & (trimmed != value),
        }
    elif field.dataType == DOUBLE:
        checks["odd_values"] = value < 0
    else:
        checks["odd_values"] = ~value.between(
            0, MAX_EXPECTED_VALUES.get(field.name, MAX_STORED_VALUES[LONG])
        )
    return checks


def _profile_fields(df: DataFrame, schema: StructType) -> DataFrame:
    def build_field_metrics(field: StructField) -> Column:
        checks = _build_quality_checks(field)
        counts = (
            count_if(checks.get(metric, lit(False))).alias(metric)
            for metric in _QUALITY_METRICS
        )
        return struct(
            lit(field.name).alias("field_name"), count("*").alias("checked"), *counts
        )

    return df.agg(array(*map(build_field_metrics, schema)).alias("fields")).select(
        inline("fields")
    )


def quality_profile(deliveries: DataFrame) -> DataFrame:
    """Count, per order and line field, the values that cleaning would default, trim, or leave out of range."""
    lines = (
        deliveries.select(explode("products").alias("line"))
        .filter(col("line").isNotNull())
        .select("line.*")
    )
    return _profile_fields(deliveries, RAW_ORDER_SCHEMA).union(
        _profile_fields(lines, RAW_LINE_SCHEMA)
    )


def _content_digest() -> Column:
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    content = struct(*RAW_ORDER_SCHEMA.names).withField(
        ORDER_GAP_COLUMN, col(ORDER_GAP_COLUMN) + 0.0
    )
    return unhex(sha2(to_json(content), 256))


def version_history(
    deliveries: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return every version of each order with its validity period (SCD Type 2), which a snapshot does not retain.

    A new version starts whenever a delivery's raw content differs from the previous delivery's. Baskets are
    hashed to a SHA-256 digest before any shuffle.
    """
    valid_deliveries = deliveries.filter(has_order_id())
    timeline = OrderedGroups(
        keys=["order_id"],
        order=["fetched_at", "delivery_id"],
        block=struct("fetched_at", number_block("delivery_id")),
        hot=hot_keys(valid_deliveries, ["order_id"], hot_rows),
    )
    digests = valid_deliveries.select(
        "order_id", "fetched_at", "delivery_id", _content_digest().alias("digest")
    ).distinct()
    with_previous = timeline.previous(digests, "digest_before", col("digest"))
    with_change_flag = with_previous.withColumn(
        "opens", ~col("digest").eqNullSafe(col("digest_before"))
    )
    versioned = timeline.running_sum(
        with_change_flag, "version", col("opens").cast("int")
    )

    # A delivery that starts a version is also duplicated into the previous version to set its `valid_to`.
    is_own_version = col("versions_back") == 0
    closes_previous = (col("opens") & (col("version") > 1)).cast("int")
    return (
        versioned.withColumn(
            "versions_back", explode(sequence(lit(0), closes_previous))
        )
        .groupBy(
            "order_id", (col("version") - col("versions_back")).alias("version_no")
        )
        .agg(
            F.min(when(is_own_version & col("opens"), col("delivery_id"))).alias(
                "first_delivery_id"
            ),
            F.min(when(is_own_version, col("fetched_at"))).alias("valid_from"),
            F.min(when(~is_own_version, col("fetched_at"))).alias("valid_to"),
            count_if(is_own_version).alias("deliveries"),
        )
    )

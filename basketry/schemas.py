"""Explicit schemas for every stage of the order pipeline. The library never infers a schema."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()

ORDER_GAP_COLUMN = "days_since_prior_order"
UNKNOWN = "unknown"
DEFAULT_EVAL_SET = "prior"

# The stored tables accept only unsigned values: 8 bits in an int column, 32 bits in a bigint column.
MAX_STORED_VALUES = {INT: 2**8 - 1, LONG: 2**32 - 1}


def _field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


_ORDER_KEY_FIELDS = [
    _field("order_id", LONG, "The order; not enforced unique, 0 if missing"),
    _field("user_id", LONG, "The customer, 0 if missing"),
]


def _order_fields(gap_type: DataType) -> list[StructField]:
    return [
        *_ORDER_KEY_FIELDS,
        _field("order_number", LONG, "Position in the history of the customer, from 1"),
        _field("order_dow", INT, "Weekday, 0 is Saturday"),
        _field("order_hour_of_day", INT, "Hour of the day"),
        _field(
            ORDER_GAP_COLUMN,
            gap_type,
            "Days since the previous order, 0 for a first or same-day order",
        ),
        _field("eval_set", TEXT, "Data split: prior, train or test"),
    ]


_ORDER_FEATURE_FIELDS = [
    _field("total_products", LONG, "Number of named lines in the basket"),
    _field("order_day_name", TEXT, "Name of the weekday"),
    _field("is_first_order", INT, "1 if no days passed since the previous order"),
    _field("order_time_category", TEXT, "Part of the day"),
]
_LINE_FIELDS = [
    _field("product_id", LONG, "The product, 0 if missing"),
    _field("product_name", TEXT, "Name of the product"),
    _field("aisle_id", LONG, "Fine category"),
    _field("aisle", TEXT, "Name of the fine category"),
    _field("department_id", LONG, "Coarse category"),
    _field("department", TEXT, "Name of the coarse category"),
    _field("add_to_cart_order", LONG, "Position in the cart, from 1"),
    _field("reordered", INT, "Flag of the source: bought before"),
]
_INGESTED_AT_FIELD = _field("ingested_at", TIME, "Load time in UTC")
_FETCHED_AT_FIELD = _field("fetched_at", TIME, "Start of the refresh in UTC")

RAW_LINE_SCHEMA = StructType(_LINE_FIELDS)
RAW_ORDER_SCHEMA = StructType(
    [*_order_fields(DOUBLE), StructField("products", ArrayType(RAW_LINE_SCHEMA))]
)

CLEAN_LINE_SCHEMA = StructType(
    [*_LINE_FIELDS, _field("is_reordered", INT, "1 if reordered is exactly 1")]
)
CLEAN_ORDER_SCHEMA = StructType(
    [
        *_order_fields(DOUBLE),
        *_ORDER_FEATURE_FIELDS,
        StructField("products", ArrayType(CLEAN_LINE_SCHEMA)),
    ]
)


def _widen_integer_types(schema: StructType) -> StructType:
    def widen_field_type(field: StructField) -> DataType:
        if isinstance(field.dataType, ArrayType):
            return ArrayType(_widen_integer_types(field.dataType.elementType))
        return (
            LONG
            if field.name in ("order_dow", "order_hour_of_day", "reordered")
            else field.dataType
        )

    return StructType(
        [StructField(field.name, widen_field_type(field)) for field in schema]
    )


# Staged batches preserve the source's 64-bit integers. Value ranges are only validated at load time.
BATCH_ORDER_SCHEMA = _widen_integer_types(CLEAN_ORDER_SCHEMA)

ORDER_TABLE_SCHEMA = StructType(
    [*_order_fields(FLOAT), *_ORDER_FEATURE_FIELDS, _INGESTED_AT_FIELD]
)
LINE_TABLE_SCHEMA = StructType(
    [*_ORDER_KEY_FIELDS, *CLEAN_LINE_SCHEMA, _INGESTED_AT_FIELD]
)

DELIVERY_SCHEMA = StructType(
    [
        _field("delivery_id", LONG, "Arrival number; a replay repeats the whole row"),
        _FETCHED_AT_FIELD,
        *RAW_ORDER_SCHEMA,
    ]
)
RESPONSE_SCHEMA = StructType(
    [
        _field("response_id", LONG, "Arrival number"),
        _FETCHED_AT_FIELD,
        _field("endpoint_url", TEXT, "The address that was asked"),
        _field("status_code", INT, "HTTP status, null if nothing answered"),
        _field("body", TEXT, "Should be a JSON envelope of raw orders"),
    ]
)
STAGED_FILE_SCHEMA = StructType(
    [
        _field("file_name", TEXT, "Name within the staging folder"),
        _field("written_at", TIME, "When the file was written, in UTC"),
        _field("file_text", TEXT, "The whole file"),
    ]
)

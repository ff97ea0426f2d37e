"""Explicit schemas for the input tables. No job uses schema inference."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS_SCHEMA = build_schema(
    transaction_id=StringType(),
    date=DateType(),
    user_id=StringType(),
    is_blocked=BooleanType(),
    transaction_amount=IntegerType(),
    transaction_category_id=IntegerType(),
)
USERS_SCHEMA = build_schema(user_id=StringType(), is_active=BooleanType())

AGREEMENT_ATTRIBUTES_SCHEMA = build_schema(
    client_id=LongType(), product_id=LongType(), interest_rate=DecimalType(9, 4)
)
AGREEMENTS_SCHEMA = build_schema(
    build_schema(
        sk=LongType(),
        agrmnt_id=LongType(),
        actual_from_dt=DateType(),
        actual_to_dt=DateType(),
    ),
    AGREEMENT_ATTRIBUTES_SCHEMA,
)

LINES_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

MESSAGE_METADATA_SCHEMA = build_schema(
    feed_id=LongType(), received_at=TimestampNTZType()
)
TRANSACTION_FEED_SCHEMA = build_schema(MESSAGE_METADATA_SCHEMA, TRANSACTIONS_SCHEMA)
USER_FEED_SCHEMA = build_schema(
    MESSAGE_METADATA_SCHEMA, USERS_SCHEMA, changed_on=DateType()
)
AGREEMENT_FEED_SCHEMA = build_schema(
    MESSAGE_METADATA_SCHEMA,
    build_schema(agrmnt_id=LongType(), actual_from_dt=DateType()),
    AGREEMENT_ATTRIBUTES_SCHEMA,
)

TABLE_SCHEMAS = {
    "bank_transactions": TRANSACTIONS_SCHEMA,
    "bank_users": USERS_SCHEMA,
    "dim_dep_agreement": AGREEMENTS_SCHEMA,
    "transaction_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "transaction_feed": TRANSACTION_FEED_SCHEMA,
    "user_feed": USER_FEED_SCHEMA,
    "agreement_feed": AGREEMENT_FEED_SCHEMA,
}

REPORT_SCHEMA = build_schema(
    transaction_category_id=IntegerType(), sum_amount=LongType(), num_users=LongType()
)

AMOUNT_COL = "transaction_amount"
CATEGORY_COL = "transaction_category_id"
TRANSACTION_COLUMNS = tuple(TRANSACTIONS_SCHEMA.names)
TRACKED_ATTRIBUTES = tuple(AGREEMENT_ATTRIBUTES_SCHEMA.names)

# Category IDs outside this range are unexpected.
REGULAR_CATEGORIES = range(11)

# Sentinel end date (inclusive) that marks the current version of an SCD Type 2 record.
OPEN_END_DATE = date(9999, 12, 31)

"""Schema definitions for the tables that the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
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
    VariantType,
)

TEXT = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
VARIANT = VariantType()

# These look like integers but must stay strings to preserve leading zeros.
DIGIT_STRING_COLUMNS = ("card_num",)


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the given nullable columns."""
    return StructType([*base_fields, *(StructField(n, t) for n, t in columns.items())])


CARD_ORDERS_SCHEMA = schema(
    card_num_md5=TEXT,
    card_order_dt=TIMESTAMP_NTZ,
    url=TEXT,
    cookie=TEXT,
    load_date=DATE,
)

CARD_STATUSES_SCHEMA = schema(
    status=TEXT,
    status_datetime=TIMESTAMP_NTZ,
    card_num=TEXT,
    card_num_md5=TEXT,
    load_date=DATE,
)

CARD_TRANSACTIONS_SCHEMA = schema(
    card_num=TEXT, amount=MONEY, transaction_datetime=TIMESTAMP_NTZ, load_date=DATE
)

MART_SCHEMA = schema(
    card_order_dt=TIMESTAMP_NTZ,
    card_num=TEXT,
    cookie=TEXT,
    url=TEXT,
    transaction_level=BOOLEAN,
    status_flag=BOOLEAN,
    load_date=DATE,
)

RUN_LOG_SCHEMA = schema(
    datamart_name=TEXT, load_date=DATE, total_rows=LONG, created_at=TIMESTAMP_NTZ
)

PAYMENTS_SCHEMA = schema(
    transaction_id=TEXT,
    user_id=TEXT,
    payment_ts=TIMESTAMP_NTZ,
    amount=MONEY,
    currency=TEXT,
    city=TEXT,
    country=TEXT,
    merchant_name=TEXT,
    payment_method=TEXT,
    ip_address=TEXT,
    voucher_code=TEXT,
    affiliate_id=TEXT,
)

PAYMENT_FEED_SCHEMA = schema(arrival_seq=LONG, received_at=TIMESTAMP_NTZ, payload=TEXT)

PAYMENT_CHANGES_SCHEMA = schema(
    message_id=LONG, received_at=TIMESTAMP_NTZ, message=TEXT
)

EXTRACT_LINES_SCHEMA = schema(line_id=LONG, file_name=TEXT, line_text=TEXT)

API_RESPONSES_SCHEMA = schema(
    response_id=LONG, url=TEXT, fetched_at=TIMESTAMP_NTZ, http_status=INT, body=TEXT
)

SOURCE_TABLE_SCHEMAS = {
    "cards": schema(*CARD_ORDERS_SCHEMA, file_date=DATE),
    "card_status": schema(*CARD_STATUSES_SCHEMA, file_date=DATE),
    "card_transactions": schema(*CARD_TRANSACTIONS_SCHEMA, file_date=DATE),
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "reviewed_payments": schema(*PAYMENTS_SCHEMA, review_id=LONG, disputed=BOOLEAN),
    "payment_feed": PAYMENT_FEED_SCHEMA,
    "payment_changes": PAYMENT_CHANGES_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
}

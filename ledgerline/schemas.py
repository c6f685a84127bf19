"""Row schemas of every stage, with the ledger's column rules.

Each stage has one explicit schema, bound by column name and never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

AMOUNT = DecimalType(19, 4)

# Message envelope of a keyed topic: the columns a Kafka source yields, minus
# its headers, plus the broker arrival time.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)
ENVELOPE_WITH_TIME = StructType(ENVELOPE.fields + [StructField("msg_time", TimestampType())])

POSITION = ["topic", "partition", "offset"]

# The 14 fields of a raw transaction message, in message order, with their
# decoded types.
TRANSACTION_FIELDS = [
    ("event_id", StringType()),
    ("timestamp", TimestampType()),
    ("customer_id", StringType()),
    ("amount", AMOUNT),
    ("currency", StringType()),
    ("from_account", StringType()),
    ("to_account", StringType()),
    ("transaction_type", StringType()),
    ("device_id", StringType()),
    ("ip_address", StringType()),
    ("location", StringType()),
    ("authentication_method", StringType()),
    ("is_international", BooleanType()),
    ("source_platform", StringType()),
]
FRAUD_FIELDS = [("fraud_status", StringType()), ("fraud_detection_reason", StringType())]
LABELLED_FIELDS = TRANSACTION_FIELDS + FRAUD_FIELDS

TRANSACTION = StructType([StructField(n, t) for n, t in TRANSACTION_FIELDS])
LABELLED = StructType([StructField(n, t) for n, t in LABELLED_FIELDS])

# The ledger (operational transactions table): labelled fields plus arrival time.
LEDGER = StructType(LABELLED.fields + [StructField("ingestion_timestamp", TimestampType())])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

SIGNUPS = StructType(
    [
        StructField("signup_id", LongType()),
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

# Customers with the time at which the customer table gets them; null: before all messages.
DATED_CUSTOMERS = StructType(CUSTOMERS.fields + [StructField("joined_at", TimestampType())])

LATE_CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("joined_at", TimestampType()),
    ]
)

LOAD_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("run_type", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("started_at", TimestampType()),
        StructField("try_number", IntegerType()),
        StructField("state", StringType()),
    ]
)

# The warehouse extract: ledger columns, then the customer's name and e-mail.
EXTRACT = StructType(
    LEDGER.fields + [StructField("name", StringType()), StructField("email", StringType())]
)

REJECTS = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("payload", StringType()),
        StructField("reject_reason", StringType()),
    ]
)

# Devices that were new to a customer, with the message that first named the two together.
DEVICE_ALERTS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("device_id", StringType()),
        StructField("known_devices", LongType()),
        StructField("event_id", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)

# Warehouse tables (star schema).
DIM_CUSTOMER = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
    ]
)
# Every version of a customer's details, with the time for which it holds and its payments.
CUSTOMER_VERSIONS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("version", IntegerType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("payments", LongType()),
    ]
)
DIM_TRANSACTION_TYPE = StructType(
    [
        StructField("transaction_type", StringType()),
        StructField("authentication_method", StringType()),
        StructField("is_international", BooleanType()),
        StructField("source_platform", StringType()),
    ]
)
DIM_LOCATION = StructType(
    [
        StructField("location", StringType()),
        StructField("ip_address", StringType()),
        StructField("device_id", StringType()),
    ]
)
DIM_FRAUD_STATUS = StructType(
    [
        StructField("fraud_status", StringType()),
        StructField("fraud_detection_reason", StringType()),
    ]
)
DIM_TIME = StructType(
    [
        StructField("full_date", DateType()),
        StructField("day_of_week", StringType()),
        StructField("hour_of_day", IntegerType()),
        StructField("month", StringType()),
        StructField("year", IntegerType()),
    ]
)
FACT_TXN_EVENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("amount", AMOUNT),
        StructField("currency", StringType()),
        StructField("transaction_type", StringType()),
        StructField("location", StringType()),
        StructField("fraud_status", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_TXN_EVENTS.fields]
MONTH_COLUMN = "yyyymm"

# Warehouse table name -> (schema, key columns, storage sort order).
WAREHOUSE = {
    "dim_customer": (DIM_CUSTOMER, ["customer_id"], ["customer_id"]),
    "dim_transaction_type": (DIM_TRANSACTION_TYPE, ["transaction_type"], ["transaction_type"]),
    "dim_location": (DIM_LOCATION, ["location"], ["location"]),
    "dim_fraud_status": (DIM_FRAUD_STATUS, ["fraud_status"], ["fraud_status"]),
    "dim_time": (DIM_TIME, ["full_date", "hour_of_day"], ["full_date", "hour_of_day"]),
    "fact_txn_events": (FACT_TXN_EVENTS, ["event_id"], ["event_id", "timestamp"]),
}
DIMENSIONS = ["dim_customer", "dim_fraud_status", "dim_location", "dim_transaction_type"]

# Ledger column rules: columns that must not be null, and the longest text
# (in Unicode code points) each limited column may hold.
REQUIRED_COLUMNS = ["event_id", "timestamp", "customer_id", "amount", "currency", "fraud_status"]
LENGTH_LIMITS = {
    "event_id": 255,
    "customer_id": 255,
    "currency": 3,
    "from_account": 255,
    "to_account": 255,
    "transaction_type": 50,
    "device_id": 255,
    "ip_address": 45,
    "authentication_method": 50,
    "source_platform": 50,
    "fraud_status": 20,
}
CUSTOMER_ID_LIMIT = 20


def ddl(schema: StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

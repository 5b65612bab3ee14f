"""Declared schemas and table constraints of the billing log, the customer
snapshot, the raw CSV export lines and the revenue ledger."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)

# The nine event columns, in table and CSV order.
EVENT_COLUMNS = [
    "subscription_id",
    "customer_id",
    "customer_name",
    "plan_name",
    "mrr_amount",
    "previous_mrr",
    "status",
    "start_date",
    "end_date",
]

EVENT_FIELDS = [
    StructField("subscription_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("customer_name", StringType()),
    StructField("plan_name", StringType()),
    StructField("mrr_amount", MONEY),
    StructField("previous_mrr", MONEY),
    StructField("status", StringType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
]

EVENT_SCHEMA = StructType(EVENT_FIELDS)
BILLING_EVENTS_SCHEMA = StructType(EVENT_FIELDS + [StructField("ingested_at", TimestampType())])
BILLING_COLUMNS = EVENT_COLUMNS + ["ingested_at"]

# Billing log constraints: NOT NULL columns and VARCHAR widths.
BILLING_REQUIRED = ["customer_id", "mrr_amount", "status", "start_date"]
BILLING_WIDTHS = {
    "subscription_id": 50,
    "customer_id": 50,
    "customer_name": 100,
    "plan_name": 50,
    "status": 20,
}

LEDGER_COLUMNS = EVENT_COLUMNS + ["event_month", "mrr_type", "mrr_delta", "data_source"]
LEDGER_SCHEMA = StructType(
    EVENT_FIELDS
    + [
        StructField("event_month", DateType()),
        StructField("mrr_type", StringType()),
        StructField("mrr_delta", MONEY),
        StructField("data_source", StringType()),
    ]
)

SNAPSHOT_COLUMNS = [
    "customer_id",
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
]

_SNAPSHOT_TYPES = {"senior_citizen": ByteType(), "tenure": IntegerType(), "monthly_charges": DecimalType(8, 2)}
SNAPSHOT_SCHEMA = StructType([StructField(c, _SNAPSHOT_TYPES.get(c, StringType())) for c in SNAPSHOT_COLUMNS])

# Snapshot constraints: VARCHAR widths (customer_id is the key and NOT NULL).
SNAPSHOT_WIDTHS = {
    "customer_id": 50,
    "gender": 10,
    "partner": 5,
    "dependents": 5,
    "phone_service": 5,
    "multiple_lines": 20,
    "internet_service": 20,
    "online_security": 20,
    "online_backup": 20,
    "device_protection": 20,
    "tech_support": 20,
    "streaming_tv": 20,
    "streaming_movies": 20,
    "contract": 20,
    "paperless_billing": 5,
    "payment_method": 40,
    "total_charges": 20,
    "churn": 5,
}

# Columns that default to 0 when the source lacks them.
SNAPSHOT_DEFAULT_ZERO = ["senior_citizen", "tenure"]

CSV_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

PARSED_CSV_SCHEMA = StructType([StructField("line_id", LongType())] + EVENT_FIELDS)

__all__ = [
    "BILLING_COLUMNS",
    "BILLING_EVENTS_SCHEMA",
    "BILLING_REQUIRED",
    "BILLING_WIDTHS",
    "BooleanType",
    "CSV_LINES_SCHEMA",
    "EVENT_COLUMNS",
    "EVENT_SCHEMA",
    "LEDGER_COLUMNS",
    "LEDGER_SCHEMA",
    "PARSED_CSV_SCHEMA",
    "SNAPSHOT_COLUMNS",
    "SNAPSHOT_DEFAULT_ZERO",
    "SNAPSHOT_SCHEMA",
    "SNAPSHOT_WIDTHS",
]

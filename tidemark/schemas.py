"""Declared schemas and value lists of the operational source tables.

The source system declares these columns, limits and enumerations; reading with an explicit
schema keeps types stable (money as decimal, timestamps without zone) and lets Spark skip
schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "service_plans": _schema(
        ("plan_id", ID), ("plan_name", T.StringType()), ("plan_type", T.StringType()),
        ("monthly_fee", MONEY), ("data_limit_gb", T.DecimalType(6, 2)),
        ("call_minutes_limit", T.IntegerType()), ("sms_limit", T.IntegerType()), ("created_at", TS)),
    "customers": _schema(
        ("customer_id", T.StringType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("email", T.StringType()), ("phone_number", T.StringType()), ("date_of_birth", T.DateType()),
        ("gender", T.StringType()), ("address", T.StringType()), ("city", T.StringType()),
        ("country", T.StringType()), ("registration_date", T.DateType()),
        ("customer_status", T.StringType()), ("created_at", TS), ("updated_at", TS)),
    "customer_subscriptions": _schema(
        ("subscription_id", ID), ("customer_id", T.StringType()), ("plan_id", ID),
        ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("subscription_status", T.StringType()), ("created_at", TS)),
    "service_usage": _schema(
        ("usage_id", ID), ("customer_id", T.StringType()), ("subscription_id", ID),
        ("usage_date", T.DateType()), ("data_used_gb", T.DecimalType(8, 3)),
        ("call_minutes_used", T.IntegerType()), ("sms_used", T.IntegerType()),
        ("overage_charges", MONEY), ("created_at", TS)),
    "billing_events": _schema(
        ("billing_id", ID), ("customer_id", T.StringType()), ("subscription_id", ID),
        ("billing_date", T.DateType()), ("billing_period_start", T.DateType()),
        ("billing_period_end", T.DateType()), ("amount_due", MONEY), ("amount_paid", MONEY),
        ("payment_date", T.DateType()), ("payment_status", T.StringType()),
        ("payment_method", T.StringType()), ("created_at", TS)),
    "support_tickets": _schema(
        ("ticket_id", ID), ("customer_id", T.StringType()), ("created_date", T.DateType()),
        ("issue_type", T.StringType()), ("priority", T.StringType()), ("status", T.StringType()),
        ("resolved_date", T.DateType()), ("satisfaction_score", T.IntegerType()), ("created_at", TS)),
}

# Primary key of each source table (its first column).
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items()}

# Columns the source declares NOT NULL.
NOT_NULL = {
    "service_plans": ["plan_id", "plan_name", "plan_type", "monthly_fee"],
    "customers": ["customer_id", "first_name", "last_name", "registration_date"],
    "customer_subscriptions": ["subscription_id", "customer_id", "plan_id", "start_date"],
    "service_usage": ["usage_id", "customer_id", "subscription_id", "usage_date"],
    "billing_events": ["billing_id", "customer_id", "subscription_id", "billing_date",
                       "billing_period_start", "billing_period_end", "amount_due"],
    "support_tickets": ["ticket_id", "customer_id", "created_date"],
}

# Declared maximum lengths (characters) of text columns.
MAX_LENGTHS = {
    "service_plans": {"plan_name": 100, "plan_type": 20},
    "customers": {"customer_id": 20, "first_name": 100, "last_name": 100, "email": 200,
                  "phone_number": 20, "gender": 10, "city": 100, "country": 100,
                  "customer_status": 20},
    "customer_subscriptions": {"customer_id": 20, "subscription_status": 20},
    "service_usage": {"customer_id": 20},
    "billing_events": {"customer_id": 20, "payment_status": 20, "payment_method": 50},
    "support_tickets": {"customer_id": 20, "issue_type": 50, "priority": 20, "status": 20},
}

# Declared value lists of the enumerated columns (exact, case-sensitive).
ACCEPTED_VALUES = {
    ("service_plans", "plan_type"): ["prepaid", "postpaid"],
    ("customers", "gender"): ["Male", "Female", "Other"],
    ("customers", "customer_status"): ["active", "churned", "suspended"],
    ("customer_subscriptions", "subscription_status"): ["active", "cancelled", "upgraded", "downgraded"],
    ("billing_events", "payment_status"): ["paid", "overdue", "pending"],
    ("billing_events", "payment_method"): ["credit_card", "bank_transfer", "cash"],
    ("support_tickets", "issue_type"): ["billing", "technical", "plan_change", "other"],
    ("support_tickets", "priority"): ["low", "medium", "high"],
    ("support_tickets", "status"): ["open", "resolved", "escalated"],
}

# Declared numeric ranges (inclusive).
RANGES = {("support_tickets", "satisfaction_score"): (1, 5)}

# References from a child column to its parent table and column.
FOREIGN_KEYS = [
    ("customer_subscriptions", "customer_id", "customers", "customer_id"),
    ("customer_subscriptions", "plan_id", "service_plans", "plan_id"),
    ("service_usage", "customer_id", "customers", "customer_id"),
    ("service_usage", "subscription_id", "customer_subscriptions", "subscription_id"),
    ("billing_events", "customer_id", "customers", "customer_id"),
    ("billing_events", "subscription_id", "customer_subscriptions", "subscription_id"),
    ("support_tickets", "customer_id", "customers", "customer_id"),
]

# Defaults the source applies to omitted columns.
COLUMN_DEFAULTS = {
    "service_plans": {"created_at": "current_timestamp"},
    "customers": {"country": "Sri Lanka", "customer_status": "active",
                  "created_at": "current_timestamp", "updated_at": "current_timestamp"},
    "customer_subscriptions": {"subscription_status": "active", "created_at": "current_timestamp"},
    "service_usage": {"data_used_gb": 0, "call_minutes_used": 0, "sms_used": 0,
                      "overage_charges": 0, "created_at": "current_timestamp"},
    "billing_events": {"amount_paid": 0, "payment_status": "pending", "created_at": "current_timestamp"},
    "support_tickets": {"status": "open", "created_at": "current_timestamp"},
}

# Landing table names and the source each mirrors.
LANDING_TABLES = {
    "stg_service_plans": "service_plans",
    "stg_customers": "customers",
    "stg_subscriptions": "customer_subscriptions",
    "stg_service_usage": "service_usage",
    "stg_billing_events": "billing_events",
}

# Source columns that landing tables leave out.
LANDING_DROPPED = ["created_at", "updated_at", "address"]

SOURCE_TAG = "source_db"

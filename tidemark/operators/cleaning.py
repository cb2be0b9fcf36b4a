"""Cleaning of the landed operational tables.

Each function takes a raw DataFrame (source or landing schema) and returns the cleaned table.
De-duplication uses a keyed aggregation (``max_by`` / ``dropDuplicates`` on the id) so Spark
combines rows map-side before the shuffle; a hot key never forces one task to sort its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    moment, age_group, capitalize_first, floor_zero, initcap_words, plan_tier, trim_spaces,
)

OPEN_END = dt.date(9999, 12, 31)


def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, NULL ranking lowest.

    Rows equal in key and order must be copies. A ``row_number() = 1`` filter over the key:
    Spark keeps only the first row per key in each partition before the shuffle (window group
    limit), and columns a caller never reads are pruned from the scan.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove rows missing any required key."""
    return df.dropna(subset=cols)


def current_customer_rows(customers: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Latest row per customer_id by ``updated_at`` (NULL lowest), optionally only rows before a time."""
    if before is not None:
        customers = customers.filter(F.col("updated_at").isNull() | (F.col("updated_at") < moment(before)))
    return latest_per_key(customers, "customer_id", "updated_at")


def clean_customer_columns(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Normalise one customer row per id: trimmed text, lower email and status, word-capitalised
    gender, age group at ``as_of`` and the validity flag."""
    return df.select(
        "customer_id",
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        F.lower(trim_spaces("email")).alias("email"),
        "phone_number",
        "date_of_birth",
        initcap_words("gender").alias("gender"),
        trim_spaces("city").alias("city"),
        trim_spaces("country").alias("country"),
        "registration_date",
        F.lower("customer_status").alias("customer_status"),
        age_group("date_of_birth", _date(as_of)).alias("age_group"),
        F.col("email").isNotNull().alias("_is_valid"),
    )


def clean_customers(customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One cleaned row per customer: the latest row by ``updated_at``, normalised."""
    rows = drop_null_keys(customers, ["customer_id"])
    return clean_customer_columns(current_customer_rows(rows), as_of)


def clean_plans(plans: DataFrame) -> DataFrame:
    """Cleaned plan catalogue: trimmed names, lower plan types, unlimited (-1) limits as NULL, fee tier."""
    return plans.select(
        "plan_id",
        trim_spaces("plan_name").alias("plan_name"),
        F.lower("plan_type").alias("plan_type"),
        "monthly_fee",
        "data_limit_gb",
        F.nullif(F.col("call_minutes_limit"), F.lit(-1)).alias("call_minutes_limit"),
        F.nullif(F.col("sms_limit"), F.lit(-1)).alias("sms_limit"),
        plan_tier("monthly_fee").alias("plan_tier"),
    )


def is_active(end_date: Column, as_of: dt.date | str) -> Column:
    """Active at ``as_of``: open-ended, or ending on or after it (start date and status ignored)."""
    return end_date.isNull() | (end_date >= F.lit(_date(as_of)))


def clean_subscriptions(subs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Subscriptions with an effective end date (open end = 9999-12-31), lower status and an active flag."""
    return drop_null_keys(subs, ["subscription_id"]).select(
        "subscription_id", "customer_id", "plan_id", "start_date", "end_date",
        F.coalesce(F.col("end_date"), F.lit(OPEN_END)).alias("effective_end_date"),
        F.lower("subscription_status").alias("subscription_status"),
        is_active(F.col("end_date"), as_of).alias("is_active"),
    )


def clean_usage(usage: DataFrame) -> DataFrame:
    """One row per usage id with the four measures floored at zero; rows missing keys dropped."""
    rows = drop_null_keys(usage, ["usage_id", "customer_id", "usage_date"]).dropDuplicates(["usage_id"])
    return rows.select(
        "usage_id", "customer_id", "subscription_id", "usage_date",
        floor_zero("data_used_gb", "decimal(8,3)").alias("data_used_gb"),
        floor_zero("call_minutes_used", "int").alias("call_minutes_used"),
        floor_zero("sms_used", "int").alias("sms_used"),
        floor_zero("overage_charges", "decimal(10,2)").alias("overage_charges"),
    )


def overdue_flag(raw_status: Column, payment_date: Column, billing_date: Column,
                 as_of: dt.date | str, grace_days: int = 30) -> Column:
    """Overdue: the raw status is exactly 'overdue', or unpaid and billed more than
    ``grace_days`` before ``as_of``. Never NULL."""
    cutoff = F.date_sub(F.lit(_date(as_of)), grace_days)
    flag = (raw_status == "overdue") | (payment_date.isNull() & (billing_date < cutoff))
    return F.coalesce(flag, F.lit(False))


def clean_billing(bills: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per bill: amounts floored at zero, outstanding balance and overdue flag from the
    raw values, days to payment, lower status. One ``select`` so every derived column reads the
    raw input."""
    rows = drop_null_keys(bills, ["billing_id"]).dropDuplicates(["billing_id"])
    # greatest skips NULL, so an unknown payment leaves no balance.
    balance = F.greatest(F.col("amount_due") - F.col("amount_paid"), F.lit(0))
    return rows.select(
        "billing_id", "customer_id", "subscription_id", "billing_date",
        "billing_period_start", "billing_period_end",
        floor_zero("amount_due", "decimal(10,2)").alias("amount_due"),
        floor_zero("amount_paid", "decimal(10,2)").alias("amount_paid"),
        balance.cast("decimal(11,2)").alias("outstanding_balance"),
        "payment_date",
        F.lower("payment_status").alias("payment_status"),
        "payment_method",
        F.datediff("payment_date", "billing_date").alias("days_to_payment"),
        overdue_flag(F.col("payment_status"), F.col("payment_date"), F.col("billing_date"), as_of)
        .alias("is_overdue"),
    )


def repair_customer_batch(batch: DataFrame) -> DataFrame:
    """Repairs applied when a customer extract is loaded: gender stripped and capitalised,
    unknown statuses (NULL included) become 'active', and the validity flag is set."""
    valid_status = F.col("customer_status").isin("active", "churned", "suspended")
    return (batch
            .withColumn("gender", capitalize_first("gender"))
            .withColumn("customer_status", F.when(valid_status, F.col("customer_status")).otherwise("active"))
            .withColumn("_is_valid", F.col("email").isNotNull()))

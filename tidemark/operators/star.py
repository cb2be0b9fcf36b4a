"""Star schema: calendar, plan and customer dimensions, usage and billing facts.

Facts look up four keys: the subscription (for the plan), the current customer version, the
plan dimension and the calendar. Plans and the calendar are small and bounded, so they are
broadcast; subscriptions and customers grow with the business and join by shuffle, with
adaptive execution splitting a hot customer or subscription.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import surrogate_key, utilization_pct


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` up to, but excluding, ``end``."""
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    days = max((e - s).days, 0)
    return spark.range(days).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start: dt.date | str = "2024-01-01", end: dt.date | str = "2024-12-31") -> DataFrame:
    """Calendar dimension over ``[start, end)``: integer yyyyMMdd key, names padded to 9
    characters, numbers, quarter label, weekend flag; no holidays are known."""
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_of_week"),
        F.dayofmonth(d).alias("day_number"),
        F.month(d).alias("month_number"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def dim_service_plan(clean_plans_df: DataFrame) -> DataFrame:
    """Plan dimension: the cleaned catalogue with an MD5 key of the plan id."""
    return clean_plans_df.select(surrogate_key("plan_id").alias("plan_key"), *clean_plans_df.columns)


def dim_customer(history: DataFrame) -> DataFrame:
    """Customer dimension: one row per history version with its key, validity and current flag."""
    vf = F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss")
    return history.select(
        surrogate_key("customer_id", vf).alias("customer_key"),
        "customer_id", "first_name", "last_name", "email", "gender", "city", "country", "age_group",
        "registration_date", "customer_status", "customer_segment", "current_plan_name", "plan_start_date",
        F.col("valid_from").alias("plan_effective_from"),
        F.col("valid_to").alias("plan_effective_to"),
        F.col("valid_to").isNull().alias("is_current"),
        "previous_plan_name",
    )


def _lookups(events: DataFrame, date_col: str, subs: DataFrame, dim_cust: DataFrame,
             dim_plan: DataFrame, dim_dt: DataFrame, how: str) -> DataFrame:
    """Attach subscription plan, current customer key, plan key and date key to each event.

    Facts use inner joins (misses vanish); rejects use left joins to explain each miss.
    """
    sub = subs.select(F.col("subscription_id").alias("_sub_id"), F.col("plan_id").alias("_plan_id"))
    cust = (dim_cust.filter("is_current")
            .select(F.col("customer_id").alias("_cust_id"), "customer_key"))
    plan = dim_plan.select(F.col("plan_id").alias("_p_id"), "plan_key", "data_limit_gb")
    # The calendar is built from two dates, so its size is bounded by construction.
    cal = F.broadcast(dim_dt.select(F.col("full_date").alias("_day"), "date_key"))
    return (events
            .join(sub, F.col("subscription_id") == F.col("_sub_id"), how)
            .join(cust, F.col("customer_id") == F.col("_cust_id"), how)
            .join(plan, F.col("_plan_id") == F.col("_p_id"), how)
            .join(cal, F.col(date_col) == F.col("_day"), how))


def _reason() -> F.Column:
    return (F.when(F.col("_sub_id").isNull(), "unknown_subscription")
            .when(F.col("customer_key").isNull(), "unknown_customer")
            .when(F.col("plan_key").isNull(), "unknown_plan")
            .when(F.col("date_key").isNull(), "outside_calendar"))


#: SQL for the month of a fact row, as yyyyMM.
MONTH = "date_key div 100"


def together_by_month(rows: DataFrame) -> DataFrame:
    """Bring rows together by the month of their date key, so that a month is written to few files; adaptive
    execution splits months that are too large for one task."""
    return rows.withColumn("_month", F.expr(MONTH)).hint("rebalance", "_month")


def fact_service_usage(usage: DataFrame, subs: DataFrame, dim_cust: DataFrame, dim_plan: DataFrame,
                       dim_dt: DataFrame, weeks_per_month: int = 4, by_month: bool = False) -> DataFrame:
    """Weekly usage fact: keys, cleaned measures and utilisation of a week's share of the limit.

    Rows lacking any lookup are dropped; ``fact_rejects`` lists them. ``by_month`` brings a month's rows
    together for writing, before they get their long hashed keys.
    """
    j = _lookups(usage, "usage_date", subs, dim_cust, dim_plan, dim_dt, "inner")
    return (together_by_month(j) if by_month else j).select(
        surrogate_key("usage_id").alias("usage_key"), "customer_key", "plan_key", "date_key",
        "data_used_gb", "call_minutes_used", "sms_used", "overage_charges",
        utilization_pct("data_used_gb", "data_limit_gb", weeks_per_month).alias("data_utilization_pct"),
    )


def fact_billing_events(bills: DataFrame, subs: DataFrame, dim_cust: DataFrame, dim_plan: DataFrame,
                        dim_dt: DataFrame, by_month: bool = False) -> DataFrame:
    """Billing fact: keys, amounts, balance, days to pay, overdue flag, status and method.

    The date key is the billing date's, which falls in the month after the service period.
    ``by_month`` is as for ``fact_service_usage``.
    """
    j = _lookups(bills, "billing_date", subs, dim_cust, dim_plan, dim_dt, "inner")
    return (together_by_month(j) if by_month else j).select(
        surrogate_key("billing_id").alias("billing_key"), "customer_key", "plan_key", "date_key",
        "amount_due", "amount_paid", "outstanding_balance", "days_to_payment", "is_overdue",
        "payment_status", "payment_method",
    )


def fact_rejects(usage: DataFrame, bills: DataFrame, subs: DataFrame, dim_cust: DataFrame,
                 dim_plan: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Cleaned usage and billing rows the facts drop, each with the first lookup that fails."""
    u = (_lookups(usage, "usage_date", subs, dim_cust, dim_plan, dim_dt, "left")
         .select(F.lit("service_usage").alias("fact"), F.col("usage_id").alias("source_id"),
                 _reason().alias("reason")))
    b = (_lookups(bills, "billing_date", subs, dim_cust, dim_plan, dim_dt, "left")
         .select(F.lit("billing_events").alias("fact"), F.col("billing_id").alias("source_id"),
                 _reason().alias("reason")))
    return u.unionByName(b).filter(F.col("reason").isNotNull())

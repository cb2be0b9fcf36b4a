"""Cohort and coverage jobs: campaign samples, treatment groups, expected billing months and
usage weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import periods, sampling
from tidemark.plans.warehouse import warehouse_for

HOLDOUT_SEED = "holdout-2024"
HOLDOUT_RATE = 0.10
GROUP_SEED = "groups-2024"
# Treatment groups and their weights, in assignment order.
GROUPS = [("control", 0.5), ("offer_a", 0.3), ("offer_b", 0.2)]
FIRST_MONTH, LAST_MONTH = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
FIRST_MONDAY, LAST_MONDAY = dt.date(2024, 1, 1), dt.date(2024, 6, 24)


def campaign_holdout_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """An exact-size, reproducible holdout of non-churned customers."""
    w = warehouse_for(spark, source_dir)
    pop = w.stg_customers.filter(~F.coalesce(F.col("customer_status") == "churned", F.lit(False)))
    return sampling.exact_sample(pop.select("customer_id"), "customer_id", HOLDOUT_SEED, HOLDOUT_RATE)


def weighted_group_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer assigned reproducibly to a weighted treatment group."""
    w = warehouse_for(spark, source_dir)
    return sampling.weighted_groups(w.stg_customers.select("customer_id"), "customer_id", GROUP_SEED, GROUPS)


def subscription_billing_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months each subscription should be billed for, flagged when a bill exists."""
    w = warehouse_for(spark, source_dir)
    return periods.subscription_billing_periods(w.stg_subscriptions, w.stg_billing_events, FIRST_MONTH, LAST_MONTH)


def usage_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription weeks that should have a usage record but have none."""
    w = warehouse_for(spark, source_dir)
    return periods.usage_gaps(w.stg_subscriptions, w.stg_service_usage, FIRST_MONDAY, LAST_MONDAY)

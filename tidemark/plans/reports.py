"""Report jobs over a folder of source tables.

Each job takes the session and the folder holding the source tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import analytics
from tidemark.plans.warehouse import AS_OF, Warehouse, warehouse_for


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return warehouse_for(spark, source_dir)


def plan_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which plans earn the most, and how much do their customers churn."""
    w = _wh(spark, source_dir)
    return analytics.plan_performance(w.fact_billing_events, w.dim_service_plan, w.dim_customer)


def churn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by last billed plan tier, age group and city."""
    w = _wh(spark, source_dir)
    return analytics.churn_by_segment(w.stg_customers, w.stg_billing_events, w.stg_subscriptions,
                                      w.stg_service_plans)


def overage_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn and satisfaction of customers with and without an overage week."""
    w = _wh(spark, source_dir)
    return analytics.overage_churn(w.fact_service_usage, w.dim_customer, w.src.tickets)


def usage_churn_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by band of mean weekly utilisation."""
    w = _wh(spark, source_dir)
    return analytics.usage_churn_profile(w.fact_service_usage, w.dim_customer)


def plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every plan change labelled upgrade, downgrade, none or unknown, with fee steps."""
    w = _wh(spark, source_dir)
    return analytics.plan_changes(w.stg_subscriptions, w.stg_service_plans)


def downgrade_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every plan downgrade, for a retention offer."""
    return (plan_changes(spark, source_dir).filter("direction = 'downgrade'")
            .select("customer_id", "subscription_id", "change_date", "from_plan_id", "to_plan_id", "steps"))


def plan_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills and churn around each customer's last plan change, by direction."""
    w = _wh(spark, source_dir)
    changes = analytics.plan_changes(w.stg_subscriptions, w.stg_service_plans)
    return analytics.plan_change_impact(changes, w.stg_billing_events, w.stg_customers, w.stg_subscriptions)


def late_payment_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late and overdue bill rates overall, by age group and by plan type."""
    w = _wh(spark, source_dir)
    return analytics.late_payment_rates(w.stg_billing_events, w.stg_customers, w.stg_subscriptions,
                                        w.stg_service_plans)


def payment_risk_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed customers segmented by how often they pay late."""
    return analytics.payment_risk_segments(_wh(spark, source_dir).stg_billing_events)


def ticket_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by recent support ticket count."""
    w = _wh(spark, source_dir)
    return analytics.ticket_churn(w.stg_customers, w.stg_subscriptions, w.src.tickets, AS_OF)


def ticket_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from a churned customer's last ticket to churn."""
    w = _wh(spark, source_dir)
    return analytics.ticket_lead_time(w.stg_customers, w.stg_subscriptions, w.src.tickets)


def warehouse_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row headline numbers of the warehouse."""
    w = _wh(spark, source_dir)
    changes = analytics.plan_changes(w.stg_subscriptions, w.stg_service_plans)
    return analytics.warehouse_summary(w.stg_customers, changes, w.stg_billing_events,
                                       w.fact_service_usage, w.fact_billing_events)


def revenue_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual revenue lost with churned Basic-tier customers and the recoverable part."""
    w = _wh(spark, source_dir)
    return analytics.revenue_at_risk(w.stg_customers, w.stg_billing_events, w.stg_subscriptions,
                                     w.stg_service_plans)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, collected and outstanding amounts per service month and tier."""
    w = _wh(spark, source_dir)
    return analytics.monthly_revenue(w.stg_billing_events, w.stg_subscriptions, w.stg_service_plans)


def overdue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collections list of customers with overdue bills."""
    w = _wh(spark, source_dir)
    return analytics.overdue_customers(w.stg_billing_events, w.stg_customers)


def rolling_monthly_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly data per customer with trailing averages."""
    return analytics.rolling_monthly_usage(_wh(spark, source_dir).stg_service_usage)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate active customers per month and plan."""
    w = _wh(spark, source_dir)
    return analytics.approx_monthly_active_customers(w.stg_service_usage, w.stg_subscriptions)


def utilisation_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate utilisation percentiles per plan."""
    w = _wh(spark, source_dir)
    return analytics.utilisation_quantiles(w.fact_service_usage, w.dim_service_plan)

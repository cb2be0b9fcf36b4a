"""Alert jobs in batch: the 80% data-limit alert and the repeated-ticket alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import alerts
from tidemark.plans.warehouse import warehouse_for

DATA_ALERT_PCT = 80
TICKET_ALERT_COUNT = 2
TICKET_ALERT_DAYS = 30


def usage_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First usage row per subscription and month at which data reaches 80% of the limit."""
    w = warehouse_for(spark, source_dir)
    rows = alerts.alert_rows(w.stg_service_usage, w.stg_subscriptions, w.stg_service_plans)
    return alerts.usage_alerts(rows, DATA_ALERT_PCT)


def ticket_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with two or more tickets within 30 days, from the day they first qualify."""
    w = warehouse_for(spark, source_dir)
    return alerts.ticket_alerts(w.src.tickets, TICKET_ALERT_COUNT, TICKET_ALERT_DAYS)

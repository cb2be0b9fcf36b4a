"""Laws over whole jobs: facts and rejects partition the cleaned rows, and features at a date
do not change when everything dated after that date is removed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators.analytics import plan_changes
from tidemark.plans.warehouse import Warehouse


def test_fact_rows_plus_rejects_equal_clean_rows(spark):
    w = Warehouse(spark, data_dir("odd"))
    rejects = w.fact_rejects.groupBy("fact").count().collect()
    dropped = {r.fact: r["count"] for r in rejects}
    assert w.fact_service_usage.count() + dropped.get("service_usage", 0) == w.stg_service_usage.count()
    assert w.fact_billing_events.count() + dropped.get("billing_events", 0) == w.stg_billing_events.count()
    assert w.fact_rejects.groupBy("fact", "source_id").count().filter("count > 1").count() == 0


class _Truncated:
    """Source tables as they would have looked on a date: later rows gone, later payments and
    resolutions unknown."""

    def __init__(self, src, day: dt.date):
        d = F.lit(day)
        self.customers = src.customers
        self.plans = src.plans
        self.subscriptions = src.subscriptions.filter(F.col("start_date") <= d)
        self.usage = src.usage.filter(F.col("usage_date") <= d)
        later_paid = F.col("payment_date") > d
        self.billing = (src.billing.filter(F.col("billing_date") <= d)
                        .withColumn("payment_date", F.when(later_paid, F.lit(None).cast("date"))
                                    .otherwise(F.col("payment_date"))))
        later_resolved = F.col("resolved_date") > d
        self.tickets = (src.tickets.filter(F.col("created_date") <= d)
                        .withColumn("satisfaction_score", F.when(later_resolved, F.lit(None).cast("int"))
                                    .otherwise(F.col("satisfaction_score")))
                        .withColumn("resolved_date", F.when(later_resolved, F.lit(None).cast("date"))
                                    .otherwise(F.col("resolved_date"))))

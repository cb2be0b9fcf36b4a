"""Expected periods: billing months and usage weeks a subscription should produce.

Each subscription is expanded with ``sequence`` + ``explode`` into the calendar periods it
covers, clipped to the reporting window, so no calendar join is needed and the expansion is
bounded by the window length per subscription.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def billing_periods(clean_subs: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """One row per subscription and calendar month (``first_month`` to ``last_month``, given
    by their first days) whose first day is on or before the subscription's effective end and
    whose last day is on or after its start; billed the day after the month ends."""
    lo, hi = F.lit(first_month), F.lit(last_month)
    s = clean_subs.filter((F.col("start_date") <= F.col("effective_end_date"))
                          & (F.col("effective_end_date") >= lo)
                          & (F.col("start_date") <= F.last_day(hi)))
    months = F.sequence(F.greatest(F.trunc("start_date", "month"), lo),
                        F.least(F.trunc("effective_end_date", "month"), hi), F.expr("interval 1 month"))
    out = s.select("subscription_id", "customer_id", "plan_id", F.explode(months).alias("period_start"))
    return out.select("subscription_id", "customer_id", "plan_id", "period_start",
                      F.last_day("period_start").alias("period_end"),
                      F.date_add(F.last_day("period_start"), 1).alias("billing_date"))


def subscription_billing_periods(clean_subs: DataFrame, clean_bills: DataFrame, first_month: dt.date,
                                 last_month: dt.date) -> DataFrame:
    """Billing months per subscription, flagged when a bill exists for the month."""
    periods = billing_periods(clean_subs, first_month, last_month)
    billed = (clean_bills.select(F.col("subscription_id").alias("_s"), F.col("billing_period_start").alias("_p"))
              .distinct().withColumn("has_bill", F.lit(True)))
    j = periods.join(billed, (F.col("subscription_id") == F.col("_s")) & (F.col("period_start") == F.col("_p")),
                     "left")
    return j.select(*periods.columns, F.coalesce(F.col("has_bill"), F.lit(False)).alias("has_bill"))


def expected_weeks(clean_subs: DataFrame, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """One row per subscription and Monday in ``[first_monday, last_monday]`` that lies
    within ``[start_date, effective_end_date]``."""
    lo, hi = F.lit(first_monday), F.lit(last_monday)
    s = clean_subs.filter((F.col("start_date") <= F.col("effective_end_date"))
                          & (F.col("effective_end_date") >= lo) & (F.col("start_date") <= hi))
    # First Monday on or after the later of the start and the window start.
    begin = F.greatest(F.col("start_date"), lo)
    first = F.date_add(begin, F.pmod(F.lit(7) - F.datediff(begin, lo) % 7, F.lit(7)).cast("int"))
    end = F.least(F.col("effective_end_date"), hi)
    mondays = F.when(first <= end, F.sequence(first, end, F.expr("interval 7 days"))).otherwise(F.array())
    return s.select("subscription_id", "customer_id", F.explode(mondays).alias("week_start"))


def usage_gaps(clean_subs: DataFrame, clean_usage_df: DataFrame, first_monday: dt.date,
               last_monday: dt.date) -> DataFrame:
    """Expected subscription weeks with no usage row of that subscription dated in the week
    (Monday to Sunday); the usage row's customer does not matter."""
    weeks = expected_weeks(clean_subs, first_monday, last_monday)
    seen = (clean_usage_df.select("subscription_id", F.date_trunc("week", "usage_date").cast("date").alias("week_start"))
            .distinct())
    return weeks.join(seen, ["subscription_id", "week_start"], "left_anti").select(
        "subscription_id", "customer_id", "week_start")

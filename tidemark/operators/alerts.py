"""Alert rules in batch: data-limit crossings and repeated support tickets.

Both are "first time a running total reaches a threshold" questions. Running totals over raw
rows would put a hot subscription's or customer's whole month into one sorted window, so
both first total coarse blocks (map-side combined), find the block where the threshold is
crossed, and only then look at individual rows inside that one block, which is bounded in
size by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alert_rows(clean_usage_df: DataFrame, clean_subs: DataFrame, clean_plans_df: DataFrame) -> DataFrame:
    """Usage rows of subscriptions whose plan has a positive data limit, with the
    subscription's customer, the plan's limit and the calendar month."""
    subs = clean_subs.select(F.col("subscription_id").alias("_sid"), F.col("customer_id").alias("_cid"),
                             F.col("plan_id").alias("_pid"))
    plans = (clean_plans_df.filter(F.col("data_limit_gb") > 0)
                       .select(F.col("plan_id").alias("_p"), "data_limit_gb"))
    return (clean_usage_df.select("usage_id", "subscription_id", "usage_date", "data_used_gb")
            .join(subs, F.col("subscription_id") == F.col("_sid"))
            .join(plans, F.col("_pid") == F.col("_p"))
            .select("subscription_id", F.col("_cid").alias("customer_id"), "usage_id", "usage_date",
                    "data_used_gb", "data_limit_gb", F.trunc("usage_date", "month").alias("month")))


def usage_alerts(rows: DataFrame, pct: int = 80, block_bits: int = 20) -> DataFrame:
    """Per subscription and month, the first row (by usage date, then id) at which the running
    sum of data reaches ``pct`` percent of the plan's monthly limit.

    Rows are grouped into blocks of (usage date, id range of ``2**block_bits`` ids); block
    totals and their running sum find the crossing block, and only that block's rows (at most
    ``2**block_bits``, as ids are unique) are ordered individually.
    """
    group = ["subscription_id", "month"]
    # Data is never negative, so the sum passes the limit at one block and one row only.
    passes = (F.col("_cum") * 100 >= F.col("data_limit_gb") * pct) & (F.col("_before") * 100 < F.col("data_limit_gb") * pct)
    blocks = (rows.withColumn("_block", F.shiftright("usage_id", block_bits))
              .groupBy(*group, "data_limit_gb", "usage_date", "_block").agg(F.sum("data_used_gb").alias("_gb")))
    w = (Window.partitionBy(*group).orderBy("usage_date", "_block")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    crossing = (blocks.withColumn("_cum", F.sum("_gb").over(w)).withColumn("_before", F.col("_cum") - F.col("_gb")).filter(passes)
                .select(*group, F.col("usage_date").alias("_d"), F.col("_block").alias("_b"), F.col("_before").alias("_start")))
    inside = (rows.withColumn("_block", F.shiftright("usage_id", block_bits))
              .join(crossing, [*group], "inner")
              .filter((F.col("usage_date") == F.col("_d")) & (F.col("_block") == F.col("_b"))))
    w2 = (Window.partitionBy(*group).orderBy("usage_id")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hit = (inside.withColumn("_cum", F.col("_start") + F.sum("data_used_gb").over(w2))
           .withColumn("_before", F.col("_cum") - F.col("data_used_gb")).filter(passes))
    return hit.select("subscription_id", "customer_id", "month", "usage_id", "usage_date",
                      F.col("_cum").cast("decimal(18,3)").alias("cumulative_gb"), "data_limit_gb")


def ticket_alerts(tickets: DataFrame, n: int = 2, days: int = 30) -> DataFrame:
    """Customers with at least ``n`` tickets created within ``days`` days (the day and the
    ``days - 1`` before it), with the first qualifying day and the tickets in that window.

    Tickets are first counted per customer and day, so the rolling window per customer runs
    over distinct days, bounded by the calendar however many tickets a customer files.
    """
    daily = tickets.groupBy("customer_id", "created_date").agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy("customer_id").orderBy(F.unix_date("created_date"))
         .rangeBetween(-(days - 1), 0))
    rolled = daily.withColumn("_in_window", F.sum("_c").over(w)).filter(F.col("_in_window") >= n)
    first = rolled.groupBy("customer_id").agg(
        F.min_by(F.struct("created_date", "_in_window"), "created_date").alias("_f"))
    return first.select("customer_id", F.col("_f.created_date").alias("first_alert_date"),
                        F.col("_f._in_window").cast("long").alias("tickets_in_window"))

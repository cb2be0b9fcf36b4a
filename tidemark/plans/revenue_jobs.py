"""Jobs on money and plans: reconciliation of the facts, recurring revenue, campaign results and better-fitting plans."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analytics, features, quality, sampling
from tidemark.plans.cohort_jobs import GROUP_SEED, GROUPS
from tidemark.plans.feature_jobs import FEATURE_DATE, HORIZON_DAYS
from tidemark.plans.storage import write_table
from tidemark.plans.warehouse import Warehouse, warehouse_for
from tidemark.session import new_work_dir

#: Each fact's source id, day and the measures that are reconciled.
MEASURES = {"service_usage": ("usage_id", "usage_date", ["data_used_gb", "overage_charges"]),
            "billing_events": ("billing_id", "billing_date", ["amount_due", "amount_paid"])}
PARTS = ["source_total", "repeats", "repairs", "rejected", "fact_total"]


def reconcile(w: Warehouse, fact: str) -> DataFrame:
    """Source total, repeated rows, repairs, rejected rows and fact total of one fact's measures by month.

    Source rows are taken together by id first, so one pass over them gives their totals, repeats and repairs.
    """
    key, day, measures = MEASURES[fact]
    raw, clean, stored = {"service_usage": (w.src.usage, w.stg_service_usage, w.fact_service_usage),
                          "billing_events": (w.src.billing, w.stg_billing_events, w.fact_billing_events)}[fact]

    def sums(rows: DataFrame, month: str, **values: str) -> DataFrame:
        """One row for each month and measure; ``{m}`` in a value stands for the measure, parts left out are 0."""
        return rows.select(F.expr(month).alias("month"), F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), *[
            F.expr(values.get(p, "0").format(m=f"coalesce({m}, 0)")).cast("decimal(24,3)").alias(p) for p in PARTS]) for m in measures])))

    once = raw.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in (day, *measures)])
    rejects = w.fact_rejects.filter(F.col("fact") == fact).select(F.col("source_id").alias(key))
    pieces = [sums(once, f"trunc({day}, 'month')", source_total="n * {m}", repeats="(n - 1) * {m}", repairs="greatest(-{m}, 0)"),
              sums(clean.join(rejects, key, "left_semi"), f"trunc({day}, 'month')", rejected="{m}"),
              sums(stored, "to_date(string(date_key div 100), 'yyyyMM')", fact_total="{m}")]
    return reduce(DataFrame.union, pieces).groupBy("measure", "month").agg(
        *[F.sum(p).cast("decimal(24,3)").alias(p) for p in PARTS]).selectExpr(f"'{fact}' as fact", "*")


def require_balance(report: DataFrame) -> DataFrame:
    """The report, or an error that names every month whose totals don't add up."""
    wrong = report.filter("source_total - repeats + repairs - rejected <> fact_total").select("fact", "measure", "month").collect()
    if wrong:
        raise quality.QualityError("months that don't balance: " + ", ".join(sorted(f"{r['fact']}/{r['measure']} {r['month']:%Y-%m}" for r in wrong)))
    return report


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How usage and money in the source become the totals of the facts, month by month."""
    w = warehouse_for(spark, source_dir)
    report = reduce(DataFrame.union, [reconcile(w, fact) for fact in MEASURES])
    return require_balance(write_table(report, f"{new_work_dir(spark, 'reconciliation')}/report"))


def recurring_revenue_movement(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2024, 1, 1),
                               last: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Monthly recurring revenue: gained with new customers, changed with plans, lost with leavers.

    A customer's fee is summed for each month end, and each month looks at two of them.
    """
    w = warehouse_for(spark, source_dir)
    plans = w.stg_service_plans.select("plan_id", "monthly_fee")
    ends = f"transform(sequence(add_months(date'{first}', -1), date'{last}', interval 1 month), m -> last_day(m))"
    fees = (w.stg_subscriptions.join(plans, "plan_id", "left").selectExpr("customer_id", "coalesce(monthly_fee, 0) as fee", f"""explode(filter(
        {ends}, d -> d between start_date and effective_end_date)) as day""").groupBy("customer_id", "day").agg(F.sum("fee").alias("fee")))
    sides = fees.selectExpr("customer_id", """inline(array(
        struct(trunc(day, 'month') as month, fee as closing, cast(null as decimal(20,2)) as opening),
        struct(add_months(trunc(day, 'month'), 1) as month, cast(null as decimal(20,2)) as closing, fee as opening)))""")
    both = sides.groupBy("customer_id", "month").agg(F.max("opening").alias("opening"), F.max("closing").alias("closing"))
    moves = {"opening": "opening", "gained": "if(opening is null, closing, 0)", "expansion": "greatest(closing - opening, 0)",
             "contraction": "greatest(opening - closing, 0)", "lost": "if(closing is null, opening, 0)", "closing": "closing"}
    # greatest skips nulls, so a customer on one side only neither grows nor shrinks.
    found = both.groupBy("month").agg(F.count("closing").alias("customers"), *[F.sum(F.expr(v)).alias(k) for k, v in moves.items()])
    months = spark.range(1).selectExpr(f"explode(sequence(date'{first}', date'{last}', interval 1 month)) as month")
    return months.join(found, "month", "left").selectExpr(
        "month", "coalesce(customers, 0) as customers", *[f"cast(coalesce({k}, 0) as decimal(20,2)) as {k}" for k in moves])


def campaign_results(spark: SparkSession, source_dir: str, as_of: dt.date = FEATURE_DATE, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Losses and later revenue of each treatment group, and how its losses differ from the control group's, by segment.

    ``low`` and ``high`` bound the difference with 95 % confidence.
    """
    w = warehouse_for(spark, source_dir)
    people = features.profile_features(w.src.customers, w.stg_subscriptions, w.stg_service_plans, as_of).filter("has_plan").select("customer_id", "segment")
    label = features.churn_label(w.stg_customers, analytics.churn_dates(w.stg_subscriptions), as_of, horizon_days)
    groups = sampling.weighted_groups(w.stg_customers.select("customer_id"), "customer_id", GROUP_SEED, GROUPS)
    revenue = w.stg_billing_events.filter(f"billing_period_start > date'{as_of}'").groupBy("customer_id").agg(F.sum("amount_due").alias("revenue"))
    treated = people.join(label, "customer_id", "left").join(groups, "customer_id").join(revenue, "customer_id", "left")
    counts = (treated.withColumn("segment", F.explode(F.array("segment", F.lit("all")))).groupBy("segment", "group_name").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("churned_within_horizon").alias("lost"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
        .selectExpr("segment", "group_name", "customers", "lost", "lost / customers as loss_rate", "cast(revenue as double) / customers as revenue_per_customer"))
    control = counts.filter("group_name = 'control'").selectExpr("segment as _segment", "loss_rate as c", "customers as m")
    spread = "1.96 * sqrt(loss_rate * (1 - loss_rate) / customers + c * (1 - c) / m)"
    compared = counts.join(control, F.expr("segment <=> _segment and group_name <> 'control'"), "left")
    return compared.selectExpr(*counts.columns, "loss_rate - c as difference", f"loss_rate - c - {spread} as low", f"loss_rate - c + {spread} as high")


def plan_right_sizing(spark: SparkSession, source_dir: str, last_day: dt.date = dt.date(2024, 6, 30), months: int = 3) -> DataFrame:
    """For every running subscription the cheapest plan that covers its highest monthly use of the last months, and what it saves."""
    w = warehouse_for(spark, source_dir)
    used = w.stg_service_usage.filter(f"usage_date > last_day(add_months(date'{last_day}', -{months})) and usage_date <= date'{last_day}'")
    monthly = used.groupBy("subscription_id", F.trunc("usage_date", "month").alias("month")).agg(
        F.sum("data_used_gb").alias("data"), F.sum("call_minutes_used").alias("minutes"), F.sum("sms_used").alias("sms"), F.sum("overage_charges").alias("overage"))
    peaks = monthly.groupBy("subscription_id").agg(
        F.max("data").cast("decimal(18,3)").alias("peak_data_gb"), F.max("minutes").alias("peak_call_minutes"), F.max("sms").alias("peak_sms"),
        (F.coalesce(F.sum("overage"), F.lit(0)) / F.count(F.lit(1))).alias("overage"))
    plans = w.stg_service_plans
    # The catalogue is one row here, so each subscription looks through it without a join of pairs.
    offers = plans.filter("monthly_fee > 0 and data_limit_gb > 0").agg(F.array_sort(F.collect_list(F.struct(
        "monthly_fee", "plan_id", "data_limit_gb", "call_minutes_limit", "sms_limit"))).alias("offers"))
    running = w.stg_subscriptions.filter(f"date'{last_day}' between start_date and effective_end_date").select("subscription_id", "customer_id", "plan_id")
    fees = plans.select("plan_id", F.col("monthly_fee").alias("fee"))
    covering = """get(filter(offers, p -> p.data_limit_gb >= coalesce(peak_data_gb, 0) and coalesce(p.call_minutes_limit >= peak_call_minutes, true)
        and coalesce(p.sms_limit >= peak_sms, true)), 0)"""
    return (running.join(peaks, "subscription_id").join(fees, "plan_id", "left").crossJoin(F.broadcast(offers)).withColumn("best", F.expr(covering))
            .withColumn("monthly_cost", F.expr("cast(round(fee + overage, 2) as decimal(20,2))"))
            .selectExpr("subscription_id", "customer_id", "plan_id", "peak_data_gb", "peak_call_minutes", "peak_sms", "monthly_cost",
                        "best.plan_id as best_plan_id", "cast(monthly_cost - best.monthly_fee as decimal(20,2)) as monthly_saving"))

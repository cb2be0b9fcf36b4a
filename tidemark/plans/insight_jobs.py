"""Jobs that follow customers and revenue over time: retention, leakage, timelines, warning signs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.operators import analytics
from tidemark.plans.feature_jobs import FEATURE_DATE, build_feature_table
from tidemark.plans.storage import write_table
from tidemark.plans.warehouse import warehouse_for
from tidemark.session import new_work_dir

LATE_DAYS = 14


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who are subscribed at the end of every later month."""
    w = warehouse_for(spark, source_dir)
    last = f"date'{w.as_of.isoformat()}'"
    spans = w.stg_subscriptions.filter("effective_end_date >= start_date").select("customer_id", "start_date", "effective_end_date")
    first = spans.groupBy("customer_id").agg(F.trunc(F.min("start_date"), "month").alias("cohort_month")).filter(f"cohort_month <= {last}")
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("customers"))
    months = sizes.selectExpr("cohort_month", "customers", f"""posexplode(
        sequence(cohort_month, trunc({last}, 'month'), interval 1 month)) as (months_after, month)""")
    held = spans.filter(f"start_date <= {last}").join(first, "customer_id").selectExpr("customer_id", "cohort_month", f"""explode(filter(
        sequence(trunc(start_date, 'month'), trunc(least(effective_end_date, {last}), 'month'), interval 1 month),
        m -> last_day(m) between start_date and effective_end_date)) as month""")
    retained = held.distinct().groupBy("cohort_month", "month").agg(F.count("*").alias("retained"))
    return months.join(retained, ["cohort_month", "month"], "left").selectExpr(
        "cohort_month", "months_after", "customers", "coalesce(retained, 0) as retained", "coalesce(retained, 0) / customers as retention")


def revenue_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subscription and month: plan fee plus overage charges, against what was billed."""
    w = warehouse_for(spark, source_dir)
    money = "cast({} as decimal(20,2))"
    billed = w.stg_billing_events.groupBy("subscription_id", F.trunc("billing_period_start", "month").alias("month")).agg(
        F.count("*").alias("bills"), F.sum("amount_due").alias("billed"))
    overage = w.stg_service_usage.filter("overage_charges > 0").groupBy(
        "subscription_id", F.trunc("usage_date", "month").alias("month")).agg(F.sum("overage_charges").alias("overage"))
    plans = w.stg_service_plans.select("plan_id", F.col("monthly_fee").alias("plan_fee"))
    owners = w.stg_subscriptions.select("subscription_id", "customer_id", "plan_id").join(plans, "plan_id", "left")
    return (billed.join(overage, ["subscription_id", "month"], "full").join(owners, "subscription_id", "left")
            .selectExpr("subscription_id", "month", "customer_id", "plan_fee", f"{money.format('coalesce(overage, 0)')} as overage",
                        "coalesce(bills, 0) as bills", f"{money.format('coalesce(billed, 0)')} as billed")
            .withColumn("unbilled", F.expr("cast(plan_fee + overage - billed as decimal(22,2))")))


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's registration, plan changes, overage, tickets, payment trouble and end, in order."""
    w = warehouse_for(spark, source_dir)
    bills, none = w.stg_billing_events, "cast(null as string)"
    kinds = [
        ("registered", w.stg_customers, "registration_date", "cast(null as long)", none),
        ("plan_change", analytics.plan_changes(w.stg_subscriptions, w.stg_service_plans), "change_date", "subscription_id", "direction"),
        ("overage", w.stg_service_usage.filter("overage_charges > 0"), "usage_date", "usage_id", none),
        ("ticket", w.src.tickets, "created_date", "ticket_id", "issue_type"),
        ("overdue_bill", bills.filter("is_overdue"), "billing_date", "billing_id", none),
        ("late_payment", bills.filter(f"days_to_payment > {LATE_DAYS}"), "payment_date", "billing_id", none),
        ("cancelled", w.stg_subscriptions.filter("subscription_status = 'cancelled' and end_date is not null"), "end_date", "subscription_id", none),
    ]
    events = None
    for place, (kind, rows, day, source_id, detail) in enumerate(kinds):
        part = rows.selectExpr("customer_id", f"{day} as event_date", f"'{kind}' as event_type", f"{place} as place",
                               f"{source_id} as source_id", f"{detail} as detail")
        events = part if events is None else events.unionByName(part)
    return numbered(events)


#: Ids that one block of a day's events spans.
BLOCK_IDS = 65_536


def numbered(events: DataFrame) -> DataFrame:
    """Number each customer's events by ``event_date``, ``place`` and ``source_id``, with the days since the one before.

    A customer may have a large share of all events, so only blocks (a day, a kind and a range of ids) are put in order
    in one task. Their sizes are added up over the customer's blocks, and an event's number is its number in
    the block plus the events of all earlier blocks.
    """
    keys = ["customer_id", "event_date", "place", "block"]
    events = events.withColumn("block", F.expr(f"source_id div {BLOCK_IDS}"))
    order = "over (partition by customer_id order by event_date, place, block)"
    before = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).selectExpr(
        *[f"{k} as _{k}" for k in keys], f"sum(n) {order} - n as earlier", f"lag(event_date) {order} as previous_date")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    place = f"row_number() over (partition by {', '.join(keys)} order by source_id)"
    return events.withColumn("number", F.expr(place)).join(before, same).selectExpr(
        "customer_id", "earlier + number as event_number", "event_date", "event_type", "source_id", "detail",
        "if(number > 1, 0, datediff(event_date, previous_date)) as days_since_previous")


#: Ranges that a feature's values are cut into, each put in order by a task of its own.
RANGES = 64


def with_lower_counts(counts: DataFrame) -> DataFrame:
    """``counts`` (feature, value, yes, no) with ``below``: the sum of ``no`` over the feature's smaller values.

    Values are cut into ranges at approximate quantiles. Ranges are added up over a feature, values over a range.
    """
    shares = ", ".join(str(i / RANGES) for i in range(1, RANGES))
    cuts = counts.groupBy("feature").agg(F.expr(f"percentile_approx(value, array({shares}))").alias("cuts"))
    # One row a feature, so the cuts are small whatever the number of customers.
    ranged = counts.join(F.broadcast(cuts), "feature").withColumn("range", F.expr("size(filter(cuts, c -> c < value))")).drop("cuts")
    lower = ranged.groupBy("feature", "range").agg(F.sum("no").alias("n")).selectExpr(
        "feature", "range", "sum(n) over (partition by feature order by range) - n as lower")
    return ranged.withColumn("within", F.expr("sum(no) over (partition by feature, range order by value) - no")).join(
        lower, ["feature", "range"]).withColumn("below", F.expr("lower + within"))


def churn_signal_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each numeric feature alone tells later churners from other customers (AUC)."""
    table = write_table(build_feature_table(warehouse_for(spark, source_dir), FEATURE_DATE), f"{new_work_dir(spark, 'features')}/signals")
    features = [f.name for f in table.schema.fields if isinstance(f.dataType, NumericType)]
    long = table.select(F.coalesce("churned_within_horizon", F.lit(False)).alias("churned"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.round(F.col(name).cast("double"), 9).alias("value")) for name in features])).alias("f")).select("churned", "f.*")
    counts = long.groupBy("feature", "value").agg(F.count_if("churned").alias("yes"), F.count_if(~F.col("churned")).alias("no"))
    ranked = with_lower_counts(counts.filter("value is not null"))
    totals = ranked.groupBy("feature").agg(F.sum(F.expr("yes + no")).alias("customers"), F.sum("yes").alias("churners"),
                                           F.sum(F.expr("cast(yes as double) * (below + no / 2)")).alias("wins"))
    known = counts.select("feature").distinct().join(totals, "feature", "left")
    return known.selectExpr("feature", "coalesce(customers, 0) as customers", "coalesce(churners, 0) as churners",
                            "wins / nullif(cast(churners as double) * (customers - churners), 0) as auc").withColumn("strength", F.expr("abs(2 * auc - 1)"))

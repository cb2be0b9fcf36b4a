"""Churn, revenue, payment and usage analyses over cleaned tables and the star schema.

Every analysis reduces each large table to one row per customer (or per customer and month)
with a keyed aggregation before any join between facts, so the shuffle volume after the first
aggregation depends on the number of customers, not on events, and a hot customer is combined
map-side. Multi-dimension reports explode each customer row into one row per dimension and
aggregate once, rather than scanning the input once per dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def _ratio(num: Column | str, den: Column | str) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return (n.cast("double") / d.cast("double")).cast("double")


def churned_flag(status: Column | str = "customer_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == "churned", F.lit(False))


def churn_dates(clean_subs: DataFrame) -> DataFrame:
    """Churn date per customer: the latest end date of a cancelled subscription."""
    return (clean_subs.filter(F.col("subscription_status") == "cancelled")
            .groupBy("customer_id").agg(F.max("end_date").alias("churn_date")))


def last_billed_tier(clean_bills: DataFrame, clean_subs: DataFrame, clean_plans_df: DataFrame) -> DataFrame:
    """Per billed customer, the fee tier of the plan of its last bill's subscription (latest
    billing date, then largest id); NULL when the subscription or plan is unknown."""
    last = clean_bills.groupBy("customer_id").agg(
        F.max_by("subscription_id", F.struct("billing_date", "billing_id")).alias("_sub"))
    plans = clean_plans_df.select(F.col("plan_id").alias("_pid"), "plan_tier")
    subs = clean_subs.select(F.col("subscription_id").alias("_sid"), F.col("plan_id").alias("_spid"))
    return (last.join(subs, F.col("_sub") == F.col("_sid"), "left")
            .join(plans, F.col("_spid") == F.col("_pid"), "left")
            .select("customer_id", "plan_tier"))


def plan_performance(fact_bills: DataFrame, dim_plan: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per billed plan: distinct customers, their share of all billed customers, churn among
    them and billed and collected revenue; each bill's plan comes from the fact."""
    plans = dim_plan.select("plan_key", "plan_id", "plan_name", "plan_tier")
    cust = dim_cust.select("customer_key", "customer_id", "customer_status")
    # Bills are summed per (plan, customer version) before the customer lookup, so the join
    # sees customer grain, not bill grain.
    per_key = fact_bills.groupBy("plan_key", "customer_key").agg(
        F.sum("amount_due").alias("due"), F.sum("amount_paid").alias("paid"))
    per_customer = per_key.join(cust, "customer_key").repartition("customer_id").groupBy("customer_id", "plan_key").agg(
        F.sum("due").alias("due"), F.sum("paid").alias("paid"),
        F.max(churned_flag().cast("int")).alias("churned"))
    # One row of every customer is marked, so the marks of all plans add up to all billed customers.
    marked = per_customer.withColumn("_one", F.row_number().over(Window.partitionBy("customer_id").orderBy("plan_key")) == 1)
    per_plan = marked.groupBy("plan_key").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("churned").alias("churned_customers"),
        F.sum("due").cast("decimal(20,2)").alias("billed_revenue"),
        F.sum("paid").cast("decimal(20,2)").alias("collected_revenue"), F.count_if("_one").alias("_ones"))
    # This window holds one row per plan.
    return (per_plan.withColumn("_all", F.sum("_ones").over(Window.partitionBy())).join(plans, "plan_key")
            .select("plan_id", "plan_name", "plan_tier", "customers",
                    _ratio("customers", "_all").alias("customer_share"),
                    F.col("churned_customers").cast("long").alias("churned_customers"),
                    _ratio("churned_customers", "customers").alias("churn_rate"),
                    "billed_revenue", "collected_revenue"))


def _dimension_rates(df: DataFrame, dims: list[tuple[str, Column]], name_col: str, value_col: str,
                     measures: dict[str, Column]) -> DataFrame:
    """Explode each row into one row per (dimension, value) and sum the measures once."""
    exploded = df.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("d"), v.cast("string").alias("v")) for n, v in dims])).alias("_dv"),
        *[m.alias(k) for k, m in measures.items()])
    return (exploded.groupBy(F.col("_dv.d").alias(name_col), F.col("_dv.v").alias(value_col))
            .agg(*[F.sum(k).alias(k) for k in measures]))


def churn_by_segment(clean_customers_df: DataFrame, clean_bills: DataFrame, clean_subs: DataFrame,
                     clean_plans_df: DataFrame) -> DataFrame:
    """Churn rate of customers by last billed plan tier, by age group and by city."""
    tiers = last_billed_tier(clean_bills, clean_subs, clean_plans_df)
    base = clean_customers_df.select("customer_id", "age_group", "city", "customer_status").join(
        tiers, "customer_id", "left")
    out = _dimension_rates(
        base, [("plan_tier", F.col("plan_tier")), ("age_group", F.col("age_group")), ("city", F.col("city"))],
        "dimension", "value", {"customers": F.lit(1), "churned": churned_flag().cast("int")})
    return out.select("dimension", "value", F.col("customers").cast("long"), F.col("churned").cast("long"),
                      _ratio("churned", "customers").alias("churn_rate"))


def _usage_per_customer(fact_usage: DataFrame, dim_cust: DataFrame) -> DataFrame:
    cust = dim_cust.filter("is_current").select("customer_key", "customer_id", "customer_status")
    per_key = fact_usage.groupBy("customer_key").agg(
        F.sum("data_utilization_pct").alias("pct_sum"), F.count(F.lit(1)).alias("weeks"),
        F.max((F.col("data_utilization_pct") > 100).cast("int")).alias("over"))
    return per_key.join(cust, "customer_key")


def _ticket_scores(tickets: DataFrame) -> DataFrame:
    score = F.col("satisfaction_score")
    valid = F.when(score.between(1, 5), score)
    return tickets.groupBy("customer_id").agg(F.sum(valid).alias("score_sum"), F.count(valid).alias("score_n"))


def overage_churn(fact_usage: DataFrame, dim_cust: DataFrame, tickets: DataFrame) -> DataFrame:
    """Churn rate and mean ticket satisfaction of customers with and without an overage week."""
    per = _usage_per_customer(fact_usage, dim_cust).join(_ticket_scores(tickets), "customer_id", "left")
    out = per.groupBy((F.col("over") == 1).alias("has_overage")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(churned_flag().cast("int")).alias("churned"),
        F.sum("score_sum").alias("s"), F.sum("score_n").alias("n"))
    return out.select("has_overage", "customers", F.col("churned").cast("long"),
                      _ratio("churned", "customers").alias("churn_rate"),
                      F.when(F.col("n") > 0, _ratio("s", "n")).alias("avg_satisfaction"))


def usage_churn_profile(fact_usage: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Churn rate by band of each customer's mean weekly utilisation.

    Bands compare the exact sum with the band edge times the count, so no rounding of the
    mean can move a customer across an edge.
    """
    per = _usage_per_customer(fact_usage, dim_cust)
    s, n = F.col("pct_sum"), F.col("weeks")
    band = (F.when(s < n * 50, "<50").when(s < n * 80, "50-80").when(s <= n * 100, "80-100").otherwise(">100"))
    out = per.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(churned_flag().cast("int")).alias("churned"),
        F.avg(s.cast("double") / n.cast("double")).alias("avg_utilization"))
    return out.select("band", "customers", F.col("churned").cast("long"),
                      _ratio("churned", "customers").alias("churn_rate"), "avg_utilization")


def fee_ranks(clean_plans_df: DataFrame) -> DataFrame:
    """Dense rank of each catalogue fee, ascending (the catalogue is small and bounded)."""
    fees = clean_plans_df.select("monthly_fee").filter(F.col("monthly_fee").isNotNull()).distinct()
    return fees.select("monthly_fee", F.dense_rank().over(Window.orderBy("monthly_fee")).alias("fee_rank"))


def plan_changes(clean_subs: DataFrame, clean_plans_df: DataFrame) -> DataFrame:
    """Every subscription after a customer's first is a change from its predecessor (by start
    date, then id), labelled upgrade, downgrade, none or unknown by fee, with fee steps moved."""
    ranked = clean_plans_df.select("plan_id", "monthly_fee").join(fee_ranks(clean_plans_df), "monthly_fee", "left")
    plans = ranked
    order = Window.partitionBy("customer_id").orderBy("start_date", "subscription_id")
    seq = clean_subs.select("customer_id", "subscription_id", "plan_id", "start_date",
                            F.lag("plan_id").over(order).alias("from_plan_id"),
                            F.lag("subscription_id").over(order).alias("_prev"))
    changes = seq.filter(F.col("_prev").isNotNull())
    f = plans.select(F.col("plan_id").alias("_fp"), F.col("monthly_fee").alias("from_fee"),
                     F.col("fee_rank").alias("_fr"))
    t = plans.select(F.col("plan_id").alias("_tp"), F.col("monthly_fee").alias("to_fee"),
                     F.col("fee_rank").alias("_tr"))
    j = (changes.join(f, F.col("from_plan_id") == F.col("_fp"), "left")
         .join(t, F.col("plan_id") == F.col("_tp"), "left"))
    direction = (F.when(F.col("from_fee").isNull() | F.col("to_fee").isNull(), "unknown")
                 .when(F.col("to_fee") > F.col("from_fee"), "upgrade")
                 .when(F.col("to_fee") < F.col("from_fee"), "downgrade").otherwise("none"))
    return j.select("customer_id", "subscription_id", F.col("start_date").alias("change_date"),
                    "from_plan_id", F.col("plan_id").alias("to_plan_id"), "from_fee", "to_fee",
                    direction.alias("direction"), (F.col("_tr") - F.col("_fr")).cast("int").alias("steps"))


def plan_change_impact(changes: DataFrame, clean_bills: DataFrame, clean_customers_df: DataFrame,
                       clean_subs: DataFrame) -> DataFrame:
    """By direction of each customer's last plan change: mean bill before and after it, churn
    rate, and the share that churned within 90 days after the change."""
    last = changes.groupBy("customer_id").agg(
        F.max_by(F.struct("change_date", "direction"), F.struct("change_date", "subscription_id")).alias("c"))
    last = last.select("customer_id", F.col("c.change_date").alias("change_date"),
                       F.col("c.direction").alias("direction"))
    bills = clean_bills.select("customer_id", "billing_period_start", "amount_due").join(
        last.select("customer_id", "change_date"), "customer_id")
    before = F.col("billing_period_start") < F.col("change_date")
    sides = bills.groupBy("customer_id").agg(
        F.avg(F.when(before, F.col("amount_due").cast("double"))).alias("before"),
        F.avg(F.when(~before, F.col("amount_due").cast("double"))).alias("after"))
    status = clean_customers_df.select("customer_id", "customer_status")
    per = (last.join(sides, "customer_id", "left").join(status, "customer_id", "left")
           .join(churn_dates(clean_subs), "customer_id", "left"))
    churned = churned_flag()
    within = churned & F.coalesce(
        (F.col("churn_date") >= F.col("change_date")) & (F.col("churn_date") <= F.date_add("change_date", 90)),
        F.lit(False))
    out = per.groupBy("direction").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("before").cast("double")).alias("avg_bill_before"),
        F.avg(F.col("after").cast("double")).alias("avg_bill_after"),
        F.sum(churned.cast("int")).alias("_ch"), F.sum(within.cast("int")).alias("_ch90"))
    return out.select("direction", "customers", "avg_bill_before", "avg_bill_after",
                      _ratio("_ch", "customers").alias("churn_rate"),
                      _ratio("_ch90", "customers").alias("churn_90d_rate"))


def late_payment_rates(clean_bills: DataFrame, clean_customers_df: DataFrame, clean_subs: DataFrame,
                       clean_plans_df: DataFrame) -> DataFrame:
    """Late (paid after more than 14 days) and overdue rates of bills, overall, by customer age
    group and by plan type."""
    plans = clean_plans_df.select(F.col("plan_id").alias("_pid"), "plan_type")
    subs = clean_subs.select(F.col("subscription_id").alias("_sid"), F.col("plan_id").alias("_spid"))
    # Bills are counted per (customer, subscription) first; the lookups then join that grain.
    pairs = clean_bills.groupBy("customer_id", "subscription_id").agg(
        F.count(F.lit(1)).alias("_bills"),
        F.count_if(F.coalesce(F.col("days_to_payment") > 14, F.lit(False))).alias("_late"),
        F.count_if("is_overdue").alias("_overdue"))
    base = (pairs.join(clean_customers_df.select("customer_id", "age_group"), "customer_id", "left")
            .join(subs, F.col("subscription_id") == F.col("_sid"), "left")
            .join(plans, F.col("_spid") == F.col("_pid"), "left"))
    out = _dimension_rates(
        base, [("all", F.lit(None).cast("string")), ("age_group", F.col("age_group")),
               ("plan_type", F.col("plan_type"))],
        "grouping", "value",
        {"bills": F.col("_bills"), "late_bills": F.col("_late"), "overdue_bills": F.col("_overdue")})
    return out.select("grouping", "value", F.col("bills").cast("long"), F.col("late_bills").cast("long"),
                      _ratio("late_bills", "bills").alias("late_rate"),
                      F.col("overdue_bills").cast("long"), _ratio("overdue_bills", "bills").alias("overdue_rate"))


def payment_risk_segments(clean_bills: DataFrame) -> DataFrame:
    """Billed customers as Reliable, Occasional late or Chronic late (half of bills or more late)."""
    late = (F.coalesce(F.col("days_to_payment") > 14, F.lit(False)) | F.col("is_overdue")).cast("int")
    per = clean_bills.groupBy("customer_id").agg(F.count(F.lit(1)).alias("bills"), F.sum(late).alias("late_bills"))
    segment = (F.when(F.col("late_bills") == 0, "Reliable")
               .when(F.col("late_bills") * 2 >= F.col("bills"), "Chronic late").otherwise("Occasional late"))
    return per.select("customer_id", "bills", F.col("late_bills").cast("long"), segment.alias("segment"))


def _reference_dates(clean_customers_df: DataFrame, clean_subs: DataFrame, as_of: dt.date) -> DataFrame:
    cd = churn_dates(clean_subs)
    base = clean_customers_df.select("customer_id", "customer_status").join(cd, "customer_id", "left")
    ref = F.when(churned_flag() & F.col("churn_date").isNotNull(), F.col("churn_date")).otherwise(F.lit(as_of))
    return base.select("customer_id", "customer_status", "churn_date", ref.alias("ref_date"))


def ticket_churn(clean_customers_df: DataFrame, clean_subs: DataFrame, tickets: DataFrame,
                 as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Churn rate by number of tickets (0, 1, 2, 3+) in the ``days`` days up to the churn date
    (churned customers) or the report date."""
    ref = _reference_dates(clean_customers_df, clean_subs, _date(as_of))
    # Tickets per customer and day first, so a customer with many tickets joins few rows.
    daily = tickets.groupBy("customer_id", "created_date").agg(F.count(F.lit(1)).alias("_c"))
    t = daily.join(ref.select("customer_id", "ref_date"), "customer_id")
    in_window = t.filter((F.col("created_date") <= F.col("ref_date"))
                         & (F.col("created_date") >= F.date_sub("ref_date", days - 1)))
    counts = in_window.groupBy("customer_id").agg(F.sum("_c").alias("n"))
    per = ref.join(counts, "customer_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    bucket = F.when(n >= 3, "3+").otherwise(n.cast("string"))
    out = per.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"),
                                                   F.sum(churned_flag().cast("int")).alias("churned"))
    return out.select("bucket", "customers", F.col("churned").cast("long"),
                      _ratio("churned", "customers").alias("churn_rate"))


def ticket_lead_time(clean_customers_df: DataFrame, clean_subs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Days from a churned customer's last ticket on or before churn to the churn date: count,
    mean, minimum and maximum in one row."""
    churned = (clean_customers_df.filter(churned_flag()).select("customer_id")
               .join(churn_dates(clean_subs).filter(F.col("churn_date").isNotNull()), "customer_id"))
    t = tickets.select("customer_id", "created_date").join(churned, "customer_id").filter(
        F.col("created_date") <= F.col("churn_date"))
    per = t.groupBy("customer_id").agg(F.datediff(F.max("churn_date"), F.max("created_date")).alias("lead"))
    return per.agg(F.count(F.lit(1)).alias("customers"), F.avg("lead").alias("avg_lead_days"),
                   F.min("lead").cast("int").alias("min_lead_days"), F.max("lead").cast("int").alias("max_lead_days"))


def warehouse_summary(clean_customers_df: DataFrame, changes: DataFrame, clean_bills: DataFrame,
                      fact_usage: DataFrame, fact_bills: DataFrame) -> DataFrame:
    """One row: customers, churned customers, plan changers, late and overdue bills, usage fact
    rows and billing fact rows. Each part is a one-row aggregate; the cross joins are of one
    row each."""
    c = clean_customers_df.agg(F.count(F.lit(1)).alias("customers"),
                               F.count_if(churned_flag()).alias("churned_customers"))
    p = changes.agg(F.countDistinct("customer_id").alias("plan_changers"))
    b = clean_bills.agg(F.count_if(F.coalesce(F.col("days_to_payment") > 14, F.lit(False))).alias("late_bills"),
                        F.count_if("is_overdue").alias("overdue_bills"))
    u = fact_usage.agg(F.count(F.lit(1)).alias("usage_rows"))
    f = fact_bills.agg(F.count(F.lit(1)).alias("bills"))
    return c.crossJoin(p).crossJoin(b).crossJoin(u).crossJoin(f).select(
        "customers", "churned_customers", "plan_changers", "late_bills", "overdue_bills", "usage_rows", "bills")


def revenue_at_risk(clean_customers_df: DataFrame, clean_bills: DataFrame, clean_subs: DataFrame,
                    clean_plans_df: DataFrame, tier: str = "Basic", recovery_rate: float = 0.20) -> DataFrame:
    """Annualised revenue of churned customers whose last billed tier is ``tier``, and the part
    a retention rate would recover."""
    tiers = last_billed_tier(clean_bills, clean_subs, clean_plans_df).filter(F.col("plan_tier") == tier)
    cohort = clean_customers_df.filter(churned_flag()).select("customer_id").join(tiers, "customer_id")
    monthly = (clean_bills.join(cohort.select("customer_id"), "customer_id", "left_semi")
               .groupBy("customer_id").agg(F.avg(F.col("amount_due").cast("double")).alias("monthly")))
    members = cohort.join(monthly, "customer_id", "left")
    out = members.agg(F.count(F.lit(1)).alias("cohort_customers"),
                      (F.coalesce(F.sum("monthly"), F.lit(0)).cast("double") * 12).alias("annual_revenue"))
    return out.select("cohort_customers", "annual_revenue", F.lit(recovery_rate).alias("recovery_rate"),
                      (F.col("annual_revenue") * F.lit(recovery_rate)).alias("recoverable_revenue"))


def _bill_tiers(clean_bills: DataFrame, clean_subs: DataFrame, clean_plans_df: DataFrame) -> DataFrame:
    plans = clean_plans_df.select(F.col("plan_id").alias("_pid"), "plan_tier")
    subs = clean_subs.select(F.col("subscription_id").alias("_sid"), F.col("plan_id").alias("_spid"))
    return (clean_bills.join(subs, F.col("subscription_id") == F.col("_sid"), "left")
            .join(plans, F.col("_spid") == F.col("_pid"), "left"))


def monthly_revenue(clean_bills: DataFrame, clean_subs: DataFrame, clean_plans_df: DataFrame) -> DataFrame:
    """Billed, collected and outstanding amounts per service month and plan tier."""
    j = _bill_tiers(clean_bills, clean_subs, clean_plans_df)
    return j.groupBy(F.col("billing_period_start").alias("period_start"), "plan_tier").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("amount_due").cast("decimal(20,2)").alias("billed"),
        F.sum("amount_paid").cast("decimal(20,2)").alias("collected"),
        F.sum("outstanding_balance").cast("decimal(21,2)").alias("outstanding"))


def overdue_customers(clean_bills: DataFrame, clean_customers_df: DataFrame) -> DataFrame:
    """Collections list: customers with overdue bills, their count, outstanding total and oldest bill."""
    per = clean_bills.filter("is_overdue").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("overdue_bills"),
        F.sum("outstanding_balance").cast("decimal(21,2)").alias("outstanding_total"),
        F.min("billing_date").alias("oldest_billing_date"))
    return per.join(clean_customers_df.select("customer_id", "email"), "customer_id", "left").select(
        "customer_id", "email", "overdue_bills", "outstanding_total", "oldest_billing_date")


def monthly_usage(clean_usage_df: DataFrame) -> DataFrame:
    """Data used per customer and calendar month (months with rows only)."""
    return clean_usage_df.groupBy("customer_id", F.trunc("usage_date", "month").alias("month")).agg(
        F.sum("data_used_gb").cast("decimal(18,3)").alias("data_gb"))


def rolling_monthly_usage(clean_usage_df: DataFrame) -> DataFrame:
    """Monthly data per customer with trailing 1, 3 and 6 calendar-month means over months that
    have rows. The window runs over months, not rows, so a customer's group is bounded by the
    calendar however many rows it has."""
    m = monthly_usage(clean_usage_df).withColumn(
        "_idx", F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("customer_id").orderBy("_idx")
    return m.select("customer_id", "month", "data_gb",
                    F.col("data_gb").cast("double").alias("avg_1m"),
                    F.avg(F.col("data_gb").cast("double")).over(w.rangeBetween(-2, 0)).alias("avg_3m"),
                    F.avg(F.col("data_gb").cast("double")).over(w.rangeBetween(-5, 0)).alias("avg_6m"))


def approx_monthly_active_customers(clean_usage_df: DataFrame, clean_subs: DataFrame,
                                    rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with usage per month and plan (HyperLogLog++ sketches,
    merged across partitions, so no customer list is ever shuffled whole)."""
    subs = clean_subs.select(F.col("subscription_id").alias("_sid"), "plan_id")
    j = clean_usage_df.select("customer_id", "subscription_id", "usage_date").join(
        subs, F.col("subscription_id") == F.col("_sid"), "left")
    return j.groupBy(F.trunc("usage_date", "month").alias("month"), "plan_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"))


def utilisation_quantiles(fact_usage: DataFrame, dim_plan: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly utilisation per plan, from
    mergeable quantile sketches (rank error about 1 / ``accuracy``)."""
    plans = dim_plan.select("plan_key", "plan_id")
    j = fact_usage.select("plan_key", F.col("data_utilization_pct").cast("double").alias("u")).join(plans, "plan_key")
    q = F.percentile_approx("u", [0.5, 0.9, 0.99], accuracy)
    out = j.groupBy("plan_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("plan_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))

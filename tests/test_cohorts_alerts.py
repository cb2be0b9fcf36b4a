"""Sampling, alerts, approximate aggregates and periods against brute-force twins."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import alerts, sampling
from tidemark.plans import alert_jobs, cohort_jobs, insight_jobs, reports, tables


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_smallest_by_hash_is_exact_and_order_free(spark):
    keys = [f"K{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "customer_id string")
    for k in (0, 1, 17, 1500, 2999, 3000):
        got = sorted(r[0] for r in sampling.smallest_by_hash(df, "customer_id", "s", k).collect())
        want = sorted(sorted(keys, key=lambda x: (md5("s-" + x), x))[:k])
        assert got == want
    shuffled = df.repartition(7)
    a = sorted(r[0] for r in sampling.exact_sample(df, "customer_id", "s", 0.1).collect())
    b = sorted(r[0] for r in sampling.exact_sample(shuffled, "customer_id", "s", 0.1).collect())
    assert a == b and len(a) == 300


def test_weighted_groups_brute_force(spark):
    keys = [f"C{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "customer_id string")
    groups = [("control", 0.5), ("offer_a", 0.3), ("offer_b", 0.2)]
    got = {r.customer_id: r.group_name for r in sampling.weighted_groups(df, "customer_id", "g", groups).collect()}
    for k in keys:
        u = int(md5("g-" + k)[:15], 16)
        want = "control" if u * 10 < 5 * 16 ** 15 else "offer_a" if u * 10 < 8 * 16 ** 15 else "offer_b"
        assert got[k] == want


def brute_alerts(pdf: pd.DataFrame, pct: int) -> dict:
    out = {}
    pdf = pdf.sort_values(["subscription_id", "month", "usage_date", "usage_id"])
    for (sub, month), g in pdf.groupby(["subscription_id", "month"]):
        cum = Decimal(0)
        for r in g.itertuples():
            cum += r.data_used_gb
            if cum * 100 >= r.data_limit_gb * pct:
                out[(sub, month)] = (r.usage_id, cum)
                break
    return out


def test_usage_alert_blocks_match_row_by_row(spark):
    rows = alerts.alert_rows(tables.clean_usage(spark, data_dir("sf0.01")),
                             tables.clean_subscriptions(spark, data_dir("sf0.01")),
                             tables.clean_plans(spark, data_dir("sf0.01")))
    want = brute_alerts(rows.toPandas(), 80)
    for bits in (0, 3, 20):  # one row per block, small blocks, one block per day
        got = {(r.subscription_id, r.month): (r.usage_id, r.cumulative_gb)
               for r in alerts.usage_alerts(rows, 80, block_bits=bits).collect()}
        assert got == want


def test_ticket_alerts_brute_force(spark):
    folder = data_dir("odd")
    t = spark.read.parquet(f"{folder}/support_tickets.parquet").toPandas()
    want = {}
    for cust, g in t.groupby("customer_id"):
        days = sorted(g.created_date)
        for day in days:
            n = sum(1 for x in days if day - dt.timedelta(days=29) <= x <= day)
            if n >= 2:
                want[cust] = (day, n)
                break
    got = {r.customer_id: (r.first_alert_date, r.tickets_in_window)
           for r in alert_jobs.ticket_alerts(spark, folder).collect()}
    assert got == want


def test_approx_active_customers_within_five_percent(spark):
    folder = data_dir("sf0.1")
    approx = reports.approx_monthly_active_customers(spark, folder)
    usage = tables.clean_usage(spark, folder)
    subs = tables.clean_subscriptions(spark, folder).select(F.col("subscription_id").alias("_s"), "plan_id")
    exact = (usage.join(subs, usage.subscription_id == subs._s, "left")
             .groupBy(F.trunc("usage_date", "month").alias("month"), "plan_id")
             .agg(F.countDistinct("customer_id").alias("e")))
    joined = approx.join(exact, [approx.month == exact.month, approx.plan_id.eqNullSafe(exact.plan_id)], "full")
    rows = joined.collect()
    assert rows and all(r.e is not None and r.active_customers is not None for r in rows)
    assert all(abs(r.active_customers - r.e) <= 0.05 * r.e for r in rows)


def test_utilisation_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.plan_id: r for r in reports.utilisation_quantiles(spark, folder).collect()}
    fact = tables.fact_service_usage(spark, folder)
    plans = tables.dim_service_plan(spark, folder).select("plan_key", "plan_id")
    pdf = fact.join(plans, "plan_key").select("plan_id", F.col("data_utilization_pct").cast("double").alias("u"))
    for plan_id, g in pdf.toPandas().groupby("plan_id"):
        values = sorted(g.u)
        n = len(values)
        assert got[plan_id].rows == n
        for q, v in ((0.5, got[plan_id].p50), (0.9, got[plan_id].p90), (0.99, got[plan_id].p99)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_billing_periods_cover_subscription_months(spark):
    folder = data_dir("odd")
    periods = cohort_jobs.subscription_billing_periods(spark, folder)
    assert periods.groupBy("subscription_id", "period_start").count().filter("count > 1").count() == 0
    bad = periods.filter((F.col("billing_date") != F.date_add("period_end", 1))
                         | (F.col("period_start") != F.trunc("period_start", "month")))
    assert bad.count() == 0


def test_events_are_numbered_over_blocks_as_in_one_order(spark, monkeypatch):
    """With ten ids in a block, a customer's day falls into several blocks."""
    monkeypatch.setattr(insight_jobs, "BLOCK_IDS", 10)
    pick = random.Random(4)
    events = [(pick.choice(["a", "a", "a", "b", None]), dt.date(2024, 1, 1 + pick.randint(0, 8)), "x", pick.randint(0, 2), i, None) for i in range(300)]
    events += [("a", dt.date(2023, 1, 1), "registered", 0, None, None)]
    df = spark.createDataFrame(events, "customer_id string, event_date date, event_type string, place int, source_id long, detail string")
    got = {(r["customer_id"], r["event_number"]): (r["source_id"], r["days_since_previous"]) for r in insight_jobs.numbered(df).collect()}
    want = {}
    for customer in ("a", "b", None):
        own = sorted((e for e in events if e[0] == customer), key=lambda e: (e[1], e[3], e[4] or -1))
        for n, (e, before) in enumerate(zip(own, [None, *own]), 1):
            want[customer, n] = (e[4], before and (e[1] - before[1]).days)
    assert got == want


def test_lower_counts_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(insight_jobs, "RANGES", 7)
    rows = [(f, float(v), 1, v % 4) for f in ("x", "y") for v in range(50 if f == "x" else 1)]
    got = insight_jobs.with_lower_counts(spark.createDataFrame(rows, "feature string, value double, yes long, no long")).collect()
    assert len(got) == 51 and all(r["below"] == sum(v % 4 for v in range(int(r["value"]))) for r in got)

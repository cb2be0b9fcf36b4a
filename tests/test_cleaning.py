"""Edge rows of the cleaning and scalar rules, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import d, rows_of, ts
from tidemark.functions import age_group, capitalize_first, initcap_words, plan_tier, utilization_pct
from tidemark.operators import cleaning, star
from tidemark.operators.history import customer_state


def test_age_group_edges(spark):
    # Ages 17, 18, 25, 26, 50, 51 on 2024-07-31, then a missing birth date.
    births = ["2007-08-01", "2006-07-31", "1999-01-01", "1998-07-31", "1974-01-01", "1973-07-30", None]
    df = spark.createDataFrame([(d(b) if b else None,) for b in births], "dob date")
    got = [r[0] for r in df.select(age_group("dob", "2024-07-31")).collect()]
    assert got == ["50+", "18-25", "18-25", "26-35", "36-50", "50+", "50+"]


def test_leap_day_birthday_counts_whole_years(spark):
    df = spark.createDataFrame([(d("2004-02-29"),)], "dob date")
    assert df.select(age_group("dob", "2023-02-28")).first()[0] == "18-25"  # 18, not 19


def test_plan_tier_borders(spark):
    fees = [Decimal("14.99"), Decimal("15.00"), Decimal("34.99"), Decimal("35.00"), None]
    df = spark.createDataFrame([(f,) for f in fees], "fee decimal(10,2)")
    assert [r[0] for r in df.select(plan_tier("fee")).collect()] == ["Basic", "Standard", "Standard", "Premium",
                                                                      "Premium"]


def test_gender_capitalisation(spark):
    df = spark.createDataFrame([(" fEMALE ",), ("non-binary",), ("male",), (None,), ("",)], "g string")
    assert [r[0] for r in df.select(initcap_words("g")).collect()] == [" Female ", "Non-Binary", "Male", None, ""]
    assert [r[0] for r in df.select(capitalize_first("g")).collect()] == ["Female", "Non-binary", "Male", None, ""]


def test_utilisation_exact_rounding(spark):
    pairs = [("1.375", "5"), ("1.001", "15"), ("1", "0"), ("1", None), ("0.125", "0.50")]
    df = spark.createDataFrame([(Decimal(u), Decimal(l) if l else None) for u, l in pairs],
                               "u decimal(8,3), l decimal(6,2)")
    got = [r[0] for r in df.select(utilization_pct("u", "l")).collect()]
    assert got == [Decimal("110.00"), Decimal("26.69"), Decimal("0.00"), Decimal("0.00"), Decimal("100.00")]


def test_clean_customers_takes_latest_row_and_normalises(spark):
    rows = rows_of(spark, "customers", [
        {"customer_id": "C1", "first_name": " Ann ", "last_name": "Lee", "email": " A@B.COM ", "gender": " fEMALE ",
         "city": " Velmora\t", "customer_status": "Churned", "registration_date": d("2023-01-01"),
         "updated_at": ts("2024-01-01 00:00:00")},
        {"customer_id": "C1", "first_name": "Old", "last_name": "Lee", "registration_date": d("2023-01-01"),
         "updated_at": None},
        {"customer_id": None, "first_name": "No", "last_name": "Id", "registration_date": d("2023-01-01")},
    ])
    out = cleaning.clean_customers(rows, "2024-07-31").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.first_name, r.email, r.gender, r.city, r.customer_status, r._is_valid) == \
        ("Ann", "a@b.com", " Female ", "Velmora\t", "churned", True)


def test_clean_billing_balance_and_overdue(spark):
    base = {"customer_id": "C1", "subscription_id": 1, "billing_period_start": d("2024-05-01"),
            "billing_period_end": d("2024-05-31")}
    rows = rows_of(spark, "billing_events", [
        dict(base, billing_id=1, billing_date=d("2024-06-01"), amount_due=Decimal("20"), amount_paid=Decimal("5"),
             payment_date=d("2024-06-03"), payment_status="paid"),
        dict(base, billing_id=2, billing_date=d("2024-06-01"), amount_due=Decimal("20"), amount_paid=Decimal("25"),
             payment_date=d("2024-06-03"), payment_status="paid"),
        dict(base, billing_id=3, billing_date=d("2024-07-01"), amount_due=Decimal("20"), amount_paid=None,
             payment_status="pending"),
        dict(base, billing_id=4, billing_date=d("2024-06-30"), amount_due=Decimal("20"), amount_paid=Decimal("-5"),
             payment_status="pending"),
        dict(base, billing_id=5, billing_date=d("2024-07-30"), amount_due=Decimal("20"), amount_paid=Decimal("0"),
             payment_status="OVERDUE"),
        dict(base, billing_id=5, billing_date=d("2024-07-30"), amount_due=Decimal("20"), amount_paid=Decimal("0"),
             payment_status="OVERDUE"),
    ])
    out = {r.billing_id: r for r in cleaning.clean_billing(rows, "2024-07-31").collect()}
    assert len(out) == 5
    assert [out[i].outstanding_balance for i in (1, 2, 3, 4)] == [Decimal("15"), Decimal("0"), Decimal("0"),
                                                                  Decimal("25")]
    assert out[4].amount_paid == Decimal("0") and out[1].days_to_payment == 2
    assert [out[i].is_overdue for i in (3, 4, 5)] == [False, True, False]
    assert out[5].payment_status == "overdue"


def test_clean_usage_floors_and_dedupes(spark):
    rows = rows_of(spark, "service_usage", [
        {"usage_id": 1, "customer_id": "C1", "subscription_id": 1, "usage_date": d("2024-01-01"),
         "data_used_gb": Decimal("-1"), "call_minutes_used": None},
        {"usage_id": 1, "customer_id": "C1", "subscription_id": 1, "usage_date": d("2024-01-01"),
         "data_used_gb": Decimal("-1"), "call_minutes_used": None},
        {"usage_id": 2, "customer_id": None, "subscription_id": 1, "usage_date": d("2024-01-01")},
    ])
    out = cleaning.clean_usage(rows).collect()
    assert len(out) == 1 and out[0].data_used_gb == Decimal("0") and out[0].call_minutes_used == 0


def test_subscription_active_flag(spark):
    rows = rows_of(spark, "customer_subscriptions", [
        {"subscription_id": i, "customer_id": "C", "plan_id": 1, "start_date": d("2024-01-01"), "end_date": e}
        for i, e in enumerate([None, d("2024-07-31"), d("2024-07-30")])])
    out = sorted(cleaning.clean_subscriptions(rows, "2024-07-31").collect(), key=lambda r: r.subscription_id)
    assert [r.is_active for r in out] == [True, True, False]
    assert out[0].effective_end_date == d("9999-12-31")


def test_date_spine_excludes_end(spark):
    dates = star.dim_date(spark, "2024-01-01", "2024-12-31")
    assert dates.count() == 365
    last = dates.orderBy(F.col("full_date").desc()).first()
    assert last.full_date == d("2024-12-30") and last.date_key == 20241230 and last.day_of_week == "Monday   "


def test_customer_state_segments_and_double_active(spark):
    plans = rows_of(spark, "service_plans", [
        {"plan_id": 1, "plan_name": "Top", "plan_type": "postpaid", "monthly_fee": Decimal("50")},
        {"plan_id": 2, "plan_name": "Mid", "plan_type": "prepaid", "monthly_fee": Decimal("20")}])
    customers = rows_of(spark, "customers", [
        {"customer_id": c, "first_name": "x", "last_name": "y", "registration_date": d("2023-01-01"),
         "customer_status": s} for c, s in [("P", "suspended"), ("N", "active"), ("D", "active")]])
    subs = rows_of(spark, "customer_subscriptions", [
        {"subscription_id": 1, "customer_id": "P", "plan_id": 1, "start_date": d("2024-01-01")},
        {"subscription_id": 2, "customer_id": "D", "plan_id": 1, "start_date": d("2024-01-01")},
        {"subscription_id": 3, "customer_id": "D", "plan_id": 2, "start_date": d("2024-02-01")}])
    state = customer_state(customers, subs, plans, "2024-07-31").collect()
    by = {}
    for r in state:
        by.setdefault(r.customer_id, []).append(r)
    assert by["P"][0].customer_segment == "High Value"
    assert by["N"][0].customer_segment == "Low Value" and by["N"][0].current_plan_name is None
    assert len(by["D"]) == 2
    assert sorted((r.current_plan_name, r.previous_plan_name) for r in by["D"]) == [("Mid", "Top"), ("Top", None)]

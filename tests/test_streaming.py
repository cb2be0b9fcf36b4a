"""Stateful streams on small hand-built arrivals: out-of-order and repeated rows, a restart
between batches, and the result equal to the batch operator on the same rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import d, rows_of, ts
from tidemark.operators import alerts, analytics, cleaning
from tidemark.plans.storage import TableStore
from tidemark.session import new_work_dir
from tidemark.streaming import changes, churn, downgrades, tickets, usage_alerts
from tidemark.streaming.state import unpacked


def _plans(spark):
    return rows_of(spark, "service_plans", [
        {"plan_id": 1, "plan_name": "Small", "plan_type": "prepaid", "monthly_fee": Decimal("10"),
         "data_limit_gb": Decimal("10")},
        {"plan_id": 2, "plan_name": "Big", "plan_type": "postpaid", "monthly_fee": Decimal("40"),
         "data_limit_gb": Decimal("100")}])


def _usage(uid, sub, day, gb, cust="C1"):
    return {"usage_id": uid, "customer_id": cust, "subscription_id": sub, "usage_date": d(day),
            "data_used_gb": Decimal(gb), "created_at": ts("2024-03-01 00:00:00")}


def test_usage_alert_stream_matches_batch_with_late_and_repeated_rows(spark):
    plans = cleaning.clean_plans(_plans(spark))
    subs = cleaning.clean_subscriptions(rows_of(spark, "customer_subscriptions", [
        {"subscription_id": 1, "customer_id": "C1", "plan_id": 1, "start_date": d("2024-01-01")},
        {"subscription_id": 2, "customer_id": "C2", "plan_id": 2, "start_date": d("2024-01-01")}]), "2024-07-31")
    # Made-up usage: the crossing row of January arrives last, a repeat arrives twice, and a
    # late row dated before the first crossing moves February's alert earlier.
    batches = [
        [_usage(10, 1, "2024-01-22", "5.000"), _usage(11, 1, "2024-02-05", "9.000"),
         _usage(20, 2, "2024-01-08", "50.000", "C2")],
        [_usage(12, 1, "2024-02-12", "1.000"), _usage(10, 1, "2024-01-22", "5.000"),
         _usage(21, 2, "2024-01-15", "40.000", "C2")],
        [_usage(9, 1, "2024-01-08", "3.500"), _usage(13, 1, "2024-02-01", "0.500")],
    ]
    work = new_work_dir(spark, "test-stream")
    source = f"{work}/input/*/*.parquet"
    for first, last in ((0, 2), (2, 3)):  # stop after two arrivals, restart for the third
        for i in range(first, last):
            rows_of(spark, "service_usage", batches[i]).coalesce(1).write.parquet(f"{work}/input/part{i:03d}")
        usage_alerts.start_usage_alert_stream(spark, source, subs, plans, f"{work}/cp", f"{work}/out") \
            .awaitTermination()
    got = sorted(tuple(r) for r in usage_alerts.read_usage_alerts(spark, f"{work}/out").collect())
    every = [r for b in batches for r in b]
    rows = alerts.alert_rows(cleaning.clean_usage(rows_of(spark, "service_usage", every)), subs, plans)
    want = sorted(tuple(r) for r in alerts.usage_alerts(rows, 80).collect())
    assert got == want
    assert [(r[0], r[2], r[3]) for r in want] == [(1, d("2024-01-01"), 10), (1, d("2024-02-01"), 11),
                                                   (2, d("2024-01-01"), 21)]


def test_usage_alert_stream_judges_lateness_by_row(spark):
    plans = cleaning.clean_plans(_plans(spark))
    subs = cleaning.clean_subscriptions(rows_of(spark, "customer_subscriptions", [
        {"subscription_id": 1, "customer_id": "C1", "plan_id": 1, "start_date": d("2024-01-01")}]), "2024-07-31")
    # Made-up usage: a row dated ten years ahead comes first and must close no month; one row arrives
    # more than 60 days late, one has no arrival time.
    batches = [[_usage(1, 1, "2034-01-05", "9.000") | {"created_at": ts("2024-01-06 00:00:00")}],
               [_usage(2, 1, "2024-01-05", "5.000") | {"created_at": ts("2024-01-20 00:00:00")}],
               [_usage(3, 1, "2024-01-12", "4.000") | {"created_at": ts("2024-03-01 00:00:00")},
                _usage(4, 1, "2024-01-01", "9.000") | {"created_at": ts("2024-03-02 00:00:00")},
                _usage(5, 1, "2024-02-12", "8.000") | {"created_at": None}]]
    work = new_work_dir(spark, "test-stream")
    for i, rows in enumerate(batches):
        rows_of(spark, "service_usage", rows).coalesce(1).write.parquet(f"{work}/input/part{i:03d}")
        usage_alerts.start_usage_alert_stream(spark, f"{work}/input/*/*.parquet", subs, plans, f"{work}/cp", f"{work}/out") \
            .awaitTermination()
    got = sorted((r["month"], r["usage_id"]) for r in usage_alerts.read_usage_alerts(spark, f"{work}/out").collect())
    assert got == [(d("2024-01-01"), 3), (d("2024-02-01"), 5), (d("2034-01-01"), 1)]


def test_ticket_stream_restart_keeps_one_alert_per_customer(spark):
    def t(tid, cust, day):
        return {"ticket_id": tid, "customer_id": cust, "created_date": d(day),
                "created_at": dt.datetime(2024, 7, 1)}
    batches = [[t(1, "A", "2024-03-01"), t(2, "B", "2024-03-01")],
               [t(3, "A", "2024-03-20"), t(4, "B", "2024-05-01")],
               [t(5, "A", "2024-02-25"), t(6, "B", "2024-05-02"), t(1, "A", "2024-03-01")]]
    work = new_work_dir(spark, "test-stream")
    source = f"{work}/input/*/*.parquet"
    for i, rows in enumerate(batches):
        rows_of(spark, "support_tickets", rows).coalesce(1).write.parquet(f"{work}/input/part{i:03d}")
        tickets.start_ticket_stream(spark, source, f"{work}/cp", f"{work}/out").awaitTermination()
    got = sorted(tuple(r) for r in tickets.read_ticket_alerts(spark, f"{work}/out").collect())
    want = sorted(tuple(r) for r in alerts.ticket_alerts(
        rows_of(spark, "support_tickets", [r for b in batches for r in b]).dropDuplicates(["ticket_id"])).collect())
    assert got == want == [("A", d("2024-03-01"), 2), ("B", d("2024-05-02"), 2)]


def test_downgrade_stream_revises_alerts_for_out_of_order_subscriptions(spark):
    plans = cleaning.clean_plans(_plans(spark))

    def s(sid, plan, start):
        return {"subscription_id": sid, "customer_id": "C", "plan_id": plan, "start_date": d(start)}
    batches = [[s(1, 2, "2024-01-01"), s(3, 2, "2024-05-01")], [s(2, 1, "2024-03-01")]]
    work = new_work_dir(spark, "test-stream")
    source = f"{work}/input/*/*.parquet"
    for i, rows in enumerate(batches):
        rows_of(spark, "customer_subscriptions", rows).coalesce(1).write.parquet(f"{work}/input/part{i:03d}")
        downgrades.start_downgrade_stream(spark, source, plans, f"{work}/cp", f"{work}/out").awaitTermination()
    got = sorted(tuple(r) for r in downgrades.read_downgrade_alerts(spark, f"{work}/out").collect())
    changes = analytics.plan_changes(cleaning.clean_subscriptions(
        rows_of(spark, "customer_subscriptions", [r for b in batches for r in b]), "2024-07-31"), plans)
    want = sorted(tuple(r) for r in changes.filter("direction = 'downgrade'").select(
        "customer_id", "subscription_id", "change_date", "from_plan_id", "to_plan_id", "steps").collect())
    assert got == want == [("C", 2, d("2024-03-01"), 2, 1, -1)]


class _State:
    """The state of one group, as a stream hands it to its function."""

    exists, hasTimedOut, value = False, False, None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.exists, self.value = True, value

    def setTimeoutTimestamp(self, _):
        pass

    def getCurrentWatermarkMs(self):
        return 0


def test_one_call_takes_the_subscriptions_of_many_customers():
    """Customers share a call and its state, and none is compared with another's subscription."""
    def rows(first, start, fee):
        return pd.DataFrame({"customer_id": [f"C{i}" for i in range(500)] + [None], "subscription_id": range(first, first + 501),
                             "plan_id": fee, "start_day": start, "fee_cents": fee, "fee_rank": fee})
    state = _State()
    assert not list(downgrades.update((0,), iter([rows(0, 10, 3)]), state))
    found = pd.concat(downgrades.update((0,), iter([rows(1000, 20, 1), rows(1000, 20, 1)]), state))
    assert len(found) == 501 and set(found["steps"]) == {-2} and list(found["subscription_id"] - 1000) == [
        500 if pd.isna(c) else int(c[1:]) for c in found["customer_id"]]


def test_one_call_takes_the_usage_of_many_subscriptions():
    """Each subscription has its own alert, and of one with very many rows only those up to its alert are kept."""
    def rows(ids, subs, gb):
        return pd.DataFrame({"subscription_id": subs, "customer_id": "C", "limit_h": 1000, "usage_id": ids, "day": 19730, "data_th": gb})
    state, alert = _State(), usage_alerts.make_alert_function(80)
    busy, others = rows(range(9000), 7, 4000), rows(range(9000, 9300), range(100, 400), 5000)
    first = pd.concat(alert((d("2024-01-01"), 0), iter([busy[:5000], busy[5000:], others]), state))
    assert first[["subscription_id", "usage_id", "cumulative_th"]].values.tolist() == [[7, 1, 8000]]
    assert len(unpacked(state.get[0])) == 302
    then = pd.concat(alert((d("2024-01-01"), 0), iter([busy, others.assign(usage_id=others["usage_id"] + 1000)]), state))
    assert list(then["subscription_id"]) == list(range(100, 400)) and set(then["cumulative_th"]) == {10000}


STATUSES = st.lists(st.sampled_from(["active", "churned", "suspended", None]), min_size=1, max_size=8)


@given(STATUSES, st.lists(st.integers(1, 3), min_size=8, max_size=8), st.sets(st.integers(0, 7)))
@settings(max_examples=200, deadline=None)
def test_churn_does_not_depend_on_batches_or_repeats(statuses, sizes, repeated):
    """One customer's rows in any split, some batches twice, against a comparison of neighbours."""
    rows = pd.DataFrame({"changed_at": ["", *[f"2024-01-0{i} 00:00:00" for i in range(1, 8)]][:len(statuses)], "status": statuses})
    want = [(t, before) for t, before, s in zip(rows["changed_at"], [None, *statuses], statuses) if s == "churned" and before != "churned"]
    got, last, lo = [], None, 0
    for i, size in enumerate(sizes):
        batch, lo = rows.iloc[lo:lo + size], lo + size
        for _ in range(1 + (i in repeated)):
            if len(batch):
                found, last = churn.turns_to_churned(batch.sample(frac=1, random_state=i), last)
                got += list(zip(found["changed_at"], found["previous_status"]))
    assert got == want


def test_churn_of_many_customers_in_one_call():
    """Customers are told apart, also from one batch to the next."""
    rows = pd.DataFrame({"customer_id": [f"C{i}" for i in range(300)], "changed_at": "2024-01-01 00:00:00", "status": ["active", "churned", None] * 100})
    found, last = churn.turns_to_churned(rows, None, ("customer_id",))
    assert sorted(found["customer_id"]) == sorted(rows["customer_id"][1::3]) and set(found["previous_status"]) == {None}
    later = pd.concat([rows, rows.assign(changed_at="2024-02-01 00:00:00", status="churned")])
    found, last = churn.turns_to_churned(later, last, ("customer_id",))
    assert sorted(found["customer_id"]) == sorted([*rows["customer_id"][::3], *rows["customer_id"][2::3]])
    assert len(last) == 300 and set(last["status"]) == {"churned"}


def test_churn_stream_with_one_file_a_batch(spark):
    work = new_work_dir(spark, "test-churn")
    rows = [("a", None, "active", " A@X.org "), ("a", "2024-01-01T00:00:00", "Churned", " A@X.org "), ("a", "2024-01-01T00:00:00", "Churned", " A@X.org "),
            ("b", None, "churned", None), ("a", "2024-02-01T00:00:00.000001", None, None), ("a", "2024-03-01T00:00:00", "churned", None)]
    for i, (customer, at, status, email) in enumerate(rows):
        rows_of(spark, "customers", [{"customer_id": customer, "updated_at": at and ts(at), "customer_status": status, "email": email}]
                ).coalesce(1).write.parquet(f"{work}/input/{i}")
        if i in (2, 5):
            churn.start_churn_stream(spark, f"{work}/input/*", f"{work}/checkpoint", f"{work}/out", files_per_batch=1).awaitTermination()
    got = churn.read_churn_alerts(spark, f"{work}/out").orderBy("customer_id", "churned_at").collect()
    assert [tuple(r)[:4] for r in got] == [("a", ts("2024-01-01T00:00:00"), "active", "a@x.org"), ("a", ts("2024-03-01T00:00:00"), None, None),
                                          ("b", None, None, None)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0, 3], [2, 2, 0, 4, 1, 3]])
def test_changes_in_any_order_give_the_latest_state(spark, order):
    log = [(1, "insert", 1, "active"), (2, "delete", 1, None), (1, "insert", 2, "active"), (2, "update", 2, "cancelled"), (3, "update", 2, "active")]
    store = TableStore(spark, new_work_dir(spark, "test-changes"))
    for i in order:
        number, operation, key, status = log[i]
        changes.merge_changes(store, spark.createDataFrame([(number, operation, d(f"2024-01-0{number}"), key, "c", 1, d("2024-01-01"), None, status)], changes.CHANGE))
    assert [tuple(r) for r in changes.read_subscriptions(spark, store.root).select("subscription_id", "subscription_status", "change_date").collect()] == [
        (2, "active", d("2024-01-03"))]

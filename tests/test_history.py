"""Customer history: the type 2 merge rules, its laws, persistence and resume, type 1
overwrite and point-in-time lookups, each against a brute-force Python twin."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tests.conftest import data_dir
from tidemark.operators import cleaning
from tidemark.operators.history import CHECK_COLUMNS, customer_state, empty_history, scd1_overwrite, scd2_merge, subscription_as_of
from tidemark.plans import history_jobs
from tidemark.session import new_work_dir
from tidemark.sources import SourceTables

STATE_DDL = "customer_id string, first_name string, email string, city string, customer_status string, " \
            "current_plan_name string"


def brute_merge(history: list[dict], state: list[dict], run_ts: dt.datetime) -> list[dict]:
    counts = Counter(r["customer_id"] for r in state)
    new = {r["customer_id"]: r for r in state if counts[r["customer_id"]] == 1}
    out = [h for h in history if h["valid_to"] is not None]
    opened = {h["customer_id"]: h for h in history if h["valid_to"] is None}
    for k, h in opened.items():
        if counts.get(k, 0) > 1:
            out.append(h)
        elif k in new:
            if all(h[c] == new[k][c] for c in CHECK_COLUMNS if c in h):
                out.append(h)
            else:
                out.append({**h, "valid_to": run_ts})
                out.append({**new[k], "valid_from": run_ts, "valid_to": None})
        else:
            out.append({**h, "valid_to": run_ts})
    for k, r in new.items():
        if k not in opened:
            out.append({**r, "valid_from": run_ts, "valid_to": None})
    return out


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def key(rows):
    return sorted(tuple(sorted((k, str(v)) for k, v in r.items())) for r in rows)


def laws(rows):
    per = {}
    for r in rows:
        per.setdefault(r["customer_id"], []).append(r)
    for versions in per.values():
        assert sum(v["valid_to"] is None for v in versions) <= 1
        versions.sort(key=lambda v: v["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] is not None and a["valid_to"] <= b["valid_from"]


def run(spark, history, state_rows, run_ts):
    state = spark.createDataFrame(state_rows, STATE_DDL)
    if history is None:
        history = empty_history(state)
    return scd2_merge(history, state, run_ts).history


def test_three_runs_by_hand(spark):
    # Made-up customers A-E for the three-run scenario.
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    run1 = [("A", "Ann", "a@x", "K", "active", "Basic"), ("B", "Bo", "b@x", "K", "active", "Basic"),
            ("C", "Cy", "c@x", "K", "active", "Basic"), ("D", "Di", "d@x", "K", "active", "Basic")]
    run2 = [("A", "Ann", "a@x", "K", "active", "Premium"), ("B", "Bob", "b@x", "K", "active", "Basic"),
            ("D", "Di", None, "K", "active", "Basic"), ("E", "Ed", "e@x", "K", "active", "Basic")]
    run3 = run2 + [("C", "Cy", "c@x", "K", "active", "Basic")]
    h1 = run(spark, None, run1, t1)
    h2 = run(spark, h1, run2, t2)
    rows2 = as_dicts(h2)
    assert len(rows2) == 7 and sum(r["valid_to"] is None for r in rows2) == 4
    b_open = [r for r in rows2 if r["customer_id"] == "B" and r["valid_to"] is None][0]
    assert b_open["first_name"] == "Bo"  # unchecked column stays stale
    rows3 = as_dicts(run(spark, h2, run3, t3))
    assert len(rows3) == 8 and sum(r["valid_to"] is None for r in rows3) == 5
    laws(rows3)


def test_rejects_duplicate_keys_and_old_run_time(spark):
    t1 = dt.datetime(2024, 1, 1)
    h1 = run(spark, None, [("A", "a", "a", "K", "active", "P")], t1)
    state = spark.createDataFrame([("A", "a", "a", "L", "active", "P"), ("A", "a", "a", "M", "active", "Q")],
                                  STATE_DDL)
    result = scd2_merge(h1, state, dt.datetime(2024, 2, 1))
    assert as_dicts(result.history) == as_dicts(h1)
    assert result.rejected.first().state_rows == 2
    try:
        scd2_merge(h1, state, t1)
    except ValueError:
        pass
    else:
        raise AssertionError("a run time at an open version's start must be refused")


def test_random_runs_match_brute_force(spark):
    rng = random.Random(7)
    history_df, history = None, []
    for i in range(4):
        run_ts = dt.datetime(2024, 1 + i, 1)
        state = []
        for c in range(12):
            if rng.random() < 0.2:
                continue  # vanished this run
            copies = 2 if rng.random() < 0.1 else 1
            for _ in range(copies):
                state.append((f"K{c}", rng.choice(["x", "y"]), rng.choice([None, "e1", "e2"]),
                              rng.choice(["P", "Q", None]), rng.choice(["active", "churned"]),
                              rng.choice(["Basic", None])))
        history_df = run(spark, history_df, state, run_ts)
        history = brute_merge(history, [dict(zip([f.split()[0] for f in STATE_DDL.split(", ")], s)) for s in state],
                              run_ts)
        got = as_dicts(history_df)
        assert key(got) == key(history)
        laws(got)


def test_backfill_resumes_and_matches_fresh_run(spark):
    folder = data_dir("sf0.001")
    dates = history_jobs.backfill_dates()
    root = new_work_dir(spark, "test-history")
    history_jobs.run_history(spark, folder, root, dates[:3])
    resumed = as_dicts(history_jobs.run_history(spark, folder, root, dates))
    fresh = as_dicts(history_jobs.customer_history_backfill(spark, folder))
    assert key(resumed) == key(fresh)
    laws(fresh)
    # Replaying a run with the same state changes nothing.
    src = SourceTables(spark, folder)
    last = customer_state(src.customers, src.subscriptions, src.plans, dates[-1])
    hist = history_jobs.HistoryStore(spark, root).history()
    again = scd2_merge(hist, last, dt.datetime(2024, 8, 2), validate=False).history
    assert key(as_dicts(again)) == key(as_dicts(hist))


def test_backfill_matches_brute_force_over_states(spark):
    folder = data_dir("odd")
    src = SourceTables(spark, folder)
    dates = history_jobs.backfill_dates()[:3]
    history = []
    for day in dates:
        state = as_dicts(customer_state(src.customers, src.subscriptions, src.plans, day))
        history = brute_merge(history, state, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    got = as_dicts(history_jobs.run_history(spark, folder, new_work_dir(spark, "test-history"), dates))
    assert key(got) == key(history)


def test_scd1_overwrite_brute_force(spark):
    hist = spark.createDataFrame(
        [("A", "old@a", "K", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
         ("A", "mid@a", "L", dt.datetime(2024, 2, 1), None),
         ("B", "b@b", "M", dt.datetime(2024, 1, 1), None)],
        "customer_id string, email string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    current = spark.createDataFrame([("A", None, "Z")], "customer_id string, email string, city string")
    got = sorted(tuple(r) for r in scd1_overwrite(hist, current, ["email", "city"]).collect())
    assert got == sorted([("A", None, "Z", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
                          ("A", None, "Z", dt.datetime(2024, 2, 1), None),
                          ("B", "b@b", "M", dt.datetime(2024, 1, 1), None)])


def test_version_as_of_brute_force(spark):
    folder = data_dir("sf0.001")
    got = {r.billing_id: r for r in history_jobs.customer_version_as_of(spark, folder).collect()}
    hist = as_dicts(history_jobs.customer_history_backfill(spark, folder))
    bills = cleaning.clean_billing(SourceTables(spark, folder).billing, "2024-07-31").collect()
    assert len(got) == len(bills)
    for b in bills:
        t = dt.datetime.combine(b.billing_date, dt.time())
        match = [h for h in hist if h["customer_id"] == b.customer_id and h["valid_from"] <= t
                 and (h["valid_to"] is None or t < h["valid_to"])]
        assert len(match) <= 1
        want = match[0]["valid_from"] if match else None
        assert got[b.billing_id].valid_from == want


def test_rejected_keys_are_written_beside_the_run(spark):
    folder = data_dir("sf0.01")
    root = new_work_dir(spark, "test-history")
    history_jobs.run_history(spark, folder, root, history_jobs.SNAPSHOT_DATES)
    src = SourceTables(spark, folder)
    state = customer_state(src.customers, src.subscriptions, src.plans, history_jobs.SNAPSHOT_DATES[1])
    want = sorted((r.customer_id, r["count"]) for r in state.groupBy("customer_id").count().filter("count > 1").collect())
    got = sorted((r.customer_id, r.state_rows) for r in history_jobs.HistoryStore(spark, root).rejected(2).collect())
    assert got == want and want


def test_overwrite_job_sets_current_email_and_city_in_every_version(spark):
    """The registered job against the backfilled history and the current customers, matched row by row."""
    folder = data_dir("sf0.01")
    now = {r["customer_id"]: (r["email"], r["city"]) for r in
           cleaning.clean_customers(SourceTables(spark, folder).customers, "2024-07-31").collect()}
    before = history_jobs.customer_history_backfill(spark, folder).collect()
    want = {(r["customer_id"], r["valid_from"], r["valid_to"], *now.get(r["customer_id"], (r["email"], r["city"]))) for r in before}
    got = [tuple(r) for r in history_jobs.customer_scd1_overwrite(spark, folder).collect()]
    assert len(got) == len(before) and set(got) == want
    assert any(now[r["customer_id"]] != (r["email"], r["city"]) for r in before if r["customer_id"] in now)


def test_subscription_as_of_brute_force(spark):
    """Nested, parallel, open and reversed subscriptions, and events far outside the calendar."""
    pick, day = random.Random(3), dt.date(2024, 1, 1)
    subs = []
    for i in range(120):
        start = day + dt.timedelta(days=pick.randint(-60, 90))
        end = dt.date(9999, 12, 31) if i % 5 == 0 else start + dt.timedelta(days=pick.randint(-3, 100))
        subs.append((i, f"c{pick.randint(0, 2)}" if i % 3 else "hot", i % 7, start, end))
    events = [(n, pick.choice(["c0", "c1", "hot", "none"]), day + dt.timedelta(days=pick.randint(-70, 200)), 1) for n in range(400)]
    events += [(900, "hot", dt.date(2034, 5, 5), 1), (901, "hot", dt.date(1999, 5, 5), 1), (902, None, day, 1)]
    found = subscription_as_of(
        spark.createDataFrame(events, "usage_id long, customer_id string, usage_date date, plan_id long"),
        spark.createDataFrame(subs, "subscription_id long, customer_id string, plan_id long, start_date date, effective_end_date date"),
        "usage_date", "2024-03-15").collect()
    assert len(found) == len(events)
    for _, customer, on, _, sub, plan in map(tuple, found):
        valid = [(s[3], s[0], s[2]) for s in subs if s[1] == customer and s[3] <= on <= s[4]]
        assert (sub, plan) == (max(valid)[1:] if valid else (None, None))

"""Keyed loads (idempotence, empty-source guard, defaults) and quality checks, each with a
failing input, plus the publish gate and restart of the daily run."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import d, rows_of, ts
from tidemark.functions import moment
from tidemark.operators import quality
from tidemark.plans import pipeline, refresh
from tidemark.plans.storage import TableStore, write_table
from tidemark.plans.warehouse import Warehouse
from tidemark.session import new_work_dir
from tidemark.sources import SourceTables
from tidemark.streaming import ingest

T0 = dt.datetime(2024, 7, 31)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_checks_fail_on_planted_faults(spark):
    df = spark.createDataFrame([(Decimal("-0.01"), d("2024-01-01")), (Decimal("0"), d("2024-12-31")),
                                (None, None), (Decimal("1"), d("2025-01-01"))], "x decimal(10,2), day date")
    assert quality.non_negative(df, "x").count() == 1
    assert quality.date_in_range(df, "day", d("2024-01-01"), d("2024-12-31")).count() == 1
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "k long, s string")
    assert quality.unique(dup, "k").count() == 1
    assert quality.not_null(dup, "k").count() == 2
    assert quality.accepted_values(dup, "s", ["a", "b"]).count() == 2
    parent = spark.createDataFrame([(1,)], "k long")
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert quality.relationships(child, "k", parent, "k").count() == 1


def test_run_tests_reports_every_failure_and_enforce_names_them(spark):
    model = spark.createDataFrame([(1, "a", Decimal("-1")), (1, "x", Decimal("2"))], "id long, s string, v decimal(5,2)")
    tests = [quality.Test("m", "unique", "id"), quality.Test("m", "accepted_values", "s", ("a",)),
             quality.Test("m", "non_negative", "v"), quality.Test("m", "not_null", "id")]
    report = quality.run_tests({"m": model}, tests)
    got = {(r.test_name, r.column_name): (r.failures, r.passed) for r in report.collect()}
    assert got == {("unique", "id"): (1, False), ("accepted_values", "s"): (1, False),
                   ("non_negative", "v"): (1, False), ("not_null", "id"): (0, True)}
    with pytest.raises(quality.QualityError) as err:
        quality.enforce(report, ["model", "test_name", "column_name"])
    assert "3 checks failed" in str(err.value)


def test_failed_build_keeps_previous_warehouse(spark):
    root = new_work_dir(spark, "test-daily")
    report = pipeline.daily_run(spark, data_dir("sf0.001"), root, dt.date(2024, 7, 31), None, ("positive_amount_due",))
    steps = {r.step: r.status for r in report.collect()}
    assert steps["warehouse_build"] == "done"
    store = TableStore(spark, f"{root}/warehouse")
    before = store.latest("fact_billing_events")
    assert before[0] == 1
    # Raw source tables keep unrepaired statuses, so their build fails its tests.
    out = pipeline.build_and_publish(Warehouse(spark, data_dir("sf0.001")), store).collect()
    assert not any(r.published for r in out)
    assert store.latest("fact_billing_events") == before


def test_second_day_takes_over_ended_subscriptions_and_resumes_after_any_commit(spark, tmp_path, monkeypatch):
    """Day one sees the subscriptions as they stood then; day two is stopped behind each step's work."""
    source, first = data_dir("sf0.001"), tmp_path / "first"
    first.mkdir()
    for name in os.listdir(source):
        if name != "customer_subscriptions.parquet":
            (first / name).symlink_to(os.path.join(source, name))
    subs = spark.read.parquet(f"{source}/customer_subscriptions.parquet")
    subs.withColumn("end_date", F.expr("if(end_date >= date'2024-06-01', null, end_date)")).write.parquet(str(first / "customer_subscriptions.parquet"))
    root, waived = new_work_dir(spark, "test-daily"), ("positive_amount_due",)
    pipeline.daily_run(spark, str(first), root, dt.date(2024, 7, 30), None, waived)

    record, stopped = pipeline.StepLog.record, set()

    def stop_once(self, run_date, step, status, detail):
        if step not in stopped:
            stopped.add(step)
            raise RuntimeError(f"stopped before {step} was logged")
        record(self, run_date, step, status, detail)

    monkeypatch.setattr(pipeline.StepLog, "record", stop_once)
    for _ in range(9):
        with pytest.raises(RuntimeError, match="stopped before"):
            pipeline.daily_run(spark, source, root, dt.date(2024, 7, 31), dt.datetime(2024, 7, 30), waived)
    report = pipeline.daily_run(spark, source, root, dt.date(2024, 7, 31), dt.datetime(2024, 7, 30), waived)
    assert report.count() == 9
    landing = TableStore(spark, f"{root}/landing")
    ends = ["subscription_id", "end_date", "subscription_status"]
    assert rows(landing.read("stg_subscriptions").select(*ends)) == rows(subs.select(*ends))
    assert landing.read("stg_service_usage").count() == spark.read.parquet(f"{source}/service_usage.parquet").select("usage_id").distinct().count()


def test_failed_gate_stops_the_build(spark):
    root = new_work_dir(spark, "test-daily")
    with pytest.raises(quality.QualityError, match="positive_amount_due"):
        pipeline.daily_run(spark, data_dir("sf0.001"), root, dt.date(2024, 7, 31), None)
    assert TableStore(spark, f"{root}/warehouse").read("dim_customer") is None


def bag(df) -> list[tuple]:
    """The rows in an order that takes nulls."""
    return sorted((tuple(r) for r in df.collect()), key=str)


def files(store: TableStore, table: str) -> dict[str, set[str]]:
    """The files of each part of a table."""
    return {part: {f for folder in folders if folder for f in store.spark.read.parquet(folder).inputFiles()}
            for part, folders in store.folders(table).items()}


def test_replacing_parts_leaves_the_files_of_others(spark):
    store = TableStore(spark, new_work_dir(spark, "test-parts"))
    store.publish("t", spark.range(3))
    part = "id % 10"
    assert store.replace_parts("t", spark.range(100), part).count() == 100
    before = files(store, "t")
    changed = store.read("t", {"3", "4"}).filter("id % 10 = 4").unionByName(spark.range(1003, 1004))
    assert bag(store.replace_parts("t", changed, part, {"3", "4", "77"})) == sorted(
        [(i,) for i in range(100) if i % 10 != 3] + [(1003,)], key=str)
    after = files(store, "t")
    assert {p for p in before if before[p] == after[p]} == {"0", "1", "2", "5", "6", "7", "8", "9"}
    assert store.replace_parts("t", spark.range(0), part, {"4"}).count() == 81
    assert store.read("t", {"4"}).count() == 0 and store.publish("t", spark.range(2)).count() == store.read("t").count() == 2


def test_own_tests_run_beside_declared_ones(spark):
    model = spark.createDataFrame([(1, 5), (1, 6), (2, None), (None, 7), (None, 7)], "id int, n int")
    own = [quality.OwnTest("m", "small", "n", lambda df: df.filter("n > 5")),
           quality.OwnTest("m", "alone", "id", lambda df: quality.sharing(df, {"_k": F.col("id")})),
           quality.OwnTest("m", "fine", "id", lambda df: df.filter("id > 9"))]
    kept = []
    report = quality.run_tests({"m": model}, [quality.Test("m", "not_null", "id"), *own], lambda df: kept.append(df) or df)
    assert bag(report) == sorted([("m", "not_null", "id", 2, False), ("m", "small", "n", 3, False), ("m", "alone", "id", 2, False),
                                   ("m", "fine", "id", 0, True)], key=str)
    assert [r["row"] for r in kept[0].filter("test_name = 'small'").orderBy("row").collect()] == ['{"id":1,"n":6}', '{"id":null,"n":7}', '{"id":null,"n":7}']
    with pytest.raises(ValueError, match="m/uniqe"):
        quality.run_tests({"m": model}, [quality.Test("m", "uniqe", "id")])
    with pytest.raises(ValueError, match="x/small"):
        quality.run_tests({"m": model}, [quality.OwnTest("x", "small", "n", lambda df: df)])


def test_time_literals_ignore_the_machine_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = spark.range(1).select(moment(dt.datetime(2024, 7, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == "2024-07-01 00:00:00"


def test_turn_of_the_year_loses_no_rows(spark):
    """Runs of 31 December and 1 January, with older rows and a new customer without a change time. The people are made up."""
    def write(folder: str, extra: bool) -> str:
        days = ["2022-11-07", "2023-12-30"] + ["2023-12-31"] * extra
        people = [1, 2] + [3] * extra
        made = ts("2023-12-30T00:00:00")
        tables = {
            "service_plans": [{"plan_id": 1, "plan_name": "Basic", "plan_type": "prepaid", "monthly_fee": Decimal(9), "data_limit_gb": Decimal(5)}],
            "customers": [{"customer_id": f"c{i}", "first_name": "A", "last_name": "B", "registration_date": d("2022-01-01"), "customer_status": "active",
                           "updated_at": None if i == 3 else made, "created_at": made, "date_of_birth": d("1990-01-01")} for i in people],
            "customer_subscriptions": [{"subscription_id": i, "customer_id": f"c{i}", "plan_id": 1, "start_date": d("2022-01-01"),
                                        "subscription_status": "active", "created_at": made} for i in people],
            "service_usage": [{"usage_id": n, "customer_id": f"c{people[n]}", "subscription_id": people[n], "usage_date": d(day), "data_used_gb": Decimal(1),
                               "overage_charges": Decimal(0), "created_at": made} for n, day in enumerate(days)],
            "billing_events": [{"billing_id": n, "customer_id": f"c{people[n]}", "subscription_id": people[n], "billing_date": d(day), "amount_due": Decimal(9),
                                "billing_period_start": d(day), "billing_period_end": d(day), "payment_status": "paid", "created_at": made} for n, day in enumerate(days)],
            "support_tickets": [{"ticket_id": 1, "customer_id": "c1", "created_date": d("2023-01-01"), "created_at": made}]}
        for name, made_rows in tables.items():
            rows_of(spark, name, made_rows).write.parquet(f"{folder}/{name}.parquet")
        return folder

    root = new_work_dir(spark, "test-year")
    pipeline.daily_run(spark, write(f"{root}/day1", False), f"{root}/run", dt.date(2023, 12, 31), None)
    pipeline.daily_run(spark, write(f"{root}/day2", True), f"{root}/run", dt.date(2024, 1, 1), dt.datetime(2023, 12, 30))
    store = TableStore(spark, f"{root}/run/warehouse")
    for fact in ("fact_service_usage", "fact_billing_events"):
        assert rows(store.read(fact).select("date_key")) == [(20221107,), (20231230,), (20231231,)]
    assert rows(store.read("dim_customer").filter("is_current").select("customer_id")) == [("c1",), ("c2",), ("c3",)]


def test_refreshed_facts_equal_a_rebuild_and_keep_other_months(spark, monkeypatch):
    """March rows arrive late; a first refresh fails after some of its work."""
    old = SourceTables(spark, data_dir("sf0.001"))
    old.usage = old.usage.filter("month(usage_date) <> 3 or usage_id % 2 = 0")
    now, store = Warehouse(spark, data_dir("sf0.001")), TableStore(spark, new_work_dir(spark, "test-refresh"))
    refresh.refresh_facts(Warehouse.from_tables(spark, old), store)
    before, stored = files(store, "fact_service_usage"), bag(store.read("fact_service_usage"))
    with monkeypatch.context() as m:
        m.setattr(TableStore, "_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_facts(now, store)
    assert bag(store.read("fact_service_usage")) == stored
    summary = {(r["fact"], r["month"]): (r["added"], r["changed"]) for r in refresh.refresh_facts(now, store).collect()}
    assert {k for k, v in summary.items() if v != (0, 0)} == {("service_usage", d("2024-03-01"))}
    after = files(store, "fact_service_usage")
    assert {p for p in after if after[p] != before[p]} == {"202403"}
    assert bag(store.read("fact_service_usage").select(*now.fact_service_usage.columns)) == bag(now.fact_service_usage)
    assert all((r["added"], r["changed"]) == (0, 0) for r in refresh.refresh_facts(now, store).collect())


def test_contract_finds_broken_keys_on_the_keys_alone(spark):
    """Rows meet only the keys that repeat or lack a parent, so their number and size don't matter (rows made up for the test)."""
    usage = rows_of(spark, "service_usage", [
        {"usage_id": i, "customer_id": customer, "subscription_id": 1, "usage_date": d("2024-01-01")}
        for i, customer in ((1, "C1"), (2, "C1"), (2, "C1"), (3, "gone"), (4, "gone"))])
    parents = {"customers": rows_of(spark, "customers", [{"customer_id": "C1"}]),
               "customer_subscriptions": rows_of(spark, "customer_subscriptions", [{"subscription_id": 1}])}
    kept = {}
    flagged, _ = quality.contract_flags("service_usage", usage, parents, lambda name, keys: kept.setdefault(name, keys))
    assert {name: [r[0] for r in keys.collect()] for name, keys in kept.items()} == {
        "usage_id": [2], "customer_id_without_customers": ["gone"], "subscription_id_without_customer_subscriptions": []}
    broken = [(r["usage_id"], [x for x in r["_rules"] if not x.startswith("not_null")]) for r in flagged.orderBy("usage_id").collect()]
    assert broken == [(1, []), (2, ["primary_key:usage_id"]), (2, ["primary_key:usage_id"]),
                      (3, ["foreign_key:customer_id"]), (4, ["foreign_key:customer_id"])]


def test_tables_are_written_with_zstandard(spark):
    written = write_table(spark.range(3), f"{new_work_dir(spark, 'test')}/t")
    assert written.count() == 3 and all(".zstd." in f for f in written.inputFiles())


def test_fact_rows_get_hashed_keys_after_the_shuffle_by_month(spark):
    """Long keys of a fact aren't moved between tasks; with and without the shuffle the rows are the same."""
    w = Warehouse(spark, data_dir("sf0.001"))
    plain = w.fact_service_usage
    gathered = Warehouse(spark, data_dir("sf0.001"))
    gathered.facts_by_month = True
    plan = gathered.fact_service_usage._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "AS usage_key" in above and "AS usage_key" not in below
    assert rows(gathered.fact_service_usage) == rows(plain)


def test_refresh_leaves_other_months_out_before_ids_are_made_unique(spark):
    w = Warehouse(spark, data_dir("sf0.001"))
    march = refresh.fact_rows(w, "fact_service_usage", {202403})
    assert rows(march) == rows(w.fact_service_usage.filter("date_key div 100 = 202403")) != []
    below = march._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [usage_id")[1]
    assert "month(usage_date" in below


def test_usage_backlog_lands_in_batches_of_limited_size(spark):
    """One row a file, made up for the test; a limit of one byte lets one file into each batch."""
    work = new_work_dir(spark, "test-ingest")
    rows_of(spark, "service_usage", [{"usage_id": i} for i in (1, 2, 2)]).repartition(3).write.parquet(f"{work}/in")
    files = len(spark.read.parquet(f"{work}/in").inputFiles())
    ingest.start_usage_ingest(spark, f"{work}/in", f"{work}/checkpoint", f"{work}/landing", batch_bytes=1).awaitTermination()
    assert TableStore(spark, f"{work}/landing").batches(ingest.TABLE).count() == files > 1
    assert sorted(r["usage_id"] for r in ingest.read_landed_usage(spark, f"{work}/landing").collect()) == [1, 2]

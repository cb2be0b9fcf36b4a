"""The warehouse build with its publish gate, and the restartable daily run.

The build writes every table of a run to new folders, runs the 33 tests on what it wrote,
and commits the run to the store's log only when every test passes; readers of the store
always see the last fully tested run. The daily run records each finished step in a step
log, so a restarted run skips the steps that already finished.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.frames import literal_rows
from tidemark.operators import quality
from tidemark.plans import history_jobs, load_jobs
from tidemark.plans.storage import TableStore, read_if_exists
from tidemark.plans.tables import write_fact
from tidemark.plans.warehouse import AS_OF, Warehouse, calendar_end, calendar_of, next_midnight
from tidemark.session import new_work_dir

FACTS = ("fact_service_usage", "fact_billing_events")


def build_and_publish(w: Warehouse, store: TableStore) -> DataFrame:
    """Write the ten tables of a run, test them, and commit the run only if all tests pass.

    Returns one row per table: rows, failed tests on that model, and whether the run was
    published (the same for every row).
    """
    locations: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        if name in FACTS:
            locations[name] = f"{store.root}/{name}/{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
            return write_fact(df, locations[name])
        locations[name], scan = store.stage(name, df)
        return scan

    w.facts_by_month = True
    written = w.write_tables(write)
    report = quality.run_tests(written, quality.warehouse_test_suite(calendar_end(w.as_of), w.calendar[0])).persist()
    per_model = {r["model"]: r["failed"] for r in report.groupBy("model").agg(
        F.count_if(~F.col("passed")).alias("failed")).collect()}
    published = all(v == 0 for v in per_model.values())
    report.unpersist()
    if published:
        store.commit_many([(name, store.latest(name)[0] + 1, location) for name, location in locations.items()])
    counts = None
    for name, df in written.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(int(per_model.get(name, 0))).cast("long").alias("failed_tests"),
            F.lit(published).alias("published"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, test and (only if every test passes) publish the whole warehouse."""
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    return build_and_publish(Warehouse(spark, source_dir, AS_OF), store)


class LandedTables:
    """The landing tables of a store, shaped like the source tables for the warehouse build.

    Landing keeps one row per customer and drops change times, so ``updated_at`` is NULL (every
    landed row is the customer's current row) and the load time stands in for ``created_at``."""

    def __init__(self, store: TableStore):
        self.store = store

    def _read(self, name: str) -> DataFrame:
        df = self.store.read(name)
        if df is None:
            raise RuntimeError(f"landing table {name} has not been loaded")
        return df.withColumn("created_at", F.col("_loaded_at"))

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("stg_customers").withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))

    @cached_property
    def plans(self) -> DataFrame:
        return self._read("stg_service_plans")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self._read("stg_subscriptions")

    @cached_property
    def usage(self) -> DataFrame:
        return self._read("stg_service_usage")

    @cached_property
    def billing(self) -> DataFrame:
        return self._read("stg_billing_events")

    @cached_property
    def tickets(self) -> DataFrame:
        return self._read("stg_support_tickets")


STEP_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("detail", T.StringType()),
])


class StepLog:
    """Append-only log of finished steps per run date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_steps"

    def finished(self, run_date: dt.date) -> dict[str, str]:
        df = read_if_exists(self.spark, self.path, STEP_SCHEMA)
        if df is None:
            return {}
        rows = df.filter(F.col("run_date") == F.lit(run_date)).collect()
        return {r["step"]: r["detail"] for r in rows if r["status"] == "done"}

    def record(self, run_date: dt.date, step: str, status: str, detail: str) -> None:
        literal_rows(self.spark, [(run_date, step, status, detail)], STEP_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.path)

    def report(self, run_date: dt.date) -> DataFrame:
        df = read_if_exists(self.spark, self.path, STEP_SCHEMA)
        if df is None:
            return literal_rows(self.spark, [], STEP_SCHEMA)
        return df.filter(F.col("run_date") == F.lit(run_date))


def daily_run(spark: SparkSession, source_dir: str, root: str, run_date: dt.date,
              since: dt.datetime | None, waived: tuple[str, ...] = ()) -> DataFrame:
    """Run one day: incremental loads into landing, the staging gate, the history snapshot and
    the tested warehouse build. Each finished step is logged; calling again for the same day
    after a failure or stop resumes at the first unfinished step.

    ``since`` is the start of the previous successful run (None loads everything). A failed gate check
    or warehouse test raises an error that names all of them and is not logged as done, so the next
    call tries again. Gate checks named in ``waived`` may fail; the log shows them.
    """
    landing = TableStore(spark, f"{root}/landing")
    steps = StepLog(spark, root)
    done = steps.finished(run_date)
    run_ts = dt.datetime.combine(run_date, dt.time())

    def step(name: str, action) -> None:
        if name in done:
            return
        detail = action()
        steps.record(run_date, name, "done", str(detail))

    def load_customers() -> dict:
        metrics = load_jobs.load_customers(spark, source_dir, landing, since, run_ts)[1]
        load_jobs.add_absent_customers(spark, source_dir, landing, run_ts)
        return metrics

    step("load_customers", load_customers)
    step("load_plans", lambda: load_jobs.refresh_plans(spark, source_dir, landing, run_ts).count())
    step("load_subscriptions", lambda: load_jobs.load_subscriptions(spark, source_dir, landing, run_ts).count())
    step("load_usage", lambda: load_jobs.append_created(
        spark, source_dir, landing, "stg_service_usage", "service_usage", "usage_id", since, run_ts).count())
    step("load_bills", lambda: (load_jobs.reload_bills(spark, source_dir, landing, since, 60, run_ts)
                                if since is not None and landing.read("stg_billing_events") is not None
                                else load_jobs.append_created(spark, source_dir, landing, "stg_billing_events",
                                                              "billing_events", "billing_id", since, run_ts)).count())
    step("load_tickets", lambda: load_jobs.append_created(
        spark, source_dir, landing, "stg_support_tickets", "support_tickets", "ticket_id", since, run_ts).count())

    landed = LandedTables(landing)
    step("staging_gate", lambda: quality.enforce(quality.staging_gate(
        {n: landing.read(n) for n in ("stg_customers", "stg_service_plans", "stg_service_usage", "stg_billing_events")}),
        ["check_name", "table_name"], waived))

    as_of = run_date - dt.timedelta(days=1)
    history_store = history_jobs.HistoryStore(spark, f"{root}/history")
    step("history_snapshot", lambda: history_jobs.snapshot_run(
        history_store, landed, None, as_of, next_midnight(as_of)).count())

    def build() -> str:
        w = Warehouse.from_tables(spark, landed, as_of, next_midnight(as_of), calendar_of(landed, run_date))
        rows = build_and_publish(w.with_history(history_store.history()), TableStore(spark, f"{root}/warehouse")).collect()
        if not rows[0]["published"]:
            failed = ", ".join(f"{r['table_name']} ({r['failed_tests']})" for r in rows if r["failed_tests"])
            raise quality.QualityError(f"warehouse not published, tests failed on {failed}")
        return str([r.asDict() for r in rows])

    step("warehouse_build", build)
    return steps.report(run_date)


def daily_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One day's run from empty landing tables: full loads, gate, snapshot and tested build.

    Credits are legitimate bills with a negative amount here, so that one check is waived."""
    root = new_work_dir(spark, "daily")
    return daily_run(spark, source_dir, root, dt.date(2024, 7, 31), None, waived=("positive_amount_due",))

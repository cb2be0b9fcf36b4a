"""Customer history jobs: snapshot runs, a resumable monthly backfill, type 1 overwrite and
point-in-time lookups.

History lives in a ``HistoryStore``: every run writes only the versions it opened or closed,
checks them and only then logs the run, so a stopped backfill resumes after its last logged
run and readers never see a run that failed its checks.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning, history
from tidemark.plans.storage import TableStore, read_if_exists
from tidemark.plans.warehouse import AS_OF, next_midnight
from tidemark.session import new_work_dir
from tidemark.sources import SourceTables

HISTORY = "customer_history"

# The two snapshot runs of the history demonstration: end of March, end of July.
SNAPSHOT_DATES = [dt.date(2024, 3, 31), dt.date(2024, 7, 31)]


def month_ends(year: int, first_month: int, last_month: int) -> list[dt.date]:
    """Last day of each month in a range of one year."""
    return [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(first_month, last_month + 1)]


class HistoryStore:
    """Customer history kept as append-only run folders below ``root``.

    Run k writes one folder ``runs/run=k`` partitioned by ``segment``: ``closed`` holds the
    versions run k closed, ``open`` the open versions after run k and ``rejected`` the keys the
    run left out (with their number of state rows). Closed versions never change,
    so the history after run k is the closed segments of runs ``base..k`` plus the open segment
    of run k, and each run writes only what it changed (customer-sized, not history-sized). A
    rewrite of old versions (type 1 overwrite) writes a compacted run that becomes the new
    ``base``. The run log (a ``TableStore``) records the committed run and its base; folders of
    runs that failed before their commit are ignored and overwritten by the retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = TableStore(spark, root)

    def latest(self) -> tuple[int, int]:
        """The last committed run and the first run its history reads (0, 0 before any run)."""
        run, base = self.log.latest(HISTORY)
        return (run, int(base.split(" ")[0])) if base is not None else (0, 0)

    def last_run_ts(self) -> str | None:
        """Run time of the last committed run, if it was recorded."""
        _, base = self.log.latest(HISTORY)
        return base.split(" ")[1] if base and " " in base else None

    def _runs(self) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.root}/runs")

    def _segments(self, run: int, base: int, closed: bool) -> DataFrame | None:
        df = self._runs()
        if df is None or run == 0:
            return None
        keep = (F.col("segment") == "open") & (F.col("run") == run)
        if closed:
            keep = keep | ((F.col("segment") == "closed") & F.col("run").between(base, run))
        return df.filter(keep).drop("run", "segment", "state_rows")

    def rejected(self, run: int) -> DataFrame | None:
        """Keys run ``run`` rejected, with their number of state rows."""
        df = self._runs()
        if df is None:
            return None
        return df.filter((F.col("segment") == "rejected") & (F.col("run") == run)).select(
            "customer_id", "state_rows", F.col("valid_from").alias("run_ts"))

    def history(self) -> DataFrame | None:
        run, base = self.latest()
        return self._segments(run, base, closed=True)

    def open_versions(self) -> DataFrame | None:
        run, base = self.latest()
        return self._segments(run, base, closed=False)

    def write_run(self, run: int, rows: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
        """Write one run's rows (open and newly closed versions) and its rejected keys in one
        job, and return the versions written."""
        path = f"{self.root}/runs/run={run}"
        segment = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        out = rows.withColumn("state_rows", F.lit(None).cast("long")).withColumn("segment", segment)
        if rejected is not None:
            side = rejected.select(
                *[F.col(f.name) if f.name == "customer_id" else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in rows.schema.fields if f.name not in ("valid_from", "valid_to")],
                F.col("run_ts").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                F.col("state_rows").cast("long").alias("state_rows"), F.lit("rejected").alias("segment"))
            out = out.unionByName(side)
        out.write.mode("overwrite").partitionBy("segment").parquet(path)
        written = self.spark.read.schema(out.schema).parquet(path)
        return written.filter(F.col("segment") != "rejected").drop("segment", "state_rows")

    def commit(self, run: int, base: int, run_ts: dt.datetime | None = None) -> None:
        self.log.commit(HISTORY, run, f"{base} {run_ts.isoformat()}" if run_ts else str(base))


def run_violations(written: DataFrame, key: str = "customer_id") -> dict[str, int]:
    """Law checks on the rows one run wrote: at most one open version per key, and every
    version it closed ends after it starts. Together with a run time after every open start,
    these keep a key's versions from overlapping."""
    row = written.agg(
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
        F.countDistinct(F.when(F.col("valid_to").isNull(), F.col(key))).alias("open_keys"),
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).alias("empty"),
    ).first()
    return {"multiple_open": int(row["open_rows"] - row["open_keys"]), "empty_interval": int(row["empty"])}


def snapshot_run(hs: HistoryStore, src: SourceTables, run_no: int | None, as_of: dt.date,
                 run_ts: dt.datetime, open_prev: DataFrame | None = None,
                 previous_run_ts: dt.datetime | None = None) -> DataFrame:
    """One snapshot run: merge the state at ``as_of`` into the open versions, write the run's
    rows and its rejected keys, check the laws, then commit both with one log file (as the
    next run when ``run_no`` is None, unless the last run had this very run time, as after a stop
    just behind its commit). Returns the open versions after the run.

    The history rows and the rejected keys come from one plan written by one job, so the
    state is evaluated once. A caller that just wrote the previous run passes its open versions
    and run time, which skips reading the log and re-checking the run time against stored
    versions.
    """
    last, base = hs.latest()
    if run_no is None:
        if hs.last_run_ts() == run_ts.isoformat():
            return hs.open_versions()
        run_no = last + 1
    state = history.customer_state(src.customers, src.subscriptions, src.plans, as_of)
    if open_prev is None:
        open_prev = hs.open_versions()
    if open_prev is None:
        open_prev = history.empty_history(state)
    known_order = previous_run_ts is not None and previous_run_ts < run_ts
    result = history.scd2_merge(open_prev, state, run_ts, validate=not known_order)
    written = hs.write_run(run_no, result.history, result.rejected)
    bad = {k: v for k, v in run_violations(written).items() if v}
    if bad:
        raise ValueError(f"history run {run_no} breaks its laws: {bad}; not published")
    hs.commit(run_no, base or run_no, run_ts)
    return written.filter(F.col("valid_to").isNull())


def run_history(spark: SparkSession, source_dir: str, root: str, dates: list[dt.date]) -> DataFrame:
    """Apply snapshot runs at ``dates`` in order, resuming after the last committed run.

    Run k uses the state at ``dates[k-1]`` and runs at midnight after it. Each run merges into
    the open versions the previous run wrote, read back from storage, which also cuts the
    lineage between runs.
    """
    hs = HistoryStore(spark, root)
    src = SourceTables(spark, source_dir)
    done, _ = hs.latest()
    current = None
    last_ts = next_midnight(dates[done - 1]) if 0 < done <= len(dates) else None
    for run_no, day in enumerate(dates, start=1):
        if run_no <= done:
            continue
        run_ts = next_midnight(day)
        current = snapshot_run(hs, src, run_no, day, run_ts, current, last_ts)
        last_ts = run_ts
    return hs.history()


def customer_history_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history after two snapshot runs (end of March, end of July)."""
    return run_history(spark, source_dir, new_work_dir(spark, "history"), SNAPSHOT_DATES)


def backfill_dates() -> list[dt.date]:
    """Month ends January to July 2024, the runs of the history backfill."""
    return month_ends(2024, 1, 7)


def customer_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history rebuilt by replaying the snapshot at every month end, January to July."""
    return run_history(spark, source_dir, new_work_dir(spark, "history"), backfill_dates())


def customer_scd1_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfilled history with email and city overwritten in every version by today's values;
    the rewritten history replaces the old one in the store."""
    root = new_work_dir(spark, "history")
    hist = run_history(spark, source_dir, root, backfill_dates())
    current = cleaning.clean_customers(SourceTables(spark, source_dir).customers, AS_OF)
    rewritten = history.scd1_overwrite(hist, current, ["email", "city"])
    hs = HistoryStore(spark, root)
    run, _ = hs.latest()
    # Old versions change, so the rewrite is a compacted run that becomes the new base.
    written = hs.write_run(run + 1, rewritten)
    hs.commit(run + 1, run + 1)
    return written.select("customer_id", "valid_from", "valid_to", "email", "city")


def customer_version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bill with the backfilled customer version valid at its billing date."""
    hist = customer_history_backfill(spark, source_dir)
    bills = cleaning.clean_billing(SourceTables(spark, source_dir).billing, AS_OF).select(
        "billing_id", "customer_id", "billing_date",
        F.col("billing_date").cast("timestamp_ntz").alias("_t"))
    found = history.version_as_of(bills, hist, "_t",
                                  cols=["valid_from", "valid_to", "customer_status", "current_plan_name",
                                        "customer_segment"])
    return found.select("billing_id", "customer_id", "billing_date", "valid_from", "customer_status",
                        "current_plan_name", "customer_segment")


def plan_as_of_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each usage row with the plan of the customer's subscription valid on the usage date."""
    src = SourceTables(spark, source_dir)
    usage = cleaning.clean_usage(src.usage).select("usage_id", "customer_id", "subscription_id", "usage_date")
    subs = cleaning.clean_subscriptions(src.subscriptions, AS_OF)
    found = history.subscription_as_of(usage, subs, "usage_date", AS_OF)
    plans = cleaning.clean_plans(src.plans).select(F.col("plan_id").alias("_pid"), "plan_name")
    return (found.join(plans, F.col("asof_plan_id") == F.col("_pid"), "left")
            .select("usage_id", "customer_id", "usage_date", "asof_subscription_id", "asof_plan_id",
                    F.col("plan_name").alias("asof_plan_name"),
                    F.coalesce(F.col("asof_subscription_id") == F.col("subscription_id"), F.lit(False))
                    .alias("matches_recorded")))


def previous_plan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and previous plan of each customer over the whole subscription history."""
    src = SourceTables(spark, source_dir)
    return history.previous_plan_history(src.subscriptions, src.plans)


def customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's state at the reporting date, the input of a snapshot run."""
    src = SourceTables(spark, source_dir)
    return history.customer_state(src.customers, src.subscriptions, src.plans, AS_OF)

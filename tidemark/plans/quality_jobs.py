"""Quality jobs: source contract validation with quarantine, consistency and enumeration
profiles, extract metrics, the staging gate and the warehouse test suite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import moment
from tidemark.operators import cleaning, loads, quality
from tidemark.plans.storage import write_table
from tidemark.plans.warehouse import warehouse_for
from tidemark.session import new_work_dir
from tidemark.sources import SourceTables

EXTRACT_SINCE = dt.datetime(2024, 7, 1)
LANDING_RUN_TS = dt.datetime(2024, 7, 31)


def validate_sources(src: SourceTables, out_dir: str | None = None) -> DataFrame:
    """Violations per table, rule and column. With ``out_dir`` every row is written once to
    ``<out_dir>/<table>``, partitioned by ``outcome``: ``outcome=quarantine`` holds violating
    rows with the rules they break, ``outcome=passed`` the rows passed on; the counts are then
    taken from what was written. Each outcome is a write of its own, so no task sorts its rows by outcome.
    ``<out_dir>/_keys`` keeps the repeated keys and the references without a parent."""
    tables = {n: src.read(n) for n in schemas.SOURCE_SCHEMAS}
    counts = []
    for name, df in tables.items():
        if out_dir is None:
            flagged, checked = quality.contract_flags(name, df, tables)
        else:
            flagged, checked = quality.contract_flags(
                name, df, tables, lambda keys, found, table=name: write_table(found, f"{out_dir}/_keys/{table}/{keys}"))
            staged = flagged.withColumnRenamed("_rules", "broken_rules")
            quarantined, passed = [write_table(staged.filter(rows), f"{out_dir}/{name}/outcome={outcome}") for outcome, rows in (
                ("quarantine", F.size("broken_rules") > 0), ("passed", F.size("broken_rules") == 0))]
            flagged = quarantined.union(passed).withColumnRenamed("broken_rules", "_rules")
        counts.append(quality.contract_counts(name, flagged, checked))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def source_contract_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of every source contract rule; offending rows are quarantined."""
    return validate_sources(SourceTables(spark, source_dir), new_work_dir(spark, "contracts"))


def cross_table_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of rows whose cross-table links contradict each other."""
    src = SourceTables(spark, source_dir)
    customers = cleaning.current_customer_rows(src.customers)
    usage = src.usage.dropDuplicates(["usage_id"])
    bills = src.billing.dropDuplicates(["billing_id"])
    return quality.cross_table_consistency(customers, src.subscriptions, usage, bills)


def enumeration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw value of the enumerated source columns, with counts and acceptance."""
    src = SourceTables(spark, source_dir)
    names = sorted({t for t, _ in schemas.ACCEPTED_VALUES})
    return quality.enumeration_profile({n: src.read(n) for n in names})


def customer_load_metrics(spark: SparkSession, source_dir: str, since: dt.datetime = EXTRACT_SINCE) -> DataFrame:
    """What the customer extract since ``since`` brought, before repairs."""
    src = SourceTables(spark, source_dir)
    extract = src.read("customers", F.col("updated_at") >= moment(since))
    return loads.extract_metrics(extract)


def landed_tables(src: SourceTables, run_ts: dt.datetime = LANDING_RUN_TS) -> dict[str, DataFrame]:
    """The five landing tables as a full load would land them (no repairs, repeats kept)."""
    return {name: loads.land(src.read(source), source, run_ts) for name, source in schemas.LANDING_TABLES.items()}


def staging_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate checks on the landed tables; ``quality.enforce`` turns failures into one error."""
    return quality.staging_gate(landed_tables(SourceTables(spark, source_dir)))


def tested_warehouse(spark: SparkSession, source_dir: str, own: list[quality.OwnTest]) -> DataFrame:
    """The 33 warehouse tests and the user's own, run on tables that are each written once. Rows that break
    an own test are kept in the table ``offending_rows`` beside them."""
    work = new_work_dir(spark, "warehouse-tests")

    def write(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{work}/{name}")

    tables = warehouse_for(spark, source_dir).write_tables(write)
    return quality.run_tests(tables, quality.warehouse_test_suite() + own, lambda rows: write("offending_rows", rows))


def warehouse_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 33 warehouse tests with failure counts."""
    return tested_warehouse(spark, source_dir, [])


#: Tests of this business beyond the declared ones: a customer has one bill a month and one usage row a
#: week, nothing is paid before it is billed, and nobody who left still has a plan.
BUSINESS_TESTS = [
    quality.OwnTest("fact_billing_events", "one_per_month", "customer_key", lambda bills: quality.sharing(
        bills, {"_customer": F.col("customer_key"), "_month": F.expr("date_key div 100")})),
    quality.OwnTest("fact_billing_events", "not_paid_before_billed", "days_to_payment", lambda bills: bills.filter("days_to_payment < 0")),
    quality.OwnTest("fact_service_usage", "one_per_week", "customer_key", lambda usage: quality.sharing(
        usage, {"_customer": F.col("customer_key"), "_week": F.expr("date_trunc('week', to_date(string(date_key), 'yyyyMMdd'))")})),
    quality.OwnTest("dim_customer", "no_plan_after_churn", "current_plan_name", lambda customers: customers.filter(
        "customer_status = 'churned' and current_plan_name is not null")),
]


def custom_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 33 warehouse tests and the business's own, reported together."""
    return tested_warehouse(spark, source_dir, BUSINESS_TESTS)

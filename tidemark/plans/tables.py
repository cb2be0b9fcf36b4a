"""Jobs that return the warehouse's own tables: cleaning views, dimensions and facts.

Dimension jobs publish a new version of their table in the store ``dimensions`` below the shared
checkpoint folder; readers of the store see it once it is complete. Fact jobs write theirs to a fresh
folder, partitioned by month and clustered by customer inside each file. All return a scan of what
was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.storage import TableStore, write_table
from tidemark.plans.warehouse import Warehouse, warehouse_for
from tidemark.session import new_work_dir, shared_dir


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return warehouse_for(spark, source_dir)


def _facts(spark: SparkSession, source_dir: str) -> Warehouse:
    w = _wh(spark, source_dir)
    w.facts_by_month = True
    return w


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per customer."""
    return _wh(spark, source_dir).stg_customers


def clean_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned plan catalogue with fee tiers."""
    return _wh(spark, source_dir).stg_service_plans


def clean_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned subscriptions with effective end date and active flag."""
    return _wh(spark, source_dir).stg_subscriptions


def clean_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned usage row per usage id."""
    return _wh(spark, source_dir).stg_service_usage


def clean_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned bill per billing id, with balance, days to pay and overdue flag."""
    return _wh(spark, source_dir).stg_billing_events


def write_fact(df: DataFrame, path: str, customer_col: str = "customer_key") -> DataFrame:
    """Write a fact partitioned by month of its date key, customers clustered within files.

    ``df`` comes with each month's rows together (``by_month`` of the fact), so that a month has few files.
    """
    staged = df.withColumn("month_key", (F.col("date_key") / 100).cast("int"))
    written = write_table(staged.sortWithinPartitions("month_key", customer_col), path, ["month_key"])
    return written.select(*df.columns)


def dimensions(spark: SparkSession) -> TableStore:
    """The published dimension tables."""
    return TableStore(spark, f"{shared_dir(spark)}/tidemark/dimensions")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension, written whole."""
    return dimensions(spark).publish("dim_date", _wh(spark, source_dir).dim_date)


def dim_service_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plan dimension, written whole."""
    return dimensions(spark).publish("dim_service_plan", _wh(spark, source_dir).dim_service_plan)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension from a first history run, written whole."""
    return dimensions(spark).publish("dim_customer", _wh(spark, source_dir).dim_customer)


def fact_service_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly usage fact, written partitioned by month."""
    return write_fact(_facts(spark, source_dir).fact_service_usage,
                      f"{new_work_dir(spark, 'fact')}/fact_service_usage")


def fact_billing_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The billing fact, written partitioned by month."""
    return write_fact(_facts(spark, source_dir).fact_billing_events,
                      f"{new_work_dir(spark, 'fact')}/fact_billing_events")


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows the facts drop, with the first failed lookup, written beside the facts."""
    return write_table(_wh(spark, source_dir).fact_rejects, f"{new_work_dir(spark, 'fact')}/fact_rejects")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, as one union of one-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the ten warehouse tables for the run report."""
    return row_counts(_wh(spark, source_dir).tables())

"""The warehouse model graph: cleaning views, first history run, dimensions and facts.

``Warehouse`` wires the operators together lazily for one folder of source tables, so a job
asks only for the tables it needs and Catalyst sees the whole plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning, history, star
from tidemark.sources import SourceTables

AS_OF = dt.date(2024, 7, 31)
CALENDAR_START = dt.date(2024, 1, 1)

#: The built tables, in dependency order.
TABLES = ("stg_customers", "stg_service_plans", "stg_subscriptions", "stg_service_usage", "stg_billing_events",
          "dim_date", "dim_service_plan", "dim_customer", "fact_service_usage", "fact_billing_events")


def calendar_end(as_of: dt.date) -> dt.date:
    """The calendar's last day: the end of the reporting date's year."""
    return dt.date(as_of.year, 12, 31)


def calendar_of(tables, last_day: dt.date) -> tuple[dt.date, dt.date]:
    """Whole years from the first usage or billing date to ``last_day``: the first day and the day after the last."""
    first = [df.agg(F.min(day)).first()[0] for df, day in ((tables.usage, "usage_date"), (tables.billing, "billing_date"))]
    return min([d for d in first if d] + [last_day]).replace(month=1, day=1), dt.date(last_day.year + 1, 1, 1)


def next_midnight(day: dt.date) -> dt.datetime:
    """Midnight at the start of the day after ``day``."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


class Warehouse:
    """Lazily built warehouse tables of one source folder at a reporting date.

    The customer history is the first snapshot run: the state at ``as_of`` versioned from an
    empty history at midnight after it.
    """

    #: Whether facts come with each month's rows together, as ``write_fact`` wants them.
    facts_by_month = False

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                 run_ts: dt.datetime | None = None, history_df: DataFrame | None = None):
        self.spark = spark
        self.src = SourceTables(spark, source_dir)
        self.as_of = as_of
        self.run_ts = run_ts or next_midnight(as_of)
        self._history = history_df
        self.calendar = CALENDAR_START, calendar_end(as_of)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables, as_of: dt.date = AS_OF,
                    run_ts: dt.datetime | None = None, calendar: tuple[dt.date, dt.date] | None = None) -> "Warehouse":
        """A warehouse over any object with the source tables as attributes (for example the
        landing tables of a store). ``calendar`` has its first day and the day after its last."""
        w = cls.__new__(cls)
        w.spark, w.src, w.as_of = spark, tables, as_of
        w.run_ts = run_ts or next_midnight(as_of)
        w._history = None
        w.calendar = calendar or (CALENDAR_START, calendar_end(as_of))
        return w

    def with_history(self, history_df: DataFrame) -> "Warehouse":
        """The same warehouse with the customer dimension built from a stored history."""
        return Warehouse.from_tables(self.spark, self.src, self.as_of, self.run_ts, self.calendar)._set_history(history_df)

    def _set_history(self, history_df: DataFrame) -> "Warehouse":
        self._history = history_df
        return self

    # cleaning views
    @cached_property
    def stg_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.src.customers, self.as_of)

    @cached_property
    def stg_service_plans(self) -> DataFrame:
        return cleaning.clean_plans(self.src.plans)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return cleaning.clean_subscriptions(self.src.subscriptions, self.as_of)

    @cached_property
    def stg_service_usage(self) -> DataFrame:
        return cleaning.clean_usage(self.src.usage)

    @cached_property
    def stg_billing_events(self) -> DataFrame:
        return cleaning.clean_billing(self.src.billing, self.as_of)

    # history
    @cached_property
    def customer_state(self) -> DataFrame:
        return history.customer_state(self.src.customers, self.src.subscriptions, self.src.plans, self.as_of)

    @cached_property
    def history(self) -> DataFrame:
        if self._history is not None:
            return self._history
        state = self.customer_state
        return history.scd2_merge(history.empty_history(state), state, self.run_ts, validate=False).history

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_service_plan(self) -> DataFrame:
        return star.dim_service_plan(self.stg_service_plans)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.history)

    # facts
    @cached_property
    def fact_service_usage(self) -> DataFrame:
        return star.fact_service_usage(self.stg_service_usage, self.stg_subscriptions, self.dim_customer,
                                       self.dim_service_plan, self.dim_date, by_month=self.facts_by_month)

    @cached_property
    def fact_billing_events(self) -> DataFrame:
        return star.fact_billing_events(self.stg_billing_events, self.stg_subscriptions, self.dim_customer,
                                        self.dim_service_plan, self.dim_date, by_month=self.facts_by_month)

    @cached_property
    def fact_rejects(self) -> DataFrame:
        return star.fact_rejects(self.stg_service_usage, self.stg_billing_events, self.stg_subscriptions,
                                 self.dim_customer, self.dim_service_plan, self.dim_date)

    def register_views(self, prefix: str = "") -> list[str]:
        """Publish the cleaning models and dimensions as temporary views of this session (the
        cleaning models are views, not stored tables), so SQL users can query them by name."""
        names = []
        for name in ("stg_customers", "stg_service_plans", "stg_subscriptions", "stg_service_usage",
                     "stg_billing_events", "dim_date", "dim_service_plan", "dim_customer"):
            getattr(self, name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def tables(self) -> dict[str, DataFrame]:
        """The ten built tables, in dependency order."""
        return {name: getattr(self, name) for name in TABLES}

    def write_tables(self, write: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
        """The ten built tables, each written once by ``write(name, table)``, which returns a scan of
        what it wrote. Tables further on are built from those scans, not from the sources again."""
        for name in TABLES:
            setattr(self, name, write(name, getattr(self, name)))
        return self.tables()


def warehouse_for(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> Warehouse:
    """The model graph of a source folder, with the files that it holds now."""
    return Warehouse(spark, source_dir, as_of)

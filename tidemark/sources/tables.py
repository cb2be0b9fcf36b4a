"""Scans of the six operational tables, each with its declared schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.schemas import SOURCE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a source table below a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str,
                predicate: Column | None = None) -> DataFrame:
    """Scan one source table with its declared schema.

    A predicate is applied directly on the scan so Parquet row groups can be skipped
    (it shows up under ``PushedFilters`` in the plan).
    """
    df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df if predicate is None else df.filter(predicate)


class SourceTables:
    """Lazy handles on the source tables of one folder.

    Each attribute is a DataFrame over the Parquet files; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str, predicate: Column | None = None) -> DataFrame:
        return read_source(self.spark, self.base_dir, name, predicate)

    @cached_property
    def plans(self) -> DataFrame:
        return self.read("service_plans")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.read("customer_subscriptions")

    @cached_property
    def usage(self) -> DataFrame:
        return self.read("service_usage")

    @cached_property
    def billing(self) -> DataFrame:
        return self.read("billing_events")

    @cached_property
    def tickets(self) -> DataFrame:
        return self.read("support_tickets")

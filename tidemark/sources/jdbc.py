"""Extracts from an operational database over JDBC.

The read names only the columns it needs and a filter, both sent to the database, and is
split into parallel range reads on a numeric column so no single connection carries the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def extract_jdbc(spark: SparkSession, url: str, table: str, columns: list[str], predicate: str | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int = 8, properties: dict | None = None,
                 fetch_size: int = 10_000) -> DataFrame:
    """Read ``columns`` of ``table`` where ``predicate`` holds, split into ``num_partitions``
    range reads on ``partition_column`` between the bounds (rows outside them still land in
    the first or last range). The column list and predicate run inside the database."""
    where = f" WHERE {predicate}" if predicate else ""
    query = f"(SELECT {', '.join(columns)} FROM {table}{where}) extract"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def key_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and largest value of a numeric key, for choosing range-read bounds."""
    row = df.agg(F.min(column), F.max(column)).first()
    return int(row[0]), int(row[1])

"""Exactly-once keyed output for streaming jobs.

Each micro-batch writes its output rows to its own folder ``batch=<id>`` with overwrite, so a
batch that is replayed after a failure replaces its own earlier attempt instead of adding
rows. Readers take, per key, the row of the highest batch: later batches carry revised
alerts, and a row whose ``active`` flag is false withdraws the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.frames import literal_rows
from tidemark.plans.storage import read_if_exists


def versioned_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch=<id>`` idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
    return write


def latest_versions(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                    active_col: str | None = None) -> DataFrame:
    """Per key, the row written by the latest batch (dropping withdrawn keys)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    df = read_if_exists(spark, path, full)
    if df is None:
        return literal_rows(spark, [], schema).drop(*([active_col] if active_col else []))
    cols = [c for c in schema.names if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_r"))
    out = latest.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])
    if active_col:
        out = out.filter(F.col(active_col)).drop(active_col)
    return out.select(*[c for c in schema.names if c != active_col])

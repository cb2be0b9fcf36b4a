"""Small literal DataFrames built inside the JVM.

Run logs, step records and empty starting tables are a handful of literal rows. Building them
from literals on ``spark.range`` keeps them JVM-side relations, so reading them never starts
Python worker processes on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame of the given rows (possibly none) with exactly ``schema``."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty_like(df: DataFrame, extra: T.StructType | None = None) -> DataFrame:
    """An empty DataFrame with ``df``'s columns plus ``extra`` ones; nothing of ``df`` is computed."""
    cols = [F.col(c) for c in df.columns]
    cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in (extra.fields if extra else [])]
    return df.limit(0).select(*cols)

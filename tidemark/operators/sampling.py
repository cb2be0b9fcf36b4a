"""Reproducible cohorts from key hashes: exact-size samples and weighted group assignment.

Both depend only on a seed and each row's key, never on row order or partitioning, so the
same seed always yields the same cohort on any cluster.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import HASH_SCALE, hash_prefix, md5_hex

# Width of the histogram used to find the cut-off of an exact-size sample.
PREFIX_HEX_DIGITS = 4


def smallest_by_hash(df: DataFrame, key: str, seed: str, k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``md5(seed '-' key)`` (lower-case hex, ties by key).

    Exact and distributed: rows are counted per leading-hex-digit bucket (at most 16^4 small
    counts reach the driver), every bucket wholly below the cut-off is kept by a filter, and
    only the one bucket holding the cut-off is ordered to take the rest.
    """
    if k <= 0:
        return df.limit(0)
    hashed = df.withColumn("_h", md5_hex(F.lit(seed), F.col(key)))
    hashed = hashed.withColumn("_b", F.substring("_h", 1, PREFIX_HEX_DIGITS))
    counts = sorted((r["_b"], r["n"]) for r in hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    below, cut, need = 0, None, 0
    for bucket, n in counts:
        if below + n >= k:
            cut, need = bucket, k - below
            break
        below += n
    if cut is None:
        return hashed.drop("_h", "_b")
    whole = hashed.filter(F.col("_b") < F.lit(cut))
    edge = hashed.filter(F.col("_b") == F.lit(cut)).orderBy("_h", key).limit(need)
    return whole.unionByName(edge).drop("_h", "_b")


def exact_sample(df: DataFrame, key: str, seed: str, rate: float) -> DataFrame:
    """Exactly ``floor(n * rate)`` rows, chosen by smallest key hash."""
    n = df.count()
    k = int((Decimal(n) * Decimal(str(rate))).to_integral_value(rounding="ROUND_FLOOR"))
    return smallest_by_hash(df, key, seed, k)


def weighted_groups(df: DataFrame, key: str, seed: str, groups: list[tuple[str, float]],
                    out_col: str = "group_name") -> DataFrame:
    """Assign each row to the first group whose cumulative weight exceeds the key's hash
    fraction ``u`` (first 15 hex digits of ``md5(seed '-' key)`` over 16^15), compared
    exactly in integers."""
    u = hash_prefix(seed, F.col(key))
    total = Decimal(0)
    expr = None
    for name, weight in groups[:-1]:
        total += Decimal(str(weight))
        bound = F.lit(total * HASH_SCALE).cast("decimal(38,1)")
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    last = F.lit(groups[-1][0])
    expr = last if expr is None else expr.otherwise(last)
    return df.select("*", expr.alias(out_col))

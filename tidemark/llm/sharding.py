"""Reproducible shuffle of all rows into shards of equal row counts, in SQL expressions.

Rows get global numbers, a keyed permutation of these numbers shuffles them, and the permuted number
alone gives shard and slot, so a loader can also compute which row stands where.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.components import written

#: Groups that global numbers are counted in; a group's rows are sorted in one task.
NUMBER_GROUPS = 8192
ROUNDS = 6
#: Numbers outside the rows that a permutation's domain may have, and so the most extra steps of a walk.
MOST_OUTSIDE = 12


def domain(rows: int) -> tuple[int, int]:
    """Sides (a, b) of a near-square grid with ``rows`` cells and at most MOST_OUTSIDE more."""
    a = max(1, math.isqrt(rows))
    while -rows % a > MOST_OUTSIDE:
        a += 1
    return a, max(1, -(-rows // a))


def permuted(number: Column, rows: int, seed: int, inverse: bool = False) -> Column:
    """A keyed permutation of 0 to ``rows`` - 1, or its inverse.

    A Feistel network over the grid of ``domain`` moves column and row in turn by a hash of the
    other. A result outside the rows is permuted again until it falls inside; as the cells outside
    are MOST_OUTSIDE at most and none comes twice in a cycle, that many further steps always do.
    """
    a, b = domain(rows)
    turns = [(ROUNDS - 1 - i if inverse else i) for i in range(ROUNDS)]

    def once(x: Column) -> Column:
        def turn(state: Column, i: Column) -> Column:
            left, right = state["l"], state["r"]
            move = F.when(i % 2 == 0, F.pmod(F.xxhash64(right, i, F.lit(seed)), F.lit(a))).otherwise(
                F.pmod(F.xxhash64(left, i, F.lit(seed)), F.lit(b)))
            move = -move if inverse else move
            return F.struct(F.when(i % 2 == 0, F.pmod(left + move, F.lit(a))).otherwise(left).cast("long").alias("l"),
                            F.when(i % 2 == 0, right).otherwise(F.pmod(right + move, F.lit(b))).cast("long").alias("r"))
        start = F.struct((x % a).cast("long").alias("l"), F.floor(x / a).cast("long").alias("r"))
        return F.aggregate(F.array(*map(F.lit, turns)), start, turn, lambda s: s["r"] * a + s["l"])

    steps = F.sequence(F.lit(0), F.lit(a * b - rows))
    return F.aggregate(steps, number.cast("long"), lambda x, i: F.when((i == 0) | (x >= rows), once(x)).otherwise(x))


def numbered(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with a column ``number`` from 0 without gaps, and their count.

    Equal rows are counted before they are dealt out and expanded after, so copies burden no task.
    The order depends on the rows' values alone.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    counted = written(spark, rows.groupBy(*columns).agg(F.count("*").alias("_n")).withColumn(
        "_group", F.pmod(F.xxhash64(*columns), F.lit(NUMBER_GROUPS)).cast("int")), "row-numbers")
    total = counted.agg(F.sum("_n")).first()[0] or 0
    names = ", ".join(f"`{c}`" for c in rows.columns)
    last = F.expr(f"sum(_n) over (partition by _group order by {names} rows unbounded preceding)")
    before = counted.groupBy("_group").agg(F.sum("_n").alias("n")).selectExpr(
        "_group", "sum(n) over (order by _group rows unbounded preceding) - n as _before")
    placed = counted.withColumn("_last", last).join(F.broadcast(before), "_group").withColumn("_last", F.col("_last") + F.col("_before"))
    return placed.select(*columns, F.explode(F.expr("sequence(_last - _n, _last - 1)")).alias("number")), total


def shuffled_shards(spark: SparkSession, rows: DataFrame, shards: int, seed: int = 20240731) -> DataFrame:
    """``rows`` with ``number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps).

    Shard sizes differ by one row at most. The same rows, shard count and seed give the same places,
    whatever the partitions. Pass narrow rows (ids, sizes): all columns are compared and moved.
    Nulls are values like others; equal rows get places of their own; an empty table stays empty.
    Input columns named number, shard or slot are replaced.
    """
    placed, total = numbered(spark, rows.drop("number", "shard", "slot"))
    spot = permuted(F.col("number"), max(total, 1), seed)
    return placed.withColumn("_spot", spot).withColumns({
        "shard": (F.col("_spot") % shards).cast("int"), "slot": F.floor(F.col("_spot") / shards).cast("long")}).drop("_spot")

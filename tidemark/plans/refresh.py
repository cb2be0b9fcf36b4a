"""Facts brought up to date by rewriting only the months that differ.

Late rows, payments and repaired links change a few months of a fact. Each month has a fingerprint (its number of
rows and the sum of their hashes), and where stored and current rows have the same one, the stored files stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import cleaning, star
from tidemark.plans.storage import TableStore
from tidemark.plans.warehouse import Warehouse

MONTH = star.MONTH
KEYS = {"fact_service_usage": "usage_key", "fact_billing_events": "billing_key"}


def fact_rows(w: Warehouse, fact: str, months: set[int] | None = None, by_month: bool = False) -> DataFrame:
    """A fact's current rows, or those of some months; the first and last of them bound the scan. Source rows of one id
    are copies, so other months are left out before ids are made unique."""
    build, clean, rows, day = {
        "fact_service_usage": (star.fact_service_usage, cleaning.clean_usage, w.src.usage, "usage_date"),
        "fact_billing_events": (star.fact_billing_events, lambda bills: cleaning.clean_billing(bills, w.as_of), w.src.billing, "billing_date")}[fact]
    if months is not None:
        first, last = (dt.date(m // 100, m % 100, 1) for m in (min(months), max(months)))
        rows = rows.filter(f"{day} >= date'{first}' and {day} <= last_day(date'{last}')").filter(
            F.expr(f"year({day}) * 100 + month({day})").isin(months))
    return build(clean(rows), w.stg_subscriptions, w.dim_customer, w.dim_service_plan, w.dim_date, by_month=by_month)


def _fingerprints(fact: DataFrame, name: str) -> DataFrame:
    return fact.groupBy(F.expr(MONTH).alias("month")).agg(
        F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*fact.columns).cast("decimal(38,0)"))).alias(name))


def refresh_fact(w: Warehouse, store: TableStore, fact: str) -> DataFrame:
    """Bring the stored ``fact`` up to date and return, for each of its months, its rows and how many of them
    were added or changed.

    The new months become visible together, with one log entry, when all are written; until then, and if
    that fails, readers see the old fact.
    """
    old = store.read(fact)
    if old is None:
        now = store.replace_parts(fact, fact_rows(w, fact, by_month=True), MONTH, together=True)
        return now.groupBy(F.expr(MONTH).alias("month")).agg(F.count(F.lit(1)).alias("rows"), F.count(F.lit(1)).alias("added"), F.lit(0).cast("long").alias("changed"))
    differ = _fingerprints(old, "old").join(_fingerprints(fact_rows(w, fact), "new"), "month", "full").filter("not old <=> new")
    months = {r[0] for r in differ.select("month").collect()}
    touched = {str(m) for m in months}
    before = store.read(fact, touched)
    now = store.replace_parts(fact, fact_rows(w, fact, months, by_month=True), MONTH, touched, together=True) if months else old
    key = KEYS[fact]
    hashed = before.select(F.col(key).alias("_key"), F.xxhash64(*before.columns).alias("_before"))
    counts = (store.read(fact, touched).withColumn("_now", F.xxhash64(*before.columns)).join(hashed, F.col(key) == F.col("_key"), "left")
              .groupBy(F.expr(MONTH).alias("month")).agg(F.count_if(F.col("_key").isNull()).alias("added"), F.count_if(F.expr("_now <> _before")).alias("changed")))
    return (now.groupBy(F.expr(MONTH).alias("month")).agg(F.count(F.lit(1)).alias("rows")).join(counts, "month", "left")
            .select("month", "rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "changed")]))


def refresh_facts(w: Warehouse, store: TableStore) -> DataFrame:
    """Both facts brought up to date: fact, month, rows, added and changed."""
    parts = [refresh_fact(w, store, name).selectExpr(
        f"'{name.removeprefix('fact_')}' as fact", "to_date(string(month), 'yyyyMM') as month", "rows", "added", "changed") for name in KEYS]
    return parts[0].union(parts[1])

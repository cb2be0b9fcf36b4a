"""Data-quality checks.

Each check returns its violations as a DataFrame and passes when there are none. Suites turn
many checks into one report: row-level checks on a table become ``count_if`` columns of a
single aggregation, and only uniqueness and reference checks need their own grouping or
anti join, so a suite reads each table a small, fixed number of times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas


# single checks ---------------------------------------------------------------------------

def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows with a negative value (zero and NULL pass)."""
    return df.filter(F.col(col) < 0)


def sharing(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Rows that share all ``keys`` with another row (NULL equals nothing)."""
    keyed = df.select("*", *[value.alias(name) for name, value in keys.items()])
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    return keyed.join(repeated, list(keys), "left_semi").select(*df.columns)


def date_in_range(df: DataFrame, col: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows dated outside ``[lo, hi]`` (NULL passes)."""
    return df.filter(~F.col(col).between(F.lit(lo), F.lit(hi)))


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_pk"), "left_anti")


def check(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows breaking a row rule (a NULL result passes, as in a CHECK constraint)."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


# test suites -----------------------------------------------------------------------------

@dataclass(frozen=True)
class Test:
    """One declared test: ``kind`` is unique, not_null, accepted_values, non_negative,
    date_range or relationship."""

    model: str
    kind: str
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None


@dataclass(frozen=True)
class OwnTest:
    """A test of the user's own: ``offending`` turns the model into the rows that break it, and the test
    passes when there are none. ``column`` is the one that the report names."""

    model: str
    name: str
    column: str
    offending: Callable[[DataFrame], DataFrame]


KINDS = {"unique", "not_null", "accepted_values", "non_negative", "date_range", "relationship"}


def offending_rows(models: dict[str, DataFrame], tests: list[OwnTest]) -> DataFrame:
    """The rows that break the user's tests: model, test_name, column_name and the row as JSON, with its nulls."""
    parts = [t.offending(models[t.model]).select(
        F.lit(t.model).alias("model"), F.lit(t.name).alias("test_name"), F.lit(t.column).alias("column_name"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")) for t in tests]
    return reduce(DataFrame.unionByName, parts)


def _own_reports(models: dict[str, DataFrame], tests: list[OwnTest], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    names = ["model", "test_name", "column_name"]
    counts = keep(offending_rows(models, tests)).groupBy(*names).agg(F.count(F.lit(1)).alias("failures"))
    run = next(iter(models.values())).sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(t.model).alias("model"), F.lit(t.name).alias("test_name"), F.lit(t.column).alias("column_name")) for t in tests])))
    return run.join(counts, names, "left").select(*names, F.coalesce("failures", F.lit(0)).alias("failures"))


def _row_condition(t: Test) -> Column:
    c = F.col(t.column)
    if t.kind == "not_null":
        return c.isNull()
    if t.kind == "non_negative":
        return F.coalesce(c < 0, F.lit(False))
    if t.kind == "date_range":
        lo, hi = t.values
        return F.coalesce(~c.between(F.lit(lo), F.lit(hi)), F.lit(False))
    raise ValueError(t.kind)


def run_tests(models: dict[str, DataFrame], tests: list[Test | OwnTest],
              keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Run every test and report ``model, test_name, column_name, failures, passed``.

    Row tests of a model share one aggregation; unique and accepted-value tests count
    offending distinct values; relationship tests count orphan rows. The user's own tests count
    offending rows: ``keep`` gets them all as one table, may write it, and returns what is counted.
    Tests of an unknown kind or on an unknown model are an error.
    """
    wrong = [f"{t.model}/{getattr(t, 'kind', None) or t.name}" for t in tests
             if t.model not in models or isinstance(t, Test) and t.kind not in KINDS]
    if wrong:
        raise ValueError(f"tests of unknown kind or model: {', '.join(wrong)}")
    own = [t for t in tests if isinstance(t, OwnTest)]
    tests = [t for t in tests if isinstance(t, Test)]
    parts: list[DataFrame] = [_own_reports(models, own, keep)] if own else []
    by_model: dict[str, list[Test]] = {}
    for t in tests:
        by_model.setdefault(t.model, []).append(t)
    for model, ts in by_model.items():
        df = models[model]
        row_tests = [t for t in ts if t.kind in ("not_null", "non_negative", "date_range")]
        if row_tests:
            agg = df.agg(*[F.count_if(_row_condition(t)).alias(f"_{i}") for i, t in enumerate(row_tests)])
            stacked = agg.select(F.explode(F.array(*[
                F.struct(F.lit(t.kind).alias("test_name"), F.lit(t.column).alias("column_name"),
                         F.col(f"_{i}").alias("failures")) for i, t in enumerate(row_tests)])).alias("r"))
            parts.append(stacked.select(F.lit(model).alias("model"), "r.*"))
        for t in ts:
            if t.kind == "unique":
                bad = unique(df, t.column)
            elif t.kind == "accepted_values":
                bad = accepted_values(df, t.column, list(t.values))
            elif t.kind == "relationship":
                bad = relationships(df, t.column, models[t.parent], t.parent_column)
            else:
                continue
            parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit(t.kind).alias("test_name"),
                F.lit(t.column).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "test_name", "column_name", F.col("failures").cast("long"),
                      (F.col("failures") == 0).alias("passed"))


CUSTOMER_STATUSES = ("active", "churned", "suspended")
AGE_GROUPS = ("18-25", "26-35", "36-50", "50+")


def warehouse_test_suite(last_day: dt.date = dt.date(2024, 12, 31), first_day: dt.date = dt.date(2024, 1, 1)) -> list[Test]:
    """The warehouse's 33 declared tests over cleaning views, dimensions and facts; bills are dated
    from ``first_day`` to ``last_day``."""
    lo, hi = first_day, last_day
    return [
        Test("stg_customers", "unique", "customer_id"),
        Test("stg_customers", "not_null", "customer_id"),
        Test("stg_customers", "accepted_values", "customer_status", CUSTOMER_STATUSES),
        Test("stg_customers", "accepted_values", "age_group", AGE_GROUPS),
        Test("stg_service_plans", "unique", "plan_id"),
        Test("stg_service_plans", "not_null", "plan_id"),
        Test("stg_service_plans", "accepted_values", "plan_type", ("prepaid", "postpaid")),
        Test("stg_service_usage", "unique", "usage_id"),
        Test("stg_service_usage", "not_null", "usage_id"),
        Test("stg_service_usage", "not_null", "customer_id"),
        Test("stg_service_usage", "non_negative", "data_used_gb"),
        Test("stg_service_usage", "non_negative", "overage_charges"),
        Test("stg_billing_events", "unique", "billing_id"),
        Test("stg_billing_events", "not_null", "billing_id"),
        Test("stg_billing_events", "non_negative", "amount_due"),
        Test("stg_billing_events", "date_range", "billing_date", (lo, hi)),
        Test("dim_customer", "unique", "customer_key"),
        Test("dim_customer", "not_null", "customer_key"),
        Test("dim_customer", "not_null", "customer_id"),
        Test("dim_customer", "accepted_values", "customer_status", CUSTOMER_STATUSES),
        Test("dim_service_plan", "unique", "plan_key"),
        Test("dim_service_plan", "not_null", "plan_key"),
        Test("dim_service_plan", "non_negative", "monthly_fee"),
        Test("fact_billing_events", "unique", "billing_key"),
        Test("fact_billing_events", "not_null", "billing_key"),
        Test("fact_billing_events", "not_null", "customer_key"),
        Test("fact_billing_events", "relationship", "customer_key", parent="dim_customer",
             parent_column="customer_key"),
        Test("fact_billing_events", "non_negative", "amount_due"),
        Test("fact_service_usage", "unique", "usage_key"),
        Test("fact_service_usage", "not_null", "usage_key"),
        Test("fact_service_usage", "not_null", "customer_key"),
        Test("fact_service_usage", "relationship", "customer_key", parent="dim_customer",
             parent_column="customer_key"),
        Test("fact_service_usage", "non_negative", "data_used_gb"),
    ]


class QualityError(RuntimeError):
    """Raised when checks fail; names every failed check at once."""


def enforce(report: DataFrame, name_cols: list[str], waived: tuple[str, ...] = ()) -> str:
    """Raise one error naming every failed row of a check report (``passed`` false).

    Checks named in ``waived`` (by the first of ``name_cols``) may fail; they are returned as text.
    """
    failed = report.filter(~F.col("passed")).select(*name_cols, "failures").collect()

    def names(rows) -> str:
        return ", ".join(f"{'/'.join(str(r[c]) for c in name_cols)} ({r['failures']})" for r in rows)

    hard = [r for r in failed if r[0] not in waived]
    if hard:
        raise QualityError(f"{len(hard)} checks failed: {names(hard)}")
    return f"waived: {names(failed)}" if failed else "all passed"


# source contracts ------------------------------------------------------------------------

# Enumerations the source enforces with CHECK constraints (payment_method is only documented).
CHECKED_ENUMS = {k: v for k, v in schemas.ACCEPTED_VALUES.items() if k != ("billing_events", "payment_method")}


def contract_flags(table: str, df: DataFrame, parents: dict[str, DataFrame],
                   keep: Callable[[str, DataFrame], DataFrame] = lambda name, keys: keys) -> tuple[DataFrame, list[tuple]]:
    """Mark every rule each row of a source table breaks.

    Returns the rows with a ``_rules`` array of broken ``rule:column`` names and the list of
    (rule, column) pairs checked. Keys that repeat, and references without a parent, are found on the
    key columns alone and joined back. ``keep`` gets each such list of keys, may write it, and returns
    what is joined: of a written list Spark knows the size, and the rows stay where they are if it is short.
    """
    pk = schemas.PRIMARY_KEYS[table]
    rules: list[tuple[str, str, Column]] = []
    dup = (df.filter(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("_n"))
           .filter("_n > 1").select(F.col(pk).alias("_dup_key"), F.lit(True).alias("_dup")))
    rows = df.join(keep(pk, dup), F.col(pk) == F.col("_dup_key"), "left")
    rules.append(("primary_key", pk, F.col(pk).isNull() | F.coalesce(F.col("_dup"), F.lit(False))))
    for c in schemas.NOT_NULL[table]:
        rules.append(("not_null", c, F.col(c).isNull()))
    for c, limit in schemas.MAX_LENGTHS.get(table, {}).items():
        rules.append(("max_length", c, F.coalesce(F.char_length(c) > limit, F.lit(False))))
    for (t, c), values in CHECKED_ENUMS.items():
        if t == table:
            rules.append(("accepted_values", c, F.coalesce(~F.col(c).isin(values), F.lit(False))))
    for (t, c), (lo, hi) in schemas.RANGES.items():
        if t == table:
            rules.append(("range", c, F.coalesce(~F.col(c).between(lo, hi), F.lit(False))))
    for i, (child, c, parent, field) in enumerate(schemas.FOREIGN_KEYS):
        if child != table:
            continue
        orphans = relationships(df.select(F.col(c).alias(f"_fk{i}")).distinct(), f"_fk{i}", parents[parent], field)
        rows = rows.join(keep(f"{c}_without_{parent}", orphans), F.col(c) == F.col(f"_fk{i}"), "left")
        rules.append(("foreign_key", c, F.col(f"_fk{i}").isNotNull()))
    broken = F.filter(F.array(*[F.when(cond, F.lit(f"{r}:{c}")) for r, c, cond in rules]), lambda x: x.isNotNull())
    flagged = rows.select(*df.columns, broken.alias("_rules"))
    return flagged, [(r, c) for r, c, _ in rules]


def contract_counts(table: str, flagged: DataFrame, checked: list[tuple]) -> DataFrame:
    """Violating rows per (rule, column), zero counts included, in one aggregation."""
    agg = flagged.agg(*[F.count_if(F.array_contains("_rules", f"{r}:{c}")).alias(f"_{i}")
                        for i, (r, c) in enumerate(checked)])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias("violations"))
        for i, (r, c) in enumerate(checked)])).alias("x"))
    return stacked.select(F.lit(table).alias("table_name"), "x.rule", "x.column_name",
                          F.col("x.violations").cast("long").alias("violations"))


def enumeration_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw value of the enumerated columns with its row count and whether the declared
    list accepts it (NULL is accepted). One pass per table: each row is exploded into one
    (column, value) pair per enumerated column and grouped once."""
    parts = []
    for table, df in tables.items():
        cols = [(c, v) for (t, c), v in schemas.ACCEPTED_VALUES.items() if t == table]
        if not cols:
            continue
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                     (F.col(c).isNull() | F.col(c).isin(v)).alias("accepted")) for c, v in cols])).alias("p"))
        parts.append(pairs.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.first("p.accepted").alias("accepted"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "rows", "accepted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_table_consistency(customers_latest: DataFrame, subs: DataFrame, usage: DataFrame,
                            bills: DataFrame) -> DataFrame:
    """Rows whose links between customers, subscriptions, usage and bills contradict each
    other, one count per check. Usage and bills must already be one row per id and customers
    one row per id."""
    s = subs.select(F.col("subscription_id").alias("_sid"), F.col("customer_id").alias("_scid"),
                    F.col("start_date").alias("_start"), F.col("end_date").alias("_end"))
    u = usage.select("subscription_id", "customer_id", "usage_date").join(
        s, F.col("subscription_id") == F.col("_sid"))
    usage_checks = u.agg(
        F.count_if(~F.col("customer_id").eqNullSafe(F.col("_scid"))).alias("usage_customer_mismatch"),
        F.count_if((F.col("usage_date") < F.col("_start"))
                   | (F.col("_end").isNotNull() & (F.col("usage_date") > F.col("_end")))).alias("usage_outside_subscription"))
    b = bills.select("subscription_id", "customer_id").join(s, F.col("subscription_id") == F.col("_sid"))
    bill_checks = b.agg(F.count_if(~F.col("customer_id").eqNullSafe(F.col("_scid"))).alias("bill_customer_mismatch"))
    per_cust = subs.groupBy("customer_id").agg(
        F.count_if(F.col("end_date").isNull()).alias("_open"),
        F.count_if(F.lower("subscription_status") == "cancelled").alias("_cancelled"))
    double = per_cust.agg(F.count_if(F.col("_open") >= 2).alias("double_active"))
    churned = customers_latest.filter(F.lower(F.trim("customer_status")) == "churned").select("customer_id")
    cancelled = per_cust.filter(F.col("_cancelled") > 0).select("customer_id")
    no_cancel = churned.join(cancelled, "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("churned_without_cancel"))
    row = usage_checks.crossJoin(bill_checks).crossJoin(double).crossJoin(no_cancel)
    names = ["usage_customer_mismatch", "usage_outside_subscription", "bill_customer_mismatch", "double_active",
             "churned_without_cancel"]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("offending")) for n in names])).alias("x")
    ).select("x.*")


def staging_gate(landed: dict[str, DataFrame]) -> DataFrame:
    """Checks on landing tables before the warehouse build, all evaluated: each table is
    non-empty, customer ids are unique, bills are positive, usage has its foreign keys."""
    def one(check_name: str, table: str, failures: Column, df: DataFrame) -> DataFrame:
        return df.agg(failures.alias("failures")).select(
            F.lit(check_name).alias("check_name"), F.lit(table).alias("table_name"),
            F.col("failures").cast("long").alias("failures"))

    parts = [one("non_empty", t, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0), landed[t])
             for t in ("stg_customers", "stg_service_plans", "stg_service_usage", "stg_billing_events")]
    dup = (landed["stg_customers"].filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    parts.append(one("unique_customer_id", "stg_customers", F.count(F.lit(1)), dup))
    parts.append(one("positive_amount_due", "stg_billing_events",
                     F.count_if(F.col("amount_due").isNull() | (F.col("amount_due") <= 0)), landed["stg_billing_events"]))
    u = landed["stg_service_usage"]
    parts.append(one("usage_customer_not_null", "stg_service_usage", F.count_if(F.col("customer_id").isNull()), u))
    parts.append(one("usage_subscription_not_null", "stg_service_usage",
                     F.count_if(F.col("subscription_id").isNull()), u))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "table_name", "failures", (F.col("failures") == 0).alias("passed"))

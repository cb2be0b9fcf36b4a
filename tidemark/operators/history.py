"""Customer history: current state, type 2 versioning, type 1 overwrite and plan history.

History rows carry a half-open validity ``[valid_from, valid_to)``; a NULL ``valid_to`` marks
the open (current) version. Operators return the next history as a DataFrame; the jobs in
``tidemark.plans`` persist it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.frames import empty_like
from tidemark.functions import customer_segment
from tidemark.operators.cleaning import (
    clean_customer_columns, clean_plans, clean_subscriptions, current_customer_rows, drop_null_keys,
)

STATE_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "gender", "city", "country", "age_group",
    "registration_date", "customer_status", "current_plan_name", "plan_start_date",
    "previous_plan_name", "customer_segment",
]

# Columns whose change opens a new version.
CHECK_COLUMNS = ["customer_status", "city", "email", "current_plan_name"]


def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def active_subscriptions(subs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Cleaned subscriptions running on ``as_of``: started on or before it and not ended before it."""
    d = F.lit(_date(as_of))
    return (clean_subscriptions(subs, as_of)
            .filter((F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d))))


def customer_state(customers: DataFrame, subs: DataFrame, plans: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each customer's state on ``as_of``: cleaned profile, active plan, its start, the previous
    active plan and the value segment.

    Customer rows updated after ``as_of`` are ignored. A customer with no active subscription
    (or an unknown plan) keeps one row with NULL plan columns; one with two active
    subscriptions gives two rows, which the history merge rejects.
    """
    day = _date(as_of)
    profile = clean_customer_columns(
        current_customer_rows(drop_null_keys(customers, ["customer_id"]),
                              before=dt.datetime.combine(day + dt.timedelta(days=1), dt.time())),
        day)
    catalogue = clean_plans(plans).select("plan_id", "plan_name", "plan_tier")
    order = Window.partitionBy("customer_id").orderBy(F.col("start_date").asc_nulls_last(), "subscription_id")
    active = (active_subscriptions(subs, day)
              .select("customer_id", "subscription_id", "plan_id", "start_date")
              .join(catalogue, "plan_id", "left")
              .select("customer_id", "start_date", "plan_tier",
                      F.col("plan_name").alias("current_plan_name"),
                      F.col("start_date").alias("plan_start_date"),
                      F.lag("plan_name").over(order).alias("previous_plan_name")))
    joined = profile.join(active, "customer_id", "left")
    return joined.select(
        *[c for c in STATE_COLUMNS if c != "customer_segment"],
        customer_segment("customer_status", "plan_tier").alias("customer_segment"),
    )


def history_schema(state_schema: T.StructType) -> T.StructType:
    """Schema of a history table: the state columns plus the validity interval."""
    return T.StructType(list(state_schema.fields) + [
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("valid_to", T.TimestampNTZType(), True),
    ])


def empty_history(state: DataFrame) -> DataFrame:
    """An empty history table for states shaped like ``state``."""
    extra = T.StructType([T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())])
    return empty_like(state, extra)


@dataclass
class MergeResult:
    """Outcome of one history merge: the next history and the keys left out of it."""

    history: DataFrame
    rejected: DataFrame


def check_run_time(history: DataFrame, run_ts: dt.datetime) -> None:
    """Refuse a run time at or before the start of any open version."""
    latest = history.filter(F.col("valid_to").isNull()).agg(F.max("valid_from")).first()[0]
    if latest is not None and run_ts <= latest:
        raise ValueError(f"run time {run_ts} is not after the latest open version ({latest})")


def scd2_merge(history: DataFrame, state: DataFrame, run_ts: dt.datetime, key: str = "customer_id",
               check_cols: list[str] | None = None, close_missing: bool = True,
               validate: bool = True) -> MergeResult:
    """Version ``state`` into ``history`` at ``run_ts`` (type 2 slowly changing dimension).

    - Keys with more than one state row are rejected: their open version is untouched.
    - A key with no open version gets a new version from ``run_ts``.
    - An open version whose checked columns all equal the state (NULL equals NULL) stays as is;
      its unchecked columns keep their old values.
    - Otherwise the open version is closed at ``run_ts`` and the state inserted from ``run_ts``.
    - With ``close_missing``, an open version whose key is absent from the state is closed.
    Closed versions never change. The input must be the full current state, not a delta.

    One aggregation of the state by key and one full outer join with the open versions; every
    joined row emits its output rows through a single ``explode``.
    """
    check_cols = check_cols or CHECK_COLUMNS
    if validate:
        check_run_time(history, run_ts)
    state_cols = state.columns
    hist_cols = state_cols + ["valid_from", "valid_to"]
    ts = f"TIMESTAMP_NTZ '{run_ts:%Y-%m-%d %H:%M:%S.%f}'"

    def q(c: str) -> str:
        return f"`{c}`"

    def row(prefix: str, valid_from: str, valid_to: str) -> str:
        fields = ", ".join(f"'{c}', {prefix}.{q(c)}" for c in state_cols)
        return f"named_struct({fields}, 'valid_from', {valid_from}, 'valid_to', {valid_to})"

    grouped = state.groupBy(key).agg(
        F.expr("count(1)").alias("_n"),
        F.expr(f"first(struct({', '.join(q(c) for c in state_cols)}))").alias("_new"))
    opened = history.where("valid_to IS NULL").selectExpr(
        q(key), f"struct({', '.join(q(c) for c in hist_cols)}) AS _old")
    closed = history.where("valid_to IS NOT NULL").selectExpr(*[q(c) for c in hist_cols])

    has_old, has_new = "(_old IS NOT NULL)", "coalesce(_n = 1, false)"
    rejected = "coalesce(_n > 1, false)"
    same = "(" + " AND ".join(f"_old.{q(c)} <=> _new.{q(c)}" for c in check_cols) + ")"
    close_flag = "true" if close_missing else "false"
    keep_old = f"{has_old} AND ({rejected} OR ({has_new} AND {same}) OR (NOT {has_new} AND NOT {close_flag}))"
    close_old = f"{has_old} AND NOT {rejected} AND (({has_new} AND NOT {same}) OR (NOT {has_new} AND {close_flag}))"
    insert_new = f"{has_new} AND (NOT {has_old} OR NOT {same})"
    outputs = (f"filter(array("
               f"CASE WHEN {keep_old} THEN {row('_old', '_old.valid_from', '_old.valid_to')} END, "
               f"CASE WHEN {close_old} THEN {row('_old', '_old.valid_from', ts)} END, "
               f"CASE WHEN {insert_new} THEN {row('_new', ts, 'CAST(NULL AS TIMESTAMP_NTZ)')} END"
               f"), r -> r IS NOT NULL)")
    changed = opened.join(grouped, key, "full").selectExpr(f"explode({outputs}) AS r").selectExpr("r.*")
    next_history = closed.unionByName(changed)
    rejected_keys = grouped.where("_n > 1").selectExpr(q(key), "_n AS state_rows", f"{ts} AS run_ts")
    return MergeResult(next_history, rejected_keys)


def scd1_overwrite(history: DataFrame, current: DataFrame, cols: list[str], key: str = "customer_id") -> DataFrame:
    """Overwrite ``cols`` in every version of each key that has a current row (type 1).

    A current NULL replaces a stored value; keys without a current row keep their values.
    No version is added, removed or re-dated.
    """
    cur = current.select(key, *[F.col(c).alias(f"_cur_{c}") for c in cols], F.lit(True).alias("_matched"))
    joined = history.join(cur, key, "left")
    out = [F.when(F.col("_matched"), F.col(f"_cur_{c}")).otherwise(F.col(c)).alias(c)
           if c in cols else F.col(c) for c in history.columns]
    return joined.select(*out)


def previous_plan_history(subs: DataFrame, plans: DataFrame, as_of: dt.date | str = "2024-07-31") -> DataFrame:
    """Current and previous plan of each customer over the whole subscription history.

    Two ``max_by`` aggregations (latest subscription, then latest among the rest) instead of a
    window, so a customer with very many subscriptions is combined map-side.
    """
    catalogue = clean_plans(plans).select("plan_id", "plan_name")
    s = clean_subscriptions(subs, as_of).select("customer_id", "subscription_id", "plan_id", "start_date")
    order = F.struct(F.col("start_date").isNotNull(), "start_date", "subscription_id")
    last = s.groupBy("customer_id").agg(
        F.max_by(F.struct("subscription_id", "plan_id"), order).alias("cur"),
        F.count(F.lit(1)).alias("n"))
    rest = (s.join(last.select("customer_id", F.col("cur.subscription_id").alias("_cur_id")), "customer_id")
            .filter(F.col("subscription_id") != F.col("_cur_id")))
    prev = rest.groupBy("customer_id").agg(F.max_by("plan_id", order).alias("prev_plan_id"))
    cur_plan = catalogue.select(F.col("plan_id").alias("cur_plan_id"), F.col("plan_name").alias("current_plan_name"))
    prev_plan = catalogue.select(F.col("plan_id").alias("prev_plan_id"), F.col("plan_name").alias("previous_plan_name"))
    return (last.select("customer_id", F.col("cur.subscription_id").alias("current_subscription_id"),
                        F.col("cur.plan_id").alias("cur_plan_id"), "n")
            .join(prev, "customer_id", "left")
            .join(cur_plan, "cur_plan_id", "left")
            .join(prev_plan, "prev_plan_id", "left")
            .select("customer_id", "current_subscription_id", "current_plan_name", "previous_plan_name",
                    (F.col("n") - 1).alias("plan_changes")))


def version_as_of(events: DataFrame, history: DataFrame, at: str, key: str = "customer_id",
                  cols: list[str] | None = None) -> DataFrame:
    """Attach to each event the version of its key valid at timestamp column ``at``.

    Equi-join on the key with ``valid_from <= at < valid_to`` (NULL end open). Versions never
    overlap, so at most one matches; each key has at most one version per history run, which
    bounds the candidates per event.
    """
    cols = cols or [c for c in history.columns if c not in (key,)]
    h = history.select(F.col(key).alias("_hk"), *[F.col(c).alias(f"_v_{c}") for c in cols])
    cond = ((F.col(key) == F.col("_hk")) & (F.col("_v_valid_from") <= F.col(at))
            & (F.col("_v_valid_to").isNull() | (F.col(at) < F.col("_v_valid_to"))))
    if "valid_from" not in cols:
        raise ValueError("cols must include valid_from and valid_to")
    joined = events.join(h, cond, "left")
    return joined.select(*events.columns, *[F.col(f"_v_{c}").alias(c) for c in cols])


def subscription_as_of(events: DataFrame, clean_subs: DataFrame, date_col: str, as_of: dt.date | str,
                       key: str = "customer_id") -> DataFrame:
    """For each event, the subscription of the same customer valid on ``date_col``
    (``start_date <= date <= effective_end_date``; latest start, then largest id).

    Each customer and calendar month has one row that lists the subscriptions running in it, cut to the month;
    of those that run on the same days of it only the one that wins is listed, so the list is short even for
    a customer with very many. An event therefore meets one row at most and picks its subscription
    from the list. All months from that of ``as_of`` on share a row, as subscriptions without an end have no last month.
    Adds ``asof_subscription_id`` and ``asof_plan_id`` (NULL when none is valid).
    """
    last = f"date'{_date(as_of).replace(day=1)}'"
    months = clean_subs.filter("start_date <= effective_end_date").withColumn("_m", F.expr(
        f"explode(sequence(least(trunc(start_date, 'month'), {last}), least(trunc(effective_end_date, 'month'), {last}), interval 1 month))"))
    running = (months.groupBy(F.col(key).alias("_k"), "_m", F.expr("greatest(start_date, _m)").alias("_from"),
                              F.expr(f"if(_m < {last}, least(effective_end_date, last_day(_m)), effective_end_date)").alias("_to"))
               .agg(F.max(F.struct("start_date", "subscription_id", "plan_id")).alias("_s"))
               .groupBy("_k", "_m").agg(F.collect_list(F.struct("_from", "_to", "_s")).alias("_running")))
    found = events.withColumn("_em", F.expr(f"least(trunc({date_col}, 'month'), {last})")).join(
        running, (F.col(key) == F.col("_k")) & (F.col("_em") == F.col("_m")), "left")
    valid = f"array_max(transform(filter(_running, x -> {date_col} between x._from and x._to), x -> x._s))"
    return found.withColumn("_s", F.expr(valid)).select(
        *events.columns, F.col("_s.subscription_id").alias("asof_subscription_id"), F.col("_s.plan_id").alias("asof_plan_id"))

"""The 80% data-limit alert as a stateful stream over arriving usage rows.

State is kept per subscription and month in the checkpoint, for many subscriptions of a month in one
value. Cleaned data is never negative, so adding rows can only move the crossing row earlier, never
later; the state therefore keeps only the rows up to the current crossing (all rows until the month
first crosses), and a repeated row changes nothing. Rows are added a batch of columns at a time, so a
subscription with very many rows needs no more memory than others. A late row before the crossing raises its cumulative total or
moves it earlier; either way the revised alert is emitted again.

Lateness is judged per row, by its own ``created_at``: a row created more than 60 days after its
usage date is ignored. The watermark trails the latest ``created_at`` by 60 days and a month's
state expires once it passes the month's end, so a usage date that is wrong closes no other month.
Rows without ``created_at`` count as long as their month is open.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions import floor_zero
from tidemark.schemas import SOURCE_SCHEMAS
from tidemark.session import keep_state_on_disk, ship_package
from tidemark.streaming.sinks import latest_versions, versioned_writer
from tidemark.streaming.state import STATE_SCHEMA, group_of, packed, unpacked

EPOCH = dt.date(1970, 1, 1)
LATENESS_DAYS = 60

COLUMNS = ["subscription_id", "customer_id", "limit_h", "usage_id", "day", "data_th"]

EMIT_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("usage_id", T.LongType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("cumulative_th", T.LongType()),
    T.StructField("limit_h", T.LongType()),
])

ALERT_SCHEMA = EMIT_SCHEMA


def _month_end_ms(month: dt.date) -> int:
    nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return int((nxt - EPOCH).days) * 86_400_000


def up_to_alert(rows: pd.DataFrame, pct: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """A month's rows up to the one at which each subscription reaches ``pct`` percent of its limit, and those
    alert rows with their running total. The first row of an id and the latest limit count."""
    limit = rows.groupby("subscription_id")["limit_h"].transform("last")
    rows = rows.assign(limit_h=limit).drop_duplicates(["subscription_id", "usage_id"]).sort_values(
        ["subscription_id", "day", "usage_id"], ignore_index=True)
    total = rows.groupby("subscription_id")["data_th"].cumsum()
    reached = total * 10 >= rows["limit_h"] * pct
    alert = reached & ~(reached.shift(fill_value=False) & (rows["subscription_id"] == rows["subscription_id"].shift()))
    return rows[~reached | alert], rows[alert].assign(cumulative_th=total[alert])


def make_alert_function(pct: int):
    """The state update of one group of subscriptions in one month for a ``pct`` percent alert."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        month = key[0].date() if isinstance(key[0], pd.Timestamp) else key[0]
        if state.hasTimedOut:
            state.remove()
            return
        closed = state.getCurrentWatermarkMs() >= _month_end_ms(month)
        if closed and not state.exists:
            return  # the month closed and expired; late rows are ignored
        kept = unpacked(state.get[0]) if state.exists else None
        before = None if kept is None else up_to_alert(kept, pct)[1]
        now = before
        for new in batches:
            kept, now = up_to_alert(new[COLUMNS] if kept is None else pd.concat([kept, new[COLUMNS]]), pct)
        if kept is None:
            return
        if closed:
            state.remove()
        else:
            state.update((packed(kept),))
            state.setTimeoutTimestamp(_month_end_ms(month))
        if before is not None:
            same = ["subscription_id", "usage_id", "cumulative_th"]
            now = now[~pd.MultiIndex.from_frame(now[same]).isin(pd.MultiIndex.from_frame(before[same]))]
        if len(now):
            yield now.assign(month=month, usage_date=pd.to_datetime(now["day"], unit="D").dt.date)[EMIT_SCHEMA.names]

    return update


def alert_input(stream: DataFrame, clean_subs: DataFrame, clean_plans_df: DataFrame) -> DataFrame:
    """Cleaned usage rows joined to their subscription's customer and plan limit (static
    tables), with exact integer data (thousandths of a GB) and limit (hundredths)."""
    subs = clean_subs.select(F.col("subscription_id").alias("_sid"), F.col("customer_id").alias("_cid"),
                             F.col("plan_id").alias("_pid"))
    plans = clean_plans_df.filter(F.col("data_limit_gb") > 0).select(F.col("plan_id").alias("_p"), "data_limit_gb")
    rows = (stream.filter(F.col("usage_id").isNotNull() & F.col("customer_id").isNotNull()
                          & F.col("usage_date").isNotNull())
            .filter(f"created_at is null or datediff(created_at, usage_date) <= {LATENESS_DAYS}")
            .withColumn("_event", F.col("created_at").cast("timestamp"))
            .withWatermark("_event", f"{LATENESS_DAYS} days"))
    return (rows.join(subs, F.col("subscription_id") == F.col("_sid"))
            .join(plans, F.col("_pid") == F.col("_p"))
            .select("subscription_id", F.trunc("usage_date", "month").alias("month"), group_of("subscription_id"), "_event",
                    F.col("_cid").alias("customer_id"), "usage_id",
                    F.unix_date("usage_date").alias("day"),
                    (floor_zero("data_used_gb", "decimal(8,3)") * 1000).cast("long").alias("data_th"),
                    (F.col("data_limit_gb") * 100).cast("long").alias("limit_h")))


def start_usage_alert_stream(spark: SparkSession, source_dir: str, clean_subs: DataFrame,
                             clean_plans_df: DataFrame, checkpoint: str, output: str, pct: int = 80,
                             files_per_batch: int = 1000, available_now: bool = True):
    """Start the alert stream over Parquet usage files arriving in ``source_dir``."""
    ship_package(spark)
    keep_state_on_disk(spark)
    stream = (spark.readStream.schema(SOURCE_SCHEMAS["service_usage"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    rows = alert_input(stream, clean_subs, clean_plans_df)
    alerts = rows.groupBy("month", "group").applyInPandasWithState(
        make_alert_function(pct), EMIT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)
    writer = (alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(versioned_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_usage_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The current alert table: the latest alert per subscription and month."""
    latest = latest_versions(spark, output, ALERT_SCHEMA, ["subscription_id", "month"])
    return latest.select(
        "subscription_id", "customer_id", "month", "usage_id", "usage_date",
        (F.col("cumulative_th").cast("decimal(20,0)") / 1000).cast("decimal(18,3)").alias("cumulative_gb"),
        (F.col("limit_h").cast("decimal(20,0)") / 100).cast("decimal(6,2)").alias("data_limit_gb"))

"""Downgrade alerts as a stateful stream over arriving subscriptions.

State holds each customer's subscriptions seen so far (start date, id, plan fee and fee rank), for
many customers in one value. Each new subscription is compared with its predecessor in order of start
date and id; if a subscription arrives out of order, the alert of the subscription after it
is revised as well. Every emitted row carries the alert's current truth (``active``), and the
versioned sink keeps the latest per subscription, so a replayed batch cannot duplicate an
alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.analytics import fee_ranks
from tidemark.schemas import SOURCE_SCHEMAS
from tidemark.session import keep_state_on_disk, ship_package
from tidemark.streaming.sinks import latest_versions, versioned_writer
from tidemark.streaming.state import STATE_SCHEMA, group_of, packed, unpacked

ALERT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("change_date", T.DateType()),
    T.StructField("from_plan_id", T.LongType()),
    T.StructField("to_plan_id", T.LongType()),
    T.StructField("steps", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
])

MISSING = -1
NUMBERS = ["start_day", "subscription_id", "plan_id", "fee_cents", "fee_rank"]
COLUMNS = ["customer_id", *NUMBERS]


def _downgrades(subs: pd.DataFrame) -> pd.DataFrame:
    """The downgrades among the subscriptions, which are in order of customer, start date and id."""
    before, after = subs.iloc[:-1].reset_index(drop=True), subs.iloc[1:].reset_index(drop=True)
    same = (before["customer_id"] == after["customer_id"]) | before["customer_id"].isna() & after["customer_id"].isna()
    found = pd.DataFrame({
        "customer_id": after["customer_id"], "subscription_id": after["subscription_id"], "change_date": after["start_day"],
        "from_plan_id": before["plan_id"], "to_plan_id": after["plan_id"], "steps": after["fee_rank"] - before["fee_rank"]})
    return found[same & (before["fee_cents"] != MISSING) & (after["fee_cents"] != MISSING) & (after["fee_cents"] < before["fee_cents"])]


def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    new = pd.concat(batches)[COLUMNS]
    new[NUMBERS] = new[NUMBERS].fillna(MISSING).astype("int64")
    known = unpacked(state.get[0]) if state.exists else new.iloc[:0]
    subs = pd.concat([known, new]).drop_duplicates(["customer_id", "subscription_id"]).sort_values(COLUMNS[:3])
    state.update((packed(subs),))
    # What holds now and didn't before is emitted; of what no longer holds, only ids without a new alert.
    old, now = _downgrades(known), _downgrades(subs)
    changed = now.merge(old, how="left", indicator=True).query("_merge == 'left_only'").drop(columns="_merge")
    gone = old[~old["subscription_id"].isin(now["subscription_id"])]
    out = pd.concat([changed.assign(active=True), gone.assign(active=False)])
    if len(out):
        out["change_date"] = pd.to_datetime(out["change_date"], unit="D").dt.date
        yield out[ALERT_SCHEMA.names]


def start_downgrade_stream(spark: SparkSession, source_dir: str, clean_plans_df: DataFrame, checkpoint: str,
                           output: str, files_per_batch: int = 1000, available_now: bool = True):
    """Start the downgrade alert stream over Parquet subscription files arriving in ``source_dir``."""
    ship_package(spark)
    keep_state_on_disk(spark)
    plans = (clean_plans_df.select("plan_id", "monthly_fee").join(fee_ranks(clean_plans_df), "monthly_fee")
             .select(F.col("plan_id").alias("_p"), (F.col("monthly_fee") * 100).cast("long").alias("fee_cents"),
                     "fee_rank"))
    stream = (spark.readStream.schema(SOURCE_SCHEMAS["customer_subscriptions"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    rows = (stream.filter(F.col("subscription_id").isNotNull())
            .join(plans, F.col("plan_id") == F.col("_p"), "left")
            .select(group_of("customer_id"), "customer_id", "subscription_id", "plan_id", F.unix_date("start_date").alias("start_day"),
                    "fee_cents", "fee_rank"))
    alerts = rows.groupBy("group").applyInPandasWithState(
        update, ALERT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    writer = (alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(versioned_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_downgrade_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The current downgrade alerts, one per subscription."""
    return latest_versions(spark, output, ALERT_SCHEMA, ["subscription_id"], active_col="active").select(
        "customer_id", "subscription_id", "change_date", "from_plan_id", "to_plan_id", "steps")

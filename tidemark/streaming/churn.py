"""Churn alerts as a stateful stream over changed customer rows.

Rows arrive in order of ``updated_at``, nulls first. The state of a customer is its latest row's time and status,
for many customers in one value, so however the stream is split into batches, each row is compared with the one before it. Rows that
aren't later than the latest one have been seen, and count for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.schemas import SOURCE_SCHEMAS
from tidemark.session import keep_state_on_disk, ship_package
from tidemark.streaming.sinks import latest_versions, versioned_writer
from tidemark.streaming.state import STATE_SCHEMA, group_of, packed, unpacked

#: Times are ISO texts here, which sort as the times do; a missing time is the empty text and sorts first.
FOUND = "customer_id string, changed_at string, previous_status string, email string, registration_date date"
ALERTS = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("churned_at", T.TimestampNTZType()),
    T.StructField("previous_status", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.DateType()),
])


def turns_to_churned(rows: pd.DataFrame, last: pd.DataFrame | None, by: tuple[str, ...] = ()) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows whose status turns to churned, and the latest time and status; of one customer, or of each that the
    columns ``by`` tell apart. ``last`` is what an earlier call returned as the latest."""
    keys = [*by, "changed_at"]
    known = rows.iloc[:0] if last is None else last
    rows = pd.concat([known.assign(known=True), rows.assign(known=False)]).drop_duplicates(keys).sort_values(keys, ignore_index=True)
    customer = rows.groupby(list(by), sort=False).ngroup() if by else pd.Series(0, index=rows.index)
    marks = rows["known"].astype(int).groupby(customer)
    rows = rows[marks.cumsum() == marks.transform("sum")]  # what comes before the known row has been seen
    before = rows["status"].astype(object).groupby(customer[rows.index]).shift(1)
    rows = rows.assign(previous_status=before.astype(object).where(before.notna(), None))
    turned = ~rows["known"].astype(bool) & (rows["status"] == "churned") & (rows["previous_status"] != "churned")
    return rows[turned], rows[~customer[rows.index].duplicated(keep="last")][[*keys, "status"]]


class _Watch(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", STATE_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        last = self.latest.get()
        found, now = turns_to_churned(pd.concat(rows), unpacked(last[0]) if last else None, ("customer_id",))
        self.latest.update((packed(now),))
        if len(found):
            yield found[[c.split()[0] for c in FOUND.split(", ")]]

    def close(self) -> None:
        pass


def start_churn_stream(spark: SparkSession, source_dir: str, checkpoint: str, output: str, files_per_batch: int = 1000,
                       available_now: bool = True):
    """Start the churn alert stream over Parquet customer files arriving in ``source_dir``."""
    ship_package(spark)
    keep_state_on_disk(spark)
    stream = (spark.readStream.schema(SOURCE_SCHEMAS["customers"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
              .filter("customer_id is not null")
              .select(group_of("customer_id"), "customer_id", F.expr("coalesce(cast(updated_at as string), '') as changed_at"),
                      F.expr("lower(customer_status) as status"), F.expr("lower(trim(email)) as email"), "registration_date"))
    found = stream.groupBy("group").transformWithStateInPandas(_Watch(), FOUND, "append", "none")
    alerts = found.select("customer_id", F.expr("cast(nullif(changed_at, '') as timestamp_ntz)").alias("churned_at"),
                          "previous_status", "email", "registration_date")
    writer = (alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(versioned_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_churn_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All churn alerts; a customer who came back and left again has several."""
    return latest_versions(spark, output, ALERTS, ["customer_id", "churned_at"])

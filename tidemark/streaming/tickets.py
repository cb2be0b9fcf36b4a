"""Repeated-ticket alerts as sliding event-time windows over arriving support tickets.

A window of ``days`` days ends on every day. Spark keeps a count for each customer and window, so no task holds a
customer's tickets. The first window with enough tickets ends on the day of the alert. A late ticket raises
the counts of its windows, however late it is; the sink keeps the latest count, so a restart or a
repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import SOURCE_SCHEMAS
from tidemark.session import keep_state_on_disk
from tidemark.streaming.sinks import latest_versions, versioned_writer

WINDOW_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("last_day", T.DateType()),
    T.StructField("tickets_in_window", T.LongType()),
])


def window_counts(tickets: DataFrame, window: int = 30) -> DataFrame:
    """Tickets of each customer in every window of ``window`` days that holds one, each ticket once."""
    rows = (tickets.filter("ticket_id is not null and created_date is not null").dropDuplicates(["ticket_id"])
            .select("customer_id", F.col("created_date").cast("timestamp_ntz").alias("day")))
    return (rows.groupBy("customer_id", F.window("day", f"{window} days", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("tickets_in_window"))
            .select("customer_id", F.expr("date_sub(cast(w.end as date), 1)").alias("last_day"), "tickets_in_window"))


def start_ticket_stream(spark: SparkSession, source_dir: str, checkpoint: str, output: str, n: int = 2,
                        window: int = 30, files_per_batch: int = 1000, available_now: bool = True):
    """Start the ticket alert stream over Parquet ticket files arriving in ``source_dir``."""
    keep_state_on_disk(spark)
    stream = (spark.readStream.schema(SOURCE_SCHEMAS["support_tickets"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    full = window_counts(stream, window).filter(F.col("tickets_in_window") >= n)
    writer = (full.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(versioned_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ticket_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The current ticket alerts, one per customer: the first day with enough tickets, and their number."""
    counts = latest_versions(spark, output, WINDOW_SCHEMA, ["customer_id", "last_day"])
    return counts.groupBy("customer_id").agg(F.min("last_day").alias("first_alert_date"),
                                             F.min_by("tickets_in_window", "last_day").alias("tickets_in_window"))

"""Continuous landing of usage rows, each usage id exactly once.

The ids that have landed are stream state on the executors' disks, so a row is new or not without a look
at the landing table, however late it arrives. A micro-batch is appended under its number, in one log entry;
one that is repeated after a stop finds its number and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.storage import TableStore
from tidemark.schemas import SOURCE_SCHEMAS, SOURCE_TAG
from tidemark.session import keep_state_on_disk

LANDING_COLUMNS = ["usage_id", "customer_id", "subscription_id", "usage_date", "data_used_gb",
                   "call_minutes_used", "sms_used", "overage_charges"]
TABLE = "stg_service_usage"


def start_usage_ingest(spark: SparkSession, source_dir: str, checkpoint: str, landing: str,
                       files_per_batch: int | None = None, available_now: bool = True, batch_bytes: int = 2 ** 30):
    """Start landing usage files arriving in ``source_dir`` into the table store ``landing``, whose usage table
    belongs to this stream.

    A batch takes ``files_per_batch`` files or else, so that its tasks don't grow with a backlog, files of ``batch_bytes`` bytes in all.
    """
    keep_state_on_disk(spark)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_bytes)
    reader = spark.readStream.schema(SOURCE_SCHEMAS["service_usage"]).option(*limit)

    def land(batch: DataFrame, number: int) -> None:
        store = TableStore(batch.sparkSession, landing)
        if not store.has_batch(TABLE, str(number)):
            store.append_batch(TABLE, str(number), batch.select(
                *LANDING_COLUMNS, F.current_timestamp().cast("timestamp_ntz").alias("_loaded_at"), F.lit(SOURCE_TAG).alias("_source")))

    new = reader.parquet(source_dir).dropDuplicates(["usage_id"])
    writer = new.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landed_usage(spark: SparkSession, landing: str) -> DataFrame:
    """The landed usage table."""
    return TableStore(spark, landing).read(TABLE)

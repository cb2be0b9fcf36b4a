"""Landing subscriptions kept current from a stream of database changes.

Changes arrive late, out of order and repeatedly. The change with the highest number holds, so a batch is
reduced to one change per subscription and merged by that number. A deleted subscription stays in the
table with its change, unseen by readers, so that an older insert can't bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.frames import literal_rows
from tidemark.plans.storage import TableStore, write_table
from tidemark.schemas import SOURCE_SCHEMAS
from tidemark.session import new_work_dir

TABLE, PART = "stg_subscriptions", "pmod(xxhash64(subscription_id), 64)"
VALUES = ["customer_id", "plan_id", "start_date", "end_date", "subscription_status"]
#: A change: its number within the subscription, its kind (insert, update or delete), its date and the row's values.
CHANGE = T.StructType([
    T.StructField("change_number", T.LongType()), T.StructField("operation", T.StringType()), T.StructField("change_date", T.DateType()),
    *[f for f in SOURCE_SCHEMAS["customer_subscriptions"].fields if f.name in ("subscription_id", *VALUES)]])


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest number of every subscription."""
    others = [c for c in CHANGE.names if c != "subscription_id"]
    return (changes.groupBy("subscription_id").agg(F.max_by(F.struct(*others), "change_number").alias("c"))
            .select("subscription_id", "c.*").select(*CHANGE.names))


def merge_changes(store: TableStore, batch: DataFrame) -> None:
    """Take a batch of changes over into the table; only parts with a subscription of the batch are written."""
    spark = batch.sparkSession
    new = write_table(latest_changes(batch.filter("subscription_id is not null")), f"{new_work_dir(spark, 'changes')}/latest")
    touched = {str(r[0]) for r in new.selectExpr(PART).distinct().collect()}
    if touched:
        held = store.read(TABLE, touched)
        store.replace_parts(TABLE, new if held is None else latest_changes(held.unionByName(new)), PART, None if held is None else touched)


def start_change_stream(spark: SparkSession, source_dir: str, checkpoint: str, landing: str, files_per_batch: int = 1000,
                        available_now: bool = True):
    """Start taking over change files arriving in ``source_dir`` into the table store ``landing``."""
    stream = spark.readStream.schema(CHANGE).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: merge_changes(TableStore(batch.sparkSession, landing), batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_subscriptions(spark: SparkSession, landing: str) -> DataFrame:
    """The subscriptions that exist now, with the date of their latest change."""
    held = TableStore(spark, landing).read(TABLE)
    held = literal_rows(spark, [], CHANGE) if held is None else held
    return held.filter("operation <> 'delete'").select("subscription_id", *VALUES, "change_date")

"""Table storage on a shared file system: versioned run folders and an append-only run log.

Plain Parquet has no transactions, so a job never overwrites the table readers use. It writes
each new version to a fresh folder, checks what it wrote, and then appends one row to a run
log naming that folder. Readers take the latest logged version, so a failed or stopped run
leaves the previous version readable, and a restarted job resumes after the last logged run.

A table can be laid out in parts, by month or by a hash of its key. A later version then writes the
parts that it touches, and the log keeps the folders of the others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.frames import literal_rows

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("base", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("part", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_added", T.LongType()),
])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a folder of its own and return a scan of what was written.

    Hashed keys are half of a fact, and Zstandard packs their hex digits into half the bytes, which Snappy can't.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given so an empty result (no files) reads back as an empty table.
    schema = df.schema
    if partition_by:
        schema = T.StructType([f for f in schema.fields if f.name not in partition_by]
                              + [f for f in schema.fields if f.name in partition_by])
    return df.sparkSession.read.schema(schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Scan a Parquet folder, or None when it does not exist yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


class TableStore:
    """Versioned tables below ``root``; the run log records each committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def log(self) -> DataFrame:
        df = read_if_exists(self.spark, self.log_path, LOG_SCHEMA)
        return literal_rows(self.spark, [], LOG_SCHEMA) if df is None else df

    def latest(self, table: str) -> tuple[int, str | None]:
        """Version number and location of the latest committed version of ``table``."""
        row = (self.log().filter(F.col("table_name") == table)
               .orderBy(F.col("version").desc()).select("version", "location").first())
        return (0, None) if row is None else (int(row["version"]), row["location"])

    def folders(self, table: str) -> dict[str | None, list[str]]:
        """The folders that hold a table now, by part: those of the last whole version, of what was
        appended since, and for each part of its latest version."""
        versions = self.log().filter(F.col("table_name") == table)
        last = versions.agg(F.max_by("base", "version").alias("from"))
        live = (versions.join(last, F.col("version") >= F.col("from"))
                .groupBy("part", F.expr("if(part is null, version, null)")).agg(F.max_by("location", "version").alias("location")))
        found: dict[str | None, list[str]] = {}
        for r in live.select("part", "location").collect():
            found.setdefault(r["part"], []).append(r["location"])
        return found

    def read(self, table: str, parts: set[str] | None = None) -> DataFrame | None:
        """The latest version, or only some parts of it; None if the table doesn't exist."""
        folders = self.folders(table)
        wanted = [f for part, group in folders.items() if parts is None or part in parts for f in group if f]
        if wanted:
            return self.spark.read.parquet(*wanted)
        whole = next((f for group in folders.values() for f in group if f), None)
        return self.spark.read.parquet(whole).limit(0) if whole else None

    def stage(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, DataFrame]:
        """Write a candidate version to a fresh folder; readers do not see it yet."""
        location = f"{self.root}/{table}/{uuid.uuid4().hex}"
        return location, write_table(df, location, partition_by)

    def commit(self, table: str, version: int, location: str) -> None:
        """Make a staged version the one readers see (one appended log row)."""
        self.commit_many([(table, version, location)])

    def commit_many(self, versions: list[tuple[str, int, str]], base: int | None = None) -> None:
        """Make several staged versions visible together, with one appended log file. Each replaces
        the table, or with ``base`` adds to the versions from that one on."""
        self._log([(t, v, loc, v if base is None else base) for t, v, loc in versions])

    def _log(self, rows: list[tuple]) -> None:
        """Append rows to the log in one file; fields that are left out are null."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(*r[:4], now, *r[4:], *[None] * (8 - len(r))) for r in rows]
        literal_rows(self.spark, rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def _last(self, table: str) -> tuple[int, int | None]:
        """The latest version's number and the version that it builds on."""
        last = self.log().filter(F.col("table_name") == table).agg(F.max("version"), F.max_by("base", "version")).first()
        return last[0] or 0, last[1]

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add rows to a table by writing only them; without rows nothing is committed. Returns the
        whole table."""
        location, written = self.stage(table, df)
        version, base = self._last(table)
        if not version or not written.isEmpty():
            self.commit_many([(table, version + 1, location)], base or version + 1)
        return self.read(table)

    def has_batch(self, table: str, batch: str) -> bool:
        return not self.log().filter((F.col("table_name") == table) & (F.col("batch") == batch)).isEmpty()

    def append_batch(self, table: str, batch: str, rows: DataFrame, key: str | None = None) -> None:
        """Add one named batch, once per ``key`` if one is given, and log its name and counts in the same entry as its rows.

        A batch is therefore either in the table and in ``batches``, or in neither.
        """
        seen = Observation("batch")
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
        location, written = self.stage(table, rows.dropDuplicates([key]) if key else rows)
        version, base = self._last(table)
        self._log([(table, version + 1, location, base or version + 1, None, batch, seen.get["rows"], written.count())])

    def batches(self, table: str) -> DataFrame:
        """The named batches of a table in order: batch, rows_read, rows_appended and rows_after."""
        return self.log().filter((F.col("table_name") == table) & F.col("batch").isNotNull()).selectExpr(
            "batch", "rows_read", "rows_added as rows_appended", "sum(rows_added) over (order by version) as rows_after")

    def replace_parts(self, table: str, df: DataFrame, part: str, touched: set[str] | None = None,
                      together: bool = False) -> DataFrame:
        """Write the parts ``touched`` anew from ``df``, which has all their rows; other parts keep their
        files. ``part`` is SQL for the name of a row's part. Without ``touched`` the whole table is laid out in parts.
        ``together`` says that each part's rows are together already, so they aren't moved again.
        Returns the table."""
        location = f"{self.root}/{table}/{uuid.uuid4().hex}"
        named = df.withColumn("_part", F.expr(part).cast("string"))
        written = write_table(named if together else named.hint("rebalance", "_part"), location, ["_part"])
        filled = {r[0] for r in written.select("_part").distinct().collect()}
        version, base = self._last(table)
        version += 1
        # A table without rows keeps an empty folder for its columns.
        rows = [(table, version, f"{location}/_part={p}" if p in filled else None, version if touched is None else base, p)
                for p in sorted(filled | (touched or set()))]
        if not rows:
            return self.publish(table, df, version)
        self._log(rows)
        return self.read(table)

    def publish(self, table: str, df: DataFrame, version: int | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
        """Stage and commit in one step; returns the written table."""
        if version is None:
            version = self.latest(table)[0] + 1
        location, written = self.stage(table, df, partition_by)
        self.commit(table, version, location)
        return written

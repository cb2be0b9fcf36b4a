"""Connected components of links between ids, as Spark joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.session import new_work_dir

#: Spark's switch for removing a query's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later steps start from the files, so neither a lost executor nor a second use repeats the work
    before them. The shuffle files of the write are removed at its end instead of when the driver
    happens to collect garbage; nothing else reads them.
    """
    folder = new_work_dir(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def once(function):
    """The column function, evaluated once per row however often its result is used.

    Spark repeats a deterministic one for every use that the optimiser moves its column into.
    """
    return function.asNondeterministic()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that isn't its component's smallest id.

    Each round links all larger neighbours of a node to its smallest neighbour, then all smaller
    ones, which keeps the components and at least halves their depth, until nothing changes. The
    joins have plain keys, so adaptive execution splits those of nodes with very many links. Links
    with a null end and links of a node to itself connect nothing.
    """
    edges = written(spark, links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                    .filter("a <> b").distinct(), "components")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            return edges
        before = state
        both = edges.union(edges.select("component", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select("v", "m").distinct()
        least = large.groupBy("v").agg(F.min("m").alias("least"))
        small = large.join(least, "v").select(F.explode(F.array(F.struct("v", "least"), F.struct(
            F.col("m").alias("v"), "least"))).alias("e")).select("e.*").filter("v <> least").distinct()
        edges = written(spark, small.toDF("node", "component"), "components")

"""Exact top-k search by inner product that skips what can't reach a query's k-th score.

Rows are taken from the longest vector down. Vectors are turned so that their first components hold most of
their length (the right singular vectors of all rows), and a product is first summed over those alone; the
rest is at most the product of the remaining lengths. What could still reach the k-th score so far is scored
in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.components import written
from tidemark.llm.vectors import block_of, blocks, copies, integer_vectors, matrix
from tidemark.session import ship_package

#: Queries and rows that one comparison holds, and rows that are taken at a time.
QUERIES, ROWS, SLICE = 2048, 4096, 256
#: Shares of the turned components after which rows are dropped.
CUTS = (0.25, 0.5)
#: Rounding errors of turned products, as a share of both lengths.
SLACK = 1e-9


def _moments(width: int):
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            rows = matrix(pa.chunked_array([batch.column(0)]), width).astype(float)
            sums += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(width * width), "value": sums.ravel()})
    return total


def singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, in columns, the greatest singular value first.

    Partitions are summed to width x width moments, and the sums alone reach the driver.
    """
    cells = vectors.select("vector").mapInArrow(_moments(width), "cell long, value double").groupBy("cell").agg(F.sum("value"))
    sums = np.zeros(width * width)
    for cell, value in cells.collect():
        sums[cell] = value
    return np.linalg.eigh(sums.reshape(width, width))[1][:, ::-1]


def best_products(queries: np.ndarray, own: np.ndarray, floors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  basis: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, row ids and products of each query's ``count`` highest products that reach its floor.

    ``own`` has the queries' ids, which aren't among their results; ties go to the smaller id.
    """
    lengths = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    rows, ids, lengths = rows[order], ids[order], lengths[order]
    asked = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    turned_queries, turned_rows = queries @ basis, rows @ basis
    cuts = sorted({max(1, int(len(basis) * share)) for share in CUTS})
    rest = [[np.sqrt((side[:, cut:] ** 2).sum(axis=1)) for side in (turned_queries, turned_rows)] for cut in cuts]
    floors, slack = floors.astype(float), SLACK * asked
    best = np.zeros((3, 0), np.int64)
    for lo in range(0, len(rows), SLICE):
        open_queries = np.flatnonzero(asked * lengths[lo] * (1 + SLACK) >= floors)
        if not len(open_queries):
            break
        part = slice(lo, lo + SLICE)
        sums = turned_queries[open_queries, :cuts[0]] @ turned_rows[part, :cuts[0]].T
        reach = sums + rest[0][0][open_queries, None] * rest[0][1][part] + slack[open_queries, None] * lengths[part]
        q, r = np.nonzero(reach >= floors[open_queries, None])
        sums, q, r = sums[q, r], open_queries[q], r + lo
        for before, cut, (query_rest, row_rest) in zip(cuts, cuts[1:], rest[1:]):
            sums = sums + np.einsum("ij,ij->i", turned_queries[q, before:cut], turned_rows[r, before:cut])
            left = sums + query_rest[q] * row_rest[r] + slack[q] * lengths[r] >= floors[q]
            sums, q, r = sums[left], q[left], r[left]
        found = np.stack([q, ids[r], np.einsum("ij,ij->i", queries[q], rows[r])])[:, own[q] != ids[r]]
        best = np.concatenate([best, found], axis=1)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        starts = np.searchsorted(best[0], best[0])
        best = best[:, np.arange(best.shape[1]) - starts < count]
        last = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0]) == count - 1
        floors[best[0, last]] = np.maximum(floors[best[0, last]], best[2, last])
    return best[0], best[1], best[2]


def _compare(width: int, basis: np.ndarray, count: int):
    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(queries) and len(rows):
            own = queries["id"].to_numpy()
            place, *found = best_products(matrix(queries["vector"], width), own, queries["floor"].to_numpy(),
                                          matrix(rows["vector"], width), rows["id"].to_numpy(), basis, count)
            found = [own[place], *found]
        return pa.table(dict(zip(["query_id", "id", "score"], found)))
    return compare


def nearest_by_product(spark: SparkSession, rows: DataFrame, every: int = 100, scale: int = 1024, count: int = 10) -> DataFrame:
    """The ``count`` rows of highest inner product for every query: query_id, rank, id and score.

    ``rows`` has ``id`` and ``vector``; queries are the ids divisible by ``every``, and all rows but the query's own are searched.
    Ties go to the smaller id. Rows with a null id or vector, or with a null or non-finite component, take no part, and of
    rows with one id the least counts.

    Rows are laid into blocks by length. The block of the longest vectors gives each query a first k-th score; blocks whose
    longest vector can't reach it aren't compared with that query at all.
    """
    ship_package(spark)
    vectors = written(spark, integer_vectors(rows.select("id", "vector"), scale).withColumn(
        "length", F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")), "vectors")
    total, asked, width = vectors.agg(F.count("*"), F.count_if(F.col("id") % every == 0), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shape = "query_id long, id long, score long"
    if not asked or not width:
        # Without queries, or with empty vectors alone, every product is zero.
        width, basis = 1, np.eye(1)
    else:
        basis = singular_vectors(vectors, width)
    search = _compare(width, basis, count)
    laid = written(spark, vectors.repartitionByRange(blocks(total, ROWS), F.desc("length"), "id").withColumn(
        "block", F.spark_partition_id()), "by-length")
    parts = blocks(asked, QUERIES)
    queries = vectors.filter(F.col("id") % every == 0).withColumn("part", block_of(asked, QUERIES))
    lowest = F.lit(np.iinfo(np.int64).min)

    keys = ["part", "block"]
    longest = laid.filter("block = 0").select("*", copies("part", parts))
    first = queries.withColumn("floor", lowest).withColumn("block", F.lit(0)).groupBy(*keys).cogroup(longest.groupBy(*keys)).applyInArrow(search, shape)
    first = written(spark, first, "first-block")

    floors = first.groupBy("query_id").agg(F.when(F.count("*") == count, F.min("score")).alias("floor"))
    reach = laid.filter("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    open_blocks = (queries.join(floors, F.col("id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("floor", lowest))
                   .select("*", copies("block", max(1, laid.agg(F.max("block")).first()[0] or 0) + 1)).join(reach, "block")
                   .filter(F.col("length") * F.col("longest") * (1 + SLACK) >= F.col("floor")))
    others = laid.filter("block > 0").select("*", copies("part", parts))
    later = open_blocks.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(search, shape)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return first.union(later).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "id", "score")

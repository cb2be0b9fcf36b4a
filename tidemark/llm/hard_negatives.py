"""Hard negatives of labelled vectors, by full scores that are looked up in subset sums.

An anchor's components are taken eight at a time; a table holds the sum of every subset of the eight.
Candidates are cut into bit planes, and eight bits of a plane are one byte, the place in that table. A
plane's score is the sum of eight-fold lookups, and the planes are added from the highest down, doubling
before each. The result is the exact integer inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.components import written
from tidemark.llm.vectors import block_of, blocks, copies, first_by_score, integer_vectors, matrix
from tidemark.session import ship_package

#: Anchors and candidates that one comparison holds; an anchor's tables take 8 KB for 64 components.
ANCHORS, CANDIDATES = 2048, 4096
#: Candidates whose lookups are summed at a time, so that the sums stay in the processor's cache.
SLICE = 256


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """(group of eight components, byte, anchor): sum of the anchor's components whose bits are set."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def plane_bytes(vectors: np.ndarray) -> np.ndarray:
    """(bit plane, group of eight components, vector) in two's complement; the last plane is the sign."""
    planes = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    bits = (vectors[None] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, a row for each candidate and a column for each anchor."""
    filled = [np.pad(x, ((0, 0), (0, -x.shape[1] % 8))) for x in (anchors, candidates)]
    places = plane_bytes(filled[1])
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(places)
    tables = subset_sums(filled[0], np.int32 if largest < 2**31 else np.int64)
    out = np.zeros((len(candidates), len(anchors)), tables.dtype)
    for lo in range(0, len(candidates), SLICE):
        part = out[lo:lo + SLICE]
        for plane in range(len(places) - 1, -1, -1):
            part *= 2
            for table, at in zip(tables, places[plane, :, lo:lo + SLICE]):
                if plane == len(places) - 1:
                    part -= table[at]
                else:
                    part += table[at]
    return out


def _best_of_label(width: int, count: int):
    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(others):
            ids, anchor_ids = others["id"].to_numpy(), anchors["id"].to_numpy()
            for anchor, column in zip(anchor_ids, scores(matrix(anchors["vector"], width), matrix(others["vector"], width)).T):
                other = np.flatnonzero(ids != anchor)
                best = other[first_by_score(column[other], ids[other], count)]
                found.append((np.full(len(best), anchor), ids[best], column[best]))
        return _table(["id", "positive_id", "positive_score"], found)
    return compare


def _best_below(width: int, count: int, least: int):
    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(others):
            ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
            products = scores(matrix(anchors["vector"], width), matrix(others["vector"], width)).T
            for anchor, label, positives, column in zip(anchors["id"].to_numpy(), anchors["label"].to_numpy(),
                                                        anchors["positives"].to_pylist(), products.astype(np.int64)):
                for positive in positives:
                    score = positive["positive_score"]
                    near = np.flatnonzero((labels != label) & (100 * column >= least * score) & (column <= score))
                    best = near[first_by_score(column[near], ids[near], count)]
                    found.append((np.full(len(best), anchor), np.full(len(best), positive["positive_id"]),
                                  np.full(len(best), score), ids[best], column[best]))
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)
    return compare


def _table(names: list[str], parts: list[tuple]) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _first(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` highest scores of each key with their rank; Spark drops later rows before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(spark: SparkSession, rows: DataFrame, every: int = 100, scale: int = 256, positives: int = 5,
                   negatives: int = 5, least: int = 80) -> DataFrame:
    """For anchors and their nearest rows of the same label: the best rows of other labels that score no
    higher than that positive, and at least ``least`` percent of it.

    ``rows`` has ``id``, ``label`` and ``vector``; anchors are the ids divisible by ``every``. All rows are
    scored, higher scores come first and ties go to the smaller id. Rows with a null id, label or vector, or with a null or
    non-finite component, take no part, and of rows with one id the least counts. Without a positive or a fitting negative an
    anchor has no rows. Returns anchor_id, positive_id, rank, negative_id and both scores.

    Anchors and candidates meet in blocks of bounded size, whatever the labels' shares.
    """
    ship_package(spark)
    vectors = written(spark, integer_vectors(rows.select("id", "label", "vector").filter("label is not null"), scale), "vectors")
    total, asked, width = vectors.agg(F.count("*"), F.count_if(F.col("id") % every == 0), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sides = blocks(asked, ANCHORS), blocks(total, CANDIDATES)
    anchors = vectors.filter(F.col("id") % every == 0).withColumn("part", block_of(asked, ANCHORS))
    others = vectors.withColumn("block", block_of(total, CANDIDATES)).select("*", copies("part", sides[0]))

    same = ["label", "part", "block"]
    near = _first(anchors.select("*", copies("block", sides[1])).groupBy(*same).cogroup(others.groupBy(*same)).applyInArrow(
        _best_of_label(width, positives), "id long, positive_id long, positive_score long"),
        ["id"], "positive_score", "positive_id", positives)
    near = near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    near = written(spark, anchors.join(near, "id"), "positives")

    found = near.select("*", copies("block", sides[1])).groupBy("part", "block").cogroup(others.groupBy("part", "block")).applyInArrow(
        _best_below(width, negatives, least), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

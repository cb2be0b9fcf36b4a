"""Near-duplicate documents: SuperMinHash bands propose, full shingle sets decide, links group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import components, written
from tidemark.llm.superminhash import band_keys, signatures
from tidemark.llm.words import LOWER, column_bytes, mix, row_groups, shingles, word_hashes
from tidemark.session import ship_package

SLOTS, BANDS, WIDTH = 163, 32, 5
#: Shingles that one comparison task holds of either side, long single documents aside.
BLOCK_SHINGLES = 2_000_000


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, sorted distinct shingle hashes and row borders, a few megabytes of text at a time."""
    for batch in batches:
        data, borders = column_bytes(batch.column(1))
        for lo, hi in row_groups(borders):
            hashes, splits, _ = word_hashes(data[borders[lo]:borders[hi]], borders[lo:hi + 1] - borders[lo], LOWER)
            yield batch.column(0)[lo:hi], *shingles(hashes, splits, words)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _totals(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[borders[1:]] - sums[borders[:-1]]


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs`` (id, text): set size, 128-bit digest of the set, and its band keys."""
    def run(batches):
        for ids, elements, borders in _sets(batches, words):
            keys = band_keys(signatures(elements, borders, SLOTS), BANDS, WIDTH)
            yield pa.record_batch({
                "id": ids, "n_shingles": pa.array(np.diff(borders)),
                "d1": _signed(_totals(mix(elements), borders)),
                "d2": _signed(_totals(mix(elements ^ np.uint64(0x5851F42D4C957F2D)), borders)),
                "keys": pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), _signed(keys.ravel())),
            })
    return docs.mapInArrow(run, "id long, n_shingles long, d1 long, d2 long, keys array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs`` (id, text): its distinct shingles as sorted hashes."""
    def run(batches):
        for ids, elements, borders in _sets(batches, words):
            yield pa.record_batch({"id": ids, "shingles": pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), _signed(elements))})
    return docs.mapInArrow(run, "id long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have a Jaccard similarity of ``percent`` or more."""
    return (pairs.join(sets.toDF("b", "sb"), "b").join(sets.toDF("a", "sa"), "a")
            .withColumn("both", F.size(F.array_intersect("sa", "sb")))
            .filter(F.expr(f"100 * both >= {percent} * (size(sa) + size(sb) - both)")).select("a", "b"))


def _across(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, dealt out for comparison.

    ``members`` has (key, id, component, n_shingles). All members of a bucket outside its largest
    component are compared with every member, in blocks: a bucket's outsiders and its members are
    dealt into as many parts as their shingles need, and each pair of parts meets in one task. Buckets of
    two are done, as one of them was the pivot.
    """
    parts = members.groupBy("key", "component").agg(F.sum("n_shingles").alias("n"), F.count("*").alias("ids")).groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"),
        F.max("n").alias("n_main"), F.count("*").alias("components"), F.sum("ids").alias("ids")).filter("components > 1 and ids > 2").select(
        "key", "main", F.expr(f"ceil((n - n_main) / {BLOCK_SHINGLES})").alias("rows"),
        F.expr(f"ceil(n / {BLOCK_SHINGLES})").alias("columns"))
    dealt = members.join(parts, "key").withColumn("h", F.xxhash64("id"))
    probes = dealt.filter("component <> main").select(
        "key", F.expr("pmod(h, rows)").alias("row"), F.explode(F.expr("sequence(0L, columns - 1)")).alias("column"),
        F.lit(True).alias("probe"), "id", "component")
    others = dealt.select("key", F.explode(F.expr("sequence(0L, rows - 1)")).alias("row"),
                          F.expr("pmod(shiftright(h, 20), columns)").alias("column"),
                          F.lit(False).alias("probe"), "id", "component")
    return probes.union(others)


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        probe = group["probe"].to_numpy()
        ids, comps = group["id"].to_numpy(), group["component"].to_numpy()
        lists = group["shingles"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        values, borders = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        sizes = np.diff(borders)
        mine, a, b = np.flatnonzero(probe), [], []
        owner = np.repeat(np.arange(len(mine)), sizes[mine])
        pool = np.concatenate([values[borders[i]:borders[i + 1]] for i in mine]) if len(mine) else values[:0]
        order = np.argsort(pool, kind="stable")
        pool, owner = pool[order], owner[order]
        for i in np.flatnonzero(~probe):
            own = values[borders[i]:borders[i + 1]]
            lo, hi = np.searchsorted(pool, own, "left"), np.searchsorted(pool, own, "right")
            n = hi - lo
            at = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
            both = np.bincount(owner[at], minlength=len(mine))
            hit = mine[(100 * both >= percent * (sizes[mine] + sizes[i] - both)) & (comps[mine] != comps[i])]
            a.append(ids[hit])
            b.append(np.full(len(hit), ids[i]))
        empty = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a + empty), "b": np.concatenate(b + empty)})
    return run


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar, directly or by a chain.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` on their full, ASCII
    lower-cased shingle sets. 32 bands of 5 SuperMinHash slots find all but about 3 in a million
    pairs at a similarity of 0.8. Equal sets count once. In every bucket all documents are compared
    with its smallest id; where that leaves several components in a bucket, the rest are compared
    in blocks, so no link between different texts is lost to the choice of the pivot.

    Returns (id_col, n_shingles, component_id, kept), one row per input row; other columns are
    left out. component_id is the smallest id reachable, and kept tells whether the row has it.
    A text that is null or has no words is linked with nothing. A row without an id is linked with
    nothing and kept, with a null component_id. Rows with the same id count as one document; of
    rows with equal ids, all are kept or none.
    """
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = written(spark, fingerprints(texts, words), "near-duplicates")
    sets = written(spark, prints.filter("n_shingles > 0 and id is not null").groupBy("d1", "d2").agg(
        F.min("id").alias("rep")), "near-duplicates")
    members = prints.join(sets, ["d1", "d2"])
    banded = members.filter("id = rep").select("id", "n_shingles", F.explode("keys").alias("key")).distinct()
    links = similar_links(spark, banded, lambda ids: shingle_sets(texts.join(ids, "id", "left_semi"), words), percent)
    found = components(spark, links.union(members.filter("id <> rep").select("rep", "id")))
    return (prints.join(found.toDF("id", "component"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.expr(f"{id_col} is null or {id_col} = component_id")))


def similar_links(spark: SparkSession, banded: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) that connect all ids sharing a band ``key`` whose sets are similar.

    ``banded`` has (id, n_shingles, key) without repeats; ``sets_of`` gives (id, shingles) for a table of
    ids and is asked only for those that share a key. Not every similar pair is returned, but every one
    is connected.
    """
    pivots = banded.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("z")).filter("a < z").drop("z")
    shared = written(spark, banded.join(written(spark, pivots, "near-duplicates"), "key"), "near-duplicates")
    pairs = shared.filter("id <> a").select("a", F.col("id").alias("b")).distinct()
    full = written(spark, sets_of(shared.select("id").distinct()), "near-duplicates")
    found = components(spark, written(spark, _similar(pairs, full, percent), "near-duplicates"))
    members = shared.join(found.toDF("id", "component"), "id", "left").select(
        "key", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    across = _across(members).join(full, "id").groupBy("key", "row", "column").applyInArrow(_compare(percent), "a long, b long")
    return found.toDF("a", "b").union(across)

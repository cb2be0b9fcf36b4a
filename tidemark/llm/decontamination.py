"""Benchmark passages in a corpus: SimHashes of short windows find candidates, exact shingles confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import once
from tidemark.llm.words import PLAIN, column_bytes, mix, row_groups, word_hashes
from tidemark.session import ship_package

#: Bytes of benchmark text that one pass over the corpus looks for.
PASS_BYTES = 4 << 20
WORDS = 5
#: Text searched at once; its window sums stay in the processor's cache.
BLOCK_BYTES = 1 << 18
#: Low bits of a fingerprint that are looked up in a table first.
LOW_BITS = np.uint64((1 << 22) - 1)


def bit_sums(hashes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Counts of set bits over runs of 1, 2, 4, ... two-word shingles from each word (words x 64)."""
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) > 1 else hashes[:0]
    sums = [np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.uint8 if longest < 256 else np.uint32)]
    while 2 << len(sums) - 1 < longest and len(sums[-1]) > 1 << len(sums) - 1:
        half = 1 << len(sums) - 1
        sums.append(sums[-1][:-half] + sums[-1][half:])
    return sums


def simhashes(sums: list[np.ndarray], size: int) -> np.ndarray:
    """Fingerprints of all windows of ``size`` words: bits that most of their shingles set."""
    pairs, at = size - 1, 0
    windows = len(sums[0]) - pairs + 1
    counts = np.zeros((windows, 64), sums[0].dtype)
    for k, part in enumerate(sums):
        if pairs >> k & 1:
            counts += part[at:at + windows]
            at += 1 << k
    return np.packbits(counts > pairs // 2, axis=1, bitorder="little").view(np.uint64).ravel()


def window_prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHashes of all windows of ``size`` words."""
    return simhashes(bit_sums(hashes, size), size) if size > 1 else hashes


def shingle_values(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on."""
    value = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        value = mix(value + hashes[k:k + len(value)])
    return value


class Items:
    """Benchmark items ready for the search.

    A stretch that is similar to ``least`` has at least that share of an item's shingles. So of any
    choice of more than the other shingles it has one, wherever the edits are; the choice is those
    that the fewest items have. ``anchors`` has their fingerprints by window size.
    """

    def __init__(self, items: list[tuple[int, str]], least: float):
        data, borders = column_bytes(pa.array([text for _, text in items], pa.large_string()))
        hashes, splits, _ = word_hashes(data, borders, PLAIN)
        self.ids = [item for item, _ in items]
        self.lengths = np.maximum(np.diff(splits) - WORDS + 1, np.minimum(np.diff(splits), 1))
        self.shingles: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.anchors: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in range(1, WORDS + 1):
            mine = np.flatnonzero(np.diff(splits) >= size if size == WORDS else np.diff(splits) == size)
            if not len(mine):
                continue
            values, prints = shingle_values(hashes, size), window_prints(hashes, size)
            at = np.concatenate([np.arange(splits[i], splits[i] + self.lengths[i]) for i in mine])
            _, which, seen = np.unique(values[at], return_inverse=True, return_counts=True)
            often = np.zeros(len(values), np.int64)
            often[at] = seen[which]
            chosen, owner = [], []
            for i in mine.tolist():
                lo, n = splits[i], int(self.lengths[i])
                self.shingles[i] = np.unique(values[lo:lo + n], return_counts=True)
                rare = np.argsort(often[lo:lo + n], kind="stable")[:n - max(1, math.ceil(least * n - 1e-9)) + 1]
                chosen.append(np.unique(prints[lo + rare]))
                owner.append(np.full(len(chosen[-1]), i))
            chosen, owner = np.concatenate(chosen), np.concatenate(owner)
            order = np.argsort(chosen, kind="stable")
            table = np.zeros(int(LOW_BITS) + 1, bool)
            table[chosen & LOW_BITS] = True
            self.anchors[size] = (chosen[order], owner[order], table)


def similarities(values: np.ndarray, shingles: tuple[np.ndarray, np.ndarray], length: int) -> np.ndarray:
    """Weighted Jaccard similarity of an item to the ``length`` shingles from each of ``values`` on, or to the rest.

    An occurrence counts for the stretches that hold it and fewer earlier ones than the item has.
    """
    known, times = shingles
    which = np.minimum(np.searchsorted(known, values), len(known) - 1)
    at = np.flatnonzero(known[which] == values)
    at = at[np.argsort(which[at], kind="stable")]
    which = which[at]
    back = np.arange(len(at)) - times[which]
    earlier = np.maximum(back, 0)
    full = np.where((back >= 0) & (which[earlier] == which), at[earlier], -1)
    change = np.bincount(np.maximum(full, at - length) + 1, minlength=len(values) + 1)
    both = np.cumsum(change - np.bincount(at + 1, minlength=len(values) + 1))[:-1]
    return both / (length + np.minimum(length, len(values) - np.arange(len(values))) - both)


def search(items: Items, hashes: np.ndarray, splits: np.ndarray, least: float) -> dict[tuple[int, int], tuple[float, int]]:
    """Best (similarity, first word) of every (row, item) that reaches ``least``; of equals the first."""
    row = np.repeat(np.arange(len(splits) - 1), np.diff(splits))
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for size, (prints, owner, table) in items.anchors.items():
        if size > len(hashes):
            continue
        found = window_prints(hashes, size)
        at = np.flatnonzero(table[found & LOW_BITS] & (row[:len(found)] == row[size - 1:]))
        lo, hi = np.searchsorted(prints, found[at], "left"), np.searchsorted(prints, found[at], "right")
        n = hi - lo
        if not n.any():
            continue
        item = owner[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]
        at = np.repeat(at, n)
        order = np.lexsort((at, item))
        at, item = at[order], item[order]
        # Anchors of one item that no stretch can share are looked at apart.
        new = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (row[at[1:]] != row[at[:-1]]) | (np.diff(at) >= items.lengths[item[1:]])]))
        values = shingle_values(hashes, size)
        for i, first, last in zip(item[new].tolist(), at[new].tolist(), at[np.append(new[1:], len(at)) - 1].tolist()):
            r, length = int(row[first]), int(items.lengths[i])
            start = max(first - length + 1, int(splits[r]))
            stop = min(last + length, int(splits[r + 1]) - size + 1)
            scores = similarities(values[start:stop], items.shingles[i], length)[:last - start + 1]
            top = int(np.argmax(scores))
            if scores[top] >= least and scores[top] > best.get((r, i), (0, 0))[0]:
                best[r, i] = (float(scores[top]), start + top - int(splits[r]))
    return best


def _matches(found_items: list[tuple[int, str]], least: float):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]))

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = Items(found_items, least)
        for column in columns:
            data, borders = column_bytes(column)
            out: list[list[dict]] = [[] for _ in range(len(column))]
            for lo, hi in row_groups(borders, BLOCK_BYTES):
                hashes, splits, _ = word_hashes(data[borders[lo]:borders[hi]], borders[lo:hi + 1] - borders[lo], PLAIN)
                for (r, i), (score, at) in sorted(search(items, hashes, splits, least).items()):
                    out[lo + r].append({"item_id": items.ids[i], "first_word": at, "similarity": score})
            yield pa.array(out, kind)
    return once(F.arrow_udf(run, "array<struct<item_id: long, first_word: long, similarity: double>>"))


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            least: float = 0.8) -> DataFrame:
    """All rows of ``docs`` with ``leaks``: the benchmark items (item_id, text) that the text holds.

    A text holds an item if a stretch of as many words has the same five-word shingles, weighted by
    their counts, to a similarity of ``least`` or more; case and ASCII punctuation don't count. At a
    text's end the stretch may be shorter. Every item's best stretch is given. Every window of five words
    gets a SimHash, and all stretches around one that equals an item's are compared exactly, so none
    is missed, wherever it was edited.

    The benchmark is searched for in parts of 4 MB of text, each in one pass over the corpus, so it may
    have any size. Null and empty texts, and items without words, match nothing; equal items are found
    each under their own id; an existing column ``leaks`` is replaced.
    """
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PASS_BYTES + 1
    found = docs.withColumn("leaks", F.expr("cast(array() as array<struct<item_id: long, first_word: long, similarity: double>>)"))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        match = _matches([tuple(r) for r in rows], least)
        found = found.withColumn("leaks", F.concat("leaks", match(F.col(f"`{text_col}`").cast("string"))))
    return found

"""Near-copies of sentences and lines across documents, grouped, so that all but one can go."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import components, written
from tidemark.llm.near_duplicates import similar_links
from tidemark.llm.words import IS_SPACE, PLAIN, column_bytes, mix, row_groups, shingles, word_hashes
from tidemark.session import ship_package

WORDS = 5
#: Bands of one MinHash each: at a similarity of 0.8 all but 0.2 % of the pairs share one.
BANDS = 4
NO_KEY = np.iinfo(np.uint64).max
#: Tell whole sentences, short ones with the words after them and short ones with those before them apart.
SIDES = np.array([0, 0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)


def unspaced(data: np.ndarray) -> np.ndarray:
    """First bytes of three-byte characters of scripts without spaces (Chinese, Japanese, Thai, Lao, Burmese, Khmer)."""
    second = np.append(data[1:], 0)
    return np.flatnonzero((data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
                          | (data == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F]) | (data == 0xEF) & np.isin(second, [0xBC, 0xBD]))


def paragraphs(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes, the rows' first words, and each sentence's first word (and the end), row, and first and last byte."""
    alone = unspaced(data)
    hashes, _, starts = word_hashes(data, np.unique(np.concatenate([borders, alone, alone + 3])) if len(alone) else borders, PLAIN)
    splits = np.searchsorted(starts, borders)
    space = np.append(IS_SPACE[data], True)
    stops = np.isin(data, np.frombuffer(b".!?", np.uint8)) & space[1:] | (data == 10)
    for stop in ("\u3002", "\uff01", "\uff1f"):
        code = np.frombuffer(stop.encode(), np.uint8)
        stops[alone[(data[alone] == code[0]) & (data[alone + 1] == code[1]) & (data[alone + 2] == code[2])] + 2] = True
    row = np.repeat(np.arange(len(splits) - 1), np.diff(splits))
    before = np.concatenate([[0], np.cumsum(stops)])[starts]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (before[1:] != before[:-1])])) if len(row) else row
    ends = np.append(starts[new[1:]], len(data))
    return hashes, splits, np.append(new, len(hashes)), row[new], starts[new], np.minimum(ends, borders[row[new] + 1])


def _found(batches: Iterator[pa.RecordBatch], least_words: int, percent: int):
    """Ids, shingles and their borders, content hash, row, start and size of what is compared, and how many have near-copies.

    A short sentence is compared with the words after it, and again with those before it, that make it
    ``least_words`` long; so it counts as repeated only inside a repeated passage of that length. These come last. They have so few
    shingles that one other can take them below ``percent``; then only equal ones are linked, without bands.
    """
    most = max(least_words - WORDS + 1, 1)
    equal_only = 100 * (most - 1) < percent * most
    for batch in batches:
        data, borders = column_bytes(batch.column(1))
        for lo, hi in row_groups(borders):
            hashes, splits, first, row, start, end = paragraphs(data[borders[lo]:borders[hi]], borders[lo:hi + 1] - borders[lo])
            n = np.diff(first)
            whole, short = np.flatnonzero(n >= least_words), np.flatnonzero(n < least_words)
            after = short[first[short] + least_words <= splits[row[short] + 1]]
            before = short[first[short + 1] - least_words >= splits[row[short]]]
            which = np.concatenate([whole, after, before])
            from_word = np.concatenate([first[whole], first[after], first[before + 1] - least_words])
            n = np.maximum(n[which], least_words)
            words = hashes[np.repeat(from_word - np.cumsum(n) + n, n) + np.arange(n.sum())]
            elements, cuts = shingles(words, np.concatenate([[0], np.cumsum(n)]), WORDS)
            # Sentences at either end of the same words are different ones.
            elements = elements ^ np.repeat(np.repeat(SIDES, [len(whole), len(after), len(before)]), np.diff(cuts))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements), dtype=np.uint64)])
            content = mix(sums[cuts[1:]] - sums[cuts[:-1]])
            row, start, size = row[which], start[which], (end - start)[which]
            yield batch.column(0)[lo:hi], elements, cuts, content, row, start - (borders[lo:hi] - borders[lo])[row], size, len(whole) if equal_only else len(which)


def _paragraph_rows(least_words: int, percent: int):
    def run(batches):
        for ids, elements, splits, content, row, start, size, near in _found(batches, least_words, percent):
            keys = np.stack([np.minimum.reduceat(np.append(mix(elements[:splits[near]] * np.uint64(2 * k + 3)), NO_KEY), splits[:near]) for k in range(BANDS)], 1)
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            yield pa.record_batch({
                "doc": ids.take(pa.array(row)), "start": start, "size": size, "id": content.view(np.int64),
                "n_shingles": np.diff(splits), "keys": pa.ListArray.from_arrays(
                    pa.array(np.minimum(np.arange(len(splits)) * BANDS, keys.size), pa.int32()), pa.array(keys.ravel().view(np.int64)))})
    return run


def _paragraph_sets(least_words: int, percent: int):
    def run(batches):
        for _, elements, splits, content, *_, near in _found(batches, least_words, percent):
            _, one = np.unique(content[:near], return_index=True)
            n = np.diff(splits)[one]
            at = np.repeat(splits[one] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield pa.record_batch({"id": content[one].view(np.int64), "shingles": pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(elements[at].view(np.int64)))})
    return run


def repeated_paragraphs(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_words: int = 8, percent: int = 80) -> DataFrame:
    """Every paragraph that has a near-copy elsewhere, with its group and whether it stays.

    A paragraph is a sentence or a line, whichever ends first; so a passage pasted into the middle of a
    line is found as well. One of fewer than ``least_words`` words is compared with the words after it that
    make up the number, and with those before it; it can be in a group for either, and may go if one
    of its rows isn't kept. In scripts without spaces every character counts as a word. Two are linked when their sets of
    five-word shingles have a Jaccard similarity of ``percent`` or more; case and ASCII punctuation
    don't count. Groups are the links' components, and the first paragraph by id and place stays.

    Returns (id_col, start, size, group_id, kept), start and size in bytes of the UTF-8 text. Null,
    empty and shorter texts have no paragraphs. Rows with equal or null ids are documents of their own,
    but of equal paragraphs at one id and place all stay or go. Paragraphs are known by 64-bit hashes of
    their shingles; two different ones with the same hash would join their groups.
    """
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows = written(spark, texts.mapInArrow(_paragraph_rows(least_words, percent), "doc long, start long, size long, id long, n_shingles long, keys array<long>"), "paragraphs")
    keys = [F.min(F.get("keys", F.lit(k))).alias(f"key{k}") for k in range(BANDS)]
    different = written(spark, rows.groupBy("id").agg(F.count("*").alias("seen"), F.min("n_shingles").alias("n_shingles"), *keys), "paragraphs")
    copies = different.filter("seen > 1").select("id")
    banded = different.filter("key0 is not null").select("id", "n_shingles", F.explode(F.array(*[f"key{k}" for k in range(BANDS)])).alias("key"))

    def sets_of(ids: DataFrame) -> DataFrame:
        sets = texts.mapInArrow(_paragraph_sets(least_words, percent), "id long, shingles array<long>")
        return sets.join(ids, "id", "left_semi").dropDuplicates(["id"])

    found = components(spark, similar_links(spark, banded, sets_of, percent)).toDF("id", "group_id")
    groups = written(spark, found.union(found.select("group_id", "group_id")).union(copies.select("id", "id").join(
        found.select("id"), "id", "left_anti").selectExpr("id", "id as group_id")).distinct(), "paragraphs")
    members = written(spark, rows.drop("keys", "n_shingles").join(groups, "id"), "paragraphs")
    first = written(spark, members.groupBy("group_id").agg(F.min(F.struct("doc", "start")).alias("first")), "paragraphs")
    return members.join(first, "group_id").select(
        F.col("doc").alias(id_col), "start", "size", "group_id", F.expr("struct(doc, start) <=> first").alias("kept"))

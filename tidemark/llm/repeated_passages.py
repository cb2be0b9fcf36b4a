"""Removal of passages that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes is filed under one anchor, the 32-byte piece in it whose hash is
least; equal strings have equal anchors at the same place, so they meet. Strings with the same anchor
follow each other and travel as one run. Runs whose anchor is unique in the corpus are done at once,
runs with equal contents are repeats as a whole, and only the others, mostly the edges of shared
passages, are compared: a suffix sort on both sides of the anchor tells which of their strings match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import once, written
from tidemark.llm.suffixes import Suffixes
from tidemark.llm.words import BLOCK, column_bytes, mix, powers, prefix_hashes
from tidemark.session import ship_package

ANCHOR = 32
#: Different runs around one anchor that are sorted in one task; more are matched by fingerprints.
SORTED_RUNS = 20_000
KEY = ["k1", "k2"]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours, from minima over powers of two."""
    span, out = 1, values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: first start, number, anchor's place and hash, content hash."""
    prefix, down = prefix_hashes(data), powers(len(data) + 1)[1]
    pieces = mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * down[:len(data) - ANCHOR + 1])
    places = np.arange(len(pieces), dtype=np.uint64)
    least = _window_minima((pieces & ~np.uint64(0xFFFFFF)) | places, length - ANCHOR + 1)
    anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(first, len(anchor)))
    anchor = anchor[first]
    end = first + count - 1 + length
    content = mix(mix((prefix[end] - prefix[first]) * down[first]) + (count * 256 + anchor - first).astype(np.uint64))
    return first, count, anchor - first, pieces[anchor], content


def _runs(length: int):
    schema = pa.schema([("k1", pa.int64()), ("k2", pa.int32()), ("start", pa.int64()), ("n", pa.int32()),
                        ("shift", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = column_bytes(batch.column(2))
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            found, size = [], 0
            for row in np.flatnonzero(np.diff(borders) >= length):
                for at in range(borders[row], borders[row + 1] - length + 1, BLOCK):
                    part = anchored_runs(data[at:min(at + BLOCK + length - 1, borders[row + 1])], length)
                    found.append([np.full(len(part[0]), k[row]) for k in keys] + [part[0] + at - borders[row], *part[1:]])
                    size += len(part[0])
                if size > 200_000:
                    yield _batch(found, schema)
                    found, size = [], 0
            if found:
                yield _batch(found, schema)
    return run


def _batch(parts: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)]
    return pa.record_batch([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(f.type)
                            for c, f in zip(columns, schema)], schema=schema)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables that never part an anchor's rows; they arrive sorted by anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < SORTED_RUNS:
            continue
        table = pa.Table.from_batches(held)
        anchors = table["anchor"].to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def repeated_starts(anchor: np.ndarray, data: np.ndarray, borders: np.ndarray, n: np.ndarray, shift: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """(run, offset) of every string that another run around the same anchor holds too.

    The texts right of the anchor, and those left of it read backwards, are each sorted. A string that
    starts ``o`` bytes before the anchor equals another one if both are in one class of texts that
    agree for ``length - o`` bytes on the right, and in one that agree for ``o`` bytes on the left.
    """
    groups = np.append(np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])), len(anchor))
    right = Suffixes(data, borders[:-1] + shift, borders[1:]).sort(groups)
    left = Suffixes(data[::-1].copy(), len(data) - borders[:-1] - shift, len(data) - borders[:-1]).sort(groups)
    runs, offsets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    classes = np.empty((2, len(anchor)), np.int64)
    for o in range(int((shift - n + 1).min(initial=0)), int(shift.max(initial=-1)) + 1):
        for side, (order, shared), need in ((0, right, length - o), (1, left, o)):
            classes[side, order] = np.cumsum(shared < need)
        has = np.flatnonzero((o <= shift) & (o > shift - n))
        _, which, counts = np.unique(classes[0, has] * (len(anchor) + 1) + classes[1, has], return_inverse=True, return_counts=True)
        hit = has[counts[which] > 1]
        runs.append(hit)
        offsets.append(np.full(len(hit), o))
    return np.concatenate(runs), np.concatenate(offsets)


def _match_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            n, shift, start = (table[c].to_numpy().astype(np.int64) for c in ("n", "shift", "start"))
            data, borders = column_bytes(pa.concat_arrays(table["bytes"].chunks).cast(pa.large_binary()).view(pa.large_string()))
            which, offset = repeated_starts(table["anchor"].to_numpy(), data, borders, n, shift, length)
            at = start[which] + shift[which] - offset
            order = np.lexsort((at, which))
            which, at = which[order], at[order]
            new = np.flatnonzero(np.concatenate([[True], (which[1:] != which[:-1]) | (at[1:] != at[:-1] + 1)])) if len(at) else at
            last = np.append(new[1:], len(at)) - 1
            yield pa.record_batch({"k1": table["k1"].to_numpy()[which[new]], "k2": table["k2"].to_numpy()[which[new]],
                                   "start": at[new], "stop": at[last] + length})
    return run


def _string_prints(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["bytes"], np.uint8)
                prefix, down = prefix_hashes(data), powers(len(data) + 1)[1]
                at = np.arange(row["n"])
                value = (prefix[at + length] - prefix[at]) * down[at]
                yield pa.record_batch({
                    "anchor": np.full(len(at), row["anchor"]), "shift": (row["shift"] - at).astype(np.int32), "print": mix(value).view(np.int64),
                    "k1": np.full(len(at), row["k1"]), "k2": np.full(len(at), row["k2"], np.int32), "start": row["start"] + at})
    return run


def _strip(length: int):
    """A column function of (text, spans): counts and the text's bytes outside the spans."""
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, spans in columns:
            data, borders = column_bytes(text)
            out = []
            for lo, hi, cut in zip(borders[:-1], borders[1:], spans.to_pylist()):
                kept, at, removed, parts = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in cut or ()):
                    if start > at or not parts:
                        kept.append(data[lo + at:lo + start].tobytes())
                        parts += 1
                        at = start
                    removed += max(0, stop - at)
                    at = max(at, stop)
                kept.append(data[lo + at:hi].tobytes())
                out.append({"n_bytes": hi - lo, "n_removed": removed, "n_spans": parts, "kept": b"".join(kept)})
            yield pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))
    return once(F.arrow_udf(run, "n_bytes long, n_removed long, n_spans long, kept binary"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """All rows of ``docs`` and a struct ``stripped`` (n_bytes, n_removed, n_spans, kept).

    Every byte of a text's UTF-8 form that lies in a string of ``length`` bytes which also starts
    elsewhere, in any row or at another place of the same one, is removed; ``kept`` is what remains
    and n_spans counts the maximal removed runs. All strings are judged on the input, so all copies of
    a passage go. A null text counts as empty, texts shorter than ``length`` keep everything, rows with
    equal texts remove each other, and an existing column ``stripped`` is replaced.
    """
    ship_package(spark)
    docs = docs.drop("stripped")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    keys = {"k1": F.xxhash64(text), "k2": F.hash(text)}
    runs = docs.select(*(v.alias(k) for k, v in keys.items()), text.alias("t")).filter(f"octet_length(t) >= {length}").mapInArrow(
        _runs(length), "k1 long, k2 int, start long, n int, shift int, anchor long, content long")
    shared = written(spark, runs.groupBy("anchor").agg(F.count("*").alias("seen")).filter("seen > 1").select("anchor"), "passages")
    runs = written(spark, runs.join(shared, "anchor"), "passages")

    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("seen"), F.min(F.struct(*KEY, "start", "n", "shift")).alias("one"))
    contents = written(spark, contents, "passages")
    whole = runs.join(contents.filter("seen > 1").select("anchor", "content"), ["anchor", "content"]).select(
        *KEY, "start", F.expr(f"start + n - 1 + {length}").alias("stop"))
    open_anchors = written(spark, contents.groupBy("anchor").agg(F.count("*").alias("different"), F.min("seen").alias("least")).filter(
        "different > 1 and least = 1").select("anchor", "different"), "passages")
    wanted = contents.join(open_anchors, "anchor").select("anchor", "different", "one.*").groupBy(*KEY).agg(
        F.collect_list(F.struct("anchor", "different", "start", "n", "shift")).alias("wanted"))

    texts = docs.select(*(v.alias(k) for k, v in keys.items()), text.alias("t"))
    cut = f"""inline(transform(wanted, w -> named_struct(
        'anchor', w.anchor, 'different', w.different, 'start', w.start, 'n', w.n, 'shift', w.shift,
        'bytes', substring(cast(t as binary), cast(w.start + 1 as int), w.n - 1 + {length}))))"""
    pieces = written(spark, wanted.join(texts, KEY).selectExpr(*KEY, cut).dropDuplicates([*KEY, "start"]), "passages")
    span = "k1 long, k2 int, start long, stop long"
    sorted_runs = pieces.filter(f"different <= {SORTED_RUNS}").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match_runs(length), span)
    prints = pieces.filter(f"different > {SORTED_RUNS}").mapInArrow(
        _string_prints(length), "anchor long, shift int, print long, k1 long, k2 int, start long")
    same = ["anchor", "shift", "print"]
    crowded = prints.join(prints.groupBy(*same).agg(F.count("*").alias("seen")).filter("seen > 1"), same).select(
        *KEY, "start", F.expr(f"start + {length}").alias("stop"))
    spans = whole.union(sorted_runs).union(crowded).distinct().groupBy(*KEY).agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    marked = docs.withColumns({f"_{k}": v for k, v in keys.items()}).join(
        spans.toDF("_k1", "_k2", "_spans"), ["_k1", "_k2"], "left")
    return marked.withColumn("stripped", _strip(length)(text, F.col("_spans"))).select(*[f"`{c}`" for c in docs.columns], "stripped")

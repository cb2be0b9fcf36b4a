"""Integer vectors, and stated queries scored against all rows in blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, other columns and ``vector`` with every component x, as a double, made floor(scale * x).

    Rows whose id or vector is null, or whose vector holds a null or non-finite component, are left out. Of
    rows with one id, the least stays. Shorter vectors count as filled up with zeros (see ``matrix``).
    """
    others = [c for c in rows.columns if c not in ("id", "vector")]
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return (rows.filter(f"id is not null and vector is not null and {finite}")
            .withColumn("vector", F.expr(f"transform(vector, x -> floor({scale} * double(x)))"))
            .groupBy("id").agg(F.min(F.struct(*others, "vector")).alias("row")).select("id", "row.*"))


def block_of(count: int, size: int) -> Column:
    """A row's block, by its id: ``count`` rows fall into blocks of about ``size``."""
    return F.expr(f"cast(pmod(xxhash64(id, 'block'), {blocks(count, size)}) as int)")


def blocks(count: int, size: int) -> int:
    return max(1, -(-count // size))


def copies(column: str, count: int) -> Column:
    """One copy of the row for each of ``count`` blocks of the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(column)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a column as rows of a matrix, filled up with zeros."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    values, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def first_by_score(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores in order, ties by smaller id."""
    among = np.arange(len(scores))
    if len(scores) > 4 * count:
        among = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return among[np.lexsort((ids[among], -scores[among]))[:count]]

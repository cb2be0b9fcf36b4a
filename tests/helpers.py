"""Builders of small source-shaped DataFrames for unit tests."""

from __future__ import annotations

import datetime as dt

from tidemark.schemas import SOURCE_SCHEMAS


def rows_of(spark, table: str, rows: list[dict]):
    """A DataFrame with the source table's schema; unspecified columns are NULL."""
    schema = SOURCE_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)

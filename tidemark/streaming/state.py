"""Stream state of many keys in one value.

A call of Python for every key costs far more than the key's own work. Streams therefore deal their keys into
groups by a hash and treat a group's rows as whole columns. The state of a group is one compressed Arrow table.
"""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A checkpoint holds its keys in this many groups, so another number needs a new checkpoint.
GROUPS = 512
STATE_SCHEMA = T.StructType([T.StructField("rows", T.BinaryType())])


def group_of(key: str) -> Column:
    """The group of a key."""
    return F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("group")


def packed(rows: pd.DataFrame) -> bytes:
    out = io.BytesIO()
    rows.reset_index(drop=True).to_feather(out, compression="zstd")
    return out.getvalue()


def unpacked(state: bytes) -> pd.DataFrame:
    return pd.read_feather(io.BytesIO(state))

"""Time literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, the same whatever time zone the driver's machine is in."""
    return F.expr(f"timestamp_ntz'{value.isoformat(sep=' ')}'")

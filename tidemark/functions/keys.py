"""Hashed keys: surrogate keys of the star schema and reproducible hash-based draws."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a surrogate key, so NULL and '' hash differently.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def md5_hex(*parts: Column | str, sep: str = "-") -> Column:
    """MD5 digest (32 lower-case hex characters) of the parts joined by ``sep``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(sep, *cols))


def surrogate_key(*parts: Column | str) -> Column:
    """Star-schema surrogate key: MD5 of the parts as text joined by '-', NULL parts marked.

    ``concat_ws`` alone would skip NULL parts, so each part is replaced by a marker first.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]))


HASH_DIGITS = 15
HASH_SCALE = 16 ** HASH_DIGITS


def hash_prefix(seed: str, key: Column | str) -> Column:
    """First 15 hex digits of md5(seed '-' key) as a 60-bit integer (uniform in [0, 16^15))."""
    digest = md5_hex(F.lit(seed), key)
    return F.conv(F.substring(digest, 1, HASH_DIGITS), 16, 10).cast("decimal(20,0)")

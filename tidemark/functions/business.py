"""Business rules as column expressions: ages, tiers, segments and utilisation.

Each rule takes column names and is written as one Spark SQL expression, so building it is a
single call into the JVM and it compiles into the surrounding whole-stage code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name}`"


def _date_sql(d: dt.date | str) -> str:
    day = d if isinstance(d, dt.date) else dt.date.fromisoformat(d)
    return f"DATE'{day.isoformat()}'"


def age_years_sql(birth: str, as_of: dt.date | str) -> str:
    """SQL for whole years from ``birth`` to ``as_of``; a year counts once its anniversary is
    reached, so 2004-02-29 is 18 on 2023-02-28."""
    b, a = _q(birth), _date_sql(as_of)
    return (f"(year({a}) - year({b}) - CASE WHEN month({a}) < month({b}) "
            f"OR (month({a}) = month({b}) AND day({a}) < day({b})) THEN 1 ELSE 0 END)")


def age_in_years(birth: str, as_of: dt.date | str) -> Column:
    """Whole years from ``birth`` to ``as_of``."""
    return F.expr(age_years_sql(birth, as_of))


def age_group(birth: str, as_of: dt.date | str) -> Column:
    """Age band at ``as_of``: 18-25, 26-35, 36-50 (inclusive), else '50+' (minors and NULL too)."""
    age = age_years_sql(birth, as_of)
    return F.expr(f"CASE WHEN {age} BETWEEN 18 AND 25 THEN '18-25' WHEN {age} BETWEEN 26 AND 35 THEN '26-35' "
                  f"WHEN {age} BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END")


def plan_tier(fee: str) -> Column:
    """Fee tier: below 15 Basic, below 35 Standard, otherwise (NULL included) Premium."""
    f = _q(fee)
    return F.expr(f"CASE WHEN {f} < 15 THEN 'Basic' WHEN {f} < 35 THEN 'Standard' ELSE 'Premium' END")


def _tier_segment_sql(tier: str) -> str:
    t = _q(tier)
    return f"CASE WHEN {t} = 'Premium' THEN 'High Value' WHEN {t} = 'Standard' THEN 'Medium Value' ELSE 'Low Value' END"


def tier_segment(tier: str) -> Column:
    """Value segment from the plan tier alone."""
    return F.expr(_tier_segment_sql(tier))


def customer_segment(status: str, tier: str) -> Column:
    """Segment of a customer state: churned customers first, then by plan tier."""
    return F.expr(f"CASE WHEN {_q(status)} = 'churned' THEN 'Churned' ELSE {_tier_segment_sql(tier)} END")


def floor_zero(c: str, dtype: str) -> Column:
    """Larger of the value and 0, NULL becoming 0 (``greatest`` skips NULL), in its declared type."""
    return F.expr(f"CAST(greatest({_q(c)}, 0) AS {dtype})")


def utilization_pct(used_gb: str, limit_gb: str, weeks_per_month: int = 4) -> Column:
    """A week's data use as a percentage of a ``weeks_per_month`` share of the monthly limit.

    ``used / (limit / weeks) * 100`` rounded half up to 2 decimals when the limit is positive,
    else 0; values above 100 are kept. Computed exactly in integers: data has 3 decimals and
    limits 2, so the percentage in hundredths is ``used_thousandths * weeks * 1000 /
    limit_hundredths``, rounded half away from zero with an exact integer division.
    """
    used, limit = _q(used_gb), _q(limit_gb)
    used_th = f"CAST({used} * 1000 AS BIGINT)"
    limit_h = f"CAST({limit} * 100 AS BIGINT)"
    hundredths = (f"((2 * abs({used_th}) * {weeks_per_month * 1000} + {limit_h}) div (2 * {limit_h})) "
                  f"* CAST(signum({used_th}) AS BIGINT)")
    return F.expr(f"CASE WHEN {limit} > 0 THEN CAST(CAST({hundredths} AS DECIMAL(20,0)) / 100 AS DECIMAL(14,2)) "
                  f"ELSE CAST(0 AS DECIMAL(14,2)) END")

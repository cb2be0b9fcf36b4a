"""Every job with a reference query returns exactly the rows the reference SQL states."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for
from tidemark.plans import (
     insight_jobs, reference_sql as R,
     tables,
)


def test_signal_strength_equals_counted_pairs(spark):
    """The area under the curve of one feature, against a count over all pairs."""
    folder = data_dir("sf0.01")
    got = insight_jobs.churn_signal_strength(spark, folder)
    assert got.count() == 21
    assert_same_rows(got.filter("feature = 'tickets_30d'").drop("strength"), duck_for(folder).sql(R.CHURN_SIGNAL_STRENGTH_SQL).fetchall())

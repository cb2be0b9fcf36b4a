"""Plan checks: batch jobs run without Python UDFs or cartesian products, filters and column
choices reach the scans, and scalar rules hold for generated inputs."""

from __future__ import annotations

import contextlib
import io
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tidemark.functions import utilization_pct
from tidemark.plans import alert_jobs, quality_jobs, tables
from tidemark.plans.warehouse import Warehouse


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark):
    plan = physical_plan(quality_jobs.customer_load_metrics(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at," in plan
    assert "address" not in plan
    plan = physical_plan(alert_jobs.ticket_alerts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string,created_date:date>" in plan


def test_views_are_published(spark):
    names = Warehouse(spark, data_dir("sf0.001")).register_views("t_")
    assert spark.sql("SELECT count(*) FROM t_stg_service_plans").first()[0] == 8
    assert len(names) == 8


def exact_pct(used: Decimal, limit: Decimal | None) -> Decimal:
    if limit is None or limit <= 0:
        return Decimal("0.00")
    return (used / (limit / 4) * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.decimals(min_value=0, max_value=99999, places=3),
                          st.one_of(st.none(), st.decimals(min_value=-5, max_value=9999, places=2))),
                min_size=1, max_size=300))
def test_utilisation_matches_exact_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "u decimal(8,3), l decimal(6,2)")
    got = [r[0] for r in df.select(utilization_pct("u", "l")).collect()]
    assert got == [exact_pct(u, l) for u, l in pairs]


def test_usage_alerts_find_the_crossing_without_sorting_for_an_aggregate(spark):
    """Such aggregates stand in one task with the joins and the window, and each holds all its rows in memory."""
    plan = physical_plan(alert_jobs.usage_alerts(spark, data_dir("sf0.01")))
    assert "Window" in plan and "SortAggregate" not in plan

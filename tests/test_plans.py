"""Physical plans: pruned and pushed-down scans, no row-at-a-time Python, no Cartesian products,
no single-partition windows over order rows, aggregation before joins."""

from __future__ import annotations

import pytest

from shipsight.operators import routes
from shipsight.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "route_optimization_candidates",
    "high_delay_routes",
    "order_delay_rank",
    "warehouse_delay_ranks",
    "region_delay",
    "kpi_dashboard",
    "route_checkpoint_delays",
    "last_checkpoint",
    "delay_reason_share",
    "agent_rank_by_route",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_slow_operators(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.late_orders_by_route(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan[scan.index("ReadSchema:"):]
    assert "order_value" not in read_schema and "status" not in read_schema


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.repeatedly_delayed_orders(spark, sf001))
    assert "PushedFilters: [IsNotNull(delay_minutes), GreaterThan(delay_minutes,0)]" in plan


def test_orders_are_aggregated_before_meeting_routes(spark, sf001):
    orders, dim = jobs._orders(spark, sf001), jobs._route_dim(spark, sf001)
    df = routes.route_optimization_candidates(orders, dim)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join LeftOuter")
    below = optimized[join_at:]
    assert "Aggregate [route_id" in below  # the order side is grouped by route below the join


def test_ranking_window_sees_counts_not_orders(spark, sf001):
    plan = _plan(jobs.order_delay_rank(spark, sf001))
    # The only window runs over per-(warehouse, delay) counts, which sit above an aggregate.
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:]


def test_only_distinct_reasons_are_normalised(spark, sf001):
    plan = _plan(jobs.delay_reason_counts(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate(keys=[delay_reason")

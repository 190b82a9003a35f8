"""Physical plans: built-in expressions only, no Cartesian products, filters at the scan."""

import pytest

from pricestar.plans import analytics, quality, series, specs, star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    star.fact_price, star.delivery_timeframe_counts, star.commodity_volatility, star.series_price_changes,
    series.series_returns, series.series_rolling_volatility, series.top_movers_by_month,
    quality.key_reuse_conflicts, quality.label_variant_groups, specs.spec_assessment_mismatch,
    specs.dim_series_versioned, analytics.commodity_hierarchy_rollup, analytics.approx_price_quantiles,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairs(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, node


def test_series_filter_reaches_scan(spark, small_dir):
    plan = physical(star.series_price_changes(spark, small_dir))
    assert "EqualTo(series_key,sr999000001)" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "factory" not in scan and "series_name" not in scan


def test_fact_windows_shuffle_the_wide_rows_by_block(spark, small_dir):
    plan = physical(star.fact_price(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("_blk" in line or "_w" in line for line in exchanges)
    assert "hashpartitioning(series_key" not in plan


def test_top_movers_limit_before_shuffle(spark, small_dir):
    plan = physical(series.top_movers_by_month(spark, small_dir))
    assert "WindowGroupLimit" in plan

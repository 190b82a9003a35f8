"""Per-series analytics against SQL statements of their results, and EWMA against its recursion."""

import os

import pytest

from pricestar.plans import series as jobs
from tests.oracle import assert_same

CASES = [
    ("series_returns", jobs.series_returns, jobs.SERIES_RETURNS_SQL),
    ("series_rolling_volatility", jobs.series_rolling_volatility, jobs.SERIES_ROLLING_VOLATILITY_SQL),
    ("series_gap_detection", jobs.series_gap_detection, jobs.SERIES_GAP_DETECTION_SQL),
    ("series_stale_runs", jobs.series_stale_runs, jobs.SERIES_STALE_RUNS_SQL),
    ("price_spike_outliers", jobs.price_spike_outliers, jobs.PRICE_SPIKE_OUTLIERS_SQL),
    ("series_price_asof", jobs.series_price_asof, jobs.SERIES_PRICE_ASOF_SQL),
    ("latest_price_per_series", jobs.latest_price_per_series, jobs.LATEST_PRICE_PER_SERIES_SQL),
    ("series_monthly_ohlc", jobs.series_monthly_ohlc, jobs.SERIES_MONTHLY_OHLC_SQL),
    ("top_movers_by_month", jobs.top_movers_by_month, jobs.TOP_MOVERS_BY_MONTH_SQL),
    ("series_coverage", jobs.series_coverage, jobs.SERIES_COVERAGE_SQL),
    ("price_knowledge_ranges", jobs.price_knowledge_ranges, jobs.PRICE_KNOWLEDGE_RANGES_SQL),
    ("commodity_price_index", jobs.commodity_price_index, jobs.COMMODITY_PRICE_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_series_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)


def test_ewma_matches_recursion(spark, small_dir):
    from tests.oracle import duck

    got = {(r["series_key"], r["created_for"]): r["ewma"] for r in jobs.ewma_smoothing(spark, small_dir, 0.3).collect()}
    days = duck(small_dir).execute("WITH " + jobs.DAY_PRICES_SQL + " SELECT series_key, created_for, mid FROM day "
                                   "ORDER BY series_key, created_for").fetchall()
    prev = {}
    assert len(got) == len(days)
    for s, d, mid in days:
        e = float(mid) if s not in prev else 0.3 * float(mid) + 0.7 * prev[s]
        prev[s] = e
        assert got[(s, d)] == pytest.approx(e, rel=1e-9)

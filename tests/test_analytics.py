"""Price analytics against SQL statements of their results; sketches within their error bounds."""

import math
import os

import pytest

from pricestar.plans import analytics as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("commodity_hierarchy_rollup", jobs.commodity_hierarchy_rollup, jobs.COMMODITY_HIERARCHY_ROLLUP_SQL),
    ("commodity_monthly_prices", jobs.commodity_monthly_prices, jobs.COMMODITY_MONTHLY_PRICES_SQL),
    ("commodity_location_prices", jobs.commodity_location_prices, jobs.COMMODITY_LOCATION_PRICES_SQL),
    ("transport_price_comparison", jobs.transport_price_comparison, jobs.TRANSPORT_PRICE_COMPARISON_SQL),
    ("trade_terms_price_comparison", jobs.trade_terms_price_comparison, jobs.TRADE_TERMS_PRICE_COMPARISON_SQL),
    ("location_currency_cube", jobs.location_currency_cube, jobs.LOCATION_CURRENCY_CUBE_SQL),
    ("commodity_month_pivot", jobs.commodity_month_pivot, jobs.COMMODITY_MONTH_PIVOT_SQL),
    ("spread_by_commodity", jobs.spread_by_commodity, jobs.SPREAD_BY_COMMODITY_SQL),
    ("desk_activity", jobs.desk_activity, jobs.DESK_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_analytics_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_approx_distinct_within_five_percent(spark, odd_dir):
    got = {r[0]: r[1] for r in jobs.approx_distinct_series_per_commodity(spark, odd_dir).collect()}
    exact = dict(duck(odd_dir).execute(
        "SELECT commodity_id, count(DISTINCT series_key) FROM price_assessments GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_price_quantiles_within_rank_bound(spark, odd_dir):
    rows = duck(odd_dir).execute(
        "SELECT commodity_id, currency_code, measure_unit, list(assessment_mid) FROM price_assessments "
        "WHERE assessment_mid IS NOT NULL GROUP BY ALL").fetchall()
    exact = {(a, b, c): vals for a, b, c, vals in rows}
    got = jobs.approx_price_quantiles(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        vals = exact[(r[0], r[1], r[2])]
        assert r["n"] == len(vals)
        for q, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert _rank_ok(vals, r[name], q), (r, name)


def test_release_latency_within_rank_bound(spark, odd_dir):
    rows = duck(odd_dir).execute(
        "SELECT originator, list(epoch_us(released_on) - epoch_us(CAST(created_for AS TIMESTAMP))) FROM price_assessments "
        "WHERE created_for IS NOT NULL AND released_on IS NOT NULL GROUP BY ALL").fetchall()
    exact = {a: [v / 3.6e9 for v in vals] for a, vals in rows}
    for r in jobs.approx_release_latency(spark, odd_dir).collect():
        vals = exact[r["originator"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50_hours"], 0.5) and _rank_ok(vals, r["p95_hours"], 0.95)


def test_top_series_holds_heavy_hitters(spark, odd_dir):
    con = duck(odd_dir)
    total = con.execute("SELECT count(*) FROM price_assessments").fetchall()[0][0]
    exact = dict(con.execute("SELECT series_key, count(*) FROM price_assessments WHERE series_key IS NOT NULL "
                             "GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_top_series(spark, odd_dir).collect()}
    assert len(got) == min(50, len(exact))
    assert {k for k, v in exact.items() if v > 0.02 * total} <= set(got)
    assert max((v for k, v in exact.items() if k not in got), default=0) <= min(exact[k] for k in got) + 0.002 * total
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * total

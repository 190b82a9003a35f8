"""Market jobs against SQL statements of their results or brute-force computations."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pricestar.operators import markets
from pricestar.plans import markets as jobs
from pricestar.plans.series import DAY_PRICES_SQL
from pricestar.plans.warehouse import Warehouse
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_differentials_match_sql(spark, folder):
    assert_same(jobs.benchmark_differentials(spark, folder), jobs.BENCHMARK_DIFFERENTIALS_SQL, folder)


def test_late_release_keeps_newer_benchmark(spark):
    at = dt.datetime
    rows = [  # made up for the test: the benchmark "b" releases an old date late
        ("k1", "b", dt.date(2024, 1, 5), at(2024, 1, 5, 9), Decimal(10)),
        ("k2", "b", dt.date(2024, 1, 2), at(2024, 1, 6, 9), Decimal(7)),
        ("k3", "b", dt.date(2024, 1, 8), at(2024, 1, 8, 9, 30), Decimal(12)),
        ("k4", "a", dt.date(2024, 1, 6), at(2024, 1, 6, 10), Decimal(11)),
        ("k5", "a", dt.date(2024, 1, 8), at(2024, 1, 8, 9, 30), Decimal(11)),
        ("k6", "c", dt.date(2024, 1, 1), at(2024, 1, 1, 9), Decimal(11)),
    ]
    staging = spark.createDataFrame(
        [(k, s, "cm", "USD", "t", d, r, m) for k, s, d, r, m in rows],
        "key string, series_key string, commodity_id string, currency_code string, measure_unit string, "
        "created_for date, released_on timestamp_ntz, assessment_mid decimal(18,5)")
    got = {r["key"]: (r["benchmark_mid"], r["differential"]) for r in markets.benchmark_differentials(staging).collect()}
    assert got == {"k4": (10, 1), "k5": (12, -1), "k6": (None, None)}


def test_risk_matches_sql(spark, folder):
    assert_same(jobs.commodity_trading_risk(spark, folder), jobs.COMMODITY_TRADING_RISK_SQL, folder)


# ------------------------------------------------------------- price ranges

def _prices(folder):
    found = defaultdict(list)
    for *market, month, mid in duck(folder).execute(
            "SELECT commodity_id, currency_code, measure_unit, year(created_for) * 12 + month(created_for) - 1, "
            "assessment_mid FROM price_assessments WHERE created_for IS NOT NULL AND assessment_mid IS NOT NULL").fetchall():
        found[tuple(market)].append((month, mid))
    return found


def _assert_band(row, mids):
    assert row["n"] == len(mids)
    mids = sorted(mids)
    for name, percent in (("p05", 5), ("p50", 50), ("p95", 95)):
        if not mids:
            assert row[name] is None
            continue
        wanted, slack = math.ceil(percent * len(mids) / 100), 0.01 * len(mids) + 1
        ranks = [i + 1 for i, m in enumerate(mids) if m == row[name]]
        assert ranks and ranks[0] <= wanted + slack and ranks[-1] >= wanted - slack


def test_trailing_bands_hold_their_ranks(spark, folder):
    got = {(r[0], r[1], r[2], r["month"]): r for r in
           jobs.trailing_price_bands(spark, folder, namespace="test_bands").collect()}
    expected = 0
    for market, prices in _prices(folder).items():
        months = [m for m, _ in prices]
        for month in range(min(months), max(months) + 1):
            row = got[*market, f"{month // 12:04d}-{month % 12 + 1:02d}"]
            _assert_band(row, [p for m, p in prices if month - 11 <= m <= month])
            expected += 1
    assert len(got) == expected


def test_summaries_answer_other_periods(spark, folder):
    jobs.trailing_price_bands(spark, folder, namespace="test_bands")
    stored = Warehouse(spark, "test_bands").table(jobs.SUMMARY_TABLE)
    got = {tuple(r[:3]): r for r in markets.price_bands(stored, "2020-03", "2022-07").collect()}
    want = {market: [p for m, p in prices if 2020 * 12 + 2 <= m <= 2022 * 12 + 6] for market, prices in _prices(folder).items()}
    want = {market: prices for market, prices in want.items() if prices}
    assert set(got) == set(want)
    for market, prices in want.items():
        _assert_band(got[market], prices)


def test_quiet_months_have_rows(spark):
    rows = [("cm", None, "t", dt.date(2020, 1, 7), Decimal("12345678.12345")), ("cm", None, "t", dt.date(2021, 6, 1), Decimal(2))]
    staging = spark.createDataFrame(rows, "commodity_id string, currency_code string, measure_unit string, "
                                          "created_for date, assessment_mid decimal(18,5)")
    got = {r["month"]: (r["n"], r["p50"]) for r in
           markets.trailing_price_bands(markets.monthly_summaries(staging), 3).collect()}
    assert len(got) == 18
    assert got["2020-03"] == (1, Decimal("12345678.12345")) and got["2020-04"] == (0, None) and got["2021-06"] == (1, 2)


# ------------------------------------------------------------- price levels

def _best_division(prices, shortest, share):
    """All divisions tried, in exact arithmetic."""
    prices = [Fraction(p) for p in prices]

    def spread(part):
        mean = sum(part) / len(part)
        return sum((p - mean) ** 2 for p in part)

    n, fee = len(prices), Fraction(share) * spread(prices)
    found = []
    for k in range(n // shortest):
        for breaks in combinations(range(shortest, n), k):
            starts = [0, *breaks, n]
            if all(b - a >= shortest for a, b in zip(starts, starts[1:])):
                cost = sum(spread(prices[a:b]) + fee for a, b in zip(starts, starts[1:]))
                found.append((cost, k, [0, *breaks]))
    return min(found)[2]


def test_levels_match_all_divisions():
    draw = np.random.default_rng(5)
    for _ in range(150):
        prices = draw.integers(1, 5, draw.integers(6, 14)).astype(float)
        want = _best_division(prices, 3, Fraction(1, 20))
        assert markets.level_starts(prices, 3, 0.05) == want
        assert markets.level_starts(prices * 7.3, 3, 0.05) == want
    assert markets.level_starts(np.full(100, 0.1)) == [0]
    assert markets.level_starts(np.array([1.0] * 20 + [2.0] * 19)) == [0]
    assert markets.level_starts(np.array([1.0] * 20 + [2.0] * 20)) == [0, 20]


def test_levels_cover_every_day_price(spark, folder):
    days = defaultdict(list)
    for key, date, mid in duck(folder).execute(
            "WITH " + DAY_PRICES_SQL + " SELECT series_key, created_for, mid FROM day ORDER BY 1, 2").fetchall():
        days[key].append((date, float(mid)))
    found = defaultdict(list)
    for r in jobs.series_price_levels(spark, folder).orderBy("series_key", "period").collect():
        found[r["series_key"]].append(r)
    assert set(found) == set(days)
    for key, levels in found.items():
        at = 0
        for number, level in enumerate(levels, 1):
            part = days[key][at:at + level["n_prices"]]
            assert (level["period"], level["from_date"], level["to_date"]) == (number, part[0][0], part[-1][0])
            assert level["mean_mid"] == pytest.approx(np.mean([p for _, p in part]))
            assert len(levels) == 1 or len(part) >= 20
            at += len(part)
        assert at == len(days[key])


# -------------------------------------------------------------------- leads

def _best_lags(folder):
    returns = defaultdict(dict)
    for c, date, r in duck(folder).execute("WITH " + DAY_PRICES_SQL + """
            SELECT commodity_id, created_for, avg(pct_change) FROM ret WHERE frequency = 'Daily'
            AND pct_change IS NOT NULL AND commodity_id IS NOT NULL GROUP BY 1, 2""").fetchall():
        returns[c][date] = r
    number = {d: i for i, d in enumerate(sorted({d for c in returns.values() for d in c}))}
    series = {c: {number[d]: r for d, r in own.items()} for c, own in returns.items()}
    want = {}
    for a, b in combinations(sorted(series), 2):
        for lag in range(-20, 21):
            shared = [t for t in series[a] if t + lag in series[b]]
            x, y = [series[a][t] for t in shared], [series[b][t + lag] for t in shared]
            if len(shared) >= 30 and min(x) < max(x) and min(y) < max(y):
                corr = float(np.corrcoef(x, y)[0, 1])
                rank = (round(abs(corr), 12), -abs(lag), lag)
                if (a, b) not in want or rank > want[a, b][0]:
                    want[a, b] = (rank, lag, corr, len(shared))
    return want


@pytest.mark.parametrize("block", [64, 3])
def test_leads_match_brute_force(spark, folder, monkeypatch, block):
    monkeypatch.setattr(markets, "LEAD_BLOCK", block)
    want = _best_lags(folder)
    rows = jobs.commodity_lead_lag(spark, folder).collect()
    got = {(r[0], r[1]): r for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    for pair, (_, lag, corr, n) in want.items():
        assert (got[pair]["lag"], got[pair]["n_pairs"]) == (lag, n)
        assert got[pair]["corr"] == pytest.approx(corr, abs=1e-9)


def test_leader_is_found():
    draw = np.random.default_rng(1)
    leader = draw.normal(size=200)
    follower = np.concatenate([draw.normal(size=4), leader[:-4]])
    both = np.array([leader, follower])
    assert markets.lagged_correlations(both, 4, 30)[0][0, 1] == pytest.approx(1.0)
    assert markets.lagged_correlations(both, -4, 30)[0][1, 0] == pytest.approx(1.0)
    assert np.isnan(markets.lagged_correlations(np.array([leader, np.full(200, 0.1)]), 0, 30)[0][0, 1])

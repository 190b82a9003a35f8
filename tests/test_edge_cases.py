"""Hand-built staging rows for the windows, lookups and volatility ranking.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from pricestar.operators import reports
from pricestar.plans.star import Star
from pricestar.schema import STAGING_COLUMNS, STAGING_SCHEMA

BASE = {
    "key": "k", "terminated": False, "series_name": "Series", "launch_date": dt.date(2020, 1, 1),
    "commodity_id": "c1", "commodity": "Commodity 1", "commodity_p1_id": "g1", "commodity_p1": "Group",
    "commodity_p2_id": "f1", "commodity_p2": "Family", "location_id": "l1", "location": "Place",
    "location_type": "Country", "currency_code": "CNY", "currency": "Yuan", "currency_symbol": "¥",
    "measure_unit": "tonne", "measure_unit_symbol": "t", "frequency": "Daily", "trade_terms": "FOB",
    "trade_terms_description": "Free on board", "transaction_type": "Spot", "quote_approach": "Assessed",
    "quote_measurement_style": "Range", "factory": "Plant", "transport": "Ship", "transport_type": "Sea",
    "originator": "Desk", "delivery_timeframe": "Prompt", "assessment_high_precision": "2",
    "assessment_high_delta_precision": "1", "assessment_low_precision": "2",
    "assessment_low_delta_precision": "1", "mid_precision": "2", "mid_delta_precision": "1",
    "series_key": "s1", "publish_status": "Published", "created_for": dt.date(2024, 1, 1),
    "released_on": dt.datetime(2024, 1, 1, 9), "price_item_type": "Assessment",
    "assessment_low": None, "assessment_low_delta": None, "assessment_mid": Decimal("100"),
    "assessment_mid_delta": None, "assessment_high": None, "assessment_high_delta": None,
    "delta_type": "Regular", "contract_period": "Spot", "start_date": dt.date(2020, 1, 1), "end_date": None,
    "is_estimated": "false",
}


def staging(spark, rows):
    full = [tuple({**BASE, **r}.get(name) for name, _ in STAGING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def d(day):
    return dt.date(2024, 1, day)


def ts(day, hour):
    return dt.datetime(2024, 1, day, hour)


ONE_SERIES = [
    {"key": "a", "created_for": d(1), "released_on": ts(1, 9), "assessment_mid": Decimal(100)},
    {"key": "b", "created_for": d(2), "released_on": ts(2, 9), "assessment_mid": Decimal(110)},
    {"key": "c", "created_for": d(2), "released_on": ts(2, 17), "assessment_mid": Decimal(108)},
    {"key": "d", "created_for": d(3), "released_on": ts(3, 9), "assessment_mid": None},
    {"key": "e", "created_for": d(9), "released_on": ts(9, 9), "assessment_mid": Decimal(120)},
    {"key": "f", "created_for": None, "released_on": None, "assessment_mid": Decimal(125)},
]


def test_one_series_windows(spark):
    star = Star(staging(spark, ONE_SERIES))
    got = {r["key"]: (r["rn_in_series"], r["prev_mid"], r["mid_change"]) for r in star.fact().collect()}
    assert got == {
        "a": (6, None, None),
        "b": (5, Decimal("100.00000"), Decimal("10.00000")),
        "c": (4, Decimal("110.00000"), Decimal("-2.00000")),
        "d": (3, Decimal("108.00000"), None),
        "e": (2, None, None),
        "f": (1, Decimal("120.00000"), Decimal("5.00000")),
    }
    changes = reports.series_price_changes(star.fact(), "s1").collect()
    assert [r["created_for"] for r in changes] == [d(2), d(2), None]
    assert [r["mid_change"] for r in changes] == [Decimal("10.00000"), Decimal("-2.00000"), Decimal("5.00000")]
    assert star.dim_time().count() == 4


def test_hot_series_spread_over_blocks_keeps_order(spark):
    # One series with many releases a day: rows fall into many release-minute blocks.
    rows = []
    for day in range(1, 4):
        for i in range(300):
            rows.append({"key": f"k{day:02d}{i:04d}", "created_for": d(day),
                         "released_on": dt.datetime(2024, 1, day, 8) + dt.timedelta(seconds=7 * i),
                         "assessment_mid": Decimal(day * 1000 + i)})
    fact = Star(staging(spark, rows)).fact()
    got = sorted(((r["created_for"], r["key"]), r["rn_in_series"], r["prev_mid"]) for r in fact.collect())
    n = len(rows)
    for pos, (_, rn, prev) in enumerate(got):
        assert rn == n - pos
        if pos == 0:
            assert prev is None
    mids = [Decimal(r["assessment_mid"]) for r in sorted(rows, key=lambda r: (r["created_for"], r["key"]))]
    assert [g[2] for g in got[1:]] == mids[:-1]


def test_null_lookup_attribute_misses_unless_null_safe(spark):
    rows = [{"key": "x1"}, {"key": "x2", "delta_type": None, "series_key": "s2"}]
    star = Star(staging(spark, rows))
    assert star.trade.rows == 2
    ids = {r["key"]: r["trade_id"] for r in star.fact_ids().collect()}
    assert ids["x1"] is not None and ids["x2"] is None
    plain = reports.trade_terms_counts(star.fact_ids(), star.trade.df).collect()
    safe = reports.trade_terms_counts(star.fact_ids(null_safe=True), star.trade.df).collect()
    assert [(r[0], r[1]) for r in plain] == [("FOB", 1)]
    assert [(r[0], r[1]) for r in safe] == [("FOB", 2)]


def test_currency_names_double_the_fact(spark):
    rows = [
        {"key": "p1", "created_for": d(1), "released_on": ts(1, 9), "assessment_mid": Decimal(100)},
        {"key": "p2", "created_for": d(2), "released_on": ts(2, 9), "assessment_mid": Decimal(110),
         "currency": "Renminbi"},
    ]
    star = Star(staging(spark, rows))
    assert star.metrics.rows == 2
    fact = star.fact().orderBy("created_for", "currency_id").collect()
    assert len(fact) == 4
    assert [r["mid_change"] for r in fact] == [None, Decimal("0.00000"), Decimal("10.00000"), Decimal("0.00000")]


def test_location_with_two_names_counts_under_both(spark):
    rows = [{"key": "l1", "location": "North"}, {"key": "l2", "location": "North ", "series_key": "s2"}]
    star = Star(staging(spark, rows))
    got = {r["location"]: r["cnt"] for r in reports.top_locations(star.fact_ids(), star.dim_location()).collect()}
    assert got == {"North": 2, "North ": 2}


def _prices(commodity, mids, currency="CNY"):
    return [{"key": f"{commodity}{i}", "commodity_id": commodity, "commodity": commodity, "currency_code": currency,
             "series_key": commodity, "created_for": dt.date(2024, 1, 1) + dt.timedelta(days=i),
             "assessment_mid": None if m is None else Decimal(m)} for i, m in enumerate(mids)]


def test_volatility_ranking(spark):
    rows = (
        _prices("zero", [-1] * 5 + [1] * 5)
        + _prices("volatile", [90] * 5 + [110] * 5)
        + _prices("flat", [50] * 10)
        + _prices("negative", [-90] * 5 + [-110] * 5)
        + _prices("short", [10] * 9 + [None])
        + _prices("dollars", [10, 20] * 5, currency="USD")
    )
    star = Star(staging(spark, rows))
    out = reports.commodity_volatility(star.fact_ids(), star.dim_commodity(), star.metrics.df).collect()
    assert [r["commodity"] for r in out] == ["zero", "volatile", "flat", "negative"]
    cv = [r["cv_risk"] for r in out]
    assert cv[0] is None
    assert cv[1] == pytest.approx(0.105409, abs=1e-6)
    assert cv[2] == 0
    assert cv[3] == pytest.approx(-0.105409, abs=1e-6)
    assert out[1]["std_price_cny"] == pytest.approx(10.540926, abs=1e-6)


def test_length_limit_fails_the_build(spark):
    # A made-up originator one character over its 25-character limit.
    star = Star(staging(spark, [{"originator": "x" * 26}]))
    with pytest.raises(Exception):
        star.dim_series().collect()


def test_versions_numbered_across_blocks(spark):
    # A made-up series whose desk alternates on every release, over many release minutes.
    from pricestar.operators.specs import versioned_series

    rows = []
    for day in range(1, 3):
        for i in range(200):
            rows.append({"key": f"v{day}{i:04d}", "originator": "A" if i % 2 else "B",
                         "released_on": dt.datetime(2024, 1, day, 8) + dt.timedelta(seconds=13 * i)})
    out = sorted(versioned_series(staging(spark, rows)).collect(), key=lambda r: r["version"])
    ordered = sorted(rows, key=lambda r: (r["released_on"], r["key"]))
    assert [r["version"] for r in out] == list(range(1, len(ordered) + 1))
    assert [r["valid_from"] for r in out] == [r["released_on"] for r in ordered]
    assert [r["valid_to"] for r in out] == [r["released_on"] for r in ordered[1:]] + [None]
    assert [r["originator"] for r in out] == [r["originator"] for r in ordered]

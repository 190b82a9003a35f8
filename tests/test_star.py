"""Star-schema jobs against SQL statements of their results."""

import os

import pytest

from pricestar.plans import star
from tests.oracle import assert_same

CASES = [
    ("dim_time", star.dim_time, star.DIM_TIME_SQL, False),
    ("dim_series", star.dim_series, star.DIM_SERIES_SQL, False),
    ("dim_commodity", star.dim_commodity, star.DIM_COMMODITY_SQL, False),
    ("dim_location", star.dim_location, star.DIM_LOCATION_SQL, False),
    ("dim_logistic", star.dim_logistic, star.DIM_LOGISTIC_SQL, False),
    ("dim_trade", star.dim_trade, star.DIM_TRADE_SQL, False),
    ("dim_metrics", star.dim_metrics, star.DIM_METRICS_SQL, False),
    ("fact_price", star.fact_price, star.FACT_PRICE_SQL, False),
    ("delivery_timeframe_counts", star.delivery_timeframe_counts, star.DELIVERY_TIMEFRAME_COUNTS_SQL, True),
    ("trade_terms_counts", star.trade_terms_counts, star.TRADE_TERMS_COUNTS_SQL, True),
    ("trade_terms_counts_null_safe", star.trade_terms_counts_null_safe,
     star.TRADE_TERMS_COUNTS_NULL_SAFE_SQL, True),
    ("currency_counts", star.currency_counts, star.CURRENCY_COUNTS_SQL, True),
    ("top_locations", star.top_locations, star.TOP_LOCATIONS_SQL, True),
    ("series_price_changes", star.series_price_changes, star.SERIES_PRICE_CHANGES_SQL, False),
    ("commodity_volatility", star.commodity_volatility, star.COMMODITY_VOLATILITY_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_job_matches_sql(spark, data_root, folder, name, job, sql, ordered):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d, ordered=ordered)

"""Price-level analytics jobs: comparisons, rollups, cube, pivot, sketches.

The ``*_SQL`` constants state the exact results as plain SQL over the table
``price_assessments``; the tests run them in DuckDB and compare. Sketch
results are checked against exact values within their error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestar.operators import analytics
from pricestar.sources.tables import price_assessments

DEFAULT_PIVOT_YEAR = 2023


def commodity_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prices at each commodity hierarchy level with subtotals, per currency and unit."""
    return analytics.hierarchy_rollup(price_assessments(spark, data_dir))


def commodity_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per commodity and calendar month, per currency and unit."""
    return analytics.monthly_prices(price_assessments(spark, data_dir))


def commodity_location_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price levels of each commodity across locations."""
    return analytics.price_levels(price_assessments(spark, data_dir),
                                  ["commodity_id", "location_id", "currency_code", "measure_unit"])


def transport_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price levels of each commodity across transport types."""
    return analytics.price_levels(price_assessments(spark, data_dir),
                                  ["commodity_id", "transport_type", "currency_code", "measure_unit"])


def trade_terms_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price levels of each commodity across trade terms."""
    return analytics.price_levels(price_assessments(spark, data_dir),
                                  ["commodity_id", "trade_terms", "currency_code", "measure_unit"])


def location_currency_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment counts over every combination of location type, currency and trade terms."""
    return analytics.counts_cube(price_assessments(spark, data_dir),
                                 ["location_type", "currency_code", "trade_terms"])


def commodity_month_pivot(spark: SparkSession, data_dir: str, year: int = DEFAULT_PIVOT_YEAR) -> DataFrame:
    """Twelve monthly mean prices in yuan per tonne per commodity for one year."""
    return analytics.month_pivot(price_assessments(spark, data_dir), year)


def spread_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative width of the low-high range per commodity and quote style."""
    return analytics.relative_spread(price_assessments(spark, data_dir))


def desk_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly assessments, distinct series and corrections per editorial desk."""
    return analytics.desk_activity(price_assessments(spark, data_dir))


def approx_distinct_series_per_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct series per commodity."""
    return analytics.approx_distinct_series(price_assessments(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile mids per commodity, currency and unit."""
    return analytics.price_quantiles(price_assessments(spark, data_dir))


def approx_release_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile release delay per desk."""
    return analytics.release_latency(price_assessments(spark, data_dir))


def approx_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 series holding the most assessment rows."""
    return analytics.top_series(price_assessments(spark, data_dir), 50)


# -------------------------------------------------------- expected results as SQL

_STATS = ("count(*) AS n_prices, CAST(sum(assessment_mid) AS DOUBLE) / count(*) AS avg_mid, "
          "min(assessment_mid) AS min_mid, max(assessment_mid) AS max_mid")


def _levels_sql(by: str) -> str:
    return f"SELECT {by}, {_STATS} FROM price_assessments WHERE assessment_mid IS NOT NULL GROUP BY {by}"


COMMODITY_LOCATION_PRICES_SQL = _levels_sql("commodity_id, location_id, currency_code, measure_unit")
TRANSPORT_PRICE_COMPARISON_SQL = _levels_sql("commodity_id, transport_type, currency_code, measure_unit")
TRADE_TERMS_PRICE_COMPARISON_SQL = _levels_sql("commodity_id, trade_terms, currency_code, measure_unit")

COMMODITY_MONTHLY_PRICES_SQL = f"""
SELECT commodity_id, currency_code, measure_unit, CAST(year(created_for) AS INT) AS year,
       CAST(month(created_for) AS INT) AS month, {_STATS}
FROM price_assessments WHERE assessment_mid IS NOT NULL AND created_for IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

COMMODITY_HIERARCHY_ROLLUP_SQL = f"""
SELECT currency_code, measure_unit, 'commodity' AS level, commodity_p2_id, commodity_p1_id, commodity_id, {_STATS}
FROM price_assessments WHERE assessment_mid IS NOT NULL GROUP BY 1, 2, 4, 5, 6
UNION ALL
SELECT currency_code, measure_unit, 'group', commodity_p2_id, commodity_p1_id, NULL, {_STATS}
FROM price_assessments WHERE assessment_mid IS NOT NULL GROUP BY 1, 2, 4, 5
UNION ALL
SELECT currency_code, measure_unit, 'family', commodity_p2_id, NULL, NULL, {_STATS}
FROM price_assessments WHERE assessment_mid IS NOT NULL GROUP BY 1, 2, 4
UNION ALL
SELECT currency_code, measure_unit, 'all', NULL, NULL, NULL, {_STATS}
FROM price_assessments WHERE assessment_mid IS NOT NULL GROUP BY 1, 2
"""

LOCATION_CURRENCY_CUBE_SQL = """
SELECT location_type, currency_code, trade_terms,
       CAST(grouping(location_type, currency_code, trade_terms) AS INT) AS grouping_id, count(*) AS n
FROM price_assessments GROUP BY CUBE (location_type, currency_code, trade_terms)
"""

COMMODITY_MONTH_PIVOT_SQL = f"""
SELECT commodity, {", ".join(
    f"CAST(sum(assessment_mid) FILTER (WHERE month(created_for) = {m}) AS DOUBLE) / "
    f"nullif(count(*) FILTER (WHERE month(created_for) = {m}), 0) AS m{m:02d}" for m in range(1, 13))}
FROM price_assessments
WHERE assessment_mid IS NOT NULL AND currency_code = 'CNY' AND measure_unit = 'tonne'
  AND year(created_for) = {DEFAULT_PIVOT_YEAR}
GROUP BY commodity
"""

SPREAD_BY_COMMODITY_SQL = """
SELECT commodity_id, quote_measurement_style, count(*) AS n,
       avg(CAST((assessment_high - assessment_low) / assessment_mid AS DOUBLE)) AS avg_rel_spread,
       max(CAST((assessment_high - assessment_low) / assessment_mid AS DOUBLE)) AS max_rel_spread
FROM price_assessments
WHERE assessment_low IS NOT NULL AND assessment_mid IS NOT NULL AND assessment_high IS NOT NULL AND assessment_mid > 0
GROUP BY 1, 2
"""

DESK_ACTIVITY_SQL = """
SELECT originator, strftime(created_for, '%Y-%m') AS month, count(*) AS n_rows,
       count(DISTINCT series_key) AS n_series, count(*) FILTER (WHERE publish_status = 'Corrected') AS n_corrected
FROM price_assessments WHERE created_for IS NOT NULL GROUP BY 1, 2
"""

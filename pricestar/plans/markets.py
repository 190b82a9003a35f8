"""Market jobs over staged assessments: differentials, price ranges, price levels, risk and leads.

The ``*_SQL`` constants state results as plain SQL over ``price_assessments``; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestar.operators import markets
from pricestar.plans.series import DAY_PRICES_SQL
from pricestar.plans.warehouse import Warehouse
from pricestar.sources.tables import price_assessments

SUMMARY_TABLE = "monthly_price_summaries"


def benchmark_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assessment against its market's benchmark price as known at its release."""
    return markets.benchmark_differentials(price_assessments(spark, data_dir))


def store_summaries(wh: Warehouse, staging: DataFrame) -> DataFrame:
    """Store a price summary per market and month; ``markets.price_bands`` answers any run of months from them."""
    wh.reset()
    wh.replace({SUMMARY_TABLE: markets.monthly_summaries(staging)})
    return wh.table(SUMMARY_TABLE)


def trailing_price_bands(spark: SparkSession, data_dir: str, months: int = 12,
                         namespace: str = "pricestar_bands") -> DataFrame:
    """The usual price range of each market over the trailing year, month by month, from stored summaries."""
    summaries = store_summaries(Warehouse(spark, namespace), price_assessments(spark, data_dir))
    return markets.trailing_price_bands(summaries, months)


def series_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' history divided into lasting price levels."""
    return markets.price_levels(price_assessments(spark, data_dir))


def commodity_trading_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each commodity loses on its worst days, alone and within a basket of all."""
    return markets.trading_risk(price_assessments(spark, data_dir))


def commodity_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay at which the returns of each two commodities correlate most strongly."""
    return markets.lead_lag(price_assessments(spark, data_dir))


BENCHMARK_DIFFERENTIALS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS id, key, series_key, commodity_id, currency_code, measure_unit, created_for,
         released_on, assessment_mid
  FROM price_assessments
  WHERE series_key IS NOT NULL AND commodity_id IS NOT NULL AND currency_code IS NOT NULL AND measure_unit IS NOT NULL
    AND created_for IS NOT NULL AND released_on IS NOT NULL AND assessment_mid IS NOT NULL),
b AS (
  SELECT commodity_id, currency_code, measure_unit, series_key AS benchmark_key FROM r
  GROUP BY commodity_id, currency_code, measure_unit, series_key
  QUALIFY row_number() OVER (PARTITION BY commodity_id, currency_code, measure_unit ORDER BY count(*) DESC, series_key) = 1),
p AS (SELECT r.* FROM r JOIN b USING (commodity_id, currency_code, measure_unit) WHERE series_key = benchmark_key),
o AS (SELECT r.*, benchmark_key FROM r JOIN b USING (commodity_id, currency_code, measure_unit)
      WHERE series_key <> benchmark_key)
SELECT o.key, o.series_key, o.created_for, o.released_on, o.assessment_mid, o.benchmark_key,
       p.created_for AS benchmark_date, p.assessment_mid AS benchmark_mid, o.assessment_mid - p.assessment_mid AS differential
FROM o LEFT JOIN p ON p.commodity_id = o.commodity_id AND p.currency_code = o.currency_code
     AND p.measure_unit = o.measure_unit AND p.released_on <= o.released_on
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.created_for DESC NULLS LAST, p.released_on DESC, p.key DESC,
                           p.assessment_mid DESC) = 1
"""

COMMODITY_TRADING_RISK_SQL = "WITH " + DAY_PRICES_SQL + """,
c AS (SELECT commodity_id, created_for, avg(pct_change) AS r FROM ret
      WHERE frequency = 'Daily' AND pct_change IS NOT NULL AND commodity_id IS NOT NULL GROUP BY 1, 2),
own AS (SELECT *, count(*) OVER (PARTITION BY commodity_id) AS n,
               row_number() OVER (PARTITION BY commodity_id ORDER BY r, created_for) AS k FROM c),
basket AS (SELECT created_for, avg(r) AS r, count(*) AS members FROM c GROUP BY 1),
bad AS (SELECT created_for, members FROM basket
        QUALIFY row_number() OVER (ORDER BY r, created_for) <= ceil(count(*) OVER () / 20)),
part AS (SELECT commodity_id, sum(r / members) / (SELECT count(*) FROM bad) AS part FROM c JOIN bad USING (created_for) GROUP BY 1)
SELECT commodity_id, any_value(n) AS n_dates, max(r) AS worst_from, avg(r) AS worst_mean, coalesce(any_value(part), 0) AS basket_part
FROM own LEFT JOIN part USING (commodity_id) WHERE k <= ceil(n / 20) GROUP BY commodity_id
"""

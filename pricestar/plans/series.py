"""Per-series analytics jobs over staged assessments.

The ``*_SQL`` constants state each result as plain SQL over the table
``price_assessments``, and for the index ``price_specifications``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestar.operators import series, specs
from pricestar.sources.tables import price_assessments, price_specifications

DEFAULT_AS_OF = "2024-01-01 00:00:00"


def series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day percentage change of each series' settled price."""
    return series.series_returns(price_assessments(spark, data_dir))


def series_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 20-observation sample volatility of each series' returns."""
    return series.rolling_volatility(price_assessments(spark, data_dir), 20)


def series_gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between published dates longer than the series' frequency allows."""
    return series.gaps(price_assessments(spark, data_dir))


def series_stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of five or more dates repeating the same settled price."""
    return series.stale_runs(price_assessments(spark, data_dir), 5)


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns more than four standard deviations from the series' mean."""
    return series.spike_outliers(price_assessments(spark, data_dir), 30, 4.0)


def series_price_asof(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each series' latest known price as it stood at ``as_of``."""
    return series.price_as_of(price_assessments(spark, data_dir), as_of)


def latest_price_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest dated, priced assessment of each series."""
    return series.latest_price(price_assessments(spark, data_dir))


def series_monthly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly open, high, low, close and mean of settled prices."""
    return series.monthly_ohlc(price_assessments(spark, data_dir))


def top_movers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the five series whose close moved most against the month before."""
    return series.top_movers(price_assessments(spark, data_dir), 5)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates spanned, rows, distinct dates, missing prices and statuses per series."""
    return series.coverage(price_assessments(spark, data_dir))


def ewma_smoothing(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of settled prices."""
    return series.ewma(price_assessments(spark, data_dir), alpha)


# -------------------------------------------------------- expected results as SQL

def price_knowledge_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which price was known for each series and date, and during which period."""
    return series.knowledge_ranges(price_assessments(spark, data_dir))


def commodity_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index of every commodity, group and family."""
    return series.price_index(price_assessments(spark, data_dir), specs.current(price_specifications(spark, data_dir)))


DAY_PRICES_SQL = """
day AS (
  SELECT series_key, created_for, mid, frequency, commodity_id FROM (
    SELECT series_key, created_for, assessment_mid AS mid, frequency, commodity_id,
           row_number() OVER (PARTITION BY series_key, created_for
                              ORDER BY released_on DESC NULLS LAST, key DESC, assessment_mid DESC,
                                       frequency DESC NULLS LAST, commodity_id DESC NULLS LAST) AS rn
    FROM price_assessments
    WHERE series_key IS NOT NULL AND created_for IS NOT NULL AND assessment_mid IS NOT NULL)
  WHERE rn = 1),
ret AS (
  SELECT *, CASE WHEN prev_mid <> 0 THEN CAST(mid AS DOUBLE) / CAST(prev_mid AS DOUBLE) - 1 END AS pct_change
  FROM (SELECT *, lag(created_for) OVER w AS prev_date, lag(mid) OVER w AS prev_mid FROM day
        WINDOW w AS (PARTITION BY series_key ORDER BY created_for)))
"""

SERIES_RETURNS_SQL = "WITH " + DAY_PRICES_SQL + """
SELECT series_key, created_for, mid, prev_date, prev_mid, pct_change FROM ret
"""

SERIES_ROLLING_VOLATILITY_SQL = "WITH " + DAY_PRICES_SQL + """
SELECT series_key, created_for, CAST(n AS INT) AS n_returns, CASE WHEN n >= 2 THEN s END AS vol_20 FROM (
  SELECT series_key, created_for, count(pct_change) OVER w AS n, stddev_samp(pct_change) OVER w AS s
  FROM ret WINDOW w AS (PARTITION BY series_key ORDER BY created_for ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
"""

SERIES_GAP_DETECTION_SQL = "WITH " + DAY_PRICES_SQL + """
SELECT series_key, gap_start, created_for AS gap_end, CAST(gap_days AS INT) AS gap_days, frequency FROM (
  SELECT *, date_diff('day', gap_start, created_for) AS gap_days FROM (
    SELECT *, lag(created_for) OVER (PARTITION BY series_key ORDER BY created_for) AS gap_start FROM day))
WHERE gap_days > CASE frequency WHEN 'Intraday' THEN 2 WHEN 'Daily' THEN 4 WHEN 'Weekly' THEN 10
                                 WHEN 'Monthly' THEN 35 ELSE 35 END
"""

SERIES_STALE_RUNS_SQL = "WITH " + DAY_PRICES_SQL + """
SELECT series_key, min(created_for) AS run_start, max(created_for) AS run_end,
       CAST(count(*) AS INT) AS run_length, any_value(mid) AS mid FROM (
  SELECT *, sum(chg) OVER (PARTITION BY series_key ORDER BY created_for ROWS UNBOUNDED PRECEDING) AS run FROM (
    SELECT *, CASE WHEN lag(mid) OVER (PARTITION BY series_key ORDER BY created_for) = mid THEN 0 ELSE 1 END AS chg
    FROM day))
GROUP BY series_key, run HAVING count(*) >= 5
"""

PRICE_SPIKE_OUTLIERS_SQL = "WITH " + DAY_PRICES_SQL + """
SELECT series_key, created_for, pct_change, (pct_change - m) / s AS z FROM (
  SELECT *, count(pct_change) OVER w AS n, avg(pct_change) OVER w AS m, stddev_samp(pct_change) OVER w AS s
  FROM ret WINDOW w AS (PARTITION BY series_key))
WHERE n >= 30 AND s > 0 AND abs(pct_change - m) > 4 * s
"""

SERIES_PRICE_ASOF_SQL = f"""
SELECT series_key, created_for, released_on, key, assessment_mid FROM (
  SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY created_for DESC, released_on DESC, key DESC) AS rn
  FROM price_assessments
  WHERE series_key IS NOT NULL AND created_for IS NOT NULL AND assessment_mid IS NOT NULL
    AND released_on IS NOT NULL AND released_on <= TIMESTAMP '{DEFAULT_AS_OF}')
WHERE rn = 1
"""

LATEST_PRICE_PER_SERIES_SQL = """
SELECT series_key, key, created_for, released_on, assessment_mid, currency_code, measure_unit FROM (
  SELECT *, row_number() OVER (PARTITION BY series_key
                               ORDER BY created_for DESC, released_on DESC NULLS LAST, key DESC) AS rn
  FROM price_assessments
  WHERE series_key IS NOT NULL AND created_for IS NOT NULL AND assessment_mid IS NOT NULL)
WHERE rn = 1
"""

SERIES_MONTHLY_OHLC_SQL = "WITH " + DAY_PRICES_SQL + """
SELECT series_key, strftime(created_for, '%Y-%m') AS month, arg_min(mid, created_for) AS open_mid,
       max(mid) AS high_mid, min(mid) AS low_mid, arg_max(mid, created_for) AS close_mid,
       CAST(sum(mid) AS DOUBLE) / count(*) AS avg_mid, CAST(count(*) AS INT) AS n_days
FROM day GROUP BY 1, 2
"""

TOP_MOVERS_BY_MONTH_SQL = "WITH " + DAY_PRICES_SQL + """,
closes AS (SELECT series_key, date_trunc('month', created_for) AS m, arg_max(mid, created_for) AS close
           FROM day GROUP BY 1, 2),
moves AS (
  SELECT c.m, c.series_key, CAST(c.close AS DOUBLE) / CAST(p.close AS DOUBLE) - 1 AS pct_move
  FROM closes c JOIN closes p ON p.series_key = c.series_key AND p.m = c.m - INTERVAL 1 MONTH
  WHERE p.close <> 0)
SELECT strftime(m, '%Y-%m') AS month, CAST(rk AS INT) AS rank, series_key, pct_move FROM (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY abs(pct_move) DESC, series_key) AS rk FROM moves)
WHERE rk <= 5
"""

SERIES_COVERAGE_SQL = """
SELECT series_key, min(created_for) AS first_date, max(created_for) AS last_date, count(*) AS n_rows,
       count(DISTINCT created_for) AS n_dates, count(*) FILTER (WHERE assessment_mid IS NULL) AS n_null_mid,
       count(DISTINCT publish_status) AS n_statuses
FROM price_assessments WHERE series_key IS NOT NULL GROUP BY series_key
"""

PRICE_KNOWLEDGE_RANGES_SQL = """
WITH ranked AS (
  SELECT series_key, created_for, released_on AS known_from, assessment_mid AS mid,
         row_number() OVER (PARTITION BY series_key, created_for, released_on
                            ORDER BY key DESC NULLS LAST, assessment_mid DESC) AS rk
  FROM price_assessments
  WHERE series_key IS NOT NULL AND created_for IS NOT NULL AND released_on IS NOT NULL AND assessment_mid IS NOT NULL),
known AS (
  SELECT *, lag(mid) OVER (PARTITION BY series_key, created_for ORDER BY known_from) AS before
  FROM ranked WHERE rk = 1)
SELECT series_key, created_for, CAST(row_number() OVER w - 1 AS INT) AS revision, known_from,
       lead(known_from) OVER w AS known_to, mid
FROM known WHERE before IS DISTINCT FROM mid
WINDOW w AS (PARTITION BY series_key, created_for ORDER BY known_from)
"""

COMMODITY_PRICE_INDEX_SQL = "WITH " + DAY_PRICES_SQL + """,
closes AS (SELECT series_key, CAST(date_trunc('month', created_for) AS DATE) AS m,
                  CAST(arg_max(mid, created_for) AS DOUBLE) AS close
           FROM day GROUP BY 1, 2),
moves AS (
  SELECT c.series_key, c.m, ln(c.close / p.close) AS move
  FROM closes c JOIN closes p ON p.series_key = c.series_key AND p.m = CAST(c.m - INTERVAL 1 MONTH AS DATE)
  WHERE c.close > 0 AND p.close > 0),
spec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY spec_version DESC NULLS FIRST, updated_at DESC NULLS FIRST) AS rk
                 FROM price_specifications) WHERE rk = 1),
placed AS (
  SELECT 'commodity' AS level, commodity_id AS member_id, m, move FROM moves LEFT JOIN spec USING (series_key)
  UNION ALL SELECT 'group', commodity_p1_id, m, move FROM moves LEFT JOIN spec USING (series_key)
  UNION ALL SELECT 'family', commodity_p2_id, m, move FROM moves LEFT JOIN spec USING (series_key)),
monthly AS (SELECT level, member_id, m, count(*) AS n, avg(move) AS step FROM placed GROUP BY 1, 2, 3),
months AS (
  SELECT level, member_id, CAST(unnest(generate_series(min(m) - INTERVAL 1 MONTH, CAST(max(m) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM monthly GROUP BY 1, 2)
SELECT a.level, a.member_id, strftime(a.m, '%Y-%m') AS month, coalesce(b.n, 0) AS n_series,
       100 * exp(sum(coalesce(b.step, 0)) OVER (PARTITION BY a.level, a.member_id ORDER BY a.m)) AS price_index
FROM months a LEFT JOIN monthly b
  ON a.level = b.level AND a.member_id IS NOT DISTINCT FROM b.member_id AND a.m = b.m
"""

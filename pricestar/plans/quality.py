"""Data-quality audit jobs over staged assessments and the star built from them.

The ``*_SQL`` constants state each result as plain SQL over the table
``price_assessments``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestar.operators import quality
from pricestar.plans.star import STAR_CTES_SQL, star_from
from pricestar.schema import DIM_LOGISTIC, DIM_METRICS, DIM_TRADE, STAGING_LENGTH_LIMITS, STAGING_NAMES
from pricestar.sources.tables import price_assessments


def dimension_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values longer than the warehouse columns they feed."""
    return quality.length_violations(price_assessments(spark, data_dir))


def fact_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts that get no dimension id because a lookup attribute is NULL."""
    star = star_from(spark, data_dir)
    return quality.lookup_misses(star.fact_ids(), [
        ("logistic", DIM_LOGISTIC, star.logistic.for_lookup()),
        ("trade", DIM_TRADE, star.trade.for_lookup()),
        ("metrics", DIM_METRICS, star.metrics.for_lookup()),
    ])


def fact_row_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency lookups matching several dimension rows, multiplying facts."""
    star = star_from(spark, data_dir)
    return quality.row_inflation(star.staging, star.metrics.df)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys with more than one row in their dimension."""
    star = star_from(spark, data_dir)
    return quality.key_conflicts([
        ("series", "series_key", star.dim_series()),
        ("commodity", "commodity_id", star.dim_commodity()),
        ("location", "location_id", star.dim_location()),
    ])


def duplicate_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows that occur more than once verbatim."""
    return quality.duplicate_rows(price_assessments(spark, data_dir))


def key_reuse_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment keys delivered with differing contents."""
    return quality.key_reuse(price_assessments(spark, data_dir))


def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments whose low, mid and high prices are out of order."""
    return quality.band_violations(price_assessments(spark, data_dir))


def feed_delta_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's mid delta against the change computed from stored mids, per series."""
    return quality.delta_disagreement(star_from(spark, data_dir).fact())


def label_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values differing only in case or white space."""
    return quality.label_variants(price_assessments(spark, data_dir))


def variant_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-structured columns profiled by the kind of JSON value they hold."""
    return quality.variant_kinds(price_assessments(spark, data_dir))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected price beside the original it replaced."""
    return quality.correction_pairs(price_assessments(spark, data_dir))


def late_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of assessments released more than three days after their price date."""
    return quality.late_share(price_assessments(spark, data_dir), 3)


# -------------------------------------------------------- expected results as SQL

DIMENSION_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INT) AS length, count(*) AS n_rows "
    f"FROM price_assessments WHERE length({c}) > {lim} GROUP BY {c}"
    for c, lim in STAGING_LENGTH_LIMITS.items()
)

FACT_LOOKUP_MISSES_SQL = STAR_CTES_SQL + """
SELECT 'logistic' AS dimension, count(*) AS n_facts, count(*) FILTER (WHERE logistic_id IS NULL) AS n_missing,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_logistic d WHERE d.factory IS NOT DISTINCT FROM f.factory
         AND d.transport IS NOT DISTINCT FROM f.transport AND d.transport_type IS NOT DISTINCT FROM f.transport_type))
         AS n_missing_null_safe FROM fact_ids f
UNION ALL
SELECT 'trade', count(*), count(*) FILTER (WHERE trade_id IS NULL),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_trade d WHERE d.trade_terms IS NOT DISTINCT FROM f.trade_terms
         AND d.trade_terms_description IS NOT DISTINCT FROM f.trade_terms_description
         AND d.transaction_type IS NOT DISTINCT FROM f.transaction_type
         AND d.quote_approach IS NOT DISTINCT FROM f.quote_approach
         AND d.quote_measurement_style IS NOT DISTINCT FROM f.quote_measurement_style
         AND d.delivery_timeframe IS NOT DISTINCT FROM f.delivery_timeframe
         AND d.contract_period IS NOT DISTINCT FROM f.contract_period
         AND d.delta_type IS NOT DISTINCT FROM f.delta_type)) FROM fact_ids f
UNION ALL
SELECT 'metrics', count(*), count(*) FILTER (WHERE currency_id IS NULL),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_metrics d WHERE d.currency_code IS NOT DISTINCT FROM f.currency_code
         AND d.measure_unit IS NOT DISTINCT FROM f.measure_unit AND d.currency_symbol IS NOT DISTINCT FROM f.currency_symbol
         AND d.measure_unit_symbol IS NOT DISTINCT FROM f.measure_unit_symbol)) FROM fact_ids f
"""

FACT_ROW_INFLATION_SQL = """
WITH dm AS (SELECT DISTINCT currency, currency_code, currency_symbol, measure_unit, measure_unit_symbol
            FROM price_assessments),
m AS (SELECT currency_code, currency_symbol, measure_unit, measure_unit_symbol, count(*) AS n_matches FROM dm
      WHERE currency_code IS NOT NULL AND currency_symbol IS NOT NULL AND measure_unit IS NOT NULL
        AND measure_unit_symbol IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT m.currency_code, m.currency_symbol, m.measure_unit, m.measure_unit_symbol, m.n_matches,
       count(s.key) AS n_staging_rows, count(s.key) * (m.n_matches - 1) AS n_extra_facts
FROM m LEFT JOIN price_assessments s ON s.currency_code = m.currency_code AND s.currency_symbol = m.currency_symbol
  AND s.measure_unit = m.measure_unit AND s.measure_unit_symbol = m.measure_unit_symbol
GROUP BY m.currency_code, m.currency_symbol, m.measure_unit, m.measure_unit_symbol, m.n_matches
"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'series' AS dimension, series_key AS natural_key, count(*) AS n_rows FROM (
  SELECT DISTINCT series_key, originator, series_name, price_item_type, publish_status, launch_date, start_date,
         end_date, terminated, frequency FROM price_assessments) WHERE series_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'commodity', commodity_id, count(*) FROM (
  SELECT DISTINCT commodity_id, commodity, commodity_p1_id, commodity_p1, commodity_p2_id, commodity_p2
  FROM price_assessments) WHERE commodity_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'location', location_id, count(*) FROM (
  SELECT DISTINCT location_id, location, location_type FROM price_assessments)
WHERE location_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

DUPLICATE_ASSESSMENTS_SQL = f"""
SELECT key, released_on, count(*) AS copies FROM price_assessments
GROUP BY {", ".join(STAGING_NAMES)} HAVING count(*) >= 2
"""

_OTHER_COLUMNS = [c for c in STAGING_NAMES if c != "key"]

KEY_REUSE_CONFLICTS_SQL = f"""
WITH v AS (SELECT *, count(*) AS mult FROM price_assessments GROUP BY ALL),
k AS (
  SELECT key, count(*) AS n_versions, sum(mult) AS n_rows, min(released_on) AS first_released,
         max(released_on) AS last_released,
         list_filter([{", ".join(f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END" for c in _OTHER_COLUMNS)}],
                     lambda x: x IS NOT NULL) AS differing_columns
  FROM v GROUP BY key HAVING count(*) >= 2)
SELECT key, n_versions, CAST(n_rows AS BIGINT) AS n_rows, first_released, last_released, differing_columns FROM k
"""

PRICE_BAND_VIOLATIONS_SQL = """
SELECT key, series_key, assessment_low, assessment_mid, assessment_high,
  CASE WHEN assessment_low > assessment_mid THEN 'low_above_mid'
       WHEN assessment_mid > assessment_high THEN 'mid_above_high'
       WHEN assessment_low > assessment_high THEN 'low_above_high' END AS violation
FROM price_assessments
WHERE assessment_low > assessment_mid OR assessment_mid > assessment_high OR assessment_low > assessment_high
"""

FEED_DELTA_DISAGREEMENT_SQL = STAR_CTES_SQL + """
SELECT series_key, count(*) AS n_compared, count(*) FILTER (WHERE abs(assessment_mid_delta - mid_change) > 0.05) AS n_differ,
       CAST(max(abs(assessment_mid_delta - mid_change)) AS DECIMAL(20,5)) AS max_abs_diff
FROM fact WHERE assessment_mid_delta IS NOT NULL AND mid_change IS NOT NULL GROUP BY series_key
"""

_LABEL_STACK = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM price_assessments WHERE {c} IS NOT NULL"
    for c in quality.LABEL_COLUMNS
)

LABEL_VARIANT_GROUPS_SQL = f"""
WITH v AS (SELECT column_name, value, count(*) AS n FROM ({_LABEL_STACK}) GROUP BY ALL)
SELECT column_name, lower(regexp_replace(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normalized,
       list_sort(list(value)) AS variants, sum(n) AS n_rows
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""

CORRECTION_AUDIT_SQL = """
WITH o AS (
  SELECT series_key, created_for, key, assessment_mid, row_number() OVER (PARTITION BY series_key, created_for
         ORDER BY released_on NULLS LAST, key, assessment_mid DESC NULLS LAST) AS rn
  FROM price_assessments WHERE publish_status IS DISTINCT FROM 'Corrected'
    AND series_key IS NOT NULL AND created_for IS NOT NULL),
c AS (
  SELECT series_key, created_for, key, assessment_mid, row_number() OVER (PARTITION BY series_key, created_for
         ORDER BY released_on DESC NULLS FIRST, key DESC, assessment_mid DESC NULLS LAST) AS rn
  FROM price_assessments WHERE publish_status = 'Corrected' AND series_key IS NOT NULL AND created_for IS NOT NULL)
SELECT o.series_key, o.created_for, o.key AS original_key, c.key AS corrected_key, o.assessment_mid AS original_mid,
       c.assessment_mid AS corrected_mid, c.assessment_mid - o.assessment_mid AS change
FROM o JOIN c ON o.series_key = c.series_key AND o.created_for = c.created_for AND o.rn = 1 AND c.rn = 1
"""

LATE_ASSESSMENTS_SQL = """
SELECT originator, CAST(year(created_for) AS INT) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE released_on > CAST(created_for AS TIMESTAMP) + INTERVAL 3 DAY) AS n_late,
       count(*) FILTER (WHERE released_on > CAST(created_for AS TIMESTAMP) + INTERVAL 3 DAY) / count(*) AS late_share
FROM price_assessments WHERE created_for IS NOT NULL AND released_on IS NOT NULL GROUP BY 1, 2
"""

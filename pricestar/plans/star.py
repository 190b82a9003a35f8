"""Star-schema jobs over staged price assessments: dimensions, fact, reports.

Each job takes a session and the folder holding the input tables and returns
a DataFrame. The ``*_SQL`` constants state the same results as plain SQL over
tables named ``price_assessments`` etc.; the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.operators import reports
from pricestar.operators.dimensions import (
    Numbered,
    natural_dimension,
    surrogate_dimensions,
    time_dimension,
)
from pricestar.operators.facts import SERIES_ORDER, assemble_fact, lookup_id, series_window_columns
from pricestar.functions.columns import date_key
from pricestar.schema import (
    DimensionSpec,
    DIM_COMMODITY,
    DIM_LOCATION,
    DIM_LOGISTIC,
    DIM_METRICS,
    DIM_SERIES,
    DIM_TRADE,
)
from pricestar.sources.tables import price_assessments

DEFAULT_SERIES = "sr999000001"


@dataclass
class Star:
    """One consistent build of the star schema from a staging DataFrame.

    Surrogate-key dimensions are numbered once (and checkpointed), so every
    consumer of this object sees the same ids.
    """

    staging: DataFrame

    _numbered: dict[str, Numbered] = field(default_factory=dict)

    def surrogates(self, *specs: DimensionSpec) -> list[Numbered]:
        """The given dimensions; those not built yet are numbered in one pass, others are left alone."""
        missing = [spec for spec in specs if spec.name not in self._numbered]
        if missing:
            self._numbered |= surrogate_dimensions(self.staging, missing)
        return [self._numbered[spec.name] for spec in specs]

    @property
    def logistic(self) -> Numbered:
        return self.surrogates(DIM_LOGISTIC)[0]

    @property
    def trade(self) -> Numbered:
        return self.surrogates(DIM_TRADE)[0]

    @property
    def metrics(self) -> Numbered:
        return self.surrogates(DIM_METRICS)[0]

    def dim_time(self) -> DataFrame:
        return time_dimension(self.staging)

    def dim_series(self) -> DataFrame:
        return natural_dimension(self.staging, DIM_SERIES)

    def dim_commodity(self) -> DataFrame:
        return natural_dimension(self.staging, DIM_COMMODITY)

    def dim_location(self) -> DataFrame:
        return natural_dimension(self.staging, DIM_LOCATION)

    def fact(self, null_safe: bool = False) -> DataFrame:
        dims = self.surrogates(DIM_LOGISTIC, DIM_TRADE, DIM_METRICS)
        return assemble_fact(self.staging, *(dim.for_lookup() for dim in dims), null_safe)

    def fact_ids(self, null_safe: bool = False, ids: tuple[str, ...] = ("logistic", "trade")) -> DataFrame:
        """Fact rows with ids but without the series window columns.

        Same rows as ``fact()``; reports that only count facts use it and
        skip the per-series shuffle. The currency id is always looked up,
        since its lookup can match several rows; the delivery-context and
        trade lookups match at most one row each, so ``ids`` may leave them
        out when a report does not read those ids.
        """
        specs = {"logistic": DIM_LOGISTIC, "trade": DIM_TRADE}
        wanted = [specs[i] for i in ids] + [DIM_METRICS]
        cols = ["key", "series_key", "created_for", "released_on", "commodity_id", "location_id",
                "assessment_mid", "assessment_mid_delta"]
        lookups = sorted({a for spec in wanted for a in spec.lookup} - set(cols))
        rows = self.staging.select(*cols, *lookups)
        for spec, dim in zip(wanted, self.surrogates(*wanted)):
            rows = lookup_id(rows, dim.for_lookup(), spec, null_safe)
        return rows.withColumn("time_id", date_key("created_for"))


def star_from(spark: SparkSession, data_dir: str) -> Star:
    return Star(price_assessments(spark, data_dir))


# ---------------------------------------------------------------- dimensions

def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every observed price date."""
    return star_from(spark, data_dir).dim_time()


def dim_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series descriptions as staged."""
    return star_from(spark, data_dir).dim_series()


def dim_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commodities with their parent group and ancestor family."""
    return star_from(spark, data_dir).dim_commodity()


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct location ids, names and types."""
    return star_from(spark, data_dir).dim_location()


def dim_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery contexts with surrogate ids."""
    return star_from(spark, data_dir).logistic.df


def dim_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade and contract terms with surrogate ids."""
    return star_from(spark, data_dir).trade.df


def dim_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency and unit combinations with surrogate ids."""
    return star_from(spark, data_dir).metrics.df


def fact_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged assessment with date key, dimension ids and series window columns."""
    return star_from(spark, data_dir).fact()


# ------------------------------------------------------------------- reports

def delivery_timeframe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_from(spark, data_dir)
    return reports.delivery_timeframe_counts(star.fact_ids(ids=("trade",)), star.trade.for_lookup())


def trade_terms_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_from(spark, data_dir)
    return reports.trade_terms_counts(star.fact_ids(ids=("trade",)), star.trade.for_lookup())


def trade_terms_counts_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-term counts when lookups count two NULL attributes as equal."""
    star = star_from(spark, data_dir)
    return reports.trade_terms_counts(star.fact_ids(null_safe=True, ids=("trade",)), star.trade.for_lookup())


def currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_from(spark, data_dir)
    return reports.currency_counts(star.fact_ids(ids=()), star.metrics.for_lookup())


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_from(spark, data_dir)
    return reports.top_locations(star.fact_ids(ids=()), star.dim_location())


def series_price_changes(spark: SparkSession, data_dir: str, series_key: str = DEFAULT_SERIES) -> DataFrame:
    """Price changes of one series.

    The series filter reaches the staging scan, and only the columns that
    order the series are read. Rows that are equal in all of them share their
    mid, so the ids that would settle their order can't alter the (date, change)
    pairs reported.
    """
    star = star_from(spark, data_dir)
    rows = star.staging.where(F.col("series_key") == series_key).select(
        "series_key", "created_for", *SERIES_ORDER, *DIM_METRICS.lookup
    )
    rows = lookup_id(rows, star.metrics.for_lookup(), DIM_METRICS)
    return reports.series_price_changes(series_window_columns(rows, tie_break=()), series_key)


def commodity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_from(spark, data_dir)
    return reports.commodity_volatility(star.fact_ids(ids=()), star.dim_commodity(), star.metrics.for_lookup())


# -------------------------------------------------------- expected results as SQL

_SURROGATE_DIMS_SQL = """
dim_logistic AS (
  SELECT CAST(row_number() OVER (ORDER BY factory NULLS LAST, transport NULLS LAST,
                                 transport_type NULLS LAST) AS BIGINT) AS logistic_id, *
  FROM (SELECT DISTINCT factory, transport, transport_type FROM price_assessments)),
dim_trade AS (
  SELECT CAST(row_number() OVER (ORDER BY trade_terms NULLS LAST, trade_terms_description NULLS LAST,
       transaction_type NULLS LAST, quote_approach NULLS LAST, quote_measurement_style NULLS LAST,
       delivery_timeframe NULLS LAST, contract_period NULLS LAST, delta_type NULLS LAST) AS BIGINT) AS trade_id, *
  FROM (SELECT DISTINCT trade_terms, trade_terms_description, transaction_type, quote_approach,
        quote_measurement_style, delivery_timeframe, contract_period, delta_type FROM price_assessments)),
dim_metrics AS (
  SELECT CAST(row_number() OVER (ORDER BY currency NULLS LAST, currency_code NULLS LAST,
       currency_symbol NULLS LAST, measure_unit NULLS LAST, measure_unit_symbol NULLS LAST) AS BIGINT) AS currency_id, *
  FROM (SELECT DISTINCT currency, currency_code, currency_symbol, measure_unit, measure_unit_symbol
        FROM price_assessments))
"""

_FACT_IDS_SQL = """
fact_ids AS (
  SELECT s.*, CAST(year(s.created_for) * 10000 + month(s.created_for) * 100 + day(s.created_for) AS INT) AS time_id,
         l.logistic_id, t.trade_id, m.currency_id
  FROM price_assessments s
  LEFT JOIN dim_logistic l ON l.factory = s.factory AND l.transport = s.transport
       AND l.transport_type = s.transport_type
  LEFT JOIN dim_trade t ON t.trade_terms = s.trade_terms AND t.trade_terms_description = s.trade_terms_description
       AND t.transaction_type = s.transaction_type AND t.quote_approach = s.quote_approach
       AND t.quote_measurement_style = s.quote_measurement_style AND t.delivery_timeframe = s.delivery_timeframe
       AND t.contract_period = s.contract_period AND t.delta_type = s.delta_type
  LEFT JOIN dim_metrics m ON m.currency_code = s.currency_code AND m.measure_unit = s.measure_unit
       AND m.currency_symbol = s.currency_symbol AND m.measure_unit_symbol = s.measure_unit_symbol)
"""

_FACT_SQL = """
fact AS (
  SELECT *, assessment_mid - prev_mid AS mid_change FROM (
    SELECT key, series_key, time_id, created_for, released_on, commodity_id, location_id,
      logistic_id, trade_id, currency_id, is_estimated, assessment_high_precision,
      assessment_high_delta_precision, assessment_low_precision, assessment_low_delta_precision,
      mid_precision, mid_delta_precision, assessment_low, assessment_low_delta, assessment_mid,
      assessment_mid_delta, assessment_high, assessment_high_delta,
      CAST(cnt - pos + 1 AS BIGINT) AS rn_in_series,
      lag(assessment_mid) OVER (PARTITION BY series_key ORDER BY pos) AS prev_mid
    FROM (
      SELECT *, count(*) OVER (PARTITION BY series_key) AS cnt,
             row_number() OVER (PARTITION BY series_key ORDER BY created_for NULLS LAST,
               released_on NULLS LAST, key NULLS LAST, commodity_id NULLS LAST, location_id NULLS LAST,
               is_estimated NULLS LAST, assessment_high_precision NULLS LAST,
               assessment_high_delta_precision NULLS LAST, assessment_low_precision NULLS LAST,
               assessment_low_delta_precision NULLS LAST, mid_precision NULLS LAST,
               mid_delta_precision NULLS LAST, assessment_low NULLS LAST, assessment_low_delta NULLS LAST,
               assessment_mid NULLS LAST, assessment_mid_delta NULLS LAST, assessment_high NULLS LAST,
               assessment_high_delta NULLS LAST, logistic_id NULLS LAST, trade_id NULLS LAST,
               currency_id NULLS LAST) AS pos
      FROM fact_ids)))
"""

STAR_CTES_SQL = "WITH " + _SURROGATE_DIMS_SQL + "," + _FACT_IDS_SQL + "," + _FACT_SQL

DIM_TIME_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS time_id,
       CAST(day(d) AS INT) AS day, CAST(month(d) AS INT) AS month, monthname(d) AS month_name,
       'Q' || quarter(d) AS quarter, CAST(year(d) AS INT) AS year
FROM (SELECT DISTINCT created_for AS d FROM price_assessments WHERE created_for IS NOT NULL)
"""

DIM_SERIES_SQL = """
SELECT DISTINCT series_key, originator, series_name, price_item_type, publish_status,
       launch_date, start_date, end_date, terminated, frequency
FROM price_assessments
"""

DIM_COMMODITY_SQL = """
SELECT DISTINCT commodity_id, commodity AS commodity_, commodity_p1_id, commodity_p1,
       commodity_p2_id, commodity_p2
FROM price_assessments
"""

DIM_LOCATION_SQL = "SELECT DISTINCT location_id, location, location_type FROM price_assessments"

DIM_LOGISTIC_SQL = "WITH " + _SURROGATE_DIMS_SQL + " SELECT * FROM dim_logistic"
DIM_TRADE_SQL = "WITH " + _SURROGATE_DIMS_SQL + " SELECT * FROM dim_trade"
DIM_METRICS_SQL = "WITH " + _SURROGATE_DIMS_SQL + " SELECT * FROM dim_metrics"
FACT_PRICE_SQL = STAR_CTES_SQL + " SELECT * FROM fact"

DELIVERY_TIMEFRAME_COUNTS_SQL = STAR_CTES_SQL + """
SELECT t.delivery_timeframe, count(*) AS cnt FROM fact_ids f LEFT JOIN dim_trade t ON t.trade_id = f.trade_id
WHERE t.delivery_timeframe IS NOT NULL GROUP BY 1 ORDER BY cnt DESC, 1
"""

TRADE_TERMS_COUNTS_SQL = STAR_CTES_SQL + """
SELECT t.trade_terms, count(*) AS cnt FROM fact_ids f LEFT JOIN dim_trade t ON t.trade_id = f.trade_id
WHERE t.trade_terms IS NOT NULL GROUP BY 1 ORDER BY cnt DESC, 1
"""

TRADE_TERMS_COUNTS_NULL_SAFE_SQL = "WITH " + _SURROGATE_DIMS_SQL + """,
fact_ids AS (
  SELECT t.trade_id
  FROM price_assessments s
  LEFT JOIN dim_trade t ON t.trade_terms IS NOT DISTINCT FROM s.trade_terms
       AND t.trade_terms_description IS NOT DISTINCT FROM s.trade_terms_description
       AND t.transaction_type IS NOT DISTINCT FROM s.transaction_type
       AND t.quote_approach IS NOT DISTINCT FROM s.quote_approach
       AND t.quote_measurement_style IS NOT DISTINCT FROM s.quote_measurement_style
       AND t.delivery_timeframe IS NOT DISTINCT FROM s.delivery_timeframe
       AND t.contract_period IS NOT DISTINCT FROM s.contract_period
       AND t.delta_type IS NOT DISTINCT FROM s.delta_type
  LEFT JOIN dim_metrics m ON m.currency_code IS NOT DISTINCT FROM s.currency_code
       AND m.measure_unit IS NOT DISTINCT FROM s.measure_unit
       AND m.currency_symbol IS NOT DISTINCT FROM s.currency_symbol
       AND m.measure_unit_symbol IS NOT DISTINCT FROM s.measure_unit_symbol)
SELECT t.trade_terms, count(*) AS cnt FROM fact_ids f LEFT JOIN dim_trade t ON t.trade_id = f.trade_id
WHERE t.trade_terms IS NOT NULL GROUP BY 1 ORDER BY cnt DESC, 1
"""

CURRENCY_COUNTS_SQL = STAR_CTES_SQL + """
SELECT currency_code, cnt FROM (
  SELECT m.currency_code, m.currency, count(*) AS cnt FROM fact_ids f
  JOIN dim_metrics m ON m.currency_id = f.currency_id GROUP BY 1, 2)
ORDER BY cnt DESC, currency_code NULLS LAST, currency NULLS LAST
"""

TOP_LOCATIONS_SQL = STAR_CTES_SQL + """,
dim_location AS (SELECT DISTINCT location_id, location, location_type FROM price_assessments)
SELECT location, cnt FROM (
  SELECT l.location, l.location_type, count(*) AS cnt FROM fact_ids f
  JOIN dim_location l ON l.location_id = f.location_id GROUP BY 1, 2
  ORDER BY cnt DESC, location NULLS LAST, location_type NULLS LAST LIMIT 10)
ORDER BY cnt DESC
"""

SERIES_PRICE_CHANGES_SQL = STAR_CTES_SQL + f"""
SELECT created_for, mid_change FROM fact
WHERE series_key = '{DEFAULT_SERIES}' AND mid_change IS NOT NULL
ORDER BY created_for NULLS LAST, released_on NULLS LAST, key
"""

COMMODITY_VOLATILITY_SQL = STAR_CTES_SQL + """,
dim_commodity AS (SELECT DISTINCT commodity_id, commodity AS commodity_, commodity_p1_id, commodity_p1,
       commodity_p2_id, commodity_p2 FROM price_assessments)
SELECT commodity, avg_price_cny, std_price_cny, std_price_cny / nullif(avg_price_cny, 0) AS cv_risk, n_points
FROM (
  SELECT c.commodity_ AS commodity, CAST(sum(f.assessment_mid) AS DOUBLE) / count(*) AS avg_price_cny,
         stddev_samp(CAST(f.assessment_mid AS DOUBLE)) AS std_price_cny, count(*) AS n_points
  FROM fact_ids f JOIN dim_commodity c ON c.commodity_id = f.commodity_id
  JOIN dim_metrics m ON m.currency_id = f.currency_id
  WHERE f.assessment_mid IS NOT NULL AND m.currency_code = 'CNY'
  GROUP BY c.commodity_ HAVING count(*) >= 10)
ORDER BY cv_risk DESC NULLS FIRST, commodity NULLS LAST LIMIT 10
"""

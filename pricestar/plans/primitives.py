"""The relational building blocks of the warehouse, each shown on staged assessments.

The star build and the reports are made of a small set of operations:
layer and table management, strict CSV reading, projections and filters,
attribute lookups and key joins, distinct and grouped aggregates, per-series
windows, sorts and scalar casts. Each job here runs one of them over the
given tables so it can be checked on its own; the ``*_SQL`` constants state
the expected result in plain SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestar.functions.columns import bounded_text, date_key, month_name, quarter_label, safe_divide
from pricestar.operators import reports
from pricestar.operators.dimensions import surrogate_dimension
from pricestar.plans.star import DEFAULT_SERIES, STAR_CTES_SQL, star_from
from pricestar.plans.warehouse import STAGING_TABLE, Warehouse, counts_frame, full_refresh
from pricestar.schema import (
    DIM_LOCATION,
    DIM_SERIES,
    DIM_TRADE,
    SEMI_STRUCTURED,
    STAGING_COLUMNS,
    STAGING_NAMES,
    STAGING_SCHEMA,
)
from pricestar.session import scratch_path
from pricestar.sources import feed
from pricestar.sources.tables import price_assessments

# --------------------------------------------------------------- CSV dialect

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "NULL",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_feed_csv(df: DataFrame, path: str, null_token: str = "NULL") -> None:
    """Write staging rows as delivered CSV files: upper-case header, feed order."""
    out = df.select(*[F.col(c).alias(c.upper()) for c in STAGING_NAMES])
    out.write.options(**{**CSV_WRITE_OPTIONS, "nullValue": null_token}).csv(path)


def _csv_copy(spark: SparkSession, data_dir: str, null_tokens: tuple[str, ...]) -> str:
    """Delivered CSV files of the staged assessments, one NULL spelling per part."""
    root = scratch_path(spark, "csv")
    pa = price_assessments(spark, data_dir)
    share = F.pmod(F.xxhash64("key", "released_on"), F.lit(len(null_tokens)))
    for i, token in enumerate(null_tokens):
        write_feed_csv(pa.where(share == i) if len(null_tokens) > 1 else pa, os.path.join(root, f"part{i}"), token)
    return root


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered CSV with the feed dialect: every field as text, header skipped."""
    path = _csv_copy(spark, data_dir, ("NULL",))
    schema = ", ".join(f"{c.upper()} string" for c in STAGING_NAMES)
    return spark.read.schema(schema).options(
        header="true", sep=",", quote='"', escape='"', nullValue="NULL", mode="FAILFAST"
    ).csv(os.path.join(path, "*")).select(*[F.col(c.upper()).alias(c) for c in STAGING_NAMES])


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of CSV files spelling NULL as ``NULL``, ``null`` and an empty field."""
    path = _csv_copy(spark, data_dir, ("NULL", "null", ""))
    return feed.load_strict(feed.read_landed_csv(spark, os.path.join(path, "*", "*.csv")))


def csv_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict, all-or-nothing load of delivered CSV files into typed staging rows."""
    path = _csv_copy(spark, data_dir, ("NULL",))
    return feed.load_strict(feed.read_landed_csv(spark, os.path.join(path, "*", "*.csv")))


# --------------------------------------------------------------- layers and tables

def layer_reset(spark: SparkSession, data_dir: str, namespace: str = "pricestar_layers") -> DataFrame:
    """Create the staging and warehouse layers anew, stage the assessments; rows per layer table."""
    wh = Warehouse(spark, namespace)
    wh.empty()
    counts = wh.replace({STAGING_TABLE: price_assessments(spark, data_dir)}, staging=True)
    return counts_frame(spark, {f"{wh.staging_ns}.{k}": v for k, v in counts.items()}, "table_name")


def staging_table(spark: SparkSession, data_dir: str, namespace: str = "pricestar_layers") -> DataFrame:
    """A typed staging table with the declared 51-column layout, filled and read back."""
    wh = Warehouse(spark, namespace)
    wh.reset()
    name = wh.name("typed_staging", staging=True)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, source="parquet", schema=STAGING_SCHEMA)
    price_assessments(spark, data_dir).select(*STAGING_NAMES).write.insertInto(name)
    return spark.table(name)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole stored table."""
    return price_assessments(spark, data_dir).select(*STAGING_NAMES)


def replace_table(spark: SparkSession, data_dir: str, namespace: str = "pricestar_layers") -> DataFrame:
    """Store a query result, replacing the earlier table without a moment of absence."""
    wh = Warehouse(spark, namespace)
    wh.reset()
    staged = price_assessments(spark, data_dir)
    wh.replace({"dim_location": staged.select("location_id").distinct()})
    wh.replace({"dim_location": staged.select(*DIM_LOCATION.attributes).distinct()})
    return wh.table("dim_location")


def insert_select(spark: SparkSession, data_dir: str, namespace: str = "pricestar_layers") -> DataFrame:
    """Append a distinct query result to a dimension, generating its ids."""
    wh = Warehouse(spark, namespace)
    wh.reset()
    name = wh.name("dim_trade_appended")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    dim = surrogate_dimension(price_assessments(spark, data_dir), DIM_TRADE).df
    wh.create(name, dim)
    dim.write.mode("append").saveAsTable(name)
    return spark.table(name)


def drop_staging(spark: SparkSession, data_dir: str, namespace: str = "pricestar_layers") -> DataFrame:
    """Stage, build the star, then drop staging; rows per table and whether staging remains."""
    wh = Warehouse(spark, namespace)
    wh.reset()
    wh.replace({STAGING_TABLE: price_assessments(spark, data_dir)}, staging=True)
    counts = full_refresh(wh, wh.table(STAGING_TABLE, staging=True))
    remains = wh.exists(STAGING_TABLE, staging=True)
    return spark.createDataFrame(
        [(t, n, remains) for t, n in counts.items()], "table_name string, row_count bigint, staging_remains boolean"
    )


# --------------------------------------------------------------- projections and filters

def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed and renamed columns of an aliased table."""
    a = price_assessments(spark, data_dir).alias("a")
    return a.select(
        F.col("a.key"), date_key("a.created_for").alias("time_id"), F.col("a.commodity").alias("commodity_"),
        F.col("a.commodity_p1").alias("commodity_group"),
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose price date is present."""
    return price_assessments(spark, data_dir).where(F.col("created_for").isNotNull()).select("key", "created_for")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of one series that carry a mid price."""
    pa = price_assessments(spark, data_dir)
    return pa.where((F.col("series_key") == DEFAULT_SERIES) & F.col("assessment_mid").isNotNull()).select(
        "key", "created_for", "assessment_mid"
    )


# --------------------------------------------------------------- joins

def join_lookup_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate ids looked up by several attributes; a NULL attribute gives a NULL id."""
    return star_from(spark, data_dir).fact_ids().select("key", "logistic_id", "trade_id", "currency_id")


def join_left_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with a dimension attribute, unmatched facts kept."""
    star = star_from(spark, data_dir)
    return star.fact_ids(ids=("trade",)).select("key", "trade_id").join(
        star.trade.for_lookup().select("trade_id", "delivery_timeframe"), "trade_id", "left"
    ).select("key", "delivery_timeframe")


def join_inner_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to a dimension by key, unmatched facts dropped."""
    star = star_from(spark, data_dir)
    return star.fact_ids(ids=()).select("key", "currency_id").join(
        star.metrics.for_lookup().select("currency_id", "currency_code"), "currency_id"
    ).select("key", "currency_code")


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to two dimensions, one of them filtered."""
    star = star_from(spark, data_dir)
    cny = star.metrics.for_lookup().where(F.col("currency_code") == "CNY").select("currency_id", "currency_code")
    return (
        star.fact_ids(ids=()).select("key", "commodity_id", "currency_id")
        .join(cny, "currency_id")
        .join(star.dim_commodity().select("commodity_id", "commodity_"), "commodity_id")
        .select("key", "commodity_", "currency_code")
    )


# --------------------------------------------------------------- aggregates

def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tuples, NULLs counting as equal."""
    return price_assessments(spark, data_dir).select(
        "currency", "currency_code", "currency_symbol", "measure_unit", "measure_unit_symbol"
    ).distinct()


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key."""
    return price_assessments(spark, data_dir).groupBy("trade_terms").agg(F.count(F.lit(1)).alias("cnt"))


def group_hidden_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped by two keys, showing one: labels can repeat."""
    star = star_from(spark, data_dir)
    return reports.currency_counts(star.fact_ids(ids=()), star.metrics.for_lookup())


def _mid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = price_assessments(spark, data_dir).where(F.col("assessment_mid").isNotNull())
    return pa.groupBy("commodity").agg(
        (F.sum("assessment_mid").cast("double") / F.count(F.lit(1))).alias("avg_mid"),
        F.stddev_samp(F.col("assessment_mid").cast("double")).alias("std_mid"),
        F.count(F.lit(1)).alias("n"),
    )


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-NULL mids per commodity."""
    return _mid_stats(spark, data_dir).select("commodity", "avg_mid")


def group_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the mids per commodity (NULL for one value)."""
    return _mid_stats(spark, data_dir).select("commodity", "std_mid")


def group_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of variation per commodity: NULL for a zero mean."""
    return _mid_stats(spark, data_dir).select("commodity", safe_divide("std_mid", "avg_mid").alias("cv"))


def having_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups with at least ten priced rows."""
    return _mid_stats(spark, data_dir).where(F.col("n") >= 10).select("commodity", "n")


# --------------------------------------------------------------- windows

def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from(spark, data_dir).fact()


def series_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows numbered per series from the newest."""
    return _fact(spark, data_dir).select("key", "series_key", "currency_id", "rn_in_series")


def series_previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous row's mid within each series."""
    return _fact(spark, data_dir).select("key", "series_key", "rn_in_series", "prev_mid")


def series_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference from the previous row's mid within each series."""
    return _fact(spark, data_dir).select("key", "series_key", "rn_in_series", "mid_change")


# --------------------------------------------------------------- sorts

def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups sorted by their count, largest first."""
    return group_count(spark, data_dir).orderBy(F.desc("cnt"), F.asc_nulls_last("trade_terms"))


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sorted by two keys, the second not shown."""
    pa = price_assessments(spark, data_dir)
    order = [F.asc_nulls_last(c) for c in ("created_for", "released_on", "key", "assessment_mid")]
    return pa.orderBy(*order).select(
        "created_for", "assessment_mid"
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest groups; ties at the cut broken by the group key."""
    return group_count(spark, data_dir).orderBy(F.desc("cnt"), F.asc_nulls_last("trade_terms")).limit(10)


# --------------------------------------------------------------- scalars

def cast_varchar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text bounded to a column's length limit; a longer value fails the job."""
    pa = price_assessments(spark, data_dir)
    return pa.select("key", *[bounded_text(c, DIM_SERIES.limits[c], c).alias(c) for c in
                              ("series_key", "originator", "price_item_type", "publish_status", "frequency")])


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices from text to exact decimals."""
    pa = price_assessments(spark, data_dir)
    return pa.select("key", *[F.col(c).cast("string").cast("decimal(18,5)").alias(c)
                              for c in ("assessment_low", "assessment_mid", "assessment_high")])


def cast_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and zone-less timestamps from text."""
    pa = price_assessments(spark, data_dir)
    return pa.select("key", F.col("created_for").cast("string").cast("date").alias("created_for"),
                     F.col("released_on").cast("string").cast("timestamp_ntz").alias("released_on"))


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booleans from text."""
    pa = price_assessments(spark, data_dir)
    return pa.select("key", F.col("terminated").cast("string").cast("boolean").alias("terminated"),
                     F.col("is_estimated").try_cast("boolean").alias("is_estimated"))


def date_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price dates as the number yyyymmdd."""
    return price_assessments(spark, data_dir).select("key", date_key("created_for").alias("time_id"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month, quarter and year of each price date."""
    d = F.col("created_for")
    return price_assessments(spark, data_dir).select(
        "key", F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def month_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full English month name of each price date."""
    return price_assessments(spark, data_dir).select("key", month_name("created_for").alias("month_name"))


def quarter_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Q1' to 'Q4' for each price date."""
    return price_assessments(spark, data_dir).select("key", quarter_label("created_for").alias("quarter"))


def decimal_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact width of each price band."""
    pa = price_assessments(spark, data_dir)
    return pa.select("key", (F.col("assessment_high") - F.col("assessment_low")).alias("band"))


def safe_divide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band width relative to the mid; NULL for a zero mid."""
    pa = price_assessments(spark, data_dir)
    band = (F.col("assessment_high") - F.col("assessment_low")).cast("double")
    return pa.select("key", safe_divide(band, F.col("assessment_mid").cast("double")).alias("rel_band"))


def variant_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-structured columns read as variants (JSON when valid, else a string) and written back as JSON."""
    pa = price_assessments(spark, data_dir)

    def as_variant(c: str):
        return F.coalesce(F.try_parse_json(c), F.col(c).cast("variant"))

    return pa.select("key", *[F.to_json(as_variant(c)).alias(c) for c in SEMI_STRUCTURED])


# --------------------------------------------------------------- modelling

def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surrogate-key dimension numbered 1..n: rows, smallest and largest id."""
    star = star_from(spark, data_dir)
    parts = []
    for name, numbered, col in (("dim_logistic", star.logistic, "logistic_id"),
                                ("dim_trade", star.trade, "trade_id"), ("dim_metrics", star.metrics, "currency_id")):
        parts.append(numbered.df.agg(
            F.lit(name).alias("dimension"), F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(col).alias("n_ids"), F.min(col).alias("min_id"), F.max(col).alias("max_id"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------- expected results as SQL

_ALL = ", ".join(STAGING_NAMES)
STAGED_ROWS_SQL = f"SELECT {_ALL} FROM price_assessments"
def _as_csv_text(name: str, dtype) -> str:
    kind = type(dtype).__name__
    if kind == "DateType":
        return f"strftime({name}, '%Y-%m-%d') AS {name}"
    if kind == "TimestampNTZType":
        return f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f') AS {name}"
    return f"CAST({name} AS VARCHAR) AS {name}"


CSV_SCAN_SQL = "SELECT " + ", ".join(_as_csv_text(n, t) for n, t in STAGING_COLUMNS) + " FROM price_assessments"
PROJECT_RENAME_SQL = """
SELECT key, CAST(year(created_for) * 10000 + month(created_for) * 100 + day(created_for) AS INT) AS time_id,
       commodity AS commodity_, commodity_p1 AS commodity_group FROM price_assessments
"""
FILTER_NOT_NULL_SQL = "SELECT key, created_for FROM price_assessments WHERE created_for IS NOT NULL"
FILTER_EQUALS_SQL = (f"SELECT key, created_for, assessment_mid FROM price_assessments "
                     f"WHERE series_key = '{DEFAULT_SERIES}' AND assessment_mid IS NOT NULL")
JOIN_LOOKUP_COMPOSITE_SQL = STAR_CTES_SQL + " SELECT key, logistic_id, trade_id, currency_id FROM fact_ids"
JOIN_LEFT_KEY_SQL = STAR_CTES_SQL + """
SELECT f.key, t.delivery_timeframe FROM fact_ids f LEFT JOIN dim_trade t ON t.trade_id = f.trade_id
"""
JOIN_INNER_KEY_SQL = STAR_CTES_SQL + """
SELECT f.key, m.currency_code FROM fact_ids f JOIN dim_metrics m ON m.currency_id = f.currency_id
"""
JOIN_STAR_SQL = STAR_CTES_SQL + """,
dim_commodity AS (SELECT DISTINCT commodity_id, commodity AS commodity_, commodity_p1_id, commodity_p1,
                         commodity_p2_id, commodity_p2 FROM price_assessments)
SELECT f.key, c.commodity_, m.currency_code FROM fact_ids f
JOIN dim_metrics m ON m.currency_id = f.currency_id AND m.currency_code = 'CNY'
JOIN dim_commodity c ON c.commodity_id = f.commodity_id
"""
DISTINCT_ROWS_SQL = ("SELECT DISTINCT currency, currency_code, currency_symbol, measure_unit, measure_unit_symbol "
                     "FROM price_assessments")
GROUP_COUNT_SQL = "SELECT trade_terms, count(*) AS cnt FROM price_assessments GROUP BY 1"
_STATS_SQL = """
SELECT commodity, CAST(sum(assessment_mid) AS DOUBLE) / count(*) AS avg_mid,
       stddev_samp(CAST(assessment_mid AS DOUBLE)) AS std_mid, count(*) AS n
FROM price_assessments WHERE assessment_mid IS NOT NULL GROUP BY 1
"""
GROUP_AVG_SQL = f"SELECT commodity, avg_mid FROM ({_STATS_SQL})"
GROUP_STDDEV_SQL = f"SELECT commodity, std_mid FROM ({_STATS_SQL})"
GROUP_CV_SQL = f"SELECT commodity, std_mid / nullif(avg_mid, 0) AS cv FROM ({_STATS_SQL})"
HAVING_MIN_COUNT_SQL = f"SELECT commodity, n FROM ({_STATS_SQL}) WHERE n >= 10"
SERIES_RECENCY_RANK_SQL = STAR_CTES_SQL + " SELECT key, series_key, currency_id, rn_in_series FROM fact"
SERIES_PREVIOUS_VALUE_SQL = STAR_CTES_SQL + " SELECT key, series_key, rn_in_series, prev_mid FROM fact"
SERIES_CHANGE_SQL = STAR_CTES_SQL + " SELECT key, series_key, rn_in_series, mid_change FROM fact"
SORT_DESC_SQL = GROUP_COUNT_SQL + " ORDER BY cnt DESC, trade_terms NULLS LAST"
SORT_MULTI_KEY_SQL = ("SELECT created_for, assessment_mid FROM price_assessments "
                      "ORDER BY created_for NULLS LAST, released_on NULLS LAST, key, assessment_mid NULLS LAST")
TOP_K_SQL = GROUP_COUNT_SQL + " ORDER BY cnt DESC, trade_terms NULLS LAST LIMIT 10"
CAST_VARCHAR_SQL = ("SELECT key, series_key, originator, price_item_type, publish_status, frequency "
                    "FROM price_assessments")
CAST_DECIMAL_SQL = "SELECT key, assessment_low, assessment_mid, assessment_high FROM price_assessments"
CAST_DATE_TIME_SQL = "SELECT key, created_for, released_on FROM price_assessments"
CAST_BOOLEAN_SQL = "SELECT key, terminated, TRY_CAST(is_estimated AS BOOLEAN) AS is_estimated FROM price_assessments"
DATE_KEY_SQL = ("SELECT key, CAST(year(created_for) * 10000 + month(created_for) * 100 + day(created_for) AS INT) "
                "AS time_id FROM price_assessments")
DATE_PARTS_SQL = ("SELECT key, day(created_for) AS day, month(created_for) AS month, quarter(created_for) AS quarter, "
                  "year(created_for) AS year FROM price_assessments")
MONTH_NAME_SQL = "SELECT key, monthname(created_for) AS month_name FROM price_assessments"
QUARTER_LABEL_SQL = "SELECT key, 'Q' || quarter(created_for) AS quarter FROM price_assessments"
DECIMAL_SUBTRACT_SQL = "SELECT key, assessment_high - assessment_low AS band FROM price_assessments"
SAFE_DIVIDE_SQL = ("SELECT key, CAST(assessment_high - assessment_low AS DOUBLE) / "
                   "nullif(CAST(assessment_mid AS DOUBLE), 0) AS rel_band FROM price_assessments")
SURROGATE_KEY_SQL = """
SELECT 'dim_logistic' AS dimension, count(*) AS n_rows, count(*) AS n_ids, 1 AS min_id, count(*) AS max_id
FROM (SELECT DISTINCT factory, transport, transport_type FROM price_assessments)
UNION ALL
SELECT 'dim_trade', count(*), count(*), 1, count(*) FROM (
  SELECT DISTINCT trade_terms, trade_terms_description, transaction_type, quote_approach, quote_measurement_style,
         delivery_timeframe, contract_period, delta_type FROM price_assessments)
UNION ALL
SELECT 'dim_metrics', count(*), count(*), 1, count(*) FROM (
  SELECT DISTINCT currency, currency_code, currency_symbol, measure_unit, measure_unit_symbol FROM price_assessments)
"""

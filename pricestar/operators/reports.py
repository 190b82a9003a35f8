"""The six dashboard reports over the star schema.

Each takes fact rows and the dimensions it reads. Counting reports only need
the fact's ids, so they can run on the fact before its window columns are
computed. Group keys are compared exactly; ties in the ranking are broken by
the group keys so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestar.functions.columns import safe_divide


def frequency_by_trade_attribute(fact: DataFrame, dim_trade: DataFrame, attribute: str) -> DataFrame:
    """Fact rows per non-NULL value of a dim_trade attribute, most common first."""
    joined = fact.select("trade_id").join(dim_trade.select("trade_id", attribute), "trade_id", "left")
    return (
        joined.where(F.col(attribute).isNotNull())
        .groupBy(attribute)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc(attribute))
    )


def delivery_timeframe_counts(fact: DataFrame, dim_trade: DataFrame) -> DataFrame:
    return frequency_by_trade_attribute(fact, dim_trade, "delivery_timeframe")


def trade_terms_counts(fact: DataFrame, dim_trade: DataFrame) -> DataFrame:
    return frequency_by_trade_attribute(fact, dim_trade, "trade_terms")


def currency_counts(fact: DataFrame, dim_metrics: DataFrame) -> DataFrame:
    """Fact rows per (currency code, currency name); only the code is shown."""
    joined = fact.select("currency_id").join(
        dim_metrics.select("currency_id", "currency_code", "currency"), "currency_id"
    )
    return (
        joined.groupBy("currency_code", "currency")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("currency_code"), F.asc_nulls_last("currency"))
        .select("currency_code", "cnt")
    )


def top_locations(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    """The k (location, type) groups with most joined fact rows; only the name is shown."""
    joined = fact.select("location_id").join(dim_location, "location_id")
    return (
        joined.groupBy("location", "location_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("location"), F.asc_nulls_last("location_type"))
        .limit(k)
        .select("location", "cnt")
    )


def series_price_changes(fact: DataFrame, series_key: str) -> DataFrame:
    """Non-NULL mid changes of one series by date, then release time."""
    return (
        fact.where((F.col("series_key") == series_key) & F.col("mid_change").isNotNull())
        .orderBy(F.asc_nulls_last("created_for"), F.asc_nulls_last("released_on"), F.asc_nulls_last("key"))
        .select("created_for", "mid_change")
    )


def commodity_volatility(fact: DataFrame, dim_commodity: DataFrame, dim_metrics: DataFrame,
                         currency_code: str = "CNY", min_points: int = 10, k: int = 10) -> DataFrame:
    """Commodities whose mids in one currency vary most relative to their mean.

    The filtered currency side is joined first; both dimensions are small
    and broadcast. The mean is the exact decimal sum over the count, as a
    double; ``cv_risk`` is NULL for a zero mean and ranks first.
    """
    metrics = dim_metrics.where(F.col("currency_code") == currency_code).select("currency_id")
    rows = (
        fact.where(F.col("assessment_mid").isNotNull())
        .select("currency_id", "commodity_id", "assessment_mid")
        .join(metrics, "currency_id")
        .join(dim_commodity.select("commodity_id", "commodity_"), "commodity_id")
    )
    stats = rows.groupBy(F.col("commodity_").alias("commodity")).agg(
        (F.sum("assessment_mid").cast("double") / F.count(F.lit(1))).alias("avg_price_cny"),
        F.stddev_samp(F.col("assessment_mid").cast("double")).alias("std_price_cny"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return (
        stats.withColumn("cv_risk", safe_divide("std_price_cny", "avg_price_cny"))
        .where(F.col("n_points") >= min_points)
        .orderBy(F.desc_nulls_first("cv_risk"), F.asc_nulls_last("commodity"))
        .limit(k)
        .select("commodity", "avg_price_cny", "std_price_cny", "cv_risk", "n_points")
    )

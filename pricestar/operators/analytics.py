"""Price-level comparisons, hierarchy rollups, cubes, pivots and sketches.

All are grouped aggregates: Spark computes partial aggregates per task
before the shuffle, so a hot group (one commodity or currency holding a
large share of rows) is combined map-side and shuffles one row per task.
Prices are only compared within one currency code and measure unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.functions.columns import year_month


def _price_stats() -> list[Column]:
    mid = F.col("assessment_mid")
    return [
        F.count(F.lit(1)).alias("n_prices"),
        (F.sum(mid).cast("double") / F.count(F.lit(1))).alias("avg_mid"),
        F.min(mid).alias("min_mid"),
        F.max(mid).alias("max_mid"),
    ]


def _priced(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("assessment_mid").isNotNull())


def price_levels(staging: DataFrame, by: list[str]) -> DataFrame:
    """Count, mean, min and max mid per group of ``by`` (NULL a group of its own)."""
    return _priced(staging).groupBy(*by).agg(*_price_stats())


def monthly_prices(staging: DataFrame) -> DataFrame:
    rows = _priced(staging).where(F.col("created_for").isNotNull())
    return rows.groupBy(
        "commodity_id", "currency_code", "measure_unit",
        F.year("created_for").cast("int").alias("year"), F.month("created_for").cast("int").alias("month"),
    ).agg(*_price_stats())


def hierarchy_rollup(staging: DataFrame) -> DataFrame:
    """Mean prices at every level of the commodity hierarchy, per currency and unit.

    One aggregation with four grouping sets; ``grouping_id`` tells a
    subtotal's NULL from a NULL id in the data.
    """
    rows = _priced(staging)
    cols = ["currency_code", "measure_unit", "commodity_p2_id", "commodity_p1_id", "commodity_id"]
    gid = F.col("_gid")
    grouped = rows.groupingSets([cols, cols[:4], cols[:3], cols[:2]], *cols).agg(
        *_price_stats(), F.grouping_id().alias("_gid")
    )
    return grouped.select(
        "currency_code", "measure_unit",
        F.when(gid == 0, F.lit("commodity")).when(gid == 1, F.lit("group"))
        .when(gid == 3, F.lit("family")).otherwise(F.lit("all")).alias("level"),
        "commodity_p2_id", "commodity_p1_id", "commodity_id",
        "n_prices", "avg_mid", "min_mid", "max_mid",
    )


def counts_cube(staging: DataFrame, dims: list[str]) -> DataFrame:
    """Row counts over every subset of ``dims``, with Spark's grouping id.

    The id has one bit per dimension, the first dimension the highest bit,
    set when the dimension is rolled up.
    """
    return staging.cube(*dims).agg(
        F.grouping_id(*dims).cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("n")
    ).select(*dims, "grouping_id", "n")


def month_pivot(staging: DataFrame, year: int, currency_code: str = "CNY", measure_unit: str = "tonne") -> DataFrame:
    """One row per commodity name with twelve monthly mean mids for ``year``.

    The twelve months are listed, so the pivot needs no extra pass to find
    its columns.
    """
    rows = _priced(staging).where(
        (F.col("currency_code") == currency_code) & (F.col("measure_unit") == measure_unit)
        & (F.col("created_for") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("created_for") <= F.lit(f"{year}-12-31").cast("date"))
    ).withColumn("_m", F.month("created_for"))
    out = rows.groupBy("commodity").pivot("_m", list(range(1, 13))).agg(
        (F.sum("assessment_mid").cast("double") / F.count(F.lit(1)))
    )
    return out.select("commodity", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def relative_spread(staging: DataFrame) -> DataFrame:
    """Mean and largest (high - low) / mid per commodity and quote style."""
    lo, mid, hi = F.col("assessment_low"), F.col("assessment_mid"), F.col("assessment_high")
    rows = staging.where(lo.isNotNull() & mid.isNotNull() & hi.isNotNull() & (mid > 0))
    rel = ((hi - lo) / mid).cast("double")
    return rows.groupBy("commodity_id", "quote_measurement_style").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(rel).alias("avg_rel_spread"),
        F.max(rel).alias("max_rel_spread"),
    )


def desk_activity(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("created_for").isNotNull())
    return rows.groupBy("originator", year_month("created_for").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("series_key").alias("n_series"),
        F.count(F.when(F.col("publish_status") == "Corrected", 1)).alias("n_corrected"),
    )


# ------------------------------------------------------------ sketches

def approx_distinct_series(staging: DataFrame) -> DataFrame:
    """Distinct series per commodity, counted exactly.

    There are few (commodity, series) pairs, and they are reduced map-side; a
    sketch would save nothing and be wrong by a whole series for small groups.
    """
    return staging.groupBy("commodity_id").agg(F.countDistinct("series_key").alias("n_series"))


def approx_quantiles(staging: DataFrame, by: list[str], value: Column, probs: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per group; each result is a value of the group.

    The rank error is at most n / ``accuracy``; n is exact.
    """
    q = F.percentile_approx(value, probs, accuracy)
    agg = staging.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def price_quantiles(staging: DataFrame) -> DataFrame:
    rows = _priced(staging)
    return approx_quantiles(rows, ["commodity_id", "currency_code", "measure_unit"],
                            F.col("assessment_mid"), [0.05, 0.5, 0.95], ["p05", "p50", "p95"])


def release_latency(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("created_for").isNotNull() & F.col("released_on").isNotNull())
    delay = F.timestamp_diff(
        "MICROSECOND", F.col("created_for").cast("timestamp_ntz"), F.col("released_on")
    ) / F.lit(3_600_000_000.0)
    return approx_quantiles(rows, ["originator"], delay, [0.5, 0.95], ["p50_hours", "p95_hours"])


def top_series(staging: DataFrame, k: int = 20) -> DataFrame:
    """The k series with most rows.

    Counts are exact: a grouped count combines map-side, so even a series
    holding a third of all rows costs one partial row per task, and the
    top-k is taken without a full sort.
    """
    return (
        staging.where(F.col("series_key").isNotNull())
        .groupBy("series_key").agg(F.count(F.lit(1)).alias("est_rows"))
        .orderBy(F.desc("est_rows"), F.asc("series_key"))
        .limit(k)
    )

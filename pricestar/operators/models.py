"""Learned views of price behaviour: series clusters, next-price forecasts, anomaly scores.

All models are fitted with distributed Spark operations: per-series least
squares from grouped sums, robust location and scale from quantile
sketches, and k-means from Spark ML on per-series feature vectors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestar.operators.dimensions import BROADCAST_MAX_ROWS
from pricestar.operators.series import day_prices, with_returns
from pricestar.session import checkpointed


# ------------------------------------------------------------ forecasting

def forecast_next(staging: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Next settled mid of each series from a per-series AR(1) least-squares fit.

    The model is ``p[t] = intercept + slope * p[t-1]`` over consecutive day
    prices, fitted from grouped sums (one pass, combined map-side). Series
    with fewer than ``min_pairs`` pairs, or constant previous prices, fall
    back to the last price. The next date is the last date plus the series'
    median spacing between dates.
    """
    r = with_returns(day_prices(staging))
    x = F.col("prev_mid").cast("double")
    y = F.col("mid").cast("double")
    pairs = r.where(F.col("prev_mid").isNotNull())
    fit = pairs.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        F.sum(y * y).alias("syy"),
        F.percentile_approx(F.datediff("created_for", "prev_date"), 0.5).alias("step_days"),
    )
    n = F.col("n_obs").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    ok = (F.col("n_obs") >= min_pairs) & (F.abs(den) > 1e-12 * F.greatest(F.lit(1.0), n * F.col("sxx")))
    slope = F.when(ok, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    intercept = F.when(ok, (F.col("sy") - slope * F.col("sx")) / n)
    last = day_prices(staging).groupBy("series_key").agg(
        F.max_by(F.struct("created_for", "mid"), "created_for").alias("_l"),
        F.count(F.lit(1)).alias("n_days"),
    )
    out = last.join(fit.withColumn("slope", slope).withColumn("intercept", intercept), "series_key", "left")
    last_mid = F.col("_l.mid").cast("double")
    forecast = F.coalesce(F.col("intercept") + F.col("slope") * last_mid, last_mid)
    # In-sample error of the fit: sum of squared residuals from the grouped sums.
    sse = (F.col("syy") - 2 * F.col("intercept") * F.col("sy") - 2 * F.col("slope") * F.col("sxy")
           + F.col("intercept") ** 2 * n + 2 * F.col("intercept") * F.col("slope") * F.col("sx")
           + F.col("slope") ** 2 * F.col("sxx"))
    return out.select(
        "series_key",
        F.col("_l.created_for").alias("last_date"),
        F.col("_l.mid").alias("last_mid"),
        F.date_add(F.col("_l.created_for"), F.coalesce(F.col("step_days"), F.lit(1)).cast("int")).alias("next_date"),
        forecast.alias("forecast_mid"),
        F.coalesce(F.col("n_obs"), F.lit(0)).alias("n_obs"),
        "slope", "intercept",
        F.sqrt(F.greatest(F.lit(0.0), sse) / n).alias("rmse"),
    )


# ------------------------------------------------------------ anomalies

def anomaly_scores(staging: DataFrame, threshold: float = 5.0, accuracy: int = 10_000) -> DataFrame:
    """Robust z-scores of each priced assessment within its commodity, currency and unit.

    The model per group is the median mid and the median absolute deviation
    (scaled by 1.4826 to estimate a standard deviation), both from quantile
    sketches. Groups are few (bounded by the product catalogue), so the
    model table is broadcast to score the rows.
    """
    keys = ["commodity_id", "currency_code", "measure_unit"]
    rows = staging.where(F.col("assessment_mid").isNotNull()).withColumn("_g", F.struct(*keys))
    mid = F.col("assessment_mid").cast("double")
    center = rows.groupBy("_g").agg(
        F.percentile_approx(mid, 0.5, accuracy).alias("median_mid"), F.count(F.lit(1)).alias("n_group")
    ).cache()
    small = center.count() <= BROADCAST_MAX_ROWS
    c = F.broadcast(center) if small else center
    spread = rows.join(c, "_g").groupBy("_g").agg(
        F.percentile_approx(F.abs(mid - F.col("median_mid")), 0.5, accuracy).alias("mad")
    )
    model = center.join(spread, "_g")
    scored = rows.join(F.broadcast(model) if small else model, "_g")
    scale = F.col("mad") * F.lit(1.4826)
    score = F.when(scale > 0, F.abs(mid - F.col("median_mid")) / scale)
    return scored.select(
        "key", "series_key", *keys, "created_for", "assessment_mid", "median_mid", "mad", "n_group",
        score.alias("score"), F.coalesce(score > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )


# ------------------------------------------------------------ clustering

def monthly_return_vectors(staging: DataFrame) -> DataFrame:
    """Per series: standardized month-over-month returns on a common calendar.

    Each series' monthly closes give returns for consecutive calendar
    months; they are centred and scaled per series (so distances reflect
    co-movement, not volatility) and laid out on the month grid of the data,
    zero where a series has no return.
    """
    days = day_prices(staging).withColumn("_m", F.trunc("created_for", "month"))
    closes = days.groupBy("series_key", "_m").agg(F.max_by("mid", "created_for").alias("close"))
    w = Window.partitionBy("series_key").orderBy("_m")
    rets = (
        closes.withColumn("_pm", F.lag("_m").over(w)).withColumn("_pc", F.lag("close").over(w))
        .where((F.col("_pm") == F.add_months("_m", -1)) & (F.col("_pc") != 0))
        .withColumn("ret", F.col("close").cast("double") / F.col("_pc").cast("double") - 1.0)
    )
    bounds = rets.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return rets.select("series_key", F.lit(None).alias("features"), F.lit(0).alias("n_months"))
    n_months = (bounds["hi"].year - bounds["lo"].year) * 12 + bounds["hi"].month - bounds["lo"].month + 1
    per = Window.partitionBy("series_key")
    # A constant price has no spread; its returns count as zero.
    z = F.try_divide(F.col("ret") - F.avg("ret").over(per) , F.stddev_samp("ret").over(per))
    rets = rets.withColumn("_z", F.coalesce(z, F.lit(0.0))).withColumn(
        "_i", F.months_between("_m", F.lit(bounds["lo"])).cast("int")
    )
    grouped = rets.groupBy("series_key").agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "_z"))).alias("_mp"), F.count(F.lit(1)).alias("n_months")
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(n_months - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("_mp"), i), F.lit(0.0)))
    return grouped.select("series_key", array_to_vector(dense).alias("features"), "n_months")


def cluster_series(staging: DataFrame, k: int = 8, min_months: int = 6, seed: int = 7) -> DataFrame:
    """Cluster series by the shape of their monthly return histories with k-means.

    Centres are fitted on series with at least ``min_months`` returns; others
    get the nearest centre too. A series without any return has no cluster.
    """
    every = staging.where(F.col("series_key").isNotNull()).select("series_key").distinct()
    vectors = monthly_return_vectors(staging)
    fitted = vectors.where(F.col("n_months") >= min_months).cache()
    n = fitted.count()
    if n == 0:
        fitted.unpersist()
        return every.join(vectors.select("series_key", "n_months"), "series_key", "left").select(
            "series_key", F.lit(None).cast("int").alias("cluster"), F.coalesce("n_months", F.lit(0)).cast("int").alias("n_months"),
            F.lit(None).cast("double").alias("distance"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(fitted)
    fitted.unpersist()
    centers = model.clusterCenters()
    spark = staging.sparkSession
    center_df = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centers)],
                                      "cluster int, center array<double>")
    out = model.transform(vectors).join(F.broadcast(center_df), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("center"), lambda a, b: (a - b) * (a - b))
    placed = checkpointed(out.select(
        "series_key", "cluster", "n_months", F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)).alias("distance")))
    return every.join(placed, "series_key", "left").select(
        "series_key", F.col("cluster").cast("int"), F.coalesce("n_months", F.lit(0)).cast("int").alias("n_months"), "distance")

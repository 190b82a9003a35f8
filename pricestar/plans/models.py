"""Correlation, clustering, forecasting and anomaly jobs over staged assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestar.operators import correlation, models
from pricestar.session import checkpointed
from pricestar.sources.tables import price_assessments


def commodity_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily returns between every pair of commodities."""
    return correlation.commodity_correlation(price_assessments(spark, data_dir), 30)


def commodity_correlation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodities clustered by strongly correlated daily returns."""
    pairs = checkpointed(correlation.commodity_correlation(price_assessments(spark, data_dir), 30))
    return correlation.correlation_components(pairs, 0.8)


def series_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series clustered by the shape of their monthly return histories."""
    return models.cluster_series(price_assessments(spark, data_dir))


def price_forecast_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next settled mid price of each series from its own history."""
    return models.forecast_next(price_assessments(spark, data_dir))


def price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of every priced assessment within its commodity, currency and unit."""
    return models.anomaly_scores(price_assessments(spark, data_dir))

"""Reading the stored input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def price_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_assessments")


def price_specifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_specifications")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")

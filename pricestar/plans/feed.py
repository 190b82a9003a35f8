"""Jobs over delivered CSV lines: strict load, quarantine, per-file summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestar.sources import feed
from pricestar.sources.tables import feed_lines


def feed_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of every delivered file copy that loads."""
    return feed.load_strict(feed_lines(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad data lines of every file copy with the first reason each fails."""
    return feed.quarantine(feed_lines(spark, data_dir))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file copy: data lines, bad lines and load status."""
    return feed.file_summary(feed_lines(spark, data_dir)).select(
        "file_name", "landed_at", "data_lines", "bad_lines", "status"
    )

"""A price star with a version for every month of deliveries, all of which stay readable.

The tables of a version are stored under names of their own. A version exists once its row in the table
``star_versions`` is written, after everything else, so all its tables appear at one moment: a reader who takes them
from one version never sees two builds mixed, and a stopped run leaves the last complete version current. One run at
a time may publish.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricestar.functions.columns import year_month
from pricestar.plans.warehouse import Warehouse, report_rows, run_id, star_reports, write_star
from pricestar.schema import STAGING_NAMES
from pricestar.session import checkpointed
from pricestar.sources import feed
from pricestar.sources.tables import feed_lines, price_assessments, table_path

VERSIONS = "star_versions"
REPORT_ROWS = "report_rows"
_VERSION_SCHEMA = StructType().add("version", "integer").add("month", "string").add("run", "string")


def versions(wh: Warehouse) -> list[Row]:
    """The complete versions (version, month, run) in order; one a month, so a short list."""
    return wh.lasting(VERSIONS, _VERSION_SCHEMA).orderBy("version").collect()


def read_version(wh: Warehouse, table: str, version: int | None = None) -> DataFrame:
    """A table of the star, or ``report_rows``, as the given version has it; without one, the latest."""
    known = {row["version"]: row["run"] for row in versions(wh)}
    if not known or (version is not None and version not in known):
        raise ValueError(f"{wh.namespace} has no version {'yet' if version is None else version}")
    return wh.lasting(f"{table}__{known[max(known) if version is None else version]}")


def publish_version(wh: Warehouse, staging: DataFrame, month: str | None, earlier: dict[str, str] | None = None) -> dict[str, str]:
    """Store the star of the staged rows and its reports as the next version; its stored tables.

    With the stored tables of an ``earlier`` version, the staged rows are added to that one's.
    """
    wh.reset()
    run = run_id()
    stored = write_star(wh, staging, run, earlier)
    reports = star_reports(lambda table: wh.spark.table(stored[table]))
    wh.write_version(REPORT_ROWS, report_rows(reports.__getitem__), run)
    number = max((row["version"] for row in versions(wh)), default=-1) + 1
    # One row in one file: it is there as a whole or not at all.
    wh.spark.createDataFrame([(number, month, run)], _VERSION_SCHEMA).coalesce(1).write.insertInto(wh.name(VERSIONS))
    return stored


def publish_months(wh: Warehouse, staging: DataFrame, lines: DataFrame) -> None:
    """Publish the staged rows as version 0, then a version for each month in which files landed.

    Each has the staged rows and those of all files landed up to the end of its month. Months that have a version keep
    it, so a rerun goes on where the last one stopped; files that land for such a month later count in the next one's.
    The first version of a run is built from all its rows, each further one by adding its month's rows to the last.
    """
    staged = staging.select(*STAGING_NAMES)
    published = versions(wh)
    last = None if published else publish_version(wh, staged, None)
    latest = max((row["month"] for row in published if row["month"]), default="")
    months = lines.select(year_month("landed_at").alias("month")).distinct().where(F.col("month") > latest)
    months = sorted(row["month"] for row in months.collect())
    if not months:
        return
    # A copy loads or not by itself and by what landed before it, so later files change nothing about it.
    delivered = checkpointed(feed.load_strict(lines, keep=["landed_at"]))
    for month in months:
        landed = year_month("landed_at")
        new = delivered.where(landed <= month if last is None else landed == month).select(*STAGING_NAMES)
        last = publish_version(wh, staged.unionByName(new) if last is None else new, month, last)


def report_history(wh: Warehouse) -> DataFrame:
    """The six dashboard reports as every version gave them."""
    found = wh.spark.createDataFrame([], "version int, month string, report string, label string, value double")
    for row in versions(wh):
        found = found.unionByName(wh.lasting(f"{REPORT_ROWS}__{row['run']}").withColumns(
            {"version": F.lit(row["version"]), "month": F.lit(row["month"]).cast("string")}))
    return found


def dashboard_history(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Publish a version of the star for each month of deliveries that has none yet; the reports of all versions.

    Each folder of deliveries has versions of its own unless ``namespace`` names them.
    """
    own = hashlib.sha256(table_path(data_dir, "feed_lines").encode()).hexdigest()[:12]
    wh = Warehouse(spark, namespace or f"pricestar_history_{own}")
    publish_months(wh, price_assessments(spark, data_dir), feed_lines(spark, data_dir))
    return report_history(wh)

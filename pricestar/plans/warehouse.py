"""Stored builds of the price warehouse: full refresh, CSV-to-star, reports, merges.

Tables live in the session catalog, in a staging namespace and a warehouse
namespace. Every build writes each table under a new versioned name
(``<table>__<run id>``); only after all tables of the build are written is
each published name repointed, as a view, at its new version, and older
versions are dropped. A failed or stopped run therefore never replaces or
half-writes a published table, and rerunning it writes fresh versions from
the inputs.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricestar.functions.columns import bounded_text
from pricestar.operators import reports
from pricestar.operators.dimensions import (
    BROADCAST_MAX_ROWS,
    append_members,
    natural_dimensions,
    surrogate_dimensions,
)
from pricestar.operators.facts import assemble_fact, extend_fact, renamed_currencies, rows_with_ids
from pricestar.plans.star import DEFAULT_SERIES
from pricestar.schema import (
    DIM_COMMODITY,
    DIM_LOCATION,
    DIM_LOGISTIC,
    DIM_METRICS,
    DIM_SERIES,
    DIM_TRADE,
    STAGING_LENGTH_LIMITS,
    STAGING_NAMES,
    STAGING_SCHEMA,
    SURROGATE_DIMENSIONS,
)
from pricestar.session import checkpointed
from pricestar.sources import feed
from pricestar.sources.tables import feed_lines, price_assessments, table_path

STAR_TABLES = ["dim_time", "dim_series", "dim_commodity", "dim_location", "dim_logistic", "dim_trade",
               "dim_metrics", "fact_price"]
REPORTS = ["delivery_timeframe_counts", "trade_terms_counts", "currency_counts", "top_locations",
           "series_price_changes", "commodity_volatility"]
STAGING_TABLE = "price_assessments"


#: Tables written by this process, which it may delete again.
_WRITTEN: set[str] = set()


def run_id() -> str:
    return f"{time.strftime('%Y%m%d%H%M%S')}_{uuid.uuid4().hex[:8]}"


@dataclass
class Warehouse:
    """Published tables of one warehouse namespace and its staging namespace."""

    spark: SparkSession
    namespace: str = "pricestar"
    staging_namespace: str | None = None

    @property
    def staging_ns(self) -> str:
        return self.staging_namespace or f"{self.namespace}_staging"

    def reset(self) -> None:
        """Create both namespaces if missing. Published tables stay until replaced."""
        for ns in (self.namespace, self.staging_ns):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")

    def empty(self) -> None:
        """Start both layers anew: no published table remains in either.

        Tables that this process wrote are dropped. Those of earlier runs and of
        others are only withdrawn from readers, if they were published here.
        """
        self.reset()
        for ns in (self.namespace, self.staging_ns):
            for t in self.spark.catalog.listTables(ns):
                name = f"{ns}.{t.name}"
                if t.tableType == "VIEW" and not t.isTemporary:
                    self.spark.sql(f"DROP VIEW IF EXISTS {name}")
                elif name in _WRITTEN:
                    self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                    _WRITTEN.discard(name)

    def name(self, table: str, staging: bool = False) -> str:
        return f"{self.staging_ns if staging else self.namespace}.{table}"

    def table(self, table: str, staging: bool = False) -> DataFrame:
        return self.spark.table(self.name(table, staging))

    def exists(self, table: str, staging: bool = False) -> bool:
        return self.spark.catalog.tableExists(self.name(table, staging))

    def lasting(self, table: str, schema: StructType | None = None, staging: bool = False) -> DataFrame:
        """A stored table that later runs go on with, created if there is none yet.

        Where the catalog lasts no longer than a session, the table's files in the warehouse folder are found again.
        """
        if not self.exists(table, staging):
            self.reset()
            namespace = self.staging_ns if staging else self.namespace
            folder = self.spark.sql(f"DESCRIBE NAMESPACE {namespace}").where("info_name = 'Location'").first()["info_value"]
            self.spark.catalog.createTable(self.name(table, staging), path=f"{folder}/{table}", source="parquet", schema=schema)
        return self.table(table, staging)

    # -------------------------------------------------------------- writing

    def write_version(self, table: str, df: DataFrame, run: str, staging: bool = False) -> str:
        """Write ``df`` as a new version of ``table``; nothing is published yet."""
        versioned = self.name(f"{table}__{run}", staging)
        _WRITTEN.add(versioned)
        df.write.format("parquet").mode("errorifexists").saveAsTable(versioned)
        return versioned

    def create(self, name: str, like: DataFrame) -> None:
        """Create an empty table with the columns of ``like``."""
        _WRITTEN.add(name)
        like.limit(0).write.format("parquet").saveAsTable(name)

    def publish(self, versions: dict[str, str], staging: bool = False) -> None:
        """Point each published name at its new version, then drop older versions.

        If one name can't be moved, those already moved go back to their earlier version.
        """
        earlier = {table: self._published_version(table, staging) for table in versions}
        moved = []
        try:
            for table, versioned in versions.items():
                self._point(table, versioned, staging)
                moved.append(table)
        except Exception:
            for table in moved:
                self._point(table, earlier[table], staging)
            raise
        self._drop_old_versions(versions, staging)

    def _published_version(self, table: str, staging: bool) -> str | None:
        """The versioned table behind a published name; None if nothing is published."""
        if not self.exists(table, staging):
            return None
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table, staging)}").where("col_name = 'View Text'").first()
        return details["data_type"].rpartition(" FROM ")[2] if details else None

    def _point(self, table: str, versioned: str | None, staging: bool) -> None:
        """Make a published name show a version, or nothing."""
        if versioned is None:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name(table, staging)}")
        else:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table, staging)} AS SELECT * FROM {versioned}")

    def _drop_old_versions(self, keep: dict[str, str], staging: bool) -> None:
        """Drop every version of the given tables except the one kept for each."""
        ns = self.staging_ns if staging else self.namespace
        patterns = {t: re.compile(rf"^{re.escape(t)}__\d{{14}}_[0-9a-f]{{8}}$") for t in keep}
        for t in self.spark.catalog.listTables(ns):
            for table, pattern in patterns.items():
                if pattern.match(t.name) and f"{ns}.{t.name}" != keep[table]:
                    self.spark.sql(f"DROP TABLE IF EXISTS {ns}.{t.name}")

    def replace(self, tables: dict[str, DataFrame], staging: bool = False) -> dict[str, int]:
        """Write all tables as new versions, then publish them together; returns row counts."""
        run = run_id()
        versions = {t: self.write_version(t, df, run, staging) for t, df in tables.items()}
        self.publish(versions, staging)
        return {t: self.spark.table(v).count() for t, v in versions.items()}

    def drop(self, table: str, staging: bool = False) -> None:
        """Drop a published table: its view or external entry and every version behind it."""
        ns = self.staging_ns if staging else self.namespace
        if self.exists(table, staging):
            kind = self.spark.catalog.getTable(f"{ns}.{table}").tableType
            self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {ns}.{table}")
        self._drop_old_versions({table: ""}, staging)


def counts_frame(spark: SparkSession, counts: dict[str, int], label: str) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{label} string, row_count bigint")


# --------------------------------------------------------------- the build

def write_fact(wh: Warehouse, staging: DataFrame, run: str, earlier: dict[str, str] | None = None) -> dict[str, str]:
    """Write the surrogate-key dimensions, then the fact; the versions by table.

    The fact looks its ids up in the written dimensions, so both always agree.
    With the versions of an ``earlier`` star, the staged rows are added to its
    rows, and ids that it has stay.
    """
    versions: dict[str, str] = {}
    if earlier is None:
        numbered = surrogate_dimensions(staging, SURROGATE_DIMENSIONS)
        members = {name: dimension.df for name, dimension in numbered.items()}
        rows = {name: dimension.rows for name, dimension in numbered.items()}
    else:
        existing = {spec.name: wh.spark.table(earlier[spec.name]) for spec in SURROGATE_DIMENSIONS}
        appended = append_members(existing, staging, SURROGATE_DIMENSIONS)
        members = {name: dimension.drop("is_new") for name, dimension in appended.items()}
        rows = {name: dimension.count() for name, dimension in members.items()}
    for spec in SURROGATE_DIMENSIONS:
        versions[spec.name] = wh.write_version(spec.name, members[spec.name], run)

    def stored(spec):
        df = wh.spark.table(versions[spec.name])
        return F.broadcast(df) if rows[spec.name] <= BROADCAST_MAX_ROWS else df

    bounded = staging.withColumns({
        c: bounded_text(c, STAGING_LENGTH_LIMITS[c], f"fact_price.{c}") for c in ("key", "series_key", "commodity_id")
    })
    dimensions = stored(DIM_LOGISTIC), stored(DIM_TRADE), stored(DIM_METRICS)
    if earlier is None:
        fact = assemble_fact(bounded, *dimensions)
    else:
        before = wh.spark.table(earlier["fact_price"])
        renamed = renamed_currencies(before, existing[DIM_METRICS.name], appended[DIM_METRICS.name].where("is_new"))
        added = rows_with_ids(bounded, *dimensions)
        fact = extend_fact(before, checkpointed(added.unionByName(renamed, allowMissingColumns=True)))
    versions["fact_price"] = wh.write_version("fact_price", fact, run)
    return versions


def write_star(wh: Warehouse, staging: DataFrame, run: str, earlier: dict[str, str] | None = None) -> dict[str, str]:
    """Write the seven dimensions and the fact; the versions by table. Nothing is published yet.

    With the versions of an ``earlier`` star, the new one has its rows and the staged ones.
    """
    natural = natural_dimensions(staging, [DIM_SERIES, DIM_COMMODITY, DIM_LOCATION])
    if earlier is not None:
        natural = {name: wh.spark.table(earlier[name]).unionByName(df).distinct() for name, df in natural.items()}
    versions = {name: wh.write_version(name, natural[name], run)
                for name in ("dim_time", DIM_SERIES.name, DIM_COMMODITY.name, DIM_LOCATION.name)}
    return versions | write_fact(wh, staging, run, earlier)


def build_star(wh: Warehouse, staging: DataFrame) -> dict[str, int]:
    """Build and publish the seven dimensions and the fact from ``staging``.

    A value longer than its column's length limit, the fact's key included,
    fails the build before anything is published.
    """
    versions = write_star(wh, staging, run_id())
    wh.publish(versions)
    return {t: wh.spark.table(versions[t]).count() for t in STAR_TABLES}


def full_refresh(wh: Warehouse, staging: DataFrame) -> dict[str, int]:
    """Rebuild and publish the star from ``staging``, then drop the staged table.

    The build reads ``staging`` once per stage; a staged copy in the staging
    namespace (left by a load) is dropped only after the star is published.
    The source of ``staging`` itself is never modified.
    """
    wh.reset()
    counts = build_star(wh, staging)
    wh.drop(STAGING_TABLE, staging=True)
    return counts


def csv_to_star(wh: Warehouse, lines: DataFrame) -> dict[str, int]:
    """The whole job: strict load of delivered lines into staging, the star build, clean-up.

    Staging is written as a table of the rows of every file copy that loads;
    it is dropped once the star is published.
    """
    wh.reset()
    wh.drop(STAGING_TABLE, staging=True)
    loaded = feed.load_strict(lines)
    staged = wh.replace({STAGING_TABLE: loaded}, staging=True)
    counts = build_star(wh, wh.table(STAGING_TABLE, staging=True))
    wh.drop(STAGING_TABLE, staging=True)
    return {"staging": staged[STAGING_TABLE], **counts}


def star_reports(table: Callable[[str], DataFrame], series_key: str = DEFAULT_SERIES) -> dict[str, DataFrame]:
    """The six dashboard reports over the star whose tables ``table`` returns by name."""
    fact = table("fact_price")
    trade = F.broadcast(table("dim_trade"))
    metrics = F.broadcast(table("dim_metrics"))
    return {
        "delivery_timeframe_counts": reports.delivery_timeframe_counts(fact, trade),
        "trade_terms_counts": reports.trade_terms_counts(fact, trade),
        "currency_counts": reports.currency_counts(fact, metrics),
        "top_locations": reports.top_locations(fact, table("dim_location")),
        "series_price_changes": reports.series_price_changes(fact, series_key),
        "commodity_volatility": reports.commodity_volatility(fact, table("dim_commodity"), metrics),
    }


def refresh_reports(wh: Warehouse, series_key: str = DEFAULT_SERIES) -> dict[str, int]:
    """Compute the six dashboard reports from the published star and store them together."""
    return wh.replace(star_reports(wh.table, series_key))


#: The column that labels a report's rows, and the one with their value.
REPORT_COLUMNS = {
    "delivery_timeframe_counts": ("delivery_timeframe", "cnt"),
    "trade_terms_counts": ("trade_terms", "cnt"),
    "currency_counts": ("currency_code", "cnt"),
    "top_locations": ("location", "cnt"),
    "series_price_changes": ("created_for", "mid_change"),
    "commodity_volatility": ("commodity", "cv_risk"),
}


def report_rows(table: Callable[[str], DataFrame]) -> DataFrame:
    """All dashboard reports, which ``table`` returns by name, as rows of report, label and value."""
    parts = [
        table(name).select(F.lit(name).alias("report"), F.col(label).cast("string").alias("label"),
                              F.col(value).cast("double").alias("value"))
        for name, (label, value) in REPORT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def folder_to_reports(wh: Warehouse, folder: str, series_key: str = DEFAULT_SERIES) -> DataFrame:
    """The whole process from a folder of CSV files: strict load, star build, stored reports.

    A file with a bad line loads nothing. A value beyond its column's length
    limit stops the build before anything is published.
    """
    csv_to_star(wh, feed.read_landed_csv(wh.spark, folder))
    refresh_reports(wh, series_key)
    return report_rows(wh.table)


def upsert_by_key(target: DataFrame, source: DataFrame) -> DataFrame:
    """One current row per assessment key from staged rows and a new delivery.

    For each non-NULL key the row with the latest ``released_on`` wins (NULL
    earliest); on a tie a delivered row beats a staged one, then the later
    landed copy, then the higher line number. Rows with a NULL key are kept
    as they are. The choice is a grouped ``max_by``, combined map-side.
    """
    t = target.select(*STAGING_NAMES, F.lit(0).alias("_src"),
                      F.lit(None).cast("timestamp_ntz").alias("_landed"), F.lit(None).cast("long").alias("_line"))
    s = source.select(*STAGING_NAMES, F.lit(1).alias("_src"), F.col("landed_at").alias("_landed"),
                      F.col("line_no").alias("_line"))
    rows = t.unionByName(s)
    keyed = rows.where(F.col("key").isNotNull())
    rank = F.struct(F.col("released_on"), "_src", "_landed", "_line",
                    *[F.col(c) for c in STAGING_NAMES if c not in ("key", "released_on")])
    merged = keyed.groupBy("key").agg(F.max_by(F.struct(*STAGING_NAMES), rank).alias("_r")).select("_r.*")
    return merged.unionByName(rows.where(F.col("key").isNull()).select(*STAGING_NAMES))


def member_append(wh: Warehouse, new_rows: DataFrame) -> DataFrame:
    """Append members first seen in ``new_rows`` to the stored dimensions; existing ids never change.

    Returns every member after the append: dimension name, attribute tuple,
    whether it is new, and its id.
    """
    parts = []
    tables = {}
    existing = {spec.name: wh.table(spec.name) for spec in SURROGATE_DIMENSIONS}
    appended = append_members(existing, new_rows, SURROGATE_DIMENSIONS)
    for spec in SURROGATE_DIMENSIONS:
        members = checkpointed(appended[spec.name])
        tables[spec.name] = members.drop("is_new")
        label = spec.name.removeprefix("dim_")
        parts.append(members.select(
            F.lit(label).alias("dimension"),
            F.array(*[F.col(a).cast("string") for a in spec.attributes]).alias("attributes"),
            "is_new",
            F.col(spec.id_column).alias("member_id"),
        ))
    wh.replace(tables)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ the jobs

def stage_external(wh: Warehouse, path: str) -> DataFrame:
    """Register stored assessments as the staging table without copying them.

    The staging table is external: dropping it after the build removes the
    catalog entry and never the files it points at.
    """
    wh.reset()
    wh.drop(STAGING_TABLE, staging=True)  # a stopped build may have left its entry
    wh.spark.catalog.createTable(wh.name(STAGING_TABLE, staging=True), path=path, source="parquet")
    return wh.table(STAGING_TABLE, staging=True)


def warehouse_full_refresh(spark: SparkSession, data_dir: str, namespace: str = "pricestar") -> DataFrame:
    """Rebuild and publish the star from the staged assessments; row count per table."""
    wh = Warehouse(spark, namespace)
    staged = stage_external(wh, table_path(data_dir, STAGING_TABLE))
    counts = full_refresh(wh, staged)
    return counts_frame(spark, counts, "table_name")


def csv_to_star_refresh(spark: SparkSession, data_dir: str, namespace: str = "pricestar_csv") -> DataFrame:
    """Strict CSV load of the delivered lines, star build and clean-up; row count per table."""
    counts = csv_to_star(Warehouse(spark, namespace), feed_lines(spark, data_dir))
    return counts_frame(spark, counts, "table_name")


def dashboard_refresh(spark: SparkSession, data_dir: str, namespace: str = "pricestar") -> DataFrame:
    """Rebuild the star, then store the six dashboard reports from that one build."""
    wh = Warehouse(spark, namespace)
    full_refresh(wh, stage_external(wh, table_path(data_dir, STAGING_TABLE)))
    return counts_frame(spark, refresh_reports(wh), "report_name")


def staging_upsert_by_key(spark: SparkSession, data_dir: str, namespace: str = "pricestar_merge") -> DataFrame:
    """Merge the loadable delivered rows into staging by key and store the result as staging."""
    wh = Warehouse(spark, namespace)
    wh.reset()
    source = feed.load_strict(feed_lines(spark, data_dir), keep=["landed_at", "line_no"])
    merged = upsert_by_key(price_assessments(spark, data_dir), source)
    wh.replace({STAGING_TABLE: merged}, staging=True)
    return wh.table(STAGING_TABLE, staging=True)


def dimension_member_append(spark: SparkSession, data_dir: str, namespace: str = "pricestar_members") -> DataFrame:
    """Store the surrogate-key dimensions of the staged rows, then append members first seen in the delivered rows."""
    wh = Warehouse(spark, namespace)
    wh.reset()
    built = surrogate_dimensions(price_assessments(spark, data_dir), SURROGATE_DIMENSIONS)
    wh.replace({name: numbered.df for name, numbered in built.items()})
    return member_append(wh, feed.load_strict(feed_lines(spark, data_dir)))


def stored_fact(spark: SparkSession, data_dir: str, namespace: str = "pricestar_fact") -> DataFrame:
    """Store the price fact together with the dimensions that its ids refer to; the stored fact."""
    wh = Warehouse(spark, namespace)
    wh.reset()
    wh.publish(write_fact(wh, price_assessments(spark, data_dir), run_id()))
    return wh.table("fact_price")


#: A delivery's rows and its files, with the delivery's id.
_DELIVERED = {
    "delivered_rows": STAGING_SCHEMA,
    "delivered_files": StructType().add("file_name", "string").add("landed_at", "timestamp_ntz").add(
        "data_lines", "long").add("bad_lines", "long").add("status", "string"),
}


def append_delivery(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Append the rows of newly delivered files to the staging table; all its rows.

    A file name that any earlier delivery had adds nothing. ``delivered_files``
    records every file copy and whether it was loaded. It is written after the
    rows, and only rows of the deliveries in it are staged: those of a run that
    stopped part-way stay invisible, and the next run loads its files again.
    """
    wh.reset()
    for table, schema in _DELIVERED.items():
        wh.lasting(table, StructType([*schema]).add("delivery", "string"), staging=True)
    known = checkpointed(wh.table("delivered_files", staging=True).select("file_name", "landed_at"))
    new = lines.join(known, ["file_name", "landed_at"], "left_anti")
    again = known.select("file_name", F.lit(True).alias("again")).distinct()
    status = F.when((F.col("status") == "loaded") & F.col("again"), "duplicate").otherwise(F.col("status"))
    files = checkpointed(feed.file_summary(new).join(again, "file_name", "left").withColumn("status", status))
    if not files.isEmpty():
        delivery = F.lit(run_id()).alias("delivery")
        for table, rows in (("delivered_rows", feed.load_strict(new, summary=files)), ("delivered_files", files)):
            rows.select(*_DELIVERED[table].names, delivery).write.insertInto(wh.name(table, staging=True))
    wh.spark.sql(f"""
        CREATE OR REPLACE VIEW {wh.name(STAGING_TABLE, staging=True)} AS
        SELECT {", ".join(f"`{c}`" for c in STAGING_NAMES)} FROM {wh.name("delivered_rows", staging=True)}
        WHERE delivery IN (SELECT delivery FROM {wh.name("delivered_files", staging=True)})""")
    return wh.table(STAGING_TABLE, staging=True)


def stored_delivery(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Load the delivered files that are new into the staging table; all its rows.

    Each folder of deliveries has a staging table of its own unless ``namespace`` names one.
    """
    own = hashlib.sha256(table_path(data_dir, "feed_lines").encode()).hexdigest()[:12]
    return append_delivery(Warehouse(spark, namespace or f"pricestar_delivery_{own}"), feed_lines(spark, data_dir))


def stored_quarantine(spark: SparkSession, data_dir: str, namespace: str = "pricestar_delivery") -> DataFrame:
    """Store the bad lines of the delivered files, each with its first fault, for repair; the stored lines."""
    wh = Warehouse(spark, namespace)
    wh.reset()
    wh.replace({"quarantined_lines": feed.quarantine(feed_lines(spark, data_dir))}, staging=True)
    return wh.table("quarantined_lines", staging=True)

"""Dimension building: distinct attribute tuples, length limits, surrogate ids.

Every dimension is ``SELECT DISTINCT`` over staging columns (NULLs count as
equal and tuples with NULLs are kept). Distinct runs as a partial hash
aggregate before the shuffle, so a hot attribute tuple is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestar.functions.columns import bounded_text, date_key, month_name, quarter_label
from pricestar.schema import DimensionSpec
from pricestar.session import checkpointed

# Largest dimension we broadcast to the fact's lookup joins. The row count is
# known exactly once ids are assigned, so the broadcast size is checked, not
# assumed; above the limit the lookup falls back to a shuffled join. At a few
# hundred bytes per attribute tuple this keeps a broadcast near 100 MB.
BROADCAST_MAX_ROWS = 250_000


def distinct_attributes(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct tuples of the dimension's attributes, with length limits enforced.

    A value longer than its limit raises an error when the job runs, so a
    build that would truncate or reject a value fails before anything is
    published.
    """
    cols = []
    for out, src in spec.columns:
        c = F.col(src)
        if out in spec.limits:
            c = bounded_text(c, spec.limits[out], f"{spec.name}.{out}")
        cols.append(c.alias(out))
    return staging.select(*cols).distinct()


@dataclass
class Numbered:
    """A DataFrame with consecutive ids and its exact row count."""

    df: DataFrame
    rows: int

    def for_lookup(self) -> DataFrame:
        """The dimension, marked for broadcast when its size is within bounds."""
        return F.broadcast(self.df) if self.rows <= BROADCAST_MAX_ROWS else self.df


def with_consecutive_ids(df: DataFrame, id_column: str, order_cols: list[str]) -> Numbered:
    """Number the rows of ``df`` 1..n without routing them through one task.

    Rows are range-partitioned and sorted by ``order_cols`` (NULLs last), so
    partition i holds the i-th slice of the global order, then checkpointed
    to ``spark.checkpoint.dir`` so that partition contents are fixed. Each
    partition's rows are counted (one small row per partition) and turned
    into start offsets; a row's id is its partition's offset plus its
    position in the partition, i.e. its rank in the global order. Ids are
    reproducible for the same input, and the checkpoint cuts the lineage
    back to staging.
    """
    spark = df.sparkSession
    order = [F.asc_nulls_last(c) for c in order_cols]
    fixed = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order))
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    off_rows = offsets.collect()  # one row per partition
    total = int(sum(r["_n"] for r in off_rows))
    off_df = spark.createDataFrame([(r["_pid"], int(r["_off"])) for r in off_rows], "_pid int, _off long")
    numbered = (
        tagged.join(F.broadcast(off_df), "_pid")
        .withColumn(id_column, (F.col("_off") + F.col("_pos") + 1).cast("long"))
        .select(id_column, *df.columns)
    )
    # Materialized, so that every use reads the same ids from a plain scan.
    return Numbered(checkpointed(numbered), total)


def surrogate_dimensions(staging: DataFrame, specs: list[DimensionSpec],
                         existing: dict[str, DataFrame] | None = None) -> dict[str, Numbered]:
    """Several surrogate-key dimensions from one scan of staging.

    The distinct tuples of every dimension come from a single aggregation
    with one grouping set per dimension (the grouping id tells them apart,
    so a NULL attribute is never confused with a column the dimension does
    not have). All tuples are then range-partitioned by (dimension,
    attributes), checkpointed once and counted once per (partition,
    dimension); a tuple's id is its dimension's offset in the partition plus
    its position there, i.e. its rank within its own dimension.

    With ``existing`` dimensions (by name, with their id columns), only
    tuples they lack are returned (compared with NULLs equal), numbered
    from each dimension's current maximum id plus one.
    """
    columns: list[str] = []
    limits: dict[str, tuple[int, str]] = {}
    for spec in specs:
        for out, src in spec.columns:
            if out not in columns:
                columns.append(out)
            if out in spec.limits:
                limits[out] = (spec.limits[out], f"{spec.name}.{out}")
    n = len(columns)
    gids = {}
    for spec in specs:
        gids[spec.name] = sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in spec.attributes)
    sources = {out: src for spec in specs for out, src in spec.columns}
    rows = staging.select(*[
        (bounded_text(F.col(sources[c]), *limits[c]) if c in limits else F.col(sources[c])).alias(c)
        for c in columns
    ])
    grouped = rows.groupingSets([spec.attributes for spec in specs], *columns).agg(
        F.grouping_id().alias("_gid")
    )
    base = {gids[spec.name]: 0 for spec in specs}
    if existing:
        known = None
        for spec in specs:
            dim = existing[spec.name]
            part = dim.select(
                F.lit(gids[spec.name]).alias("_gid"),
                F.struct(*[(F.col(c) if c in spec.attributes else F.lit(None).cast("string")).alias(c)
                           for c in columns]).alias("_k"),
            )
            known = part if known is None else known.unionByName(part)
            top = dim.agg(F.max(spec.id_column)).collect()[0][0]
            base[gids[spec.name]] = int(top or 0)
        grouped = grouped.withColumn("_k", F.struct(*columns)).join(known, ["_gid", "_k"], "left_anti").drop("_k")
    order = [F.asc("_gid"), *[F.asc_nulls_last(c) for c in columns]]
    fixed = checkpointed(grouped.repartitionByRange(*order).sortWithinPartitions(*order))
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    # One small row per (partition, dimension): how many tuples, where they start.
    counts = tagged.groupBy("_pid", "_gid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy("_gid").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).collect()
    spark = staging.sparkSession
    off_df = spark.createDataFrame(
        [(r["_pid"], r["_gid"], base.get(r["_gid"], 0) + int(r["_off"]) - int(r["_first"])) for r in offsets],
        "_pid int, _gid int, _shift long",
    )
    totals: dict[int, int] = {}
    for r in offsets:
        totals[r["_gid"]] = totals.get(r["_gid"], 0) + int(r["_n"])
    # Materialized, so that every use reads the same ids from a plain scan.
    numbered = checkpointed(tagged.join(F.broadcast(off_df), ["_pid", "_gid"]).select(
        (F.col("_shift") + F.col("_pos") + 1).cast("long").alias("_id"), "_gid", *columns
    ))
    out = {}
    for spec in specs:
        g = gids[spec.name]
        df = numbered.where(F.col("_gid") == g).select(F.col("_id").alias(spec.id_column), *spec.attributes)
        out[spec.name] = Numbered(df, totals.get(g, 0))
    return out


def surrogate_dimension(staging: DataFrame, spec: DimensionSpec) -> Numbered:
    """A distinct dimension with generated ids 1..n in ``spec.id_column``."""
    return with_consecutive_ids(distinct_attributes(staging, spec), spec.id_column, spec.attributes)


def natural_dimension(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    return distinct_attributes(staging, spec)


def natural_dimensions(staging: DataFrame, specs: list[DimensionSpec],
                       date_column: str = "created_for") -> dict[str, DataFrame]:
    """The calendar and natural-key dimensions from one scan of staging.

    One aggregation with a grouping set per dimension (plus one for the price
    date) yields every distinct tuple; the result is checkpointed once and
    each dimension is a filter on its grouping id.
    """
    columns: list[str] = []
    exprs = {}
    for spec in specs:
        for out, src in spec.columns:
            if out not in columns:
                columns.append(out)
                c = F.col(src)
                if out in spec.limits:
                    c = bounded_text(c, spec.limits[out], f"{spec.name}.{out}")
                exprs[out] = c.alias(out)
    columns.append("_date")
    exprs["_date"] = F.col(date_column).alias("_date")
    sets = [spec.attributes for spec in specs] + [["_date"]]
    n = len(columns)

    def gid(attrs: list[str]) -> int:
        return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in attrs)

    grouped = checkpointed(
        staging.select(*[exprs[c] for c in columns])
        .groupingSets(sets, *columns)
        .agg(F.grouping_id().alias("_gid"))
    )
    out = {spec.name: grouped.where(F.col("_gid") == gid(spec.attributes)).select(*spec.attributes)
           for spec in specs}
    dates = grouped.where((F.col("_gid") == gid(["_date"])) & F.col("_date").isNotNull()).select(
        F.col("_date").alias(date_column)
    )
    out["dim_time"] = time_dimension(dates, date_column, distinct=False)
    return out


def time_dimension(staging: DataFrame, date_column: str = "created_for", distinct: bool = True) -> DataFrame:
    """Calendar attributes of each observed, non-NULL price date."""
    d = F.col("d")
    dates = staging.select(F.col(date_column).alias("d")).where(d.isNotNull())
    return (
        (dates.distinct() if distinct else dates)
        .select(
            date_key(d).alias("time_id"),
            F.dayofmonth(d).alias("day"),
            F.month(d).alias("month"),
            month_name(d).alias("month_name"),
            quarter_label(d).alias("quarter"),
            F.year(d).alias("year"),
        )
    )


def append_members(existing: dict[str, DataFrame], new_rows: DataFrame,
                   specs: list[DimensionSpec]) -> dict[str, DataFrame]:
    """Existing members with their ids, plus tuples of ``new_rows`` each dimension lacks.

    Tuples are compared with NULLs equal. New members of every dimension are
    found and numbered in one pass over ``new_rows``, from each dimension's
    current maximum id plus one; existing ids never change. Each result has
    an ``is_new`` flag.
    """
    fresh = surrogate_dimensions(new_rows, specs, existing=existing)
    return {
        spec.name: existing[spec.name].select(spec.id_column, *spec.attributes)
        .withColumn("is_new", F.lit(False))
        .unionByName(fresh[spec.name].df.withColumn("is_new", F.lit(True)))
        for spec in specs
    }

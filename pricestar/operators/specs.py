"""Series specifications: current version, validity ranges, change log, checks.

Specifications hold one row per series version; verbatim repeats are
collapsed first. A series has a handful of versions, so windows over
specifications are small. Assessments are matched to the version in effect
at their release by an equi-join on ``series_key`` with a range condition on
the version's validity interval; each assessment meets at most a few
versions of its own series. The rows of a series are dealt over ``SLICES``
parts for this join, so that a hot series isn't one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestar.functions.columns import desc_key, differing_columns, trim_space

SPEC_ATTRIBUTES = [
    "series_name", "originator", "price_item_type", "frequency", "commodity_id", "commodity",
    "commodity_p1_id", "commodity_p1", "commodity_p2_id", "commodity_p2", "location_id", "location",
    "location_type", "currency_code", "measure_unit", "trade_terms", "transaction_type",
    "contract_period", "launch_date", "start_date", "end_date", "terminated",
]


def collapse(specs: DataFrame) -> DataFrame:
    return specs.distinct()


def version_rows(specs: DataFrame) -> DataFrame:
    """One row per (series_key, spec_version): the one with the greatest updated_at."""
    cols = [c for c in specs.columns if c not in ("series_key", "spec_version")]
    pick = F.max_by(F.struct(*cols), desc_key("updated_at", *SPEC_ATTRIBUTES))
    return (
        collapse(specs).groupBy("series_key", "spec_version").agg(pick.alias("_p"))
        .select("series_key", "spec_version", "_p.*")
        .select(*specs.columns)
    )


def current(specs: DataFrame) -> DataFrame:
    """Each series' row with the greatest spec_version, then greatest updated_at."""
    pick = F.max_by(F.struct(*specs.columns), desc_key("spec_version", "updated_at", *SPEC_ATTRIBUTES))
    return collapse(specs).groupBy("series_key").agg(pick.alias("_p")).select("_p.*")


def history_ranges(specs: DataFrame) -> DataFrame:
    """Versions with [valid_from, valid_to) ranges and a flag for the current one."""
    w = Window.partitionBy("series_key").orderBy("spec_version")
    v = version_rows(specs)
    return v.select(
        "series_key", "spec_version", "series_name", "frequency", "terminated", "end_date",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.lead("spec_version").over(w).isNull().alias("is_current"),
    )


def change_log(specs: DataFrame) -> DataFrame:
    """Which attributes each version changed against the next lower version."""
    w = Window.partitionBy("series_key").orderBy("spec_version")
    v = version_rows(specs)
    prev = v.select("series_key", "spec_version", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in SPEC_ATTRIBUTES],
                    F.lag("spec_version").over(w).alias("_prev_version"))
    joined = v.join(prev, ["series_key", "spec_version"]).where(F.col("_prev_version").isNotNull())
    return joined.select(
        "series_key", "spec_version", "updated_at",
        differing_columns(SPEC_ATTRIBUTES, "", "_prev_").alias("changed_columns"),
    )


def validity(specs: DataFrame) -> DataFrame:
    """Spec rows with the interval in which each was the one in effect.

    Rows are ordered by (updated_at, spec_version); a row is in effect from
    its updated_at until the next row's, so of two rows updated at the same
    moment the higher version wins.
    """
    w = Window.partitionBy("series_key").orderBy("updated_at", "spec_version")
    return collapse(specs).withColumn("_valid_to", F.lead("updated_at").over(w))


# Parts that each series' assessments are dealt over; every part meets a copy of the few specification rows.
SLICES = 32

COMPARED = ["frequency", "commodity_id", "location_id", "currency_code", "measure_unit", "trade_terms"]


def assessment_mismatch(staging: DataFrame, specs: DataFrame) -> DataFrame:
    """Per series: rows released under no spec, and rows differing from the spec in effect."""
    rows = staging.where(F.col("series_key").isNotNull() & F.col("released_on").isNotNull()).select(
        "series_key", "released_on", "series_name", *COMPARED,
        F.pmod(F.xxhash64("released_on"), F.lit(SLICES)).alias("_slice"),
    )
    s = validity(specs).select(
        F.col("series_key").alias("_s_key"), F.col("updated_at").alias("_s_from"), F.col("_valid_to").alias("_s_to"),
        F.col("series_name").alias("_s_series_name"), *[F.col(c).alias(f"_s_{c}") for c in COMPARED],
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))).alias("_s_slice"),
    )
    in_effect = (
        (F.col("series_key") == F.col("_s_key")) & (F.col("_slice") == F.col("_s_slice"))
        & (F.col("_s_from") <= F.col("released_on"))
        & (F.col("_s_to").isNull() | (F.col("released_on") < F.col("_s_to")))
    )
    joined = rows.join(s, in_effect, "left")
    differs: Column = ~trim_space("series_name").eqNullSafe(trim_space("_s_series_name"))
    for c in COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    return joined.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_s_key").isNull(), 1)).alias("n_without_spec"),
        F.count(F.when(F.col("_s_key").isNotNull() & differs, 1)).alias("n_mismatch"),
    )


def orphans(staging: DataFrame, specs: DataFrame) -> DataFrame:
    """Series priced without a specification, and specifications never priced."""
    a = staging.where(F.col("series_key").isNotNull()).groupBy("series_key").agg(F.count(F.lit(1)).alias("_na"))
    s = specs.where(F.col("series_key").isNotNull()).groupBy("series_key").agg(F.count(F.lit(1)).alias("_ns"))
    both = a.join(s, "series_key", "full")
    return both.where(F.col("_na").isNull() | F.col("_ns").isNull()).select(
        "series_key",
        F.when(F.col("_ns").isNull(), F.lit("no_spec")).otherwise(F.lit("no_assessments")).alias("kind"),
        F.coalesce("_na", "_ns").alias("n_rows"),
    )


def terminated_activity(staging: DataFrame, specs: DataFrame) -> DataFrame:
    """Assessments dated after the end date of their series' current, terminated spec.

    Assessments are counted per date first, so the join meets at most one row per series and date.
    """
    ended = current(specs).where(F.col("terminated") & F.col("end_date").isNotNull()).select(
        "series_key", "end_date"
    )
    dates = staging.where(F.col("series_key").isNotNull()).groupBy("series_key", "created_for").agg(F.count(F.lit(1)).alias("_n"))
    rows = dates.join(ended, "series_key")
    return (
        rows.where(F.col("created_for") > F.col("end_date"))
        .groupBy("series_key", "end_date")
        .agg(F.sum("_n").alias("n_after"), F.max("created_for").alias("last_date"))
    )


VERSION_ATTRIBUTES = [
    "originator", "series_name", "price_item_type", "launch_date", "start_date", "end_date",
    "terminated", "frequency",
]


def versioned_series(staging: DataFrame) -> DataFrame:
    """Type-2 series dimension: a new version at each change of descriptive attributes.

    Rows of a series are ordered by (released_on, key). To keep a series with
    a very large number of rows from landing in one task, the order is cut
    into release-minute blocks: each row is compared with its predecessor
    inside its block, and a block's first row with the last row of the
    previous block (a narrow per-block table windowed per series). Version
    numbers are assigned in the same two levels.
    """
    attrs = F.struct(*VERSION_ATTRIBUTES)
    rows = staging.where(F.col("series_key").isNotNull() & F.col("released_on").isNotNull()).select(
        "series_key", "released_on", "key", attrs.alias("_a"),
    )
    rows = rows.withColumn("_blk", F.struct("series_key", F.date_trunc("minute", "released_on").alias("m")))
    order = [F.col("released_on"), F.col("key"), *[F.col(f"_a.{c}") for c in VERSION_ATTRIBUTES]]
    wr = Window.partitionBy("_blk").orderBy(*[c.asc_nulls_last() for c in order])
    marked = (
        rows.withColumn("_pos", F.row_number().over(wr))
        .withColumn("_lag", F.lag("_a").over(wr))
        .withColumn("_bcnt", F.count(F.lit(1)).over(Window.partitionBy("_blk")))
    )
    wb = Window.partitionBy(F.col("_blk.series_key")).orderBy(F.col("_blk.m"))
    blocks = marked.where(F.col("_pos") == F.col("_bcnt")).select(
        "_blk", F.lag("_a").over(wb).alias("_bprev")
    )
    marked = marked.join(blocks, "_blk")
    prev = F.when(F.col("_pos") == 1, F.col("_bprev")).otherwise(F.col("_lag"))
    starts = marked.where(prev.isNull() | ~prev.eqNullSafe(F.col("_a"))).select(
        "_blk", "series_key", "released_on", "key", "_a"
    )
    # Version numbers in the same two levels: a start's position inside its
    # block plus the number of starts in earlier blocks of the series; the
    # next version's start is the next start in the block, else the first
    # start of the next block that has one.
    w_in = Window.partitionBy("_blk").orderBy(*[c.asc_nulls_last() for c in order])
    starts = starts.withColumn("_spos", F.row_number().over(w_in)).withColumn(
        "_snext", F.lead("released_on").over(w_in)
    )
    per_block = starts.groupBy("_blk").agg(
        F.count(F.lit(1)).alias("_k"), F.min("released_on").alias("_first")
    )
    wsb = Window.partitionBy(F.col("_blk.series_key")).orderBy(F.col("_blk.m"))
    per_block = per_block.select(
        "_blk",
        F.coalesce(F.sum("_k").over(wsb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(wsb).alias("_next_first"),
    )
    return starts.join(per_block, "_blk").select(
        "series_key",
        (F.col("_before") + F.col("_spos")).cast("int").alias("version"),
        "_a.*",
        F.col("released_on").alias("valid_from"),
        F.coalesce(F.col("_snext"), F.col("_next_first")).alias("valid_to"),
    )

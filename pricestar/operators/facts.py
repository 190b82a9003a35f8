"""Fact assembly: id lookups and the per-series window columns.

The fact is every staging row with a date key, three surrogate ids looked up
by attribute equality, and three columns computed over each series ordered
by created_for, released_on, key, the other copied columns as the fact lists
them, and the looked-up ids, NULL largest:

* ``rn_in_series`` numbers rows from 1 starting at the last,
* ``prev_mid`` is the preceding row's mid (NULLs not skipped),
* ``mid_change`` is the mid minus ``prev_mid``.

A single series can hold a large share of all rows (an intraday series
published many times a day). A window partitioned by series alone would
send that series to one task, so the windows run in two levels. Each series
is cut into ordered blocks of (price date, release minute); a narrow table of
per-block counts and last mids is ranked per series (a series has at most
days x 1440 blocks, however many rows it has), and each row then combines
its block's offset with its position inside the block. The wide rows are
shuffled once, by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestar.functions.columns import date_key, desc_key
from pricestar.operators.dimensions import BROADCAST_MAX_ROWS
from pricestar.schema import DIM_LOGISTIC, DIM_METRICS, DIM_TRADE, FACT_COLUMNS, DimensionSpec
from pricestar.session import checkpointed


def lookup_id(rows: DataFrame, dim: DataFrame, spec: DimensionSpec, null_safe: bool = False) -> DataFrame:
    """Add ``spec.id_column`` by a left join on ``spec.lookup``.

    With plain equality a NULL attribute never matches and the id stays NULL;
    ``null_safe=True`` counts two NULLs as equal. Several matching dimension
    rows multiply the staging row, as a relational lookup does.
    """
    d = dim.select(spec.id_column, *[F.col(a).alias(f"_d_{a}") for a in spec.lookup])
    cond = None
    for a in spec.lookup:
        c = F.col(a).eqNullSafe(F.col(f"_d_{a}")) if null_safe else (F.col(a) == F.col(f"_d_{a}"))
        cond = c if cond is None else cond & c
    joined = rows.join(d, cond, "left")
    return joined.drop(*[f"_d_{a}" for a in spec.lookup])


def lookup_all_ids(staging: DataFrame, logistic: DataFrame, trade: DataFrame, metrics: DataFrame,
                   null_safe: bool = False) -> DataFrame:
    rows = lookup_id(staging, logistic, DIM_LOGISTIC, null_safe)
    rows = lookup_id(rows, trade, DIM_TRADE, null_safe)
    return lookup_id(rows, metrics, DIM_METRICS, null_safe)


#: Columns that the fact computes rather than copies.
COMPUTED = ("time_id", "logistic_id", "trade_id", "currency_id", "rn_in_series", "prev_mid", "mid_change")

#: What orders the rows of one series and date: release, key and the other copied columns.
SERIES_ORDER = ("released_on", "key", *(c for c in FACT_COLUMNS if c not in (
    "released_on", "key", "series_key", "created_for", *COMPUTED)))

#: Ids that settle what remains. Rows that they tell apart have the same mid.
TIE_BREAK = ("logistic_id", "trade_id", "currency_id")


def series_window_columns(rows: DataFrame, value: str = "assessment_mid",
                          order: tuple[str, ...] = SERIES_ORDER,
                          date: str = "created_for", series: str = "series_key",
                          tie_break: tuple[str, ...] = TIE_BREAK,
                          block_rows: DataFrame | None = None) -> DataFrame:
    """Add ``rn_in_series``, ``prev_mid`` and ``mid_change`` (see module doc).

    Rows are ordered by ``date``, then ``order``, NULL largest; ``tie_break``
    columns settle rows still equal, so the result does not depend on arrival
    order. ``block_rows`` may give the same rows (same multiplicity) with
    only the columns the block summary needs, so that it reads a narrow
    projection instead of the wide rows.
    """
    tie = tuple(dict.fromkeys((*order, value, *[c for c in tie_break if c in rows.columns])))

    def block_of(df: DataFrame) -> DataFrame:
        minute = F.date_trunc("minute", F.col("released_on")) if "released_on" in order else F.lit(None)
        return df.withColumn("_blk", F.struct(F.col(series).alias("s"), F.col(date).alias("d"), minute.alias("m")))

    # Level 1: the wide rows, shuffled once by block and ordered inside it.
    w_block = Window.partitionBy("_blk").orderBy(*[F.asc_nulls_last(c) for c in tie])
    win = (
        block_of(rows)
        .withColumn("_pos", F.row_number().over(w_block))
        .withColumn("_lag", F.lag(value).over(w_block))
    )

    # Level 2: one narrow row per block -- its size and its last row's value --
    # ranked within the series. Rows tied on the order share the value, which
    # is part of it, so the last value does not depend on the tie-break columns.
    # Rows after a block = series total - running total, both linear frames.
    summary = block_of(block_rows if block_rows is not None else rows).groupBy("_blk").agg(
        F.count(F.lit(1)).alias("_bcnt"),
        F.max_by(F.col(value), desc_key(*order, value)).alias("_blast"),
    )
    w_series = Window.partitionBy(F.col("_blk.s")).orderBy(F.asc_nulls_last("_blk.d"), F.asc_nulls_last("_blk.m"))
    blocks = summary.select(
        "_blk", "_bcnt",
        (F.sum("_bcnt").over(Window.partitionBy(F.col("_blk.s")))
         - F.sum("_bcnt").over(w_series.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("_after"),
        F.lag("_blast").over(w_series).alias("_bprev"),
    )

    out = win.join(blocks, "_blk")
    prev = F.when(F.col("_pos") == 1, F.col("_bprev")).otherwise(F.col("_lag"))
    return (
        out.withColumn("rn_in_series", (F.col("_after") + F.col("_bcnt") - F.col("_pos") + 1).cast("long"))
        .withColumn("prev_mid", prev.cast(rows.schema[value].dataType))
        .withColumn("mid_change", F.col(value) - F.col("prev_mid"))
        .drop("_blk", "_bcnt", "_after", "_bprev", "_pos", "_lag")
    )


def rows_with_ids(staging: DataFrame, logistic: DataFrame, trade: DataFrame, metrics: DataFrame,
                  null_safe: bool = False) -> DataFrame:
    """Staging rows with their date key and looked-up ids, before the window columns."""
    needed = [c for c in FACT_COLUMNS if c not in COMPUTED]
    lookups = set(DIM_LOGISTIC.lookup + DIM_TRADE.lookup + DIM_METRICS.lookup)
    base = staging.select(*needed, *sorted(lookups - set(needed)))
    return lookup_all_ids(base, logistic, trade, metrics, null_safe).withColumn("time_id", date_key("created_for"))


def assemble_fact(staging: DataFrame, logistic: DataFrame, trade: DataFrame, metrics: DataFrame,
                  null_safe: bool = False) -> DataFrame:
    """The price fact from staging and the three surrogate-key dimensions.

    Nothing is filtered or deduplicated: one row per staging row and matching
    currency row, or one row when none matches.
    """
    needed = [c for c in FACT_COLUMNS if c not in COMPUTED]
    rows = rows_with_ids(staging, logistic, trade, metrics, null_safe)
    # The block summary needs only the copied columns; the logistic and
    # trade lookups match at most one row each, so only the currency lookup
    # can change the number of rows.
    narrow = lookup_id(
        staging.select(*needed, *DIM_METRICS.lookup),
        metrics, DIM_METRICS, null_safe,
    )
    rows = series_window_columns(rows, block_rows=narrow)
    return rows.select(*FACT_COLUMNS)


def renamed_currencies(fact: DataFrame, metrics: DataFrame, added: DataFrame) -> DataFrame:
    """The further rows that a fact gets from ``added`` members of its currency dimension ``metrics``.

    The currency lookup leaves the name out, so a new name for a known code, symbol and unit doubles earlier rows. Of
    the rows that an assessment has by now, one for each name, the one with the smallest id is taken.
    """
    key = DIM_METRICS.id_column
    known = metrics.groupBy(*DIM_METRICS.lookup).agg(F.min(key).alias("_known"))
    names = added.select(F.col(key).alias("_new"), *DIM_METRICS.lookup).join(known, DIM_METRICS.lookup).select("_new", "_known")
    return fact.join(names, F.col(key) == F.col("_known")).withColumn(key, F.col("_new")).drop("_new", "_known")


def extend_fact(fact: DataFrame, added: DataFrame) -> DataFrame:
    """The fact with further rows, which lack the window columns.

    A series is put in order again only from the date of its first added row on, with the row before that for its mid.
    Earlier rows keep their previous mid and change; as ranks count from the last row, theirs grow by the added rows.
    """
    same_series = F.col("series_key").eqNullSafe(F.col("_s"))
    changed = added.groupBy(F.col("series_key").alias("_s")).agg(F.min("created_for").alias("_from"), F.count(F.lit(1)).alias("_n"))
    reopened = F.col("created_for").isNull() | (F.col("created_for") >= F.col("_from"))
    # A row for each series; _t is the greatest rank among its rows that are put in order again.
    changed = checkpointed(changed)
    small = changed.count() <= BROADCAST_MAX_ROWS
    top = fact.select("series_key", "created_for", "rn_in_series").join(F.broadcast(changed) if small else changed, same_series)
    top = top.where(reopened).groupBy(F.col("series_key").alias("_k")).agg(F.max("rn_in_series").alias("_t"))
    changed = checkpointed(changed.join(top, F.col("_s").eqNullSafe(F.col("_k")), "left").select("_s", "_n", F.coalesce("_t", F.lit(0)).alias("_t")))
    rows = fact.join(F.broadcast(changed) if small else changed, same_series, "left")

    rank = F.col("rn_in_series")
    kept = rows.where(F.col("_n").isNull() | (rank > F.col("_t"))).withColumn("rn_in_series", rank + F.coalesce("_n", F.lit(0)))
    copied = [c for c in FACT_COLUMNS if c not in ("rn_in_series", "prev_mid", "mid_change")]
    again = rows.where(rank <= F.col("_t") + 1).select(*copied, (rank > F.col("_t")).alias("_before"))
    ordered = series_window_columns(again.unionByName(added.select(*copied, F.lit(False).alias("_before"))))
    return kept.select(*FACT_COLUMNS).unionByName(ordered.where(~F.col("_before")).select(*FACT_COLUMNS))

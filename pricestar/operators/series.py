"""Per-series time-series analytics over settled day prices.

A series' *day price* for a date is the mid of its latest release that day:
among rows with a non-NULL mid, the greatest ``released_on`` (NULL lowest),
then the greatest ``key``. Corrections and re-releases therefore replace
earlier prices of the same date.

Day prices are built with ``max_by`` in a grouped aggregate, which combines
partial results before the shuffle, so a series published many times a day
costs one row per date after the map side. Every later window is
partitioned by series over day prices, whose size per series is bounded by
the calendar (one row per date), not by how many rows a series receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricestar.functions.columns import nulls_lowest_key, year_month

PRICE = T.DecimalType(18, 5)


# Rows equal in release time and key are settled by these columns, so every
# job picks the same winner whatever it carries along.
DAY_PRICE_TIE_BREAK = ("assessment_mid", "frequency", "commodity_id")


def day_prices(staging: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (series_key, created_for) with its settled ``mid``.

    ``carry`` names staging columns taken from the same winning row.
    """
    rows = staging.where(
        F.col("series_key").isNotNull() & F.col("created_for").isNotNull()
        & F.col("assessment_mid").isNotNull()
    )
    pick = F.max_by(
        F.struct(F.col("assessment_mid").alias("mid"), *[F.col(c) for c in carry]),
        nulls_lowest_key("released_on", "key", *DAY_PRICE_TIE_BREAK),
    )
    return rows.groupBy("series_key", "created_for").agg(pick.alias("_p")).select(
        "series_key", "created_for", "_p.*"
    )


def _by_series() -> Window:
    return Window.partitionBy("series_key").orderBy("created_for")


def with_returns(days: DataFrame) -> DataFrame:
    """Add ``prev_date``, ``prev_mid`` and ``pct_change`` (NULL without a nonzero previous price)."""
    w = _by_series()
    prev = F.lag("mid").over(w)
    out = days.withColumn("prev_date", F.lag("created_for").over(w)).withColumn("prev_mid", prev)
    pct = F.when(
        F.col("prev_mid").isNotNull() & (F.col("prev_mid") != 0),
        F.col("mid").cast("double") / F.col("prev_mid").cast("double") - 1.0,
    )
    return out.withColumn("pct_change", pct)


def series_returns(staging: DataFrame) -> DataFrame:
    return with_returns(day_prices(staging)).select(
        "series_key", "created_for", "mid", "prev_date", "prev_mid", "pct_change"
    )


def rolling_volatility(staging: DataFrame, observations: int = 20) -> DataFrame:
    """Sample standard deviation of the returns over the last ``observations`` dates."""
    w = _by_series().rowsBetween(-(observations - 1), 0)
    r = with_returns(day_prices(staging))
    n = F.count("pct_change").over(w)
    return r.select(
        "series_key", "created_for",
        n.cast("int").alias("n_returns"),
        F.when(n >= 2, F.stddev_samp("pct_change").over(w)).alias(f"vol_{observations}"),
    )


# Largest gap in days each publication frequency allows; others allow the default.
ALLOWED_GAP_DAYS = {"Intraday": 2, "Daily": 4, "Weekly": 10, "Monthly": 35}
DEFAULT_ALLOWED_GAP = 35


def gaps(staging: DataFrame) -> DataFrame:
    """Consecutive day-price dates further apart than the series' frequency allows."""
    days = day_prices(staging, carry=("frequency",))
    w = _by_series()
    allowed = F.lit(DEFAULT_ALLOWED_GAP)
    for freq, days_allowed in reversed(list(ALLOWED_GAP_DAYS.items())):
        allowed = F.when(F.col("frequency") == freq, F.lit(days_allowed)).otherwise(allowed)
    out = days.withColumn("gap_start", F.lag("created_for").over(w)).withColumn(
        "gap_days", F.datediff("created_for", "gap_start")
    )
    return out.where(F.col("gap_days") > allowed).select(
        "series_key", "gap_start", F.col("created_for").alias("gap_end"),
        F.col("gap_days").cast("int").alias("gap_days"), "frequency",
    )


def stale_runs(staging: DataFrame, min_length: int = 5) -> DataFrame:
    """Maximal runs of consecutive dates with an unchanged day price."""
    days = day_prices(staging)
    w = _by_series()
    changed = F.coalesce(F.lag("mid").over(w) != F.col("mid"), F.lit(True))
    runs = days.withColumn("_chg", changed.cast("int")).withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        runs.groupBy("series_key", "_run")
        .agg(
            F.min("created_for").alias("run_start"),
            F.max("created_for").alias("run_end"),
            F.count(F.lit(1)).cast("int").alias("run_length"),
            F.first("mid").alias("mid"),
        )
        .where(F.col("run_length") >= min_length)
        .select("series_key", "run_start", "run_end", "run_length", "mid")
    )


def spike_outliers(staging: DataFrame, min_returns: int = 30, threshold: float = 4.0) -> DataFrame:
    """Returns more than ``threshold`` sample deviations from the series' mean return."""
    r = with_returns(day_prices(staging))
    whole = Window.partitionBy("series_key")
    stats = (
        r.withColumn("_n", F.count("pct_change").over(whole))
        .withColumn("_m", F.avg("pct_change").over(whole))
        .withColumn("_s", F.stddev_samp("pct_change").over(whole))
    )
    z = (F.col("pct_change") - F.col("_m")) / F.col("_s")
    return stats.where(
        (F.col("_n") >= min_returns) & (F.col("_s") > 0) & (F.abs(F.col("pct_change") - F.col("_m")) > threshold * F.col("_s"))
    ).select("series_key", "created_for", "pct_change", z.alias("z"))


def price_as_of(staging: DataFrame, as_of: str) -> DataFrame:
    """Each series' latest dated price among rows released at or before ``as_of``."""
    rows = staging.where(
        F.col("series_key").isNotNull() & F.col("created_for").isNotNull()
        & F.col("assessment_mid").isNotNull() & F.col("released_on").isNotNull()
        & (F.col("released_on") <= F.lit(as_of).cast("timestamp_ntz"))
    )
    pick = F.max_by(
        F.struct("created_for", "released_on", "key", "assessment_mid"),
        F.struct("created_for", "released_on", "key"),
    )
    return rows.groupBy("series_key").agg(pick.alias("_p")).select("series_key", "_p.*")


def latest_price(staging: DataFrame) -> DataFrame:
    """Each series' latest dated, priced row (greatest date, release, key)."""
    rows = staging.where(
        F.col("series_key").isNotNull() & F.col("created_for").isNotNull()
        & F.col("assessment_mid").isNotNull()
    )
    pick = F.max_by(
        F.struct("key", "created_for", "released_on", "assessment_mid", "currency_code", "measure_unit"),
        nulls_lowest_key("created_for", "released_on", "key"),
    )
    return rows.groupBy("series_key").agg(pick.alias("_p")).select("series_key", "_p.*")


def monthly_ohlc(staging: DataFrame) -> DataFrame:
    """Open, high, low, close and mean of day prices per series and month."""
    days = day_prices(staging).withColumn("month", year_month("created_for"))
    return days.groupBy("series_key", "month").agg(
        F.min_by("mid", "created_for").alias("open_mid"),
        F.max("mid").alias("high_mid"),
        F.min("mid").alias("low_mid"),
        F.max_by("mid", "created_for").alias("close_mid"),
        (F.sum("mid").cast("double") / F.count(F.lit(1))).alias("avg_mid"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    )


def top_movers(staging: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the k series whose close moved most against the previous month's close.

    The rank filter is planned as a group limit applied before the shuffle,
    so each month only moves k candidates per partition.
    """
    days = day_prices(staging).withColumn("_m", F.trunc("created_for", "month"))
    closes = days.groupBy("series_key", "_m").agg(F.max_by("mid", "created_for").alias("close"))
    w = Window.partitionBy("series_key").orderBy("_m")
    moves = (
        closes.withColumn("_pm", F.lag("_m").over(w))
        .withColumn("_pc", F.lag("close").over(w))
        .where((F.col("_pm") == F.add_months("_m", -1)) & (F.col("_pc") != 0))
        .withColumn("pct_move", F.col("close").cast("double") / F.col("_pc").cast("double") - 1.0)
    )
    rank = Window.partitionBy("_m").orderBy(F.desc(F.abs("pct_move")), F.asc("series_key"))
    return (
        moves.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k)
        .select(year_month("_m").alias("month"), F.col("rank").cast("int"), "series_key", "pct_move")
    )


def coverage(staging: DataFrame) -> DataFrame:
    """Per series: dates spanned, rows, distinct dates, NULL mids and statuses."""
    return staging.where(F.col("series_key").isNotNull()).groupBy("series_key").agg(
        F.min("created_for").alias("first_date"),
        F.max("created_for").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("created_for").alias("n_dates"),
        F.count(F.when(F.col("assessment_mid").isNull(), 1)).alias("n_null_mid"),
        F.countDistinct("publish_status").alias("n_statuses"),
    )


def ewma(staging: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of each series' day prices.

    The recursion is sequential within a series, so each series' day prices
    (one row per date, bounded by the calendar) are smoothed by pandas in a
    grouped map; series are spread over tasks by the shuffle.
    """
    days = day_prices(staging)

    def smooth(pdf):
        pdf = pdf.sort_values("created_for")
        pdf["ewma"] = pdf["mid"].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        return pdf[["series_key", "created_for", "mid", "ewma"]]

    return days.groupBy("series_key").applyInPandas(
        smooth, "series_key string, created_for date, mid decimal(18,5), ewma double"
    )


def knowledge_ranges(staging: DataFrame) -> DataFrame:
    """Which mid was known for each series and price date, and from when to when.

    Releases of one moment count as one, that with the greatest key. Windows
    hold the releases of one series and date only, so a hot series spreads
    over as many tasks as it has dates.
    """
    rows = staging.where(
        F.col("series_key").isNotNull() & F.col("created_for").isNotNull()
        & F.col("released_on").isNotNull() & F.col("assessment_mid").isNotNull()
    )
    known = rows.groupBy("series_key", "created_for", F.col("released_on").alias("known_from")).agg(
        F.max_by("assessment_mid", nulls_lowest_key("key", "assessment_mid")).alias("mid")
    )
    w = Window.partitionBy("series_key", "created_for").orderBy("known_from")
    changes = known.withColumn("_before", F.lag("mid").over(w)).where(~F.col("_before").eqNullSafe(F.col("mid")))
    return changes.select(
        "series_key", "created_for",
        (F.row_number().over(w) - 1).cast("int").alias("revision"),
        "known_from", F.lead("known_from").over(w).alias("known_to"), "mid",
    )


# The specification column that names a series' member on each level of the index.
INDEX_LEVELS = {"commodity": "commodity_id", "group": "commodity_p1_id", "family": "commodity_p2_id"}


def price_index(staging: DataFrame, current_specs: DataFrame) -> DataFrame:
    """Monthly index per commodity, group and family, chained from its series' relative price moves.

    A month's step is the geometric mean of the moves of all series with a
    positive close in this month and the one before, so neither currency nor
    unit matters. Months without a move keep the index.
    """
    days = day_prices(staging).withColumn("_m", F.trunc("created_for", "month"))
    closes = days.groupBy("series_key", "_m").agg(F.max_by("mid", "created_for").cast("double").alias("_close"))
    w = Window.partitionBy("series_key").orderBy("_m")
    moves = (
        closes.withColumn("_pm", F.lag("_m").over(w)).withColumn("_pc", F.lag("_close").over(w))
        .where((F.col("_pm") == F.add_months("_m", -1)) & (F.col("_pc") > 0) & (F.col("_close") > 0))
        .select("series_key", "_m", F.ln(F.col("_close") / F.col("_pc")).alias("_move"))
    )
    members = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("member_id")) for level, c in INDEX_LEVELS.items()])
    monthly = (
        moves.join(current_specs.select("series_key", *INDEX_LEVELS.values()), "series_key", "left")
        .select("_m", "_move", F.inline(members))
        .groupBy("level", "member_id", "_m").agg(F.count(F.lit(1)).alias("_n"), F.avg("_move").alias("_step"))
    )
    # Each month with moves also stands for those up to the next one; the first also for the month before it.
    own = Window.partitionBy("level", "member_id").orderBy("_m")
    start = F.when(F.lag("_m").over(own).isNull(), F.add_months("_m", -1)).otherwise(F.col("_m"))
    end = F.coalesce(F.add_months(F.lead("_m").over(own), -1), F.col("_m"))
    filled = monthly.withColumn("_from", start).withColumn("_to", end).withColumn(
        "_month", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH")))
    )
    moved = F.col("_month") == F.col("_m")
    steps = Window.partitionBy("level", "member_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "level", "member_id", year_month("_month").alias("month"),
        F.when(moved, F.col("_n")).otherwise(0).alias("n_series"),
        (100 * F.exp(F.sum(F.when(moved, F.col("_step")).otherwise(0.0)).over(steps))).alias("price_index"),
    )

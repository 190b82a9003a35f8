"""How markets move: benchmark differentials, usual price ranges, price levels, risk and leads between commodities.

A *market* is one commodity quoted in one currency and unit.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestar.functions.columns import year_month
from pricestar.operators.correlation import commodity_daily_returns
from pricestar.operators.series import PRICE, day_prices
from pricestar.session import checkpointed

MARKET = ("commodity_id", "currency_code", "measure_unit")


# ------------------------------------------------------------ differentials

def benchmark_differentials(staging: DataFrame) -> DataFrame:
    """Each assessment against its market's benchmark price as known when the assessment was released.

    The benchmark is the series with most rows in the market. Of its rows released so far, the one for the latest
    price date counts. That is a running maximum by release time, taken in two levels: within each hour of a market,
    and over the hours before it. So even a market with a third of all rows spreads over many tasks.
    """
    columns = ["key", "series_key", *MARKET, "created_for", "released_on", "assessment_mid"]
    rows = staging.select(*columns).dropna(subset=columns)
    benchmarks = (
        rows.groupBy(*MARKET, "series_key").agg(F.count("*").alias("n"))
        .groupBy(*MARKET).agg(F.min_by("series_key", F.struct(-F.col("n"), "series_key")).alias("benchmark_key"))
    )
    price = F.struct("created_for", "released_on", "key", "assessment_mid")
    hour = ["_day", "_hour"]
    rows = rows.join(benchmarks, [*MARKET]).select(
        "*", F.to_date("released_on").alias("_day"), F.hour("released_on").alias("_hour"),
        F.when(F.col("series_key") == F.col("benchmark_key"), price).alias("_price"))
    before = Window.partitionBy(*MARKET).orderBy(*hour).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*MARKET, *hour).agg(F.max("_price").alias("_best")).select(
        *MARKET, *hour, F.max("_best").over(before).alias("_before"))
    # Rows released at the same moment know each other, hence a range of times.
    so_far = Window.partitionBy(*MARKET, *hour).orderBy("released_on").rangeBetween(Window.unboundedPreceding, 0)
    known = rows.withColumn("_known", F.max("_price").over(so_far)).join(hours, [*MARKET, *hour]).withColumn(
        "_known", F.greatest("_known", "_before"))
    return known.where("series_key <> benchmark_key").select(
        "key", "series_key", "created_for", "released_on", "assessment_mid", "benchmark_key",
        F.col("_known.created_for").alias("benchmark_date"), F.col("_known.assessment_mid").alias("benchmark_mid"),
        (F.col("assessment_mid") - F.col("_known.assessment_mid")).alias("differential"),
    )


# ------------------------------------------------------- usual price ranges

#: Size of a quantile summary: ranks are off by about 0.2% of the rows. Up to this many rows are kept exactly.
SUMMARY_SIZE = 2000
_PRICE_STEP = Decimal("0.00001")


def monthly_summaries(staging: DataFrame) -> DataFrame:
    """Per market and month (its first day): the number of priced assessments and a mergeable summary of their mids.

    Summaries are built before the shuffle and merged after it, so no task holds the prices of a month.
    """
    steps = (F.col("assessment_mid") / F.lit(_PRICE_STEP)).cast("long")
    return staging.where("created_for IS NOT NULL AND assessment_mid IS NOT NULL").groupBy(
        *MARKET, F.trunc("created_for", "month").alias("month")
    ).agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint(steps, SUMMARY_SIZE).alias("prices"))


def _band(merged: DataFrame) -> DataFrame:
    """Replace the merged summary ``prices`` by the 5th, 50th and 95th percentile."""
    def at(rank: float) -> Column:
        steps = F.kll_sketch_get_quantile_bigint("prices", F.lit(rank))
        return F.when(F.col("n") > 0, (steps.cast("decimal(19,0)") * F.lit(_PRICE_STEP)).cast(PRICE))

    return merged.withColumns({"p05": at(0.05), "p50": at(0.5), "p95": at(0.95)}).drop("prices")


def price_bands(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """The price range of each market over any months, given as YYYY-MM, from its summaries alone."""
    chosen = summaries.where(year_month("month").between(first_month, last_month))
    return _band(chosen.groupBy(*MARKET).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("prices").alias("prices")))


def trailing_price_bands(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The price range of each market over each month and the ``months - 1`` before it.

    Every month from a market's first to its last gets a row. Each summary goes to the months that it counts in,
    and without its prices to later months up to the market's next summary, so that quiet months are not missing.
    """
    market = Window.partitionBy(*MARKET)
    last_counted = F.add_months("month", months - 1)
    until = F.least("_last", F.greatest(last_counted, F.coalesce(F.add_months("_next", -1), "_last")))
    spread = (
        summaries.withColumns({"_last": F.max("month").over(market),
                               "_next": F.lead("month").over(market.orderBy("month"))})
        .withColumn("_to", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))))
        .select(*MARKET, F.col("_to").alias("month"),
                F.when(F.col("_to") <= last_counted, F.col("n")).otherwise(0).alias("n"),
                F.when(F.col("_to") <= last_counted, F.col("prices")).alias("prices"))
    )
    merged = spread.groupBy(*MARKET, "month").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("prices").alias("prices"))
    return _band(merged).withColumn("month", year_month("month"))


# ------------------------------------------------------------- price levels

#: Costs closer than this part of a series' variation count as equal.
_EQUAL_COST = 1e-11


def level_starts(prices: np.ndarray, shortest: int = 20, share: float = 0.05) -> list[int]:
    """Where the price levels of one series begin, from the least costly division over all possible ones.

    A division costs the squared differences from its periods' means and, for each period, ``share`` of those from
    the mean of all prices. Solved from the end: the best division of the prices from i on needs only the best ones
    that begin later. Of equal costs the fewest periods win, then the earliest breaks.
    """
    n = len(prices)
    centred = prices - prices.mean()
    variation = float(centred @ centred)
    if n < 2 * shortest or prices.min() == prices.max():
        return [0]
    scaled = centred / np.sqrt(variation)
    total = np.concatenate([[0.0], np.cumsum(scaled)])
    squares = np.concatenate([[0.0], np.cumsum(scaled * scaled)])
    cost = np.full(n + 1, np.inf)
    periods = np.zeros(n + 1, dtype=np.int64)
    following = np.full(n + 1, n, dtype=np.int64)
    cost[n] = 0.0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        sums = total[ends] - total[start]
        costs = squares[ends] - squares[start] - sums * sums / (ends - start) + share + cost[ends]
        equal = np.flatnonzero(costs <= costs.min() + _EQUAL_COST)
        best = equal[np.argmin(periods[ends[equal]])]
        cost[start], periods[start], following[start] = costs[best], periods[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def price_levels(staging: DataFrame, shortest: int = 20, share: float = 0.05) -> DataFrame:
    """Each series' history divided into lasting price levels; a new level must explain ``share`` of its variation.

    One series is at most one price per calendar date, however many rows it has.
    """
    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("created_for", ignore_index=True)
        mids = days["mid"].to_numpy(dtype=float)
        starts = level_starts(mids, shortest, share)
        ends = [*starts[1:], len(mids)]
        return pd.DataFrame({
            "series_key": days["series_key"].iloc[0], "period": range(1, len(starts) + 1),
            "from_date": [days["created_for"][s] for s in starts], "to_date": [days["created_for"][e - 1] for e in ends],
            "n_prices": [e - s for s, e in zip(starts, ends)],
            "mean_mid": [mids[s:e].mean() for s, e in zip(starts, ends)],
        })

    days = day_prices(staging).withColumn("mid", F.col("mid").cast("double"))
    return days.groupBy("series_key").applyInPandas(
        divide, "series_key string, period int, from_date date, to_date date, n_prices long, mean_mid double")


# --------------------------------------------------------------------- risk

def trading_risk(staging: DataFrame, one_in: int = 20) -> DataFrame:
    """What each commodity loses on its worst days, and its part in the worst days of a basket of all commodities.

    The worst days are one in ``one_in``, rounded up. Every window holds at most one row per calendar date.
    """
    returns = checkpointed(commodity_daily_returns(staging))

    def worst(rows: DataFrame, *by: str) -> DataFrame:
        own = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
        ranked = rows.withColumns({"n_dates": F.count("*").over(own),
                                   "_rank": F.row_number().over(own.orderBy("r", "created_for"))})
        return ranked.where(F.col("_rank") <= F.ceil(F.col("n_dates") / one_in))

    own = worst(returns, "commodity_id").groupBy("commodity_id").agg(
        F.first("n_dates").alias("n_dates"), F.max("r").alias("worst_from"), F.avg("r").alias("worst_mean"))
    basket = returns.groupBy("created_for").agg(F.avg("r").alias("r"), F.count("*").alias("_members"))
    bad_days = worst(basket).select("created_for", "_members", F.count("*").over(Window.partitionBy(F.lit(0))).alias("_days"))
    parts = returns.join(bad_days, "created_for").groupBy("commodity_id").agg(
        F.sum(F.col("r") / F.col("_members") / F.col("_days")).alias("basket_part"))
    return own.join(parts, "commodity_id", "left").select(
        "commodity_id", "n_dates", "worst_from", "worst_mean", F.coalesce("basket_part", F.lit(0.0)).alias("basket_part"))


# -------------------------------------------------------------------- leads

#: Commodities whose returns are compared in one task with those of as many others.
LEAD_BLOCK = 64


def _constant(x: np.ndarray) -> bool:
    return bool(x.min() == x.max())


def lagged_correlations(returns: np.ndarray, lag: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row's returns with every other row's ``lag`` dates later, and the numbers of pairs.

    ``returns`` has a row per commodity and a column per date, NaN where there is none. A correlation is NaN with
    fewer than ``least`` pairs or a side that doesn't vary.
    """
    width = returns.shape[1] - abs(lag)
    if width <= 0:
        none = np.zeros((len(returns), len(returns)))
        return none * np.nan, none.astype(np.int64)
    x = returns[:, :width] if lag >= 0 else returns[:, -lag:]
    y = returns[:, lag:] if lag >= 0 else returns[:, :width]
    mx, my = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x0, y0 = np.nan_to_num(x), np.nan_to_num(y)
    n = mx @ my.T
    sx, sy = x0 @ my.T, mx @ y0.T
    sxx, syy = (x0 * x0) @ my.T, mx @ (y0 * y0).T
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = np.clip((n * (x0 @ y0.T) - sx * sy) / np.sqrt(vx * vy), -1.0, 1.0)
    corr[n < least] = np.nan
    # Sums can't tell a side that hardly varies from one that doesn't: look at its values.
    for a, b in np.argwhere((n >= least) & ((vx <= 1e-8 * n * sxx) | (vy <= 1e-8 * n * syy))):
        both = (mx[a] * my[b]).astype(bool)
        p, q = x[a, both], y[b, both]
        corr[a, b] = np.nan if _constant(p) or _constant(q) else np.corrcoef(p, q)[0, 1]
    return corr, n.astype(np.int64)


def _leads_of_blocks(max_lag: int, least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    # Nearest lags first, the positive one before the negative: the first of equal correlations wins.
    lags = sorted(range(-max_lag, max_lag + 1), key=lambda lag: (abs(lag), -lag))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("commodity_id", ignore_index=True)
        returns = np.full((len(group), max(int(d.max()) for d in group["dates"]) + 1), np.nan)
        for i, (dates, values) in enumerate(zip(group["dates"], group["returns"])):
            returns[i, dates] = values
        best = np.full((len(group), len(group)), np.nan)
        best_lag, pairs = np.zeros(best.shape, dtype=np.int32), np.zeros(best.shape, dtype=np.int64)
        for lag in lags:
            corr, n = lagged_correlations(returns, lag, least)
            # Rounding keeps equal correlations equal whatever the order of their sums.
            better = ~np.isnan(corr) & (np.isnan(best) | (np.abs(corr).round(12) > np.abs(best).round(12)))
            best[better], best_lag[better], pairs[better] = corr[better], lag, n[better]
        block = group["block"].to_numpy()
        wanted = np.triu(~np.isnan(best), 1)
        if group["low"][0] != group["high"][0]:  # pairs within one block have a group of their own
            wanted &= block[:, None] != block[None, :]
        a, b = np.nonzero(wanted)
        names = group["commodity_id"].to_numpy()
        return pd.DataFrame({"commodity_a": names[a], "commodity_b": names[b], "lag": best_lag[a, b],
                             "corr": best[a, b], "n_pairs": pairs[a, b]})

    return run


def lead_lag(staging: DataFrame, max_lag: int = 20, min_pairs: int = 30) -> DataFrame:
    """For each two commodities, the delay in market dates at which their daily returns correlate most strongly.

    A positive lag means that ``commodity_a`` leads. Commodities are divided into blocks, and each two blocks are
    compared in a task of their own, by matrix products. A task holds at most two blocks of one return per date.
    """
    returns = checkpointed(commodity_daily_returns(staging))
    dates = returns.select("created_for").distinct().select(
        "created_for", (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("created_for")) - 1).alias("date_no"))
    by_commodity = checkpointed(returns.join(dates, "created_for").groupBy("commodity_id").agg(
        F.sort_array(F.collect_list(F.struct("date_no", "r"))).alias("_r")
    ).select("commodity_id", F.col("_r.date_no").alias("dates"), F.col("_r.r").alias("returns")))
    blocks = -(-by_commodity.count() // LEAD_BLOCK) or 1
    number = Window.partitionBy(F.lit(0)).orderBy("commodity_id")
    numbered = by_commodity.select("commodity_id").withColumn("block", ((F.row_number().over(number) - 1) % blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = by_commodity.join(numbered, "commodity_id").withColumn("_other", other).select(
        "commodity_id", "dates", "returns", "block",
        F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    return pairs.groupBy("low", "high").applyInPandas(
        _leads_of_blocks(max_lag, min_pairs),
        "commodity_a string, commodity_b string, lag int, corr double, n_pairs long")

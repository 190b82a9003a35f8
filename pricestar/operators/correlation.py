"""Correlation of commodity returns and the clusters it induces.

A commodity's daily return is the mean return of its daily series on that
date. Pearson correlation between two commodities uses the dates on which
both have a return (pairwise-complete), so the statistics per pair are sums
over co-observed dates. They are computed as Gram-type matrix products:
dates are grouped into rows holding one sparse return vector each (at most
one entry per commodity), each task multiplies the vectors of its dates into
per-pair sums with numpy, and the per-task sums are added per pair. The
shuffled volume is one block of pair sums per task, independent of the
number of dates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestar.operators.components import connected_components
from pricestar.operators.dimensions import with_consecutive_ids
from pricestar.operators.series import day_prices, with_returns

PAIR_SCHEMA = (
    "a int, b int, n long, sx double, sy double, sxx double, syy double, sxy double, "
    "minx double, maxx double, miny double, maxy double"
)


def commodity_daily_returns(staging: DataFrame, frequency: str = "Daily") -> DataFrame:
    """(commodity_id, created_for, r): mean return of the commodity's series of ``frequency``."""
    r = with_returns(day_prices(staging, carry=("frequency", "commodity_id")))
    return (
        r.where((F.col("frequency") == frequency) & F.col("pct_change").isNotNull()
                & F.col("commodity_id").isNotNull())
        .groupBy("commodity_id", "created_for")
        .agg(F.avg("pct_change").alias("r"))
    )


def _pair_sums(n_items: int):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            d = len(pdf)
            x = np.zeros((d, n_items))
            m = np.zeros((d, n_items))
            for i, entries in enumerate(pdf["v"]):
                for e in entries:
                    x[i, e["i"]] = e["r"]
                    m[i, e["i"]] = 1.0
            n = m.T @ m
            sx = x.T @ m
            sxx = (x * x).T @ m
            sxy = x.T @ x
            a_idx, b_idx = np.nonzero(np.triu(n, 1))
            if len(a_idx) == 0:
                continue
            # lo[a, b] / hi[a, b]: extremes of commodity a's returns over the dates
            # shared with b, computed one commodity at a time.
            both = m.astype(bool)
            lo = np.full((n_items, n_items), np.inf)
            hi = np.full((n_items, n_items), -np.inf)
            for a in np.union1d(a_idx, b_idx):
                sel = both[:, [a]] & both
                lo[a] = np.where(sel, x[:, [a]], np.inf).min(axis=0)
                hi[a] = np.where(sel, x[:, [a]], -np.inf).max(axis=0)
            minx, maxx = lo[a_idx, b_idx], hi[a_idx, b_idx]
            miny, maxy = lo[b_idx, a_idx], hi[b_idx, a_idx]
            yield pd.DataFrame({
                "a": a_idx.astype("int32"), "b": b_idx.astype("int32"),
                "n": n[a_idx, b_idx].astype("int64"),
                "sx": sx[a_idx, b_idx], "sy": sx[b_idx, a_idx],
                "sxx": sxx[a_idx, b_idx], "syy": sxx[b_idx, a_idx],
                "sxy": sxy[a_idx, b_idx],
                "minx": minx, "maxx": maxx, "miny": miny, "maxy": maxy,
            })
    return run


def pairwise_correlation(values: DataFrame, item: str, obs: str, value: str, min_obs: int) -> DataFrame:
    """Pearson correlation of ``value`` between every pair of ``item``s over shared ``obs``.

    Returns ``(item_a, item_b, n_obs, corr)`` for pairs with ``item_a <
    item_b`` and at least ``min_obs`` shared observations; ``corr`` is NULL
    when either side is constant over the shared observations.
    """
    items = with_consecutive_ids(values.select(item).distinct(), "_i", [item])
    n_items = items.rows
    idx = items.for_lookup().withColumn("_i", (F.col("_i") - 1).cast("int"))
    vectors = (
        values.join(idx, item)
        .groupBy(obs)
        .agg(F.collect_list(F.struct(F.col("_i").alias("i"), F.col(value).cast("double").alias("r"))).alias("v"))
    )
    partial = vectors.select("v").mapInPandas(_pair_sums(n_items), PAIR_SCHEMA)
    sums = partial.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"),
    ).where(F.col("n") >= min_obs)
    n = F.col("n").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    corr = F.when(
        (F.col("minx") < F.col("maxx")) & (F.col("miny") < F.col("maxy")),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))),
    )
    ia = idx.select(F.col("_i").alias("a"), F.col(item).alias(f"{item}_a"))
    ib = idx.select(F.col("_i").alias("b"), F.col(item).alias(f"{item}_b"))
    return sums.join(ia, "a").join(ib, "b").select(
        f"{item}_a", f"{item}_b", F.col("n").alias("n_obs"), corr.alias("corr")
    )


def commodity_correlation(staging: DataFrame, min_dates: int = 30) -> DataFrame:
    """Correlation of daily returns between every pair of commodities."""
    pairs = pairwise_correlation(commodity_daily_returns(staging), "commodity_id", "created_for", "r", min_dates)
    return pairs.select(
        F.col("commodity_id_a").alias("commodity_a"), F.col("commodity_id_b").alias("commodity_b"),
        F.col("n_obs").alias("n_dates"), "corr",
    )


def correlation_components(correlations: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Commodities grouped into clusters joined by correlations of at least ``threshold``."""
    nodes = correlations.select(F.col("commodity_a").alias("node")).unionByName(
        correlations.select(F.col("commodity_b").alias("node"))
    ).distinct()
    edges = correlations.where(F.col("corr") >= threshold).select(
        F.col("commodity_a").alias("src"), F.col("commodity_b").alias("dst")
    )
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("commodity_id"), "component", "component_size")

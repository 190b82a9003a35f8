"""Correlation against a brute-force computation; models against direct fits."""

import math
import os

import numpy as np
import pytest

from pricestar.plans import models as jobs
from pricestar.plans import series as series_jobs
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _brute_correlation(folder):
    con = duck(folder)
    rows = con.execute("WITH " + series_jobs.DAY_PRICES_SQL + """
        SELECT commodity_id, created_for, avg(pct_change) FROM ret
        WHERE frequency = 'Daily' AND pct_change IS NOT NULL AND commodity_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    by = {}
    for c, d, r in rows:
        by.setdefault(c, {})[d] = r
    out = {}
    names = sorted(by)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            common = sorted(set(by[a]) & set(by[b]))
            if len(common) < 30:
                continue
            x = np.array([by[a][d] for d in common])
            y = np.array([by[b][d] for d in common])
            corr = None if x.min() == x.max() or y.min() == y.max() else float(np.corrcoef(x, y)[0, 1])
            out[(a, b)] = (len(common), corr)
    return out


def test_correlation_matches_brute_force(spark, folder):
    want = _brute_correlation(folder)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.commodity_return_correlation(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert got[k][0] == n
        if c is None:
            assert got[k][1] is None
        else:
            assert got[k][1] == pytest.approx(c, abs=1e-9)


def test_components_match_brute_force(spark, folder):
    pairs = _brute_correlation(folder)
    nodes = {x for p in pairs for x in p}
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for (a, b), (_, c) in pairs.items():
        if c is not None and c >= 0.8:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    got = {r[0]: (r[1], r[2]) for r in jobs.commodity_correlation_components(spark, folder).collect()}
    assert set(got) == nodes
    for n in nodes:
        assert got[n][0] == comp[n]
        assert got[n][1] == sum(1 for m in nodes if comp[m] == comp[n])


def test_forecast_matches_least_squares(spark, small_dir):
    con = duck(small_dir)
    rows = con.execute("WITH " + series_jobs.DAY_PRICES_SQL + " SELECT series_key, created_for, mid FROM day "
                       "ORDER BY 1, 2").fetchall()
    by = {}
    for s, d, m in rows:
        by.setdefault(s, []).append((d, float(m)))
    got = {r["series_key"]: r for r in jobs.price_forecast_next(spark, small_dir).collect()}
    assert set(got) == set(by)
    for s, pts in by.items():
        p = np.array([m for _, m in pts])
        if len(p) >= 4 and np.ptp(p[:-1]) > 0:
            slope, intercept = np.polyfit(p[:-1], p[1:], 1)
            want = intercept + slope * p[-1]
        else:
            want = p[-1]
        assert got[s]["forecast_mid"] == pytest.approx(want, rel=1e-6, abs=1e-6)
        assert got[s]["last_date"] == pts[-1][0]


def test_forecast_beats_nothing_on_held_out_last_price(spark, small_dir):
    # Fit on all but each series' last day price, then compare with the held-out price.
    from pricestar.operators.models import forecast_next
    from pyspark.sql import functions as F
    pa = spark.read.parquet(os.path.join(small_dir, "price_assessments.parquet"))
    from pricestar.operators.series import day_prices
    days = day_prices(pa)
    last = days.groupBy("series_key").agg(F.max("created_for").alias("_last"))
    held = days.join(last, "series_key").where(F.col("created_for") == F.col("_last"))
    train = pa.join(last, "series_key").where(F.col("created_for") < F.col("_last")).drop("_last")
    fc = forecast_next(train).join(held.select("series_key", F.col("mid").alias("actual")), "series_key")
    rows = fc.select("forecast_mid", "actual", "last_mid").collect()
    err = [abs(r["forecast_mid"] - float(r["actual"])) / abs(float(r["actual"])) for r in rows if r["actual"]]
    assert len(err) > 0 and sorted(err)[len(err) // 2] < 0.2


def test_anomaly_scores(spark, small_dir):
    out = jobs.price_anomaly_model(spark, small_dir)
    n = spark.read.parquet(os.path.join(small_dir, "price_assessments.parquet")).where("assessment_mid is not null").count()
    assert out.count() == n
    for r in out.where("score is not null").limit(200).collect():
        assert r["score"] == pytest.approx(abs(float(r["assessment_mid"]) - r["median_mid"]) / (1.4826 * r["mad"]))


def test_clustering_assigns_each_series_once(spark, small_dir):
    out = jobs.series_clustering(spark, small_dir).collect()
    keys = [r["series_key"] for r in out]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    placed = [r for r in out if r["n_months"] > 0]
    assert placed and all(r["cluster"] is not None and r["distance"] >= 0 for r in placed)
    assert not any(math.isnan(r["distance"]) for r in placed)

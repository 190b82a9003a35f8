"""Stored builds: publish, failure isolation, reruns, CSV-to-star, reports, merges."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricestar.plans import feed as feed_jobs
from pricestar.plans import star
from pricestar.plans import warehouse as wh_jobs
from pricestar.plans.warehouse import Warehouse, build_star, full_refresh
from pricestar.sources.tables import price_assessments


def test_full_refresh_counts_and_rerun(spark, small_dir):
    counts = {r[0]: r[1] for r in wh_jobs.warehouse_full_refresh(spark, small_dir, "t_full").collect()}
    assert set(counts) == set(wh_jobs.STAR_TABLES)
    assert counts["fact_price"] == star.fact_price(spark, small_dir).count()
    assert counts["dim_trade"] == star.dim_trade(spark, small_dir).count()
    wh = Warehouse(spark, "t_full")
    fact = wh.table("fact_price")
    trade = wh.table("dim_trade")
    # Every non-NULL trade id of the fact exists in the stored dimension.
    assert fact.join(trade, "trade_id", "left_anti").where(F.col("trade_id").isNotNull()).count() == 0
    again = {r[0]: r[1] for r in wh_jobs.warehouse_full_refresh(spark, small_dir, "t_full").collect()}
    assert again == counts
    versions = [t.name for t in spark.catalog.listTables("t_full") if t.name.startswith("fact_price__")]
    assert len(versions) == 1


def test_failed_build_keeps_previous_tables(spark, small_dir):
    wh = Warehouse(spark, "t_fail")
    good = price_assessments(spark, small_dir)
    full_refresh(wh, good)
    before = wh.table("dim_series").count()
    # A made-up originator longer than its 25-character limit.
    bad = good.withColumn("originator", F.when(F.col("key") == F.lit(good.first()["key"]), F.lit("x" * 26))
                          .otherwise(F.col("originator")))
    with pytest.raises(Exception):
        build_star(wh, bad)
    assert wh.table("dim_series").count() == before
    assert wh.table("fact_price").count() == star.fact_price(spark, small_dir).count()


def test_csv_to_star(spark, small_dir):
    counts = {r[0]: r[1] for r in wh_jobs.csv_to_star_refresh(spark, small_dir, "t_csv").collect()}
    loaded = feed_jobs.feed_load_strict(spark, small_dir).count()
    assert counts["staging"] == loaded
    assert set(counts) == {"staging", *wh_jobs.STAR_TABLES}
    assert not Warehouse(spark, "t_csv").exists("price_assessments", staging=True)


def test_dashboard_refresh(spark, small_dir):
    counts = {r[0]: r[1] for r in wh_jobs.dashboard_refresh(spark, small_dir, "t_dash").collect()}
    assert set(counts) == set(wh_jobs.REPORTS)
    assert counts["trade_terms_counts"] == star.trade_terms_counts(spark, small_dir).count()
    assert counts["commodity_volatility"] == star.commodity_volatility(spark, small_dir).count()
    assert counts["series_price_changes"] == star.series_price_changes(spark, small_dir).count()


def test_upsert_by_key_matches_plain_merge(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = wh_jobs.staging_upsert_by_key(spark, d, "t_merge").collect()
    target = [r.asDict() for r in price_assessments(spark, d).collect()]
    source = [r.asDict() for r in
              __import__("pricestar.sources.feed", fromlist=["x"]).load_strict(
                  spark.read.parquet(os.path.join(d, "feed_lines.parquet")), keep=["landed_at", "line_no"]).collect()]
    best = {}
    nulls = []

    def rank(r, src):
        rel = r["released_on"]
        return (rel is not None, rel or dt.datetime.min, src, r.get("landed_at") or dt.datetime.min,
                r.get("line_no") or 0)

    for src, rows in ((0, target), (1, source)):
        for r in rows:
            if r["key"] is None:
                nulls.append(r)
                continue
            cur = best.get(r["key"])
            if cur is None or rank(r, src) > cur[0]:
                best[r["key"]] = (rank(r, src), [r])
            elif rank(r, src) == cur[0]:
                cur[1].append(r)
    assert len(got) == len(best) + len(nulls)
    got_keys = {r["key"]: r for r in got if r["key"] is not None}
    for k, (rk, tied) in best.items():
        # Tied rows that still differ may each be the one kept.
        assert any(got_keys[k]["released_on"] == r["released_on"]
                   and got_keys[k]["assessment_mid"] == r["assessment_mid"] for r in tied)


def test_member_append_keeps_ids(spark, small_dir):
    out = wh_jobs.dimension_member_append(spark, small_dir, "t_members")
    rows = out.collect()
    for dim, spec_id in (("trade", "trade_id"), ("metrics", "currency_id"), ("logistic", "logistic_id")):
        existing = {tuple(r[1:]): r[0] for r in
                    getattr(star, f"dim_{dim}")(spark, small_dir).collect()}
        mine = [r for r in rows if r["dimension"] == dim]
        old = [r for r in mine if not r["is_new"]]
        new = [r for r in mine if r["is_new"]]
        assert len(old) == len(existing)
        for r in old:
            assert existing[tuple(r["attributes"])] == r["member_id"]
        ids = sorted(r["member_id"] for r in new)
        assert ids == list(range(len(existing) + 1, len(existing) + 1 + len(new)))
        assert len({tuple(r["attributes"]) for r in mine}) == len(mine)


@pytest.mark.parametrize("table,sql", [
    ("dim_time", star.DIM_TIME_SQL), ("dim_series", star.DIM_SERIES_SQL),
    ("dim_commodity", star.DIM_COMMODITY_SQL), ("dim_location", star.DIM_LOCATION_SQL),
    ("dim_logistic", star.DIM_LOGISTIC_SQL), ("dim_trade", star.DIM_TRADE_SQL),
    ("dim_metrics", star.DIM_METRICS_SQL), ("fact_price", star.FACT_PRICE_SQL),
])
def test_stored_tables_match_sql(spark, data_root, table, sql):
    from tests.oracle import assert_same
    d = os.path.join(data_root, "odd")
    wh = Warehouse(spark, "t_stored")
    if not wh.exists("fact_price"):
        full_refresh(wh, price_assessments(spark, d))
    assert_same(wh.table(table), sql, d)


def test_full_refresh_drops_staging_but_keeps_input(spark, small_dir):
    path = os.path.join(small_dir, "price_assessments.parquet")
    wh_jobs.warehouse_full_refresh(spark, small_dir, "t_external")
    assert not Warehouse(spark, "t_external").exists("price_assessments", staging=True)
    assert os.path.exists(path) and spark.read.parquet(path).count() > 0


def test_stored_fact_agrees_with_stored_dimensions(spark, small_dir):
    fact = wh_jobs.stored_fact(spark, small_dir, "t_fact")
    expected = star.fact_price(spark, small_dir)
    assert fact.dtypes == expected.dtypes
    assert fact.count() == expected.count()
    wh = Warehouse(spark, "t_fact")
    for name, column in (("dim_logistic", "logistic_id"), ("dim_trade", "trade_id"), ("dim_metrics", "currency_id")):
        ids = wh.table(name)
        assert fact.where(F.col(column).isNotNull()).join(ids, fact[column] == ids[ids.columns[0]], "left_anti").isEmpty()


def test_stored_delivery(spark, small_dir):
    rows = wh_jobs.stored_delivery(spark, small_dir, "t_delivery")
    expected = feed_jobs.feed_load_strict(spark, small_dir)
    assert rows.dtypes == expected.dtypes
    variants = [c for c, kind in expected.dtypes if kind == "variant"]
    assert rows.drop(*variants).exceptAll(expected.drop(*variants)).isEmpty() and rows.count() == expected.count()
    files = Warehouse(spark, "t_delivery").table("delivered_files", staging=True)
    assert files.count() == feed_jobs.feed_file_summary(spark, small_dir).count()
    bad = wh_jobs.stored_quarantine(spark, small_dir, "t_delivery")
    assert bad.count() == files.agg(F.sum("bad_lines")).first()[0]
    assert wh_jobs.stored_delivery(spark, small_dir, "t_delivery").count() == expected.count()


def test_two_deliveries_equal_one(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    lines = spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))
    middle = lines.agg(F.expr("percentile_approx(unix_micros(cast(landed_at AS timestamp)), 0.5)")).first()[0]
    early = F.expr("unix_micros(cast(landed_at AS timestamp))") <= middle
    wh = Warehouse(spark, "t_deliveries")
    first = wh_jobs.append_delivery(wh, lines.where(early)).count()
    both = wh_jobs.append_delivery(wh, lines.where(~early))
    want = feed_jobs.feed_load_strict(spark, folder)
    assert 0 < first < want.count()
    assert both.exceptAll(want).isEmpty() and both.count() == want.count()
    # Neither a repeated delivery nor rows of a run that stopped before it recorded its files add anything.
    wh_jobs.append_delivery(wh, lines)
    rows = wh.table("delivered_rows", staging=True)
    spark.createDataFrame(rows.limit(3).withColumn("delivery", F.lit("stopped")).collect(), rows.schema).write.insertInto(
        wh.name("delivered_rows", staging=True))
    assert wh_jobs.append_delivery(wh, lines).count() == want.count()
    files = wh.table("delivered_files", staging=True).drop("delivery")
    assert sorted(files.collect()) == sorted(feed_jobs.feed_file_summary(spark, folder).select(files.columns).collect())


def test_layers_start_empty(spark, small_dir):
    wh = Warehouse(spark, "t_layers")
    full_refresh(wh, price_assessments(spark, small_dir))
    wh.replace({"price_assessments": price_assessments(spark, small_dir)}, staging=True)
    wh.empty()
    assert not spark.catalog.listTables("t_layers") and not spark.catalog.listTables("t_layers_staging")


@pytest.mark.parametrize("column,limit", [("key", 50), ("series_key", 50), ("commodity_id", 60)])
def test_fact_rejects_values_beyond_their_columns(spark, small_dir, column, limit):
    """Made-up values: one at its column's limit is stored, a longer one stops the build."""
    staged = price_assessments(spark, small_dir).limit(20)
    wh = Warehouse(spark, "t_limits")
    wh.reset()
    wh_jobs.write_fact(wh, staged.withColumn(column, F.lit("x" * limit)), wh_jobs.run_id())
    with pytest.raises(Exception, match=column):
        wh_jobs.write_fact(wh, staged.withColumn(column, F.lit("x" * (limit + 1))), wh_jobs.run_id())

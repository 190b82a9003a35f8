"""Versions of the star by month: their reports, reruns and stopped runs."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricestar.plans import history, star
from pricestar.plans.warehouse import (
    REPORT_COLUMNS,
    STAR_TABLES,
    Warehouse,
    build_star,
    report_rows,
    run_id,
    star_reports,
    write_star,
)
from pricestar.schema import STAGING_NAMES, STAGING_SCHEMA, SURROGATE_DIMENSIONS
from pricestar.sources import feed
from pricestar.sources.tables import feed_lines, price_assessments
from tests.oracle import normalized


def test_versions_by_month(spark, small_dir, monkeypatch):
    wh = Warehouse(spark, "test_history")
    staging, lines = price_assessments(spark, small_dir), feed_lines(spark, small_dir)
    months = sorted(r[0] for r in lines.select(F.date_format("landed_at", "yyyy-MM")).distinct().collect())
    assert len(months) >= 2
    until = lambda month: lines.where(F.date_format("landed_at", "yyyy-MM") <= month)

    # A run that stops while it writes the second month leaves the first one current.
    write, calls = history.write_star, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 3:
            write(*args)
            raise InterruptedError
        return write(*args)

    monkeypatch.setattr(history, "write_star", stopping)
    with pytest.raises(InterruptedError):
        history.publish_months(wh, staging, until(months[1]))
    monkeypatch.undo()
    assert [(r["version"], r["month"]) for r in history.versions(wh)] == [(0, None), (1, months[0])]
    first = normalized(history.report_history(wh).collect())

    history.publish_months(wh, staging, until(months[1]))
    published = history.versions(wh)
    assert [(r["version"], r["month"]) for r in published] == [(0, None), (1, months[0]), (2, months[1])]
    history.publish_months(wh, staging, until(months[1]))
    assert history.versions(wh) == published
    rows = history.report_history(wh)
    assert normalized(rows.where("version < 2").collect()) == first

    want = []
    for name, (label, value) in REPORT_COLUMNS.items():
        report = getattr(star, name)(spark, small_dir)
        want += report.select(F.lit(name), F.col(label).cast("string"), F.col(value).cast("double")).collect()
    assert normalized(rows.where("version = 0").select("report", "label", "value").collect()) == normalized(want)

    # The second month's version equals a star built at once from all that had landed by then.
    single = Warehouse(spark, "test_history_single")
    single.reset()
    build_star(single, staging.select(*STAGING_NAMES).unionByName(feed.load_strict(until(months[1]))))
    want = report_rows(star_reports(single.table).__getitem__)
    assert normalized(rows.where("version = 2").select("report", "label", "value").collect()) == normalized(want.collect())
    assert history.read_version(wh, "fact_price").count() == single.table("fact_price").count()
    assert history.read_version(wh, "fact_price", 0).count() < single.table("fact_price").count()
    with pytest.raises(ValueError):
        history.read_version(wh, "fact_price", 7)


def test_tables_are_found_again_without_their_catalog_entry(spark):
    """A catalog kept in memory is empty in the next session; dropping an external table leaves the same state."""
    wh = Warehouse(spark, "test_lasting")
    schema = spark.range(1).schema
    for n in (0, 1, 2):
        assert wh.lasting("numbers", schema).count() == n
        spark.range(1).write.insertInto(wh.name("numbers"))
        spark.sql(f"DROP TABLE {wh.name('numbers')}")
    assert wh.lasting("numbers").count() == 3


def test_a_star_with_added_rows_equals_one_built_at_once(spark):
    """Added rows come before, between and after earlier ones, without a date or series, and name a known currency anew.

    The prices are made up for the test.
    """
    pick = random.Random(7)
    values = lambda n, names: [
        (f"k{pick.randrange(10**6)}", pick.choice(["s1", "s2", f"s{n}", None]), pick.choice([None, *(dt.date(2024, 5, d) for d in range(1, 9))]),
         pick.choice([None, dt.datetime(2024, 6, 1, 10, pick.randrange(3))]), pick.choice([None, Decimal(pick.randrange(99))]),
         pick.choice(names), "USD", "$", pick.choice(["tonne", None]), "t", pick.choice(["plant", f"plant {n}"]), "Truck", "Road", f"c{n}")
        for _ in range(n)]
    columns = ["key", "series_key", "created_for", "released_on", "assessment_mid", "currency", "currency_code", "currency_symbol",
               "measure_unit", "measure_unit_symbol", "factory", "transport", "transport_type", "commodity_id"]
    types = {f.name: f.dataType for f in STAGING_SCHEMA}
    staged = lambda rows: spark.createDataFrame(rows, StructType([StructField(c, types[c]) for c in columns])).select(
        *(F.col(c) if c in columns else F.lit(None).cast(types[c]).alias(c) for c in STAGING_NAMES))
    first, second, third = staged(values(120, ["Dollar", "dollar"])), staged(values(15, ["Dollar", "DOLLAR"])), staged(values(6, ["Dollar"]))
    wh = Warehouse(spark, "test_added")
    wh.reset()
    stored = None
    for rows in (first, second, third, third.limit(0)):
        stored = write_star(wh, rows, run_id(), stored)
    once = write_star(wh, first.unionByName(second).unionByName(third), run_id())

    def described(tables, name):
        """Rows with what their ids stand for. The names of one currency stay out, as their order follows the ids."""
        df = spark.table(tables[name])
        for spec in SURROGATE_DIMENSIONS if name == "fact_price" else ():
            df = df.join(spark.table(tables[spec.name]), spec.id_column, "left").drop("currency")
        return normalized(df.drop(*(spec.id_column for spec in SURROGATE_DIMENSIONS)).collect())

    for name in STAR_TABLES:
        assert described(stored, name) == described(once, name), name
    assert spark.table(stored["fact_price"]).count() > 141


def test_a_month_adds_only_its_own_rows(spark, small_dir, monkeypatch):
    """A version after the first of a run is not built anew from all rows."""
    write, counts = history.write_star, []
    monkeypatch.setattr(history, "write_star", lambda wh, rows, *more: counts.append(rows.count()) or write(wh, rows, *more))
    wh = Warehouse(spark, "test_history_added")
    staging, lines = price_assessments(spark, small_dir), feed_lines(spark, small_dir)
    history.publish_months(wh, staging, lines)
    assert sum(counts) == staging.count() + feed.load_strict(lines).count()

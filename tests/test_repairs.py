"""Restarts, unusual CSV fields and rows that differ only in where a value stands."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricestar.operators.models import cluster_series
from pricestar.operators.quality import key_reuse
from pricestar.plans.warehouse import Warehouse, stage_external, warehouse_full_refresh
from pricestar.sources.feed import split_fields
from pricestar.sources.tables import price_assessments, table_path


@pytest.mark.parametrize("line,fields", [
    (",a,b", ["", "a", "b"]),
    (",,", ["", "", ""]),
    ('"a ""b"", c",d', ['"a ""b"", c"', "d"]),
    ('"' + "x" * 200_000 + '",1', ['"' + "x" * 200_000 + '"', "1"]),
])
def test_fields_of_a_line(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_refresh_after_a_build_that_stopped_while_staging(spark, small_dir):
    stage_external(Warehouse(spark, "t_stopped"), table_path(small_dir, "price_assessments"))
    first = warehouse_full_refresh(spark, small_dir, "t_stopped").collect()
    assert warehouse_full_refresh(spark, small_dir, "t_stopped").collect() == first


def test_failed_publish_leaves_all_names_at_the_earlier_version(spark):
    wh = Warehouse(spark, "t_publish")
    wh.reset()
    wh.replace({"one": spark.range(1), "two": spark.range(1)})
    new = wh.write_version("one", spark.range(5), "20990101000000_deadbeef")
    with pytest.raises(Exception):
        wh.publish({"one": new, "two": "t_publish.missing"})
    assert (wh.table("one").count(), wh.table("two").count()) == (1, 1)


def test_value_moved_to_the_next_column_is_a_conflict(spark, small_dir):
    one = price_assessments(spark, small_dir).limit(1).withColumn("key", F.lit("pa-moved"))
    day = F.lit(dt.date(2024, 1, 1))
    rows = one.withColumn("start_date", day).withColumn("end_date", F.lit(None).cast("date")).unionByName(
        one.withColumn("start_date", F.lit(None).cast("date")).withColumn("end_date", day))
    assert [r["key"] for r in key_reuse(rows).collect()] == ["pa-moved"]


def test_constant_and_short_series_have_a_row(spark, small_dir):
    staging = price_assessments(spark, small_dir)
    key = staging.where("series_key IS NOT NULL").groupBy("series_key").count().orderBy(F.desc("count"), "series_key").first()[0]
    constant = staging.withColumn("assessment_mid", F.when(F.col("series_key") == key, F.lit(5).cast("decimal(18,5)")).otherwise(F.col("assessment_mid")))
    got = [r["series_key"] for r in cluster_series(constant).collect()]
    assert len(got) == len(set(got)) == staging.where("series_key IS NOT NULL").select("series_key").distinct().count()

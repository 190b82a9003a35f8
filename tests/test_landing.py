"""Reading CSV files from a landing folder. The texts are made up for the tests."""

import csv

import pytest
from pyspark.sql import functions as F

from pricestar.plans.warehouse import Warehouse, build_star
from pricestar.sources.feed import read_landed_csv
from pricestar.sources.tables import price_assessments


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_large_file_is_split_and_fields_span_lines(spark, tmp_path, small_blocks):
    rows = [["A", "B"]] + [[f"n{i}", f'two\nlines "{i}"\n\nend,' if i % 7 == 0 else f"plain {i}"] for i in range(200)]
    with open(tmp_path / "one.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\r\n").writerows(rows)
    (tmp_path / "two.csv").write_text("A,B\n1,2\n")
    lines = read_landed_csv(spark, str(tmp_path))
    got = [r for r in lines.orderBy("line_no").collect() if r["file_name"] == "one.csv"]
    assert [next(csv.reader([r["line"]], strict=True)) if "\n" not in r["line"] else list(csv.reader(r["line"].splitlines(True)))[0] for r in got] == rows
    assert got[0]["line_no"] == 1 and len({r["line_no"] for r in got}) == len(rows)
    assert spark.read.text(str(tmp_path / "one.csv")).rdd.getNumPartitions() > 5


def test_quote_that_is_never_closed_keeps_lines_apart(spark, tmp_path):
    (tmp_path / "bad.csv").write_text('A,B\n1,"x\n2,y\n3,z\n')
    got = {r["line_no"]: r["line"] for r in read_landed_csv(spark, str(tmp_path)).collect()}
    assert got == {1: "A,B", 2: '1,"x', 3: "2,y", 4: "3,z"}


def test_key_beyond_its_limit_stops_the_build(spark, small_dir):
    wh = Warehouse(spark, "t_long_key")
    wh.reset()
    rows = price_assessments(spark, small_dir).limit(5).withColumn("key", F.lit("k" * 51))
    with pytest.raises(Exception, match="fact_price.key"):
        build_star(wh, rows)
    assert not wh.exists("fact_price")


def test_lines_stay_in_place_unless_fields_span_lines(spark, tmp_path, small_blocks):
    (tmp_path / "one.csv").write_text("".join(f'{i},"a,b"\n' for i in range(300)))
    lines = read_landed_csv(spark, str(tmp_path))
    assert [(r["line_no"], r["line"]) for r in sorted(lines.collect(), key=lambda r: r["line_no"])] == [(i + 1, f'{i},"a,b"') for i in range(300)]
    ran = lines._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert "Window" not in ran and "Exchange hashpartitioning" not in ran

"""Building blocks against SQL statements of their results and exact round trips."""

import json
import os

import pytest

from pricestar.plans import primitives as p
from tests.oracle import assert_same, duck

CASES = [
    ("csv_scan", p.csv_scan, p.CSV_SCAN_SQL),
    ("csv_null_tokens", p.csv_null_tokens, p.STAGED_ROWS_SQL),
    ("csv_load_strict", p.csv_load_strict, p.STAGED_ROWS_SQL),
    ("staging_table", p.staging_table, p.STAGED_ROWS_SQL),
    ("table_scan", p.table_scan, p.STAGED_ROWS_SQL),
    ("project_rename", p.project_rename, p.PROJECT_RENAME_SQL),
    ("filter_not_null", p.filter_not_null, p.FILTER_NOT_NULL_SQL),
    ("filter_equals", p.filter_equals, p.FILTER_EQUALS_SQL),
    ("join_lookup_composite", p.join_lookup_composite, p.JOIN_LOOKUP_COMPOSITE_SQL),
    ("join_left_key", p.join_left_key, p.JOIN_LEFT_KEY_SQL),
    ("join_inner_key", p.join_inner_key, p.JOIN_INNER_KEY_SQL),
    ("join_star", p.join_star, p.JOIN_STAR_SQL),
    ("distinct_rows", p.distinct_rows, p.DISTINCT_ROWS_SQL),
    ("group_count", p.group_count, p.GROUP_COUNT_SQL),
    ("group_avg", p.group_avg, p.GROUP_AVG_SQL),
    ("group_stddev", p.group_stddev, p.GROUP_STDDEV_SQL),
    ("group_cv", p.group_cv, p.GROUP_CV_SQL),
    ("having_min_count", p.having_min_count, p.HAVING_MIN_COUNT_SQL),
    ("series_recency_rank", p.series_recency_rank, p.SERIES_RECENCY_RANK_SQL),
    ("series_previous_value", p.series_previous_value, p.SERIES_PREVIOUS_VALUE_SQL),
    ("series_change", p.series_change, p.SERIES_CHANGE_SQL),
    ("top_k", p.top_k, p.TOP_K_SQL),
    ("cast_varchar", p.cast_varchar, p.CAST_VARCHAR_SQL),
    ("cast_decimal", p.cast_decimal, p.CAST_DECIMAL_SQL),
    ("cast_date_time", p.cast_date_time, p.CAST_DATE_TIME_SQL),
    ("cast_boolean", p.cast_boolean, p.CAST_BOOLEAN_SQL),
    ("date_key", p.date_key_job, p.DATE_KEY_SQL),
    ("date_parts", p.date_parts, p.DATE_PARTS_SQL),
    ("month_name", p.month_name_job, p.MONTH_NAME_SQL),
    ("quarter_label", p.quarter_label_job, p.QUARTER_LABEL_SQL),
    ("decimal_subtract", p.decimal_subtract, p.DECIMAL_SUBTRACT_SQL),
    ("safe_divide", p.safe_divide_job, p.SAFE_DIVIDE_SQL),
    ("surrogate_key", p.surrogate_key, p.SURROGATE_KEY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_primitive_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize("name,job,sql", [
    ("sort_desc", p.sort_desc, p.SORT_DESC_SQL),
    ("sort_multi_key", p.sort_multi_key, p.SORT_MULTI_KEY_SQL),
    ("top_k", p.top_k, p.TOP_K_SQL),
])
def test_sorted_primitives_keep_order(spark, small_dir, name, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir, ordered=True)


def test_variant_round_trip(spark, small_dir):
    got = {r["key"]: r for r in p.variant_passthrough(spark, small_dir).collect()}
    # Keys delivered more than once can hold different values; check the others.
    src = duck(small_dir).execute(
        "SELECT key, is_estimated, mid_precision FROM price_assessments "
        "QUALIFY count(*) OVER (PARTITION BY key) = 1").fetchall()
    assert len(src) > 0
    for key, est, prec in src:
        for raw, col in ((est, "is_estimated"), (prec, "mid_precision")):
            out = got[key][col]
            if raw is None:
                assert out is None
            else:
                try:
                    want = json.loads(raw)
                except ValueError:
                    want = raw
                assert json.loads(out) == want


def test_layers_and_tables(spark, small_dir):
    n = spark.read.parquet(os.path.join(small_dir, "price_assessments.parquet")).count()
    layers = {r[0]: r[1] for r in p.layer_reset(spark, small_dir, "t_layers").collect()}
    assert layers == {"t_layers_staging.price_assessments": n}
    replaced = p.replace_table(spark, small_dir, "t_layers")
    assert replaced.columns == ["location_id", "location", "location_type"]
    inserted = p.insert_select(spark, small_dir, "t_layers")
    ids = sorted(r[0] for r in inserted.select("trade_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    dropped = p.drop_staging(spark, small_dir, "t_layers").collect()
    assert {r[0] for r in dropped} >= {"fact_price", "dim_time"}
    assert not any(r[2] for r in dropped)


def test_spelling_of_null_depends_on_the_row(spark, tmp_path):
    """Dealing rows by their values needs no sort, and copies of a row are spelled alike."""
    from pricestar.schema import STAGING_SCHEMA

    columns = [f"CAST({'id % 20' if f.name == 'key' else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}" for f in STAGING_SCHEMA]
    spark.range(400).selectExpr(*columns).write.parquet(str(tmp_path / "price_assessments.parquet"))
    path = p._csv_copy(spark, str(tmp_path), ("NULL", "null", ""))
    lines = spark.read.text(f"{path}/*/*.csv").where("NOT value LIKE 'KEY,%'").groupBy("value").count().collect()
    assert [r["count"] for r in lines] == [20] * 20

"""Data-quality audits against SQL statements of their results."""

import os

import pytest
from pyspark.sql import functions as F

from pricestar.operators import quality
from pricestar.plans import quality as jobs
from pricestar.sources.tables import price_assessments
from tests.oracle import assert_same

CASES = [
    ("dimension_length_violations", jobs.dimension_length_violations, jobs.DIMENSION_LENGTH_VIOLATIONS_SQL),
    ("fact_lookup_misses", jobs.fact_lookup_misses, jobs.FACT_LOOKUP_MISSES_SQL),
    ("fact_row_inflation", jobs.fact_row_inflation, jobs.FACT_ROW_INFLATION_SQL),
    ("dimension_key_conflicts", jobs.dimension_key_conflicts, jobs.DIMENSION_KEY_CONFLICTS_SQL),
    ("duplicate_assessments", jobs.duplicate_assessments, jobs.DUPLICATE_ASSESSMENTS_SQL),
    ("key_reuse_conflicts", jobs.key_reuse_conflicts, jobs.KEY_REUSE_CONFLICTS_SQL),
    ("price_band_violations", jobs.price_band_violations, jobs.PRICE_BAND_VIOLATIONS_SQL),
    ("feed_delta_disagreement", jobs.feed_delta_disagreement, jobs.FEED_DELTA_DISAGREEMENT_SQL),
    ("label_variant_groups", jobs.label_variant_groups, jobs.LABEL_VARIANT_GROUPS_SQL),
    ("correction_audit", jobs.correction_audit, jobs.CORRECTION_AUDIT_SQL),
    ("late_assessments", jobs.late_assessments, jobs.LATE_ASSESSMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)


def test_variant_kinds(spark):
    # Made-up semi-structured values, one of each kind.
    rows = [("2",), ("true",), ('"x"',), ("[1]",), ("abc",), (None,), ("2.5",)]
    df = spark.createDataFrame(rows, "v string")
    from pricestar.operators.quality import variant_kinds
    got = {r["kind"]: r["n"] for r in variant_kinds(df, ["v"]).collect()}
    assert got == {"number": 2, "boolean": 1, "string": 1, "other": 1, "text": 1, "null": 1}


def test_variant_kinds_match_plain_json(spark, data_root):
    import json

    d = os.path.join(data_root, "odd")
    from pricestar.schema import SEMI_STRUCTURED
    rows = spark.read.parquet(os.path.join(d, "price_assessments.parquet")).select(*SEMI_STRUCTURED).collect()

    def kind(text):
        if text is None:
            return "null"
        try:
            v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            return "text"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "other"

    want = {}
    for r in rows:
        for c in SEMI_STRUCTURED:
            k = (c, kind(r[c]))
            want[k] = want.get(k, 0) + 1
    got = {(r[0], r[1]): r[2] for r in jobs.variant_kind_counts(spark, d).collect()}
    assert got == want


def test_corrections_without_release_are_the_latest(spark):
    """Made-up rows: a correction without a release time, and rows that differ in their mid only."""
    rows = [("s", "a", "2024-01-02", None, 1), ("s", "b", "2024-01-01", None, 2), ("s", "b", "2024-01-01", None, 3), ("s", "c", "2024-01-05", "Corrected", 4),
            ("s", "d", None, "Corrected", 5), ("s", "d", None, "Corrected", None)]
    staged = spark.createDataFrame(rows, "series_key string, key string, released string, publish_status string, mid int").selectExpr(
        "series_key", "key", "cast(released AS timestamp_ntz) AS released_on", "publish_status", "cast(mid AS decimal(18,5)) AS assessment_mid",
        "date'2024-01-01' AS created_for")
    row = quality.correction_pairs(staged).first()
    assert (row.original_key, row.corrected_key, int(row.original_mid), int(row.corrected_mid)) == ("b", "d", 3, 5)


def test_repeated_rows_are_found_without_a_join(spark, small_dir):
    """Values that move to the next column make another row; the wide rows are not shuffled, as a join would."""
    row = price_assessments(spark, small_dir).limit(1).withColumns({"commodity": F.lit("1:a"), "factory": F.lit(None).cast("string"), "transport": F.lit("x")})
    moved = row.withColumns({"factory": F.lit("x"), "transport": F.lit(None).cast("string")})
    found = quality.duplicate_rows(row.unionByName(moved).unionByName(row))
    assert [r["copies"] for r in found.collect()] == [2]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()

"""Strict CSV loading against a plain-Python reading of the same lines."""

import os

import pytest

from pricestar.plans import feed as feed_jobs
from pricestar.sources import feed
from tests import plain_feed
from tests.oracle import normalized


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def expected(spark, feed_dir):
    rows = spark.read.parquet(os.path.join(feed_dir, "feed_lines.parquet")).collect()
    return plain_feed.summarize([tuple(r) for r in rows])


def test_file_summary(spark, feed_dir, expected):
    got = feed_jobs.feed_file_summary(spark, feed_dir).collect()
    assert normalized(got) == normalized(expected[0])


def test_strict_load(spark, feed_dir, expected):
    got = feed_jobs.feed_load_strict(spark, feed_dir).collect()
    assert normalized(got) == normalized(expected[1])


def test_quarantine(spark, feed_dir, expected):
    got = feed_jobs.feed_quarantine(spark, feed_dir).collect()
    assert normalized(got) == normalized(expected[2])


# Made-up lines for the test: each exercises one rule of the dialect.
def _line(**overrides):
    vals = {name: "x" for name, _ in plain_feed.STAGING_COLUMNS}
    vals.update({"terminated": "true", "launch_date": "2020-01-01", "created_for": "2024-07-01",
                 "released_on": "2024-07-01 10:00:00", "start_date": "2020-01-01", "end_date": "NULL"})
    for n in ["assessment_low", "assessment_low_delta", "assessment_mid", "assessment_mid_delta",
              "assessment_high", "assessment_high_delta"]:
        vals[n] = "1.5"
    vals.update(overrides)
    return ",".join(vals[name] for name, _ in plain_feed.STAGING_COLUMNS)


EDGE_LINES = [
    _line(),
    _line(series_name='"a""b,c"'),
    _line(series_name='""'),
    _line(series_name="Null"),
    _line(terminated="TRUE"),
    _line(assessment_mid="1.000005"),
    _line(assessment_mid="-0.000005"),
    _line(assessment_mid='"1,5"'),
    _line(assessment_mid="10000000000000"),
    _line(assessment_mid="1,5"),
    _line(created_for="2024-02-30"),
    _line(created_for="2024"),
    _line(released_on="2024-07-01T10:00:00.123456"),
    _line(released_on="2024-07-01 24:00:00"),
    _line(released_on="2024-07-01 10:00:00.1234567"),
    _line(terminated="yes"),
    _line(series_name='"unterminated'),
    _line(series_name='ab"c'),
    _line() + ",extra",
    "",
]


def test_edge_lines_match_plain_reading(spark):
    rows = [("f.csv", __import__("datetime").datetime(2024, 1, 1), 1, "HEADER")]
    rows += [("f.csv", __import__("datetime").datetime(2024, 1, 1), i + 2, t) for i, t in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no long, line string")
    got = {r["line_no"]: (r["reason"], r["column_name"]) for r in feed.quarantine(lines).collect()}
    for i, t in enumerate(EDGE_LINES):
        want = plain_feed.verdict(t)
        assert got.get(i + 2, (None, None)) == want, (t[:80], got.get(i + 2), want)


def test_edge_values(spark):
    import datetime as dt
    import decimal
    good = [EDGE_LINES[i] for i in (1, 2, 3, 5, 6, 12)]
    rows = [("g.csv", dt.datetime(2024, 1, 1), i + 2, t) for i, t in enumerate(good)]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no long, line string")
    out = {r["line_no"]: r for r in feed.load_strict(lines, keep=["line_no"]).collect()}
    assert out[2]["series_name"] == 'a"b,c'
    assert out[3]["series_name"] == ""
    assert out[4]["series_name"] == "Null"
    assert out[5]["assessment_mid"] == decimal.Decimal("1.00001")
    assert out[6]["assessment_mid"] == decimal.Decimal("-0.00001")
    assert out[7]["released_on"] == dt.datetime(2024, 7, 1, 10, 0, 0, 123456)
    assert out[2]["end_date"] is None


def test_bad_lines_are_split_once(spark):
    """A filter on the verdict must not split a line again for each field that it checks."""
    lines = spark.createDataFrame([], "file_name string, landed_at timestamp_ntz, line_no long, line string")
    plan = feed.quarantine(lines)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("regexp_extract_all") <= 1
    assert plan.toString().count("MapInArrow") == 1


def test_breaks_and_marks_inside_fields(spark):
    """Made-up texts with line breaks in and outside quotes, quoted marks of NULL and other unusual characters."""
    texts = {"x\ry": "x\ry", "x\n": "x\n", '"p\r\nq"': "p\r\nq", '"a ""b""\n, c"': 'a "b"\n, c', '"NULL"': "NULL", '""': "",
             "NULL": None, "null": None, "": None, "\ufeffb": "\ufeffb", "a\\": "a\\", "'": "'"}
    landed = __import__("datetime").datetime(2024, 1, 1)
    rows = [("f.csv", landed, i + 2, _line(factory=text, series_name="a\rb")) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no long, line string")
    got = {r["line_no"]: (r["series_name"], r["factory"]) for r in feed.load_strict(lines, keep=["line_no"]).collect()}
    assert got == {i + 2: ("a\rb", value) for i, value in enumerate(texts.values())}


def test_fields_are_typed_in_batches(spark):
    """Made-up values at the edges of each type. They are converted a batch at a time, not by an expression for each field."""
    import datetime as dt
    from decimal import Decimal
    values = [
        ("created_for", "2024-02-29", dt.date(2024, 2, 29)), ("created_for", "2000-02-29", dt.date(2000, 2, 29)),
        ("created_for", "1900-02-29", None), ("created_for", "2023-02-29", None), ("created_for", "2024-04-31", None),
        ("created_for", '"2024-04-30\n"', None), ("terminated", "fAlse", False), ("terminated", "falſe", None),
        ("released_on", "2024-12-31T23:59:59.5", dt.datetime(2024, 12, 31, 23, 59, 59, 500000)), ("released_on", "2024-12-31 23:59:60", None),
        ("assessment_mid", "9999999999999.9999949", Decimal("9999999999999.99999")), ("assessment_mid", "-9999999999999.999995", None),
        ("assessment_mid", "+1.00000" + "49" * 30, Decimal("1")), ("assessment_mid", "-0007.0000050", Decimal("-7.00001")),
        ("assessment_mid", '"5\r\n"', Decimal("5")), ("assessment_mid", "5.", None),
    ]
    rows = [("f.csv", dt.datetime(2024, 1, 1), i + 2, _line(**{name: text})) for i, (name, text, _) in enumerate(values)]
    parsed = feed.parse_lines(spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no long, line string"))
    got = {r["line_no"]: r for r in feed.typed_rows(parsed, ["line_no", "bad", "column_name"]).collect()}
    for i, (name, text, value) in enumerate(values):
        row = got[i + 2].asDict()
        assert (row[name], row["bad"], row["column_name"]) == (value, value is None, name if value is None else None), text
    plan = feed.typed_rows(parsed)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "rlike" not in plan and "cast(" not in plan

"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: str | Column) -> Column:
    """A date as the int yyyymmdd."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: str | Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(col(d), "MMMM")


def quarter_label(d: str | Column) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(col(d)).cast("string"))


def year_month(d: str | Column) -> Column:
    """Calendar month as text 'YYYY-MM'."""
    return F.date_format(col(d), "yyyy-MM")


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(col(a), F.nullif(col(b), F.lit(0)))


def bounded_text(c: str | Column, limit: int, name: str) -> Column:
    """Text that must fit ``limit`` characters; a longer value fails the job."""
    c = col(c)
    return F.when(
        F.char_length(c) > limit,
        F.raise_error(F.concat(
            F.lit(f"value too long for {name} (limit {limit}): "), F.substring(c, 1, 80))),
    ).otherwise(c)


def desc_key(*cols: str | Column) -> Column:
    """An orderable struct where NULL counts as the largest value.

    Comparing structs orders NULL fields first, so each column is preceded by
    its NULL flag; ``max_by(x, desc_key(...))`` then picks the row that sorts
    last under ``ORDER BY c1, c2, ... NULLS LAST``.
    """
    parts = []
    for c in cols:
        c = col(c)
        parts += [c.isNull(), c]
    return F.struct(*parts)


def nulls_lowest_key(*cols: str | Column) -> Column:
    """An orderable struct where NULL counts as the smallest value."""
    return F.struct(*[col(c) for c in cols])


def json_kind(text: str | Column) -> Column:
    """Kind of a JSON text: null, number, boolean, string, other or text (invalid)."""
    text = col(text)
    v = F.try_parse_json(text)
    t = F.schema_of_variant(v)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("text"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
              | t.startswith("DECIMAL"), F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )


def trim_space(c: str | Column) -> Column:
    """Text without white space (blanks, tabs, line breaks) at either end."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def normal_form(c: str | Column) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower case."""
    return F.lower(F.regexp_replace(trim_space(c), r"\s+", " "))


def null_safe_equal_all(left: Iterable[Column], right: Iterable[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & a.eqNullSafe(b)
    return cond


def differing_columns(names: list[str], left_prefix: str, right_prefix: str) -> Column:
    """Names of the columns whose values differ (NULLs equal), in the given order."""
    flags = [
        F.when(~F.col(f"{left_prefix}{n}").eqNullSafe(F.col(f"{right_prefix}{n}")), F.lit(n))
        for n in names
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())

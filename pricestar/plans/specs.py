"""Series specification jobs: current spec, history, change log and checks.

The ``*_SQL`` constants state each result as plain SQL over the tables
``price_assessments`` and ``price_specifications``; the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestar.operators import specs
from pricestar.sources.tables import price_assessments, price_specifications


def spec_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current specification of each series."""
    return specs.current(price_specifications(spark, data_dir))


def spec_history_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specification versions with validity ranges."""
    return specs.history_ranges(price_specifications(spark, data_dir))


def spec_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes each new specification version changed."""
    return specs.change_log(price_specifications(spark, data_dir))


def spec_assessment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments checked against the specification in effect at release."""
    return specs.assessment_mismatch(price_assessments(spark, data_dir), price_specifications(spark, data_dir))


def orphan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series priced without a specification, and specifications never priced."""
    return specs.orphans(price_assessments(spark, data_dir), price_specifications(spark, data_dir))


def terminated_series_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments dated after their series' specification says it ended."""
    return specs.terminated_activity(price_assessments(spark, data_dir), price_specifications(spark, data_dir))


def dim_series_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 series dimension with dated versions."""
    return specs.versioned_series(price_assessments(spark, data_dir))


# -------------------------------------------------------- expected results as SQL

_ATTRS = ", ".join(specs.SPEC_ATTRIBUTES)

_VERSIONS_SQL = f"""
v AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key, spec_version ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM price_specifications))
  WHERE rn = 1)
"""

SPEC_CURRENT_SQL = """
SELECT * EXCLUDE rn FROM (
  SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY spec_version DESC, updated_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM price_specifications))
WHERE rn = 1
"""

SPEC_HISTORY_RANGES_SQL = "WITH " + _VERSIONS_SQL + """
SELECT series_key, spec_version, series_name, frequency, terminated, end_date, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(spec_version) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY series_key ORDER BY spec_version)
"""

SPEC_CHANGE_LOG_SQL = "WITH " + _VERSIONS_SQL + f""",
p AS (SELECT v.*, {", ".join(f"lag({c}) OVER w AS p_{c}" for c in specs.SPEC_ATTRIBUTES)},
             lag(spec_version) OVER w AS p_version
      FROM v WINDOW w AS (PARTITION BY series_key ORDER BY spec_version))
SELECT series_key, spec_version, updated_at,
       list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in specs.SPEC_ATTRIBUTES)}],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM p WHERE p_version IS NOT NULL
"""

SPEC_ASSESSMENT_MISMATCH_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM price_specifications),
a AS (SELECT row_number() OVER () AS rid, * FROM price_assessments WHERE series_key IS NOT NULL AND released_on IS NOT NULL),
m AS (
  SELECT a.rid, a.series_key, s.series_key AS s_key,
         (trim(a.series_name, E' \\t\\n\\r\\x0B\\f') IS DISTINCT FROM trim(s.series_name, E' \\t\\n\\r\\x0B\\f'))
         {"".join(f" OR (a.{c} IS DISTINCT FROM s.{c})" for c in specs.COMPARED)} AS differs,
         row_number() OVER (PARTITION BY a.rid ORDER BY s.updated_at DESC NULLS LAST, s.spec_version DESC NULLS LAST) AS rn
  FROM a LEFT JOIN s ON s.series_key = a.series_key AND s.updated_at <= a.released_on)
SELECT series_key, count(*) AS n_rows, count(*) FILTER (WHERE s_key IS NULL) AS n_without_spec,
       count(*) FILTER (WHERE s_key IS NOT NULL AND differs) AS n_mismatch
FROM m WHERE rn = 1 GROUP BY series_key
"""

ORPHAN_SERIES_SQL = """
WITH a AS (SELECT series_key, count(*) AS n FROM price_assessments WHERE series_key IS NOT NULL GROUP BY 1),
s AS (SELECT series_key, count(*) AS n FROM price_specifications WHERE series_key IS NOT NULL GROUP BY 1)
SELECT a.series_key, 'no_spec' AS kind, a.n AS n_rows FROM a WHERE a.series_key NOT IN (SELECT series_key FROM s)
UNION ALL
SELECT s.series_key, 'no_assessments', s.n FROM s WHERE s.series_key NOT IN (SELECT series_key FROM a)
"""

TERMINATED_SERIES_ACTIVITY_SQL = "WITH c AS (" + SPEC_CURRENT_SQL + """)
SELECT c.series_key, c.end_date, count(*) AS n_after, max(p.created_for) AS last_date
FROM c JOIN price_assessments p ON p.series_key = c.series_key
WHERE c.terminated AND c.end_date IS NOT NULL AND p.created_for > c.end_date
GROUP BY 1, 2
"""

_VATTRS = ", ".join(specs.VERSION_ATTRIBUTES)

DIM_SERIES_VERSIONED_SQL = f"""
WITH r AS (
  SELECT series_key, released_on, key, {_VATTRS},
         lag(struct_pack({_VATTRS})) OVER w AS prev,
         struct_pack({_VATTRS}) AS cur
  FROM price_assessments WHERE series_key IS NOT NULL AND released_on IS NOT NULL
  WINDOW w AS (PARTITION BY series_key ORDER BY released_on, key, {_VATTRS})),
s AS (SELECT * FROM r WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT series_key, CAST(row_number() OVER w AS INT) AS version, {", ".join(specs.VERSION_ATTRIBUTES[:1])},
       series_name, price_item_type, launch_date, start_date, end_date, terminated, frequency,
       released_on AS valid_from, lead(released_on) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY series_key ORDER BY released_on, key)
"""

"""Data-quality audits of staged assessments and of the star built from them.

Audits that look at many columns turn them into (column_name, value) rows
with one ``explode`` over a single scan and aggregate those, instead of
scanning once per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestar.functions.columns import json_kind, normal_form
from pricestar.schema import DIM_METRICS, SEMI_STRUCTURED, STAGING_LENGTH_LIMITS, STAGING_NAMES, DimensionSpec
from pricestar.session import checkpointed


def _stack(df: DataFrame, columns: list[str], value: F.Column | None = None) -> DataFrame:
    """(column_name, value) rows for the given columns, NULL values dropped."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    return df.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("value").isNotNull())


def length_violations(staging: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Distinct values longer (in characters) than the column's warehouse limit."""
    limits = limits or STAGING_LENGTH_LIMITS
    over = F.array(*[
        F.when(F.char_length(c) > lim, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, lim in limits.items()
    ])
    return (
        staging.select(F.explode(F.filter(over, lambda s: s.isNotNull())).alias("_p"))
        .select("_p.*")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("column_name", "value", F.char_length("value").cast("int").alias("length"), "n_rows")
    )


def lookup_misses(fact_ids: DataFrame, dims: list[tuple[str, DimensionSpec, DataFrame]]) -> DataFrame:
    """Per dimension: fact rows, rows with a NULL id, and rows no NULL-safe lookup would match."""
    counts = fact_ids.agg(
        F.count(F.lit(1)).alias("n_facts"),
        *[F.count(F.when(F.col(spec.id_column).isNull(), 1)).alias(f"_miss_{name}") for name, spec, _ in dims],
    ).collect()[0]
    parts = []
    for name, spec, dim in dims:
        d = dim.select(*[F.col(a).alias(f"_d_{a}") for a in spec.lookup])
        cond = None
        for a in spec.lookup:
            c = F.col(a).eqNullSafe(F.col(f"_d_{a}"))
            cond = c if cond is None else cond & c
        still = fact_ids.select(*spec.lookup).join(d, cond, "left_anti").agg(F.count(F.lit(1)).alias("n"))
        parts.append(still.select(
            F.lit(name).alias("dimension"),
            F.lit(counts["n_facts"]).cast("long").alias("n_facts"),
            F.lit(counts[f"_miss_{name}"]).cast("long").alias("n_missing"),
            F.col("n").cast("long").alias("n_missing_null_safe"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_inflation(staging: DataFrame, dim_metrics: DataFrame) -> DataFrame:
    """Currency lookup tuples matching several dim_metrics rows, and the fact rows they add."""
    keys = DIM_METRICS.lookup
    matches = (
        dim_metrics.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
                          & F.col(keys[2]).isNotNull() & F.col(keys[3]).isNotNull())
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_matches"))
        .where(F.col("n_matches") >= 2)
    )
    staged = staging.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_staging_rows"))
    return matches.join(staged, keys, "left").select(
        "currency_code", "currency_symbol", "measure_unit", "measure_unit_symbol", "n_matches",
        F.coalesce("n_staging_rows", F.lit(0)).alias("n_staging_rows"),
        (F.coalesce("n_staging_rows", F.lit(0)) * (F.col("n_matches") - 1)).alias("n_extra_facts"),
    )


def key_conflicts(named_dims: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Natural keys occurring in more than one row of their dimension."""
    parts = [
        dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(name).alias("dimension"), F.col(key).alias("natural_key"), "n_rows")
        for name, key, dim in named_dims
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_fingerprint(cols: list[str]) -> F.Column:
    """Two independent 64- and 32-bit hashes of the whole row.

    Spark's hashes skip NULLs, so which columns are NULL is hashed too: a
    value moved to a neighbouring column changes the fingerprint.
    """
    absent = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.struct(F.xxhash64(*cols, absent).alias("h1"), F.hash(*cols, absent).alias("h2"))


def row_digest(cols: list[str]) -> F.Column:
    """The SHA-256 digest of a row's values, which stands for the row.

    Each value comes with its length in bytes, and NULL has a mark of its own,
    so different rows never give the same input.
    """
    texts = [F.col(c).cast("string") for c in cols]
    values = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*values), 256))


def duplicate_rows(staging: DataFrame) -> DataFrame:
    """Groups of verbatim-identical staging rows (NULLs equal), with their size.

    Rows are compared by their digests, so one scan and one shuffle of narrow
    rows do, however many rows are repeated.
    """
    return (
        staging.groupBy("key", "released_on", row_digest(STAGING_NAMES).alias("_row"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("key", "released_on", "copies")
    )


def key_reuse(staging: DataFrame) -> DataFrame:
    """Keys delivered with differing contents, and which columns differ.

    A narrow pass keeps only keys whose rows differ in fingerprint (the
    smallest and largest fingerprint per key, combined map-side); their rows
    are then reduced to distinct versions with their multiplicity;
    a column differs within a key when its versions' minimum and maximum
    differ, or when some versions hold NULL and others do not.
    """
    fp = row_fingerprint(STAGING_NAMES)
    conflicted = (
        staging.select("key", fp.alias("_fp"))
        .groupBy("key").agg(
            F.min("_fp.h1").alias("_lo1"), F.max("_fp.h1").alias("_hi1"),
            F.min("_fp.h2").alias("_lo2"), F.max("_fp.h2").alias("_hi2"),
        )
        .where((F.col("_lo1") != F.col("_hi1")) | (F.col("_lo2") != F.col("_hi2")))
        .select("key")
    )
    suspect = staging.join(conflicted, "key", "left_semi")
    versions = suspect.groupBy(*STAGING_NAMES).agg(F.count(F.lit(1)).alias("_mult"))
    others = [c for c in STAGING_NAMES if c != "key"]
    aggs = [
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("_mult").alias("n_rows"),
        F.min("released_on").alias("first_released"),
        F.max("released_on").alias("last_released"),
    ]
    for c in others:
        aggs.append(
            ((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))).alias(f"_d_{c}")
        )
    per_key = versions.groupBy("key").agg(*aggs).where(F.col("n_versions") >= 2)
    differing = F.filter(
        F.array(*[F.when(F.coalesce(F.col(f"_d_{c}"), F.lit(False)), F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    )
    return per_key.select(
        "key", "n_versions", "n_rows", "first_released", "last_released", differing.alias("differing_columns")
    )


def band_violations(staging: DataFrame) -> DataFrame:
    """Rows whose low, mid and high prices are out of order; the first failing pair is named."""
    lo, mid, hi = F.col("assessment_low"), F.col("assessment_mid"), F.col("assessment_high")
    violation = (
        F.when(lo.isNotNull() & mid.isNotNull() & (lo > mid), F.lit("low_above_mid"))
        .when(mid.isNotNull() & hi.isNotNull() & (mid > hi), F.lit("mid_above_high"))
        .when(lo.isNotNull() & hi.isNotNull() & (lo > hi), F.lit("low_above_high"))
    )
    return staging.select(
        "key", "series_key", "assessment_low", "assessment_mid", "assessment_high", violation.alias("violation")
    ).where(F.col("violation").isNotNull())


def delta_disagreement(fact: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Per series, the feed's mid delta against the change computed from stored mids."""
    diff = F.abs(F.col("assessment_mid_delta") - F.col("mid_change"))
    both = fact.where(F.col("assessment_mid_delta").isNotNull() & F.col("mid_change").isNotNull())
    return both.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count(F.when(diff > F.lit(tolerance), 1)).alias("n_differ"),
        F.max(diff).cast("decimal(20,5)").alias("max_abs_diff"),
    )


LABEL_COLUMNS = [
    "commodity", "location", "location_type", "currency_code", "currency", "measure_unit",
    "frequency", "trade_terms", "transaction_type", "publish_status", "originator",
]


def label_variants(staging: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Label values that differ only in letter case or white space."""
    values = _stack(staging, columns or LABEL_COLUMNS).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        values.withColumn("normalized", normal_form("value"))
        .groupBy("column_name", "normalized")
        .agg(F.sort_array(F.collect_list("value")).alias("variants"), F.sum("_n").alias("n_rows"))
        .where(F.size("variants") >= 2)
    )


def misspelt_labels(staging: DataFrame, columns: list[str], ratio: int = 50) -> DataFrame:
    """Labels one edit away from another label of their column that has ``ratio`` times as many rows.

    An edit inserts, removes or replaces one character or exchanges two neighbours. Two labels are one edit apart
    exactly if one is the other without a character, or if both become equal by removing one character each: at the
    same place, or the same character at neighbouring places. So labels meet by an equal join on the hashes of these
    shortened forms, and only labels with few enough and with enough rows on the two sides take part.
    """
    labels = checkpointed(
        _stack(staging, columns).groupBy("column_name", "value").agg(F.count("*").alias("n"))
        .groupBy("column_name", normal_form("value").alias("label")).agg(F.sum("n").alias("n")))
    most = labels.groupBy("column_name").agg(F.max("n").alias("most"))
    rare = labels.join(most, "column_name").where(F.col("n") * ratio <= F.col("most")).drop("most")
    common = labels.where(F.col("n") >= ratio)

    def shortened(rows: DataFrame, side: str) -> DataFrame:
        """Every form of each label with the place and the character removed; place 0 is the label itself."""
        form = F.concat(F.expr("substring(label, 1, place - 1)"), F.expr("substring(label, place + 1)"))
        return rows.withColumn("place", F.explode(F.sequence(F.lit(0), F.length("label")))).select(
            "column_name", F.xxhash64(F.when(F.col("place") == 0, F.col("label")).otherwise(form)).alias("form"),
            F.col("label").alias(side), F.col("n").alias(f"{side}_n"), F.col("place").alias(f"{side}_place"),
            F.when(F.col("place") > 0, F.expr("substring(label, place, 1)")).alias(f"{side}_character"))

    places = F.abs(F.col("misspelt_place") - F.col("suggestion_place"))
    one_removed = (F.col("misspelt_place") == 0) | (F.col("suggestion_place") == 0)
    one_edit = one_removed | (places == 0) | ((places == 1) & (F.col("misspelt_character") == F.col("suggestion_character")))
    pairs = shortened(rare, "misspelt").join(shortened(common, "suggestion"), ["column_name", "form"]).where(
        one_edit & (F.col("suggestion_n") >= ratio * F.col("misspelt_n")) & (F.col("misspelt") != F.col("suggestion"))
        & (F.levenshtein("misspelt", "suggestion") <= 2))  # equal hashes of other forms
    return pairs.groupBy("column_name", "misspelt").agg(
        F.min_by("suggestion", F.struct(-F.col("suggestion_n"), "suggestion")).alias("suggestion"),
        F.first("misspelt_n").alias("n_rows"))


def variant_kinds(staging: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Row counts per semi-structured column and kind of JSON value held."""
    cols = columns or SEMI_STRUCTURED
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), json_kind(c).alias("kind")) for c in cols])
    return (
        staging.select(F.explode(pairs).alias("_p")).select("_p.*")
        .groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("n"))
    )


def correction_pairs(staging: DataFrame) -> DataFrame:
    """Each corrected price beside the original assessment it replaced.

    Per (series, date): the original is the earliest-released row whose
    status is not 'Corrected' (then smallest key); the correction is the
    latest-released 'Corrected' row (then greatest key). A NULL release is
    later than any other. Of rows still tied, the one with the greatest mid counts.
    """
    corrected = F.col("publish_status") == "Corrected"
    is_corr = F.coalesce(corrected, F.lit(False))
    orig_order = F.when(~is_corr, F.struct(F.col("released_on").isNull(), "released_on", "key",
                                         F.col("assessment_mid").isNull(), -F.col("assessment_mid")))
    corr_order = F.when(is_corr, F.struct(F.col("released_on").isNull(), "released_on", "key", "assessment_mid"))
    rows = staging.where(F.col("series_key").isNotNull() & F.col("created_for").isNotNull())
    picked = rows.groupBy("series_key", "created_for").agg(
        F.min_by(F.struct("key", "assessment_mid"), orig_order).alias("_o"),
        F.max_by(F.struct("key", "assessment_mid"), corr_order).alias("_c"),
    ).where(F.col("_o").isNotNull() & F.col("_c").isNotNull())
    return picked.select(
        "series_key", "created_for",
        F.col("_o.key").alias("original_key"), F.col("_c.key").alias("corrected_key"),
        F.col("_o.assessment_mid").alias("original_mid"), F.col("_c.assessment_mid").alias("corrected_mid"),
        (F.col("_c.assessment_mid") - F.col("_o.assessment_mid")).alias("change"),
    )


def late_share(staging: DataFrame, days: int = 3) -> DataFrame:
    """Share of rows released more than ``days`` after the start of their price date."""
    rows = staging.where(F.col("created_for").isNotNull() & F.col("released_on").isNotNull())
    late = F.col("released_on") > F.col("created_for").cast("timestamp_ntz") + F.expr(f"INTERVAL {days} DAYS")
    return rows.groupBy("originator", F.year("created_for").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_rows"))

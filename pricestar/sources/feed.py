"""Strict loading of delivered CSV price files.

Delivered files arrive as lines: ``(file_name, landed_at, line_no, line)``,
one row per line of one landed copy of a file; line 1 is the header. The
dialect is comma separated, fields optionally enclosed in double quotes with
``""`` for a quote inside, and an unquoted empty field, ``NULL`` or ``null``
meaning NULL.

Lines are split in Arrow batches, where every field is also checked against
its staging type and converted, a column at a time. A file copy is rejected
when any of its lines is bad. Per-copy verdicts are a
small aggregate (one row per file copy) that is broadcast back to the lines,
so a very large file never has to fit in one task.

A line is bad when it does not have exactly 51 fields, or a non-NULL field
fails its type:

* boolean: ``true`` / ``false`` in any case;
* date: ``YYYY-MM-DD`` naming a real day;
* timestamp: such a date, a space or ``T``, ``HH:MM:SS`` with up to six
  fraction digits, naming a real time;
* decimal: optional sign, digits, optional point and digits, at most 13
  integer digits; rounded half away from zero to five places.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pricestar.schema import STAGING_COLUMNS, STAGING_NAMES, STAGING_SCHEMA
from pricestar.session import checkpointed

N_FIELDS = len(STAGING_COLUMNS)

# One field after its comma: a quoted run (doubled quotes allowed) or unquoted
# text without commas or quotes, up to the next comma or the end of the line.
# Possessive repeats keep the matcher's stack flat on fields of any length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)(?=,|$)'

# A whole line with the right number of fields, for an engine that never backtracks.
LINE_PATTERN = r'^F(?:,F){N}$'.replace("F", r'(?:"[^"]*(?:""[^"]*)*"|[^,"]*)').replace("N", str(N_FIELDS - 1))

NULL_TOKENS = ["", "NULL", "null"]

# A day of the calendar: months of 31 and 30 days, February, and its 29th in leap years.
DAY_PATTERN = (
    r"(?:\d{4}-(?:(?:0[13578]|1[02])-(?:0[1-9]|[12]\d|3[01])|(?:0[469]|11)-(?:0[1-9]|[12]\d|30)|02-(?:0[1-9]|1\d|2[0-8]))"
    r"|(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)-02-29)"
)
# What a field of each kind looks like. A quoted timestamp or decimal may end with a line break.
KIND_PATTERNS = {
    "boolean": r"^(?:[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee])$",
    "date": f"^{DAY_PATTERN}$",
    "timestamp": f"^{DAY_PATTERN}" + r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:\r?\n|\r)?$",
    "decimal": r"^[+-]?\d{1,13}(?:\.\d+)?(?:\r?\n|\r)?$",
}

# Largest number of file copies whose verdicts are broadcast to the lines.
BROADCAST_MAX_COPIES = 1_000_000


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return "timestamp"
    if isinstance(dtype, T.DecimalType):
        return "decimal"
    return "string"


def split_fields(line: Column) -> Column:
    """Raw field texts of a CSV line, quotes still on. A comma is put before the line, so that every field has one."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def _read_fields(lines: pa.BinaryArray) -> pa.StructArray:
    """The field texts of lines that each have all of them."""
    # With the header first and a break at the end.
    parts = pa.concat_arrays([pa.array([",".join(STAGING_NAMES).encode()]), lines, pa.array([b""])])
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts), b"\n")[0].as_py()
    if text.count(b"\n") > len(lines) + 1 or b"\r" in text:
        # The reader would end a line at a break outside quotes. Fields with such a break are rare and get quotes.
        breaks = re.compile(rb'(?!")[^\r\n]*[\r\n]')
        rows = parts.to_pylist()
        for i, line in enumerate(rows):
            if b"\n" in line or b"\r" in line:
                fields = re.findall(FIELD_PATTERN.encode(), b"," + line)
                rows[i] = b",".join(b'"%b"' % field if breaks.match(field) else field for field in fields)
        text = b"\n".join(rows)
    table = csv.read_csv(
        io.BytesIO(text), csv.ReadOptions(use_threads=False, block_size=len(text)), csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(check_utf8=False, column_types=dict.fromkeys(STAGING_NAMES, pa.string()), null_values=NULL_TOKENS,
                           strings_can_be_null=True, quoted_strings_can_be_null=False))
    return table.to_struct_array().combine_chunks()


def _converted(texts: pa.StringArray, kind: str, dtype: pa.DataType) -> pa.Array:
    """The texts as values of their type; NULL where one fails it."""
    fits = pc.match_substring_regex(texts, KIND_PATTERNS[kind])
    if pc.any(pc.invert(fits)).as_py():
        texts = pc.if_else(fits, texts, None)
    if kind in ("timestamp", "decimal"):
        texts = pc.ascii_rtrim_whitespace(texts)
    if kind == "decimal" and pc.any(pc.match_substring_regex(texts, r"\.\d{6}")).as_py():
        # The sixth place decides the rounding; those after it don't matter.
        six = pc.replace_substring_regex(texts, r"(\.\d{6})\d+", r"\1").cast(pa.decimal128(20, 6))
        rounded = pc.round(six, dtype.scale, "half_towards_infinity")
        return pc.if_else(pc.less(pc.abs(rounded), pa.scalar(10 ** (dtype.precision - dtype.scale))), rounded, None).cast(dtype)
    return texts.cast(dtype)


def _typed_fields(texts: pa.StructArray) -> tuple[pa.StructArray, pa.Array]:
    """The fields in their staging types, and the name of each line's first field that fails its type."""
    columns, failed = [], pa.nulls(len(texts), pa.string())
    for (name, dtype), column in zip(STAGING_COLUMNS, texts.flatten()):
        if (kind := _kind(dtype)) != "string":
            typed = _converted(column, kind, to_arrow_type(dtype))
            if typed.null_count > column.null_count:
                failed = pc.coalesce(failed, pc.if_else(pc.and_(column.is_valid(), typed.is_null()), name, None))
            column = typed
        columns.append(column)
    return pa.StructArray.from_arrays(columns, STAGING_NAMES), failed


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_f``, the fields of each line, and ``column_name``, the first that fails its type.

    Both are NULL where the line can't be split into the right number of fields.
    """
    for batch in batches:
        lines = batch.column("line").cast(pa.binary())
        whole = pc.fill_null(pc.match_substring_regex(lines, LINE_PATTERN), False)
        good, rest = batch.filter(whole), batch.filter(pc.invert(whole))
        if good.num_rows:
            fields, failed = _typed_fields(_read_fields(lines.filter(whole)))
            yield good.append_column("_f", fields).append_column("column_name", failed)
        if rest.num_rows:
            none = pa.nulls(rest.num_rows, to_arrow_type(STAGING_SCHEMA))
            yield rest.append_column("_f", none).append_column("column_name", pa.nulls(rest.num_rows, pa.string()))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their field values, a ``bad`` flag and the first failure.

    Keeps the columns of ``lines`` and adds ``_f`` (the typed field values by
    staging name, NULL for field_count), ``bad``, ``reason`` ('field_count', 'boolean',
    'date', 'timestamp' or 'decimal') and ``column_name`` (NULL for field_count).
    """
    data = lines.where(F.col("line_no") > 1)
    added = [T.StructField("_f", STAGING_SCHEMA), T.StructField("column_name", T.StringType())]
    parsed = data.mapInArrow(_split_batches, T.StructType([*data.schema, *added]))
    unsplit = F.col("_f").isNull() & F.col("line").isNotNull()
    reason = F.when(unsplit, F.lit("field_count"))
    kinds = {name: _kind(dtype) for name, dtype in STAGING_COLUMNS if _kind(dtype) != "string"}
    for kind in dict.fromkeys(kinds.values()):
        reason = reason.when(F.col("column_name").isin([name for name in kinds if kinds[name] == kind]), F.lit(kind))
    return parsed.withColumn("reason", reason).withColumn("bad", unsplit | F.col("column_name").isNotNull())


def typed_rows(parsed: DataFrame, keep: list[str | Column] | None = None) -> DataFrame:
    """Staging rows (51 typed columns, feed order) from good parsed lines."""
    return parsed.select(*(keep or []), *(F.col("_f")[name].alias(name) for name in STAGING_NAMES))


def with_status(per_copy: DataFrame) -> DataFrame:
    """Add ``status``: 'rejected' when any line is bad; otherwise 'duplicate'
    when another copy of the same file name landed earlier, else 'loaded'.
    The window runs over one small row per file copy."""
    first = F.min("landed_at").over(Window.partitionBy("file_name"))
    return per_copy.withColumn(
        "status",
        F.when(F.col("bad_lines") > 0, F.lit("rejected"))
        .when(F.col("landed_at") > first, F.lit("duplicate"))
        .otherwise(F.lit("loaded")),
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file copy: data lines, bad lines and whether it loads.

    Copies with no data lines (only a header) still appear, with zero counts.
    """
    parsed = parse_lines(lines)
    counts = parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum(F.col("bad").cast("long")).alias("bad_lines"),
    )
    copies = lines.select("file_name", "landed_at").distinct()
    per_copy = copies.join(counts, ["file_name", "landed_at"], "left").select(
        "file_name", "landed_at",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
    )
    return with_status(per_copy)


def loaded_copies(summary: DataFrame) -> DataFrame:
    """(file_name, landed_at) of the copies that load; one small row per copy."""
    return summary.where(F.col("status") == "loaded").select("file_name", "landed_at")


def load_strict(lines: DataFrame, keep: list[str] | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Typed staging rows of every copy that loads, all or nothing per copy.

    A copy loads when none of its data lines is bad and no copy of the same
    file name landed before it. ``keep`` names line columns to carry along
    (for example ``landed_at`` and ``line_no``). ``summary`` is the
    ``file_summary`` of the same lines, where it is known already.
    """
    parsed = parse_lines(lines)
    ok = checkpointed(loaded_copies(file_summary(lines) if summary is None else summary))
    # One row per loading file copy: broadcast while that list is small.
    if ok.count() <= BROADCAST_MAX_COPIES:
        ok = F.broadcast(ok)
    good = parsed.join(ok, ["file_name", "landed_at"], "left_semi")
    return typed_rows(good, keep)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every bad data line with the first reason it fails and the raw text."""
    return parse_lines(lines).where("bad").select(
        "file_name", "landed_at", "line_no", "reason", "column_name", "line"
    )


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines of raw CSV files in a landing folder, in the feed-line layout.

    Files are read in blocks, so several tasks share a large one. A quoted
    field may span lines: such lines form one, numbered by its first.
    ``landed_at`` is the file's modification time. Where a file's last quote is
    never closed, the lines after it stay apart; the first of them is bad.
    """
    copy = ["file_name", "landed_at"]
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    ).withColumn("_odd", quotes % 2)

    # Lines and unpaired quotes before each block, from one small row per block. A task reads a block's lines in order,
    # so that a line's distance from the block's first one is its place there.
    earlier = Window.partitionBy(*copy).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = checkpointed(lines.groupBy(*copy, "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_odd").alias("_k"), F.min("_at").alias("_first")
    ).select(
        *copy, "_block", "_k", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_lines"),
        F.coalesce(F.sum("_k").over(earlier), F.lit(0)).alias("_odds"),
        F.sum("_k").over(Window.partitionBy(*copy)).alias("_all_odds"),
    ))
    line_no = F.col("_lines") + F.col("_at") - F.col("_first") + 1
    # Most blocks have no field that spans lines; their lines stay where they are. Only the others are put in order.
    apart = (F.col("_k") == 0) & (F.col("_odds") % 2 == 0)
    whole = lines.join(F.broadcast(blocks.where(apart)), [*copy, "_block"]).select(*copy, line_no.alias("line_no"), "line")
    inside = Window.partitionBy(*copy, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        lines.join(F.broadcast(blocks.where(~apart)), [*copy, "_block"])
        .withColumn("line_no", line_no)
        .withColumn("_before", F.col("_odds") + F.sum("_odd").over(inside) - F.col("_odd"))
    )
    # A line with an unpaired quote opens a record of several lines, the next such line closes it.
    unclosed = (F.col("_all_odds") % 2 == 1) & (F.col("_before") + F.col("_odd") >= F.col("_all_odds"))
    placed = placed.withColumn("_part", ((F.col("_before") % 2 == 1) | (F.col("_odd") == 1)) & ~unclosed)
    texts = F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"])
    joined = placed.where("_part").groupBy(*copy, F.floor(F.col("_before") / 2).alias("_record")).agg(
        F.min("line_no").alias("line_no"), F.array_join(texts, "\n").alias("line")
    )
    single = placed.where(~F.col("_part")).select(*copy, "line_no", "line")
    line = F.when(F.endswith("line", F.lit("\r")), F.substring("line", F.lit(1), F.length("line") - 1)).otherwise(F.col("line"))
    return whole.unionByName(single).unionByName(joined.drop("_record")).select(*copy, "line_no", line.alias("line"))

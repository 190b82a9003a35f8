"""Verdicts on web addresses from lists of any size, looked up in a cascade of Bloom filters.

A Bloom filter never misses a listed key, but lets some others pass. Here the first filter holds the listed keys. All
keys of the corpus are tested with it; those that pass without being listed go into a second filter, the listed
keys that pass the second one into a third, and so on until none is left. The first filter that rejects a key thus tells
for every key of the corpus whether it is listed, without a join of the addresses with the lists.

The keys of an address are the starts of it, from each of its domains on, that are as long as some rule's path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from pricestar.llm.textbatch import mix
from pricestar.session import checkpointed

#: Of each key in a filter. About one in a hundred other keys passes.
BITS, HASHES = 10, 7

#: Keys in one cascade, whose filters have some 60 MB. Longer lists are divided over cascades that are used in turn.
CASCADE_KEYS = 50_000_000

#: Words of host names that stand for gambling, adult content, spam and trackers.
UNWANTED_WORDS = "ads adult bet bets betting casino drugs escort gambling pills poker porn sex spam tracker viagra xxx".split()

#: Rules that hold in the pages' query: the verdict, and the host with the start of the path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

_KEYS = "array<struct<list: string, key: string>>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows `://` up to `/`, `?` or `#`, with A-Z in lower case, and the path after it. Both are empty for null and without `://`."""
    parts = [F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)", k) for k in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def unwanted_hosts(pages: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """(host): the distinct hosts with one of the words between dots and hyphens."""
    host = host_and_path(F.col("url"))[0].alias("host")
    return pages.select(host).where(F.col("host").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")).distinct()


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys of an address: itself in the list of hosts, and its starts in the lists of rules.

    A shape is how many domains a rule's host has and how many characters its path.
    """
    domains = F.split(host, r"\.")
    starts = [
        F.when((F.size(domains) >= n) & (F.length(path) >= length), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length))) for n, length in shapes]
    rules = [F.struct(F.lit(name).alias("list"), start.alias("key")) for start in starts for name in ("allow", "block")]
    return F.filter(F.array(*rules, F.struct(F.lit("host").alias("list"), host.alias("key"))), lambda key: key["key"].isNotNull())


def _hashes(key: Column) -> Column:
    """Two independent hashes, which stand for a key."""
    return F.struct(F.xxhash64(key["list"], key["key"]).alias("one"), F.xxhash64(F.lit(1), key["list"], key["key"]).alias("two"))


def _places(one: np.ndarray, two: np.ndarray, level: int, bits: int, hashes: int) -> Iterator[np.ndarray]:
    """The bits of each key in the filter of a level."""
    one, two = mix(one ^ np.uint64(level)), two | np.uint64(1)
    for k in range(hashes):
        yield (one + np.uint64(k) * two) % np.uint64(bits)


class Cascade:
    """Filters that tell listed keys from all others of a known set."""

    def __init__(self, bits: int = BITS, hashes: int = HASHES) -> None:
        self.bits, self.hashes = bits, hashes
        self.filters: list[np.ndarray] = []

    def add(self, keys: DataFrame) -> None:
        """Adds a filter of the keys (one, two)."""
        level, hashes, bits = len(self.filters), self.hashes, 64 * math.ceil(max(keys.count(), 1) * self.bits / 64)

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                one, two = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
                for places in _places(one, two, level, bits, hashes):
                    yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))], ["word", "bit"])

        words = keys.select("one", "two").mapInArrow(placed, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        found = np.zeros(bits // 64, np.int64)
        found[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        self.filters.append(found.view(np.uint64))

    def passes(self, level: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Which keys a filter lets pass."""
        bits = self.filters[level]
        found = np.ones(len(one), bool)
        for places in _places(one, two, level, 64 * len(bits), self.hashes):
            found &= bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1) == 1
        return found

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Which keys are listed. Every other filter, from the second on, holds keys that aren't; a key that it rejects is listed."""
        listed = np.full(len(one), len(self.filters) % 2 == 1)
        left = np.arange(len(one))
        for level in range(len(self.filters)):
            passed = self.passes(level, one[left], two[left])
            listed[left[~passed]] = level % 2 == 1
            left = left[passed]
        return listed

    def passing(self, keys: DataFrame) -> DataFrame:
        """The distinct keys (one, two) that the last filter lets pass."""

        def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.passes(len(self.filters) - 1, *(batch.column(k).to_numpy().view(np.uint64) for k in range(2)))))

        return keys.select("one", "two").mapInArrow(tested, "one long, two long").distinct()


def cascade(listed: DataFrame, keys: DataFrame, bits: int = BITS, hashes: int = HASHES) -> Cascade:
    """Filters that are right for every key (one, two) of `listed` and `keys`. `keys` may hold listed ones and repeats."""
    found = Cascade(bits, hashes)
    found.add(listed)
    inside, outside = listed, found.passing(keys).join(listed, ["one", "two"], "left_anti")
    while not (outside := checkpointed(outside)).isEmpty():
        # What the last filter must not have let pass is in the next one; what passes that in error is in the one after it.
        found.add(outside)
        inside, outside = outside, found.passing(inside)
    return found


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], hosts: DataFrame) -> DataFrame:
    """(row, host, path, rule, verdict) of every row of `pages`, which has a column `url`; `row` holds all its columns.

    A rule (verdict, host/path) fits its host and all subdomains if the address's path starts with the rule's. The longest one that
    fits decides, of equally long ones that with the longer host, then `allow`. Where none fits, `rule` is null and addresses
    of the table `hosts` (host) are blocked. Null addresses and those without `://` have an empty host and path; unless the
    empty host is listed, they are allowed. Repeated rows stay repeated.
    """
    spark = pages.sparkSession
    texts = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    shapes = sorted({(host.count(".") + 1, len(slash + path)) for _, host, slash, path in texts})
    listed = spark.createDataFrame([(verdict, rule) for verdict, rule in rules], "list string, key string").unionByName(hosts.select(F.lit("host").alias("list"), F.col("host").alias("key")))
    listed = checkpointed(listed.select(_hashes(F.struct("list", "key")).alias("hashes")).select("hashes.*").distinct())
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.struct(*(F.col(f"`{name}`") for name in pages.columns)).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("keys", _keys(F.col("host"), F.col("path"), shapes)).withColumn("listed", F.array().cast(_KEYS))
    parts = 1 + listed.count() // CASCADE_KEYS
    part = F.pmod("one", F.lit(parts))
    keys = rows.select(F.explode("keys").alias("key")).select(_hashes(F.col("key")).alias("hashes")).select("hashes.*")
    for k in range(parts):
        filters = cascade(listed.where(part == k), keys.where(part == k))
        # Each turn holds the filters of one cascade only.
        rows = _looked_up(rows if k == 0 else checkpointed(rows), filters, parts, k)
    fitting = F.transform(F.filter("listed", lambda key: key["list"] != "host"), lambda key: F.struct(
        F.length(key["key"]), F.length(F.substring_index(key["key"], "/", 1)), (key["list"] == "allow"), key["key"].alias("rule"), key["list"].alias("verdict")))
    best = F.array_max(fitting)
    return rows.select("row", "host", "path", best["rule"].alias("rule"), F.coalesce(best["verdict"], F.when(F.size("listed") > 0, "block").otherwise("allow")).alias("verdict"))


def _looked_up(rows: DataFrame, filters: Cascade, parts: int, part: int) -> DataFrame:
    """Adds to `listed` the row's keys that the filters of this part of all keys hold."""

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            one, two = (hashes.flatten().field(k).to_numpy() for k in ("one", "two"))
            held = filters.holds(one.view(np.uint64), two.view(np.uint64)) & (one % parts == part)
            ends = hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.ListArray.from_arrays(ends, pa.array(held))], [*names, "held"])

    names = rows.columns
    schema = StructType([*rows.schema]).add("held", ArrayType(BooleanType()))
    found = rows.withColumn("hashes", F.transform("keys", _hashes)).mapInArrow(tested, schema)
    return found.withColumn("listed", F.concat("listed", F.filter("keys", lambda key, at: F.get("held", at)))).drop("held")


def keep_allowed(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """The pages that are not blocked, with all their columns."""
    return judge(pages, rules, unwanted_hosts(pages)).where("verdict = 'allow'").select("row.*")


def verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page."""
    return judge(pages.select("page_id", "url"), rules, unwanted_hosts(pages)).select("row.page_id", "host", "path", "rule", "verdict")

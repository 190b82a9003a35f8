"""How far the word use of each source of a language is from that of the others, with all sums exact.

The distance of two sources adds up a term for each kept word of the language. Few words occur in many sources, and the
many rare ones have the same few counts. So each word is a row of the sources that have it, in order, with their
shares, and equal rows are one with a multiplicity. In a tree of these rows, each node stands for one source's share, and all words
that begin alike go through the same nodes: a node and one of its ancestors give a pair of sources a correction once,
times the words below. Words that one source of a pair lacks come from counts per share. What remains is a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pricestar.llm.textbatch import distinct_words, slices, text_buffer
from pricestar.session import checkpointed

#: A word is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 10

#: Shares are per so many words; a word's count is taken as greater by EXTRA.
SCALE, EXTRA = 1_000_000_000, 2

#: Words in a report on what sets a source apart.
TOP = 10

#: Sources with their shares that a task has in one tree, and that it gets on average.
TREE_NODES, TASK_NODES = 1 << 20, 100_000

#: Entries of a row by which rows are divided among tasks. Whole rows would make a large sample on the driver.
RANGE_ENTRIES = 5

_LETTERS = np.full(256, ord(" "), np.uint8)
for _first, _last in ((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTERS[_first : _last + 1] = np.arange(_first, _last + 1)
_LETTERS[0x41:0x5B] += 32


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and the documents that have it.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z in lower case.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            data, ends = text_buffer(part.column("text"))
            texts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.tobytes()), pa.py_buffer(_LETTERS[data].tobytes()))
            terms, numbers, first = distinct_words(texts)
            langs, sources = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            size = max(len(terms), 1)
            pair, count = np.unique(np.repeat(np.arange(part.num_rows), np.diff(first)) * size + numbers, return_counts=True)
            found, place = np.unique(group[pair // size] * size + pair % size, return_inverse=True)
            of = found // size
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(of // len(sources.dictionary))),
                sources.dictionary.take(pa.array(of % len(sources.dictionary))),
                terms.take(pa.array(found % size)).cast(pa.string()),
                pa.array(np.bincount(place, count, len(found)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(found)).astype(np.int64)),
            ], ["lang", "source", "term", "n", "docs"])

    return documents.select(*_named(), "text").mapInArrow(counted, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _named() -> list[Column]:
    """Language and source, null as an empty name."""
    return [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]


def _quotient(above: Column, below: Column) -> Column:
    return F.call_function("div", above, below)


def _share(count: Column, size: Column) -> Column:
    """A count in billionths of the size, rounded down, and one. The product can be greater than a long."""
    return 1 + _quotient((count + EXTRA).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), size.cast("decimal(20,0)"))


def _distance(one: Column, two: Column) -> Column:
    return _quotient((one - two) * (one - two), one + two)


def _distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return (one - two) ** 2 // (one + two)


def tree(row: np.ndarray, depth: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree of sorted rows, given the row, depth and values of each entry: entries that stand for a node, each entry's node, each node's parent or -1.

    Equal starts of rows that follow each other have the same nodes.
    """
    start = np.searchsorted(row, np.arange(row[-1] + 1)) if len(row) else row
    size = np.bincount(row) if len(row) else row
    above = np.maximum(row - 1, 0)
    other = start[above] + depth
    same = (row > 0) & (depth < size[above])
    for value in values:
        same &= value == value[np.where(same, other, 0)]
    different = np.where(same, len(row), depth)
    new = depth >= np.minimum.reduceat(different, start)[row] if len(row) else same
    order = np.lexsort((row, depth))
    node = np.empty(len(row), np.int64)
    # At each depth, an entry that is no node of its own has that of the last row before it that is.
    node[order] = order[np.maximum.accumulate(np.where(new[order], np.arange(len(row)), 0))] if len(row) else node
    entries = np.flatnonzero(new)
    number = np.cumsum(new) - 1
    parent = np.where(depth[entries] > 0, number[node[entries - 1]], -1) if len(row) else node
    return entries, number[node], parent


def pair_corrections(rows: DataFrame, tasks: int) -> DataFrame:
    """(lang, one, two, value): what words that both sources of a pair have change in their distance, in parts to be summed.

    Rows are (lang, entries, words), each with its own entries (number, share, zero) in the order of their numbers: the source, its share,
    and its share of words that it lacks.
    """

    most = TREE_NODES

    def corrected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("entries").value_lengths().to_numpy(), dtype=np.int64)
            edges = np.flatnonzero(np.diff(ends // most)) + 1
            for first, last in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                yield from _of_tree(batch.slice(first, last - first))

    def _of_tree(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = part.column("entries")
        size = lists.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(size)), size)
        depth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        source, share, zero = (lists.flatten().field(name).to_numpy().astype(np.int64) for name in ("number", "share", "zero"))
        lang = part.column("lang").dictionary_encode()
        entries, node, parent = tree(row, depth, lang.indices.to_numpy()[row], source, share)
        words = np.zeros(len(entries), np.int64)
        np.add.at(words, node, part.column("words").to_numpy()[row])
        sources = int(source.max(initial=0)) + 1
        lang_of, source, share, zero = lang.indices.to_numpy()[row[entries]].astype(np.int64), source[entries], share[entries], zero[entries]
        below, above = np.arange(len(entries)), parent
        while len(below := below[above >= 0]):
            above = above[above >= 0]
            value = _distances(share[below], share[above]) - _distances(share[below], zero[above]) - _distances(zero[below], share[above]) + _distances(zero[below], zero[above])
            keys, place = np.unique((lang_of[below] * sources + source[above]) * sources + source[below], return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, place, value * words[below])
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(keys // sources**2)), *(pa.array(x) for x in (keys // sources % sources, keys % sources, total))], ["lang", "one", "two", "value"])
            above = parent[above]

    ordered = rows.repartitionByRange(tasks, "lang", F.slice("entries", 1, RANGE_ENTRIES)).sortWithinPartitions("lang", "entries")
    return ordered.mapInArrow(corrected, "lang string, one long, two long, value long")


def _pairs(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distance of every two sources of a language, in both directions."""
    entry = F.struct("number", "share", "zero")
    rows = kept.groupBy("lang", "term").agg(F.sort_array(F.collect_list(entry)).alias("entries")).groupBy("lang", "entries").agg(F.count("*").alias("words"))
    common = pair_corrections(rows, 1 + kept.count() // TASK_NODES)
    other = groups.select("lang", F.col("number").alias("two"), F.col("zero").alias("other_zero"))
    both = groups.withColumnRenamed("number", "one").join(other, "lang").where("one <> two")
    neither = both.select("lang", "one", "two", (F.col("vocabulary") * _distance(F.col("zero"), F.col("other_zero"))).alias("value"))
    shares = kept.groupBy("lang", F.col("number").alias("one"), "share", "zero").agg(F.count("*").alias("words"))
    single = shares.join(other, "lang").where("one <> two").groupBy("lang", "one", "two").agg(F.sum(F.col("words") * (
        _distance(F.col("share"), F.col("other_zero")) - _distance(F.col("zero"), F.col("other_zero")))).alias("value"))
    turned = [x.select("lang", F.col("two").alias("one"), F.col("one").alias("two"), "value") for x in (single, common)]
    total = neither.unionByName(single).unionByName(common).unionByName(turned[0]).unionByName(turned[1]).groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "number", "source")
    return total.join(names.withColumnRenamed("number", "one"), ["lang", "one"]).join(names.select("lang", F.col("number").alias("two"), F.col("source").alias("item")), ["lang", "two"]).select(
        "lang", "source", "item", "value")


def audit(documents: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from each other of its language, and what sets it apart.

    Part `pair` has every other source of the language, the farthest first, part `term` the TOP words that a source has most above the
    language's share. Null texts, languages and sources count as empty ones, and repeated rows as documents of their own. A
    language without kept words has distances of 0.
    """
    counts = checkpointed(term_counts(documents))
    terms = checkpointed(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total")).where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("total").alias("total"))
    found = checkpointed(counts.drop("docs").join(terms, ["lang", "term"]))
    sums = found.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    size = F.coalesce("own", F.lit(0)) + 2 * F.col("vocabulary")
    groups = documents.select(*_named()).distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"), size.alias("size"), (F.col("total") + 2 * F.col("vocabulary")).alias("lang_size"),
        # Frequent sources come first, so that more words begin alike.
        F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("own"), "source")).cast("long").alias("number"))
    groups = checkpointed(groups.withColumn("zero", F.coalesce(_share(F.lit(0), F.col("size")), F.lit(1))))
    kept = found.join(groups.drop("vocabulary"), ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("size")))
    usual = _share(F.col("total"), F.col("lang_size"))
    above = kept.where(F.col("share") > usual).select("lang", "source", F.col("term").alias("item"), _distance(F.col("share"), usual).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = _pairs(groups, kept).withColumn("rank", rank).withColumn("part", F.lit("pair"))
    return pairs.unionByName(above.withColumn("rank", rank).where(F.col("rank") <= TOP).withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")


#: The same by summing over all words for all pairs, for the table `documents`.
AUDIT_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT id, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM texts),
langs AS (SELECT lang, count(*) AS v, sum(total) AS n FROM kept GROUP BY ALL),
sizes AS (SELECT g.lang, g.source, coalesce(sum(c.n), 0) AS n FROM groups g LEFT JOIN counts c USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000 * (coalesce(c.n, 0) + 2)::HUGEINT) // (s.n + 2 * l.v)::HUGEINT AS p,
         1 + (1000000000 * (k.total + 2)::HUGEINT) // (l.n + 2 * l.v)::HUGEINT AS usual
  FROM sizes s JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
  SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(p.value, 0) AS value
  FROM groups g JOIN groups o ON g.lang = o.lang AND g.source <> o.source
  LEFT JOIN pairs p ON p.lang = g.lang AND p.source = g.source AND p.item = o.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - usual) * (p - usual) // (p + usual) FROM shares WHERE n > 0 AND p > usual)
SELECT lang, source, part, item, value::BIGINT AS value, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""

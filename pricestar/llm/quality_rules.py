"""Quality rules for documents, applied as a cascade that stops at the first rule a document breaks.

On a sample, every rule is timed and its share of rejected documents is measured; rules run in the order
of rejections per second. The order changes the cost only: a document is kept if it breaks no rule.
Everything is built-in Spark expressions, linear in the text but for one sort of a document's own word windows.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"

#: Documents on which rules are timed; only the order of the rules depends on them.
SAMPLE_ROWS = 400

#: How often a rule is evaluated on each of them, so that its time stands out from that of a job.
SAMPLE_REPEATS = 4


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(column: str = "text") -> Column:
    """The white-space separated words of a text; none for null."""
    return F.array_remove(F.split(_text(column), SPACE), "")


def characters(pattern: str, column: str = "text") -> Column:
    """How many characters of a text match a class of ASCII characters."""
    return (F.octet_length(_text(column)) - F.octet_length(F.regexp_replace(_text(column), pattern, ""))).cast("long")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def duplicate_lines(column: str = "text") -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(_text(column), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice."""

    def following(values: Column) -> Column:
        return F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        pairs = bound(placed, lambda x: F.zip_with(x, following(x), lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"]))))
        repeated = F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda at: F.array(at, at + 1, at + 2)))))

    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, at: F.concat(word, F.lit(" "), F.get(words, at + 1), F.lit(" "), F.get(words, at + 2)))
    return bound(windows, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), 0).otherwise(covered(x))).cast("long")


#: What the rules measure of a text's column and its words. A measure that one rule needs is computed only for
#: documents that reach this rule.
MEASURES = {
    "n_words": lambda column, words: F.size(words).cast("long"),
    "word_chars": lambda column, words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda column, words: characters(r"[#*$%&|<>]+", column),
    "n_dup_lines": lambda column, words: duplicate_lines(column),
    "n_repeat_words": lambda column, words: repeated_words(words),
    "n_capitals": lambda column, words: characters("[A-Z]+", column),
    "n_exclamations": lambda column, words: characters("[!]+", column),
    "n_lines": lambda column, words: F.size(F.split(_text(column), "\n")).cast("long"),
}

#: Measures that most rules need, and that are therefore computed once for every document.
SHARED = ("n_words", "word_chars")

#: A document that breaks one of these is rejected whatever the other rules say.
BASE_RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
}

RULES = {
    "symbols": lambda m: 100 * m["n_symbols"] > 5 * m["word_chars"],
    "capitals": lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"],
    "exclamations": lambda m: 100 * m["n_exclamations"] > 5 * m["word_chars"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "duplicate_lines": lambda m: (m["n_dup_lines"] > 3) & (100 * m["n_dup_lines"] > 50 * m["n_lines"]),
}


def verdict(order: list[str], rules: dict, column: str = "text") -> Column:
    """True if no rule rejects the text; rules after the first that rejects aren't evaluated."""

    def cascade(words: Column, shared: Column) -> Column:
        measures = {name: measure(column, words) for name, measure in MEASURES.items()} | {name: shared[name] for name in SHARED}
        return passes(order, rules, measures)

    return bound(words(column), lambda found: bound(
        F.struct(*(MEASURES[name](column, found).alias(name) for name in SHARED)), lambda shared: cascade(found, shared)))


def passes(order: list[str], rules: dict, measures: dict[str, Column]) -> Column:
    """True if no rule rejects a text with these measures."""
    chain = reduce(lambda chain, name: chain.when(rules[name](measures), False), order, F.when(F.lit(False), False))
    return chain.otherwise(True)


def rule_order(documents: DataFrame, rules: dict, text_column: str = "text") -> list[str]:
    """Rule names by rejected documents per second on a sample, best first.

    A rule's time is that of its evaluation alone: the sample is checked several times over in one job, the quicker
    of two such jobs counts, as the first also compiles the rule, and a job without a rule is subtracted.
    """
    sample = documents.select(F.col(text_column).alias(text_column)).limit(SAMPLE_ROWS).persist()
    rows = max(sample.count(), 1)
    repeated = sample.withColumn("_time", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS))))

    def timed(rejects: Column) -> tuple[float, int]:
        seconds = []
        for _ in range(2):
            started = time.perf_counter()
            rejected = repeated.select(F.count_if(rejects)).first()[0]
            seconds.append(time.perf_counter() - started)
        return min(seconds), rejected / SAMPLE_REPEATS

    idle, _ = timed(F.octet_length(text_column) < 0)
    value = {}
    for name in rules:
        seconds, rejected = timed(~verdict([name], rules, text_column))
        value[name] = (rejected / rows + 1e-3) / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=value.get, reverse=True)


def keep_good(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that break no rule, with all their columns. Null, empty and very short texts are rejected."""
    rules = BASE_RULES | RULES
    return documents.where(verdict(rule_order(documents, rules, text_column), rules, text_column))


def assess(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, the base measures, whether a base rule rejects it, and whether it is kept."""
    reported = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    order = rule_order(documents, RULES, text_column)
    measured = documents.select(F.col(id_column), F.col(text_column).alias("_text"), bound(
        words(text_column), lambda found: F.struct(*(MEASURES[name](text_column, found).alias(name) for name in reported))).alias("_measures"))
    known = {name: measure("_text", words("_text")) for name, measure in MEASURES.items()} | {name: F.col("_measures")[name] for name in reported}
    good = passes(list(BASE_RULES), BASE_RULES, known)
    return measured.select(
        id_column, *(F.col("_measures")[name].alias(name) for name in reported), (~good).alias("base_failed"), (good & passes(order, RULES, known)).alias("kept"))

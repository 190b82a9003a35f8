"""Address filters, source audit and periodic runs against brute force; rows are made up for the tests."""

import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from pricestar.llm import periodic_runs, source_divergence, url_filter

URLS = [
    None, "", "no scheme", "https://", "http://Shop.Example.ORG/es/1?x=/en/", "http://example.org/en/17", "http://example.org/en/2", "http://notexample.org/en/1",
    "http://a.b.org", "http://a.b.org?q", "http://x.com/fr/9#a", "http://x.com/de/", "http://x.com/de", "http://casino-win.example.net/a", "http://casinowin.example.net/a",
    "http://x.net/://example.org/es/", "ftp://org/", "http://\n.org/\n", "http://" + "a." * 5000 + "org/" + "b" * 5000, "http://free-bets.org/", "http://free-bets.org",
]


def judged(url, rules, words):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + start):
            fitting.append((len(rule), len(name), verdict == "allow", rule, verdict))
    if fitting:
        return host, path, max(fitting)[3], max(fitting)[4]
    return host, path, None, "block" if set(re.split(r"[.-]", host)) & set(words) else "allow"


@pytest.mark.parametrize("rules", [url_filter.RULES, [], [("block", "org"), ("allow", "b.org/"), ("allow", "x.com/de"), ("block", "x.com/de")]])
def test_verdicts(spark, rules):
    rows = [(k % 7, url, k) for k, url in enumerate(URLS + URLS[:5])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host int")
    got = url_filter.verdicts(pages, rules).collect()
    assert sorted(map(str, got)) == sorted(str(r) for r in spark.createDataFrame(
        [(page, *judged(url, rules, url_filter.UNWANTED_WORDS)) for page, url, _ in rows], "page_id long, host string, path string, rule string, verdict string").collect())
    kept = url_filter.keep_allowed(pages, rules)
    assert kept.columns == pages.columns
    assert sorted(r["host"] for r in kept.collect()) == [k for _, url, k in rows if judged(url, rules, url_filter.UNWANTED_WORDS)[3] == "allow"]
    assert url_filter.verdicts(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("one"), F.xxhash64(F.lit(1), "id").alias("two"), "id")
    listed = keys.where("id % 7 = 0")
    filters = url_filter.cascade(listed.select("one", "two"), keys.select("one", "two"), bits=2, hashes=1)  # many keys pass in error
    rows = keys.toPandas()
    assert len(filters.filters) > 3
    held = filters.holds(rows["one"].to_numpy().view(np.uint64), rows["two"].to_numpy().view(np.uint64))
    assert held.tolist() == (rows["id"] % 7 == 0).tolist()


def test_long_lists_are_looked_up_in_parts(spark, monkeypatch):
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(URLS)], "page_id long, url string")
    whole = url_filter.verdicts(pages).collect()
    monkeypatch.setattr(url_filter, "CASCADE_KEYS", 3)
    assert sorted(url_filter.verdicts(pages).collect(), key=lambda r: r["page_id"]) == sorted(whole, key=lambda r: r["page_id"])


def test_audit_equals_sum_over_all_words(spark, data_root):
    odd = [("de", "a", "wort " * 30), ("de", "b", None), ("de", None, "wort"), (None, None, "x"), (None, "a", "x X"), ("fr", "a", ""), ("fr", "b", "é è")] + [("de", k % 3, "Wort Öl öl d'or") for k in range(12)]
    for documents in (spark.read.parquet(f"{data_root}/odd/documents.parquet"), spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"),
                      spark.createDataFrame([(str(lang or "") or None, source if source is None else str(source), text, 1) for lang, source, text in odd], "lang string, source string, text string, number int")):
        table = documents.select("lang", "source", "text").toPandas()
        with duckdb.connect() as db:
            db.register("documents", table)
            want = db.execute(source_divergence.AUDIT_SQL).fetchall()
        assert sorted(tuple(r) for r in source_divergence.audit(documents).collect()) == sorted(want)
    assert source_divergence.audit(documents.limit(0)).count() == 0


def test_audit_in_many_trees(spark, data_root, monkeypatch):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    whole = sorted(source_divergence.audit(documents).collect())
    monkeypatch.setattr(source_divergence, "TREE_NODES", 5)
    assert sorted(source_divergence.audit(documents).collect()) == whole


def plain_runs(words):
    """Every stretch with a period that can't be extended, at its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    return " ".join(word for at, word in enumerate(words) if not any(start + period <= at < start + length for start, length, period in runs))


TEXTS = [
    None, "", " \n\t", "a", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "x a b a b a b a b a y", "a " * 9 + "b " * 9, "a a a a a a b " * 5, ("a " * 7 + "b ") * 9, "  a  " * 8,
    " ".join(str(k % 97) for k in range(97 * 5)), " ".join(str(k % 997) for k in range(3 * 997)), "w" * 100_000, "ab " * 40_000,
]


def test_runs_of_documents(spark):
    rows = [(k % 11, text, "x") for k, text in enumerate(TEXTS * 2)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = sorted((r["doc_id"], str([tuple(run) for run in r["runs"]]), r["collapsed"]) for r in periodic_runs.find(documents).collect())
    want = []
    for doc_id, text, _ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else plain_runs(words)
        want.append((doc_id, str(runs), words[0] if len(words) == 40_000 else collapsed(words, runs)))
    assert got == sorted(want)
    assert periodic_runs.report(documents.limit(0)).count() == 0
    longest = {r["doc_id"]: r for r in periodic_runs.report(spark.createDataFrame([(1, "a " * 9 + "b " * 9), (2, None)], "doc_id int, text string")).collect()}
    assert longest[1][1:6] == (2, 0, 9, 1, 9000)
    assert longest[2][1:6] == (0, None, None, None, None)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 9)), max_size=5), min_size=1, max_size=4))
def test_runs_of_random_words(texts):
    texts = [[word for part, times in text for word in part * times] for text in texts]
    joined = np.array([w for k, text in enumerate(texts) for w in [*text, 3 + k]])
    want, at = [], 0
    for text in texts:
        want += [(at + start, length, period) for start, length, period in plain_runs(text)]
        at += len(text) + 1
    assert [tuple(run) for run in periodic_runs.runs(joined, max(map(len, texts))).tolist()] == want

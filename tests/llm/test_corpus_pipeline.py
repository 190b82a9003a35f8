"""The stages of the corpus pipeline on documents without an id and on repeated rows. All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def test_stages_keep_rows_without_id_and_repeated_rows(spark, small_dir, monkeypatch):
    r = random.Random(5)
    text = lambda: " ".join(r.choice(["the", "of", "and", "to"]) if k % 3 == 0 else f"word{r.randrange(10**6)}" for k in range(120)) + "."
    leak, copied = text(), text()
    rows = [(None, text(), "a"), (None, text(), "b"), (1, copied, "c"), (2, text(), "d")]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: spark.createDataFrame([(1, leak)], "item_id long, text string"))
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, small_dir)
        columns = [c for c in ("doc_id", "text", "source") if c in got.columns]
        assert Counter(map(tuple, got.select(columns).collect())) == Counter(row[: len(columns)] if "text" in columns else row[:1] for row in rows), name
    more = docs.union(spark.createDataFrame([(None, leak, "e", 1), (3, leak, "e", 1), (3, leak, "e", 1)], docs.schema))
    assert Counter(tuple(row)[:3] for row in corpus_pipeline.drop_benchmark_leaks(spark, more, small_dir).collect()) == Counter(rows)
    copies = docs.union(spark.createDataFrame([(4, copied, "f", 1)] * 2, docs.schema))
    got = corpus_pipeline.cut_repeated_passages(spark, copies, small_dir).select("doc_id", "text", "source").collect()
    assert Counter(map(tuple, got)) == Counter(rows + [(4, "", "f")] * 2)

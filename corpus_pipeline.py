"""Turns the `documents` table into tokens for training: filter, deduplicate, decontaminate, encode.

Each stage reads what the one before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricestar.llm import bpe, decontaminate, near_duplicates, quality_rules, repeated_passages
from pricestar.session import scratch_path
from pricestar.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier one has. A text can end up empty."""
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    texts = repeated_passages.remove_repeats(docs, others).withColumn("n_chars", F.length("text").cast("long"))
    return texts.select("doc_id", "text", "n_chars", *(["carried.*"] if others else [])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item, also if single words of it were changed."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode(docs, bpe.read_vocabulary(), decoded=True).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents`; returns the last one's stored result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus operators applied to the stored tables `documents`, `pages`, `benchmark` and `labels`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricestar.llm import bpe, decontaminate, html_text, language_id, near_duplicates, pieces, quality_model, quality_rules, repeated_passages, source_divergence, token_counts, url_filter, warc
from pricestar.session import scratch_path
from pricestar.sources.tables import read_table


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes it again; digests of both."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), bpe.read_vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language_id.identify(read_table(spark, data_dir, "documents"), pieces.read_vocabulary())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), pieces.read_vocabulary())


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.assess(read_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page as a WARC record and reads all records back."""
    return warc.archive_report(read_table(spark, data_dir, "pages"), scratch_path(spark, "warc"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract(read_table(spark, data_dir, "pages"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned quality score of every document."""
    return quality_model.assess(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages in every document."""
    return decontaminate.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the long passages that earlier documents have."""
    return repeated_passages.removal_report(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed."""
    return url_filter.verdicts(read_table(spark, data_dir, "pages"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.audit(read_table(spark, data_dir, "documents"))

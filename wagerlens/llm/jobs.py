"""Corpus jobs: each applies one operator to a whole raw table below an input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm import (
    decontamination,
    html_text,
    language_id,
    line_dedup,
    mixture,
    near_duplicates,
    quality_rules,
    secret_scan,
    token_counts,
    toxicity,
)
from wagerlens.llm.sampling import held_out
from wagerlens.sources.tables import read_table

#: Domain of each source, and the relative weights of the mixture.
DOMAINS = {
    "web": [f"src{i}" for i in range(8)],
    "reference": [f"src{i}" for i in range(8, 14)],
    "community": [f"src{i}" for i in range(14, 20)],
}
WEIGHTS = {"domain": {"web": 5, "reference": 3, "community": 2}, "lang": {"en": 6, "de": 2, "fr": 2, "es": 2}}


def with_domain(documents: DataFrame) -> DataFrame:
    """Documents with the domain of their source; sources of no domain are ``other``."""
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return documents.select("doc_id", "text", domain.alias("domain"), "lang", "source")


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def join_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class, group and number of near-duplicate links of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a mixture with the target weights, and how often each is used."""
    return mixture.mix(with_domain(read_table(spark, root, "documents")), WEIGHTS)


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.apply_rules(read_table(spark, root, "documents"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secret_scan.with_digest(secret_scan.scan_documents(read_table(spark, root, "documents")))


def count_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, by ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` unless a vocabulary is named."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, root, "documents"), token_counts.load_vocabulary(path))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with the documents kept from training marked."""
    documents = read_table(spark, root, "documents")
    found = language_id.predict(documents, language_id.fit(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, verdict and offending offsets of every document."""
    documents = read_table(spark, root, "documents")
    chain = toxicity.fit(documents, read_table(spark, root, "labels"))
    return toxicity.score(documents, chain).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "spans",
    )

"""Queries that run each corpus operator with production settings, given a Spark session and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    licenses,
    mixing,
    repetition,
    sharding,
    simhash,
    substrings,
    token_shards,
    toxicity,
    url_rules,
)
from shelfwise.llm.tables import read_corpus_table
from shelfwise.llm.text import SPACED_WORD, split_words
from shelfwise.llm.url_rules import ALLOW, BLOCK, site_rule
from shelfwise.operators.balancing import spread
from shelfwise.sources.storage import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# The crawl policy by host and path.
SITE_RULES = (
    site_rule(ALLOW, "org", "/"),
    site_rule(BLOCK, "example.org", "/es/"),
    site_rule(BLOCK, "example.org", "/en/1"),
    site_rule(ALLOW, "com", "/fr/"),
    site_rule(BLOCK, "com", "/de/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draws of a training mix that matches the corpus size but is more balanced across sources."""
    mixture = mixing.plan_mixture(_read_documents(spark, data_dir))
    return mixture.draws.withColumn("exponent", F.lit(mixture.exponent))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    remaining_text = F.array_join(split_words("text", SPACED_WORD), " ")
    deduplicated = substrings.remove_duplicate_spans(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of the matching benchmark item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence phrase positions, and its labels with and without template matches."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(licenses.distinct_labels("phrases"), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    grouped = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return grouped.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return repetition.evaluate_repetition(_read_documents(spark, data_dir)).drop(
        "repeat_spans"
    )


def grammar_token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and return each document's offset and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = token_shards.write_token_shards(
        docs, new_scratch_path(spark, "tokens"), tokenizer_path, END_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def lookup_table_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to one directory per shard and read them back with their slot and shard assignments."""
    return sharding.write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "shards"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the crawl policy, falling back to the default block rules."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return url_rules.classify_urls(pages, SITE_RULES + url_rules.DEFAULT_BLOCK_RULES)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on ``docs`` using the labels in ``data_dir``, excluding the held-out set."""
    return toxicity.fit_toxicity(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~toxicity.is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    model = train_toxicity_model(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


CORPUS_QUERIES = (
    temperature_mix,
    substring_dedup,
    benchmark_contamination,
    license_scan,
    simhash_groups,
    repetition_quality,
    grammar_token_shards,
    lookup_table_shards,
    url_verdicts,
    toxicity_scores,
)

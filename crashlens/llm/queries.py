"""Jobs over the tables of a folder: each reads its whole tables, runs one operator and digests its output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.llm import bpe, credentials, decontamination, exact_duplicates, quality, quality_rules, toxicity, url_rules
from crashlens.llm.fuzzy_lines import deduplicate_lines
from crashlens.llm.labelled_text import held_out
from crashlens.llm.line_copies import remove_copied_lines
from crashlens.llm.near_duplicates import near_duplicate_groups

# Hosts and path prefixes with their verdicts.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_definition(spark: SparkSession, path: str | None = None) -> str:
    return bpe.read_definition(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.encode_documents(read(spark, tables_dir, "documents"), tokenizer_definition(spark), with_ids=False)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deciding rule and the verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, tables_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document occur in benchmark items, and in which."""
    found = decontamination.find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving copy and the group size of every document's text."""
    found = exact_duplicates.exact_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets and linked credential parts of every document."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return credentials.scan_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(credentials.span_list(F.col("spans"), credentials.BASE), 256).alias("base_sha256"), credentials.span_list(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_groups(read(spark, tables_dir, "documents")).drop("text_key")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that occur before, and how many were removed."""
    return deduplicate_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))


def texts_without_copied_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that have an earlier copy, exact or slightly edited, and how many were removed."""
    found = remove_copied_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumn("removed_lines", F.col("removed_lines").cast("long"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures that describe a text's wording, and the quality rules' verdict, for every document."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = quality_rules.apply_rules(read(spark, tables_dir, "documents"), measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and decision for every document."""
    return decided(toxicity.toxicity_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")), 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score and decision for every document."""
    return decided(quality.quality_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")), 0.3)


def decided(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))

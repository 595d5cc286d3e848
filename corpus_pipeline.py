"""Training-corpus pipeline: from raw documents to tokenised ones.

Each stage takes the documents that the stage before kept and returns those it
keeps, with the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.llm.bpe import encode_documents
from crashlens.llm.decontamination import clean_documents
from crashlens.llm.fuzzy_lines import deduplicate_lines
from crashlens.llm.near_duplicates import one_of_each_group
from crashlens.llm.queries import read, tokenizer_definition
from crashlens.llm.toxicity import without_toxic
from crashlens.scratch import Scratch

LEAST_TOXIC = 0.5
LEAST_LEFT = 0.1  # of a document's characters; less is a scrap between copied lines


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold, each row judged by its own text; NULL texts count as empty ones."""
    return without_toxic(docs, read(spark, tables_dir, "labels"), LEAST_TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that occurred before; one that keeps less than ``LEAST_LEFT`` of its text goes.

    Documents without repeated lines stay as they are, NULL and empty ones too.
    """
    count = max(docs.columns, key=len) + "_removed"
    before = docs.withColumn("n_chars", F.length("text").cast("long"))
    left = f"{count}_chars"
    cleaned = deduplicate_lines(before, count).withColumn(left, F.length(F.regexp_replace("text", r"\s+$", "")))
    whole = F.col(count) == 0
    enough = F.col(left) > LEAST_LEFT * F.col("n_chars")
    return cleaned.where(whole | enough).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of repeated rows, NULL and empty texts included, one stays."""
    return one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark; NULL and empty ones share none, repeated rows are judged alike."""
    return clean_documents(docs, read(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document; NULL and empty texts have none, repeated rows each get a row."""
    return encode_documents(docs, tokenizer_definition(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.write(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""Every stage of the pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import collections
import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed_lines int, node string, score string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "made up", None if text is None else len(text), 7, "x", "y") for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(random.Random(0), 30)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(stage, spark, rows, tables) -> collections.Counter:
    return collections.Counter(r.doc_id for r in stage(spark, documents(spark, rows), tables).collect())


def test_scraps_between_copied_lines_go(spark, tables):
    rng = random.Random(1)
    lines = [sentence(rng, 30) for _ in range(5)]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines, "a b"])), (3, "\n".join([lines[0], sentence(rng, 40)])), (4, None), (5, ""), (5, "")]
    assert kept(corpus_pipeline.drop_repeated_lines, spark, rows, tables) == {1: 1, 3: 1, 4: 1, 5: 2}


def test_near_duplicates_and_benchmark_texts_go(spark, tables):
    rng = random.Random(2)
    text, leaked = sentence(rng, 60), sentence(random.Random(0), 30)
    rows = [(1, text), (2, f"{text} more"), (3, f"so {leaked} it ends"), (None, None), (4, ""), (4, "")]
    assert kept(corpus_pipeline.drop_near_duplicates, spark, rows, tables) == {1: 1, 3: 1, None: 1, 4: 1}
    assert kept(corpus_pipeline.drop_benchmark_text, spark, rows, tables) == {1: 1, 2: 1, None: 1, 4: 2}


def test_stages_keep_columns_and_accept_empty_tables(spark, tables):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, documents(spark, []), tables)
        assert found.dtypes == documents(spark, []).dtypes and found.count() == 0


def test_tokens_of_odd_rows(spark, tables):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    found = corpus_pipeline.tokenize(spark, documents(spark, [(1, "the end"), (1, "the end"), (2, None), (3, "")]), tables).collect()
    assert sorted((r.doc_id, len(r.ids)) for r in found) == [(1, 2), (1, 2), (2, 0), (3, 0)]

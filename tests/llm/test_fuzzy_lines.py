"""Lines with small edits are found whatever else resembles them."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm.fuzzy_lines import SIMHASH_WORDS, deduplicate_lines, hashed_words, numbered_words, similar, similar_lines
from crashlens.llm.groups import components_of


def test_copy_is_found_beside_closer_lines_that_are_none(spark):
    # Made-up lines: an edited copy, and the same words in other orders, which look closest but are no copies.
    rng, rows, copies = random.Random(5), [], set()
    for _ in range(30):
        words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(14)]
        edited = [*words[:6], "changed", *words[7:]]
        copies.add(len(rows) + 1)
        for line in (words, edited, *(rng.sample(words, len(words)) for _ in range(4))):
            rows.append((len(rows), " ".join(line)))
    got = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("removed_lines > 0")
    assert {r.doc_id for r in got.collect()} == copies


def test_group_of_copies_is_connected_without_listing_its_pairs(spark):
    # Made-up lines: 60 edited copies of each other under one key, and a line that is no copy.
    words = [f"word{chr(97 + i)}" for i in range(20)]
    lines = [(i, " ".join([*words[: i % 20], f"edit{chr(97 + i // 20)}", *words[i % 20 + 1 :]])) for i in range(60)]
    lines.append((60, " ".join(reversed(words))))
    blocks = hashed_words(spark.createDataFrame(lines, "name long, text string")).withColumns(
        {"block": F.lit(1), "chunk": F.lit(0), "n_words": F.lit(20), "simhash": F.lit(bytes(8 * SIMHASH_WORDS))}
    )
    links = similar_lines(blocks).collect()
    assert len(links) == 59
    assert components_of(61, *(np.array([link[end] for link in links]) for end in ("a", "b"))).tolist() == [0] * 60 + [60]


def test_many_long_lines_are_compared_in_little_memory():
    # Made-up lines of 500 words: each differs from the one before in its first word only, the last one in all.
    lines = np.tile(np.arange(500, dtype=np.uint32) << 20, (2000, 1))
    lines[:, 0] = np.arange(2000)
    lines[-1, 1:] += 1
    words, first = lines.ravel(), np.arange(2001) * 500
    numbered = numbered_words(words.astype(np.uint64) << np.uint64(32), first)
    tracemalloc.start()
    found = similar(words, numbered, first, np.arange(1999), np.arange(1, 2000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [True] * 1998 + [False]
    assert peak < 16 << 20

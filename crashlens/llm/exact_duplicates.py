"""Exact deduplication that keeps frequent texts out of the shuffle.

Texts are equal when they are identical after lower-casing A-Z.  A Misra-Gries
summary with a fixed number of counters finds the few texts that fill a large
share of the corpus; their exact group sizes and surviving ids are broadcast, so
their rows are answered where they are read.  All other texts are grouped by an
ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crashlens.scratch import Scratch

COUNTERS = 1000


def text_digests(docs: DataFrame) -> DataFrame:
    """SHA-256 of every whole normalised text: ``doc_id``, ``digest``; NULL text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (b"" if x is None else x.as_buffer().to_pybytes() for x in (t if t.is_valid else None for t in batch["text"]))
            found = [hashlib.sha256(text.lower()).digest() for text in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        digest, "doc_id long, digest binary"
    )


def count_frequent(digests: Iterator[bytes], counters: int) -> dict[bytes, int]:
    """Misra-Gries summary: a digest seen more than n / (counters + 1) times in n keeps a counter."""
    held: dict[bytes, int] = {}
    for digest in digests:
        if digest in held:
            held[digest] += 1
        elif len(held) < counters:
            held[digest] = 1
        else:
            held = {key: n - 1 for key, n in held.items() if n > 1}
    return held


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them all that fill over 2 / (counters + 1) of the rows.

    A partition's summary undercounts by at most its rows / (counters + 1), so
    such a digest keeps over n / (counters + 1) in the sum, which fewer than
    ``counters`` + 1 digests can do.  Digests counted once are of no use here.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = count_frequent((x for batch in batches for x in batch["digest"].to_pylist()), counters)
        yield pa.RecordBatch.from_pydict({"digest": pa.array(held, pa.binary()), "n": pa.array(held.values(), pa.int64())})

    summed = digests.select("digest").mapInArrow(summarize, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return summed.where("n > 1").orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    The row with the largest ``doc_id`` of equal texts stays.  NULL texts equal
    empty ones.  A NULL ``doc_id`` never wins over a number; a group without any
    id has a NULL ``keep_id`` and keeps its rows, as do rows that repeat the
    winning id.  No documents give no rows.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    digests = scratch.write(text_digests(docs), "digests")
    group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    candidates = F.broadcast(frequent_digests(digests, counters))  # at most `counters` rows
    winners = scratch.write(digests.join(candidates, "digest", "left_semi").groupBy("digest").agg(*group), "winners")
    frequent = digests.join(F.broadcast(winners), "digest")
    others = digests.join(F.broadcast(winners), "digest", "left_anti")
    answered = frequent.unionByName(others.join(others.groupBy("digest").agg(*group), "digest"))
    return answered.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))

"""Hashed text features, and the bounded samples of labelled documents that classifiers learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from crashlens.llm.shingles import text_blocks

Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]  # bytes, row offsets -> ids, row cuts


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run, picked by the hash of their id."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def counted_features(docs: DataFrame, picked: DataFrame, features: Features) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, distinct feature ids and their counts of the picked documents (``doc_id``, ``label``).

    ``picked`` is a bounded sample, so it is broadcast and its features fit the
    driver, where the model is trained.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [], []
            for _, data, offsets in text_blocks(batch["text"]):
                found, cuts = features(data, offsets)
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    distinct, times = np.unique(found[a:b], return_counts=True)
                    ids.append(distinct.astype(np.int32).tobytes())
                    counts.append(times.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], names=["doc_id", "label", "ids", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "label")), "doc_id")
    rows = texts.mapInArrow(count, "doc_id long, label int, ids binary, counts binary").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    read = lambda x: np.frombuffer(x, np.int32)
    return [(y, read(i), read(n)) for y, i, n in zip(rows["label"].to_pylist(), rows["ids"].to_pylist(), rows["counts"].to_pylist())]


Combine = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]  # features, row cuts, weights -> scores


def score_texts(docs: DataFrame, features: Features, weights: np.ndarray, combine: Combine) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [combine(*features(data, offsets), shared.value) for _, data, offsets in text_blocks(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate([np.zeros(0), *scores]))], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")


def texts_below(docs: DataFrame, features: Features, weights: np.ndarray, combine: Combine, limit: float) -> DataFrame:
    """The rows, with all their columns, whose whole text scores below ``limit``; they are scored where they are read."""
    shared, place = docs.sparkSession.sparkContext.broadcast(weights), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(place)):
                scores = combine(*features(data, offsets), shared.value)
                yield batch.slice(row, len(scores)).filter(pa.array(scores < limit))

    return docs.mapInArrow(keep, docs.schema)


def row_sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of each row's values; an empty row gives 0."""
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return sums[cuts[1:]] - sums[cuts[:-1]]

"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification.

Documents with equal shingle sets form one class.  Classes that agree on a band
of MinHash values are candidates.  Their signatures are compared batch by batch; a
pair is dropped as soon as the posterior probability of reaching the threshold
falls below a chosen miss probability.  The survivors' connected groups are then
verified on the full shingle sets, and only verified links count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crashlens.llm.groups import compare_blocks, connected_components, in_blocks, run_pairs
from crashlens.llm.shingles import mix, random_words, shingle_hashes, text_blocks, word_hashes
from crashlens.scratch import Scratch

SHINGLE_WORDS = 5
PERCENT = 75  # least similarity
BANDS, BAND_ROWS = 26, 5  # a pair at the threshold shares no band with probability 0.0009
SKETCHED = 128  # hashes in a signature, two bits each
BATCH = 32  # hashes compared before each decision
MISS = 1e-4  # probability at which a pair is given up
VERIFY_ROWS = 256

WORD_BYTES = np.isin(np.arange(256), [32, *range(9, 14)], invert=True)
_FACTORS = (random_words(BANDS * BAND_ROWS, 21) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (random_words(BANDS * BAND_ROWS, 22) >> np.uint64(32)).astype(np.uint32)
_BAND_FACTORS = random_words(BANDS * BAND_ROWS, 23)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    for _, data, offsets in text_blocks(texts):
        words, _, _, first = word_hashes(data, offsets, WORD_BYTES)
        shingles, cuts = shingle_hashes(words, first, SHINGLE_WORDS)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield np.unique(shingles[a:b])


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set, a bounded slice of it at a time."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(low, (values[at : at + 1024] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=low)
    return low


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``node`` (digest of the set), band ``keys`` and ``sketch``."""
    names = ["doc_id", "text_key", "n_shingles", "node", "keys", "sketch"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, lows = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                lows.append(min_hashes(shingles))
            low = np.array(lows, np.uint32).reshape(-1, BANDS * BAND_ROWS)
            keys = mix((low * _BAND_FACTORS).reshape(-1, BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            bits = (low[:, :SKETCHED, None] * np.uint32(0x9E3779B1) >> np.array([31, 30], np.uint32) & np.uint32(1)).astype(np.uint8)
            sketches = np.packbits(bits.reshape(len(low), 2 * SKETCHED), axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(low) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), lists, pa.array([x.tobytes() for x in sketches], pa.binary())],
                names=names,
            )

    return docs.mapInArrow(sign, "doc_id long, text_key long, n_shingles long, node binary, keys array<long>, sketch binary")


def most_differences(percent: int = PERCENT, miss: float = MISS) -> list[int]:
    """After each batch, the most differing hashes with which a pair can still reach the threshold.

    Two-bit values of a pair with similarity s agree with probability (1 + 3s) / 4.
    With every s equally likely beforehand, a pair is given up once the posterior
    probability of s at or above the threshold is under ``miss``.
    """
    similarity = (np.arange(10_000) + 0.5) / 10_000
    agree = np.log((1 + 3 * similarity) / 4), np.log(3 * (1 - similarity) / 4)
    allowed = []
    for seen in range(BATCH, SKETCHED + 1, BATCH):
        for differ in range(seen + 1):
            likely = (seen - differ) * agree[0] + differ * agree[1]
            weight = np.exp(likely - likely.max())
            if weight[similarity >= percent / 100].sum() < miss * weight.sum():
                break
        allowed.append(differ - 1)
    return allowed


def similar_sketches(table: pa.Table, allowed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs that survive all batches of the sequential test."""
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
    found = [(np.zeros(0, np.int64),) * 2]
    for left, right in run_pairs(table["block"].to_numpy(), table["chunk"].to_numpy()):
        differ = np.zeros(len(left), np.int64)
        for batch, most in enumerate(allowed):
            changed = sketch[left, batch] ^ sketch[right, batch]
            differ = differ + np.bitwise_count((changed | changed >> np.uint64(1)) & np.uint64(0x5555555555555555))
            alive = differ <= most
            left, right, differ = left[alive], right[alive], differ[alive]
        found.append((left, right))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    values, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1
    column = (np.cumsum(common) - 1)[which]
    row, column = row[common[which]], column[common[which]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total, width = np.zeros((len(sets), len(sets))), 4096
    for at in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        member = np.zeros((len(sets), width), np.float32)
        member[row[part], column[part] - at] = 1
        total += member @ member.T
    return total.astype(np.int64)


def similar_sets(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each block whose full shingle sets reach the threshold."""
    sets = list(shingle_sets(pa.concat_arrays(table["text"].chunks)))
    sizes, block = np.array([len(s) for s in sets]), table["block"].to_numpy()
    cuts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True]))).tolist()
    found = [(np.zeros(0, np.int64),) * 2]
    for a, b in zip(cuts, cuts[1:]):
        if b - a > 1:
            shared = shared_counts(sets[a:b])
            union = sizes[a:b, None] + sizes[None, a:b] - shared
            left, right = np.nonzero(np.triu(100 * shared >= percent * union, 1))
            found.append((left + a, right + a))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def linked_documents(docs: DataFrame, scratch: Scratch, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component`` (NULL for blank texts) and its smallest ``component_id`` of every row."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"), F.col("text").cast("string").alias("text")
    )
    signed = scratch.write(signatures(texts), "signatures")
    sets = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first(F.struct("doc_id", "text_key", "keys", "sketch")).alias("example")
    )
    sets = scratch.write(sets.select("node", "first_id", "example.*"), "sets")

    bands = in_blocks(sets.select("node", "sketch", F.explode("keys").alias("key")), "key", F.col("node"))
    allowed = most_differences(percent, miss)
    likely = connected_components(compare_blocks(bands, lambda table: similar_sketches(table, allowed), "node"), scratch)

    members = sets.select("node", "doc_id", "text_key").join(likely, "node")
    members = in_blocks(members, "component", F.col("node"), VERIFY_ROWS).alias("m")
    same = F.col("m.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("m.text_key") == F.col("t.text_key"))
    read = members.join(texts.alias("t"), same).select("block", "chunk", "node", "text")
    groups = connected_components(compare_blocks(read, lambda table: similar_sets(table, percent), "node"), scratch)

    lowest = sets.select("node", "first_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = lowest.join(lowest.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("node", "component", "component_id")
    return signed.select("doc_id", "text_key", "n_shingles", "node").join(named, "node", "left").drop("node")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of five-word shingles overlap by
    ``percent`` or more; a shorter text is one shingle.  ``component_id`` is the
    smallest ``doc_id`` that links reach.  Texts that are NULL, empty or blank are
    linked with nothing.  Rows with equal texts always share a component, also
    when ids are NULL or repeat; a NULL id is never a ``component_id`` beside
    others.  ``kept`` marks the rows that carry the component's id.
    """
    linked = linked_documents(docs, Scratch(docs.sparkSession, "near-duplicates"), percent, miss)
    return linked.select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, without near duplicates of others.

    Of each group the row with the smallest id stays, one without an id only if
    none has any.  Rows that are equal in id and text are kept once, blank ones too.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    key = ["doc_id", "text_key"]
    rows = linked_documents(docs, scratch, percent).groupBy(*key).agg(F.count("*").alias("times"), F.first("component").alias("component"))
    alone = F.when(F.col("component").isNull(), F.struct(*key))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), *key, "times")).alias("first")
    kept = scratch.write(rows.groupBy("component", alone.alias("alone")).agg(first).select("first.*"), "kept")

    def chosen(rows: DataFrame) -> DataFrame:
        same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.xxhash64("d.doc_id", "d.text") == F.col("k.text_key"))
        return docs.alias("d").join(rows.alias("k"), same, "left_semi")

    return chosen(kept.where("times = 1")).unionByName(chosen(kept.where("times > 1")).dropDuplicates(["doc_id", "text"]))

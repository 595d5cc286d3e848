"""Removal of every line that has an earlier copy, exact or with up to a fifth of its characters edited.

Equal lines are folded first.  Distinct lines that may be near copies share a key:

* lines of several words share the smallest hashes of their words;
* lines of few words, such as any in a script without spaces, those of their
  three-character runs;
* lines of up to ``ONE_EDIT_CHARS`` characters also what is left without one of them.

Under each of its keys a line names the earlier line with the closest SimHash, so
a group of many copies gives a few links per line instead of all pairs.  The edit
distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from crashlens.llm.fuzzy_lines import SIMHASH_WORDS, deduplicate_lines, edit_distance, line_words, numbered_words, sim_hashes
from crashlens.llm.groups import in_blocks, run_pairs, whole_blocks
from crashlens.llm.shingles import mix, random_words, text_blocks
from crashlens.scratch import Scratch

EDITED = 5  # one character in so many may be edited
LEAST_CHARS = EDITED - 1  # shorter lines have exact copies only
ONE_EDIT_CHARS = 3 * EDITED - 1
# Lines between the bounds get both kinds of keys, so that copies on either side of one meet.
WORDS, CHARS = 0, 1
LEAST_WORDS, MOST_FEW_WORDS = 8, 9
KEYS = 12
KEY_PARTS = {WORDS: 4, CHARS: 3}  # smallest hashes in a key
MOST_BITS = {WORDS: 45, CHARS: 64 * SIMHASH_WORDS}  # that SimHashes may differ in; they say little about few characters
_FACTORS = (random_words(KEYS * max(KEY_PARTS.values()), 41) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (random_words(len(_FACTORS), 42) >> np.uint64(32)).astype(np.uint32)


def band_keys(features: np.ndarray, first: np.ndarray, kind: int) -> np.ndarray:
    """``KEYS`` 64-bit keys of each line; every line needs a feature."""
    values = (features >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(first) - 1, KEYS), np.uint64)
    for band in range(KEYS):
        key = np.full(len(keys), 2 * band + kind, np.uint64)
        for part in range(band * KEY_PARTS[kind], (band + 1) * KEY_PARTS[kind]):
            key = mix(key + np.minimum.reduceat(values * _FACTORS[part] + _SHIFTS[part], first[:-1]))
        keys[:, band] = key
    return keys


def character_runs(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the three-character run around every character, and each line's first (one more entry than lines)."""
    codes = np.frombuffer("\n".join(["", *lines.to_pylist(), ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    runs = mix(codes[:-2] + (codes[1:-1] << np.uint64(21)) + (codes[2:] << np.uint64(42)))
    inside = codes[1:-1] != 10
    return runs[inside], np.concatenate(([0], np.cumsum(pc.utf8_length(lines).to_numpy())))


def signatures(lines: DataFrame) -> DataFrame:
    """``node``, ``kind``, ``keys`` and ``simhash`` of distinct lines (``node``, ``text``), once for each kind of key a line has."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                nodes, texts = (batch[name].slice(row, len(offsets) - 1) for name in ("node", "text"))
                words, first, _ = line_words(data, offsets)
                counts = np.diff(first)
                for kind, chosen in ((WORDS, counts >= LEAST_WORDS), (CHARS, counts <= MOST_FEW_WORDS)):
                    if not chosen.any():
                        continue
                    if kind == WORDS:
                        features, cuts = words[np.repeat(chosen, counts)], np.concatenate(([0], np.cumsum(counts[chosen])))
                    else:
                        features, cuts = character_runs(texts.filter(pa.array(chosen)))
                    features = numbered_words(features, cuts)
                    keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(features, cuts, kind).view(np.int64).ravel()), KEYS)
                    simhash = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * SIMHASH_WORDS), len(keys), [None, pa.py_buffer(sim_hashes(features, cuts))])
                    columns = [nodes.filter(pa.array(chosen)), pa.array(np.full(len(keys), kind, np.int32)), keys.cast(pa.list_(pa.int64())), simhash.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["node", "kind", "keys", "simhash"])

    return lines.select("node", "text").mapInArrow(sign, "node binary, kind int, keys array<long>, simhash binary")


def closest_earlier(blocks: DataFrame) -> DataFrame:
    """Links ``a``, ``b``: for each line ``a`` the earlier line with the closest SimHash under each of its keys."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            age = np.empty(table.num_rows, np.int64)
            age[np.lexsort([table[name].to_numpy() for name in ("line", "text_key", "doc_id")])] = np.arange(len(age))
            bits = np.frombuffer(b"".join(table["simhash"].to_pylist()), np.uint64).reshape(-1, SIMHASH_WORDS)
            least = np.where(table["kind"].to_numpy() == WORDS, MOST_BITS[WORDS], MOST_BITS[CHARS]) + 1
            partner = np.full(len(age), -1)
            for left, right in run_pairs(table["block"].to_numpy(), table["chunk"].to_numpy()):
                differ = np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1)
                for late, early in ((left, right), (right, left)):
                    closer = (age[late] > age[early]) & (differ < least[late])
                    least[late[closer]], partner[late[closer]] = differ[closer], early[closer]
            found = np.flatnonzero(partner >= 0)
            nodes = pa.concat_arrays(table["node"].chunks)
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(found)), nodes.take(pa.array(partner[found]))], names=["a", "b"])

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a binary, b binary").distinct()


def edits_at_least(a: str, b: str) -> int:
    """A lower bound of the edit distance: an edit breaks up to three runs of three characters."""
    runs_a, runs_b = ({text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b))
    return -(-max(len(runs_a - runs_b), len(runs_b - runs_a)) // 3)


def edited_copies(pairs: DataFrame) -> DataFrame:
    """``node`` of every line ``a`` with a pair whose texts ``text_a`` and ``text_b`` differ by few enough edits."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
                most = max(len(a), len(b)) // EDITED
                near.append(abs(len(a) - len(b)) <= most and edits_at_least(a, b) <= most and edit_distance(a, b) <= most)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(near, pa.bool_()))], names=["node"])

    return pairs.select("a", "text_a", "text_b").mapInArrow(verify, "node binary").distinct()


def copied_lines(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``removed`` line numbers of texts with lines that have an earlier copy.

    ``texts`` has ``doc_id``, ``text_key`` and ``text``.
    """
    scratch = Scratch(texts.sparkSession, "line-copies")
    place = F.struct("doc_id", "text_key", "line")
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.col("text").rlike(r"(?U)\S"))
    lines = lines.withColumn("node", F.unhex(F.md5("text")))
    distinct = lines.groupBy("node").agg(F.count("*").alias("times"), F.min(place).alias("place"), F.first("text").alias("text"))
    distinct = scratch.write(distinct, "distinct")

    compared = distinct.where(F.length("text") >= LEAST_CHARS)
    signed = scratch.write(signatures(compared), "signatures")
    without_one = F.expr("transform(sequence(0, length(text)), i -> xxhash64(concat(left(text, i - 1), substring(text, i + 1))))")
    short = compared.where(F.length("text") <= ONE_EDIT_CHARS).select("node", F.lit(CHARS).alias("kind"), F.explode(F.array_distinct(without_one)).alias("key"))
    # Most keys belong to one line only, so all else joins the others later, by a short name of the line.
    name = F.xxhash64("node", "kind").alias("name")
    keys = signed.select(name, F.explode("keys").alias("key")).unionByName(short.select(name, "key"))
    shared = scratch.write(in_blocks(keys, "key", F.col("name")), "shared-keys")
    first = distinct.select("node", "place.*").fillna(-(1 << 63), "doc_id")
    pairs = scratch.write(closest_earlier(shared.join(signed.select(name, "node", "kind", "simhash").join(first, "node"), "name")), "pairs")
    scratch.drop(signed, shared)

    side = lambda end: distinct.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
    near = scratch.write(edited_copies(pairs.join(side("a"), "a").join(side("b"), "b")), "near").withColumn("near", F.lit(True))
    # A line with an earlier near copy goes wherever it stands; any other stays at its first place.
    copied = distinct.select("node", "times", "place").join(near, "node", "left").where("times > 1 or near")
    copied = scratch.write(copied.select("node", F.when(F.col("near").isNull(), F.col("place")).alias("stays")), "copied")
    scratch.drop(distinct, pairs)
    again = lines.drop("text").join(copied, "node").where(~place.eqNullSafe(F.col("stays")))
    return again.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("removed"))


def remove_copied_lines(docs: DataFrame, count: str = "removed_lines") -> DataFrame:
    """The documents, with all their columns, without lines that have an earlier copy, and how many went (``count``).

    Earlier lines are those of smaller ``doc_id`` (NULL first) or before in the same
    text, removed or not.  Case and white space count.  Lines of white space stay.
    Rows that are equal in id and text count as one document and keep the same
    lines.  NULL texts stay NULL.  ``count`` replaces a column of that name.
    """
    return deduplicate_lines(docs, count, copied_lines)

"""Line deduplication that also catches lines with small edits.

Lines are normalised to their lower-cased words with all digits alike, and equal
ones are folded.  A distinct line's words, each numbered by its occurrence in the line,
give MinHash keys and a SimHash.  Lines that share a key and have close SimHashes are
candidates.  All candidates under a key are verified by their edit similarity in
words where they meet, unless verified links connect them already.  Of every connected
group one occurrence stays.

Two lines with an edit similarity of 0.8 share at least two thirds of their numbered
words, wherever the edits are, so they share a key with probability 0.97 or more.

Lines of few words, such as any line in a script without spaces, are not compared
that way: only equal ones are folded, digits and punctuation included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from crashlens.llm.groups import components_of, connected_components, in_blocks, run_pairs, whole_blocks
from crashlens.llm.shingles import byte_sums, mix, random_words, span_hashes, text_blocks, word_spans
from crashlens.scratch import Scratch

LEAST_WORDS = 5  # shorter lines are removed only when they equal another
LEAST_BYTES = 10  # and have so many bytes of letters and digits, in UTF-8
KEYS, KEY_WORDS = 16, 4  # each key joins the smallest values of so many hash functions
SIMHASH_WORDS = 2  # of 64 bits
MOST_BITS = 42  # of 128; at the least similarity 26 differ on average, and more than 42 with probability 0.0003
PERCENT = 80  # least edit similarity
MARKS = 512  # bits that tell most unrelated lines apart before their words are compared
PAIRED_WORDS = 1 << 17  # of pairs of lines that are compared at once

WORD_BYTES = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
FOLD = np.where(np.isin(np.arange(256), range(48, 58)), 48, np.arange(256)).astype(np.uint8)
# For each byte value, its eight bits as eight one-byte counters.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
_PLACES = random_words(2, 31)
_FACTORS = (random_words(KEYS * KEY_WORDS, 32) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (random_words(KEYS * KEY_WORDS, 33) >> np.uint64(32)).astype(np.uint32)
_KEY_FACTORS = random_words(KEY_WORDS, 34)
_SIMHASH_SEEDS = random_words(SIMHASH_WORDS, 35)


def line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all normalised words, each line's first word (one more entry than lines), each row's first line."""
    breaks = np.flatnonzero(data == 10)
    row_ends = offsets[1:]
    ends = np.sort(np.concatenate((breaks, row_ends)), kind="stable")  # every row ends its last line
    starts, stops, first = word_spans(data, np.concatenate(([0], ends)), WORD_BYTES)
    rows = np.concatenate(([0], np.cumsum(np.diff(np.searchsorted(breaks, offsets)) + 1)))
    return span_hashes(byte_sums(FOLD[data]), starts, stops), first, rows


def whole_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines as they are, but for the case of A-Z, and how many bytes of words each has."""
    ends = np.sort(np.concatenate((np.flatnonzero(data == 10), offsets[1:])), kind="stable")
    starts = np.concatenate(([0], ends[:-1]))
    inside = np.concatenate(([0], np.cumsum(WORD_BYTES[data])))
    after_break = np.minimum(starts + (np.append(data, 0)[starts] == 10), ends)
    return span_hashes(byte_sums(data), after_break, ends), inside[ends] - inside[starts]


def line_digests(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128-bit digests of word sequences; every line needs a word."""
    place = (np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
    return np.stack([np.add.reduceat(mix(words * factor + mix(place + factor)), first[:-1]) for factor in _PLACES], axis=1)


def numbered_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of each line's words together with how often the word stood in the line before, in no particular order."""
    line = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    words = np.sort(line << np.uint64(32) | words >> np.uint64(32))
    new = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
    before = np.arange(len(words)) - np.repeat(new, np.diff(np.append(new, len(words))))
    return mix((words << np.uint64(32)) + before.astype(np.uint64))


def line_keys(numbered: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``KEYS`` 32-bit keys of each line; every line needs a word."""
    values = (numbered >> np.uint64(32)).astype(np.uint32)
    lowest = np.stack([np.minimum.reduceat(values * factor + shift, first[:-1]) for factor, shift in zip(_FACTORS, _SHIFTS)], axis=1)
    return (mix((lowest.reshape(-1, KEYS, KEY_WORDS) * _KEY_FACTORS).sum(axis=2, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def sim_hashes(numbered: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHashes of lines, ``SIMHASH_WORDS`` 64-bit words each; every line needs a word.

    Each occurrence of a word has its own bits, which keeps frequent words from
    making unrelated lines alike.
    """
    place = np.arange(len(numbered)) - np.repeat(first[:-1], np.diff(first))
    cuts = np.flatnonzero(place % 255 == 0)  # one-byte counters hold 255 words
    lines = np.searchsorted(cuts, first[:-1])
    out = np.empty((len(first) - 1, SIMHASH_WORDS), np.uint64)
    for i, seed in enumerate(_SIMHASH_SEEDS):
        features = mix(numbered + seed).view(np.uint8).reshape(-1, 8)
        counts = np.stack([np.add.reduceat(_COUNTERS[features[:, byte]], cuts) for byte in range(8)], axis=1)
        sums = np.add.reduceat(counts.view(np.uint8).reshape(len(cuts), 64), lines, dtype=np.int32)
        out[:, i] = np.packbits(2 * sums > np.diff(first)[:, None], axis=1).view(np.uint64).ravel()
    return out


def removable_lines(texts: DataFrame, signed: bool) -> DataFrame:
    """``doc_id``, ``text_key``, ``line`` (from 0) and ``node`` (digest) of all lines that may be removed.

    ``signed`` adds ``n_words``, ``keys`` and ``simhash``; lines of fewer than ``LEAST_WORDS`` words have neither of the last two.
    """
    names = ["doc_id", "text_key", "line", "node", *(["n_words", "keys", "simhash"] if signed else [])]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                words, first, rows = line_words(data, offsets)
                whole, sizes = whole_lines(data, offsets)
                counts = np.diff(first)
                kept = (counts >= LEAST_WORDS) | (sizes >= LEAST_BYTES)
                if not kept.any():
                    continue
                words, counts, line = words[np.repeat(kept, counts)], counts[kept], np.flatnonzero(kept)
                long = counts >= LEAST_WORDS
                digests = line_digests(words, np.concatenate(([0], np.cumsum(counts))))
                digests[~long, 1] = whole[line[~long]]
                packed = lambda x: pa.FixedSizeBinaryArray.from_buffers(pa.binary(x.shape[1] * x.itemsize), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())
                doc = np.searchsorted(rows, line, side="right") - 1
                columns = [batch["doc_id"].take(pa.array(row + doc)), batch["text_key"].take(pa.array(row + doc)), pa.array((line - rows[doc]).astype(np.int32)), packed(digests)]
                if signed:
                    cuts = np.concatenate(([0], np.cumsum(counts[long])))
                    numbered = numbered_words(words[np.repeat(long, counts)], cuts)
                    at = pa.array(np.cumsum(long) - 1, mask=~long)
                    columns += [pa.array(counts.astype(np.int32)), packed(line_keys(numbered, cuts)).take(at), packed(sim_hashes(numbered, cuts)).take(at)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return texts.mapInArrow(sign, "doc_id long, text_key long, line int, node binary" + ", n_words int, keys binary, simhash binary" * signed)


def block_simhashes(table: pa.Table) -> np.ndarray:
    """The ``simhash`` column as one row of 64-bit words per line."""
    parts = [np.frombuffer(part.cast(pa.binary(8 * SIMHASH_WORDS)).buffers()[1], np.uint64)[: SIMHASH_WORDS * len(part)] for part in table["simhash"].chunks]
    return np.concatenate(parts).reshape(-1, SIMHASH_WORDS)


def near_in_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines of ``a`` and ``b`` words can have enough edit similarity."""
    return 100 * np.minimum(a, b) >= PERCENT * np.maximum(a, b)


def near_lines(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows under the same key whose lengths are near and whose SimHashes differ in at most ``MOST_BITS`` bits, a slice at a time."""
    bits, words = block_simhashes(table), table["n_words"].to_numpy()
    for left, right in run_pairs(table["block"].to_numpy(), table["chunk"].to_numpy()):
        near = near_in_length(words[left], words[right])
        left, right = left[near], right[near]
        near = np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1) <= MOST_BITS
        yield left[near], right[near]


def with_candidates(blocks: DataFrame) -> DataFrame:
    """The rows of ``blocks`` that have a candidate in their block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            found = np.zeros(table.num_rows, bool)
            for left, right in near_lines(table):
                found[left] = found[right] = True
            yield from table.filter(pa.array(found)).to_batches()

    columns = blocks.select("name", "block", "chunk", "n_words", "simhash")
    return columns.repartition("block").sortWithinPartitions("block").mapInArrow(compare, columns.schema)


def similar_lines(blocks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all lines of each block that have enough edit similarity.

    Every candidate pair is compared by its ``words`` unless other links connect it
    already, so a block gives fewer links than it has lines.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            names, words = table["name"].to_numpy(), table["n_words"].to_numpy()
            hashes = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint32)
            first = np.concatenate(([0], np.cumsum(pc.binary_length(table["words"]).to_numpy() // 4)))
            numbered = numbered_words(hashes.astype(np.uint64) << np.uint64(32), first)
            marks, group = word_marks(numbered, first), np.arange(len(names))
            for left, right in near_lines(table):
                apart = group[left] != group[right]
                left, right = left[apart], right[apart]
                # Each mark that only one line has stands for a word that the other lacks.
                lacking = [np.bitwise_count(marks[a] & ~marks[b]).sum(axis=1, dtype=np.int64) for a, b in ((left, right), (right, left))]
                shared = np.minimum(words[left] - lacking[0], words[right] - lacking[1])
                near = 100 * shared >= PERCENT * np.maximum(words[left], words[right])
                left, right = left[near], right[near]
                same = similar(hashes, numbered, first, left, right)
                if same.any():
                    left, right = left[same], right[same]
                    group = components_of(len(group), group[left], group[right])[group]
                    yield pa.RecordBatch.from_arrays([pa.array(names[left]), pa.array(names[right])], names=["a", "b"])

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def edit_distance(a: list, b: list) -> int:
    """Least number of words to insert, delete or replace, by one bit-parallel column per word of ``b``."""
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a:
        return len(b)
    where: dict = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full, last, up, down, distance = (1 << len(a)) - 1, 1 << len(a) - 1, (1 << len(a)) - 1, 0, len(a)
    for word in b:
        equal = where.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(across | up) & full, up & across
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(across | more)) & full, more & across & full
    return distance


def word_marks(numbered: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``MARKS`` bits of each line, set by its numbered words."""
    marks = np.zeros((len(first) - 1, MARKS), bool)
    marks[np.repeat(np.arange(len(marks)), np.diff(first)), numbered % np.uint64(MARKS)] = True
    return np.packbits(marks, axis=1).view(np.uint64)


def same_places(words: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words the lines of each pair have at the same places, counted from the start or the end, whichever gives more."""
    sizes = np.diff(first)
    lengths = np.minimum(sizes[left], sizes[right])
    cuts = np.concatenate(([0], np.cumsum(lengths)))
    place = np.arange(cuts[-1]) - np.repeat(cuts[:-1], lengths)

    def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.add.reduceat(words[np.repeat(a, lengths) + place] == words[np.repeat(b, lengths) + place], cuts[:-1], dtype=np.int64)

    return np.maximum(equal(first[left], first[right]), equal(first[left + 1] - lengths, first[right + 1] - lengths))


def similar(words: np.ndarray, numbered: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the lines of each pair, none of them without words, have enough edit similarity."""
    longest = np.maximum(np.diff(first)[left], np.diff(first)[right])
    # Words at the same place need no edit; a bounded number of words is compared at once.
    pieces = np.flatnonzero(np.diff(np.cumsum(longest) // PAIRED_WORDS)) + 1
    placed = [same_places(words, first, a, b) for a, b in zip(np.split(left, pieces), np.split(right, pieces)) if len(a)]
    found = 100 * np.concatenate([np.zeros(0, np.int64), *placed]) >= PERCENT * longest
    for pair in np.flatnonzero(~found).tolist():
        a, b = (slice(first[line], first[line + 1]) for line in (left[pair], right[pair]))
        enough = lambda equal: 100 * equal >= PERCENT * longest[pair]
        # An edit changes one word at most, so similar lines share enough words, wherever these stand.
        if enough(len(set(numbered[a].tolist()).intersection(numbered[b].tolist()))):
            found[pair] = enough(longest[pair] - edit_distance(words[a].tolist(), words[b].tolist()))
    return found


def hashed_words(lines: DataFrame) -> DataFrame:
    """``name`` and the 32-bit hashes of the ``words`` of every line (``text``)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                words, first, _ = line_words(data, offsets)
                packed = (words >> np.uint64(32)).astype(np.uint32)
                column = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((4 * first).astype(np.int32)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([batch["name"].slice(row, len(column)), column], names=["name", "words"])

    return lines.select("name", "text").mapInArrow(split, "name long, words binary")


def repeated_lines(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``removed`` line numbers of documents with lines that occur before.

    ``texts`` has ``doc_id``, ``text_key`` and ``text``.
    """
    scratch = Scratch(texts.sparkSession, "fuzzy-lines")
    place = F.struct("doc_id", "text_key", "line")
    signature = [F.first(name).alias(name) for name in ("n_words", "keys", "simhash")]
    distinct = removable_lines(texts, signed=True).groupBy("node").agg(F.count("*").alias("times"), F.min(place).alias("place"), *signature)
    distinct = scratch.write(distinct.withColumn("name", F.xxhash64("node")), "distinct")

    # Most keys belong to one line only, so SimHashes join the others later, by a short name of the line.
    key = lambda i: F.xxhash64(F.lit(i), F.substring("keys", 4 * i + 1, 4))
    keys = distinct.where("keys is not null").select("name", F.explode(F.array(*map(key, range(KEYS)))).alias("key"))
    shared = scratch.write(in_blocks(keys, "key", F.col("name")), "shared-keys")
    candidates = scratch.write(with_candidates(shared.join(distinct.select("name", "n_words", "simhash"), "name")), "candidates")
    scratch.drop(shared)
    words = scratch.write(hashed_words(first_texts(distinct.join(candidates.select("name").distinct(), "name"), texts)), "words")
    links = scratch.write(similar_lines(candidates.join(words.dropDuplicates(["name"]), "name")), "links")
    scratch.drop(candidates, words)
    groups = connected_components(links, scratch).withColumnRenamed("node", "name")
    scratch.drop(links)

    grouped = distinct.select("name", "node", "times", "place").join(groups, "name", "left")
    near = grouped.where("component is not null").groupBy("component").agg(F.min("place").alias("first"))
    kept = grouped.where("times > 1 or component is not null").join(near, "component", "left").select("node", F.coalesce("first", "place").alias("first"))
    kept = scratch.write(kept, "kept")
    scratch.drop(distinct, groups)
    again = removable_lines(texts, signed=False).join(kept, "node").where(place != F.col("first"))
    return again.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("removed"))


def first_texts(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """``name`` and ``text`` of ``lines``, read from their first ``place`` in ``texts``; once for each copy of that row."""
    # One row per document, so that each text is split into its lines only once.
    wanted = lines.select("name", "place.*").groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("line", "name"))).alias("wanted"))
    found = F.filter(F.split("text", "\n"), lambda _, i: F.array_contains("wanted.line", i))
    named = F.arrays_zip(F.col("wanted.name").alias("name"), found.alias("text"))
    return wanted.join(texts.select("text_key", "text"), "text_key").select(F.inline(named)).toDF("name", "text")


def deduplicate_lines(docs: DataFrame, count: str = "removed_lines", find: Callable[[DataFrame], DataFrame] = repeated_lines) -> DataFrame:
    """The documents, with all their columns, without lines that occur before, and how many went (``count``).

    A line's first occurrence, by ``doc_id`` (NULL first) and line number, stays;
    lines of fewer than ``LEAST_WORDS`` words go only when they equal an earlier one
    and have ``LEAST_BYTES`` bytes of letters and digits.  Rows that are equal in id
    and text count as one document and keep the same lines.  NULL texts stay NULL.
    ``count`` replaces a column of that name.  ``find`` tells which lines go.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_key"), F.col("text").cast("string").alias("text"))
    again = find(texts).alias("again")
    same = F.col("d.doc_id").eqNullSafe(F.col("again.doc_id")) & (F.xxhash64("d.doc_id", "d.text") == F.col("again.text_key"))
    left = F.filter(F.split("d.text", "\n"), lambda _, i: ~F.array_contains("again.removed", i))
    columns = [F.col(f"d.`{c}`") if c != "text" else F.when(F.col("again.removed").isNull(), F.col("d.text")).otherwise(F.array_join(left, "\n")).alias(c) for c in docs.columns if c != count]
    return docs.alias("d").join(again, same, "left").select(*columns, F.coalesce(F.size("again.removed"), F.lit(0)).alias(count))

"""Benchmark decontamination by winnowing, in Spark SQL functions only.

Of every sliding window of word k-grams, the smallest hash is a fingerprint.  Two
texts that share a long enough run of words share one of its windows and so a
fingerprint, wherever the run stands.  A small filter made of the benchmark's
fingerprints is tested while a text is read; most texts hit none and are done.  Around
each hit, the text's runs of words are digested and joined with those of the items, so
a text itself is never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from crashlens.scratch import Scratch

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN_WORDS = 10  # shortest shared run that counts
GRAM_WORDS = 5
MOST_SLOTS = 1 << 20  # bytes of the filter that every task gets
MOST_BROADCAST = 1 << 20  # runs of words, 24 bytes each


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) words: runs of digits, letters and all characters outside ASCII; NULL has none."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` reads it often."""
    return F.element_at(F.transform(F.array(value), use), 1)


def gram_hashes(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` hashed words, in order."""
    return F.when(
        F.size(words) >= size,
        F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size))),
    ).otherwise(F.array().cast("array<bigint>"))


def fingerprints(grams: Column, window: int) -> Column:
    """The smallest hash of every ``window`` neighbouring ones; a shorter list gives none."""
    return F.when(
        F.size(grams) >= window,
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(grams) - (window - 1)), lambda i: F.array_min(F.slice(grams, i, window)))),
    ).otherwise(F.array().cast("array<bigint>"))


def hashed(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def item_marks(words: Column, span: int, gram: int) -> Column:
    """What an item is found by: its fingerprints, or the hash of all its words if it has fewer than ``span``."""
    winnowed = bind(gram_hashes(hashed(words), gram), lambda grams: fingerprints(grams, span - gram + 1))
    return F.when(F.size(words) < span, F.array(F.xxhash64(hashed(words)))).otherwise(winnowed)


def slots_of(mark: Column, slots: int) -> list[Column]:
    """The places of a mark in a filter of so many slots."""
    return [F.pmod(part, F.lit(slots)).cast("int") for part in (mark, F.shiftright(mark, 24), F.xxhash64(mark))]


def mark_filter(marks: DataFrame) -> bytes:
    """One byte per slot, 1 where a mark of the benchmark falls; it has at most ``MOST_SLOTS`` bytes.

    A mark of other text passes with probability 1e-4, more if the benchmark has over
    ``MOST_SLOTS`` / 64 marks; that costs time, not precision.
    """
    slots = min(MOST_SLOTS, 64 << max(6, marks.count().bit_length()))
    taken = bytearray(slots)
    for row in marks.select(F.explode(F.array(*slots_of(F.col("mark"), slots))).alias("slot")).distinct().toLocalIterator():
        taken[row.slot] = 1
    return bytes(taken)


def may_be_known(mark: Column, known: bytes) -> Column:
    first, second, third = (F.substring(F.lit(known), slot + 1, F.lit(1)) == F.lit(b"\x01") for slot in slots_of(mark, len(known)))
    return first & second & third


def windows_at(words: Column, starts: Column, size: int) -> Column:
    """``start``, ``size`` and ``digest`` of the runs of ``size`` words at ``starts``."""
    digest = lambda at: F.unhex(F.md5(F.array_join(F.slice(words, at, size), " ")))
    return F.transform(starts, lambda at: F.struct(at.alias("start"), F.lit(size).alias("size"), digest(at).alias("digest")))


def suspicious_windows(words: Column, span: int, gram: int, short: list[int], known: bytes) -> Column:
    """Runs of ``span`` words around the text's known fingerprints, and its runs of the lengths in ``short`` with a known hash."""

    def near(hashes: Column) -> Column:
        def around(grams: Column) -> Column:
            hits = F.filter(fingerprints(grams, span - gram + 1), lambda mark: may_be_known(mark, known))
            seeds = lambda marks: F.filter(F.sequence(F.lit(1), F.size(grams)), lambda i: F.array_contains(marks, F.get(grams, i - 1)))
            starts = lambda marks: F.transform(seeds(marks), lambda i: F.sequence(F.greatest(F.lit(1), i - (span - gram)), F.least(i, F.size(words) - (span - 1))))
            return bind(hits, lambda marks: F.when(F.size(marks) > 0, F.array_distinct(F.flatten(starts(marks)))).otherwise(F.array().cast("array<int>")))

        def whole(size: int) -> Column:
            places = F.transform(gram_hashes(hashes, size), lambda mark, i: F.when(may_be_known(mark, known), i + 1))
            return bind(F.filter(places, F.isnotnull), lambda starts: windows_at(words, starts, size))

        return F.concat(bind(bind(gram_hashes(hashes, gram), around), lambda starts: windows_at(words, starts, span)), *map(whole, short))

    return bind(hashed(words), near)


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``hits`` (word positions from 1) and ``items`` of every document.

    A window is ``span`` neighbouring words of an item, or all words of a shorter
    item; every document word inside an occurrence of a window is a hit.  NULL or
    empty texts have no words and no hits; items without words are void, and items
    without an id count as hits but are not listed.  Repeated rows give equal rows;
    an empty benchmark gives no hits, an empty table no rows.  ``text_key`` and
    ``doc_id`` identify a document's text.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = scratch.write(benchmark.select("item_id", words_of(F.col("text")).alias("item")).where(F.size("item") > 0), "items")
    size = F.size("item")
    short = sorted(row[0] for row in items.where(size < span).select(size).distinct().collect())  # fewer than `span` numbers
    known = mark_filter(items.select(F.explode(item_marks(F.col("item"), span, gram)).alias("mark")).distinct())

    whole = F.least(size, F.lit(span))
    runs = F.transform(F.sequence(F.lit(1), size - whole + 1), lambda at: F.unhex(F.md5(F.array_join(F.slice("item", at, whole), " "))))
    windows = items.select("item_id", F.explode(F.array_distinct(runs)).alias("digest")).groupBy("digest").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    windows = scratch.write(windows.withColumn("owners", F.xxhash64("items")), "windows")
    owners = windows.groupBy("owners").agg(F.first("items").alias("items"))
    known_runs = windows.select("digest", "owners")
    if windows.count() <= MOST_BROADCAST:  # else a passage that many documents share is left to the skew join
        known_runs = F.broadcast(known_runs)

    found = bind(words_of(F.col("text")), lambda words: F.struct(F.size(words).cast("long").alias("n_words"), suspicious_windows(words, span, gram, short, known).alias("windows")))
    read = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), found.alias("found")).select("doc_id", "text_key", "found.*")
    read = scratch.write(read, "read")
    key = ["doc_id", "text_key"]
    shared = read.where(F.size("windows") > 0).dropDuplicates(key).select(*key, F.explode("windows").alias("w")).select(*key, "w.*").join(known_runs, "digest")
    hits = F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("size") - 1))))
    hit = scratch.write(shared.groupBy(*key).agg(hits.alias("hits"), F.collect_set("owners").alias("owners")), "hits")
    # Documents with the same passages have the same owners, so each combination is looked up once.
    combined = hit.select(F.col("owners").alias("all_owners")).distinct().select("all_owners", F.explode("all_owners").alias("owners")).join(owners, "owners")
    combined = combined.groupBy("all_owners").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    named = hit.withColumnRenamed("owners", "all_owners").join(combined, "all_owners").alias("f")
    same = F.col("m.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("m.text_key") == F.col("f.text_key"))
    return read.alias("m").join(named, same, "left").select(
        "m.doc_id", "m.text_key", "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast(windows.schema["items"].dataType)).alias("items"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """The documents, with all their columns, that share no window with the benchmark."""
    dirty = find_contamination(docs, benchmark, span, gram).where(F.size("hits") > 0).select("doc_id", "text_key").distinct().alias("dirty")
    same = F.col("d.doc_id").eqNullSafe(F.col("dirty.doc_id")) & (F.xxhash64("d.doc_id", "d.text") == F.col("dirty.text_key"))
    return docs.alias("d").join(dirty, same, "left_anti")

"""Quality rules as a short-circuit cascade.

Each rule reads a few measures of a text.  On a sample, every rule is timed and its
share of rejected texts is counted; the rules then run in the order of rejections per
second, and each one only sees the texts that all earlier ones let through.  The
order saves work but never changes which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crashlens.llm.shingles import byte_sums, mix, shingle_hashes, span_hashes, text_blocks, word_spans

SAMPLE_TEXTS = 50  # of every partition

_bytes = np.arange(256)
WORD_BYTES = np.isin(_bytes, [32, *range(9, 14)], invert=True)
SYMBOLS = np.isin(_bytes, list(b"#*$%&|<>"))
LETTERS = np.isin(_bytes, [*range(65, 91), *range(97, 123), *range(128, 256)])
CAPITALS = np.isin(_bytes, range(65, 91))
CHARACTERS = (_bytes & 0xC0) != 0x80  # first bytes of code points


def repeated(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its row has it more than once, and whether it has it earlier."""
    order = np.argsort(mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    again = np.zeros(len(order), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
    twice, earlier = np.empty_like(again), np.empty_like(again)
    twice[order], earlier[order] = again | np.append(again[1:], False), again
    return twice, earlier


class Texts:
    """Whole texts as UTF-8 bytes and row offsets; what rules share is worked out once."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def only(self, rows: np.ndarray) -> Texts:
        """The texts that the mask ``rows`` marks."""
        sizes = np.diff(self.offsets)
        return Texts(self.data[np.repeat(rows, sizes)], np.concatenate(([0], np.cumsum(sizes[rows]))))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return word_spans(self.data, self.offsets, WORD_BYTES)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(byte_sums(self.data, fold_case=False), *self.words[:2])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines with a word, and their rows."""
        ends = np.sort(np.concatenate((2 * np.flatnonzero(self.data == 10) + 1, 2 * self.offsets[1:])))  # odd: a break, even: the row ends
        at_break, ends = ends % 2, ends // 2
        starts = np.concatenate(([0], (ends + at_break)[:-1]))
        rows = np.cumsum(1 - at_break) - (1 - at_break)
        first, last = np.searchsorted(self.words[0], starts), np.searchsorted(self.words[0], ends)
        return starts[last > first], ends[last > first], rows[last > first]

    def count(self, kind: np.ndarray) -> np.ndarray:
        """How many bytes of a kind each text has."""
        return np.diff(np.concatenate(([0], np.cumsum(kind[self.data])))[self.offsets])

    def rows_of(self, counts: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(counts)), counts)


def n_words(texts: Texts) -> np.ndarray:
    return np.diff(texts.words[2])


def word_chars(texts: Texts) -> np.ndarray:
    return texts.count(WORD_BYTES & CHARACTERS)


def n_symbols(texts: Texts) -> np.ndarray:
    return texts.count(SYMBOLS)


def n_lines(texts: Texts) -> np.ndarray:
    return np.bincount(texts.lines[2], minlength=len(texts))


def n_dup_lines(texts: Texts) -> np.ndarray:
    starts, ends, rows = texts.lines
    _, earlier = repeated(span_hashes(byte_sums(texts.data, fold_case=False), starts, ends), rows)
    return np.bincount(rows[earlier], minlength=len(texts))


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words inside runs of three words that the text has twice or more."""
    first = texts.words[2]
    runs, cuts = shingle_hashes(texts.hashes, first, 3)
    rows = texts.rows_of(np.diff(cuts))
    twice, _ = repeated(runs, rows)
    at = (np.arange(len(runs)) - cuts[rows] + first[rows])[twice]
    inside = np.zeros(len(texts.hashes) + 3, bool)
    for step in range(3):
        inside[at + step] = True
    return np.diff(np.concatenate(([0], np.cumsum(inside[: len(texts.hashes)])))[first])


def n_letter_words(texts: Texts) -> np.ndarray:
    """Words with a letter; every character outside ASCII counts as one."""
    starts, ends, first = texts.words
    letters = np.concatenate(([0], np.cumsum(LETTERS[texts.data])))
    return np.diff(np.concatenate(([0], np.cumsum(letters[ends] > letters[starts])))[first])


def n_capital_words(texts: Texts) -> np.ndarray:
    """Words of two or more letters from A to Z, all of them capitals."""
    starts, ends, first = texts.words
    count = lambda kind: (lambda sums: sums[ends] - sums[starts])(np.concatenate(([0], np.cumsum(kind[texts.data]))))
    capitals = count(CAPITALS)
    return np.diff(np.concatenate(([0], np.cumsum((capitals > 1) & (capitals == count(LETTERS)))))[first])


def n_bullet_lines(texts: Texts) -> np.ndarray:
    """Lines whose first character is a dash, a star or a bullet."""
    starts, _, rows = texts.lines
    padded = np.append(texts.data, np.zeros(2, np.uint8))
    bullet = np.isin(padded[starts], list(b"-*")) | ((padded[starts] == 0xE2) & (padded[starts + 1] == 0x80) & (padded[starts + 2] == 0xA2))
    return np.bincount(rows[bullet], minlength=len(texts))


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    f.__name__: f for f in (n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_letter_words, n_capital_words, n_bullet_lines)
}
# What each rule reads, and which texts it rejects.
RULES: dict[str, tuple[tuple[str, ...], Callable[..., np.ndarray]]] = {
    "few words": (("n_words",), lambda words: words < 50),
    "too many words": (("n_words",), lambda words: words > 100_000),
    "word length": (("n_words", "word_chars"), lambda words, chars: (chars < 3 * words) | (chars > 10 * words)),
    "symbols": (("n_words", "n_symbols"), lambda words, symbols: 10 * symbols > words),
    "repeated lines": (("n_lines", "n_dup_lines"), lambda lines, again: 10 * again > 3 * lines),
    "repeated words": (("n_words", "n_repeat_words"), lambda words, again: 100 * again > 50 * words),
    "few letters": (("n_words", "n_letter_words"), lambda words, letters: 10 * letters < 8 * words),
    "capitals": (("n_words", "n_capital_words"), lambda words, capitals: 10 * capitals > 3 * words),
    "bullet lists": (("n_lines", "n_bullet_lines"), lambda lines, bullets: 10 * bullets > 9 * lines),
}


def judge(texts: Texts, order: list[str], known: dict[str, np.ndarray]) -> np.ndarray:
    """For each text the number of the first rule in ``order`` that rejects it, or -1; ``known`` measures aren't taken again."""
    first, left = np.full(len(texts), -1), np.arange(len(texts))
    for number, rule in enumerate(order):
        reads, rejects = RULES[rule]
        bad = rejects(*(known[m][left] if m in known else MEASURES[m](texts) for m in reads))
        if bad.any():
            first[left[bad]] = number
            left, texts = left[~bad], texts.only(~bad)
    return first


def try_rules(docs: DataFrame, reported: tuple[str, ...] = (), texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``rule``, ``seconds``, ``rejected`` and ``seen``: what each rule costs alone, and how much it rejects, on the first texts of every partition."""

    def attempt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = {rule: [0.0, 0] for rule in RULES}
                for _, data, offsets in text_blocks(batch["text"][:texts]):
                    known = {m: MEASURES[m](Texts(data, offsets)) for m in reported}
                    for rule, sums in found.items():
                        began = time.perf_counter()
                        sums[1] += int((judge(Texts(data, offsets), [rule], known) >= 0).sum())
                        sums[0] += time.perf_counter() - began
                rows = [(rule, *sums, min(texts, batch.num_rows)) for rule, sums in found.items()]
                yield pa.RecordBatch.from_pydict(dict(zip(("rule", "seconds", "rejected", "seen"), zip(*rows))))
                return  # the rest of the partition isn't read

    tried = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(attempt, "rule string, seconds double, rejected long, seen long")
    return tried.groupBy("rule").agg(*(F.sum(c).alias(c) for c in ("seconds", "rejected", "seen")))


def cascade_order(tried: list[tuple[str, float, int]]) -> list[str]:
    """Rules by rejections per second, highest first; of equals the cheaper one first."""
    known = {rule: (-rejected / max(seconds, 1e-9), seconds) for rule, seconds, rejected in tried}
    return sorted(RULES, key=lambda rule: (*known.get(rule, (0.0, 0.0)), rule))


def apply_rules(docs: DataFrame, reported: tuple[str, ...] = (), order: list[str] | None = None) -> DataFrame:
    """``doc_id``, the ``reported`` measures, ``rejected_by`` and ``kept`` of every document.

    A reported measure is taken of every text, any other one only of texts that no
    earlier rule rejected.  ``rejected_by`` is the first rule of the cascade that
    rejects the text; it depends on the measured order, ``kept`` does not.  NULL
    and empty texts have no words and are rejected.  Repeated rows are judged
    alike; an empty table gives no rows.
    """
    order = order or cascade_order([(r.rule, r.seconds, r.rejected) for r in try_rules(docs, reported).collect()])  # one row per rule
    names = pa.array(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, data, offsets in text_blocks(batch["text"]):
                texts = Texts(data, offsets)
                known = {m: MEASURES[m](texts) for m in reported}
                first = judge(texts, order, known)
                by = names.take(pa.array(first, mask=first < 0))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row : row + len(texts)], *(pa.array(known[m], pa.int64()) for m in reported), by, pa.array(first < 0)],
                    names=["doc_id", *reported, "rejected_by", "kept"],
                )
                row += len(texts)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, ", ".join(["doc_id long", *(f"{m} long" for m in reported), "rejected_by string", "kept boolean"]))

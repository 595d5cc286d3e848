"""Removal of copied lines, against a comparison of every line with all earlier ones; all texts are made up."""

from __future__ import annotations

import random

import pytest

from crashlens.llm.line_copies import remove_copied_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_all_pairs(rows: list[tuple[int | None, str | None]]) -> dict:
    """Text, removed count and, for lines with only near copies before them, how many there are; by id."""
    earlier: list[str] = []
    result = {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        kept, exact, near = [], 0, 0
        for line in (text or "").split("\n"):
            if not line.strip():
                kept.append(line)
                continue
            if line in earlier:
                exact += 1
            elif any(5 * abs(len(line) - len(e)) <= max(len(line), len(e)) and 5 * distance(line, e) <= max(len(line), len(e)) for e in earlier):
                near += 1
            else:
                kept.append(line)
            earlier.append(line)
        result[doc_id] = (text if text is None else "\n".join(kept), exact, near)
    return result


def edited(rng: random.Random, line: str, letters: str) -> str:
    """The line with a run of up to a sixth of its characters replaced, removed or added."""
    n = rng.randint(1, max(1, len(line) // 6))
    at = rng.randrange(len(line) - n + 1)
    new = "".join(rng.choice(letters) for _ in range(rng.choice([0, n])))
    return line[:at] + new + line[at + n * rng.randint(0, 1) :]


def test_equals_comparison_of_all_lines(spark):
    rng = random.Random(5)
    latin, han = "abcdefghijklmnopqrstuvwxyz", [chr(0x4E00 + i) for i in range(800)]
    word = lambda: "".join(rng.choice(latin) for _ in range(rng.randint(2, 8)))
    line = lambda: "".join(rng.choice(han) for _ in range(rng.randint(5, 60))) if rng.random() < 0.3 else " ".join(word() for _ in range(rng.choice([1, 2, 4, 7, 8, 9, 10, 30])))
    lines = [line() for _ in range(120)]
    pick = lambda: rng.choice([rng.choice(lines), edited(rng, rng.choice(lines), latin), line(), "", " \t"])
    rows = [(i, "\n".join(pick() for _ in range(rng.randint(1, 6)))) for i in range(150)]
    rows += [(None, lines[0]), (900, None), (901, ""), (902, "ab\nac\nab"), (903, "\n\n")]
    # The extra columns bear names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows], "doc_id long, text string, node string, removed_lines int, place string")
    got = {r.doc_id: r for r in remove_copied_lines(docs.repartition(3)).collect()}
    expected = by_all_pairs(rows)
    assert set(got) == set(expected) and set(got[900].asDict()) == set(docs.columns) and got[900].node == "x"
    found = sum(r.removed_lines for r in got.values()) - sum(exact for _, exact, _ in expected.values())
    assert found >= 0.95 * sum(near for *_, near in expected.values()) > 50
    for doc_id, (text, exact, near) in expected.items():
        assert exact <= got[doc_id].removed_lines <= exact + near
        if got[doc_id].removed_lines == exact + near:
            assert got[doc_id].text == text


def test_large_group_of_copies(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
    rows = [(i, " ".join(w if rng.random() > 0.05 else f"new{rng.randrange(99)}" for w in words)) for i in range(1500)]
    got = remove_copied_lines(spark.createDataFrame([(-1, " ".join(words)), *rows], "doc_id long, text string"))
    assert got.where("text != ''").count() <= 0.01 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (1, "")], [(3, "the same row twice"), (3, "the same row twice")]])
def test_nothing_to_remove(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, remove_copied_lines(docs).collect()), key=str) == [(*r, 0) for r in rows]

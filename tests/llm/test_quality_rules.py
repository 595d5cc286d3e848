"""The rule cascade against plain Python measures, and its independence of the rules' order."""

from __future__ import annotations

import collections
import random
import re

from crashlens.llm.quality_rules import MEASURES, RULES, apply_rules, cascade_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = collections.Counter(zip(words, words[1:], words[2:]))
    inside = {i + step for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for step in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(inside),
        sum(bool(re.search(r"[A-Za-z\x80-\U0010FFFF]", w)) for w in words),
        sum(len(re.findall("[A-Z]", w)) > 1 and not re.search(r"[a-z\x80-\U0010FFFF]", w) for w in words), sum(x[0] in "-*•" for x in lines),
    )


def made_up_texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(1)
    parts = ["ab", "AB", "é", "12", "a#b", "\n", "\n", " ", "  ", "\t", "-", "•", "* x", "one two three", "X1"]
    texts = ["".join(pick.choice(parts) + pick.choice(["", " ", "\n"]) for _ in range(pick.randint(0, 60))) for _ in range(200)]
    return [*enumerate([None, "", "\n", "\n\na\na", "a\n", "a", "a b c d " * 40_000, *texts]), (None, "a b"), (3, "a b"), (3, "a b")]


def test_measures_equal_plain_python(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, "x", True) for row in rows], "doc_id long, text string, rule string, kept boolean").repartition(3)
    got = apply_rules(docs, tuple(MEASURES)).drop("rejected_by", "kept").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter((i, *measured(text)) for i, text in rows)


def test_the_order_of_rules_never_changes_what_is_kept(spark):
    pick = random.Random(2)
    prose = lambda n: " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(n))
    rows = [(0, prose(80)), (1, prose(20)), (2, prose(80).upper()), (3, prose(80).replace(" ", " # ")), (4, f"{prose(9)}\n" * 9), (5, None), (6, "- " + "\n- ".join(prose(9) for _ in range(9)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for order in (None, list(RULES), list(RULES)[::-1]):
        assert {r.doc_id for r in apply_rules(docs, order=order).where("kept").collect()} == {0}
    assert apply_rules(docs.limit(0)).count() == 0


def test_rules_run_by_rejections_per_second():
    tried = [("symbols", 2.0, 10), ("capitals", 1.0, 10), ("few words", 1.0, 1), ("word length", 1.0, 0), ("few letters", 0.5, 0)]
    assert cascade_order(tried)[:3] == ["capitals", "symbols", "few words"]
    assert set(cascade_order(tried)) == set(RULES)

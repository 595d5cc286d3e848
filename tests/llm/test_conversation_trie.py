"""The conversation trie against a plain dictionary of all prefixes, with short stretches so that running sums cross them."""

from __future__ import annotations

import collections
import hashlib
import random

from crashlens.llm import conversation_trie as trie


def expected(rows, also) -> collections.Counter:
    turns = collections.defaultdict(list, {c: [] for c in also})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv: tuple(x[2:] for x in sorted(rows)) for conv, rows in turns.items()}
    nodes = collections.defaultdict(list)
    for conv, path in said.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in nodes if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(nodes[node]) if said[c] == node).encode()).hexdigest()
    return collections.Counter(
        (min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node], ends(node)) for node, convs in nodes.items()
    )


def run(spark, rows, also) -> collections.Counter:
    turns = trie.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, place int").drop("node", "place"))
    found = trie.conversation_trie(turns, spark.createDataFrame([(c, 1) for c in also], "conv_id long, depth int"))
    return collections.Counter(map(tuple, found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()))


def test_trie_equals_all_prefixes(spark, monkeypatch):
    # Made-up chat turns: many shared starts, one very long conversation and its copies, NULLs and repeated rows.
    monkeypatch.setattr(trie, "STRETCH", 4)
    monkeypatch.setattr(trie, "ENDS", 3)
    monkeypatch.setattr(trie, "HEAVY", 5)
    pick = random.Random(4)
    rows = [(conv, turn, "user", pick.choice(["a b", "a", "c d e"])) for conv in range(40) for turn in range(pick.randint(1, 7))]
    rows += [(conv, turn, "user" if turn % 2 else None, f"{turn} words" if turn % 3 else None) for conv in (50, 51, 52) for turn in range(60)]
    rows += [(60, None, "user", "first"), (60, None, "user", "first"), (60, 3, None, None), (None, 1, "user", "nobody's")]
    also = [3, 70, 71]
    assert run(spark, [(*r, "x", 1) for r in rows], also) == expected(rows, also)


def test_no_conversations_give_no_nodes(spark):
    assert not run(spark, [], [])

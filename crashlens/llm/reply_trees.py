"""Conversations from reply trees, in Spark SQL functions only.

Messages point to the message that they answer.  Repeated self-joins double the
distance that a message can look up the tree, so a thread of n messages takes
log2(n) joins.  They give each leaf's branch score; the best branches of a tree
are then listed message by message and written in a chat template.

The template writes a turn as ``<|im_start|>role``, a line end, the text,
``<|im_end|>`` and a line end.  Inside texts, ``<|`` gets a backslash after the
``<``, and one more if there are some already, so no text can forge a marker and
reading removes exactly what writing added.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.scratch import Scratch

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def ancestor_steps(messages: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """For k = 0, 1, ...: each message with its 2^k-th ancestor ``up`` and the ``gain`` of scores on the way."""
    parents = messages.select(F.col("message").alias("up"), F.col("score").alias("gain"))
    steps = [scratch.write(messages.select("message", F.col("parent").alias("up")).join(parents, "up").select("message", "up", "gain"), "steps")]
    rounds = math.ceil(math.log2(max(2, steps[0].count() + 1)))
    while len(steps) <= rounds:
        last = steps[-1]
        further = last.select(F.col("message").alias("up"), F.col("up").alias("next"), F.col("gain").alias("more"))
        step = scratch.write(last.join(further, "up").select("message", F.col("next").alias("up"), (F.col("gain") + F.col("more")).alias("gain")), "steps")
        if step.isEmpty():
            break
        steps.append(step)
    return steps


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every tree: ``tree``, ``leaf``, ``depth`` (0 at the root), ``message``.

    ``messages`` has ``tree``, ``message`` (unique), ``parent`` and ``score``.  A
    branch's score is the mean over its messages; NULL scores count as 0 and ties
    go to the smallest leaf.  A message whose parent is NULL or missing is a root.
    Messages that answer each other in a circle have no root and are on no branch.
    """
    scratch = Scratch(messages.sparkSession, "reply-trees")
    messages = scratch.write(messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")), "messages")
    steps = ancestor_steps(messages, scratch)
    leaves = messages.join(messages.select(F.col("parent").alias("message")), "message", "left_anti")
    # Climb from each leaf by falling powers of two: what is left at the end is its root.
    climbed = leaves.select("tree", F.col("message").alias("leaf"), F.col("message").alias("at"), F.col("score").alias("total"), F.lit(0).alias("depth"))
    for k in reversed(range(len(steps))):
        step = steps[k].select(F.col("message").alias("at"), "up", "gain")
        climbed = climbed.join(step, "at", "left").select(
            "tree", "leaf", F.coalesce("up", "at").alias("at"), (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.when(F.col("up").isNotNull(), 1 << k).otherwise(0)).alias("depth"),
        )
    rooted = climbed.join(steps[0].select(F.col("message").alias("at")), "at", "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / (F.col("depth") + 1)), "leaf")
    chosen = rooted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_tree)
    # Every round doubles a branch's listed messages, until all ancestors are there once.
    path = scratch.write(chosen.select("tree", "leaf", "depth", F.col("leaf").alias("message")), "chosen")
    for k in reversed(range(len(steps))):
        both = F.array(F.struct("message", "depth"), F.struct(F.col("up").alias("message"), (F.col("depth") - (1 << k)).alias("depth")))
        path = path.join(steps[k].select("message", "up"), "message", "left").select(
            "tree", "leaf", F.inline(F.filter(both, lambda m: m["message"].isNotNull()))
        )
    return path


def format_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One conversation per chosen branch: ``tree``, ``leaf``, ``formatted`` and ``learned``.

    ``messages`` also has ``role`` and ``text``; NULL counts as empty, and a line
    end in a role becomes a space.  ``learned`` lists the spans (``start`` from 0,
    ``length``, in code points) of assistant texts in ``formatted``: the loss mask.
    """
    path = branches(messages, per_tree)
    role = escape(F.regexp_replace(F.coalesce("role", F.lit("")), r"\n", " "))
    said = messages.select("message", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = path.join(said, "message").groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    head = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"))
    written = lambda t: F.concat(head(t), t["text"], F.lit(END + "\n"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    place = lambda seen, t: F.struct(
        (seen["at"] + F.length(written(t))).alias("at"),
        F.when(t["role"] == LEARNED_ROLE, F.concat(seen["spans"], F.array(F.struct((seen["at"] + F.length(head(t))).alias("start"), F.length(t["text"]).alias("length")))))
        .otherwise(seen["spans"]).alias("spans"),
    )
    return turns.select(
        "tree", "leaf", F.array_join(F.transform("turns", written), "").alias("formatted"), F.aggregate("turns", empty, place)["spans"].alias("learned")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, unescaped."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")
    return F.transform(blocks, lambda b: F.struct(
        unescape(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(b, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
    ))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(learned, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")

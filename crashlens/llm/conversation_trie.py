"""Prefix trie of conversations, with totals rolled up over every subtree.

A node is a sequence of turns that conversations start with; it is named by a digest
that any stretch of turns can continue.  Totals are rolled up by decomposing the
forest of parent edges.  The component of a node is all below it; its centroid is the
deepest node passed by as many conversations as the same power of two.  At most one
child of a node can be as heavy, so the way from the centroid to the top is one path.
Taking it out splits the component into lighter ones, nested no deeper than the
logarithm of the number of conversations, however long these are.  Each component's
total is added where its path leaves every enclosing one, and a running sum from
each centroid to its top completes the totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.scratch import Scratch

STRETCH = 1024  # turns or nodes that one window orders at once
HEAVY = 1000  # nodes that are broadcast, at most
ENDS = 1000  # conversation ids written into one text
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)


def running(rows: DataFrame, key: str, stretch: Column, order: list[Column], values: dict[str, tuple[Column, Callable, Callable]]) -> DataFrame:
    """Rows with running totals inside each ``key``, cut into stretches so that a long key is spread over many tasks.

    ``values`` names each total with its value, its aggregate and how two totals are joined.
    """
    cut = rows.withColumn("stretch", stretch)
    whole = cut.groupBy(key, "stretch").agg(*(total(value).alias(f"all_{name}") for name, (value, total, _) in values.items()))
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select(key, "stretch", *(total(f"all_{name}").over(earlier).alias(f"before_{name}") for name, (_, total, _) in values.items()))
    here = Window.partitionBy(key, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = cut.withColumns({name: total(value).over(here) for name, (value, total, _) in values.items()}).join(before, [key, "stretch"])
    return placed.withColumns(
        {name: F.when(F.col(f"before_{name}").isNull(), F.col(name)).otherwise(join(F.col(name), F.col(f"before_{name}"))) for name, (_, _, join) in values.items()}
    ).drop("stretch", *(f"before_{name}" for name in values))


def add(a: Column, b: Column) -> Column:
    return a + b


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of all turns, in the order of ``turn``, NULL first.

    Turns with the same number are ordered by role and text.  NULL roles and texts
    become empty; rows without a conversation id are left out.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 60)))
    return running(turns, "conv_id", stretch, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], {"place": (F.lit(1), F.sum, add)}).drop("turn")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and the last turn's ``words`` for every start of every conversation, the empty one included."""
    own = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for seed, name in enumerate(("one", "two"))]
    hashed = turns.select("conv_id", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), *own)
    sums = {f"all_{name}": (F.col(name), F.bit_xor, lambda a, b: a.bitwiseXOR(b)) for name in ("one", "two")}
    chained = running(hashed, "conv_id", F.floor(F.col("place") / STRETCH), [F.col("place")], sums)
    name = lambda a, b: F.unhex(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (a, b))))
    parent = name(*(F.col(f"all_{x}").bitwiseXOR(F.col(x)) for x in ("one", "two")))
    steps = chained.select("conv_id", F.col("place").alias("depth"), name(F.col("all_one"), F.col("all_two")).alias("node"), F.when(F.col("place") > 1, parent).otherwise(F.lit(ROOT)).alias("parent"), "words")
    starts = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().unionByName(turns.select("conv_id")).distinct()
    return steps.unionByName(starts.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words")))


def beside_nodes(rows: DataFrame, key: str, nodes: DataFrame, heavy: DataFrame) -> DataFrame:
    """Rows with the columns of the node that ``key`` names; rows of the few heavy nodes aren't shuffled."""
    frequent, others = (part.withColumnRenamed("node", key) for part in (heavy, nodes.join(F.broadcast(heavy.select("node")), "node", "left_anti")))
    known = F.broadcast(frequent)
    return rows.join(known, key).unionByName(rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(others, key))


def subtree_totals(nodes: DataFrame, steps: DataFrame, heavy: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over its subtree, itself included, by centroid paths.

    ``nodes`` has ``node``, ``depth``, ``conv_id`` (its smallest) and ``n_convs``;
    ``steps`` has the nodes that every conversation passes.
    """
    weight = F.length(F.bin("n_convs")).alias("weight")  # nodes of a path share this power of two
    passed = beside_nodes(steps.select("conv_id", "depth", "node"), "node", nodes.select("node", "n_convs"), heavy.select("node", "n_convs"))
    paths = passed.groupBy("conv_id", weight).agg(F.min_by("node", "depth").alias("top"), F.max_by("node", "depth").alias("leaves_at"))
    placed = nodes.select("node", "depth", "conv_id", weight, *values).join(paths.select("conv_id", "weight", "top"), ["conv_id", "weight"])
    components = placed.groupBy("top").agg(F.min("conv_id").alias("conv_id"), F.first("weight").alias("inner"), *(F.sum(v).alias(v) for v in values))
    around = components.join(paths.select("conv_id", "weight", "leaves_at"), "conv_id").where("weight > inner")
    hung = around.groupBy(F.col("leaves_at").alias("node")).agg(*(F.sum(v).alias(f"hung_{v}") for v in values))
    loaded = placed.join(hung, "node", "left").select("node", "top", "depth", *((F.col(v) + F.coalesce(f"hung_{v}", F.lit(0))).alias(f"own_{v}") for v in values))
    upwards = running(loaded, "top", -F.floor(F.col("depth") / STRETCH), [F.desc("depth")], {v: (F.col(f"own_{v}"), F.sum, add) for v in values})
    return upwards.select("node", *values)


def end_digests(steps: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of the comma-joined ids of conversations that end there, smallest first."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, None
        for batch in batches:
            nodes, found = [], []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    held.update(b",")
                else:
                    if node is not None:
                        nodes.append(node)
                        found.append(held.hexdigest())
                    node, held = key, hashlib.sha256()
                held.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(found, pa.string())], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [held.hexdigest()]})

    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")  # at most `ENDS`
    parts = last.groupBy("node", F.floor(F.col("conv_id") / ENDS).alias("part")).agg(ids.alias("ids"))
    return parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct start of conversations: where it hangs, who shares it, and totals over its subtree.

    ``turns`` has ``conv_id``, ``place`` (from 1, without gaps), ``role`` and
    ``text``, none of them NULL; ``conversations`` names by ``conv_id`` those that
    count even without turns.  The columns are ``node``, ``conv_id`` (the smallest
    that starts so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words that needn't be processed again where
    conversations share them) and ``ends_sha256`` (who ends there).  Repeated
    conversations share all nodes.  Without conversations there are no rows.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    steps = scratch.write(prefixes(turns, conversations), "steps")
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"), F.first("words").alias("words")
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    nodes = scratch.write(nodes.withColumns({"n_leaves": leaf, "saved_tokens": saved}), "nodes")
    # A step passes one node, so fewer than `HEAVY` nodes have over 1 / `HEAVY` of all steps.
    heavy = nodes.where(F.col("n_convs") > steps.count() / HEAVY)
    totals = subtree_totals(nodes, steps, heavy, ["n_leaves", "saved_tokens"])
    named = lambda part: part.select("node", F.col("conv_id").alias("parent_conv_id"))
    inner = beside_nodes(nodes.where("parent is not null").select("node", "parent").withColumnRenamed("node", "child"), "parent", named(nodes), named(heavy))
    parents = inner.select(F.col("child").alias("node"), "parent_conv_id")
    none = F.lit(hashlib.sha256().hexdigest())
    joined = nodes.drop("n_leaves", "saved_tokens", "parent", "words").join(parents, "node", "left").join(totals, "node").join(end_digests(steps), "node", "left")
    return joined.withColumn("ends_sha256", F.coalesce("ends_sha256", none))

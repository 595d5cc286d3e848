"""Grouping by similarity: blocks of rows that share a key, and connected components.

Rows that might be similar share a key.  Each key's rows are compared inside one
task; a key with many rows is cut into chunks, and every pair of chunks becomes a
task of its own.  A comparison never emits pairs: it returns, for each row, the
representative of the rows it is connected with, so output grows with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.scratch import Scratch

CHUNK_ROWS = 512
HOT_KEYS = 1000  # at most; any other key holds a smaller share of the rows than they do
TRIED = 0.05  # share of the rows that tells which keys are frequent
HUBS = 1000


def in_blocks(rows: DataFrame, key: str, spread: Column, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows with their ``block`` and ``chunk``; rows that are alone under their key are left out.

    A key with up to ``chunk_rows`` rows is one block.  A larger one is cut into n
    chunks by ``spread``, and each of its rows goes to the n blocks that pair its
    chunk with every chunk.  Any two rows of a key meet in a block.  Rows are sent
    to their key once, to be counted there; those of the most frequent keys are
    counted where they are, so that none of these gathers in one task.
    """
    coded = rows.withColumn("key_hash", F.xxhash64(key)).drop(key)
    most = coded.sample(TRIED, seed=1).select(F.expr(f"approx_top_k(key_hash, {HOT_KEYS}, {10 * HOT_KEYS})").alias("top")).first().top
    hot = [found.item for found in most or [] if found["count"] > TRIED * chunk_rows]
    counted = coded.where(~F.col("key_hash").isin(hot)).withColumn("rows_of_key", F.count("*").over(Window.partitionBy("key_hash")))
    if hot:
        frequent = coded.where(F.col("key_hash").isin(hot))
        counted = counted.unionByName(frequent.join(F.broadcast(frequent.groupBy("key_hash").agg(F.count("*").alias("rows_of_key"))), "key_hash"))
    chunks = F.ceil(F.col("rows_of_key") / chunk_rows).cast("int")
    chunk = F.pmod(F.xxhash64(spread, F.lit(7)), chunks).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda i: F.xxhash64("key_hash", F.least(i, "chunk"), F.greatest(i, "chunk")))
    placed = counted.where("rows_of_key > 1").withColumns({"chunks": chunks, "chunk": chunk})
    return placed.withColumn("block", F.explode(F.when(F.col("chunks") == 1, F.array("key_hash")).otherwise(blocks))).drop("key_hash", "chunks", "rows_of_key")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches, cut again so that no block is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch["block"]
        last = pc.index(blocks, blocks[batch.num_rows - 1]).as_py()
        if last or (held and held[-1]["block"][-1] != blocks[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def components_of(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row of each row's component, for links between rows 0 to n - 1."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    return label


def compare_blocks(blocks: DataFrame, links: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], node: str) -> DataFrame:
    """Links ``a``, ``b`` (binary nodes) that connect what ``links`` finds similar inside each block.

    ``links`` takes whole blocks, sorted, and returns row numbers of similar rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            root = components_of(table.num_rows, *links(table))
            moved = np.flatnonzero(root != np.arange(len(root)))
            ends = [pa.concat_arrays(table[node].chunks).take(pa.array(rows)) for rows in (moved, root[moved])]
            yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    dealt = blocks.repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(compare, "a binary, b binary").where("a != b").distinct()


def run_pairs(block: np.ndarray, chunk: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same block, a slice at a time; in a block of two chunks, only pairs across."""
    if not len(block):
        return
    starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    sizes = np.diff(np.append(starts, len(block)))
    ends = np.repeat(starts + sizes, sizes)
    mixed = np.repeat(np.maximum.reduceat(chunk, starts) != np.minimum.reduceat(chunk, starts), sizes)
    row, step = np.arange(len(block)), 1
    while len(row := row[row + step < ends[row]]):
        pair = row[~mixed[row] | (chunk[row] != chunk[row + step])]
        yield pair, pair + step
        step += 1


def with_lowest(edges: DataFrame, count: int) -> DataFrame:
    """Edges with ``low``, the smallest of ``u`` and its ``v``.

    Nodes with over 1 / ``HUBS`` of all edges are looked up by broadcast, so that
    their edges stay where they are; there are fewer than ``HUBS`` of them.
    """
    lowest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"), F.count("*").alias("degree"))
    hub = F.col("degree") > count / HUBS
    hubs, others = F.broadcast(lowest.where(hub).drop("degree")), lowest.where(~hub).drop("degree")
    return edges.join(hubs, "u").unionByName(edges.join(hubs.select("u"), "u", "left_anti").join(others, "u"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (``a``, ``b``).

    Each round points all neighbours of a node at the smallest of them, first the
    larger ones, then the smaller ones; a few rounds turn every component into a
    star.
    """
    edges = scratch.write(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    count = edges.count()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = scratch.write(with_lowest(both, 2 * count).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "large")
        # `large` points downwards only; now join each node's targets to the smallest.
        small = with_lowest(large, large.count()).select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        new = scratch.write(small.select("e.*").where("u != v").distinct(), "links")
        found = new.count()
        done = found == count and new.join(edges, ["u", "v"], "left_anti").isEmpty()
        scratch.drop(edges, large)
        edges, count = new, found
        if done:
            stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

"""Earlier crashes whose speed ran most alike around the impact, by dynamic time warping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from crashlens.functions.series import valid, within
from crashlens.operators.plan_utils import materialize
from crashlens.schema import KEY

AROUND_MS = (-30_000, 10_000)
NEIGHBOURS = 5
OTHER_KEY = ["other_vin", "other_date"]
ROUNDING = 0.01  # distances are compared after rounding
# Only the amount of work depends on these.
BLOCK_SAMPLES, LEAST_BLOCKS = 200_000, 8
TRIED = 24
EDGES = 64
OWN_AT_ONCE = 256
PAIRS_AT_ONCE = 256


def speed_courses(merged: DataFrame) -> DataFrame:
    """Each crash's valid speeds around the impact in time order."""
    samples = merged.where(within(AROUND_MS) & valid("vehspd"))
    return samples.groupBy(*KEY, "t0").agg(F.sort_array(F.collect_list(F.struct("ts", "vehspd"))).getField("vehspd").alias("speeds"))


def _columns(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lists as columns of one array, filled up with zeros, and their lengths."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((lengths.max(), len(lengths)))
    out[np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = lists.flatten().to_numpy(zero_copy_only=False)
    return out, lengths


def warped_distance(a: np.ndarray, a_length: np.ndarray, b: np.ndarray, b_length: np.ndarray) -> np.ndarray:
    """Least sum of differences between the paired samples of each two courses, for many pairs side by side.

    Step ``k`` finds the sums up to all sample pairs whose numbers add up to ``k``.
    """
    out = np.empty(a.shape[1])
    before_last, last, now = np.full((3, len(a) + 1, a.shape[1]), np.inf)
    before_last[0] = 0.0
    work = np.empty((2, *a.shape))
    backwards, ends = b[::-1], a_length + b_length - 2
    first_end = ends.min()
    for k in range(ends.max() + 1):
        low, high = max(0, k - len(b) + 1), min(len(a) - 1, k) + 1
        shift = len(b) - 1 - k
        cost, least = work[:, : high - low]
        np.subtract(a[low:high], backwards[low + shift : high + shift], out=cost)
        np.minimum(last[low:high], last[low + 1 : high + 1], out=least)
        np.minimum(least, before_last[low:high], out=least)
        np.add(np.abs(cost, out=cost), least, out=now[low + 1 : high + 1])
        if k >= first_end:
            ended = np.flatnonzero(ends == k)
            out[ended] = now[a_length[ended], ended]
        before_last[0] = np.inf
        before_last, last, now = last, now, before_last
    return out


def rounded_distances(own: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distances of the courses ``left`` of ``own`` from those ``right`` of ``other``, rounded to 2 decimals."""
    out = np.empty(len(left))
    by_length = np.lexsort((other[1][right], own[1][left]))
    for start in range(0, len(left), PAIRS_AT_ONCE):
        pairs = by_length[start : start + PAIRS_AT_ONCE]
        sides = []
        for (samples, lengths), rows in ((own, left[pairs]), (other, right[pairs])):
            sides += [samples[: lengths[rows].max()].take(rows, axis=1), lengths[rows]]
        out[pairs] = warped_distance(*sides)
    # The small addend makes up for halves that sums of decimals miss by a hair.
    return np.floor(out * 100 + 0.500001) / 100


def neighbours_in_order(t0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each row with the ``TRIED`` or more closest rows, before and after it, that have a smaller ``t0``."""
    waiting, found = np.arange(len(t0)), np.zeros(len(t0), np.int64)
    left, right = [waiting[:0]], [waiting[:0]]
    for step in range(1, len(t0)):
        for other in (waiting - step, waiting + step):
            earlier = (other >= 0) & (other < len(t0)) & (t0[np.clip(other, 0, len(t0) - 1)] < t0[waiting])
            left.append(waiting[earlier])
            right.append(other[earlier])
            found[waiting[earlier]] += 1
        waiting = waiting[found[waiting] < TRIED]
        if not len(waiting):
            break
    return np.concatenate(left), np.concatenate(right)


def with_bounds(courses: DataFrame) -> DataFrame:
    """Courses with ``most``, a distance within which each has its ``NEIGHBOURS`` nearest; infinite if too few are at hand.

    It is the distance of earlier crashes with a like average speed among the rows at hand.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            speeds, lengths = _columns(batch["speeds"])
            order = np.argsort(speeds.sum(axis=0) / lengths, kind="stable")
            left, right = (order[rows] for rows in neighbours_in_order(batch["t0"].to_numpy()[order]))
            distances = rounded_distances((speeds, lengths), (speeds, lengths), left, right)
            by_distance = np.lexsort((distances, left))
            left, distances = left[by_distance], distances[by_distance]
            last = np.searchsorted(left, np.arange(batch.num_rows)) + NEIGHBOURS - 1
            enough = last < np.searchsorted(left, np.arange(batch.num_rows), side="right")
            most = np.full(batch.num_rows, np.inf)
            most[enough] = distances[last[enough]] + ROUNDING
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(most)], names=[*batch.schema.names, "most"])

    return courses.mapInArrow(bound, T.StructType([*courses.schema, T.StructField("most", T.DoubleType())]))


class Courses:
    """The distinct courses among some crashes; ``code`` tells which one each crash has."""

    def __init__(self, speeds: pa.ChunkedArray):
        lists = speeds.combine_chunks()
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        seen: dict[bytes, int] = {}
        self.code = np.array([seen.setdefault(course.tobytes(), len(seen)) for course in np.split(lists.flatten().to_numpy(zero_copy_only=False), ends[:-1])])
        self.samples, self.lengths = _columns(lists.take(pa.array(np.unique(self.code, return_index=True)[1])))
        self.unused = np.arange(len(self.samples))[:, None] >= self.lengths
        self.low, self.high = np.where(self.unused, np.inf, self.samples).min(axis=0), np.where(self.unused, -np.inf, self.samples).max(axis=0)
        self.first, self.last = self.samples[0], self.samples[self.lengths - 1, np.arange(len(self.lengths))]

    def above(self, limits: np.ndarray, sign: int) -> tuple[np.ndarray, np.ndarray]:
        """How far each course's samples together exceed ``limits``, at least: a table, and its column for each limit.

        With ``sign`` -1 it is how far they fall below.
        """
        ordered = np.unique(sign * limits)
        edges = ordered[np.unique(np.linspace(0, len(ordered) - 1, EDGES).astype(np.int64))]
        samples = np.where(self.unused, -np.inf, sign * self.samples)
        return np.stack([np.maximum(samples - edge, 0).sum(axis=0) for edge in edges], axis=1), np.searchsorted(edges, sign * limits)


def near_courses(own: Courses, other: Courses, most: np.ndarray, latest: np.ndarray, earliest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of courses at most ``most`` apart, where ``other`` has a crash before the ``latest`` of ``own``, and their distances.

    Samples above all those of the other course, or below them, are at least that far
    from whatever they are paired with, and so are both ends together.  Only pairs
    within these bounds are measured.
    """
    own_above, own_below = own.above(other.high, 1), own.above(other.low, -1)
    other_above, other_below = other.above(own.high, 1), other.above(own.low, -1)
    several = own.lengths[:, None] > 1
    found = []
    for start in range(0, len(most), OWN_AT_ONCE):
        rows = slice(start, start + OWN_AT_ONCE)
        limit = most[rows, None]
        possible = (earliest < latest[rows, None]) & (own_above[0][rows][:, own_above[1]] + own_below[0][rows][:, own_below[1]] <= limit)
        possible &= (other_above[0][:, other_above[1][rows]] + other_below[0][:, other_below[1][rows]]).T <= limit
        last = np.where(several[rows] | (other.lengths > 1), np.abs(own.last[rows, None] - other.last), 0.0)
        left, right = np.nonzero(possible & (np.abs(own.first[rows, None] - other.first) + last <= limit))
        left += start
        distances = rounded_distances((own.samples, own.lengths), (other.samples, other.lengths), left, right)
        near = distances <= most[left]
        found.append((left[near], right[near], distances[near]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def nearest_earlier(crashes: pa.Table, others: pa.Table) -> pa.Table:
    """For each crash its ``NEIGHBOURS`` nearest earlier ones among ``others`` that are at most ``most`` apart."""
    picked = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if crashes.num_rows and others.num_rows:
        own, other = Courses(crashes["speeds"]), Courses(others["other_speeds"])
        own_t0, other_t0 = crashes["t0"].to_numpy(), others["other_t0"].to_numpy()
        most, latest = np.full(len(own.lengths), -np.inf), np.full(len(own.lengths), own_t0.min())
        earliest = np.full(len(other.lengths), other_t0.max())
        np.maximum.at(most, own.code, crashes["most"].to_numpy())
        np.maximum.at(latest, own.code, own_t0)
        np.minimum.at(earliest, other.code, other_t0)
        left, right, distances = near_courses(own, other, most, latest, earliest)

        place = np.empty(others.num_rows, np.int64)
        place[pc.sort_indices(others, [(k, "ascending") for k in OTHER_KEY]).to_numpy()] = np.arange(others.num_rows)
        members, sizes = np.argsort(other.code, kind="stable"), np.bincount(other.code)
        firsts = np.cumsum(sizes) - sizes
        pairs = np.bincount(left, minlength=len(most))
        for start in range(0, crashes.num_rows, OWN_AT_ONCE):
            rows = np.arange(start, min(start + OWN_AT_ONCE, crashes.num_rows))
            code = own.code[rows]
            pair, row = _ranges((np.cumsum(pairs) - pairs)[code], pairs[code]), np.repeat(rows, pairs[code])
            size = sizes[right[pair]]
            member, row, distance = members[_ranges(firsts[right[pair]], size)], np.repeat(row, size), np.repeat(distances[pair], size)
            earlier = other_t0[member] < own_t0[row]
            member, row, distance = member[earlier], row[earlier], distance[earlier]
            order = np.lexsort((place[member], distance, row))
            order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < NEIGHBOURS]
            picked.append((row[order], member[order], distance[order]))
    row, member, distance = (np.concatenate(parts) for parts in zip(*picked))
    ends = [*(crashes[k].take(pa.array(row)) for k in KEY), *(others[k].take(pa.array(member)) for k in OTHER_KEY)]
    return pa.table([*ends, pa.array(distance)], names=[*KEY, *OTHER_KEY, "distance"])


def similar_crashes(merged: DataFrame) -> DataFrame:
    """For each crash the ``NEIGHBOURS`` earlier ones with the least distance, ranked; ties go to the smaller vehicle id and date.

    Crashes are dealt into blocks by top speed.  The distances to a few earlier
    crashes of the same block bound how far the nearest ones can be, and each crash is
    then compared with the blocks whose top speeds are within that bound.  Two blocks
    meet in one task, which measures only what simpler bounds leave; none of the
    nearest is lost.
    """
    courses = materialize(speed_courses(merged).withColumn("high", F.array_max("speeds")), "speed_courses")
    samples = courses.agg(F.sum(F.size("speeds"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-samples // BLOCK_SAMPLES))
    dealt = courses.repartitionByRange(blocks, "high", *KEY).withColumn("block", F.spark_partition_id())
    dealt = materialize(with_bounds(dealt), "bounded_courses")

    # One row per block.
    met = F.broadcast(dealt.groupBy(F.col("block").alias("other_block")).agg(F.min("high").alias("least"), F.max("high").alias("greatest"), F.min("t0").alias("since")))
    within_reach = (F.col("least") - F.col("high") <= F.col("most")) & (F.col("high") - F.col("greatest") <= F.col("most")) & (F.col("since") < F.col("t0"))
    own = dealt.join(met, within_reach).select("block", "other_block", *KEY, "t0", "speeds", "most")
    as_other = dealt.select(*[F.col(c).alias(name) for c, name in zip(["block", *KEY, "t0", "speeds"], ["other_block", *OTHER_KEY, "other_t0", "other_speeds"])])
    others = as_other.join(met.select(F.col("other_block").alias("block")))
    meeting = ["block", "other_block"]
    own, others = (side.repartition(blocks * blocks, *meeting).groupBy(*meeting) for side in (own, others))
    found = own.cogroup(others).applyInArrow(nearest_earlier, "vin string, crash_date int, other_vin string, other_date int, distance double")
    nearest = Window.partitionBy(*KEY).orderBy("distance", *OTHER_KEY)
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= NEIGHBOURS).select(*KEY, "rank", *OTHER_KEY, "distance")

"""Column builders for event-anchored time series.

They work on merged frames (one row per vehicle-day and timestamp) that carry
``ts`` (epoch ms) and ``dt = ts - t0`` (ms from the first impact), and are
meant to be used inside one ``groupBy(vin, crash_date).agg(...)`` so that
every diagnostic of an episode is computed in a single pass over its frames.

Ordered look-backs ("latest valid sample", "second-latest", "last n") collect
only the frames of a short, time-bounded range (at most one sample per
millisecond, in practice one per second), so the collected arrays stay small
whatever the size of the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from crashlens.config import DEFAULT_CONFIG, Range
from crashlens.schema import SIGNAL_TYPES

FRACTIONAL = (T.DoubleType, T.FloatType)


def is_fractional(name: str) -> bool:
    return isinstance(SIGNAL_TYPES.get(name), FRACTIONAL)


def is_numeric(name: str) -> bool:
    return isinstance(SIGNAL_TYPES.get(name), T.NumericType)


def within(rng: Range, dt: str = "dt") -> Column:
    """Frame lies in the inclusive ``dt`` range."""
    return F.col(dt).between(rng[0], rng[1])


def present(c: Column, fractional: bool) -> Column:
    """Not NULL and, for floating columns, not NaN."""
    cond = c.isNotNull()
    return cond & ~F.isnan(c) if fractional else cond


def valid_value(c: Column, numeric: bool, fractional: bool, sentinel: float = DEFAULT_CONFIG.sentinel) -> Column:
    """A usable reading: not NULL, not NaN and, for numbers, not the sentinel."""
    cond = present(c, fractional)
    return cond & (c != F.lit(sentinel)) if numeric else cond


def valid(name: str, sentinel: float = DEFAULT_CONFIG.sentinel) -> Column:
    return valid_value(F.col(name), is_numeric(name), is_fractional(name), sentinel)


def last_valid(name: str, rng: Range, sentinel: float = DEFAULT_CONFIG.sentinel) -> Column:
    """Value of the latest frame in range whose ``name`` is valid, else NULL."""
    return F.max_by(F.col(name), F.when(within(rng) & valid(name, sentinel), F.col("ts")))


def first_in_range(name: str, rng: Range) -> Column:
    """Value on the earliest frame in range, NULL when that frame has none."""
    return F.min_by(F.col(name), F.when(within(rng), F.col("ts")))


def at_anchor(name: str) -> Column:
    """Value on the impact frame itself (``dt = 0``), unfiltered."""
    return F.max(F.when(F.col("dt") == 0, F.col(name)))


def frames_desc(rng: Range, names: list[str]) -> Column:
    """Frames in range as ``struct(ts, names...)``, latest first."""
    return F.sort_array(F.collect_list(F.when(within(rng), F.struct("ts", *names))), asc=False)


def frames_asc(rng: Range, names: list[str]) -> Column:
    """Frames in range as ``struct(ts, names...)``, earliest first."""
    return F.sort_array(F.collect_list(F.when(within(rng), F.struct("ts", *names))), asc=True)


def valid_values(frames: Column, name: str, sentinel: float = DEFAULT_CONFIG.sentinel) -> Column:
    """Values of ``name`` from a collected frame array, keeping valid ones in order."""
    numeric, fractional = is_numeric(name), is_fractional(name)
    kept = F.filter(frames, lambda e: valid_value(e[name], numeric, fractional, sentinel))
    return F.transform(kept, lambda e: e[name])


def signed_peak(values: Column, n: int) -> Column:
    """Of the first ``n`` values, the largest if its magnitude is at least the smallest's, else the smallest."""
    head = F.slice(values, 1, n)
    hi, lo = F.array_max(head), F.array_min(head)
    return F.when(F.abs(hi) >= F.abs(lo), hi).otherwise(lo)


def nth_or_only(values: Column, position: int) -> Column:
    """Element at 0-based ``position``; the first one when the array is shorter."""
    return F.coalesce(F.get(values, position), F.get(values, 0))

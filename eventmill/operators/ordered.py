"""Window functions for skewed keys with too many rows for one task.

A window partitioned by key sorts all rows of a key in one task. This module samples rows as range
*boundaries* that split each key's ordered rows into *slices*. The number of boundaries per key is
proportional to its row count: most keys get none, and a hot key gets many, even if all its rows
fall within one minute. Windows run within each slice, and one partial aggregate per slice carries
state across the boundaries.

The results match those of a regular window, regardless of where the boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.frames import prevent_filter_pushdown
from eventmill.functions.amounts import add_amounts
from eventmill.sizes import is_small, shuffle_partitions

_SLICE = "_slice"
_BOUNDARIES_PER_TASK = 8
# Boundaries and partial aggregates are broadcast, so their number is capped.
_MAX_BOUNDARIES = 2**16 - 1


class Scan(NamedTuple):
    """A window function evaluated in three phases.

    ``summarize`` computes a slice's partial aggregate, given each row's sort key. ``carry`` derives
    each slice's carry-in value from the partial aggregates of its key. ``finish`` combines that
    value (null for a key without boundaries) with the window result within the slice.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the preceding rows."""

    def last_non_null(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(_preceding_frame(window))

    return Scan(
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=last_non_null,
        finish=lambda carry_in, window: F.coalesce(
            last_non_null(value, window), carry_in
        ),
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the next row's ``value``, which must be non-null; the last row gets null."""
    return Scan(
        summarize=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda partial_agg, window: F.lead(partial_agg).over(window),
        finish=lambda carry_in, window: F.coalesce(
            F.lead(value).over(window), carry_in
        ),
    )


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum non-null value in the preceding rows."""
    return _build_running_scan(F.min, value, F.least, _preceding_frame)


def running_count(value: Column) -> Scan:
    """Build a scan for the cumulative sum of integers, including the current row."""
    return _build_running_scan(
        F.sum,
        value,
        lambda carry_in, local: F.coalesce(carry_in + local, local),
        _cumulative_frame,
    )


def running_amount(amount: Column) -> Scan:
    """Build a scan for the sum of amounts through the current row, treating nulls as 0."""
    return _build_running_scan(F.sum, amount, add_amounts, _cumulative_frame)


def total_count(value: Column) -> Scan:
    """Build a scan for the sum of integers over all rows of the key."""
    return Scan(
        summarize=lambda sort_key: F.sum(value),
        carry=lambda partial_agg, window: F.sum(partial_agg).over(
            _unbounded_frame(window)
        ),
        finish=lambda carry_in, window: F.coalesce(
            carry_in, F.sum(value).over(_unbounded_frame(window))
        ),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    The sort key must be unique within each key. Call ``cut`` once, then ``scan`` as often as
    needed; consecutive scans share one shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, which should be narrow, and assign each a slice index.

        A small input needs no slicing and is returned unchanged.
        """
        if is_small(rows):
            return rows
        n_boundaries = min(
            _BOUNDARIES_PER_TASK * shuffle_partitions(rows.sparkSession),
            _MAX_BOUNDARIES,
        )
        # Pack the keys into a struct to make the join null-safe.
        keyed = materialize(rows).withColumn("_key", F.struct(*self.keys))
        sliced = keyed.join(
            F.broadcast(self._draw_cuts(keyed, n_boundaries)), "_key", "left"
        )
        sliced = sliced.withColumns({"_is_cut": F.isnotnull("_cuts"), _SLICE: F.lit(0)})
        # Binary search for the number of boundaries at or before the row.
        for step in [2**bit for bit in reversed(range(n_boundaries.bit_length()))]:
            candidate = F.col(_SLICE) + step
            can_advance = F.get("_cuts", candidate - 1) <= F.struct(*self.order)
            sliced = sliced.withColumn(
                _SLICE, F.when(can_advance, candidate).otherwise(F.col(_SLICE))
            )
        return prevent_filter_pushdown(sliced.drop("_cuts"), _SLICE)

    def scan(self, sliced: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan to the output of ``cut``, which may have been filtered since."""
        if _SLICE not in sliced.columns:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return sliced.withColumns(
                {
                    name: scan.finish(F.lit(None), key_window)
                    for name, scan in scans.items()
                }
            )
        # Partitioning by ``_is_cut`` lets a later scan's filter on it push down through the window.
        slice_window = Window.partitionBy("_key", "_is_cut", _SLICE).orderBy(
            *self.order
        )
        carry_window = Window.partitionBy("_key").orderBy(_SLICE)
        sort_key = F.struct(*self.order)
        carry_scans = {f"_held_{name}": scan for name, scan in scans.items()}
        carry_values = (
            sliced.filter("_is_cut")
            .groupBy("_key", _SLICE)
            .agg(
                *[
                    scan.summarize(sort_key).alias(name)
                    for name, scan in carry_scans.items()
                ]
            )
            .withColumns(
                {
                    name: scan.carry(F.col(name), carry_window)
                    for name, scan in carry_scans.items()
                }
            )
        )
        results = {
            name: scan.finish(F.col(f"_held_{name}"), slice_window)
            for name, scan in scans.items()
        }
        with_carry = sliced.join(F.broadcast(carry_values), ["_key", _SLICE], "left")
        return with_carry.withColumns(results).drop(*carry_scans)

    def apply(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Run ``cut`` and ``scan``, returning the input columns plus one column per scan."""
        return self.scan(self.cut(rows), **scans).select(*rows.columns, *scans)

    def _draw_cuts(self, keyed: DataFrame, n_boundaries: int) -> DataFrame:
        """Sample up to ``n_boundaries`` sort keys in total, collected into a sorted array per key.

        Sampling is hash-based so that reruns are deterministic.
        """
        unit_hash = F.xxhash64(*self.keys, *self.order) / 2.0**64 + 0.5
        return (
            keyed.filter(unit_hash * keyed.count() < n_boundaries)
            .orderBy(unit_hash, *self.keys, *self.order)
            .limit(n_boundaries)
            .groupBy("_key")
            .agg(F.sort_array(F.collect_list(F.struct(*self.order))).alias("_cuts"))
        )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _build_running_scan(
    aggregate: Callable[[Column], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
    frame: Callable[[WindowSpec], WindowSpec],
) -> Scan:
    return Scan(
        summarize=lambda sort_key: aggregate(value),
        carry=lambda partial_agg, window: aggregate(partial_agg).over(
            _preceding_frame(window)
        ),
        finish=lambda carry_in, window: combine(
            carry_in, aggregate(value).over(frame(window))
        ),
    )

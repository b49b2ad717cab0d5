"""Skew-aware window functions that avoid processing a hot key in a single task.

``lag``, ``lead`` and running totals send all rows of a key to the same task. Here a hot key is
range-partitioned into slices by sort order. The window runs within each slice, and one summary row
per slice carries over the contribution of the other slices. Every other key is a single slice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from cupel.functions.columns import quote_identifiers
from cupel.functions.hashing import key_hash, per_key
from cupel.operators.skew import RangeBoundaries, sample_sorted_rows


@dataclass(frozen=True)
class Look:
    """A window function over preceding or following rows that can be evaluated in slices.

    ``along`` evaluates it over an ordered window of rows or slice summaries. ``summarize``
    aggregates a slice, given the value and each row's sort key. ``combine`` merges the result from a
    row's own slice with the result from the other slices.
    """

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column) -> Look:
    """Build a window function for the last non-null value in the preceding rows."""
    return Look(
        value,
        along=lambda v, window: last(v, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        combine=coalesce,
    )


def following(value: Column) -> Look:
    """Build a window function for the next row's value. Wrap nullable values in a struct."""
    return Look(
        value,
        along=lambda v, window: lead(v).over(window),
        summarize=min_by,
        combine=coalesce,
    )


def max_before(value: Column) -> Look:
    """Build a window function for the maximum of the preceding values, or null if there are none."""
    return Look(
        value,
        along=lambda v, window: F.max(v).over(_preceding_frame(window)),
        summarize=lambda v, _: F.max(v),
        combine=greatest,
    )


def sum_before(value: Column) -> Look:
    """Build a window function for the sum of the preceding values, or null if there are none."""
    return Look(
        value,
        along=lambda v, window: F.sum(v).over(_preceding_frame(window)),
        summarize=lambda v, _: F.sum(v),
        combine=lambda local, carry: coalesce(local + carry, local, carry),
    )


class Timeline:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    ``like`` is sampled once, on construction, to detect hot keys. It may be the input to ``walk`` or
    any cheaper DataFrame with the same key and sort columns, such as the input of an aggregation.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = keys
        self._order = quote_identifiers(order_by)
        sort_keys = like.select(key_hash(keys).alias("_key_hash"), *self._order)
        sample = (
            sample_sorted_rows(sort_keys)
            .select("_key_hash", RangeBoundaries.encode(struct("*")))
            .collect()
        )
        key_counts = Counter(key for key, _ in sample)
        self._hot = [key for key, count in key_counts.items() if count > 1]
        self._cuts = RangeBoundaries(
            (point for key, point in sample if key_counts[key] > 1), sort_keys.schema
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so that an aggregation and ``walk`` share a shuffle."""
        return df if self._hot else df.repartition(*quote_identifiers(self._keys))

    def walk(self, df: DataFrame, **window_fns: Look) -> DataFrame:
        """Add one column for each named window function."""
        if not self._hot:
            window = per_key(self._keys).orderBy(*self._order)
            return df.withColumns(
                {n: fn.along(fn.value, window) for n, fn in window_fns.items()}
            )

        is_hot = expr(f"_key_hash IN ({', '.join(f'{key}L' for key in self._hot)})")
        keyed = df.withColumn("_key_hash", key_hash(self._keys)).withColumn(
            "_position", when(is_hot, struct("_key_hash", *self._order))
        )
        sliced = self._cuts.count_passed(keyed, "_position", "_slice").drop("_position")
        slice_key = struct(
            struct(*quote_identifiers(self._keys)).alias("key"), "_slice"
        )
        carryovers = self._carries(sliced.filter(is_hot), slice_key, window_fns)

        slice_window = per_key([*self._keys, "_slice"]).orderBy(*self._order)
        result_cols = {
            name: fn.combine(fn.along(fn.value, slice_window), col("_carried")[name])
            for name, fn in window_fns.items()
        }
        join_condition = when(is_hot, slice_key) == col("_to")
        joined = sliced.join(broadcast(carryovers), join_condition, "left")
        return joined.withColumns(result_cols).drop(
            "_key_hash", "_slice", "_to", "_carried"
        )

    def _carries(
        self, hot_df: DataFrame, slice_key: Column, window_fns: dict[str, Look]
    ) -> DataFrame:
        """Compute each hot slice's carryover from other slices: at most two rows per sampled row."""
        sort_key = struct(*self._order)
        summaries = hot_df.groupBy(slice_key.alias("_to")).agg(
            *[
                fn.summarize(fn.value, sort_key).alias(name)
                for name, fn in window_fns.items()
            ]
        )
        key_window = Window.partitionBy("_to.key").orderBy("_to._slice")
        carry_cols = [
            fn.along(col(name), key_window).alias(name)
            for name, fn in window_fns.items()
        ]
        return summaries.select("_to", struct(*carry_cols).alias("_carried"))

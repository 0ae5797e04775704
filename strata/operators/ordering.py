"""Skew-resistant window functions over the ordered rows of each key.

``Window.partitionBy(key)`` sends all rows of a key to one task, and adaptive query execution cannot
split it. ``order_by_key`` produces the same results without that bottleneck:

1. Keys that fit in one task use regular windows, which share a single shuffle.
2. The rows of hot keys are range-partitioned into consecutive *slices*, and their windows run per
   key and slice.
3. Each slice is aggregated to one summary row (its last value, its sum, ...). A window over these
   few rows computes the value each slice carries over from the others.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.columns import quote_identifier, quote_identifiers, without
from strata.functions.rows import row_fingerprint
from strata.operators.keyed import null_safe_join
from strata.operators.skew import SkewProfile, measure_skew
from strata.session import materialize

# The slice ID of a hot key's row, and the row's sort position within that slice.
_SLICE = "_slice"
_POSITION_IN_SLICE = "_place_in_slice"
# Leading sort column. Sorting is fast only when the 8-byte sort prefixes differ, and string keys often share a prefix.
_KEY_HASH = "_key_hash"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyWindow:
    """A window function and the logic to combine its partial results across slices.

    Attributes:
        within: the window function over the rows of a key or of one slice.
        summary: the aggregate that summarizes a slice.
        across: computes a slice's carry-over value from the slice summaries of its key.
        combine: computes a row's result from its slice-local value and the carry-over value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column, WindowSpec], Column]


def lag_value(value: Column) -> KeyWindow:
    """Build a window function that returns ``value`` from the key's previous row."""
    return KeyWindow(
        within=lambda window: F.lag(value).over(window),
        summary=lambda: F.max_by(value, _POSITION_IN_SLICE),
        across=lambda slice_last, window: F.lag(slice_last).over(window),
        combine=lambda local, carry, window: F.when(
            F.lag(F.lit(True)).over(window), local
        ).otherwise(carry),
    )


def lead_value(value: Column) -> KeyWindow:
    """Build a window function that returns ``value`` from the key's next row."""
    return KeyWindow(
        within=lambda window: F.lead(value).over(window),
        summary=lambda: F.min_by(value, _POSITION_IN_SLICE),
        across=lambda slice_first, window: F.lead(slice_first).over(window),
        combine=lambda local, carry, window: F.when(
            F.lead(F.lit(True)).over(window), local
        ).otherwise(carry),
    )


def last_non_null(value: Column) -> KeyWindow:
    """Build a window function that forward-fills the last non-null ``value`` within each key."""
    return KeyWindow(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda: F.max_by(
            value, F.when(value.isNotNull(), F.col(_POSITION_IN_SLICE))
        ),
        across=lambda slice_last, window: F.last(slice_last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=lambda local, carry, _: F.coalesce(local, carry),
    )


def running_sum(value: Column) -> KeyWindow:
    """Build a window function for the running sum of ``value`` per key. ``value`` must not be null."""
    return KeyWindow(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda: F.sum(value),
        across=lambda slice_sum, window: F.sum(slice_sum).over(
            _preceding_frame(window)
        ),
        combine=lambda local, carry, _: local + F.coalesce(carry, F.lit(0)),
    )


def running_count() -> KeyWindow:
    """Build a window function for the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> KeyWindow:
    """Build a window function for the running maximum of ``value`` per key, ignoring nulls."""
    return KeyWindow(
        within=lambda window: F.max(value).over(_running_frame(window)),
        summary=lambda: F.max(value),
        across=lambda slice_max, window: F.max(slice_max).over(
            _preceding_frame(window)
        ),
        combine=lambda local, carry, _: F.greatest(local, carry),
    )


def key_max(value: Column) -> KeyWindow:
    """Build a window function for the maximum of ``value`` over all rows of a key, ignoring nulls."""
    return KeyWindow(
        within=lambda window: F.max(value).over(_unbounded_frame(window)),
        summary=lambda: F.max(value),
        across=lambda slice_max, window: F.max(slice_max).over(
            _unbounded_frame(window)
        ),
        combine=lambda local, carry, _: F.greatest(local, carry),
    )


def next_time_after_run(next_time_column: str) -> Column:
    """Return an aggregate for the time of the row after a run of consecutive rows, or null if none follows."""
    return F.when(
        F.count(quote_identifier(next_time_column)) == F.count("*"),
        F.max(quote_identifier(next_time_column)),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Chained operations share a single shuffle.

    Attributes:
        whole: the rows of the keys that fit in one task.
        sliced: the rows of the hot keys, if there are any.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    def annotate(self, **windows: KeyWindow) -> "OrderedRows":
        """Add one column per window function."""
        key_window = Window.partitionBy(
            _KEY_HASH, *quote_identifiers(self.keys)
        ).orderBy(*quote_identifiers(self.order))
        unsliced_df = self.whole.withColumns(
            {name: window.within(key_window) for name, window in windows.items()}
        )
        sliced_df = (
            None
            if self.sliced is None
            else _annotate_slices(self.sliced, self.keys, windows)
        )
        return replace(self, whole=unsliced_df, sliced=sliced_df)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter rows by ``condition``. Subsequent windows see only the remaining rows."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the added columns, as one DataFrame."""
        unsliced_df = self.whole.drop(_KEY_HASH)
        return (
            unsliced_df
            if self.sliced is None
            else unsliced_df.unionByName(self.sliced.drop(_SLICE, _POSITION_IN_SLICE))
        )


def order_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    collapse: Transform = lambda df: df,
    skew: SkewProfile | None = None,
) -> OrderedRows:
    """Order each key's rows by ``order_by``, ascending. Key matching is null-safe, and nulls sort first.

    Args:
        collapse: an aggregation within keys, such as ``DataFrame.distinct``, to apply first. It shares the
            windows' shuffle, except for hot keys, whose duplicates are combined before any shuffle.
        skew: a precomputed skew profile, if there is a cheaper way to find hot keys than sampling ``df``.
    """
    skew = skew or measure_skew(df, keys)
    order_by = without(order_by, keys)
    unsliced_df, hot_df = skew.split(df)
    unsliced_df = collapse(
        unsliced_df.repartition(*quote_identifiers(keys))
    ).withColumn(_KEY_HASH, row_fingerprint(keys))
    sliced_df = (
        None
        if hot_df is None
        else _slice(collapse(hot_df), [*keys, *order_by], skew.slices)
    )
    return OrderedRows(keys, order_by, unsliced_df, sliced_df)


def _slice(df: DataFrame, order_by: Sequence[str], num_slices: int) -> DataFrame:
    """Range-partition the rows into consecutive slices of roughly equal size."""
    # The input partition ID is the last range column, so that even exact duplicates are spread across slices.
    sliced_df = (
        df.withColumn(_SLICE, F.spark_partition_id())
        .repartitionByRange(num_slices, *quote_identifiers(order_by), _SLICE)
        .sortWithinPartitions(*quote_identifiers(order_by))
        .withColumns(
            {
                _SLICE: F.spark_partition_id(),
                _POSITION_IN_SLICE: F.monotonically_increasing_id(),
            }
        )
    )
    # Every job resamples the range bounds, so materialize the slices to keep them stable.
    return materialize(sliced_df, "slices")


def _annotate_slices(
    df: DataFrame, keys: Sequence[str], windows: dict[str, KeyWindow]
) -> DataFrame:
    """Evaluate the windows within each slice and combine the results with the carry-over from other slices."""
    slice_keys = [*keys, _SLICE]
    summaries_df = df.groupBy(*quote_identifiers(slice_keys)).agg(
        *[w.summary().alias(name) for name, w in windows.items()]
    )
    summary_window = Window.partitionBy(*quote_identifiers(keys)).orderBy(_SLICE)
    carry_struct = F.struct(
        *[
            w.across(F.col(name), summary_window).alias(name)
            for name, w in windows.items()
        ]
    )
    # Safe to broadcast: there are at most (hot keys + slices) summaries, and ``measure_skew`` caps both.
    carry_df = F.broadcast(
        summaries_df.select(
            *quote_identifiers(slice_keys), carry_struct.alias("_inherited")
        )
    )

    slice_window = Window.partitionBy(*quote_identifiers(slice_keys)).orderBy(
        _POSITION_IN_SLICE
    )
    results = {
        name: w.combine(
            w.within(slice_window), F.col(f"_inherited.{name}"), slice_window
        )
        for name, w in windows.items()
    }
    return (
        null_safe_join(df, carry_df, slice_keys, "left")
        .withColumns(results)
        .drop("_inherited")
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

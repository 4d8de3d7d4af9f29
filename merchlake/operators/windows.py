"""Skew-aware window functions for groups that may be too large for one task.

A hot key's rows are range-partitioned into slices (see `merchlake.operators.skew`). The window is evaluated
per slice, then combined with the other slices' partial aggregates (one row per slice). Without hot
keys this falls back to a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    rank,
    row_number,
    struct,
)

from merchlake.functions.numbers import or_zero
from merchlake.operators.skew import HotKeys, find_hot_keys
from merchlake.sources.scratch import materialize

START = Window.unboundedPreceding
END = Window.unboundedFollowing

WHOLE_TABLE_SLICE_ROWS = 400


class WindowMeasure(NamedTuple):
    """A window function decomposed into four steps so it can be evaluated per slice."""

    in_slice: Callable[[WindowSpec], Column]
    summary: Column
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        in_slice=lambda window: F.sum(value).over(window.rowsBetween(START, 0)),
        summary=F.sum(value),
        from_other_slices=lambda summary_col, window: F.sum(summary_col).over(
            window.rowsBetween(START, -1)
        ),
        combine=lambda local_sum, offset: local_sum + or_zero(offset),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of a value over the entire group."""
    return _group_aggregate(F.sum, value)


def group_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum of a value over the entire group."""
    return _group_aggregate(F.max, value)


def _group_aggregate(
    agg_fn: Callable[[Column | str], Column], value: Column
) -> WindowMeasure:
    return WindowMeasure(
        in_slice=lambda window: agg_fn(value).over(window.rowsBetween(START, END)),
        summary=agg_fn(value),
        from_other_slices=lambda summary_col, window: agg_fn(summary_col).over(
            window.rowsBetween(START, END)
        ),
        combine=lambda slice_agg, group_agg: coalesce(group_agg, slice_agg),
    )


def previous_row(order_cols: Sequence[str], *columns: str) -> WindowMeasure:
    """Return a measure that lags ``order_cols`` and ``columns`` by one row, as a struct (null for the first row)."""
    row_struct = struct(*order_cols, *columns)
    return WindowMeasure(
        in_slice=lambda window: lag(row_struct).over(window),
        summary=F.max(row_struct),
        from_other_slices=lambda summary_col, window: lag(summary_col).over(window),
        combine=coalesce,
    )


def with_group_windows(
    df: DataFrame,
    hot_keys: HotKeys,
    measures: Mapping[str, WindowMeasure],
    *,
    within: Sequence[str] = (),
    then_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a column per measure, partitioning by ``hot_keys.key`` and ordering by ``hot_keys.along`` and ``then_by``.

    ``within`` lists additional partition columns. They must have low cardinality for each hot key (e.g. dates).
    """
    group_cols = [hot_keys.key, *within]

    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*hot_keys.along, *then_by)
        return input_df.withColumns(
            {name: measure.in_slice(window) for name, measure in measures.items()}
        )

    if not hot_keys.values:
        return apply_window(df, *group_cols)

    sliced_df = df.withColumn("_slice", hot_keys.slice_number())
    cross_slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
    join_key = struct(*group_cols, "_slice").alias("_place")
    cross_slice_aggs = struct(
        *(
            measure.from_other_slices(name, cross_slice_window).alias(name)
            for name, measure in measures.items()
        )
    )
    # One row per hot-key slice (and day), so the broadcast size is bounded by MAX_SLICES, not by data volume.
    cross_slice_df = (
        sliced_df.filter(hot_keys.is_hot())
        .groupBy(*group_cols, "_slice")
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .select(join_key, cross_slice_aggs.alias("_carried"))
    )
    combined_cols = {
        name: measure.combine(col(name), col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        apply_window(sliced_df, *group_cols, "_slice")
        .select("*", join_key)
        .join(broadcast(cross_slice_df), "_place", "left")
        .withColumns(combined_cols)
        .drop("_slice", "_place", "_carried")
    )


def with_global_windows(
    df: DataFrame,
    order_cols: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    min_slice_rows: int = WHOLE_TABLE_SLICE_ROWS,
) -> DataFrame:
    """Add a column per measure, treating a materialized DataFrame as one ordered group split into slices."""
    single_group_df = df.withColumn("_everything", lit(0))
    hot_keys = find_hot_keys(single_group_df, "_everything", order_cols, min_slice_rows)
    return with_group_windows(single_group_df, hot_keys, measures).drop("_everything")


def distinct_for_join(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, reusing the shuffle and sort required by a join on ``join_keys``. Keys must not be skewed."""
    window = Window.partitionBy(*join_keys).orderBy(
        *(column for column in df.columns if column not in join_keys)
    )
    is_first_occurrence = row_number().over(window) == rank().over(window)
    return df.withColumn("_first", is_first_occurrence).filter("_first").drop("_first")


def with_rank(
    df: DataFrame,
    rank_col: str,
    key: str,
    order_col: str,
    tiebreakers: Sequence[str],
    scratch_dir: str,
) -> DataFrame:
    """Add the SQL ``RANK`` by ``order_col`` within ``key`` to a materialized DataFrame. Neither column may be null.

    Only distinct values are ranked, so a tie of any size costs one row. ``tiebreakers`` distinguish tied rows
    in the join back and do not affect the rank.
    """
    counts_df = materialize(
        df.groupBy(key, order_col).agg(count("*").alias("_tied")), scratch_dir
    )
    cumulative_df = with_group_windows(
        counts_df,
        find_hot_keys(counts_df, key, [order_col]),
        {"_so_far": running_sum(col("_tied"))},
    )
    ranks_df = cumulative_df.select(
        key, order_col, expr("_so_far - _tied + 1").alias(rank_col)
    )
    return (
        find_hot_keys(df, order_col)
        .renamed(order_col, tiebreakers)
        .join(df, ranks_df, also_on=[key])
    )

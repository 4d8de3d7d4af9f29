"""Audit filter interactions by counting the rows removed at each step of every possible filter order.

Spark aggregates the corpus to one count per group and failure mask, with map-side partial aggregation. Each group's
masks form a decision diagram, which is permuted through all orders by swapping adjacent levels. The all-pass path of
each order gives its per-step counts, so the documents are scanned once regardless of the number of orders.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, count_if, struct
from pyspark.sql.pandas.types import from_arrow_schema

from merchlake.llm.decision_diagram import DecisionDiagram, permutation_swaps

# Eight filters have 40,320 permutations, and the output has one row per step of each.
MAX_FILTERS = 8

STEP_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        "filter_order": pa.string(),
        "step": pa.int32(),
        "filter": pa.string(),
        "kept": pa.int64(),
        "losses": pa.list_(pa.int64()),
    }
)


def audit_filters(
    df: DataFrame,
    filter_cols: Sequence[str],
    group_col: str,
    label_cols: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Return one row per ``group_col`` value (``part``), ``filter_order`` and 1-based ``step``, with its ``filter``.

    ``filter_cols`` are boolean columns that are true where a row fails; ``separator`` joins their names into
    ``filter_order``. ``kept`` counts the rows remaining after the step and ``removed`` those it dropped. ``redundant``
    counts rows that fail the filter but were dropped earlier, and ``unique_fails`` those that fail only this filter.
    For each boolean column in ``label_cols``, ``<label>_lost`` counts the removed rows with that label. ``shapley``
    sums the filter's removals over all orders; dividing by the number of orders gives its Shapley value.

    Zero counts are included. Null filter and label values are treated as false, and nulls in ``group_col`` form their
    own group. Duplicate rows are counted separately, other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= len(set(filter_cols)) == len(filter_cols) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} different filters, not {list(filter_cols)}"
        )
    mask = sum(
        _is_set(name).cast("int") * (1 << bit) for bit, name in enumerate(filter_cols)
    )
    counts = array(count("*"), *(count_if(_is_set(label)) for label in label_cols))
    steps_df = (
        df.groupBy(col(group_col).cast("string").alias("part"), mask.alias("mask"))
        .agg(counts.alias("counts"))
        .groupBy("part")
        .agg(collect_list(struct("mask", "counts")).alias("masks"))
        .mapInArrow(
            partial(_evaluate_filter_orders, list(filter_cols), separator),
            from_arrow_schema(STEP_SCHEMA),
        )
        .withColumn("removed", col("losses")[0])
    )
    # A filter removes all of its failing rows when it runs first (max), and only its unique failures when last (min).
    filter_window = Window.partitionBy("part", "filter")
    return steps_df.select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        (F.max("removed").over(filter_window) - col("removed")).alias("redundant"),
        F.min("removed").over(filter_window).alias("unique_fails"),
        *(
            col("losses")[index].alias(f"{label}_lost")
            for index, label in enumerate(label_cols, 1)
        ),
        F.sum("removed").over(filter_window).alias("shapley"),
        "filter",
    )


def _is_set(flag_col: str) -> Column:
    return col(flag_col).eqNullSafe(True)


def _evaluate_filter_orders(
    names: list[str], separator: str, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_steps(group_key: str | None, diagram: DecisionDiagram) -> Iterator[tuple]:
        order = [names[variable] for variable in diagram.order]
        for step, (kept_counts, removed_counts) in enumerate(diagram.all_pass_path()):
            yield group_key, separator.join(order), step + 1, order[step], kept_counts[
                0
            ], removed_counts

    swaps = permutation_swaps(len(names))
    for row in (row for batch in parts for row in batch.to_pylist()):
        diagram = DecisionDiagram(
            {entry["mask"]: tuple(entry["counts"]) for entry in row["masks"]},
            len(names),
        )
        step_rows = list(iter_steps(row["part"], diagram))
        for level in swaps:
            diagram.swap(level)
            step_rows += iter_steps(row["part"], diagram)
        yield pa.RecordBatch.from_struct_array(
            pa.array(step_rows, pa.struct(STEP_SCHEMA))
        )

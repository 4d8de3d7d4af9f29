"""Compute all column statistics for a schema document in a single table scan.

Rows are counted per column and value in one shuffle, partitioned by value. All statistics are derived from
these counts, so pattern matching and JSON parsing run once per distinct value rather than once per row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField

from merchlake.operators.frames import union_by_name
from merchlake.plans.catalog.columns import (
    as_text,
    identifier,
    is_single_valued,
    is_string,
    literal,
)
from merchlake.plans.catalog.types import (
    LIST_SAMPLE,
    TYPE_CHECK_COLUMNS,
    first_value_sql,
    value_tests,
    with_type_and_sample,
)
from merchlake.plans.catalog.values import (
    MAX_APPROX_DISTINCT,
    MAX_CODES,
    extract_json_keys,
    may_hold_codes,
)


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column (with a null ``json_key``), plus one per top-level JSON key in its values.

    Column rows contain ``position``, ``column_name``, ``row_cnt``, ``value_cnt``, an exact ``distinct_cnt`` (null for
    arrays and maps), ``max_length``, ``inferred_type``, ``sample_value`` and ``few_values`` (all distinct values, if the
    cardinality is low enough for an enum). In JSON key rows, ``row_cnt`` is the number of rows containing the key.
    """
    slot_types = list(
        dict.fromkeys([StringType(), *map(_get_value_count_type, df.schema)])
    )
    slots = [
        StructField(f"slot{index}", data_type)
        for index, data_type in enumerate(slot_types)
    ]

    def lookup_by_position(values: Sequence[object]) -> str:
        return f"element_at(array({', '.join(map(str, values))}), position)"

    slot_index_sql = lookup_by_position(
        [slot_types.index(_get_value_count_type(column)) + 1 for column in df.schema]
    )
    type_checks = zip(TYPE_CHECK_COLUMNS, zip(*map(value_tests, slots)))
    string_value_sql = f"coalesce({', '.join(map(as_text, slots))})"
    is_enum_candidate = f"is_value AND json_key IS NULL AND {lookup_by_position([may_hold_codes(c) for c in df.schema])}"
    agg_exprs = {
        "column_name": lookup_by_position([literal(name) for name in df.columns]),
        "single_valued": lookup_by_position(
            [is_single_valued(column) for column in df.schema]
        ),
        "row_cnt": "sum(row_cnt)",
        "value_cnt": "sum(if(is_value, row_cnt, 0))",
        "distinct_cnt": "count_if(is_value)",
        "max_length": f"if({lookup_by_position([is_string(column) for column in df.schema])}, max(length(slot0)), NULL)",
        "sample": f"coalesce({', '.join(first_value_sql(slot, 'row_key') for slot in slots)})",
        "sketch": f"approx_top_k({string_value_sql}, {MAX_CODES}, {MAX_APPROX_DISTINCT}) FILTER (WHERE {is_enum_candidate})",
        **{
            name: f"element_at(array({', '.join(slot_checks)}), {slot_index_sql})"
            for name, slot_checks in type_checks
        },
    }
    json_keys = array_prepend(
        coalesce(extract_json_keys(col("slot0")), array()), lit(None).cast("string")
    )
    stats_df = (
        _compute_value_counts(df, slots)
        .withColumn(
            "is_value", expr(" OR ".join(f"{slot.name} IS NOT NULL" for slot in slots))
        )
        .withColumn("json_key", explode(json_keys))
        .groupBy("position", "json_key")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
    )
    exact_stats = {
        "few_values": _exact_sketch_items(),
        "distinct_cnt": when(col("single_valued"), col("distinct_cnt")),
    }
    return with_type_and_sample(stats_df.withColumns(exact_stats).drop("sketch"))


def _get_value_count_type(column: StructField) -> DataType:
    return column.dataType if is_single_valued(column) else StringType()


def _compute_value_counts(df: DataFrame, slots: Sequence[StructField]) -> DataFrame:
    """Return ``row_cnt`` and ``row_key`` (the minimum of the first column) per ``position`` and value, including null.

    Each value is unpivoted into the slot column for its data type, which minimizes string casts. Arrays and maps
    are replaced with a single placeholder value.
    """
    # An all-null row sets the type of the string slot even if the table has no string columns.
    stack_args = ["int(NULL)", "string(NULL)", *["NULL"] * (len(slots) - 1)]
    for position, column in enumerate(df.schema, 1):
        quoted_name = identifier(column.name)
        value_sql = (
            quoted_name
            if is_single_valued(column)
            else f"nvl2({quoted_name}, {literal(LIST_SAMPLE)}, NULL)"
        )
        stack_args += [
            str(position),
            *(
                value_sql if slot.dataType == _get_value_count_type(column) else "NULL"
                for slot in slots
            ),
        ]
    group_cols = ["position", *(slot.name for slot in slots)]
    counts_df = (
        df.selectExpr(
            identifier(df.columns[0]),
            f"stack({len(df.columns) + 1}, {', '.join(stack_args)})",
        )
        .toDF("row_key", *group_cols)
        .filter("position IS NOT NULL")
        .groupBy(*group_cols)
        .agg(count("*").alias("row_cnt"), F.min("row_key").alias("row_key"))
    )
    all_positions_df = df.sparkSession.range(len(df.columns), numPartitions=1)
    return union_by_name(
        [
            counts_df,
            all_positions_df.selectExpr("int(id + 1) AS position", "0L AS row_cnt"),
        ]
    )


def _exact_sketch_items() -> Column:
    """Return the top-k sketch's items if they cover every distinct value, else null. The sketch is exact until it overflows."""
    total_count = aggregate(
        "sketch", lit(0).cast("long"), lambda acc, item: acc + item["count"]
    )
    return when(total_count == col("distinct_cnt"), col("sketch.item"))

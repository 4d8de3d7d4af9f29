"""Column value profiling: cardinality estimation, enum detection and JSON key discovery."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lower,
    when,
)
from pyspark.sql.types import StructField

from merchlake.functions.json_text import top_level_keys
from merchlake.functions.numbers import DECIMAL_PATTERN
from merchlake.functions.sketches import SKETCH_PRECISION, sketch_merge_salt
from merchlake.operators.frames import union_by_name
from merchlake.plans.catalog.columns import (
    COLUMN_KEYS,
    Tables,
    as_text,
    unpivot_columns,
    identifier,
    is_single_valued,
    is_string,
    is_timestamp,
    select_matching_columns,
    aggregate_per_column,
    read_tables,
)
from merchlake.sources.schemas import REPLICA_TABLES
from merchlake.sources.tables import Source

# An enum has at most FEW_CODES values, or MAX_CODES if its name suggests an enum. Date and time columns are excluded.
FEW_CODES, MAX_CODES = 8, 15
MAX_APPROX_DISTINCT = 2 * MAX_CODES
MAX_ENUM_VALUE_LENGTH = 80
MAX_NUMERIC_SPAN = 100
ENUM_NAME_PATTERN = r"status|type|state|kind|method|reason|grade|level|role|gender|country|currency|lang"
NON_ENUM_NAME_PATTERN = r"_at|_date|createdat|updatedat|deletedat"


def _estimate_cardinality(
    tables: Tables, build_value_sql: Callable[[StructField], str]
) -> DataFrame:
    """Compute ``value_cnt`` and ``approx_distinct`` for a SQL expression over each column."""

    def build_sketch_exprs(_: str, column: StructField) -> dict[str, str]:
        value_sql = build_value_sql(column)
        hash_sql = f"nvl2({value_sql}, xxhash64({value_sql}), NULL)"
        return {
            "seen": f"count({value_sql})",
            "sketch": f"hll_sketch_agg({hash_sql}, {SKETCH_PRECISION})",
        }

    # Append an all-null row so an empty table's columns still appear in the result. It does not affect the counts.
    padded_dfs = {
        name: union_by_name([df, df.sparkSession.range(1).drop("id")])
        for name, df in tables.items()
    }
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        aggregate_per_column(padded_dfs, build_sketch_exprs, sketch_merge_salt())
        .groupBy(*COLUMN_KEYS)
        .agg(
            F.sum("seen").alias("value_cnt"),
            least(estimate, F.sum("seen")).alias("approx_distinct"),
        )
    )


def approx_column_cardinality(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = REPLICA_TABLES
) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, accurate to about 1%.

    Runs in one pass and shuffles only one HyperLogLog sketch per column and task. Array columns are excluded.
    """
    table_dfs = select_matching_columns(
        read_tables(spark, source, tables), is_single_valued
    )
    return _estimate_cardinality(table_dfs, lambda column: identifier(column.name))


def may_hold_codes(column: StructField) -> bool:
    """Return whether the column's name and type make it an enum candidate."""
    return is_single_valued(column) and not re.search(
        NON_ENUM_NAME_PATTERN, column.name.lower()
    )


def filter_enum_values(value_counts_df: DataFrame) -> DataFrame:
    """Keep the rows (`COLUMN_KEYS`, ``value``, ``row_cnt``) of enum columns. Expects only low-cardinality columns."""
    column_window = Window.partitionBy(*COLUMN_KEYS)
    # Numbers that overflow a decimal are compared as doubles.
    decimal_value, double_value = (
        col("value").try_cast(data_type) for data_type in ("decimal(38,18)", "double")
    )
    decimal_span, double_span = (
        F.max(value).over(column_window) - F.min(value).over(column_window)
        for value in (decimal_value, double_value)
    )
    span = when(
        every(decimal_value.isNotNull()).over(column_window), decimal_span
    ).otherwise(double_span)
    max_cardinality = when(
        lower("column_name").rlike(ENUM_NAME_PATTERN), MAX_CODES
    ).otherwise(FEW_CODES)
    is_enum = (
        count("*").over(column_window).between(2, max_cardinality)
        & (F.max(length("value")).over(column_window) <= MAX_ENUM_VALUE_LENGTH)
        & (
            ~every(col("value").rlike(DECIMAL_PATTERN)).over(column_window)
            | (span <= MAX_NUMERIC_SPAN)
        )
    )
    return (
        value_counts_df.withColumn("is_code_list", is_enum)
        .filter("is_code_list")
        .drop("is_code_list")
    )


def column_enum_detection(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = REPLICA_TABLES
) -> DataFrame:
    """Detect enum columns and return the row count for each of their values.

    A sketch first excludes high-cardinality columns, so ids and free text are never shuffled. The estimate is
    nearly exact at low cardinality and the threshold has a wide margin. The remaining columns are counted exactly.
    """

    def build_value_sql(column: StructField) -> str:
        return as_text(column) if is_timestamp(column) else identifier(column.name)

    table_dfs = read_tables(spark, source, tables)
    estimates_df = _estimate_cardinality(
        select_matching_columns(table_dfs, may_hold_codes), build_value_sql
    )
    enum_candidates = set(
        map(
            tuple,
            estimates_df.filter(col("approx_distinct") <= MAX_APPROX_DISTINCT)
            .select(*COLUMN_KEYS)
            .collect(),
        )
    )
    values_df = unpivot_columns(
        table_dfs, lambda table, column: (table, column.name) in enum_candidates
    )
    return filter_enum_values(
        values_df.groupBy(*COLUMN_KEYS, "value").agg(count("*").alias("row_cnt"))
    )


def extract_json_keys(text: Column) -> Column:
    """Return the top-level keys of a JSON string, or null if it is not JSON."""
    return when(_looks_like_json(text), top_level_keys(text))


def _looks_like_json(text: Column) -> Column:
    return text.contains("{") & text.rlike(r"^\s*[{\[]")


def json_key_discovery(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = REPLICA_TABLES
) -> DataFrame:
    """Return the top-level JSON keys in every string column, with the row count for each key.

    For a JSON array, only the first element is inspected. Malformed or truncated JSON yields no keys.
    """
    return (
        unpivot_columns(
            read_tables(spark, source, tables), lambda _, column: is_string(column)
        )
        .filter(_looks_like_json(col("value")))
        .select(*COLUMN_KEYS, explode(top_level_keys(col("value"))).alias("json_key"))
        .groupBy(*COLUMN_KEYS, "json_key")
        .agg(count("*").alias("row_cnt"))
    )

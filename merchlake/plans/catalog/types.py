"""Infer a type and select a sample value for each column, in one pass per table and without shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, lower, substring, when
from pyspark.sql.types import IntegralType, NumericType, StructField

from merchlake.functions.numbers import DECIMAL_PATTERN
from merchlake.plans.catalog.columns import (
    COLUMN_KEYS,
    as_text,
    identifier,
    is_single_valued,
    is_timestamp,
    literal,
    aggregate_per_column,
    read_tables,
)
from merchlake.sources.schemas import REPLICA_TABLES
from merchlake.sources.tables import Source

# Type inference heuristics, matched against the lowercased column name.
ID_NAME_PATTERN = r"^id$|_id$"
TIME_NAME_PATTERN = (
    r"_at|_date|date_|time|_dt|started|ended|created|updated|deleted|expired|activated"
)
JSON_NAME_PATTERN = (
    r"snapshot|options?$|data$|info$|detail$|meta|address|images?$|categories?|slots|banners?"
    r"|i18n|profile|ogimage|condition|discount"
)

BOOLEAN_LITERALS = "'TRUE', 'FALSE', '1', '0', 'YES', 'NO'"

JSON_TYPE = "VARCHAR (JSON)"
SAMPLE_LENGTH, LIST_SAMPLE = 60, "[...]"

TYPE_CHECK_COLUMNS = ("all_numeric", "all_whole", "all_boolean")


def first_value_sql(column: StructField, sort_key: str) -> str:
    """Build SQL for the column's first non-null value, ordered by ``sort_key``, as a string."""
    value_sql = identifier(column.name)
    return as_text(
        column, f"min_by({value_sql}, nvl2({value_sql}, {identifier(sort_key)}, NULL))"
    )


def with_type_and_sample(stats_df: DataFrame) -> DataFrame:
    """Replace ``sample`` and `TYPE_CHECK_COLUMNS` with ``inferred_type`` and a truncated ``sample_value``.

    ``stats_df`` must also contain ``column_name``, ``single_valued`` and ``value_cnt``.
    """
    sample = when(col("single_valued"), col("sample")).otherwise(LIST_SAMPLE)
    truncated = concat(substring(sample, 1, SAMPLE_LENGTH - 3), lit("..."))
    display_value = (
        when(sample.isNull(), "NULL")
        .when(length(sample) > SAMPLE_LENGTH, truncated)
        .otherwise(sample)
    )
    return stats_df.withColumns(
        {"inferred_type": _infer_type(), "sample_value": display_value}
    ).drop("sample", *TYPE_CHECK_COLUMNS)


def value_tests(column: StructField) -> tuple[str, str, str]:
    """Build SQL checks for whether all values, as strings, are numeric, integral (if numeric) and boolean literals.

    A check is a constant when the stored type determines its result. A string is only matched against a regex
    if its first character could start a number.
    """
    value_sql = identifier(column.name)
    text_sql = as_text(column)
    if isinstance(column.dataType, IntegralType):
        return "true", "true", "false"
    if isinstance(column.dataType, NumericType):
        return "true", f"every({value_sql} = round({value_sql}))", "false"
    if is_timestamp(column) or not is_single_valued(column):
        return "false", "false", "false"
    has_numeric_prefix = f"{text_sql} >= '+' AND {text_sql} < ':'"
    return (
        f"every({has_numeric_prefix} AND {text_sql} RLIKE {literal(DECIMAL_PATTERN)})",
        f"NOT any({has_numeric_prefix} AND contains({text_sql}, '.') AND {text_sql} RLIKE '[.]0*[1-9]')",
        f"every(octet_length({text_sql}) <= 5 AND upper({text_sql}) IN ({BOOLEAN_LITERALS}))",
    )


def _infer_type() -> Column:
    """Infer the column type. An array is labelled JSON if a string starting with a bracket would be."""
    array_type = when(_infer_type_from_text() == JSON_TYPE, "ARRAY (JSON)").otherwise(
        "ARRAY"
    )
    return when(col("single_valued"), _infer_type_from_text()).otherwise(array_type)


def _infer_type_from_text() -> Column:
    name = lower("column_name")
    sample = col("sample")
    is_numeric = col("all_numeric")
    return (
        when(col("value_cnt") == 0, "VARCHAR")
        .when(
            name.rlike(ID_NAME_PATTERN), when(is_numeric, "BIGINT").otherwise("VARCHAR")
        )
        .when(
            name.rlike(TIME_NAME_PATTERN)
            & sample.rlike(r"(?s)^\d{4}-\d{2}-\d{2}.*[T:]"),
            "TIMESTAMP",
        )
        .when(name.rlike(TIME_NAME_PATTERN), "VARCHAR")
        .when(name.rlike(JSON_NAME_PATTERN) & sample.rlike(r"^[{\[]"), JSON_TYPE)
        .when(is_numeric, when(col("all_whole"), "BIGINT").otherwise("DOUBLE"))
        .when(col("all_boolean"), "BOOLEAN")
        .when(sample.rlike(r"^\d{4}-\d{2}-\d{2}T"), "TIMESTAMP")
        .otherwise("VARCHAR")
    )


def column_type_inference(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = REPLICA_TABLES
) -> DataFrame:
    """Infer each column's type from its name and values, regardless of its stored type, and include a sample.

    Name heuristics (ids, timestamps, JSON) take precedence over checks on all values. The sample is the non-null
    value with the smallest key. Array columns are excluded.
    """
    table_dfs = read_tables(spark, source, tables)

    def build_stats_exprs(table: str, column: StructField) -> dict[str, object]:
        return {
            "single_valued": is_single_valued(column),
            "value_cnt": f"count({identifier(column.name)})",
            "sample": (
                first_value_sql(column, table_dfs[table].columns[0])
                if is_single_valued(column)
                else "string(NULL)"
            ),
            **dict(zip(TYPE_CHECK_COLUMNS, value_tests(column))),
        }

    inferred_df = with_type_and_sample(
        aggregate_per_column(table_dfs, build_stats_exprs)
    )
    return inferred_df.filter("single_valued").select(
        *COLUMN_KEYS, "inferred_type", "sample_value"
    )

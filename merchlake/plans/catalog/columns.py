"""Schema-agnostic column helpers.

Expressions that span every column are built as SQL strings: with hundreds of columns, building them through
the Column API takes longer than running them on a small table.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from merchlake.operators.frames import union_by_name
from merchlake.sources.tables import Source, read_table

COLUMN_KEYS = ["table_name", "column_name"]

Tables = Mapping[str, DataFrame]


def read_tables(
    spark: SparkSession, source: Source, table_names: Iterable[str]
) -> Tables:
    """Read the given tables into DataFrames keyed by table name."""
    return {name: read_table(spark, source, name) for name in table_names}


def select_matching_columns(
    tables: Tables, predicate: Callable[[StructField], bool]
) -> Tables:
    """Select the columns matching ``predicate`` from each table."""
    return {
        name: df.select(
            *(identifier(column.name) for column in df.schema if predicate(column))
        )
        for name, df in tables.items()
    }


def is_single_valued(column: StructField) -> bool:
    """Return whether the column is neither an array nor a map."""
    return not isinstance(column.dataType, ArrayType | MapType)


def is_string(column: StructField) -> bool:
    """Return whether the column has a string type."""
    return isinstance(column.dataType, StringType)


def is_timestamp(column: StructField) -> bool:
    """Return whether the column has a timestamp type."""
    return isinstance(column.dataType, TimestampType | TimestampNTZType)


def identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_text(column: StructField, value: str | None = None) -> str:
    """Return SQL that casts the column, or a ``value`` of its type, to string. Timestamps are truncated to seconds."""
    cast_sql = f"string({value or identifier(column.name)})"
    return f"substring_index({cast_sql}, '.', 1)" if is_timestamp(column) else cast_sql


def aggregate_per_column(
    tables: Tables,
    get_agg_exprs: Callable[[str, StructField], Mapping[str, object]],
    *group_cols: Column,
) -> DataFrame:
    """Compute each column's named SQL aggregates in a single pass, returning one row per table, column and group."""

    def build_column_struct(table_name: str, column: StructField) -> str:
        field_exprs = {
            "column_name": literal(column.name),
            **get_agg_exprs(table_name, column),
        }
        return (
            "struct("
            + ", ".join(f"{sql} AS {name}" for name, sql in field_exprs.items())
            + ")"
        )

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        structs_sql = ", ".join(
            build_column_struct(name, column) for column in df.schema
        )
        aggregated_df = df.groupBy(*group_cols).agg(
            expr(f"array({structs_sql}) AS columns")
        )
        return aggregated_df.selectExpr(
            f"{literal(name)} AS table_name", "inline(columns)"
        )

    return union_by_name(aggregate_table(name, df) for name, df in tables.items())


def unpivot_columns(
    tables: Tables, predicate: Callable[[str, StructField], bool]
) -> DataFrame:
    """Unpivot the columns matching ``predicate`` to ``table_name``, ``column_name`` and a string ``value``, dropping nulls."""

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        pairs = [
            f"{literal(column.name)}, {as_text(column)}"
            for column in df.schema
            if predicate(name, column)
        ]
        if not pairs:
            return df.limit(0).selectExpr(
                "'' AS table_name", "'' AS column_name", "'' AS value"
            )
        stack_sql = f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_name, value)"
        return df.selectExpr(f"{literal(name)} AS table_name", stack_sql)

    return union_by_name(unpivot_table(name, df) for name, df in tables.items()).filter(
        "value IS NOT NULL"
    )

"""Exploratory queries for any table: latest rows, daily value counts and flattened JSON fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from merchlake.functions.json_text import parse_object, scalar_to_string
from merchlake.periods import ALL_DAYS, Period
from merchlake.sources.schemas import LOAD_DAY_FORMATS
from merchlake.sources.tables import Source, read_table


def _get_load_day_column(df: DataFrame, table: str) -> str:
    for column in LOAD_DAY_FORMATS:
        if column in df.columns:
            return column
    raise ValueError(
        f"{table} is not loaded by day: it has none of {', '.join(LOAD_DAY_FORMATS)}"
    )


def latest_rows(
    spark: SparkSession, source: Source, *, table: str = "orders_ro", count: int = 100
) -> DataFrame:
    """Preview a table by returning the ``count`` rows with the highest keys from its latest load day."""
    df = read_table(spark, source, table)
    load_day_col = _get_load_day_column(df, table)
    # Filter on the latest day as a literal to enable partition pruning on tables partitioned by load day.
    latest_day = df.agg(F.max(load_day_col)).first()[0]
    return (
        df.filter(col(load_day_col) == latest_day)
        .orderBy(desc(df.columns[0]))
        .limit(count)
    )


def daily_code_counts(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "orders_ro",
    column: str = "status",
    load_days: Period = ALL_DAYS,
) -> DataFrame:
    """Count rows per load day and value of ``column``, to spot codes that appear, disappear or spike."""
    df = read_table(spark, source, table)
    load_day_col = _get_load_day_column(df, table)
    return (
        df.filter(load_days.has_day_text(load_day_col, LOAD_DAY_FORMATS[load_day_col]))
        .groupBy(
            col(load_day_col).alias("load_day"),
            col(column).cast("string").alias("code"),
        )
        .agg(F.count("*").alias("row_cnt"))
    )


def json_field_values(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "delivery_item_ro",
    column: str = "item_info",
) -> DataFrame:
    """Explode a JSON column into one row per top-level field, without requiring a schema.

    ``value`` is null for JSON nulls, objects and arrays. Malformed JSON produces no rows.
    """
    df = read_table(spark, source, table)
    fields = explode(parse_object(column, "map<string, variant>")).alias(
        "json_key", "field"
    )
    exploded_df = df.select(col(df.columns[0]).alias("row_key"), fields)
    return exploded_df.select(
        "row_key", "json_key", scalar_to_string(col("field")).alias("value")
    )

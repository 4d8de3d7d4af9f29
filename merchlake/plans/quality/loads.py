"""Monitoring for the replication of daily-loaded tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct, count_if, lit

from merchlake.functions.days import business_day, parse_iso_date, load_day, utc_day
from merchlake.functions.text import null_to_empty
from merchlake.operators.frames import union_by_name
from merchlake.operators.steps import run_all
from merchlake.periods import ALL_DAYS, Period
from merchlake.sources.output import Output
from merchlake.sources.schemas import LOAD_DAY_FORMATS
from merchlake.sources.tables import Source, read_table

PREVIEW_ROWS = 100


class ReplicationSpec(NamedTuple):
    """A table's load day column, expressions for its actual and expected load days, and its status column."""

    column: str
    loaded_on: Callable[[], Column]
    due_on: Callable[[], Column]
    state: str


SHOP_REPLICATION = ReplicationSpec(
    "log_date", load_day, lambda: utc_day("created_at"), "status"
)
STOCK_LOG_REPLICATION = ReplicationSpec(
    "dt", lambda: parse_iso_date(col("dt")), lambda: business_day("updated_at"), "type"
)

DAILY_TABLES = {
    "payment_ro": SHOP_REPLICATION,
    "orders_ro": SHOP_REPLICATION,
    "order_line_ro": SHOP_REPLICATION,
    "claim_line_ro": SHOP_REPLICATION,
    "delivery_item_ro": SHOP_REPLICATION,
    "stock_usage_ro": STOCK_LOG_REPLICATION,
}


def load_day_row_counts(
    spark: SparkSession, source: Source, *, load_days: Period = ALL_DAYS
) -> DataFrame:
    """Count rows, distinct ids and late arrivals per table and load day. Unparseable load days are grouped as null."""

    def read_arrivals(table: str, spec: ReplicationSpec) -> DataFrame:
        return (
            read_table(spark, source, table)
            .filter(load_days.has_day_text(spec.column, LOAD_DAY_FORMATS[spec.column]))
            .withColumn("load_day", spec.loaded_on())
            .withColumn("is_late", col("load_day") > spec.due_on())
            .select(lit(table).alias("table_name"), "load_day", "id", "is_late")
        )

    return (
        union_by_name(
            read_arrivals(table, spec) for table, spec in DAILY_TABLES.items()
        )
        .groupBy("table_name", "load_day")
        .agg(
            count("*").alias("row_cnt"),
            countDistinct("id").alias("id_cnt"),
            count_if("is_late").alias("late_cnt"),
        )
    )


def latest_load_status_counts(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Write each daily table partitioned by load day, and count its latest load's rows by status or event type.

    The latest partition is identified from the directory names and is the only one read. A preview of it is also
    written. The output uses the lake layout, so jobs that filter on a period benefit from partition pruning.
    """
    output = Output(spark, out)

    def write_and_read_latest(table: str) -> DataFrame:
        partition_col = DAILY_TABLES[table].column
        status_col = DAILY_TABLES[table].state
        partitioned = output.write(
            f"{table}.parquet",
            read_table(spark, source, table),
            partition_by=partition_col,
        )
        latest_day = max(
            output.partitions(f"{table}.parquet", partition_col), default=""
        )
        latest_load = partitioned.filter(null_to_empty(partition_col) == latest_day)
        output.write(f"{table}_preview", latest_load.orderBy("id").limit(PREVIEW_ROWS))
        return latest_load.select(lit(table), lit(latest_day), status_col).toDF(
            "table_name", "load_day", "value"
        )

    latest_rows = union_by_name(
        run_all(spark, write_and_read_latest, DAILY_TABLES).values()
    )
    return latest_rows.groupBy("table_name", "load_day", "value").agg(
        count("*").alias("row_cnt")
    )

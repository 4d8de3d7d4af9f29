"""Daily backlog history of outgoing orders, reconstructed from each order's open and close dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    struct,
    when,
)

from merchlake.functions.days import business_day
from merchlake.functions.numbers import total
from merchlake.operators.frames import union_by_name
from merchlake.plans.fulfilment.warehouse import read_outgoing_items
from merchlake.sources.scratch import materialize
from merchlake.sources.tables import Source

OPEN = ("WAIT", "HOLD")
CLOSED = ("COMPLETED", "CANCELED")


def _build_order_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ``orders`` and ``units`` by warehouse, ``status``, and ``opened`` and ``closed`` dates."""
    first_item = F.min(
        struct("id", "warehouse_id", "status", "created_at", "updated_at")
    )
    opened_day = business_day("created_at")
    closed_day = when(
        col("status").isin(*CLOSED), greatest(opened_day, business_day("updated_at"))
    )
    return (
        read_outgoing_items(spark, source)
        .groupBy("header_id")
        .agg(first_item.alias("header"), F.sum("quantity").alias("units"))
        .select("header.*", "units")
        .filter(col("status").isin(*OPEN, *CLOSED))
        .groupBy(
            "warehouse_id",
            "status",
            opened_day.alias("opened"),
            closed_day.alias("closed"),
        )
        .agg(count("*").alias("orders"), F.sum("units").alias("units"))
    )


def _get_oldest_open_day(cohorts_df: DataFrame) -> DataFrame:
    """Return the open date of the ``oldest`` open order for each warehouse and day with a backlog.

    A daily cohort is the oldest from when all earlier cohorts have closed until it closes too. These date ranges
    do not overlap, which avoids exploding each order into one row for every day it stayed open.
    """
    preceding_window = (
        Window.partitionBy("warehouse_id")
        .orderBy("oldest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cohorts_df.groupBy("warehouse_id", col("opened").alias("oldest"))
        .agg(F.max(coalesce("closed", col("last_day") + 1)).alias("cleared"))
        .withColumn(
            "since", greatest("oldest", F.max("cleared").over(preceding_window))
        )
        .filter("since < cleared")
        .selectExpr(
            "warehouse_id",
            "oldest",
            "explode(sequence(since, cleared - 1)) AS backlog_day",
        )
    )


def warehouse_backlog_history(spark: SparkSession, source: Source) -> DataFrame:
    """Count opened, closed and still-open outgoing orders per warehouse and business day, with the age of the oldest.

    A completed or cancelled order closes on the day of its last update; a waiting or on-hold order stays open.
    Each warehouse has a row for every day from its first order to the latest activity across all warehouses.
    """
    cohorts_df = materialize(_build_order_cohorts(spark, source))
    last_day = cohorts_df.select(F.max(greatest("opened", "closed"))).first()[0]
    cohorts_df = cohorts_df.withColumn("last_day", lit(last_day).cast("date"))
    daily_dfs = [
        cohorts_df.groupBy("warehouse_id").agg(
            F.expr("explode(sequence(min(opened), max(last_day))) AS backlog_day")
        ),
        cohorts_df.selectExpr(
            "warehouse_id",
            "opened AS backlog_day",
            "'OPENED' AS status",
            "orders",
            "units",
        ),
        cohorts_df.filter("closed IS NOT NULL").selectExpr(
            "warehouse_id",
            "closed AS backlog_day",
            "status",
            "-orders AS orders",
            "-units AS units",
        ),
        _get_oldest_open_day(cohorts_df),
    ]
    statuses = ("OPENED", *CLOSED)
    count_exprs = {
        f"{status.lower()}_cnt": F.abs(total("orders", col("status") == status))
        for status in statuses
    }
    cumulative_window = Window.partitionBy("warehouse_id").orderBy("backlog_day")
    return (
        union_by_name(daily_dfs)
        .groupBy("warehouse_id", "backlog_day")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum(total("orders")).over(cumulative_window).alias("open_cnt"),
            F.sum(total("units")).over(cumulative_window).alias("open_qty"),
            datediff("backlog_day", F.min("oldest")).alias("oldest_days"),
        )
    )

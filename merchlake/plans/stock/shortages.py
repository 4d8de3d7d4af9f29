"""Detection of stockouts and oversold order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, min_by, struct, when

from merchlake.functions.numbers import total
from merchlake.operators.frames import union_by_name
from merchlake.operators.skew import find_hot_keys
from merchlake.operators.windows import (
    group_sum,
    with_group_windows,
    previous_row,
    running_sum,
)
from merchlake.plans.orders.book import sold_lines
from merchlake.plans.stock.events import (
    EVENT_ORDER,
    SHIPMENT,
    deduplicate_events,
    read_stock_log,
    sum_stock_per_sku,
)
from merchlake.plans.stock.skus import read_bill_of_materials
from merchlake.sources.tables import Source


def stockout_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stock's runs of consecutive zero or negative balances, with their length and lowest balance.

    ``ended_at`` is the time of the event that restored a positive balance, or null if the stockout is ongoing.
    """
    log = read_stock_log(spark, source)
    shipped = when(col("type") == SHIPMENT, F.abs("delta")).alias("shipped")
    events = deduplicate_events(
        log, "stock_id", "updated_at", "after_quantity", shipped
    )
    is_stockout = col("after_quantity") <= 0
    in_stock = (col("after_quantity") > 0).cast("int")
    measures = {
        "in_stock_events": running_sum(in_stock),
        "previous": previous_row(EVENT_ORDER, "after_quantity"),
    }
    # Gaps and islands: a stockout's events and the event that ends it share the same count of prior in-stock events.
    return (
        with_group_windows(
            events, find_hot_keys(log, "stock_id", EVENT_ORDER), measures
        )
        .filter(is_stockout | (col("previous.after_quantity") <= 0))
        .groupBy("stock_id", (col("in_stock_events") - in_stock).alias("episode"))
        .agg(
            min_by("id", struct(*EVENT_ORDER)).alias("start_id"),
            F.min("updated_at").alias("started_at"),
            F.max(when(~is_stockout, col("updated_at"))).alias("ended_at"),
            count_if(is_stockout).alias("event_cnt"),
            F.min("after_quantity").alias("lowest_qty"),
            total("shipped", is_stockout).alias("shipped_qty"),
        )
        .drop("episode")
    )


def oversold_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return sold order lines whose quantity exceeded the SKU's stock at order time.

    Stock is back-calculated from the snapshot. Each line is evaluated independently, and kits are excluded. Lines
    and events are unioned into one timeline per SKU, which avoids a range join between lines and later events.
    """
    movements = read_stock_log(spark, source).selectExpr(
        "sku_id", "updated_at AS instant", "false AS is_line", "id", "delta"
    )
    lines = (
        sold_lines(spark, source)
        .filter("quantity > 0 AND sku_id IS NOT NULL")
        .selectExpr(
            "sku_id",
            "created_at AS instant",
            "true AS is_line",
            "order_line_id AS id",
            "0L delta",
            "quantity",
        )
    )
    hot_skus = find_hot_keys(
        union_by_name([movements, lines]), "sku_id", ["instant", "is_line", "id"]
    )
    measures = {
        "moved_by_then": running_sum(col("delta")),
        "moved_in_all": group_sum(col("delta")),
    }
    lines_with_totals = with_group_windows(
        union_by_name([movements.distinct(), lines]), hot_skus, measures
    ).filter("is_line")

    kits = (
        read_bill_of_materials(spark, source).selectExpr("kit_id AS sku_id").distinct()
    )
    return (
        hot_skus.join(
            lines_with_totals,
            sum_stock_per_sku(spark, source).join(kits, "sku_id", "anti"),
        )
        .withColumn(
            "stock_at_order", expr("physical_qty - (moved_in_all - moved_by_then)")
        )
        .filter("quantity > stock_at_order")
        .selectExpr(
            "id AS order_line_id",
            "sku_id",
            "quantity",
            "stock_at_order",
            "least(quantity - stock_at_order, quantity) AS short_qty",
        )
    )

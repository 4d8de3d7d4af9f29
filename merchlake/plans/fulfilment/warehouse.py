"""Requested versus actual quantities for warehouse shipments and receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    every,
    expr,
    sort_array,
    try_divide,
    when,
)

from merchlake.functions.numbers import or_zero, rounded_ratio, sums, total
from merchlake.sources.tables import Source, read_table

# Maps each receipt metric to the item column it sums.
RECEIPT_QUANTITIES = {
    "requested_qty": "quantity",
    "received_qty": "incoming_quantity",
    "damaged_qty": "damaged_quantity",
    "missing_qty": "missing_quantity",
}


def read_outgoing_items(spark: SparkSession, source: Source) -> DataFrame:
    """Read the items of outgoing warehouse orders, regardless of status."""
    return read_table(spark, source, "warehouse_item_ro").filter("kind = 'OUTGOING'")


def read_received_items(spark: SparkSession, source: Source) -> DataFrame:
    """Read the items of completed incoming warehouse orders."""
    return read_table(spark, source, "warehouse_item_ro").filter(
        "kind = 'INCOMING' AND status = 'COMPLETED'"
    )


def sku_fulfilment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare requested and shipped quantities per SKU; ``open_reasons`` lists the statuses of unshipped items."""
    unshipped_status = when(or_zero("outgoing_quantity") == 0, col("status"))
    fulfilment_pct = rounded_ratio(
        col("shipped_qty") * 100, col("requested_qty"), 1, half_even=True
    )
    # Pre-aggregate by status, which has low cardinality, so the full scan uses a plain hash aggregation.
    return (
        read_outgoing_items(spark, source)
        .groupBy("sku_id", unshipped_status.alias("reason"))
        .agg(
            F.sum("quantity").alias("requested_qty"),
            total("outgoing_quantity").alias("shipped_qty"),
        )
        .groupBy("sku_id")
        .agg(
            *sums("requested_qty", "shipped_qty"),
            sort_array(collect_list("reason")).alias("reasons"),
        )
        .select(
            "sku_id",
            "requested_qty",
            "shipped_qty",
            expr("requested_qty - shipped_qty AS open_qty"),
            or_zero(fulfilment_pct).cast("double").alias("fulfilment_pct"),
            array_join("reasons", " / ").alias("open_reasons"),
        )
    )


def inbound_receipt_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare requested quantities with received, damaged and missing quantities per partner and warehouse.

    An order is exact if the received quantity equals the requested quantity for every item.
    """
    return (
        read_received_items(spark, source)
        .groupBy("header_id", "biz_partner_id", "warehouse_id")
        .agg(
            count("*").alias("item_cnt"),
            *(total(column).alias(name) for name, column in RECEIPT_QUANTITIES.items()),
            every(or_zero("incoming_quantity") == col("quantity")).alias("is_exact"),
        )
        .groupBy("biz_partner_id", "warehouse_id")
        .agg(
            count("*").alias("order_cnt"),
            *sums("item_cnt", *RECEIPT_QUANTITIES),
            count_if("is_exact").alias("exact_order_cnt"),
        )
        .withColumn("fill_rate", try_divide("received_qty", "requested_qty"))
    )

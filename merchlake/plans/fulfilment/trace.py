"""Order line tracking from sale to delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from merchlake.functions.days import business_day
from merchlake.operators.frames import left_join_lookups
from merchlake.plans.fulfilment.warehouse import read_outgoing_items
from merchlake.plans.orders.book import sold_lines
from merchlake.plans.orders.claims import IS_PURCHASED
from merchlake.sources.tables import Source, read_table

# In priority order: a line is assigned the first stage with a positive <stage>_qty.
STAGES = ("delivered", "shipped", "claimed", "requested")


def order_to_delivery_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sold line's fulfilment stage and its requested, shipped, delivered and claimed quantities.

    Redeliveries are excluded from the delivered quantity. Each table is pre-aggregated per line to avoid
    join fan-out when a line has multiple shipments and claims.
    """
    warehouse_totals = (
        read_outgoing_items(spark, source)
        .groupBy("order_line_id")
        .agg(
            F.sum("quantity").alias("requested_qty"),
            F.sum("outgoing_quantity").alias("shipped_qty"),
        )
    )
    delivery_totals = (
        read_table(spark, source, "delivery_item_ro")
        .filter("type = 'NORMAL' AND status = 'COMPLETED'")
        .groupBy("order_line_id")
        .agg(
            F.sum("quantity").alias("delivered_qty"),
            business_day(F.min("completed_at")).alias("delivered_day"),
        )
    )
    claim_totals = (
        read_table(spark, source, "claim_line_ro")
        .filter(IS_PURCHASED)
        .groupBy("order_line_id")
        .agg(F.sum("quantity").alias("claimed_qty"))
    )
    lines = sold_lines(spark, source).selectExpr(
        "order_line_id", "order_id", "quantity AS ordered_qty"
    )
    quantity_columns = ["requested_qty", "shipped_qty", "delivered_qty", "claimed_qty"]
    stage = coalesce(
        *(when(col(f"{stage}_qty") > 0, stage) for stage in STAGES), lit("ordered")
    )
    return (
        left_join_lookups(
            lines, "order_line_id", warehouse_totals, delivery_totals, claim_totals
        )
        .fillna(0, quantity_columns)
        .select(
            *lines.columns, *quantity_columns, "delivered_day", stage.alias("stage")
        )
    )

"""Ledgers built directly from the event log, without using snapshot quantities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, min_by, struct, when

from merchlake.functions.days import business_day
from merchlake.functions.numbers import multiply_and_truncate, parse_decimal, sums
from merchlake.functions.text import map_code_to_label
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.stock.events import (
    ADJUSTMENT,
    EVENT_ORDER,
    INCOMING,
    SHIPMENT,
    aggregate_daily_movements,
    deduplicate_events,
    build_movement_aggregates,
    read_stock_log,
    read_stock_snapshot,
)
from merchlake.plans.stock.skus import (
    read_all_skus,
    read_mapped_skus,
    filter_skus,
    compute_included_tax,
    round_to_won,
    compute_net_amount,
)
from merchlake.sources.tables import Source, read_table

# Movements that affect available stock. A shipment only consumes an existing reservation.
AVAILABILITY_MOVEMENTS = (
    "incoming_qty",
    "adjustment_qty",
    "out_request_qty",
    "out_cancel_qty",
)

# Korean labels used by warehouse staff for completed movements.
MOVE_TYPES = {INCOMING: "입고", SHIPMENT: "출고", ADJUSTMENT: "조정"}
TRADE_DETAILS = {INCOMING: "구매입고", SHIPMENT: "판매출고"}
AVAILABLE_STOCK = "가용"
ADJUSTED_UP = "재고조정(플러스)"
ADJUSTED_DOWN = "재고조정(마이너스)"


def ledger_relative(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate receipts, adjustments and reservations per day and SKU, with a running balance starting at 0.

    Each event's SKU is looked up in the snapshot by stock id; unmatched events are grouped under a null SKU.
    """
    skus = read_all_skus(spark, source).select(
        "sku_id", "sku_nm", "sku_code", "barcode"
    )
    return (
        aggregate_daily_movements(read_stock_log(spark, source), per="stock_id")
        .join(read_stock_snapshot(spark, source), "stock_id", "left")
        .groupBy("sku_id", "event_day")
        .agg(*sums(*AVAILABILITY_MOVEMENTS))
        .withColumn("net_change", expr(" + ".join(AVAILABILITY_MOVEMENTS)))
        .withColumn(
            "closing_stock",
            F.sum("net_change").over(Window.partitionBy("sku_id").orderBy("event_day")),
        )
        .withColumn("opening_stock", expr("closing_stock - net_change"))
        .join(skus, "sku_id", "left")
        .select(
            "event_day",
            *skus.columns,
            "opening_stock",
            *AVAILABILITY_MOVEMENTS,
            "net_change",
            "closing_stock",
        )
    )


def ledger_first_last(
    spark: SparkSession, source: Source, *, load_days: Period = ALL_DAYS
) -> DataFrame:
    """Build the daily ledger per SKU from the balances before the day's first event and after its last.

    This is fast, and correct for single-warehouse SKUs. Otherwise the two events may belong to different stocks,
    so opening plus net may not equal closing; `ledger_method_comparison` shows how often that happens.
    """
    log = read_stock_log(spark, source).filter(load_days.has_day_text("dt"))
    skus = read_mapped_skus(spark, source, "sku_nm", "sku_code", "biz_partner_id")
    return (
        deduplicate_events(
            log,
            "sku_id",
            "updated_at",
            "type",
            "delta",
            "before_quantity",
            "after_quantity",
        )
        .groupBy("sku_id", business_day("updated_at").alias("event_day"))
        .agg(
            min_by("before_quantity", struct(*EVENT_ORDER)).alias("opening_stock"),
            max_by("after_quantity", struct(*EVENT_ORDER)).alias("closing_stock"),
            *build_movement_aggregates(),
        )
        .join(skus, "sku_id", "left")
        .select(
            "event_day",
            *skus.columns,
            "opening_stock",
            *AVAILABILITY_MOVEMENTS,
            "net_delta",
            "closing_stock",
        )
    )


def ledger_movement_detail(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_DAYS,
    partner_id: int | None = None,
    sku_id: int | None = None,
) -> DataFrame:
    """Report completed movements per day, stock and type, with warehouse labels and amounts with and without tax.

    ``before_quantity`` is the daily maximum and ``after_quantity`` the daily minimum, which are the true bounds
    for shipments. ``transfer_no`` is left null for the warehouse to fill in.
    """
    log = filter_skus(read_stock_log(spark, source, period), source, partner_id, sku_id)
    completed = log.filter(col("type").isin(*MOVE_TYPES))
    day = business_day("updated_at").alias("event_day")
    movements = (
        deduplicate_events(
            completed,
            "stock_id",
            "sku_id",
            day,
            "type",
            "delta",
            "before_quantity",
            "after_quantity",
        )
        .groupBy("stock_id", "sku_id", "event_day", col("type").alias("event_type"))
        .agg(
            F.sum("delta").alias("qty"),
            F.max("before_quantity").alias("before_quantity"),
            F.min("after_quantity").alias("after_quantity"),
        )
    )
    adjustment_label = when(col("qty") >= 0, ADJUSTED_UP).otherwise(ADJUSTED_DOWN)
    gross_amount = multiply_and_truncate(col("price"), F.abs("qty"))
    return (
        movements.join(
            read_stock_snapshot(spark, source).select("stock_id", "warehouse_id"),
            "stock_id",
            "left",
        )
        .join(_read_priced_skus(spark, source), "sku_id", "left")
        .withColumn("value", gross_amount)
        .select(
            "event_day",
            "sku_id",
            "stock_id",
            "event_type",
            "barcode",
            "sku_nm",
            "biz_partner_id",
            "partner_nm",
            map_code_to_label("event_type", MOVE_TYPES).alias("move_type"),
            coalesce(
                map_code_to_label("event_type", TRADE_DETAILS), adjustment_label
            ).alias("detail1"),
            when(col("event_type") == ADJUSTMENT, adjustment_label)
            .otherwise(AVAILABLE_STOCK)
            .alias("detail2"),
            "qty",
            "warehouse_id",
            lit(None).cast("string").alias("transfer_no"),
            compute_net_amount(col("price.head")).alias("unit_price"),
            compute_net_amount(col("value")).alias("supply_amount"),
            compute_included_tax(col("value")).alias("vat"),
            round_to_won(col("value")).alias("total_amount"),
            "before_quantity",
            "after_quantity",
        )
    )


def _read_priced_skus(spark: SparkSession, source: Source) -> DataFrame:
    partners = (
        read_table(spark, source, "master_ro")
        .filter("kind = 'partner'")
        .groupBy(col("bizpartnerid").alias("biz_partner_id"))
        .agg(F.min("name").alias("partner_nm"))
    )
    price = parse_decimal(col("price_amount")).alias("price")
    skus = read_mapped_skus(spark, source, "barcode", "sku_nm", "biz_partner_id", price)
    return skus.join(partners, "biz_partner_id", "left")

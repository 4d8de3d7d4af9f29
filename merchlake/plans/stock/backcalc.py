"""Ledgers with balances back-calculated from the current stock snapshot.

A day's closing stock is the current stock minus all later movements. This does not use the balances recorded on
events, so it works for SKUs in multiple warehouses, and no balance depends on earlier events.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lag,
    sequence,
    when,
)

from merchlake.defaults import REVIEW_WEEK
from merchlake.functions.numbers import or_zero, sums, total
from merchlake.operators.frames import union_by_name
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.lake.totals import read_indexed_outflow
from merchlake.plans.stock.events import (
    BALANCE_AND_MOVEMENT_COLUMNS,
    MOVEMENT_COLUMNS,
    SHIPMENT,
    aggregate_daily_movements,
    first_log_day,
    last_log_day,
    read_stock_log,
    sum_stock_per_sku,
)
from merchlake.plans.stock.skus import (
    SKU_ATTRIBUTE_COLUMNS,
    bom_type,
    get_kit_roles,
    read_mapped_skus,
    filter_skus,
)
from merchlake.sources.output import Output
from merchlake.sources.tables import Source


def derive_closing_stock(partition_col: str) -> Column:
    """Return ``physical_qty`` minus the total ``net_delta`` of later days for the same SKU or partner."""
    # Sort descending to get an expanding frame; an unbounded following frame would be recomputed for every row.
    later_days = (
        Window.partitionBy(partition_col)
        .orderBy(desc("event_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return col("physical_qty") - or_zero(F.sum("net_delta").over(later_days))


def _with_balances(df: DataFrame, closing_stock: Column) -> DataFrame:
    return df.withColumn("closing_stock", closing_stock).withColumn(
        "opening_stock", expr("closing_stock - net_delta")
    )


def _build_movements_with_outflow(
    spark: SparkSession,
    source: Source,
    period: Period,
    partner_id: int | None,
    sku_id: int | None,
) -> DataFrame:
    """Return daily movements covering at least ``period``, with each SKU's all-time ``outflow``."""
    if period.first and (outflow := read_indexed_outflow(spark, source)) is not None:
        movements = aggregate_daily_movements(
            filter_skus(
                read_stock_log(spark, source, period), source, partner_id, sku_id
            )
        )
        return movements.join(
            filter_skus(outflow, source, partner_id, sku_id), "sku_id", "left"
        )
    log = filter_skus(read_stock_log(spark, source), source, partner_id, sku_id)
    movements = aggregate_daily_movements(
        log.filter(period.has_instant("updated_at") | (col("type") == SHIPMENT))
    )
    return movements.withColumn(
        "outflow", F.sum("shipped_units").over(Window.partitionBy("sku_id"))
    )


def ledger_backcalc_sku(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_DAYS,
    partner_id: int | None = None,
    sku_id: int | None = None,
) -> DataFrame:
    """Build the daily stock ledger per SKU: opening stock, movements by type and closing stock.

    Each SKU in the snapshot has one row per day with movements. ``bom_req_qty`` is a kit component's all-time
    shipped quantity. The filters select rows without affecting their values. Once `index_loads` has run, load days
    containing only events from before the period are skipped.
    """
    movements = _build_movements_with_outflow(
        spark, source, Period(period.first), partner_id, sku_id
    )
    demand = when(col("is_component"), or_zero("outflow")).otherwise(0)
    return (
        _with_balances(
            movements.join(sum_stock_per_sku(spark, source), "sku_id"),
            derive_closing_stock("sku_id"),
        )
        .join(get_kit_roles(spark, source), "sku_id", "left")
        .withColumns({"bom_req_qty": demand, "bom_type": bom_type()})
        .filter(period.has_day("event_day"))
        .join(
            read_mapped_skus(
                spark,
                source,
                "sku_nm",
                "sku_code",
                "biz_partner_id",
                "composition_type",
            ),
            "sku_id",
            "left",
        )
        .select(
            "event_day",
            "sku_id",
            *SKU_ATTRIBUTE_COLUMNS,
            *BALANCE_AND_MOVEMENT_COLUMNS,
            "bom_req_qty",
        )
    )


def ledger_backcalc_partner(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_DAYS,
    partner_id: int | None = None,
) -> DataFrame:
    """Build the daily stock ledger per partner. Balances include SKUs with no movements."""
    log = filter_skus(
        read_stock_log(spark, source, Period(period.first)), source, partner_id
    )
    sku_partners = read_mapped_skus(spark, source, "biz_partner_id")
    on_hand = (
        sum_stock_per_sku(spark, source)
        .join(sku_partners, "sku_id")
        .groupBy("biz_partner_id")
        .agg(*sums("physical_qty"))
    )
    movements = (
        aggregate_daily_movements(log)
        .join(sku_partners, "sku_id")
        .groupBy("biz_partner_id", "event_day")
        .agg(count("*").alias("active_sku_cnt"), *sums(*MOVEMENT_COLUMNS))
        .join(on_hand, "biz_partner_id")
    )
    return (
        _with_balances(movements, derive_closing_stock("biz_partner_id"))
        .filter(period.has_day("event_day"))
        .select(
            "event_day",
            "biz_partner_id",
            "active_sku_cnt",
            *BALANCE_AND_MOVEMENT_COLUMNS,
        )
    )


def ledger_period_statement(
    spark: SparkSession, source: Source, *, period: Period = REVIEW_WEEK
) -> DataFrame:
    """Return a period's opening stock, movements and closing stock for all snapshot SKUs, including idle ones."""
    in_period = period.has_day("event_day")
    movements = (
        aggregate_daily_movements(read_stock_log(spark, source, Period(period.first)))
        .groupBy("sku_id")
        .agg(
            *(total(name, in_period).alias(name) for name in MOVEMENT_COLUMNS),
            total("net_delta", ~in_period).alias("moved_since"),
        )
    )
    skus = sum_stock_per_sku(spark, source).join(movements, "sku_id", "left").fillna(0)
    return _with_balances(skus, expr("physical_qty - moved_since")).select(
        "sku_id", *BALANCE_AND_MOVEMENT_COLUMNS
    )


def daily_stock_position(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Write each snapshot SKU's closing stock for every day in the log's date range, partitioned by day.

    ``idle_days`` counts the days since the SKU's last movement, and is null before its first. Balances are
    computed only for days with movements, then forward-filled.
    """
    log = read_stock_log(spark, source)
    on_hand = sum_stock_per_sku(spark, source)
    # A row with a null event_day represents the interval before a SKU's first movement.
    changes = union_by_name(
        [
            aggregate_daily_movements(log).select("sku_id", "event_day", "net_delta"),
            on_hand.select("sku_id"),
        ]
    )
    next_change_day = lag("event_day").over(
        Window.partitionBy("sku_id").orderBy(desc("event_day"))
    )
    positions = (
        changes.join(on_hand, "sku_id")
        .withColumn("closing_stock", derive_closing_stock("sku_id"))
        .withColumn("held_from", coalesce("event_day", first_log_day(log)))
        .withColumn(
            "held_until", coalesce(date_sub(next_change_day, 1), last_log_day(log))
        )
        .filter("held_from <= held_until")
        .withColumn("day", explode(sequence("held_from", "held_until")))
        .selectExpr(
            "day AS event_day",
            "sku_id",
            "if(day = event_day, net_delta, 0) AS net_delta",
            "closing_stock",
            "datediff(day, event_day) AS idle_days",
        )
    )
    return Output(spark, out).write(
        "daily_stock_position", positions, partition_by="event_day"
    )

"""Readers and aggregations for the stock event log and snapshot, shared by the ledgers.

The log is by far the largest table and can be heavily skewed towards one SKU. Jobs therefore aggregate it by SKU
and day before any join or window, leaving at most one row per SKU and calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from merchlake.functions.days import business_day
from merchlake.periods import ALL_DAYS, Period
from merchlake.sources.load_index import read_period
from merchlake.sources.tables import Source, read_table

STOCK_LOG_TABLE = "stock_usage_ro"

INCOMING = "INCOMING_COMPLETED"
ADJUSTMENT = "ADJUSTMENT_COMPLETED"
SHIPMENT = "OUTGOING_COMPLETED"

# Maps each ledger column to the event type whose deltas it sums.
MOVEMENT_TYPES = {
    "incoming_qty": INCOMING,
    "adjustment_qty": ADJUSTMENT,
    "out_complete_qty": SHIPMENT,
    "out_request_qty": "OUTGOING_REQUESTED",
    "out_cancel_qty": "OUTGOING_CANCELLED",
}
MOVEMENT_COLUMNS = (*MOVEMENT_TYPES, "net_delta")
BALANCE_AND_MOVEMENT_COLUMNS = ("opening_stock", *MOVEMENT_COLUMNS, "closing_stock")

EVENT_ORDER = ("updated_at", "id")


def read_stock_log(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_DAYS,
    time_col: str = "updated_at",
) -> DataFrame:
    """Read the raw stock events for a period, including duplicates, regardless of load day.

    If the lake has a load index, only load days that may contain matching events are scanned.
    """
    return read_period(spark, source, STOCK_LOG_TABLE, period, time_col)


def deduplicate_events(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events, selecting only the id and the given columns to reduce shuffle size."""
    return log.select("id", *columns).distinct()


def filter_shipments(log: DataFrame) -> DataFrame:
    """Filter the log to completed outbound shipments."""
    return log.filter(col("type") == SHIPMENT)


def sum_outflow_per_sku(log: DataFrame, *group_cols: str) -> DataFrame:
    """Sum absolute shipped quantities as ``outflow``, grouped by SKU and any ``group_cols``."""
    shipments = deduplicate_events(
        filter_shipments(log), *group_cols, "sku_id", "delta"
    )
    return shipments.groupBy(*group_cols, "sku_id").agg(
        F.sum(F.abs("delta")).alias("outflow")
    )


def build_movement_aggregates() -> list[Column]:
    """Build the aggregate expressions that compute `MOVEMENT_COLUMNS` from events."""
    by_type = [
        expr(f"sum(if(type = '{code}', delta, 0)) AS {name}")
        for name, code in MOVEMENT_TYPES.items()
    ]
    return [*by_type, F.sum("delta").alias("net_delta")]


def aggregate_daily_movements(log: DataFrame, per: str = "sku_id") -> DataFrame:
    """Aggregate `MOVEMENT_COLUMNS` and ``shipped_units`` (absolute quantities) per business day and SKU (or stock)."""
    return (
        deduplicate_events(
            log, per, business_day("updated_at").alias("event_day"), "type", "delta"
        )
        .groupBy(per, "event_day")
        .agg(
            *build_movement_aggregates(),
            expr(f"sum(if(type = '{SHIPMENT}', abs(delta), 0)) AS shipped_units"),
        )
    )


def first_log_day(log: DataFrame) -> Column:
    """Return the business day of the log's first event as a scalar subquery."""
    return log.agg(business_day(F.min("updated_at"))).scalar()


def last_log_day(log: DataFrame) -> Column:
    """Return the business day of the log's last event as a scalar subquery."""
    return log.agg(business_day(F.max("updated_at"))).scalar()


def read_stock_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Read the stock snapshot, renaming ``id`` to ``stock_id``."""
    return read_table(spark, source, "stock_ro").withColumnRenamed("id", "stock_id")


def sum_stock_per_sku(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each SKU's current ``physical_qty``, ``available_qty`` and ``reserved_qty`` across all warehouses."""
    totals = (
        F.sum(f"{kind}_quantity").alias(f"{kind}_qty")
        for kind in ("physical", "available", "reserved")
    )
    return read_stock_snapshot(spark, source).groupBy("sku_id").agg(*totals)

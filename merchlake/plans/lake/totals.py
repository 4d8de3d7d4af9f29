"""Cumulative shipped and sold quantities per SKU, the two period report metrics that need the full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from merchlake.functions.days import business_day
from merchlake.functions.numbers import sums
from merchlake.periods import Period
from merchlake.plans.orders.book import IS_SOLD, sold_lines
from merchlake.plans.stock.events import STOCK_LOG_TABLE, sum_outflow_per_sku
from merchlake.sources.load_totals import LoadTotals
from merchlake.sources.tables import Source


def _sum_shipments_per_load(log: DataFrame) -> DataFrame:
    return sum_outflow_per_sku(log, "load")


def _sum_sales_per_load(lines: DataFrame) -> DataFrame:
    day = business_day("created_at").alias("day")
    return lines.filter(IS_SOLD).groupBy("load", "sku_id", day).agg(*sums("quantity"))


SHIPMENT_TOTALS = LoadTotals(
    "shipped_per_load",
    STOCK_LOG_TABLE,
    "sku_id bigint, outflow bigint",
    _sum_shipments_per_load,
    has_copies=True,
)
SALES_TOTALS = LoadTotals(
    "sold_per_load",
    "order_line_ro",
    "sku_id bigint, day date, quantity bigint",
    _sum_sales_per_load,
)


def read_indexed_outflow(spark: SparkSession, source: Source) -> DataFrame | None:
    """Return `sum_outflow_per_sku` for the full stock log from precomputed totals, or None if there are none."""
    shipment_totals = SHIPMENT_TOTALS.current(spark, source)
    return (
        None
        if shipment_totals is None
        else shipment_totals.groupBy("sku_id").agg(*sums("outflow"))
    )


def sum_sales_until(
    spark: SparkSession, source: Source, last_day: date | None
) -> DataFrame:
    """Sum the sold ``quantity`` per SKU through a business day, using precomputed totals if available."""
    period = Period(last=last_day)
    sales_totals = SALES_TOTALS.current(spark, source)
    if sales_totals is None:
        period_sales = sold_lines(spark, source).filter(
            period.has_instant("created_at")
        )
    else:
        period_sales = sales_totals.filter(period.has_day("day"))
    return period_sales.groupBy("sku_id").agg(*sums("quantity"))

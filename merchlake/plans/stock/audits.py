"""Stock log consistency checks and reconciliation against the snapshot and warehouse records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from merchlake.functions.days import BUSINESS_ZONE
from merchlake.functions.numbers import clamp_non_negative, total
from merchlake.operators.frames import union_by_name
from merchlake.operators.picks import last_per_key
from merchlake.operators.skew import find_hot_keys
from merchlake.operators.windows import with_group_windows, previous_row
from merchlake.plans.fulfilment.warehouse import read_outgoing_items
from merchlake.plans.stock.backcalc import derive_closing_stock
from merchlake.plans.stock.chain import compute_daily_sku_balances
from merchlake.plans.stock.events import (
    EVENT_ORDER,
    deduplicate_events,
    filter_shipments,
    read_stock_log,
    read_stock_snapshot,
)
from merchlake.plans.stock.skus import read_bill_of_materials
from merchlake.sources.tables import Source


def balance_chain_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock events with inconsistent balances.

    A nonzero ``chain_gap`` means an event's starting balance differs from the ending balance of the stock's previous
    event, so events are missing or out of order. A nonzero ``delta_gap`` means its delta is not after minus before.
    """
    log = read_stock_log(spark, source)
    events = deduplicate_events(
        log,
        "stock_id",
        "sku_id",
        "updated_at",
        "before_quantity",
        "after_quantity",
        "delta",
    )
    hot_stocks = find_hot_keys(log, "stock_id", EVENT_ORDER)
    return (
        with_group_windows(
            events,
            hot_stocks,
            {"previous": previous_row(EVENT_ORDER, "after_quantity")},
        )
        .selectExpr(
            "id",
            "stock_id",
            "sku_id",
            "previous.id AS previous_id",
            "zeroifnull(before_quantity - previous.after_quantity) AS chain_gap",
            "after_quantity - before_quantity - delta AS delta_gap",
        )
        .filter("chain_gap <> 0 OR delta_gap <> 0")
    )


def snapshot_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the snapshot with the latest logged balances, flagging ``differs``, ``no_events`` or ``no_snapshot``."""
    balances = read_stock_log(spark, source).selectExpr(
        "stock_id",
        "sku_id AS logged_sku_id",
        "after_quantity AS logged_qty",
        *EVENT_ORDER,
    )
    finding = """CASE
        WHEN physical_quantity IS NULL THEN 'no_snapshot'
        WHEN logged_qty IS NULL AND physical_quantity <> 0 THEN 'no_events'
        WHEN physical_quantity <> logged_qty THEN 'differs'
    END"""
    return (
        last_per_key(balances, ["stock_id"], EVENT_ORDER)
        .join(read_stock_snapshot(spark, source), "stock_id", "full")
        .selectExpr(
            "stock_id",
            "coalesce(sku_id, logged_sku_id) AS sku_id",
            f"{finding} AS finding",
            "physical_quantity AS snapshot_qty",
            "logged_qty",
            "physical_quantity - logged_qty AS drift",
        )
        .filter("finding IS NOT NULL")
    )


def ledger_method_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Report per day how often and how much last-event and chain closing stock differ from the back-calculated value.

    SKUs with multiple stocks are reported separately, since the last-event method is expected to fail for them.
    """
    snapshot = (
        read_stock_snapshot(spark, source)
        .groupBy("sku_id")
        .agg(
            F.sum("physical_quantity").alias("physical_qty"),
            (count("*") > 1).alias("multi_stock"),
        )
    )
    gaps = {
        "last": F.abs(expr("last_balance - expected")),
        "chain": F.abs(expr("closing_stock - expected")),
    }
    return (
        compute_daily_sku_balances(read_stock_log(spark, source), BUSINESS_ZONE)
        .join(snapshot, "sku_id")
        .withColumn("expected", derive_closing_stock("sku_id"))
        .groupBy("event_day", "multi_stock")
        .agg(
            count("*").alias("sku_cnt"),
            *(
                count_if(gap > 0).alias(f"{method}_differs_cnt")
                for method, gap in gaps.items()
            ),
            *(F.sum(gap).alias(f"{method}_abs_gap") for method, gap in gaps.items()),
        )
    )


def shipped_vs_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile warehouse-reported shipments with the stock log for each non-kit SKU.

    Kit shipments that were not booked on the kit itself are expected on its direct components, as
    ``via_kit_qty``. ``gap`` is the booked outflow not explained by direct or kit shipments.
    """
    bom = read_bill_of_materials(spark, source)
    shipped = read_outgoing_items(spark, source).selectExpr(
        "sku_id", "outgoing_quantity AS shipped_qty"
    )
    booked = deduplicate_events(
        filter_shipments(read_stock_log(spark, source)),
        "sku_id",
        (-col("delta")).alias("booked_qty"),
    )
    # The join below implies this filter. Making it explicit gives both uses of the totals the same plan and one scan.
    outflow_totals = (
        union_by_name([shipped, booked])
        .filter("sku_id IS NOT NULL")
        .groupBy("sku_id")
        .agg(
            total("shipped_qty").alias("shipped_qty"),
            total("booked_qty").alias("booked_qty"),
        )
    )
    unbooked = outflow_totals.select(
        "sku_id", clamp_non_negative(expr("shipped_qty - booked_qty"))
    ).toDF("kit_id", "kits")
    component_outflow = (
        find_hot_keys(bom, "kit_id", ["bom_id"])
        .join(bom, unbooked)
        .selectExpr("component_id AS sku_id", "unit_qty * kits AS via_kit_qty")
    )
    quantity_cols = ("shipped_qty", "via_kit_qty", "booked_qty")
    return (
        union_by_name(
            [
                outflow_totals,
                component_outflow,
                bom.selectExpr("kit_id AS sku_id", "true AS is_kit"),
            ]
        )
        .groupBy("sku_id")
        .agg(
            *(total(name).alias(name) for name in quantity_cols),
            count("is_kit").alias("kit_entries"),
        )
        .filter(
            "kit_entries = 0 AND (shipped_qty <> 0 OR via_kit_qty <> 0 OR booked_qty <> 0)"
        )
        .selectExpr(
            "sku_id", *quantity_cols, "booked_qty - shipped_qty - via_kit_qty AS gap"
        )
    )

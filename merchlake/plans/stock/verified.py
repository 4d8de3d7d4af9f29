"""Verified stock ledger: event chain balances reconciled against stock movements. All dates are in UTC.

Kits mostly ship as their components and have no meaningful balance, so they are excluded from the daily totals
and the reconciliation.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, expr, lit, when

from merchlake.functions.numbers import total
from merchlake.operators.frames import left_join_lookups, union_by_name
from merchlake.plans.fulfilment.deliveries import delivered_quantities
from merchlake.plans.kits.sales import infer_kit_sales
from merchlake.plans.stock.chain import compute_daily_sku_balances
from merchlake.plans.stock.events import (
    BALANCE_AND_MOVEMENT_COLUMNS,
    MOVEMENT_COLUMNS,
    read_stock_log,
)
from merchlake.plans.stock.skus import (
    SKU_ATTRIBUTE_COLUMNS,
    KIT,
    read_bill_of_materials,
    read_sku_details,
    get_kit_roles,
    sku_directory,
)
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source

IS_CHECKED = f"bom_type IS DISTINCT FROM '{KIT}'"
IS_MISMATCH = "opening_stock + net_delta <> closing_stock"


def ledger_chain_report(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Build the verified ledger per day and SKU, write it with its daily summary and report reconciliation stats.

    ``delivered_qty`` and ``bom_req_qty`` (a kit component's shipped quantity) are all-time totals. Rows with
    ``derived`` set are kit sales inferred from component outflow and have no balances.
    """
    output = Output(spark, out)
    with working_folder(spark) as scratch_dir:
        daily_balances = materialize(
            compute_daily_sku_balances(read_stock_log(spark, source)).drop(
                "last_balance"
            ),
            scratch_dir,
        )
        ledger = output.write(
            "stock_ledger", _build_ledger_rows(spark, source, daily_balances)
        )
    output.write(
        "stock_ledger_daily", _aggregate_daily_totals(ledger.filter("NOT derived"))
    )
    _report_ledger_stats(output, ledger)
    return ledger


def _build_ledger_rows(
    spark: SparkSession, source: Source, daily_balances: DataFrame
) -> DataFrame:
    shipped_qty = F.abs(F.sum("out_complete_qty").over(Window.partitionBy("sku_id")))
    recorded_rows = left_join_lookups(
        daily_balances,
        "sku_id",
        delivered_quantities(spark, source),
        get_kit_roles(spark, source),
    ).withColumns(
        {"derived": lit(False), "bom_req_qty": when(col("is_component"), shipped_qty)}
    )
    outflows = daily_balances.filter("shipment_cnt > 0")
    inferred_rows = infer_kit_sales(
        outflows, read_bill_of_materials(spark, source)
    ).selectExpr(
        "event_day",
        "sku_id",
        "true AS derived",
        "-kit_sales AS out_complete_qty",
        "-kit_sales AS net_delta",
    )
    quantity_columns = [*BALANCE_AND_MOVEMENT_COLUMNS, "delivered_qty", "bom_req_qty"]
    return (
        union_by_name([recorded_rows, inferred_rows])
        .fillna(0, quantity_columns)
        .join(sku_directory(spark, source), "sku_id", "left")
        .withColumn(
            "sku_nm", expr("if(derived AND name_source <> 'master', NULL, sku_nm)")
        )
        .withColumn("bom_type", when(col("derived"), KIT).otherwise(col("bom_type")))
        .select(
            "event_day", "sku_id", "derived", *SKU_ATTRIBUTE_COLUMNS, *quantity_columns
        )
    )


def _report_ledger_stats(output: Output, ledger: DataFrame) -> None:
    bom_type_stats = (
        ledger.groupBy("bom_type")
        .agg(
            count("*").alias("rows"),
            countDistinct("sku_id").alias("skus"),
            F.min("event_day").alias("first_day"),
            F.max("event_day").alias("last_day"),
            count_if(expr(f"{IS_CHECKED} AND {IS_MISMATCH}")).alias("mismatches"),
        )
        .collect()
    )
    output.report(
        "stock_ledger",
        rows=sum(stats.rows for stats in bom_type_stats),
        first_day=min((stats.first_day for stats in bom_type_stats), default=None),
        last_day=max((stats.last_day for stats in bom_type_stats), default=None),
        skus_per_bom_type={
            stats.bom_type or "unknown": stats.skus for stats in bom_type_stats
        },
        mismatches=sum(stats.mismatches for stats in bom_type_stats),
    )


def _build_balances_with_bom_type(spark: SparkSession, source: Source) -> DataFrame:
    bom_types = read_sku_details(spark, source).select("sku_id", "bom_type")
    return compute_daily_sku_balances(read_stock_log(spark, source)).join(
        bom_types, "sku_id", "left"
    )


def _aggregate_daily_totals(daily_balances: DataFrame) -> DataFrame:
    is_checked = expr(IS_CHECKED)
    is_first_day = col("event_day") == F.min("event_day").over(
        Window.partitionBy("sku_id")
    )
    # These windows are unpartitioned, but they run after aggregating to one row per calendar day.
    running_window = Window.orderBy("event_day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        daily_balances.withColumn(
            "initial_stock", when(is_first_day, col("opening_stock"))
        )
        .groupBy("event_day")
        .agg(
            F.sum("initial_stock").alias("initial_stock"),
            count_if(is_checked).alias("active_sku_cnt"),
            *(total(name, is_checked).alias(name) for name in MOVEMENT_COLUMNS),
        )
        .withColumn(
            "closing_stock",
            F.sum("initial_stock").over(unbounded_window)
            + F.sum("net_delta").over(running_window),
        )
        .withColumn("opening_stock", expr("closing_stock - net_delta"))
        .filter("active_sku_cnt > 0")
        .select("event_day", "active_sku_cnt", *BALANCE_AND_MOVEMENT_COLUMNS)
    )


def ledger_daily_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily stock totals across all SKUs, where each opening balance equals the previous closing balance.

    The first opening balance includes every SKU's first known balance, regardless of when that SKU first moves,
    so idle stock is carried forward.
    """
    return _aggregate_daily_totals(_build_balances_with_bom_type(spark, source))


def ledger_reconciliation(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Return the ledger rows where opening stock plus net movement does not equal closing stock.

    Mismatches indicate missing events or incorrect deltas. Writes all checked rows and reports row and mismatch counts.
    """
    output = Output(spark, out)
    checked_rows, counts = output.write_measured(
        "ledger_reconciliation",
        _build_balances_with_bom_type(spark, source)
        .filter(IS_CHECKED)
        .withColumn("computed_closing", expr("opening_stock + net_delta"))
        .select(
            "event_day",
            "sku_id",
            "opening_stock",
            "net_delta",
            "computed_closing",
            "closing_stock",
        ),
        {"rows_checked": count("*"), "mismatches": count_if(expr(IS_MISMATCH))},
    )
    output.report("ledger_reconciliation", **counts)
    return checked_rows.filter(IS_MISMATCH)

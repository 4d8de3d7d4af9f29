"""The SKU dashboard: stock, fulfilment, movement, order and delivery metrics per SKU."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    col,
    count_if,
    desc,
    expr,
    when,
)

from merchlake.operators.frames import left_join_lookups
from merchlake.operators.steps import run_all
from merchlake.plans.fulfilment.deliveries import delivered_quantities
from merchlake.plans.fulfilment.warehouse import sku_fulfilment
from merchlake.plans.stock.events import (
    MOVEMENT_TYPES,
    deduplicate_events,
    build_movement_aggregates,
    read_stock_log,
    sum_stock_per_sku,
)
from merchlake.plans.stock.skus import (
    COMPONENT,
    SKU_ATTRIBUTE_COLUMNS,
    KIT,
    SINGLE,
    read_sku_details,
)
from merchlake.sources.output import Output
from merchlake.sources.tables import Source, read_table

# Status flags shown to staff: insufficient stock for the backlog, open backlog, and fully shipped.
SHORTAGE = "⚠️ 재고부족"
BACKLOG = "🔴 미처리"
DONE = "✅ 이행완료"

DASHBOARD_TABLE = "sku_dashboard"
WORK_LIST_FILTERS = {
    "sku_backlog": "open_qty > 0",
    "sku_shortage": f"flag = '{SHORTAGE}'",
    "sku_done": f"flag = '{DONE}'",
}

COMPLETED_MOVEMENTS = ("incoming_qty", "out_complete_qty", "adjustment_qty")
METRIC_COLUMNS = (
    "physical_qty",
    "available_qty",
    "reserved_qty",
    "requested_qty",
    "shipped_qty",
    "open_qty",
    "fulfilment_pct",
    "open_reasons",
    *COMPLETED_MOVEMENTS,
    "order_qty",
    "order_amount",
    "delivered_qty",
    "bom_req_qty",
)


def build_dashboard_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per non-deleted SKU. Each table is aggregated by SKU first, so the joins are one-to-one."""
    completed_types = [MOVEMENT_TYPES[name] for name in COMPLETED_MOVEMENTS]
    completed_df = read_stock_log(spark, source).filter(
        col("type").isin(completed_types)
    )
    movements_df = (
        deduplicate_events(completed_df, "sku_id", "type", "delta")
        .groupBy("sku_id")
        .agg(*build_movement_aggregates())
    )
    orders_df = (
        read_table(spark, source, "order_line_ro")
        .groupBy("sku_id")
        .agg(
            F.sum("quantity").alias("order_qty"),
            bround(F.sum("base_currency_amount")).cast("bigint").alias("order_amount"),
        )
    )
    sku_metric_dfs = (
        sum_stock_per_sku(spark, source),
        sku_fulfilment(spark, source),
        delivered_quantities(spark, source),
    )
    flag = (
        when(expr("open_qty > 0 AND available_qty < open_qty"), SHORTAGE)
        .when(col("open_qty") > 0, BACKLOG)
        .when(col("requested_qty") > 0, DONE)
        .otherwise("")
    )
    return (
        left_join_lookups(
            read_sku_details(spark, source),
            "sku_id",
            *sku_metric_dfs,
            movements_df,
            orders_df,
        )
        .withColumn("bom_req_qty", when(col("is_component"), F.abs("out_complete_qty")))
        .fillna(0, METRIC_COLUMNS)
        .fillna("", METRIC_COLUMNS)
        .select("sku_id", *SKU_ATTRIBUTE_COLUMNS, flag.alias("flag"), *METRIC_COLUMNS)
    )


def sku_dashboard(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Write the dashboard of non-deleted SKUs, flagged for shortage and backlog, plus three filtered work lists.

    The work lists contain the SKUs with open quantity (for logistics), those with a stock shortage (for purchasing)
    and those fully shipped. Each is sorted by partner, then by backlog in descending order.
    """
    output = Output(spark, out)

    def sort_rows(df: DataFrame) -> DataFrame:
        return df.orderBy(asc_nulls_last("biz_partner_id"), desc("open_qty"), "sku_id")

    output_metrics = {
        name: count_if(expr(condition))
        for name, condition in {DASHBOARD_TABLE: "true", **WORK_LIST_FILTERS}.items()
    }
    bom_metrics = {
        bom_type: count_if(col("bom_type") == bom_type)
        for bom_type in (KIT, COMPONENT, SINGLE)
    }
    dashboard_df, counts = output.write_measured(
        DASHBOARD_TABLE,
        sort_rows(build_dashboard_rows(spark, source)),
        output_metrics | bom_metrics,
    )
    run_all(
        spark,
        lambda name: output.write(
            name, sort_rows(dashboard_df.filter(WORK_LIST_FILTERS[name]))
        ),
        WORK_LIST_FILTERS,
    )
    output.report(
        DASHBOARD_TABLE,
        skus_per_output={name: counts[name] for name in output_metrics},
        skus_per_bom_type={
            bom_type: counts[bom_type] for bom_type in bom_metrics if counts[bom_type]
        },
    )
    return dashboard_df

"""Kit sales inferred from component shipments, since most kits ship as individual components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, expr

from merchlake.defaults import REVIEW_WEEK
from merchlake.functions.days import utc_day
from merchlake.functions.numbers import rounded_ratio
from merchlake.operators.frames import union_by_name
from merchlake.operators.skew import find_hot_keys
from merchlake.periods import Period
from merchlake.plans.lake.totals import sum_sales_until
from merchlake.plans.stock.events import (
    aggregate_daily_movements,
    deduplicate_events,
    sum_outflow_per_sku,
    filter_shipments,
    read_stock_log,
)
from merchlake.plans.stock.skus import (
    read_bill_of_materials,
    read_active_skus,
    read_mapped_skus,
)
from merchlake.sources.tables import Source

# Marks the component that was looked up.
QUERIED_SKU_LABEL = "★ 조회 SKU"


def infer_kit_sales(outflows: DataFrame, bom: DataFrame) -> DataFrame:
    """Infer daily kit sales from the ``out_complete_qty`` of each ``sku_id`` and ``event_day`` with shipments."""
    # If a component has multiple BOM entries, the smallest unit quantity implies the most kits.
    exclusive_components = (
        bom.groupBy(col("component_id").alias("sku_id"))
        .agg(
            F.min("kit_id").alias("kit_id"),
            F.max("kit_id").alias("last_kit_id"),
            expr("min(if(unit_qty > 0, unit_qty, NULL)) AS unit_qty"),
        )
        .filter("kit_id = last_kit_id AND unit_qty IS NOT NULL")
    )
    implied_kit_qty = rounded_ratio(
        F.abs("out_complete_qty"), col("unit_qty"), half_even=True
    )
    return (
        outflows.join(exclusive_components, "sku_id")
        .groupBy("event_day", "kit_id")
        .agg(F.max(implied_kit_qty).alias("kit_sales"))
        .withColumnRenamed("kit_id", "sku_id")
    )


def kit_sales_backout(spark: SparkSession, source: Source) -> DataFrame:
    """Infer kit sales per UTC day from the outflow of components exclusive to each kit.

    Each exclusive component estimates the same sales, so the maximum is used rather than the sum.
    """
    day = utc_day("updated_at").alias("event_day")
    outflows = (
        deduplicate_events(
            filter_shipments(read_stock_log(spark, source)), "sku_id", day, "delta"
        )
        .groupBy("sku_id", "event_day")
        .agg(F.sum("delta").alias("out_complete_qty"))
    )
    return infer_kit_sales(outflows, read_bill_of_materials(spark, source))


def component_demand(
    spark: SparkSession, source: Source, *, period: Period = REVIEW_WEEK
) -> DataFrame:
    """Return the number of kits that use each component and its shipped quantity for a period.

    ``shipped_qty`` counts every shipment regardless of sign. Reversed shipments cancel out in
    ``net_shipped_qty``, so a difference between the two indicates corrections.
    """
    shipment_totals = (
        aggregate_daily_movements(
            filter_shipments(read_stock_log(spark, source, period))
        )
        .groupBy("sku_id")
        .agg(
            F.sum("shipped_units").alias("shipped_qty"),
            F.abs(F.sum("out_complete_qty")).alias("net_shipped_qty"),
        )
    )
    return (
        read_bill_of_materials(spark, source)
        .groupBy(col("component_id").alias("sku_id"))
        .agg(countDistinct("kit_id").alias("kit_cnt"))
        .join(shipment_totals, "sku_id", "left")
        .fillna(0)
    )


def bom_lookup(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REVIEW_WEEK,
    barcode: str | None = None,
) -> DataFrame:
    """Look up the kits that match or contain a barcode (every barcode by default), with all their components.

    Each row has the component's shipped quantity for the period and the number of kits that implies, along with
    the kit's cumulative sales through the end of the period.
    """
    bom = read_bill_of_materials(spark, source)
    barcode_filter = (
        col("barcode").isNotNull() if barcode is None else col("barcode") == barcode
    )
    matched_skus = (
        read_active_skus(spark, source)
        .filter(barcode_filter)
        .select("barcode", "sku_id")
    )
    parent_kits = matched_skus.toDF("lookup_barcode", "component_id").join(
        bom, "component_id"
    )
    kits = union_by_name(
        [
            matched_skus.toDF("lookup_barcode", "kit_id"),
            parent_kits.select("lookup_barcode", "kit_id"),
        ]
    ).distinct()

    hot_kit_keys = find_hot_keys(bom, "kit_id", ["bom_id"])
    hot_component_keys = find_hot_keys(bom, "component_id", ["bom_id"])
    enriched_bom = hot_kit_keys.join(
        bom, _build_kit_summary(spark, source, period), "left"
    )
    enriched_bom = hot_component_keys.join(
        enriched_bom, _build_component_summary(spark, source, period), "left"
    )
    return hot_kit_keys.join(
        enriched_bom.fillna(0, ["cumul_sales", "actual_outgoing"]), kits
    ).selectExpr(
        "lookup_barcode",
        "bom_id",
        "biz_partner_id",
        "coalesce(parent_barcode, parent_sku_code) AS parent_barcode",
        "parent_sku_nm",
        "parent_sku_code",
        "coalesce(own_barcode, component_sku_code) AS component_barcode",
        "component_sku_nm",
        "component_sku_code",
        "unit_qty",
        "cumul_sales",
        "actual_outgoing",
        "if(unit_qty > 0, actual_outgoing DIV unit_qty, 0) AS implied_parent_sales",
        f"if(own_barcode = lookup_barcode, '{QUERIED_SKU_LABEL}', '') AS note",
    )


def _build_kit_summary(
    spark: SparkSession, source: Source, period: Period
) -> DataFrame:
    return (
        read_mapped_skus(
            spark, source, "biz_partner_id", "barcode", "sku_nm", "sku_code"
        )
        .join(sum_sales_until(spark, source, period.last), "sku_id", "full")
        .toDF(
            "kit_id",
            "biz_partner_id",
            "parent_barcode",
            "parent_sku_nm",
            "parent_sku_code",
            "cumul_sales",
        )
    )


def _build_component_summary(
    spark: SparkSession, source: Source, period: Period
) -> DataFrame:
    return (
        read_mapped_skus(spark, source, "barcode", "sku_nm", "sku_code")
        .join(
            sum_outflow_per_sku(read_stock_log(spark, source, period)), "sku_id", "full"
        )
        .toDF(
            "component_id",
            "own_barcode",
            "component_sku_nm",
            "component_sku_code",
            "actual_outgoing",
        )
    )

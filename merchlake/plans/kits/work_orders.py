"""Weekly warehouse work orders derived from each partner's deliveries.

Deliveries in any status are included, as are redeliveries, provided they have a partner and the SKU is active.
A SKU is considered assembled if its master record has composition type ``BOM``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from merchlake.functions.days import business_day, week_start
from merchlake.functions.numbers import sums
from merchlake.operators.frames import union_by_name
from merchlake.operators.skew import find_hot_keys
from merchlake.operators.steps import run_all
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.stock.skus import (
    read_bill_of_materials,
    get_kit_roles,
    read_active_skus,
)
from merchlake.sources.load_index import read_period
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source

DATE_BASES = ("started_at", "completed_at", "created_at")
WORK_ORDER_KEYS = ("week_start", "biz_partner_id")
SHIPMENT_GROUP_KEYS = ("warehouse_id", "product_id")
IS_ASSEMBLED = "composition_type = 'BOM'"

# Maps each upload form to its source sheet and the constant codes that the warehouse system expects.
FORMS = {
    "inbound": ("shipped", {"type": "G"}),
    "adjustment": ("components", {"direction": "M", "reason": "ETC"}),
    "production": ("kits", {"type": "P"}),
}


def _read_delivered_items(
    spark: SparkSession,
    source: Source,
    period: Period,
    date_basis: str,
    **filters: int | None,
) -> DataFrame:
    """Read the eligible delivery items and add the ``week_start`` of their work order."""
    if date_basis not in DATE_BASES:
        raise ValueError(
            f"date_basis must be one of {', '.join(DATE_BASES)}, not {date_basis!r}"
        )
    items = read_period(spark, source, "delivery_item_ro", period, date_basis)
    for column, value in filters.items():
        if value is not None:
            items = items.filter(col(column) == value)
    eligible_items = items.filter(
        f"biz_partner_id IS NOT NULL AND {date_basis} IS NOT NULL"
    )
    return eligible_items.withColumn("week_start", week_start(business_day(date_basis)))


def _sum_quantity_per_sku(delivered: DataFrame, *extra_keys: str) -> DataFrame:
    return delivered.groupBy("sku_id", *WORK_ORDER_KEYS, *extra_keys).agg(
        *sums("quantity")
    )


def _read_sku_attributes(spark: SparkSession, source: Source) -> DataFrame:
    return read_active_skus(spark, source).selectExpr(
        "sku_id",
        "sku_nm AS sku_name",
        "sku_code",
        "barcode",
        "manufacturer_id",
        "composition_type",
    )


def _build_shipped_sheet(
    spark: SparkSession, source: Source, delivered: DataFrame
) -> DataFrame:
    skus = _read_sku_attributes(spark, source).join(
        get_kit_roles(spark, source), "sku_id", "left"
    )
    hot_sku_keys = find_hot_keys(
        delivered, "sku_id", [*WORK_ORDER_KEYS, *SHIPMENT_GROUP_KEYS]
    )
    return hot_sku_keys.join(
        _sum_quantity_per_sku(delivered, *SHIPMENT_GROUP_KEYS),
        skus.filter(f"{IS_ASSEMBLED} OR is_component"),
    ).select(
        *WORK_ORDER_KEYS,
        "warehouse_id",
        "manufacturer_id",
        "product_id",
        "sku_name",
        "sku_code",
        "barcode",
        "sku_id",
        "composition_type",
        "quantity",
    )


def _build_components_sheet(
    spark: SparkSession, source: Source, delivered: DataFrame
) -> DataFrame:
    skus = _read_sku_attributes(spark, source)
    bom = read_bill_of_materials(spark, source)
    # Requirements per delivered unit: an assembled kit maps to its components, and a component maps to itself.
    kit_requirements = bom.selectExpr("kit_id AS sku_id", "component_id", "unit_qty")
    standalone_requirements = bom.selectExpr(
        "component_id AS sku_id", "component_id", "1L AS unit_qty"
    ).distinct()
    requirements = union_by_name(
        [
            kit_requirements.join(skus.filter(IS_ASSEMBLED), "sku_id", "semi"),
            standalone_requirements,
        ]
    )
    hot_kit_keys = find_hot_keys(kit_requirements, "sku_id", ["component_id"])
    return (
        hot_kit_keys.join(requirements, _sum_quantity_per_sku(delivered))
        .groupBy("component_id", *WORK_ORDER_KEYS)
        .agg(expr("sum(quantity * unit_qty) AS quantity"))
        .withColumnRenamed("component_id", "sku_id")
        .join(skus, "sku_id")
        .select(
            *WORK_ORDER_KEYS, "sku_code", "sku_name", "barcode", "sku_id", "quantity"
        )
    )


def _build_kits_sheet(
    spark: SparkSession, source: Source, delivered: DataFrame
) -> DataFrame:
    assembled_kits = _sum_quantity_per_sku(delivered).join(
        _read_sku_attributes(spark, source).filter(IS_ASSEMBLED), "sku_id"
    )
    return assembled_kits.select(
        *WORK_ORDER_KEYS, "sku_name", "sku_code", "barcode", "sku_id", "quantity"
    )


SHEET_BUILDERS = {
    "shipped": _build_shipped_sheet,
    "components": _build_components_sheet,
    "kits": _build_kits_sheet,
}


def work_order_shipped(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_DAYS,
    date_basis: str = "started_at",
    partner_id: int | None = None,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Return shipped quantities of kits and kit components per partner, week, warehouse and product."""
    delivered = _read_delivered_items(
        spark,
        source,
        period,
        date_basis,
        biz_partner_id=partner_id,
        warehouse_id=warehouse_id,
    )
    return _build_shipped_sheet(spark, source, delivered)


def work_order_components(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_DAYS,
    date_basis: str = "started_at",
    partner_id: int | None = None,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Build the transfer order: direct components of the delivered kits, plus components delivered individually."""
    delivered = _read_delivered_items(
        spark,
        source,
        period,
        date_basis,
        biz_partner_id=partner_id,
        warehouse_id=warehouse_id,
    )
    return _build_components_sheet(spark, source, delivered)


def work_order_kits(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_DAYS,
    date_basis: str = "started_at",
    partner_id: int | None = None,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Return the kits to assemble per partner and week."""
    delivered = _read_delivered_items(
        spark,
        source,
        period,
        date_basis,
        biz_partner_id=partner_id,
        warehouse_id=warehouse_id,
    )
    return _build_kits_sheet(spark, source, delivered)


def work_order_forms(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    period: Period = ALL_DAYS,
    date_basis: str = "created_at",
    partner_id: int | None = None,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Write the three work order sheets and their upload forms, and return the union of the forms.

    Rows are sorted by SKU name within each work order. By default, deliveries are dated by creation time
    so the warehouse can prepare for those that have not started.
    """
    output = Output(spark, out)
    delivery_items = _read_delivered_items(
        spark,
        source,
        period,
        date_basis,
        biz_partner_id=partner_id,
        warehouse_id=warehouse_id,
    )

    with working_folder(spark) as scratch_dir:
        delivered = materialize(
            _sum_quantity_per_sku(delivery_items, *SHIPMENT_GROUP_KEYS), scratch_dir
        )

        def write_sorted(name: str, df: DataFrame) -> DataFrame:
            return output.write(
                name, df.orderBy(*WORK_ORDER_KEYS, asc_nulls_last("sku_name"), "sku_id")
            )

        def write_sheet_and_form(form: str) -> DataFrame:
            sheet, codes = FORMS[form]
            sheet_df = write_sorted(
                f"work_order_{sheet}", SHEET_BUILDERS[sheet](spark, source, delivered)
            )
            form_df = sheet_df.withColumns(
                {column: lit(code) for column, code in codes.items()}
            )
            return write_sorted(f"{form}_form", form_df).withColumn("form", lit(form))

        forms = run_all(spark, write_sheet_and_form, FORMS)

    return union_by_name(forms.values()).select(
        "form",
        *WORK_ORDER_KEYS,
        "warehouse_id",
        "manufacturer_id",
        "product_id",
        "sku_id",
        "sku_name",
        "sku_code",
        "barcode",
        "composition_type",
        "quantity",
        "direction",
        "reason",
        "type",
    )

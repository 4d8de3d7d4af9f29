"""SKU attributes: master data, owning partner and role in the bill of materials (BOM).

A SKU is *active* unless it is deleted. It is *mapped* if it is active and belongs to a group that is not deleted.
The owning partner is only known for mapped SKUs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from merchlake.operators.skew import find_hot_keys
from merchlake.plans.fulfilment.deliveries import with_item_names
from merchlake.sources.scratch import materialize
from merchlake.sources.tables import Source, read_table

# A SKU's role in the bill of materials. A kit that is also part of another kit counts as a kit.
KIT = "BOM완제품"
COMPONENT = "BOM구성요소"
SINGLE = "SINGLE"

IN_LIVE_GROUP = "sku_group_id IS NOT NULL AND group_deleted_at IS NULL"

SKU_ATTRIBUTE_COLUMNS = (
    "sku_nm",
    "sku_code",
    "biz_partner_id",
    "composition_type",
    "bom_type",
)

# SKU prices include VAT. At this rate, half-won rounding boundaries for net and tax fall only on price multiples of 0.01.
VAT_PERCENT = 10


def round_to_won(amount: Column) -> Column:
    """Round to whole won, half away from zero. Return null on bigint overflow."""
    return F.round(amount).try_cast("bigint")


def compute_net_amount(gross: Column) -> Column:
    """Return the net amount of a tax-inclusive `multiply_and_truncate` result, in whole won."""
    return round_to_won(gross * 100 / (100 + VAT_PERCENT))


def compute_included_tax(gross: Column) -> Column:
    """Return the tax portion of a tax-inclusive `multiply_and_truncate` result, in whole won."""
    return round_to_won(gross * VAT_PERCENT / (100 + VAT_PERCENT))


def read_all_skus(spark: SparkSession, source: Source) -> DataFrame:
    """Read the SKU master, renaming ``id`` to ``sku_id`` and ``name`` to ``sku_nm``."""
    return read_table(spark, source, "sku_ro").withColumnsRenamed(
        {"id": "sku_id", "name": "sku_nm"}
    )


def read_active_skus(spark: SparkSession, source: Source) -> DataFrame:
    """Read the SKUs that are not soft-deleted."""
    return read_all_skus(spark, source).filter("deleted_at IS NULL")


def read_mapped_skus(
    spark: SparkSession, source: Source, *columns: Column | str
) -> DataFrame:
    """Read ``sku_id`` and the given columns for active SKUs in an active group."""
    return (
        read_active_skus(spark, source).filter(IN_LIVE_GROUP).select("sku_id", *columns)
    )


def filter_skus(
    df: DataFrame, source: Source, partner_id: int | None, sku_id: int | None = None
) -> DataFrame:
    """Filter rows to a partner's mapped SKUs and to a single SKU. Both filters are optional."""
    if sku_id is not None:
        df = df.filter(col("sku_id") == sku_id)
    if partner_id is not None:
        partner_skus = read_mapped_skus(
            df.sparkSession, source, "biz_partner_id"
        ).filter(col("biz_partner_id") == partner_id)
        df = df.join(partner_skus, "sku_id", "semi")
    return df


def read_bill_of_materials(spark: SparkSession, source: Source) -> DataFrame:
    """Read one row per BOM entry (``bom_id``), where ``kit_id`` contains ``unit_qty`` units of ``component_id``."""
    return read_table(spark, source, "bundled_sku_ro").selectExpr(
        "id AS bom_id",
        "sku_id AS kit_id",
        "bundled_sku_id AS component_id",
        "quantity AS unit_qty",
    )


def get_kit_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``is_kit`` and ``is_component`` flags for every SKU in the bill of materials."""
    return (
        read_bill_of_materials(spark, source)
        .selectExpr("stack(2, kit_id, true, component_id, false) AS (sku_id, as_kit)")
        .groupBy("sku_id")
        .agg(expr("any(as_kit) AS is_kit"), expr("any(NOT as_kit) AS is_component"))
    )


def bom_type() -> Column:
    """Derive the BOM type label from the `get_kit_roles` flags, which may be null."""
    return (
        when(col("is_kit"), KIT).when(col("is_component"), COMPONENT).otherwise(SINGLE)
    )


def read_sku_details(spark: SparkSession, source: Source) -> DataFrame:
    """Read `SKU_ATTRIBUTE_COLUMNS` and ``is_component`` for every active SKU, using only master data."""
    return (
        read_active_skus(spark, source)
        .join(get_kit_roles(spark, source), "sku_id", "left")
        .withColumns(
            {
                "biz_partner_id": expr(f"if({IN_LIVE_GROUP}, biz_partner_id, NULL)"),
                "bom_type": bom_type(),
            }
        )
        .select("sku_id", *SKU_ATTRIBUTE_COLUMNS, "is_component")
    )


def sku_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all active SKUs with their owner and BOM type, plus any other SKUs named in deliveries.

    If the master has no name, fall back to the first named delivery item, formatted as ``name [option]``.
    ``name_source`` records which source was used.
    """
    return (
        read_sku_details(spark, source)
        .join(_get_names_from_deliveries(spark, source), "sku_id", "full")
        .selectExpr(
            "sku_id",
            "coalesce(sku_nm, delivery_name) AS sku_nm",
            "CASE WHEN sku_nm IS NOT NULL THEN 'master' WHEN delivery_name IS NOT NULL THEN 'delivery' END name_source",
            *SKU_ATTRIBUTE_COLUMNS[1:],
        )
    )


def _get_names_from_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    # Few SKUs lack a name. Find them first using only the id column, to avoid parsing JSON for all other SKUs.
    items = read_table(spark, source, "delivery_item_ro")
    named_skus = read_active_skus(spark, source).filter("sku_nm IS NOT NULL")
    unnamed_skus = materialize(
        items.select("sku_id").distinct().join(named_skus, "sku_id", "anti")
    )
    return (
        with_item_names(
            find_hot_keys(items, "sku_id", ["id"]).join(items, unnamed_skus, "semi")
        )
        .withColumn(
            "label", expr("item_name || coalesce(' [' || option_name || ']', '')")
        )
        .groupBy("sku_id")
        .agg(expr("min_by(label, if(label IS NULL, NULL, id)) AS delivery_name"))
        .filter("delivery_name IS NOT NULL")
    )

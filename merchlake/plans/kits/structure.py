"""Bill of materials (BOM) analysis: nested kits, shared components and buildable quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, struct

from merchlake.functions.numbers import (
    clamp_non_negative,
    or_zero,
    integer_divide,
    total,
)
from merchlake.operators.frames import union_by_name
from merchlake.operators.graphs import connected_components, expand_to_leaves
from merchlake.operators.skew import find_hot_keys, find_hot_values
from merchlake.plans.fulfilment.warehouse import read_outgoing_items
from merchlake.plans.stock.events import read_stock_snapshot
from merchlake.plans.stock.skus import read_bill_of_materials, get_kit_roles
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source

SKU_WAREHOUSE_KEYS = ("sku_id", "warehouse_id")


def bom_multilevel_explosion(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Explode every kit into its leaf components, at any depth, with the total quantity of each.

    ``path_cnt`` is the number of paths from the kit to the component, and ``max_depth`` is the length of the longest.
    Kits that are part of a cycle, or contain a kit that is, cannot be exploded and are quarantined.
    """
    exploded_bom, cyclic_kits = _explode_kits(spark, source)
    output = Output(spark, out)
    _, counts = output.write_measured(
        "cyclic_kits_quarantine", cyclic_kits, {"cyclic_kits": count("*")}
    )
    output.report("bom_explosion", **counts)
    return exploded_bom


def _explode_kits(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    edges = (
        read_bill_of_materials(spark, source)
        .drop("bom_id")
        .toDF("parent", "child", "weight")
    )
    exploded_bom, cyclic_kits = expand_to_leaves(edges)
    return exploded_bom.toDF(
        "kit_id", "component_id", "total_qty", "path_cnt", "max_depth"
    ), cyclic_kits.toDF("kit_id")


def component_shortfall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the quantities to purchase so each warehouse can ship all its waiting and held orders.

    The dashboard evaluates each SKU independently, so it misses shortages of components shared by several kits. Here,
    kit demand is first netted against assembled kits on hand. The remainder is propagated to the components, level by
    level, and added to their direct demand. A kit that cannot be exploded is treated as a leaf. Demand is netted
    against physical stock because the reservations belong to the waiting orders.
    """
    open_qty = clamp_non_negative(col("quantity") - or_zero("outgoing_quantity"))
    backlog = read_outgoing_items(spark, source).filter("status IN ('WAIT', 'HOLD')")
    backlog = backlog.select(
        *SKU_WAREHOUSE_KEYS, open_qty.alias("direct_qty"), lit(0).alias("via_kit_qty")
    )
    on_hand = read_stock_snapshot(spark, source).selectExpr(
        *SKU_WAREHOUSE_KEYS, "physical_quantity AS physical_qty"
    )
    exploded_bom, _ = _explode_kits(spark, source)
    kit_heights = exploded_bom.groupBy(col("kit_id").alias("sku_id")).agg(
        F.max("max_depth").alias("height")
    )
    bom = read_bill_of_materials(spark, source).withColumnRenamed("kit_id", "sku_id")
    hot_kit_keys = find_hot_keys(bom, "sku_id", ["bom_id"])

    with working_folder(spark) as scratch_dir:
        # One row per SKU and warehouse. A kit's demand is final once all higher-level kits have propagated theirs.
        net_requirements = _compute_net_requirements([backlog, on_hand])
        kit_heights = materialize(kit_heights, scratch_dir)
        for height in range(kit_heights.select(F.max("height")).first()[0] or 0, 0, -1):
            net_requirements = materialize(net_requirements, scratch_dir)
            kits_to_build = net_requirements.filter("short_qty > 0").join(
                kit_heights.filter(col("height") == height), "sku_id", "semi"
            )
            dependent_demand = hot_kit_keys.join(bom, kits_to_build).selectExpr(
                "component_id AS sku_id",
                "warehouse_id",
                "short_qty * unit_qty AS via_kit_qty",
            )
            net_requirements = _compute_net_requirements(
                [net_requirements, dependent_demand]
            )
        return materialize(
            net_requirements.filter("short_qty > 0").join(kit_heights, "sku_id", "anti")
        )


def _compute_net_requirements(dfs: list[DataFrame]) -> DataFrame:
    return (
        union_by_name(dfs)
        .groupBy(*SKU_WAREHOUSE_KEYS)
        .agg(
            *(
                total(name).alias(name)
                for name in ("direct_qty", "via_kit_qty", "physical_qty")
            )
        )
        .withColumn(
            "short_qty",
            col("direct_qty") + col("via_kit_qty") - clamp_non_negative("physical_qty"),
        )
    )


def kit_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group kits and components that share stock, directly or through other kits, into families.

    Each family is a connected component of the BOM graph, identified by its minimum SKU id.
    """
    edges = read_bill_of_materials(spark, source).selectExpr(
        "kit_id AS a", "component_id AS b"
    )
    labels = connected_components(edges).toDF("sku_id", "family_id")
    members = (
        get_kit_roles(spark, source)
        .join(labels, "sku_id", "left")
        .withColumn("family_id", coalesce("family_id", "sku_id"))
    )
    families = members.groupBy("family_id").agg(
        count("*").alias("family_size"), count_if("is_kit").alias("kit_cnt")
    )
    hot_family_keys = find_hot_keys(labels, "family_id", ["sku_id"])
    return hot_family_keys.join(members, families).select(
        "sku_id", "family_id", "family_size", "kit_cnt"
    )


def kit_buildable_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each kit's buildable quantity and limiting component per warehouse from available stock.

    Only direct components are considered, and competing demand from other kits is ignored. A warehouse is
    included if it stocks at least one of the components.
    """
    bom = read_bill_of_materials(spark, source)
    requirements = (
        bom.filter("unit_qty > 0")
        .groupBy("kit_id", "component_id")
        .agg(F.sum("unit_qty").alias("need"))
    )
    available_stock = (
        read_stock_snapshot(spark, source)
        .groupBy(col("sku_id").alias("component_id"), "warehouse_id")
        .agg(F.sum("available_quantity").alias("supply"))
    )
    hot_values = find_hot_values(bom, ["kit_id", "component_id"])
    hot_kit_keys = hot_values["kit_id"].renamed("kit_id", ["component_id"])
    hot_component_keys = hot_values["component_id"].renamed("component_id", ["kit_id"])
    kit_warehouses = (
        hot_component_keys.join(requirements, available_stock)
        .select("kit_id", "warehouse_id")
        .distinct()
    )
    return (
        hot_component_keys.join(
            hot_kit_keys.join(requirements, kit_warehouses),
            available_stock,
            "left",
            also_on=["warehouse_id"],
        )
        .withColumn("allowance", integer_divide(clamp_non_negative("supply"), "need"))
        .groupBy(col("kit_id").alias("sku_id"), "warehouse_id")
        .agg(
            F.min("allowance").alias("buildable_qty"),
            min_by("component_id", struct("allowance", "component_id")).alias(
                "limiting_sku_id"
            ),
            count("*").alias("component_cnt"),
        )
    )

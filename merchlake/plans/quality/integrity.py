"""Detect orphaned foreign keys. The lake enforces no key constraints, and tables are replicated independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, isnotnull, isnull, lit

from merchlake.functions.numbers import sums, total
from merchlake.operators.frames import union_by_name
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize
from merchlake.sources.tables import Source, read_table

# Maps each foreign key to the column it references.
FOREIGN_KEYS = {
    "stock_usage_ro.sku_id": "sku_ro.id",
    "stock_ro.sku_id": "sku_ro.id",
    "bundled_sku_ro.bundled_sku_id": "sku_ro.id",
    "order_line_ro.sku_id": "sku_ro.id",
    "stock_usage_ro.stock_id": "stock_ro.id",
    "payment_ro.ref_id": "orders_ro.id",
    "order_line_ro.order_id": "orders_ro.id",
    "claim_line_ro.order_line_id": "order_line_ro.id",
    "delivery_item_ro.order_line_id": "order_line_ro.id",
    "delivery_item_ro.outgoing_id": "warehouse_item_ro.header_id",
}


def referential_integrity_audit(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Count null and orphaned values for each foreign key, and write the orphan row IDs partitioned by relation.

    Keys are aggregated before the join, so a hot key is looked up only once. Soft-deleted parents count as present.
    """

    def read_keys(qualified_column: str, *extra_exprs: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return read_table(spark, source, table).selectExpr(
            f"{column} AS key", *extra_exprs
        )

    child_keys = union_by_name(
        read_keys(relation, "id", f"'{relation}' AS relation", f"'{target}' AS target")
        for relation, target in FOREIGN_KEYS.items()
    )
    parent_keys = union_by_name(
        read_keys(target, f"'{target}' AS target")
        for target in dict.fromkeys(FOREIGN_KEYS.values())
    )
    # One row per orphaned key, plus at most one row each for a relation's matched keys and null keys.
    key_counts = materialize(
        child_keys.groupBy("key", "relation", "target")
        .agg(count("*").alias("row_cnt"))
        .join(
            parent_keys.distinct().withColumn("found", lit(True)),
            ["key", "target"],
            "left",
        )
        .groupBy(
            "relation",
            isnull("key").alias("is_null"),
            expr("if(found, NULL, key) AS dangling_key"),
        )
        .agg(*sums("row_cnt"))
    )
    orphan_keys = key_counts.selectExpr("relation", "dangling_key AS key")
    orphan_rows = (
        child_keys.join(orphan_keys, ["key", "relation"], "semi")
        .select("id", "key", "relation")
        .distinct()
    )
    Output(spark, out).write("orphan_rows", orphan_rows, partition_by="relation")

    # Include every relation so that empty tables still report zero counts.
    all_relations = spark.range(1).select(
        explode(lit(list(FOREIGN_KEYS))).alias("relation")
    )
    return (
        union_by_name([key_counts, all_relations])
        .groupBy("relation")
        .agg(
            total("row_cnt").alias("row_cnt"),
            total("row_cnt", col("is_null")).alias("null_cnt"),
            total("row_cnt", isnotnull("dangling_key")).alias("orphan_cnt"),
            count("dangling_key").alias("orphan_key_cnt"),
        )
    )

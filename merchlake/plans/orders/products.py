"""Ordered products, excluding test data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.orders.book import OrderMartInputs
from merchlake.sources.tables import Source

# Identifies test artists and malls; matches anywhere in the name.
TEST_NAME_PATTERN = "(?i)테스트|test"

SNAPSHOT_COLUMNS = (
    "order_product_id",
    "dt",
    "partner_id",
    "artist_id",
    "mall_id",
    "mall_name",
    "product_id",
    "product_type",
)


def is_reportable() -> Column:
    """Return whether a line is general merchandise from a non-test artist and mall; can be null if a name is missing."""
    is_test = col("artist_name").rlike(TEST_NAME_PATTERN) | col("mall_name").rlike(
        TEST_NAME_PATTERN
    )
    return (upper("product_type") == "GENERAL") & ~is_test


def build_reportable_products(
    inputs: OrderMartInputs, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Build the `order_products` rows for the input period.

    ``partition_keys`` is an optional subset of `SNAPSHOT_COLUMNS` with no hot keys. Repartitioning by it lets both
    aggregations and a downstream join on those keys share one shuffle.
    """
    lines = inputs.lines.filter(is_reportable()).withColumnRenamed(
        "biz_partner_id", "partner_id"
    )
    artists = inputs.artist_names.drop("partner_id")
    projects = inputs.project_models.drop("partner_id").withColumn(
        "known_project_id", col("project_id")
    )
    return (
        (lines.repartition(*partition_keys) if partition_keys else lines)
        .groupBy(*SNAPSHOT_COLUMNS, "project_id")
        .agg(F.max("product_name").alias("product_name"))
        .join(artists, "artist_id", "left")
        .join(projects, "project_id", "left")
        .selectExpr(
            "dt",
            "order_product_id",
            "partner_id",
            "partner_nm",
            "artist_id",
            "artist_name",
            "mall_id",
            "mall_name",
            "product_id",
            "product_name",
            "product_type",
            "coalesce(known_project_id, 0) AS project_id",
            "coalesce(project_name, 'NONE') AS project_name",
            "coalesce(bm_type, 'NONE') AS bm_type",
            "bm_type_nm",
        )
        .distinct()
    )


def order_products(
    spark: SparkSession, source: Source, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Return each day's ordered products with their artist, partner, project and business model.

    Fan club memberships and test artists and malls are excluded. If a product has several names, the lexicographic
    maximum is kept. Multiple partner names or business models produce multiple rows per product.
    """
    return build_reportable_products(OrderMartInputs(spark, source, period))

"""Delivery reports: item details, lead times and redelivery chains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from merchlake.functions.days import hours_between
from merchlake.functions.json_text import number, parse_object, scalar_to_raw_string
from merchlake.operators.graphs import find_roots
from merchlake.operators.picks import first_per_key
from merchlake.sources.tables import Source, read_table

PRICE_SCHEMA = "struct<amount: variant, currency: variant>"

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def read_deliveries(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Return one row per ``delivery_id``, taking the given columns from its first item."""
    items = read_table(spark, source, "delivery_item_ro").select(
        "delivery_id", "id", *columns
    )
    return first_per_key(items, ["delivery_id"], ["id"]).drop("id")


def delivered_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the quantity per SKU over completed deliveries, including redeliveries."""
    return (
        read_table(spark, source, "delivery_item_ro")
        .filter("status = 'COMPLETED'")
        .groupBy("sku_id")
        .agg(F.sum("quantity").alias("delivered_qty"))
    )


def with_item_names(items: DataFrame) -> DataFrame:
    """Parse each delivery item's JSON into ``item`` and extract ``item_name`` and ``option_name``."""
    item = parse_object(
        "item_info",
        f"name variant, optionName variant, saleType variant, salePrice {PRICE_SCHEMA}",
    )
    name_columns = {
        "item_name": _extract_item_text("name"),
        "option_name": _extract_item_text("optionName"),
    }
    return items.withColumn("item", item).withColumns(name_columns)


def _extract_item_text(key: str) -> Column:
    return scalar_to_raw_string(col("item")[key], "item_info", f"$.{key}")


def delivery_json_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Extract item names, prices and order totals from the JSON columns of each delivery item.

    Only scalar values are extracted: an object in place of a name yields null, as does every field of a
    truncated document. The row is retained in both cases.
    """
    payment = col("snapshot.totalPaymentAmount")
    discount = col("snapshot.totalDiscountAmount")
    currency = scalar_to_raw_string(
        payment["currency"], "order_snapshot", "$.totalPaymentAmount.currency"
    )
    snapshot = parse_object(
        "order_snapshot",
        f"totalPaymentAmount {PRICE_SCHEMA}, totalDiscountAmount {PRICE_SCHEMA}",
    )
    return (
        with_item_names(read_table(spark, source, "delivery_item_ro"))
        .withColumn("snapshot", snapshot)
        .select(
            "id",
            "item_name",
            "option_name",
            _extract_item_text("saleType").alias("sale_type"),
            number(col("item.salePrice.amount")).alias("sale_price"),
            number(payment["amount"]).alias("total_payment"),
            currency.alias("payment_currency"),
            number(discount["amount"]).alias("total_discount"),
        )
    )


def delivery_lead_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute p50, p90 and p99 hours from delivery creation to completion, per warehouse and region.

    Quantiles use mergeable sketches, which avoids sorting a skewed warehouse in a single partition.
    Deliveries with a completion time before their creation time are excluded.
    """
    lead_time_hours = hours_between("created_at", "completed_at")
    return (
        read_deliveries(
            spark,
            source,
            "warehouse_id",
            "region",
            "status",
            "created_at",
            "completed_at",
        )
        .filter("status = 'COMPLETED' AND completed_at >= created_at")
        .groupBy("warehouse_id", "region")
        .agg(
            count("*").alias("delivery_cnt"),
            percentile_approx(
                lead_time_hours, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def redelivery_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each redelivery with its root delivery and attempt number, starting at 2.

    Both are null if the chain contains a cycle.
    """
    edges = (
        read_table(spark, source, "delivery_item_ro")
        .filter("origin_delivery_id IS NOT NULL")
        .groupBy(col("delivery_id").alias("node"))
        .agg(F.min("origin_delivery_id").alias("parent"))
    )
    return find_roots(edges).selectExpr(
        "node AS delivery_id", "root AS root_delivery_id", "int(steps + 1) AS attempt"
    )

"""Audit and reconciliation checks for payments and order amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from merchlake.functions.days import business_day, is_loaded_on_time
from merchlake.functions.numbers import or_zero, sums, cast_decimals_to_double
from merchlake.operators.skew import find_hot_keys
from merchlake.plans.orders.book import IS_PAID, OrderMartInputs
from merchlake.plans.orders.coupons import sum_applied_discounts
from merchlake.plans.orders.products import is_reportable
from merchlake.sources.tables import Source, read_table

# The mart's inclusion checks, in the order they are applied to a payment.
FIRST_FAILED_CHECK_SQL = """CASE
    WHEN dt IS NULL THEN 'NO_COMPLETION_TIME'
    WHEN payment_in_time IS NOT TRUE THEN 'PAYMENT_LOAD_DAY'
    WHEN order_completed IS NULL THEN 'NO_ORDER'
    WHEN NOT order_completed THEN 'ORDER_NOT_COMPLETED'
    WHEN order_day IS DISTINCT FROM dt THEN 'ORDER_OTHER_DAY'
    WHEN order_in_time IS NOT TRUE THEN 'ORDER_LOAD_DAY'
    WHEN has_product IS NULL THEN 'NO_LINE_THAT_DAY'
    WHEN NOT has_product THEN 'PRODUCT_EXCLUDED'
END"""


def mart_leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return successful payments excluded from the order mart, each with its first failed check."""
    inputs = OrderMartInputs(spark, source)
    payments = (
        inputs.loaded("payment_ro")
        .filter(IS_PAID)
        .withColumn("dt", business_day("completed_at"))
        .withColumn("payment_in_time", is_loaded_on_time("dt"))
        .selectExpr(
            "id AS payment_id",
            "ref_id AS order_id",
            "amount",
            "requested_currency",
            "dt",
            "payment_in_time",
        )
        .distinct()
    )
    return (
        inputs.orders_with_many_payments.join(
            payments, _evaluate_order_checks(inputs), "left"
        )
        .withColumn("reason", expr(FIRST_FAILED_CHECK_SQL))
        .filter("reason IS NOT NULL")
        .selectExpr(
            "payment_id",
            "order_id",
            "reason",
            "double(amount) AS amount",
            "requested_currency AS currency",
        )
    )


def _evaluate_order_checks(inputs: OrderMartInputs) -> DataFrame:
    """Evaluate the mart's inclusion checks for each order on its completion day."""
    products = (
        inputs.lines.filter(is_reportable())
        .selectExpr("order_product_id", "dt", "true AS reported")
        .distinct()
    )
    hot_products = find_hot_keys(
        inputs.loaded("order_line_ro"), "order_product_id", ["id"]
    )
    product_flags = (
        hot_products.join(inputs.lines, products, "left", also_on=["dt"])
        .groupBy("order_id", col("dt").alias("order_day"))
        .agg((count("reported") > 0).alias("has_product"))
    )
    return (
        inputs.loaded("orders_ro")
        .withColumn("order_day", business_day("completed_at"))
        .withColumn("order_in_time", is_loaded_on_time("order_day"))
        .selectExpr(
            "id AS order_id",
            "status <=> 'COMPLETED' AS order_completed",
            "order_day",
            "order_in_time",
        )
        .join(product_flags, ["order_id", "order_day"], "left")
    )


def order_amount_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed orders whose paid amount differs from line amounts plus delivery fees minus discounts.

    Delivery fees are counted once per bundle. Null amounts are treated as 0, so orders without lines are checked too.
    """
    component_cols = ("line_amount", "fee_amount", "discount_amount")
    line_totals = (
        read_table(spark, source, "order_line_ro")
        .groupBy("order_id", "order_bundle_id")
        .agg(
            F.sum("base_currency_amount").alias("line_amount"),
            F.max("base_currency_delivery_fee").alias("fee_amount"),
            F.sum(sum_applied_discounts("coupons")).alias("discount_amount"),
        )
        .groupBy("order_id")
        .agg(*sums(*component_cols))
    )
    return cast_decimals_to_double(
        read_table(spark, source, "orders_ro")
        .filter("status = 'COMPLETED'")
        .selectExpr("id AS order_id", "base_currency_payment_amount AS order_amount")
        .join(line_totals, "order_id", "left")
        .withColumns(
            {name: or_zero(name) for name in ("order_amount", *component_cols)}
        )
        .withColumn(
            "gap", expr("order_amount - (line_amount + fee_amount - discount_amount)")
        )
        .filter("gap <> 0")
    )


def double_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with multiple successful payments. The mart counts their lines once per payment.

    ``surplus`` is the refund due: the amount paid in excess of the order amount, net of cancellations.
    It is null if any payment is not in the order's currency or an amount is missing.
    """
    payments = (
        read_table(spark, source, "payment_ro")
        .filter(IS_PAID)
        .withColumn("kept", col("amount") - or_zero("canceled_amount"))
        .select("id", "ref_id", "completed_at", "requested_currency", "kept")
        .distinct()
        .groupBy(col("ref_id").alias("order_id"))
        .agg(
            count("*").alias("payment_cnt"),
            F.min("completed_at").alias("first_paid_at"),
            F.max("completed_at").alias("last_paid_at"),
            F.sum("kept").alias("kept"),
            expr(
                "every(kept IS NOT NULL AND requested_currency IS NOT NULL) AS all_known"
            ),
            expr(
                "if(min(requested_currency) = max(requested_currency), min(requested_currency), NULL) AS paid_in"
            ),
        )
        .filter("payment_cnt > 1")
    )
    orders = read_table(spark, source, "orders_ro").withColumnRenamed("id", "order_id")
    is_comparable = (
        "all_known AND paid_in = payment_currency AND payment_amount IS NOT NULL"
    )
    return cast_decimals_to_double(
        payments.join(orders, "order_id", "left").selectExpr(
            "order_id",
            "user_id",
            "payment_cnt",
            "first_paid_at",
            "last_paid_at",
            "payment_currency",
            f"if({is_comparable}, greatest(kept - payment_amount, 0), NULL) AS surplus",
        )
    )

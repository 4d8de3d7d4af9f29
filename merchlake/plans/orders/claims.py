"""Cancellations, returns and exchanges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr, lit

from merchlake.functions.days import business_day, load_day, week_start
from merchlake.functions.numbers import total, cast_decimals_to_double
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.orders.book import OrderMartInputs, sold_lines
from merchlake.sources.tables import Source, read_table

# Matches claims on purchased goods, as opposed to free rewards.
IS_PURCHASED = "type = 'PURCHASED'"

CLAIM_QUANTITIES = {
    "cancel_qty": "CANCEL",
    "return_qty": "RETURN",
    "exchange_qty": "EXCHANGE",
}


def aggregate_daily_claims(inputs: OrderMartInputs) -> DataFrame:
    """Compute the `claim_rollup` rows for ``inputs.period``, keeping amounts as exact decimals."""
    same_day_fees = F.filter(
        "delivery_fees", lambda fee: business_day(fee["updated_at"]) == col("dt")
    )
    line_claims = (
        inputs.dated("claim_line_ro", "updated_at")
        .filter(f"{IS_PURCHASED} AND refund_amount IS NOT NULL")
        .withColumn("fee", explode_outer(same_day_fees))
        .groupBy(
            "dt", "order_id", "order_line_id", "order_bundle_id", "refund_currency"
        )
        .agg(
            F.sum("quantity").alias("quantity"),
            business_day(F.max("claim_updated_at")).alias("claim_dt"),
            F.sum("refund_amount").alias("refund_amount"),
            F.sum(
                F.abs("fee.refunded_delivery_fee") + col("fee.return_delivery_fee")
            ).alias("fee"),
        )
    )
    # A claim applies to its load day +/- 1 day. Exploding those days turns a range join into an equi-join.
    order_refunds = (
        inputs.loaded("claim_line_ro")
        .select("order_id", "claim_id", "refund_amount", load_day().alias("load_day"))
        .selectExpr(
            "order_id",
            "claim_id",
            "refund_amount",
            "explode(array(load_day - 1, load_day, load_day + 1)) dt",
        )
        .distinct()
        .groupBy("order_id", "dt")
        .agg(F.sum("refund_amount").alias("final_refund_amount"))
    )
    return inputs.orders_with_many_claims.join(
        line_claims, order_refunds, also_on=["dt"]
    ).selectExpr(
        "dt",
        "order_id",
        "order_line_id",
        "order_bundle_id",
        "refund_currency",
        "quantity",
        "claim_dt",
        "refund_amount",
        "final_refund_amount",
        "fee AS total_claim_delivery_fee",
    )


def claim_rollup(
    spark: SparkSession, source: Source, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Aggregate claimed quantity, refunds and delivery fees by day, order line and refund currency.

    A claim line is counted once per same-day delivery fee entry and holds the refund for the entire claim,
    so ``refund_amount`` must not be summed across lines. ``final_refund_amount`` is the order total with
    each claim counted once. Currencies are not converted.
    """
    return cast_decimals_to_double(
        aggregate_daily_claims(OrderMartInputs(spark, source, period))
    )


def product_claim_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each product's sold units that were cancelled, returned or exchanged, by week of sale.

    Includes claims from any date, unlike the order mart, which includes only claims made on the day of payment.
    """
    claims = (
        read_table(spark, source, "claim_line_ro")
        .filter(IS_PURCHASED)
        .groupBy("order_line_id")
        .agg(
            *(
                total("quantity", col("claim_type") == code).alias(name)
                for name, code in CLAIM_QUANTITIES.items()
            )
        )
        .withColumn("claimed", lit(True))
    )
    return (
        sold_lines(spark, source)
        .join(claims, "order_line_id", "left")
        .groupBy(
            "product_id", week_start(business_day("created_at")).alias("week_start")
        )
        .agg(
            count("*").alias("line_cnt"),
            F.sum("quantity").alias("sold_qty"),
            count("claimed").alias("claimed_line_cnt"),
            *(total(name).alias(name) for name in CLAIM_QUANTITIES),
        )
        .withColumn(
            "claim_rate",
            expr("try_divide(cancel_qty + return_qty + exchange_qty, sold_qty)"),
        )
    )

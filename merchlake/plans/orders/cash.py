"""Cash flow by transaction day. The order mart includes only refunds made on the day of payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from merchlake.functions.days import business_day
from merchlake.functions.numbers import total, cast_decimals_to_double
from merchlake.operators.frames import union_by_name
from merchlake.operators.picks import first_per_key
from merchlake.plans.orders.book import IS_PAID
from merchlake.plans.orders.fx import extract_exchange_rate, convert_to_krw
from merchlake.sources.tables import Source, read_table


def _read_cash_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Read deduplicated payments and refunds with ``order_id``, ``amount``, ``currency``, ``at`` and ``is_refund``."""
    payments = (
        read_table(spark, source, "payment_ro")
        .filter(IS_PAID)
        .selectExpr(
            "id",
            "ref_id AS order_id",
            "amount",
            "requested_currency AS currency",
            "completed_at AS at",
        )
        .distinct()
    )
    refunds = (
        read_table(spark, source, "claim_line_ro")
        .withColumnsRenamed(
            {
                "refund_amount": "amount",
                "refund_currency": "currency",
                "claim_updated_at": "at",
            }
        )
        .select("id", "claim_id", "status", "order_id", "amount", "currency", "at")
        .transform(first_per_key, ["claim_id"], ["id"])
        .filter("status = 'REFUNDED'")
    )
    transactions = union_by_name(
        [
            payments.withColumn("is_refund", lit(False)),
            refunds.withColumn("is_refund", lit(True)),
        ]
    )
    return transactions.dropna(subset=["amount", "at"])


def daily_cash_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payments and refunds by currency and the business day they occurred, including KRW totals.

    A foreign currency transaction uses its order's exchange rate if the currencies match. Transactions without a
    rate are excluded from the KRW totals and counted in ``unconverted_cnt``.
    """
    rates = (
        read_table(spark, source, "orders_ro")
        .filter("payment_currency <> 'KRW'")
        .withColumn("exchange_rate", extract_exchange_rate())
        .selectExpr("id AS order_id", "payment_currency AS currency", "exchange_rate")
    )
    # KRW needs no rate lookup. Other transactions are pre-aggregated per order to avoid skew in the join.
    order_id = when(col("currency") != "KRW", col("order_id")).alias("order_id")
    is_refund = col("is_refund")
    return cast_decimals_to_double(
        _read_cash_transactions(spark, source)
        .groupBy(
            business_day("at").alias("cash_day"), "currency", "is_refund", order_id
        )
        .agg(count("*").alias("entries"), F.sum("amount").alias("amount"))
        .join(rates, ["order_id", "currency"], "left")
        .withColumn("won", convert_to_krw("amount", "currency"))
        .groupBy("cash_day", "currency")
        .agg(
            total("entries", ~is_refund).alias("payment_cnt"),
            total("amount", ~is_refund).alias("paid_amount"),
            total("entries", is_refund).alias("refund_cnt"),
            total("amount", is_refund).alias("refund_amount"),
            total(when(is_refund, -col("amount")).otherwise(col("amount"))).alias(
                "net_amount"
            ),
            total("won", ~is_refund).alias("paid_krw"),
            total("won", is_refund).alias("refund_krw"),
            total("entries", col("won").isNull()).alias("unconverted_cnt"),
        )
    )

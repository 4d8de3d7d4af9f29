"""Streaming hourly sales metrics from payments and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    to_date,
    when,
)

from merchlake.functions.days import truncate_to_business_hour
from merchlake.functions.numbers import total, cast_decimals_to_double
from merchlake.operators.frames import union_by_name
from merchlake.plans.orders.book import IS_PAID
from merchlake.sources.output import Output
from merchlake.streaming.runtime import run_until_caught_up, read_stream

HOURLY_TABLE = "paid_orders_hourly"
HOURLY_KEY_COLUMNS = ["hour_start", "payment_currency"]
METRIC_COLUMNS = ("order_cnt", "buyer_cnt", "krw_amount")
HOURLY_SCHEMA = """
    hour_start timestamp_ntz, payment_currency string, order_cnt bigint, buyer_cnt bigint, krw_amount decimal(38,2)"""

# Maximum gap between the completion times of an order and a matching payment. Must be under 30 minutes.
JOIN_WINDOW_MINUTES = 10


def _join_paid_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Join completed orders to their payments, returning one row per matching payment.

    The payment hour is part of the join key, so an order with many payments is spread across tasks and compared
    only with payments close in time. An order near an hour boundary is replicated into both hours.
    """
    tolerance = expr(f"INTERVAL {JOIN_WINDOW_MINUTES} MINUTES")
    window_start = col("completed_at") - tolerance
    window_end = col("completed_at") + tolerance
    successful_payments = (
        payments.filter(IS_PAID)
        .selectExpr("ref_id AS id", "completed_at AS paid_at")
        .withColumn("paid_hour", truncate_to_business_hour("paid_at"))
    )
    return (
        orders.filter("status = 'COMPLETED'")
        .withColumn(
            "paid_hour",
            explode(
                array_distinct(
                    array(
                        truncate_to_business_hour(window_start),
                        truncate_to_business_hour(window_end),
                    )
                )
            ),
        )
        .join(successful_payments, ["id", "paid_hour"])
        .filter(col("paid_at").between(window_start, window_end))
    )


def _deduplicate_orders_and_buyers(paid_orders: DataFrame) -> DataFrame:
    """Emit one row per distinct paid order and one per distinct buyer within each hour and currency.

    This makes the distinct buyer count additive across micro-batches, like the other metrics.
    """
    unpivot_expr = (
        "stack(2, id, base_currency_payment_amount, NULL, NULL, NULL, user_id)"
    )
    return (
        paid_orders.withColumn("hour_start", truncate_to_business_hour("completed_at"))
        .selectExpr(
            *HOURLY_KEY_COLUMNS, f"{unpivot_expr} AS (order_id, krw_amount, user_id)"
        )
        .dropDuplicates([*HOURLY_KEY_COLUMNS, "order_id", "user_id"])
    )


def _merge_batch_idempotently(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Add a micro-batch to the stored hourly totals. Each row tracks its last batch ID, so replays are ignored."""
    is_stored = col("is_stored")
    is_replay = (count("*") > 1) & (F.min("batch_id") == F.max("batch_id"))
    metrics = (
        when(is_replay, total(name, is_stored)).otherwise(total(name)).alias(name)
        for name in METRIC_COLUMNS
    )
    combined_df = union_by_name([stored.withColumn("is_stored", lit(True)), added])
    return combined_df.groupBy(*HOURLY_KEY_COLUMNS, "day").agg(
        *metrics, F.max("batch_id").alias("batch_id")
    )


def stream_paid_orders_hourly(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Incrementally update paid order counts, distinct buyer counts and KRW amounts per business hour and currency.

    An order is counted once when a payment matches it, regardless of arrival order or the number of payments.
    Each micro-batch reads and rewrites only the affected day partitions.
    """
    output = Output(spark, out)
    payments, orders = (
        read_stream(spark, source, name, output) for name in ("payment_ro", "orders_ro")
    )
    deduplicated_df = _deduplicate_orders_and_buyers(
        _join_paid_orders(payments, orders)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(
            *HOURLY_KEY_COLUMNS, to_date("hour_start").alias("day")
        ).agg(
            count("order_id").alias("order_cnt"),
            count("user_id").alias("buyer_cnt"),
            total("krw_amount").cast("decimal(38,2)").alias("krw_amount"),
            lit(batch_id).cast("long").alias("batch_id"),
        )
        output.merge(HOURLY_TABLE, batch_totals, "day", _merge_batch_idempotently)

    run_until_caught_up(
        deduplicated_df.writeStream.foreachBatch(write_batch), output, HOURLY_TABLE
    )
    return cast_decimals_to_double(output.read(HOURLY_TABLE, HOURLY_SCHEMA))

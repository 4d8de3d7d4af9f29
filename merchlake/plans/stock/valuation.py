"""Valuation, days of cover and aging of on-hand stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, datediff, least, try_divide, when

from merchlake.functions.days import business_day
from merchlake.functions.numbers import (
    clamp_non_negative,
    multiply_and_truncate,
    or_zero,
    parse_decimal,
    total,
)
from merchlake.operators.windows import group_sum, with_global_windows, running_sum
from merchlake.plans.stock.events import (
    INCOMING,
    deduplicate_events,
    last_log_day,
    sum_outflow_per_sku,
    read_stock_log,
    sum_stock_per_sku,
    read_stock_snapshot,
)
from merchlake.plans.stock.skus import read_active_skus, compute_net_amount
from merchlake.sources.scratch import materialize
from merchlake.sources.tables import Source

OUTFLOW_DAYS = 28

# A SKU is in class A or B if higher-ranked SKUs account for less than this percentage of the total value.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def stock_cover_and_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each active SKU's stock value net of tax, ABC class and days of cover for its available stock.

    Days of cover assumes that outflow continues at the rate of the log's last four weeks. Value and class
    are null for SKUs without a parseable price.
    """
    stock_log = read_stock_log(spark, source)
    recent_events = stock_log.filter(
        business_day("updated_at") > date_sub(last_log_day(stock_log), OUTFLOW_DAYS)
    )
    price = when(col("price_amount").rlike(r"^\d"), parse_decimal(col("price_amount")))
    valued_skus = (
        sum_stock_per_sku(spark, source)
        .join(read_active_skus(spark, source), "sku_id")
        .join(sum_outflow_per_sku(recent_events), "sku_id", "left")
        .select(
            "sku_id",
            "physical_qty",
            "available_qty",
            or_zero("outflow").alias("outflow_qty"),
            try_divide(
                clamp_non_negative("available_qty") * OUTFLOW_DAYS, "outflow"
            ).alias("cover_days"),
            compute_net_amount(
                multiply_and_truncate(price, clamp_non_negative("physical_qty"))
            ).alias("stock_value"),
        )
    )
    return _with_value_class(materialize(valued_skus))


def _with_value_class(skus: DataFrame) -> DataFrame:
    value = or_zero("stock_value").cast("decimal(20,0)")
    measures = {"value_so_far": running_sum(value), "total_value": group_sum(value)}
    ranked = with_global_windows(
        skus.withColumn("by_value", -col("stock_value")),
        ["by_value", "sku_id"],
        measures,
    )
    preceding_value_x100 = (col("value_so_far") - value) * 100
    total_value = col("total_value")
    value_class = (
        when(preceding_value_x100 < total_value * CLASS_A_PERCENT, "A")
        .when(preceding_value_x100 < total_value * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        *skus.columns,
        when(col("stock_value").isNotNull(), value_class).alias("value_class"),
    )


def stock_age_fifo(spark: SparkSession, source: Source) -> DataFrame:
    """Bucket the on-hand units of each stock record by days since receipt, assuming FIFO.

    Under FIFO, on-hand units come from the latest receipts. The quantity below a given age is therefore the sum
    of receipts below that age, capped at the on-hand quantity, so receipts do not need to be sorted. Units not
    covered by any receipt in the log have an unknown age.
    """
    stock_log = read_stock_log(spark, source)
    age = datediff(last_log_day(stock_log), business_day("updated_at")).alias("age")
    receipt_totals = (
        deduplicate_events(
            stock_log.filter(f"type = '{INCOMING}' AND delta > 0"),
            "stock_id",
            "delta",
            age,
        )
        .groupBy("stock_id")
        .agg(
            total("delta", col("age") < 7).alias("under_7"),
            total("delta", col("age") < 28).alias("under_28"),
            total("delta").alias("any_age"),
        )
    )
    return (
        read_stock_snapshot(spark, source)
        .filter("physical_quantity > 0")
        .join(receipt_totals, "stock_id", "left")
        .withColumns(
            {
                name: least(or_zero(name), "physical_quantity")
                for name in ("under_7", "under_28", "any_age")
            }
        )
        .selectExpr(
            "stock_id",
            "sku_id",
            "physical_quantity AS on_hand_qty",
            "under_7 AS qty_0_6",
            "under_28 - under_7 AS qty_7_27",
            "any_age - under_28 AS qty_28_plus",
            "physical_quantity - any_age AS qty_unknown",
        )
    )

"""Distinct buyer counts and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    when,
)

from merchlake.functions.days import business_day, week_start
from merchlake.functions.numbers import (
    integer_divide,
    sums,
    total,
    cast_decimals_to_double,
)
from merchlake.functions.sketches import SKETCH_PRECISION
from merchlake.sources.tables import Source, read_table


def _read_completed_orders(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "orders_ro")
        .filter(
            "status = 'COMPLETED' AND user_id IS NOT NULL AND completed_at IS NOT NULL"
        )
        .withColumn("sales_day", business_day("completed_at"))
        .withColumnRenamed("id", "order_id")
    )


def buyer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention and spend for buyer cohorts defined by first-purchase week.

    Orders are pre-aggregated to one row per buyer and week, so frequent buyers carry no extra weight.
    """
    cohort_size = F.max(when(col("week_offset") == 0, col("buyer_cnt"))).over(
        Window.partitionBy("cohort_week")
    )
    return cast_decimals_to_double(
        _read_completed_orders(spark, source)
        .groupBy("user_id", week_start(col("sales_day")).alias("week"))
        .agg(
            count("*").alias("order_cnt"),
            total("base_currency_payment_amount").alias("krw_amount"),
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn(
            "week_offset",
            integer_divide(datediff("week", "cohort_week"), lit(7)).cast("int"),
        )
        .groupBy("cohort_week", "week_offset")
        .agg(count("*").alias("buyer_cnt"), *sums("order_cnt", "krw_amount"))
        .withColumn("retention", col("buyer_cnt") / cohort_size)
    )


def approx_rolling_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each partner's distinct buyers per day and over rolling 7- and 28-day windows.

    Builds one HyperLogLog sketch per partner and day. The longer windows merge those sketches, so no
    order is read or shuffled more than once.
    """

    def estimate_rolling_buyers(days: int) -> Column:
        window = (
            Window.partitionBy("biz_partner_id")
            .orderBy(unix_date("sales_day"))
            .rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(hll_union_agg("buyers").over(window)).alias(
            f"buyers_{days}d"
        )

    order_partners = (
        read_table(spark, source, "order_line_ro")
        .select("order_id", "biz_partner_id")
        .dropna()
        .distinct()
    )
    return (
        order_partners.join(_read_completed_orders(spark, source), "order_id")
        .groupBy("biz_partner_id", "sales_day")
        .agg(hll_sketch_agg("user_id", SKETCH_PRECISION).alias("buyers"))
        .select(
            "biz_partner_id", "sales_day", *map(estimate_rolling_buyers, (1, 7, 28))
        )
    )

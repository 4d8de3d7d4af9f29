"""Top product rankings and search keywords for the weekly reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, countDistinct, desc, lit, to_date

from merchlake.functions.days import week_start
from merchlake.functions.numbers import total
from merchlake.functions.text import core_keyword
from merchlake.operators.picks import top_per_key
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.orders.book import OrderMartInputs
from merchlake.plans.orders.mart import build_ranked_paid_lines
from merchlake.sources.tables import Source, read_table

TOP_PRODUCTS = 5


def rank_products_by_buyers(
    mart: DataFrame, top: int, as_one_from: date | None = None
) -> DataFrame:
    """Compute `top_products_by_buyers` from ``mart``. With ``as_one_from``, rank all rows under that ``week_start``."""
    period_start = (
        lit(as_one_from) if as_one_from else week_start(to_date("completed_dt"))
    )
    sort_order = [desc("buyer_cnt"), "product_name", asc_nulls_last("artist_name")]
    return (
        mart.filter("product_name <> ''")
        .groupBy(period_start.alias("week_start"), "product_name", "artist_name")
        .agg(
            countDistinct("user_id").alias("buyer_cnt"),
            countDistinct("order_id").alias("order_cnt"),
            total("krw_amount", col("amt_rk") == 1).cast("bigint").alias("gmv"),
        )
        .transform(top_per_key, "week_start", sort_order, top)
        .select(
            "week_start",
            "position",
            "product_name",
            "artist_name",
            "buyer_cnt",
            "order_cnt",
            "gmv",
        )
    )


def top_products_by_buyers(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_DAYS,
    top: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each week's top products by distinct buyers in the order mart, including cancelled purchases.

    ``gmv`` attributes the full order amount to the product on its first line, so orders are not double-counted.
    """
    return rank_products_by_buyers(
        build_ranked_paid_lines(OrderMartInputs(spark, source, period)), top
    )


def product_core_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct product name in the order lines with its core search keyword."""
    product_names = (
        read_table(spark, source, "order_line_ro")
        .select("product_name")
        .dropna()
        .distinct()
    )
    return product_names.withColumn("keyword", core_keyword("product_name"))

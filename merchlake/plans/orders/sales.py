"""Partner sales rollups and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct, grouping, when

from merchlake.functions.numbers import total, cast_decimals_to_double
from merchlake.operators.pairs import find_frequent_pairs
from merchlake.operators.picks import first_per_key
from merchlake.operators.skew import find_hot_keys
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.orders.book import OrderMartInputs, sold_lines
from merchlake.plans.orders.paid_lines import build_paid_lines
from merchlake.sources.tables import Source


def partner_sales_rollup(
    spark: SparkSession, source: Source, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Aggregate monthly sales by partner and business model, with partner and month subtotals.

    Each order line counts once, cancelled or not, under the business model and partner that sort first.
    Claims and coupons only fan out mart lines, so the job starts from the paid lines. Distinct buyers and orders
    are counted separately at each ``level``.
    """
    lines = build_paid_lines(OrderMartInputs(spark, source, period)).selectExpr(
        "order_line_id",
        "order_id",
        "left(string(completed_dt), 7) AS sales_month",
        "bm_type",
        "partner_id IS NULL AS no_partner",
        "partner_id",
        "user_id IS NULL AS no_user",
        "string(user_id) AS user_id",
        "quantity",
        "line_krw_amount",
    )
    group_keys = ["sales_month", "partner_id", "bm_type"]
    level = when(grouping("partner_id") == 1, "month").when(
        grouping("bm_type") == 1, "partner"
    )
    return cast_decimals_to_double(
        first_per_key(
            lines,
            ["order_line_id"],
            ["bm_type", "no_partner", "partner_id", "no_user", "user_id"],
        )
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.otherwise("model").alias("level"),
            countDistinct("user_id").alias("buyer_cnt"),
            countDistinct("order_id").alias("order_cnt"),
            count("*").alias("line_cnt"),
            total("quantity").alias("quantity"),
            total("line_krw_amount").alias("line_krw_amount"),
        )
        .select(
            "level",
            *group_keys,
            "buyer_cnt",
            "order_cnt",
            "line_cnt",
            "quantity",
            "line_krw_amount"
        )
    )


def products_bought_together(
    spark: SparkSession, source: Source, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs sold together in at least ``min_orders`` orders, as candidates for new kits.

    ``lift`` is the ratio of a pair's observed frequency to that expected if the products sold independently.
    """
    basket_items = (
        sold_lines(spark, source)
        .selectExpr("order_id AS basket", "product_id AS item")
        .filter("item IS NOT NULL")
    )
    orders_per_product = basket_items.groupBy("item").agg(countDistinct("basket"))
    total_orders = basket_items.agg(countDistinct("basket").cast("double")).scalar()
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_cnt"
    )

    hot_keys = find_hot_keys(basket_items, "item")
    pairs = hot_keys.renamed("product_a", ["product_b"]).join(
        pairs, orders_per_product.toDF("product_a", "a_cnt")
    )
    pairs = hot_keys.renamed("product_b", ["product_a"]).join(
        pairs, orders_per_product.toDF("product_b", "b_cnt")
    )
    lift = col("pair_cnt") * total_orders / (col("a_cnt").cast("double") * col("b_cnt"))
    return pairs.select(
        "product_a", "product_b", "pair_cnt", "a_cnt", "b_cnt", lift.alias("lift")
    )

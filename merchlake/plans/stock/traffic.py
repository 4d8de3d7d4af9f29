"""Heavy-hitter SKU detection in the stock log."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from merchlake.functions.days import business_day, week_start
from merchlake.functions.numbers import sums
from merchlake.functions.sketches import sketch_merge_salt
from merchlake.plans.stock.events import read_stock_log
from merchlake.sources.tables import Source


def heavy_hitter_skus(
    spark: SparkSession, source: Source, *, min_share: float = 0.002
) -> DataFrame:
    """Return approximate counts for SKUs with at least ``min_share`` of a week's log rows, including duplicates.

    Weekly frequent-items sketches are built in a single pass, so only fixed-size sketches are shuffled. The count
    error is less than ``min_share / 4`` of the week's rows. The threshold is lowered by that bound, so there are
    no false negatives and no SKU below ``min_share / 2`` is returned.
    """
    error_bound = min_share / 4
    # A sketch that tracks m items has a maximum error of 3.5 / m of the total row count.
    max_items_tracked = math.ceil(3.5 / error_bound)
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    return (
        read_stock_log(spark, source)
        .groupBy(
            week_start(business_day("updated_at")).alias("week_start"),
            sketch_merge_salt(),
        )
        .agg(
            expr(f"approx_top_k_accumulate(sku_id, {max_items_tracked}) AS sketch"),
            count("*").alias("week_rows"),
        )
        .groupBy("week_start")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            *sums("week_rows"),
        )
        .selectExpr(
            "week_start", f"inline({top_k_expr}) AS (sku_id, approx_rows)", "week_rows"
        )
        .filter(col("approx_rows") >= col("week_rows") * (min_share - error_bound))
    )

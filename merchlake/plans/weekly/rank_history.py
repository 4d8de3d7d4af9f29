"""Product rank history across the weekly exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_subtract, unix_date

from merchlake.functions.numbers import cast_decimals_to_double
from merchlake.operators.picks import last_per_key
from merchlake.operators.windows import with_rank
from merchlake.plans.weekly.exports import (
    BUYER_WEIGHT,
    NAME_COLUMNS,
    VISITOR_WEIGHT,
    scored_products,
)
from merchlake.plans.weekly.reports import conversion_pct
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source, read_table

METRIC_COLUMNS = ("visitor_cnt", "buyer_cnt", "gmv", "score")


def product_rank_history(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    visitor_weight: float = VISITOR_WEIGHT,
    buyer_weight: float = BUYER_WEIGHT,
) -> DataFrame:
    """Compute each product's weekly rank, conversion rate and week-over-week changes from the exports.

    Columns are resolved from each file's header, so their order does not matter. Rows are deduplicated by week, product
    and artist, keeping the last line of the latest file. Tied scores share a rank. ``prev_rank`` and both change columns
    are null unless the product was listed exactly seven days earlier. Invalid lines are quarantined.
    """
    output = Output(spark, out)
    files = read_table(spark, source, "landed_files").filter("week_start IS NOT NULL")
    scoring_context = scored_products(
        files, output, visitor_weight, buyer_weight, by_name=True
    )
    with scoring_context as scored, working_folder(spark) as scratch_dir:
        export_rows = scored.select(
            "week_start", *NAME_COLUMNS, *METRIC_COLUMNS, "file_id", "line_no"
        )
        products = last_per_key(
            export_rows, ["week_start", *NAME_COLUMNS], ["file_id", "line_no"]
        )
        products = materialize(
            products.withColumn("by_score", -col("score")), scratch_dir
        )
        history = with_rank(
            products, "week_rank", "week_start", "by_score", NAME_COLUMNS, scratch_dir
        ).select(
            "week_start",
            *NAME_COLUMNS,
            *METRIC_COLUMNS,
            conversion_pct().alias("conversion_pct"),
            "week_rank",
            _previous_week_value("week_rank").alias("prev_rank"),
            try_subtract("visitor_cnt", _previous_week_value("visitor_cnt")).alias(
                "visitor_change"
            ),
            try_subtract("buyer_cnt", _previous_week_value("buyer_cnt")).alias(
                "buyer_change"
            ),
        )
        return output.write("product_rank_history", cast_decimals_to_double(history))


def _previous_week_value(metric: str) -> Column:
    """Return the metric from seven days earlier. Window partitions stay small, with at most one row per product and day."""
    return F.max(metric).over(
        Window.partitionBy(*NAME_COLUMNS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )

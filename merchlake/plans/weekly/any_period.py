"""Product and trend report for an arbitrary date range. Weekly search responses are merged across the range."""

from datetime import date, datetime, timedelta
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    flatten,
    lit,
    sort_array,
    struct,
    weekday,
    when,
)

from merchlake.defaults import TREND_PERIOD
from merchlake.functions.days import BUSINESS_ZONE
from merchlake.periods import Period
from merchlake.plans.orders.mart_store import load_mart_incrementally
from merchlake.plans.weekly.articles import (
    parse_raw_articles,
    parse_raw_posts,
    select_articles,
    select_posts,
)
from merchlake.plans.weekly.products import TOP_PRODUCTS, rank_products_by_buyers
from merchlake.plans.weekly.reports import SearchResults, write_product_report
from merchlake.plans.weekly.responses import in_reported_week
from merchlake.plans.weekly.search import compare_points, trend_responses
from merchlake.sources.output import Output
from merchlake.sources.tables import Source, read_table


def trend_report(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    start_day: date | None = None,
    end_day: date | None = None,
    top: int = TOP_PRODUCTS,
) -> DataFrame:
    """Report the top products by buyer count for a date range, with search trends, news and fan posts.

    By default the range ends today and covers seven days. Products are ranked once for the whole period, from the
    order mart stored in ``out``. Each overlapping week contributes its latest responses, and invalid ones are skipped.
    Each day's search index is compared with the value a week earlier in the same response, as scales vary by response.
    """
    end_day = end_day or datetime.now(ZoneInfo(BUSINESS_ZONE)).date()
    period = Period(start_day or end_day - timedelta(days=6), end_day)
    output = Output(spark, out)
    top_products = rank_products_by_buyers(
        load_mart_incrementally(source, output, period), top, as_one_from=period.first
    )
    top_products = top_products.select(
        lit(period.first).alias("start_day"), lit(period.last).alias("end_day"), "*"
    )

    # Reports join to files on ``week_start``, so give every week the same join key to produce a single report.
    files = (
        read_table(spark, source, "landed_files")
        .filter(
            Period(Period.week_of(period.first).first, period.last).has_day(
                "week_start"
            )
        )
        .filter(weekday("week_start") == 0)
        .withColumns({"own_week": col("week_start"), "week_start": lit(period.first)})
    )
    return write_product_report(
        output,
        "period_report",
        top_products,
        files,
        partial(_build_search_results, period),
    ).drop("week_start")


def period_trend_report(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    period: Period = TREND_PERIOD,
    top: int = TOP_PRODUCTS,
) -> DataFrame:
    """Run `trend_report` for the given period, which need not align with calendar weeks."""
    return trend_report(
        spark, source, out=out, start_day=period.first, end_day=period.last, top=top
    )


def _build_search_results(period: Period, files: DataFrame) -> SearchResults:
    files = files.withColumn("week_start", col("own_week"))

    def in_period(day: Column) -> Column:
        return day.between(period.first, period.last)

    def filter_points(lag_days: int) -> Column:
        def is_in_range(point: Column) -> Column:
            day = date_add(point["period"], lag_days)
            return in_period(day) & in_reported_week(day)

        return F.filter("entries", is_in_range)

    def merge_responses(responses: DataFrame, **array_columns: Column) -> DataFrame:
        """Concatenate each keyword's arrays, latest week first. Each keyword has at most one response per week."""
        valid_response = when(
            col("entries").isNotNull(), struct("week_start", *array_columns)
        )
        sorted_responses = sort_array(collect_list(valid_response), asc=False)
        flattened_columns = (
            flatten(sorted_responses[name]).alias(name) for name in array_columns
        )
        merged = (
            responses.withColumns(array_columns)
            .groupBy("keyword")
            .agg(*flattened_columns, count("entries").alias("usable"))
        )
        return merged.filter("usable > 0").withColumn("week_start", lit(period.first))

    return SearchResults(
        compare_points(
            merge_responses(
                trend_responses(files),
                daily=filter_points(0),
                week_before=filter_points(7),
            )
        ),
        select_articles(
            merge_responses(parse_raw_articles(files), entries=col("entries")),
            in_period,
        ),
        select_posts(merge_responses(parse_raw_posts(files), entries=col("entries"))),
    )

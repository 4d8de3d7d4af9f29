"""Daily search index by keyword. Each response covers two weeks and is independently normalized to 100."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    bround,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    map_from_entries,
    struct,
    transform,
    trim,
    try_divide,
    try_element_at,
    when,
)

from merchlake.functions.days import business_day, parse_iso_date
from merchlake.functions.json_text import number, parse_records
from merchlake.functions.numbers import or_zero, rounded_ratio
from merchlake.plans.orders.book import sold_lines
from merchlake.plans.weekly.responses import (
    KEYWORD_WEEK_KEYS,
    in_reported_week,
    get_latest_responses,
    one_row_per_entry,
    store_and_report,
)
from merchlake.sources.output import Output
from merchlake.sources.tables import Source, read_table

# A percentage change beyond this threshold is classified as rising or falling; anything else is flat.
NOTABLE_CHANGE_PCT = 5
RISING = "상승"
FALLING = "하락"
FLAT = "보합"

MIN_CORRELATION_POINTS = 3

# JSON path to the data points in a trend file.
POINTS_PATH = ("results", "data")


def parse_index_points() -> Column:
    """Parse the (``period``, ``ratio``) points from a trend file's ``body``; null if it has no data array.

    Entries without a valid date or a numeric ratio are skipped. If an entry has duplicate keys, the last value is used.
    """
    entries = parse_records("body", POINTS_PATH, "period string, ratio variant")
    points = transform(
        entries,
        lambda entry: struct(
            parse_iso_date(entry["period"]).alias("period"),
            number(entry["ratio"]).alias("ratio"),
        ),
    )
    return F.filter(
        points, lambda point: point["period"].isNotNull() & point["ratio"].isNotNull()
    )


def trend_responses(files: DataFrame) -> DataFrame:
    """Return the latest trend response per keyword and week, with its points parsed into ``entries``."""
    return get_latest_responses(files, "trend", parse_index_points())


def with_week_over_week(responses: DataFrame) -> DataFrame:
    """Add both weeks' mean index, ``change_pct``, ``direction`` and the week's ``daily`` points; null if unusable."""

    def get_week_points(weeks_back: int) -> Column:
        return F.filter(
            "entries", lambda point: in_reported_week(point["period"], weeks_back)
        )

    return compare_points(
        responses.withColumns(
            {"daily": get_week_points(0), "week_before": get_week_points(1)}
        )
    )


def compare_points(responses: DataFrame) -> DataFrame:
    """Compute the `with_week_over_week` metrics from the points in ``daily`` and ``week_before``."""
    this_avg = col("this_avg")
    prev_avg = col("prev_avg")
    change = col("change_pct")
    this_decimal, prev_decimal = (
        mean.try_cast("decimal(15,1)") for mean in (this_avg, prev_avg)
    )
    percent = _round_ratio_half_even(
        (this_decimal - prev_decimal) * 100,
        prev_decimal,
        (try_divide(this_avg, prev_avg) - 1) * 100,
    )
    direction = when(change > NOTABLE_CHANGE_PCT, RISING).when(
        change < -NOTABLE_CHANGE_PCT, FALLING
    )
    return (
        responses.withColumns(
            {"this_avg": _mean_ratio("daily"), "prev_avg": _mean_ratio("week_before")}
        )
        .withColumn("change_pct", when(prev_avg == 0, 0).otherwise(percent))
        .select(
            *KEYWORD_WEEK_KEYS,
            this_avg,
            prev_avg,
            change,
            direction.when(change.isNotNull(), FLAT).alias("direction"),
            "daily",
        )
    )


def _mean_ratio(points_col: str) -> Column:
    """Return the mean ratio of an array of points, rounded to one decimal place; 0 if the array is empty."""
    decimal_type = "decimal(33,20)"
    count = greatest(array_size(points_col), lit(1))

    def add_ratio(acc: Column, point: Column) -> Column:
        return (acc + point["ratio"].try_cast(decimal_type)).try_cast(decimal_type)

    approx_mean = (
        aggregate(points_col, lit(0.0), lambda acc, point: acc + point["ratio"]) / count
    )
    return _round_ratio_half_even(
        aggregate(points_col, lit(0).cast(decimal_type), add_ratio), count, approx_mean
    )


def _round_ratio_half_even(
    dividend: Column, divisor: Column, fallback: Column
) -> Column:
    """Round an exact ratio half-to-even to one decimal place, using the double ``fallback`` on decimal overflow."""
    return coalesce(
        rounded_ratio(dividend, divisor, 1, half_even=True).cast("double"),
        bround(fallback, 1),
    )


def search_trend_change(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Compute the week-over-week change in each keyword's mean search index, and report unusable files."""
    responses = trend_responses(read_table(spark, source, "landed_files"))
    return with_week_over_week(
        store_and_report(Output(spark, out), "trend", responses)
    ).drop("daily")


def search_trend_scaled(spark: SparkSession, source: Source) -> DataFrame:
    """Min-max scale each keyword's daily index for the week to [0, 1], for sparklines."""
    return (
        trend_responses(read_table(spark, source, "landed_files"))
        .withColumn(
            "entries",
            F.filter("entries", lambda point: in_reported_week(point["period"])),
        )
        .withColumns(
            {"low": array_min("entries.ratio"), "high": array_max("entries.ratio")}
        )
        .transform(one_row_per_entry, "low", "high")
        .withColumn("scaled", or_zero(expr("try_divide(ratio - low, high - low)")))
        .drop("low", "high")
    )


def search_sales_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate a product's daily units sold with the search index for its name, over the days in each response.

    The Pearson coefficient is null if there are fewer than three points or either series is constant.
    """
    # One map per product, with at most one entry per calendar day.
    sales_df = (
        sold_lines(spark, source)
        .groupBy(
            trim("product_name").alias("keyword"),
            business_day("created_at").alias("day"),
        )
        .agg(F.sum("quantity").alias("units"))
        .groupBy("keyword")
        .agg(
            map_from_entries(collect_list(struct("day", "units"))).alias("units_by_day")
        )
    )
    can_correlate = f"count(*) >= {MIN_CORRELATION_POINTS} AND min(ratio) < max(ratio) AND min(units) < max(units)"
    pearson = (
        "try_divide(covar_pop(ratio, units), stddev_pop(ratio) * stddev_pop(units))"
    )
    return (
        trend_responses(read_table(spark, source, "landed_files"))
        .join(sales_df, "keyword")
        .transform(one_row_per_entry, "units_by_day")
        .withColumn("units", or_zero(try_element_at("units_by_day", "period")))
        .groupBy(*KEYWORD_WEEK_KEYS)
        .agg(
            F.count("*").alias("point_cnt"),
            F.sum("units").alias("units"),
            expr(f"if({can_correlate}, round({pearson}, 6), NULL) AS correlation"),
        )
    )

"""Generate a short Korean commentary for each top product.

The text is generated from report metrics using fixed rules, so the output is deterministic and every
statement can be traced to a metric.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat_ws,
    date_add,
    format_string,
    get,
    lit,
    try_divide,
    when,
)

from merchlake.functions.numbers import or_zero, sums
from merchlake.functions.text import map_code_to_label
from merchlake.plans.weekly.exports import NAME_COLUMNS, scored_products
from merchlake.plans.weekly.products import TOP_PRODUCTS
from merchlake.plans.weekly.reports import (
    conversion_pct,
    build_export_records,
    read_weekly_files,
)
from merchlake.plans.weekly.responses import in_reported_week
from merchlake.plans.weekly.search import FALLING, FLAT, NOTABLE_CHANGE_PCT, RISING
from merchlake.sources.output import Output
from merchlake.sources.scratch import working_folder
from merchlake.sources.tables import Source

# Messages by search trend direction, for products with a conversion rate at or above the weekly average.
HIGH_CONVERSION_MESSAGES = {
    RISING: "늘어난 관심이 구매로 이어졌습니다.",
    FLAT: "꾸준한 관심이 구매로 이어지고 있습니다.",
    FALLING: "검색은 줄었지만 방문자의 구매 의지는 높습니다.",
}
# Messages by search trend direction, for products with a conversion rate below the weekly average.
LOW_CONVERSION_MESSAGES = {
    RISING: "늘어난 관심이 아직 구매로 충분히 이어지지 않았습니다.",
    FLAT: "관심은 유지되지만 구매 전환은 약합니다.",
    FALLING: "검색과 구매 전환이 모두 약합니다.",
}
UNKNOWN_TREND_MESSAGE = "검색 증감을 알 수 없어 외부 반응과의 관계는 판단하지 않습니다."

# The outlook compares the mean search index of the week's last three days with that of its first four.
EARLY_WEEK_DAYS = 4
OUTLOOK_UP = "주 후반 검색이 늘어 다음 주 수요 증가에 대비할 필요가 있습니다."
OUTLOOK_DOWN = "주 후반 검색이 줄어 다음 주 수요는 둔화될 수 있습니다."
OUTLOOK_STEADY = "검색 흐름이 안정적이어서 다음 주도 비슷한 수준이 예상됩니다."
OUTLOOK_UNKNOWN = "일별 검색 자료가 부족해 전망을 보류합니다."


def _describe_external_interest() -> Column:
    search_text = format_string(
        "검색 지수는 전주 %.1f에서 %.1f(%+.1f%%, %s)입니다.",
        *(
            f"trend.{metric}"
            for metric in ("prev_avg", "this_avg", "change_pct", "direction")
        ),
    )
    current_articles = F.filter(
        "articles",
        lambda article: in_reported_week(article["pub_date"].try_cast("date")),
    )
    news_text = format_string(
        "이번 주 주요 기사는 %d건입니다(「%s」).",
        array_size(current_articles),
        get(current_articles, 0)["title"],
    )
    return concat_ws(
        " ",
        when(_is_comparable(), search_text).otherwise(
            "전주와 비교할 검색 자료가 없습니다."
        ),
        when(or_zero(array_size(current_articles)) > 0, news_text).otherwise(
            "이번 주 기사는 확인되지 않았습니다."
        ),
    )


def _is_comparable() -> Column:
    return (col("trend.prev_avg") > 0) & (array_size("trend.daily") > 0)


def _describe_sales_conversion() -> Column:
    metrics_text = format_string(
        "방문 %,d명 중 %,d명이 구매해 전환율은 %.1f%%(주간 평균 %.1f%%)입니다.",
        "visitor_cnt",
        "buyer_cnt",
        "conversion_pct",
        "week_conversion_pct",
    )
    direction = when(_is_comparable(), col("trend.direction"))
    is_high_conversion = col("conversion_pct") >= col("week_conversion_pct")
    high_message = map_code_to_label(direction, HIGH_CONVERSION_MESSAGES)
    low_message = map_code_to_label(direction, LOW_CONVERSION_MESSAGES)
    message = when(is_high_conversion, high_message).otherwise(low_message)
    return concat_ws(" ", metrics_text, coalesce(message, lit(UNKNOWN_TREND_MESSAGE)))


def _describe_outlook() -> Column:
    def compute_mean_index(late: bool) -> Column:
        late_week_start = date_add("week_start", EARLY_WEEK_DAYS)
        points = F.filter(
            "trend.daily", lambda point: (point["period"] >= late_week_start) == late
        )
        index_sum = aggregate(points, lit(0.0), lambda acc, point: acc + point["ratio"])
        return try_divide(index_sum, array_size(points))

    change_pct = (
        try_divide(compute_mean_index(late=True), compute_mean_index(late=False)) - 1
    ) * 100
    return (
        when(change_pct > NOTABLE_CHANGE_PCT, OUTLOOK_UP)
        .when(change_pct < -NOTABLE_CHANGE_PCT, OUTLOOK_DOWN)
        .when(change_pct.isNotNull(), OUTLOOK_STEADY)
        .otherwise(OUTLOOK_UNKNOWN)
    )


def weekly_trend_commentary(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    week: date | None = None,
    top: int = TOP_PRODUCTS,
) -> DataFrame:
    """Describe external interest, its relation to sales and the outlook for each top product in the exports.

    ``commentary`` combines the three sections as Markdown. Missing search data is noted in the text.
    """
    output = Output(spark, out)
    files = read_weekly_files(spark, source, week)
    sections = {
        "outside_reaction": _describe_external_interest(),
        "link_to_sales": _describe_sales_conversion(),
        "outlook": _describe_outlook(),
    }
    template = "1. **외부 반응** %s\n2. **판매와의 관계** %s\n3. **다음 주 전망** %s"
    with scored_products(files, output) as scored, working_folder(spark) as scratch_dir:
        return output.write(
            "weekly_commentary",
            build_export_records(files, scored, top, scratch_dir)
            .join(_compute_weekly_conversion(scored), "week_start")
            .withColumns(sections)
            .select(
                "week_start",
                "position",
                *NAME_COLUMNS,
                *sections,
                format_string(template, *sections).alias("commentary"),
            ),
        )


def _compute_weekly_conversion(products: DataFrame) -> DataFrame:
    weekly_totals = products.groupBy("week_start").agg(
        *sums("visitor_cnt", "buyer_cnt")
    )
    return weekly_totals.select(
        "week_start", conversion_pct().cast("double").alias("week_conversion_pct")
    )

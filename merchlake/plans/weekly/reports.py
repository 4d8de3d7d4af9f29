"""Weekly reports. Each writes one nested record per product and returns a flattened view of the records.

Search responses are left-joined, so a missing or malformed response leaves only its own fields empty.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    format_string,
    lit,
    struct,
    transform,
    when,
)

from merchlake.functions.numbers import or_zero, rounded_ratio, cast_decimals_to_double
from merchlake.functions.text import core_keyword, first_non_empty
from merchlake.operators.picks import top_per_key
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.orders.mart_store import load_mart_incrementally
from merchlake.plans.weekly.articles import parse_board_responses, parse_news_responses
from merchlake.plans.weekly.exports import (
    BUYER_WEIGHT,
    NAME_COLUMNS,
    NUMERIC_COLUMN_PARSERS,
    VISITOR_WEIGHT,
    scored_products,
)
from merchlake.plans.weekly.products import TOP_PRODUCTS, rank_products_by_buyers
from merchlake.plans.weekly.search import trend_responses, with_week_over_week
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source, read_table

# Placeholder text used when there are no articles or posts.
NO_NEWS = "관련 뉴스 없음"
NOTHING = "없음"

TREND_CHANGE_COLUMNS = ("change_pct", "direction")
TREND_METRIC_COLUMNS = ("this_avg", "prev_avg", *TREND_CHANGE_COLUMNS)


class SearchResults(NamedTuple):
    """Search trends, articles and posts, each keyed by ``keyword`` and the report's ``week_start``."""

    trend: DataFrame
    articles: DataFrame
    posts: DataFrame


def conversion_pct() -> Column:
    """Return buyers as a percentage of visitors, rounded to one decimal place, or 0 if there are no visitors."""
    visitors = when(col("visitor_cnt") > 0, col("visitor_cnt"))
    return or_zero(rounded_ratio(col("buyer_cnt") * 100, visitors, 1, half_even=True))


def get_week_period(week: date | None) -> Period:
    """Return the week containing the given date, or `ALL_DAYS` if no date is given."""
    return Period.week_of(week) if week else ALL_DAYS


def build_export_records(
    files: DataFrame, scored: DataFrame, top: int, scratch_dir: str
) -> DataFrame:
    """Return each week's top-scoring products with ``trend`` and ``articles``. Raise ValueError if there are no products."""
    top_products = materialize(
        top_per_key(scored, "week_start", [desc("score"), "file_id", "line_no"], top),
        scratch_dir,
    )
    if top_products.isEmpty():
        raise ValueError("no product could be read from the product exports")
    products = top_products.select(
        "week_start",
        "position",
        *NAME_COLUMNS,
        *NUMERIC_COLUMN_PARSERS,
        "score",
        conversion_pct().alias("conversion_pct"),
        expr("(gmv - pmod(gmv, 10000)) DIV 10000 AS gmv_10k"),
        concat_ws(" ", "artist_name", "product_name").alias("news_keyword"),
    )
    files = _filter_files_by_keywords(files, products, "product_name", "news_keyword")
    records = _look_up(
        products,
        _with_trend_entries(with_week_over_week(trend_responses(files))),
        by="product_name",
        into="trend",
    )
    return cast_decimals_to_double(
        _look_up(
            records, parse_news_responses(files), by="news_keyword", into="articles"
        )
    )


def weekly_report_from_export(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    week: date | None = None,
    top: int = TOP_PRODUCTS,
    visitor_weight: float = VISITOR_WEIGHT,
    buyer_weight: float = BUYER_WEIGHT,
    by_name: bool = False,
) -> DataFrame:
    """Report each week's top products by weighted visitor and buyer counts, with conversion, search trends and news.

    Ties are broken by export order. Trends are joined on the product name, and news on the combined artist and
    product name. With ``by_name``, columns are resolved from each export's header.
    """
    output = Output(spark, out)
    files = read_weekly_files(spark, source, week)
    scoring_context = scored_products(
        files, output, visitor_weight, buyer_weight, by_name
    )
    with scoring_context as scored, working_folder(spark) as scratch_dir:
        records = output.write(
            "weekly_export_report",
            build_export_records(files, scored, top, scratch_dir),
        )
    return records.select(
        "week_start",
        "position",
        *NAME_COLUMNS,
        *NUMERIC_COLUMN_PARSERS,
        "score",
        "conversion_pct",
        "gmv_10k",
        *(f"trend.{metric}" for metric in TREND_METRIC_COLUMNS),
        or_zero(array_size("articles")).alias("news_cnt"),
        _format_item_list("articles", "pub_date", "description", NO_NEWS).alias(
            "news_text"
        ),
    )


def weekly_report_from_mart(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    week: date | None = None,
    top: int = TOP_PRODUCTS,
) -> DataFrame:
    """Report each week's top products by buyer count, with search trends, news and fan posts for product and artist.

    Reads the order mart stored in ``out``, incrementally loading any missing days.
    """
    output = Output(spark, out)
    top_products = rank_products_by_buyers(
        load_mart_incrementally(source, output, get_week_period(week)), top
    )

    def build_search_results(files: DataFrame) -> SearchResults:
        return SearchResults(
            with_week_over_week(trend_responses(files)),
            parse_news_responses(files),
            parse_board_responses(files),
        )

    return write_product_report(
        output,
        "weekly_mart_report",
        top_products,
        read_weekly_files(spark, source, week),
        build_search_results,
    )


def write_product_report(
    output: Output,
    name: str,
    top_products: DataFrame,
    files: DataFrame,
    build_search_results: Callable[[DataFrame], SearchResults],
) -> DataFrame:
    """Write the top products enriched with product and artist search results, and return a flattened view."""
    topics = {"product": "keyword", "artist": "artist_name"}
    with working_folder(output.spark) as scratch_dir:
        records = materialize(top_products, scratch_dir).withColumn(
            "keyword", core_keyword("product_name")
        )
        search_results = build_search_results(
            materialize(
                _filter_files_by_keywords(files, records, *topics.values()), scratch_dir
            )
        )
        for topic, join_key in topics.items():
            for result_type, responses in (
                search_results._replace(trend=_with_trend_entries(search_results.trend))
                ._asdict()
                .items()
            ):
                records = _look_up(
                    records, responses, by=join_key, into=f"{topic}_{result_type}"
                )
        stored_records = output.write(name, records)

    return stored_records.select(
        *top_products.columns,
        "keyword",
        *(
            expr(f"{topic}_trend.{metric} AS {topic}_{metric}")
            for topic in topics
            for metric in TREND_CHANGE_COLUMNS
        ),
        *(
            _format_item_list(
                f"{topic}_articles", "pub_date", "description", NOTHING
            ).alias(f"{topic}_news")
            for topic in topics
        ),
        *(
            _format_item_list(f"{topic}_posts", "post_date", "board", NOTHING).alias(
                f"{topic}_posts"
            )
            for topic in topics
        ),
    )


def read_weekly_files(
    spark: SparkSession, source: Source, week: date | None
) -> DataFrame:
    """Read the landed files for the given week, or for all weeks if ``week`` is None."""
    files = read_table(spark, source, "landed_files")
    return files.filter(
        col("week_start").isNotNull() & get_week_period(week).has_day("week_start")
    )


def _filter_files_by_keywords(
    files: DataFrame, products: DataFrame, *keyword_columns: str
) -> DataFrame:
    """Filter files to the few top products' keywords, to avoid shuffling or parsing unrelated response bodies."""
    join_keys = products.select(
        "week_start", explode(array(*keyword_columns)).alias("subject")
    )
    return files.join(join_keys, ["subject", "week_start"], "semi")


def _with_trend_entries(trends: DataFrame) -> DataFrame:
    return trends.withColumn(
        "entries",
        when(col("direction").isNotNull(), struct(*TREND_METRIC_COLUMNS, "daily")),
    )


def _look_up(
    products: DataFrame, responses: DataFrame, *, by: str, into: str
) -> DataFrame:
    lookup = responses.select("week_start", "keyword", "entries").toDF(
        "week_start", by, into
    )
    return products.join(lookup, ["week_start", by], "left").select(
        *products.columns, into
    )


def _format_item_list(
    items_column: str, date_field: str, detail_field: str, placeholder: str
) -> Column:
    lines = transform(
        items_column,
        lambda item: format_string(
            "- [%s] %s: %s", item[date_field], item["title"], item[detail_field]
        ),
    )
    return first_non_empty(array_join(lines, "\n"), lit(placeholder))

"""News articles and fan board posts by keyword. Items in each response are ordered latest first."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
)

from merchlake.functions.days import feed_day
from merchlake.functions.json_text import parse_records
from merchlake.functions.text import first_non_empty, null_to_empty, strip_markup
from merchlake.plans.weekly.responses import (
    in_reported_week,
    get_latest_responses,
    one_row_per_entry,
    store_and_report,
)
from merchlake.sources.output import Output
from merchlake.sources.tables import Source, read_table

MAX_SELECTED_ITEMS = 5

ITEMS_PATH = ("items",)
ARTICLE_SCHEMA = "struct<title: string, originallink: string, link: string, description: string, pubDate: string>"
POST_SCHEMA = "struct<title: string, link: string, cafename: string, postdate: string, pubDate: string>"


def parse_news_responses(
    files: DataFrame, picks: int = MAX_SELECTED_ITEMS
) -> DataFrame:
    """Parse the latest news response per keyword and week, with the selected, cleaned articles in ``entries``."""
    return select_articles(parse_raw_articles(files), in_reported_week, picks)


def parse_board_responses(
    files: DataFrame, picks: int = MAX_SELECTED_ITEMS
) -> DataFrame:
    """Parse the latest board response per keyword and week, with the first ``picks`` cleaned posts in ``entries``."""
    return select_posts(parse_raw_posts(files), picks)


def parse_raw_articles(files: DataFrame) -> DataFrame:
    """Parse the latest news response per keyword and week, without filtering or cleaning its items."""
    return get_latest_responses(
        files, "news", parse_records("body", ITEMS_PATH, ARTICLE_SCHEMA)
    )


def parse_raw_posts(files: DataFrame) -> DataFrame:
    """Parse the latest board response per keyword and week, without filtering or cleaning its items."""
    return get_latest_responses(
        files, "board", parse_records("body", ITEMS_PATH, POST_SCHEMA)
    )


def select_articles(
    responses: DataFrame,
    in_period: Callable[[Column], Column],
    picks: int = MAX_SELECTED_ITEMS,
) -> DataFrame:
    """Keep and clean the first ``picks`` in-period articles in ``entries``, ignoring the date filter if none match."""

    def clean_article(item: Column) -> Column:
        return struct(
            strip_markup(null_to_empty(item["title"])).alias("title"),
            first_non_empty(item["originallink"], item["link"]).alias("link"),
            strip_markup(null_to_empty(item["description"])).alias("description"),
            null_to_empty(feed_day(item["pubDate"]).cast("string")).alias("pub_date"),
        )

    candidates = when(array_size("current") > 0, col("current")).otherwise(
        col("entries")
    )
    return (
        responses.withColumn(
            "current",
            F.filter("entries", lambda item: in_period(feed_day(item["pubDate"]))),
        )
        .withColumn("entries", transform(F.slice(candidates, 1, picks), clean_article))
        .drop("current")
    )


def select_posts(responses: DataFrame, picks: int = MAX_SELECTED_ITEMS) -> DataFrame:
    """Keep and clean the first ``picks`` posts in ``entries``."""

    def clean_post(item: Column) -> Column:
        raw_date = first_non_empty(item["postdate"], item["pubDate"])
        compact_date = when(length(raw_date) >= 8, substring(raw_date, 1, 8))
        return struct(
            strip_markup(null_to_empty(item["title"])).alias("title"),
            null_to_empty(item["link"]).alias("link"),
            null_to_empty(item["cafename"]).alias("board"),
            coalesce(feed_day(raw_date).cast("string"), compact_date, lit("")).alias(
                "post_date"
            ),
        )

    return responses.withColumn(
        "entries", transform(F.slice("entries", 1, picks), clean_post)
    )


def news_article_picks(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    picks: int = MAX_SELECTED_ITEMS
) -> DataFrame:
    """Return up to ``picks`` articles per keyword and week: those published that week, or the latest if there are none.

    Markup is stripped from titles and descriptions, and the publisher's link is preferred over the portal's.
    Missing fields default to ''. Invalid files are reported.
    """
    responses = parse_news_responses(read_table(spark, source, "landed_files"), picks)
    return one_row_per_entry(store_and_report(Output(spark, out), "news", responses))


def board_post_picks(
    spark: SparkSession, source: Source, *, picks: int = MAX_SELECTED_ITEMS
) -> DataFrame:
    """Return the first ``picks`` fan board posts per keyword and week, regardless of date, with title markup stripped."""
    return one_row_per_entry(
        parse_board_responses(read_table(spark, source, "landed_files"), picks)
    )

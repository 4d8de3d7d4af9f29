"""Raw responses from the search services: one landed file per keyword, week and kind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, datediff, expr, isnull, posexplode_outer

from merchlake.sources.landed import get_latest_files
from merchlake.sources.output import Output

KEYWORD_WEEK_KEYS = ["keyword", "week_start"]


def get_latest_responses(files: DataFrame, kind: str, entries: Column) -> DataFrame:
    """Return the latest response per keyword and week, with null ``entries`` if it is unusable.

    There is no fallback to an older response when the latest is malformed, as that would report stale data as current.
    """
    latest_df = get_latest_files(
        files.withColumnRenamed("subject", "keyword"), kind, KEYWORD_WEEK_KEYS
    )
    return latest_df.select(*KEYWORD_WEEK_KEYS, "file_id", entries.alias("entries"))


def store_and_report(output: Output, kind: str, responses: DataFrame) -> DataFrame:
    """Write parsed responses partitioned by ``state``, report the unusable count, and return the usable responses."""
    table_name = f"{kind}_responses"
    flagged_df = responses.withColumn(
        "state", expr("nvl2(entries, 'usable', 'unusable')")
    )
    stored_df, metrics = output.write_measured(
        table_name, flagged_df, {"unusable_files": count_if(isnull("entries"))}, "state"
    )
    output.report(table_name, **metrics, listed_in=f"{table_name}/state=unusable")
    return stored_df.filter("state = 'usable'")


def one_row_per_entry(responses: DataFrame, *also: str) -> DataFrame:
    """Explode ``entries`` into rows with their fields, a 1-based ``position`` and the extra columns in ``also``."""
    # An inner explode would make Spark add a non-empty filter on the array, parsing every body two more times.
    exploded_df = responses.select(
        *KEYWORD_WEEK_KEYS, *also, posexplode_outer("entries")
    ).filter("pos IS NOT NULL")
    return exploded_df.selectExpr(
        *KEYWORD_WEEK_KEYS, "pos + 1 AS position", "col.*", *also
    )


def in_reported_week(day: Column, weeks_back: int = 0) -> Column:
    """Check whether ``day`` is in the seven-day window starting ``weeks_back`` weeks before ``week_start``."""
    return (datediff(day, "week_start") + 7 * weeks_back).between(0, 6)

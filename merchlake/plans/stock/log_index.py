"""Jobs that write the stock log by load day and report which partitions its index prunes for a period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from merchlake.defaults import REVIEW_WEEK
from merchlake.functions.numbers import sums
from merchlake.functions.text import null_to_empty
from merchlake.periods import Period
from merchlake.plans.lake.indexing import refresh_index
from merchlake.plans.stock.events import (
    STOCK_LOG_TABLE,
    deduplicate_events,
    read_stock_log,
)
from merchlake.sources.load_index import read_period
from merchlake.sources.output import Output
from merchlake.sources.tables import Source


def append_stock_events(spark: SparkSession, source: Source, *, out: str) -> DataFrame:
    """Append events from ``source`` to the stock log in the lake at ``out``, by load day, and return its index.

    Events may be appended to existing partitions. Only load days that receive events are reindexed. Appending
    an event twice creates a duplicate, which the ledgers count once.
    """
    lake = Output(spark, out)
    lake.append(
        f"{STOCK_LOG_TABLE}.parquet", read_stock_log(spark, source), partition_by="dt"
    )
    return _aggregate_event_times(refresh_index(lake.folder, lake, [STOCK_LOG_TABLE]))


def stock_log_load_index(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    period: Period = REVIEW_WEEK,
) -> DataFrame:
    """Return each stock log load day with its event time range, and its event count and net delta for a period.

    The index in ``out`` is refreshed first. ``row_cnt`` includes duplicates. A load day is ``needed`` if its time range
    overlaps the period; only those are scanned to count the period's distinct events. A blank load day is ''.
    """
    output = Output(spark, out)
    load_day_stats = _aggregate_event_times(
        refresh_index(source, output, [STOCK_LOG_TABLE])
    )
    events = read_period(
        spark, source, STOCK_LOG_TABLE, period, "updated_at", output.folder
    )
    period_totals = (
        deduplicate_events(events, null_to_empty("dt").alias("load_day"), "delta")
        .groupBy("load_day")
        .agg(count("*").alias("period_event_cnt"), F.sum("delta").alias("period_delta"))
    )
    return (
        load_day_stats.withColumn("needed", period.overlaps("first_time", "last_time"))
        .join(period_totals, "load_day", "left")
        .fillna(0)
    )


def _aggregate_event_times(index_entries: DataFrame) -> DataFrame:
    """Aggregate index entries to one row per load day. In an unpartitioned log, a load day can span several files."""
    return (
        index_entries.filter("time_column = 'updated_at'")
        .groupBy("load_day")
        .agg(
            *sums("row_cnt"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )

"""Daily balances derived from the chain of before and after quantities.

Many events share a timestamp, and ids do not always follow the balance sequence, so event order within a day
is ambiguous. However, each event starts from another event's ending balance. The opening balance is therefore the
value that appears only as a ``before_quantity``, and the closing balance appears only as an ``after_quantity``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from merchlake.functions.days import to_local_date
from merchlake.functions.numbers import sums
from merchlake.plans.stock.events import (
    BALANCE_AND_MOVEMENT_COLUMNS,
    MOVEMENT_COLUMNS,
    SHIPMENT,
    deduplicate_events,
    build_movement_aggregates,
    read_stock_log,
)
from merchlake.sources.tables import Source

STOCK_DAY_KEYS = ["stock_id", "sku_id", "event_day"]


def compute_daily_stock_balances(log: DataFrame, zone: str) -> DataFrame:
    """Compute balances, the rules used, movements and the ``last_event`` per stock and day in a single scan.

    Chain endpoints are found both over the whole day and within its first and last timestamps. If ``first_left``
    precedes ``first_reached``, no event ended at that balance at that timestamp. The closing case is symmetric.
    """
    per_day = _aggregate_balance_transitions(
        log.withColumn("event_day", to_local_date(zone, "updated_at"))
    ).groupBy(*STOCK_DAY_KEYS)
    return per_day.agg(
        expr("min(if(first_reached IS NULL, balance, NULL)) AS chain_opening"),
        expr("max(if(last_left IS NULL, balance, NULL)) AS chain_closing"),
        expr(
            "min(if(first_left < first_reached, struct(first_left AS instant, balance), NULL)) AS instant_opening"
        ),
        expr(
            "max(if(last_reached > last_left, struct(last_reached AS instant, balance), NULL)) AS instant_closing"
        ),
        expr(
            "min_by(struct(first_left AS updated_at, balance), first_leaving) AS first_event"
        ),
        expr(
            "max(struct(last_reaching AS rank, last_reached AS updated_at, balance)) AS last_event"
        ),
        *sums("event_cnt", "shipment_cnt", *MOVEMENT_COLUMNS),
    ).withColumns(
        _choose_balance("opening", "first_event")
        | _choose_balance("closing", "last_event")
    )


def _aggregate_balance_transitions(log: DataFrame) -> DataFrame:
    """Aggregate transition times per stock, day and ``balance``, with the movements of events starting from it.

    Computing the set differences through this grouping avoids holding a hot stock's entire day in one task.
    """
    events = deduplicate_events(
        log,
        *STOCK_DAY_KEYS,
        "updated_at",
        "type",
        "delta",
        "before_quantity",
        "after_quantity",
    )
    before_fields = "before_quantity, updated_at, NULL, type, delta"
    after_fields = "after_quantity, NULL, updated_at, NULL, NULL"
    unpivoted = expr(
        f"stack(2, {before_fields}, {after_fields}) AS (balance, left_at, reached_at, type, delta)"
    )
    return (
        events.select(*STOCK_DAY_KEYS, _event_sort_key().alias("rank"), unpivoted)
        .groupBy(*STOCK_DAY_KEYS, "balance")
        .agg(
            F.min("left_at").alias("first_left"),
            F.max("left_at").alias("last_left"),
            F.min("reached_at").alias("first_reached"),
            F.max("reached_at").alias("last_reached"),
            expr("min(nvl2(left_at, rank, NULL)) AS first_leaving"),
            expr("max(nvl2(reached_at, rank, NULL)) AS last_reaching"),
            count("left_at").alias("event_cnt"),
            count_if(col("type") == SHIPMENT).alias("shipment_cnt"),
            *build_movement_aggregates(),
        )
    )


def _event_sort_key() -> Column:
    """Encode event time and id as one numeric sort key. Taking the min of a struct would force a sort aggregate."""
    seconds = "cast(updated_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6))"
    return expr(f"cast({seconds} * 1000000 AS decimal(18)) * {2**64} + id")


def _choose_balance(boundary: str, event_col: str) -> dict[str, Column]:
    chain_balance = col(f"chain_{boundary}")
    candidate = col(f"instant_{boundary}")
    event = col(event_col)
    instant_balance = when(
        candidate["instant"] == event["updated_at"], candidate["balance"]
    )
    rule = (
        when(chain_balance.isNotNull(), "chain")
        .when(instant_balance.isNotNull(), "instant")
        .otherwise("order")
    )
    return {
        f"{boundary}_stock": coalesce(chain_balance, instant_balance, event["balance"]),
        f"{boundary}_rule": rule,
    }


def compute_daily_sku_balances(log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Roll up `compute_daily_stock_balances` by SKU and day. Only stocks with movements that day are included."""
    return (
        compute_daily_stock_balances(log, zone)
        .groupBy("sku_id", "event_day")
        .agg(
            *sums(*BALANCE_AND_MOVEMENT_COLUMNS, "shipment_cnt"),
            F.max("last_event")["balance"].alias("last_balance"),
        )
    )


def stock_chain_balances(
    spark: SparkSession, source: Source, *, zone: str = "UTC"
) -> DataFrame:
    """Return each stock's opening and closing balance per day in ``zone``, with the rule used for each.

    ``chain`` opens with the smallest before-only balance and closes with the largest after-only one. Neither exists
    if the day ends at its opening balance. In that case ``instant`` applies the same rule to the events at the day's
    first or last timestamp, and ``order`` falls back to the first or last event by time and id.
    """
    return compute_daily_stock_balances(read_stock_log(spark, source), zone).select(
        "event_day",
        "sku_id",
        "stock_id",
        "opening_stock",
        "closing_stock",
        "opening_rule",
        "closing_rule",
        "event_cnt",
    )

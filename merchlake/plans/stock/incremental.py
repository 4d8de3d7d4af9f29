"""A persisted daily ledger, updated incrementally from newly loaded events.

A staging table holds partial aggregates per load day, event day and SKU. Each batch overwrites its own load day
partitions there, so batches can be rerun or overlap; duplicates of an event share the same load day. The
ledger is then recomputed from these small aggregates, starting at the batch's earliest event day. Each SKU's
total before that day is also stored, so a batch reads only as much history as it changes.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from merchlake.defaults import REVIEW_WEEK
from merchlake.functions.days import business_day
from merchlake.functions.numbers import sums
from merchlake.operators.frames import union_by_name
from merchlake.periods import Period
from merchlake.plans.stock.events import deduplicate_events, read_stock_log
from merchlake.sources.output import Output
from merchlake.sources.tables import Source

LEDGER_TABLE = "running_ledger"
LEDGER_SCHEMA = "event_day date, sku_id bigint, event_cnt bigint, net_delta bigint, running_delta bigint"
LOADS = "running_ledger_loads"
PENDING_BATCH_KEY = "running_ledger_unfinished_batch"

# State key for the latest event day of each load day.
LOAD_EVENT_RANGE = "running_ledger_load_reach"

# Carry-forward totals per SKU. Writes alternate between two tables, so one stays intact while the other is written.
CARRIED = "running_ledger_carried"
CARRIED_SCHEMA = "sku_id bigint, net_delta bigint"

# Default batches: history, the review week and later load days. The later days are still open, so they are re-merged.
OPEN_LOAD_DAYS = Period(first=REVIEW_WEEK.last + timedelta(days=1))
CATCH_UP_BATCHES = (
    Period(last=REVIEW_WEEK.first - timedelta(days=1)),
    REVIEW_WEEK,
    OPEN_LOAD_DAYS,
    OPEN_LOAD_DAYS,
)


def ledger_incremental_merge(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    batches: Sequence[Period] = CATCH_UP_BATCHES,
) -> DataFrame:
    """Merge batches of load days into the stored ledger sequentially, and return the ledger.

    A late-arriving event updates its own day and the ``running_delta`` of the SKU's later days. The result
    matches a single pass over all the load days, regardless of how they are batched. Any batch left
    unfinished by a previous run is replayed first.
    """
    output = Output(spark, out)
    log = read_stock_log(spark, source)
    pending_batch = output.recall(PENDING_BATCH_KEY)
    for load_days in (
        [Period.parse(pending_batch), *batches] if pending_batch else batches
    ):
        output.remember(PENDING_BATCH_KEY, load_days)
        _merge_batch(log, output, load_days)
        output.remember(PENDING_BATCH_KEY, None)
    return output.read(LEDGER_TABLE, LEDGER_SCHEMA)


def _merge_batch(log: DataFrame, output: Output, load_days: Period) -> None:
    in_batch = load_days.has_day_text("dt")
    batch_totals = (
        deduplicate_events(
            log.filter(in_batch),
            "sku_id",
            business_day("updated_at").alias("event_day"),
            "delta",
            "dt",
        )
        .groupBy("sku_id", "event_day", "dt")
        .agg(count("*").alias("event_cnt"), F.sum("delta").alias("net_delta"))
    )
    output.replace_partitions(LOADS, batch_totals, "dt")
    loads = output.read(LOADS, batch_totals.schema).fillna("", "dt")

    event_ranges = (
        loads.filter(in_batch)
        .groupBy("dt")
        .agg(F.min("event_day"), F.max("event_day"))
        .collect()
    )
    if not event_ranges:
        return
    start_day = min(first for _, first, _ in event_ranges)
    last_event_days = (output.recall(LOAD_EVENT_RANGE) or {}) | {
        load_day: str(last) for load_day, _, last in event_ranges
    }
    output.remember(LOAD_EVENT_RANGE, last_event_days)

    pruned_load_days = [
        load_day for load_day, last in last_event_days.items() if last < str(start_day)
    ]
    recent_totals = loads.filter(
        ~col("dt").isin(pruned_load_days) & (col("event_day") >= start_day)
    )
    # Carry-forward totals have a null event_day, so they sort first and only seed the running sum.
    updated_rows = (
        union_by_name([recent_totals, _compute_carry_forward_totals(start_day, output)])
        .groupBy("event_day", "sku_id")
        .agg(*sums("event_cnt", "net_delta"))
        .withColumn(
            "running_delta",
            F.sum("net_delta").over(Window.partitionBy("sku_id").orderBy("event_day")),
        )
        .filter(col("event_day").isNotNull())
    )
    output.replace_partitions(LEDGER_TABLE, updated_rows, "event_day")
    output.report(LEDGER_TABLE, last_batch=load_days, rewritten_from=start_day)


def _compute_carry_forward_totals(day: date, output: Output) -> DataFrame:
    """Compute and save each SKU's total before ``day`` by adjusting the checkpoint with the intervening ledger rows."""
    checkpoint = output.recall(CARRIED) or {"day": str(date.min), "turn": None}
    checkpoint_day = date.fromisoformat(checkpoint["day"])
    totals = output.read(f"_{CARRIED}/{checkpoint['turn']}", CARRIED_SCHEMA)
    if checkpoint_day == day:
        return totals

    start, stop = sorted((checkpoint_day, day))
    period = Period(start if start > date.min else None, stop - timedelta(days=1))
    ledger_rows = output.read(LEDGER_TABLE, LEDGER_SCHEMA).filter(
        period.has_day("event_day")
    )
    deltas = ledger_rows.select(
        "sku_id",
        (col("net_delta") * (1 if checkpoint_day < day else -1)).alias("net_delta"),
    )
    next_slot = "b" if checkpoint["turn"] == "a" else "a"
    updated_totals = output.write(
        f"_{CARRIED}/{next_slot}",
        union_by_name([totals, deltas]).groupBy("sku_id").agg(*sums("net_delta")),
    )
    output.remember(CARRIED, {"day": day, "turn": next_slot})
    return updated_totals

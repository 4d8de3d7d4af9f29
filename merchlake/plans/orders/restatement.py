"""Report how source corrections changed previously published order metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when

from merchlake.functions.numbers import or_zero, total, cast_decimals_to_double
from merchlake.plans.orders.mart_store import (
    DAYS_PER_LOAD,
    read_published_mart,
    rebuild_days,
    find_stale_days,
)
from merchlake.sources.output import Output
from merchlake.sources.tables import Source

RESTATEMENT_TABLE = "order_mart_restatement"

# Snapshot table of stale days' metrics before the rebuild, and the state key for days pending restatement.
OLD_FIGURES = "_order_figures_before"
UNRESTATED_DAYS = "order_mart_unrestated_days"

ORDER_DAY_KEYS = ["completed_dt", "order_id"]
METRIC_COLUMNS = ("row_cnt", "quantity", "cancel_quantity", "pay_amt")


def order_mart_restatement(
    spark: SparkSession, source: Source, *, out: str, days_per_load: int = DAYS_PER_LOAD
) -> DataFrame:
    """Refresh the stored mart and return every order whose row count, quantities or paid amount changed.

    Each order is classified per day as ``added``, ``removed`` or ``changed``; missing metrics default to 0. The old
    metrics are snapshotted before any day is rebuilt, so retrying an interrupted run still reports every change.
    If there are no days to restate, the result is empty and the last stored restatement is preserved.
    """
    output = Output(spark, out)
    stale_days = find_stale_days(source, output)
    pending_days = output.recall(UNRESTATED_DAYS) or []
    if days_to_snapshot := sorted(stale_days.keys() - pending_days):
        output.replace_partitions(
            OLD_FIGURES,
            _aggregate_order_metrics(output, days_to_snapshot),
            "completed_dt",
            owned=days_to_snapshot,
        )
        pending_days += days_to_snapshot
        output.remember(UNRESTATED_DAYS, pending_days)
    rebuild_days(source, output, stale_days, days_per_load)

    new_metrics = _aggregate_order_metrics(output, pending_days)
    old_metrics = output.read(OLD_FIGURES, new_metrics.schema.toNullable()).filter(
        col("completed_dt").isin(pending_days)
    )
    changes = _diff_order_metrics(old_metrics, new_metrics)
    if pending_days:
        count_exprs = {
            change_type: count_if(col("change") == change_type)
            for change_type in ("added", "removed", "changed")
        }
        changes, order_counts = output.write_measured(
            RESTATEMENT_TABLE, changes, count_exprs
        )
        output.report(
            RESTATEMENT_TABLE, restated_days=sorted(pending_days), **order_counts
        )
        output.remember(UNRESTATED_DAYS, None)
    return changes


def _aggregate_order_metrics(output: Output, days: list[str]) -> DataFrame:
    return (
        read_published_mart(output)
        .filter(col("completed_dt").isin(days))
        .groupBy(*ORDER_DAY_KEYS)
        .agg(
            count("*").alias("row_cnt"),
            total("quantity").alias("quantity"),
            total("cancel_quantity").alias("cancel_quantity"),
            total("krw_amount", col("amt_rk") == 1).alias("pay_amt"),
        )
    )


def _diff_order_metrics(old_metrics: DataFrame, new_metrics: DataFrame) -> DataFrame:
    metric_exprs = (
        or_zero(f"{side}.{name}").alias(f"{side}_{name}")
        for name in METRIC_COLUMNS
        for side in ("old", "new")
    )
    change_type = (
        when(isnull("old.row_cnt"), "added")
        .when(isnull("new.row_cnt"), "removed")
        .otherwise("changed")
    )
    return cast_decimals_to_double(
        old_metrics.alias("old")
        .join(new_metrics.alias("new"), ORDER_DAY_KEYS, "full")
        .select(*ORDER_DAY_KEYS, change_type.alias("change"), *metric_exprs)
        .filter(" OR ".join(f"old_{name} <> new_{name}" for name in METRIC_COLUMNS))
    )

"""Incremental loading of the order mart table, partitioned by payment day."""

from collections.abc import Iterator, Mapping
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct, count_if

from merchlake.functions.numbers import total, cast_decimals_to_double
from merchlake.periods import ALL_DAYS, Period, ScatteredDays
from merchlake.plans.orders.book import OrderMartInputs, get_last_closed_day
from merchlake.plans.orders.mart import MART_SCHEMA, build_mart
from merchlake.plans.orders.mart_inputs import compute_input_digests
from merchlake.sources.output import Output
from merchlake.sources.scratch import working_folder
from merchlake.sources.tables import Source

MART_TABLE = "order_mart"
FINALIZED_DAYS_KEY = "order_mart_finished_days"
DAYS_PER_LOAD = 92

# State key for the input digest each day was last built from. Its presence enables change tracking.
BUILT_FROM = "order_mart_built_from"
NO_PAYMENTS = "no payments"


def load_mart_incrementally(
    source: Source,
    output: Output,
    period: Period = ALL_DAYS,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Load the payment days in ``period`` that are not yet finalized, and return the mart for that period.

    A day is finalized once it has been built from all rows that can affect it. Until then it stays open and is
    rebuilt on every call. With change tracking enabled, exactly the days whose source rows changed are rebuilt.
    """
    if output.recall(BUILT_FROM) is not None:
        rebuild_days(
            source, output, find_stale_days(source, output, period), days_per_load
        )
        return read_published_mart(output, period)
    spark = output.spark
    finalized_days = _get_finalized_days(output)
    days = sorted(
        {
            *_list_payment_days(OrderMartInputs(spark, source, period)),
            *_list_stored_days(output, period),
        }
    )
    if batches := list(_batch_missing_days(days, finalized_days, days_per_load)):
        # Get the cutoff before reading the rows, so a load that arrives mid-run cannot finalize a day too early.
        last_closed_day = get_last_closed_day(spark, source, since=batches[0][0])
        for batch in batches:
            _load_mart_batch(
                OrderMartInputs(spark, source, Period(batch[0], batch[-1])),
                output,
                [day for day in batch if day <= last_closed_day],
            )
    return read_published_mart(output, period)


def read_published_mart(output: Output, period: Period = ALL_DAYS) -> DataFrame:
    """Read the stored mart for a period, through the catalog if the output has a database."""
    return output.published(MART_TABLE, MART_SCHEMA, "completed_dt").filter(
        period.has_day_text("completed_dt")
    )


def find_stale_days(
    source: Source, output: Output, period: Period = ALL_DAYS
) -> dict[str, str]:
    """Return the current input digest, keyed by ISO date, of each day not built from the current source rows."""
    current_digests = dict.fromkeys(
        output.partitions(MART_TABLE, "completed_dt"), NO_PAYMENTS
    ) | compute_input_digests(source, output)
    stored_digests = output.recall(BUILT_FROM) or {}
    return {
        day: digest
        for day, digest in sorted(current_digests.items())
        if digest != stored_digests.get(day)
        and period.includes(date.fromisoformat(day))
    }


def rebuild_days(
    source: Source, output: Output, stale_days: Mapping[str, str], days_per_load: int
) -> None:
    """Rebuild and report the days from `find_stale_days`, in batches of ``days_per_load`` that need not be contiguous."""
    days = list(stale_days)
    for start in range(0, len(days), days_per_load):
        batch = {day: stale_days[day] for day in days[start : start + days_per_load]}
        _load_mart_batch(
            OrderMartInputs(
                output.spark, source, ScatteredDays.of(map(date.fromisoformat, batch))
            ),
            output,
            [],
        )
        output.remember(BUILT_FROM, (output.recall(BUILT_FROM) or {}) | batch)
    output.report("order_mart_refresh", rebuilt_days=days)


def _load_mart_batch(
    inputs: OrderMartInputs, output: Output, closed_days: list[date]
) -> None:
    # Days are marked finalized only while their rows are committed, so an interrupted load is retried on the next run.
    other_finalized_days = [
        day for day in _get_finalized_days(output) if not inputs.period.includes(day)
    ]
    output.remember(FINALIZED_DAYS_KEY, other_finalized_days)
    if stored_digests := output.recall(BUILT_FROM):
        unaffected_days = (
            day
            for day in stored_digests
            if not inputs.period.includes(date.fromisoformat(day))
        )
        output.remember(
            BUILT_FROM, {day: stored_digests[day] for day in unaffected_days}
        )
    partitions_to_replace = list(map(str, _list_stored_days(output, inputs.period)))
    with working_folder(output.spark) as scratch_dir:
        output.replace_partitions(
            MART_TABLE,
            build_mart(inputs, scratch_dir),
            "completed_dt",
            partitions_to_replace,
            in_place=True,
        )
    output.remember(FINALIZED_DAYS_KEY, sorted(other_finalized_days + closed_days))
    output.report(
        MART_TABLE,
        last_load=inputs.period,
        finished_days=len(other_finalized_days + closed_days),
    )


def _list_stored_days(output: Output, period: Period) -> list[date]:
    return list(
        filter(
            period.includes,
            map(date.fromisoformat, output.partitions(MART_TABLE, "completed_dt")),
        )
    )


def _list_payment_days(inputs: OrderMartInputs) -> list[date]:
    return sorted(row.dt for row in inputs.payments.select("dt").distinct().collect())


def _get_finalized_days(output: Output) -> set[date]:
    return set(map(date.fromisoformat, output.recall(FINALIZED_DAYS_KEY) or ()))


def _batch_missing_days(
    days: list[date], finalized_days: set[date], max_batch_size: int
) -> Iterator[list[date]]:
    for is_finalized, group in groupby(days, key=lambda day: day in finalized_days):
        missing_days = [] if is_finalized else list(group)
        for start in range(0, len(missing_days), max_batch_size):
            yield missing_days[start : start + max_batch_size]


def order_mart(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    period: Period = ALL_DAYS,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Load and return the order mart for a period: paid lines with products, claims, coupons and ranks.

    Days are committed in batches of ``days_per_load`` and finalized days are skipped, so an interrupted backfill
    resumes where it left off. Recent days are rebuilt until no more late rows can arrive. Use
    `refresh_order_mart` if source rows for older days can be corrected.
    """
    return cast_decimals_to_double(
        load_mart_incrementally(source, Output(spark, out), period, days_per_load)
    )


def refresh_order_mart(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Rebuild only the mart partitions whose source rows changed, and return their control totals.

    Inserts, updates and deletes are detected automatically, reading only the loads whose files changed. The result
    matches a full rebuild, and a second run rewrites nothing. The first run builds every day and enables change
    tracking, after which all jobs that read this mart refresh it the same way. An interrupted run is safe to retry.
    """
    output = Output(spark, out)
    stale_days = find_stale_days(source, output)
    rebuild_days(source, output, stale_days, days_per_load)
    return compute_control_totals(output).filter(
        col("completed_dt").isin(list(stale_days))
    )


def reload_mart_days(
    spark: SparkSession, source: Source, *, days: Period, out: str | None = None
) -> DataFrame:
    """Run the daily load: overwrite the partitions for ``days`` and return control totals from the written data.

    Reloading a day is safe and picks up late-arriving rows. Only source loads around these days are read.
    They do not show whether more rows will arrive, so open days stay open.
    """
    output = Output(spark, out)
    _load_mart_batch(
        OrderMartInputs(spark, source, days),
        output,
        list(filter(days.includes, _get_finalized_days(output))),
    )
    return compute_control_totals(output, days)


def compute_control_totals(output: Output, period: Period = ALL_DAYS) -> DataFrame:
    """Return row, order, line and cancelled-row counts and the paid amount for each stored day."""
    return cast_decimals_to_double(
        read_published_mart(output, period)
        .groupBy("completed_dt")
        .agg(
            count("*").alias("row_cnt"),
            countDistinct("order_id").alias("order_cnt"),
            countDistinct("order_line_id").alias("line_cnt"),
            count_if(col("cancel_yn") == 1).alias("cancelled_rows"),
            total("krw_amount", col("amt_rk") == 1).alias("pay_amt"),
        )
    )

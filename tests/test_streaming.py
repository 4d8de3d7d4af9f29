"""Tests for streaming jobs across restarts and with late or duplicate rows in subsequent batches."""

import json
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest

from merchlake.sources.output import Output
from merchlake.sources.tables import read_table
from merchlake.streaming.orders import stream_paid_orders_hourly
from merchlake.streaming.runtime import STATE_STORE_SETTINGS
from merchlake.streaming.search import stream_search_index_upsert
from merchlake.streaming.stock import (
    stream_daily_stock_movement,
    stream_stock_balance_upsert,
    stream_stockout_alerts,
)
from tests.failures import stopping_at
from tests.lakes import NOON, make_stock_event, order, payment, write_rows
from tests.results import list_data_files, rows, read_stored_rows

STOCKOUT_EVENT = make_stock_event(5, NOON, 2, 0)
LATE_EVENT = make_stock_event(1, "2026-02-24 03:00", 1, -1)


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a lake table as one new file."""
    part_numbers = count()
    return lambda table, *new_rows: write_rows(
        tmp_path / f"lake/{table}.parquet/part-{next(part_numbers)}", table, new_rows
    )


def test_movements_are_counted_exactly_once_across_restart(spark, source, arrive, out):
    arrive("stock_usage_ro", STOCKOUT_EVENT)
    stream_daily_stock_movement(spark, source, out=out)
    arrive(
        "stock_usage_ro", STOCKOUT_EVENT, LATE_EVENT, make_stock_event(6, NOON, 0, 9)
    )
    with stopping_at("replace_partitions", call=1):
        stream_daily_stock_movement(spark, source, out=out)

    movements_df = stream_daily_stock_movement(spark, source, out=out)

    actual = rows(movements_df, "event_day", "event_cnt", "net_delta")
    assert actual == [(date(2026, 2, 24), 1, -2), (date(2026, 3, 24), 2, 7)]
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


def test_multi_batch_run_rewrites_daily_partitions_once(
    spark, source, arrive, out, monkeypatch
):
    for event in (STOCKOUT_EVENT, LATE_EVENT, make_stock_event(6, NOON, 0, 9)):
        arrive("stock_usage_ro", event)
    rewritten_tables = []
    original_replace_partitions = Output.replace_partitions

    def spy_replace_partitions(output, name, *args):
        rewritten_tables.append(name)
        original_replace_partitions(output, name, *args)

    monkeypatch.setattr(Output, "replace_partitions", spy_replace_partitions)
    stream_daily_stock_movement(spark, source, out=out)

    assert rewritten_tables == ["daily_stock_movement"]
    assert rows(
        spark.read.parquet(f"{out}/daily_stock_movement"), "event_cnt", "net_delta"
    ) == [(1, -2), (2, 7)]


def test_late_event_does_not_overwrite_newer_balance(spark, source, arrive, out):
    arrive("stock_usage_ro", STOCKOUT_EVENT)
    stream_stock_balance_upsert(spark, source, out=out)
    arrive(
        "stock_usage_ro",
        LATE_EVENT,
        make_stock_event(4, NOON, 3, 2),
        make_stock_event(7, NOON, 0, 4, stock_id=2),
    )

    balances_df = stream_stock_balance_upsert(spark, source, out=out)

    assert rows(balances_df, "stock_id", "balance", "last_event_id") == [
        (1, 0, 5),
        (2, 4, 7),
    ]


def test_single_file_is_split_into_batches_and_reprocessed_when_replaced(
    spark, lake, out
):
    events = [make_stock_event(i, NOON, i, i + 1) for i in range(7)]
    source = lake(stock_usage_ro=events[:6])
    assert rows(stream_stock_balance_upsert(spark, source, out=out), "balance") == [
        (6,)
    ]
    assert len(list(Path(out, "_checkpoints/stock_balance/commits").glob("[0-9]"))) == 3

    write_rows(Path(source, "stock_usage_ro.parquet"), "stock_usage_ro", events)

    assert rows(stream_stock_balance_upsert(spark, source, out=out), "balance") == [
        (7,)
    ]


def test_streams_from_catalog_table_partitioned_by_load_date(spark, lake, out):
    spark.sql("CREATE DATABASE followed")
    log_df = read_table(
        spark, lake(stock_usage_ro=[STOCKOUT_EVENT, LATE_EVENT]), "stock_usage_ro"
    )
    log_df.write.partitionBy("dt").saveAsTable("followed.stock_usage_ro")
    assert rows(
        stream_stock_balance_upsert(spark, "catalog:followed", out=out), "last_event_id"
    ) == [(5,)]


def test_duplicate_event_does_not_trigger_second_alert(spark, source, arrive, out):
    arrive("sku_ro", dict(id=2, deleted_at=NOON))
    arrive("stock_ro", dict(warehouse_id=7))
    arrive(
        "stock_usage_ro",
        STOCKOUT_EVENT,
        make_stock_event(6, NOON, 1, 0, sku_id=2),
        make_stock_event(7, NOON, 0, -1),
    )
    stream_stockout_alerts(spark, source, out=out)
    arrive("stock_usage_ro", STOCKOUT_EVENT, LATE_EVENT)

    alerts_df = stream_stockout_alerts(spark, source, out=out)

    assert rows(alerts_df, "event_id", "severity", "warehouse_id") == [
        (1, "oversold", 7),
        (5, "empty", 7),
    ]


def test_alerts_are_deduplicated_within_week_partition_without_state_store(
    spark, source, arrive, out
):
    arrive("sku_ro", dict(id=1))
    arrive("stock_ro", dict(warehouse_id=7))
    arrive("stock_usage_ro", *[STOCKOUT_EVENT] * 50, LATE_EVENT)
    stream_stockout_alerts(spark, source, out=out)
    (older_week_file,) = list_data_files(out, "stockout_alerts/week=2026-02-23")
    original_bytes = older_week_file.read_bytes()
    # Corrupt this file so that the stream fails if it reads it.
    older_week_file.write_text("not parquet")
    arrive("stock_usage_ro", STOCKOUT_EVENT, make_stock_event(8, NOON, 3, 0))
    stream_stockout_alerts(spark, source, out=out)
    older_week_file.write_bytes(original_bytes)

    assert rows(stream_stockout_alerts(spark, source, out=out), "event_id") == [
        (1,),
        (5,),
        (8,),
    ]
    assert not Path(out, "_checkpoints/stockout_alerts/state").exists()


def test_orders_and_payments_join_in_any_arrival_order_across_restart(
    spark, source, arrive, out
):
    arrive("orders_ro", order(1, user_id=7), order(2, user_id=7), order(4, user_id=8))
    arrive("payment_ro", payment(1), payment(3, "2026-03-24 02:50"))
    with stopping_at("replace_partitions", call=1):
        stream_paid_orders_hourly(spark, source, out=out)
    arrive("orders_ro", order(3))
    payment_at_cutoff = payment(2, "2026-03-24 03:10")
    payment_after_cutoff = payment(4, "2026-03-24 03:10:00.001")
    arrive(
        "payment_ro",
        payment(1),
        payment(1, id=11),
        payment_at_cutoff,
        payment_after_cutoff,
    )

    hourly_df = stream_paid_orders_hourly(spark, source, out=out)

    assert rows(hourly_df) == [(datetime(2026, 3, 24, 12), None, 3, 1, 300)]


def test_paid_orders_batch_processes_only_affected_partitions(
    spark, source, arrive, out
):
    def append_paid_order(order_id, day):
        arrive("orders_ro", order(order_id, f"2026-03-{day} 03:00", user_id=7))
        arrive("payment_ro", payment(order_id, f"2026-03-{day} 03:00"))

    append_paid_order(1, 20)
    append_paid_order(2, 24)
    stream_paid_orders_hourly(spark, source, out=out)
    (newer_day_file,) = list_data_files(out, "paid_orders_hourly/day=2026-03-24")
    original_bytes = newer_day_file.read_bytes()
    # Corrupt this file so that the stream fails if it reads it.
    newer_day_file.write_text("not parquet")
    append_paid_order(3, 20)

    stream_paid_orders_hourly(spark, source, out=out)

    newer_day_file.write_bytes(original_bytes)
    assert rows(stream_paid_orders_hourly(spark, source, out=out)) == [
        (datetime(2026, 3, 20, 12), None, 2, 1, 200),
        (datetime(2026, 3, 24, 12), None, 1, 1, 100),
    ]


def test_search_upsert_prefers_newer_files_and_quarantines_malformed_files_once(
    spark, source, arrive, out
):
    def make_trend_file(file_id, *points):
        data = [{"period": f"2026-03-{day}", "ratio": ratio} for day, ratio in points]
        return dict(
            file_id=file_id,
            kind="trend",
            subject="Cap",
            body=json.dumps({"results": [{"data": data}]}),
        )

    # The JSON body is intentionally truncated.
    malformed_file = dict(file_id=9, kind="trend", subject="Cap", body='{"results":[')
    arrive("landed_files", make_trend_file(5, (23, 1), (23, 2)), malformed_file)
    stream_search_index_upsert(spark, source, out=out)
    arrive(
        "landed_files",
        make_trend_file(4, (23, 40), (24, 41)),
        malformed_file,
        malformed_file,
    )

    index_df = stream_search_index_upsert(spark, source, out=out)

    assert rows(index_df) == [
        ("Cap", date(2026, 3, 23), 2, 5),
        ("Cap", date(2026, 3, 24), 41, 4),
    ]
    assert [
        file["file_id"] for file in read_stored_rows(out, "search_index_quarantine")
    ] == [9]

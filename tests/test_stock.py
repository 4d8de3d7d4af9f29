"""Tests for stock ledgers on handcrafted events and for invariants across ledgers."""

from collections import Counter
from datetime import date, datetime
from itertools import pairwise

import pytest

from merchlake.periods import Period
from merchlake.plans.stock.adjustments import COLUMNS, adjustment_csv_load
from merchlake.plans.stock.backcalc import (
    daily_stock_position,
    ledger_backcalc_partner,
    ledger_backcalc_sku,
    ledger_period_statement,
)
from merchlake.plans.stock.chain import compute_daily_sku_balances, stock_chain_balances
from merchlake.plans.stock.events import read_stock_log
from merchlake.plans.stock.incremental import ledger_incremental_merge
from merchlake.plans.stock.journals import ledger_first_last, ledger_movement_detail
from merchlake.plans.stock.shortages import oversold_order_lines, stockout_episodes
from merchlake.plans.stock.valuation import stock_age_fifo, stock_cover_and_value
from merchlake.plans.stock.verified import (
    ledger_chain_report,
    ledger_daily_summary,
    ledger_reconciliation,
)
from tests.executions import get_physical_plan
from tests.failures import stopping_at
from tests.lakes import make_stock_event
from tests.results import (
    assert_same_rows,
    list_data_files,
    report,
    rows,
    read_stored_rows,
)

WEEK = Period.parse("2026-03-16..2026-03-22")


def timestamp_at(day, hour=3):
    return f"2026-03-{day:02} {hour:02}:00"


def test_chain_balances_use_each_resolution_rule(spark, lake):
    out_of_order_events = [
        make_stock_event(1, timestamp_at(2), 8, 5),
        make_stock_event(2, timestamp_at(2), 10, 8),
        make_stock_event(2, timestamp_at(2), 10, 8),
    ]
    cyclic_events = [
        make_stock_event(3, timestamp_at(3, 1), 4, 3),
        make_stock_event(4, timestamp_at(3, 1), 5, 4),
        make_stock_event(5, timestamp_at(3, 2), 3, 5),
    ]
    same_timestamp_cycle = [
        make_stock_event(6, timestamp_at(4), 5, 7),
        make_stock_event(7, timestamp_at(4), 7, 5),
    ]

    balances_df = stock_chain_balances(
        spark,
        lake(stock_usage_ro=out_of_order_events + cyclic_events + same_timestamp_cycle),
    )

    assert [row[3:] for row in rows(balances_df)] == [
        (10, 5, "chain", "chain", 2),
        (5, 5, "instant", "instant", 3),
        (5, 5, "order", "order", 2),
    ]


@pytest.mark.parametrize(
    "job", [ledger_backcalc_sku, ledger_backcalc_partner, ledger_movement_detail]
)
def test_filters_select_rows_without_changing_values(spark, tiny_lake, job):
    week_rows = [
        row for row in job(spark, tiny_lake).collect() if WEEK.includes(row.event_day)
    ]
    sample = next(row for row in week_rows if row.biz_partner_id is not None)
    partner_rows = [
        row for row in week_rows if row.biz_partner_id == sample.biz_partner_id
    ]

    assert_same_rows(
        job(spark, tiny_lake, period=WEEK, partner_id=sample.biz_partner_id).collect(),
        partner_rows,
    )
    if job is not ledger_backcalc_partner:
        sku_rows = [row for row in week_rows if row.sku_id == sample.sku_id]
        assert_same_rows(
            job(spark, tiny_lake, period=WEEK, sku_id=sample.sku_id).collect(), sku_rows
        )


def test_balances_carry_forward_and_match_daily_positions(spark, tiny_lake, out):
    ledger_rows = rows(
        ledger_backcalc_sku(spark, tiny_lake),
        "sku_id",
        "event_day",
        "closing_stock",
        "opening_stock",
    )
    assert all(
        prev[2] == curr[3] for prev, curr in pairwise(ledger_rows) if prev[0] == curr[0]
    )

    positions = rows(
        daily_stock_position(spark, tiny_lake, out=out),
        "sku_id",
        "event_day",
        "closing_stock",
    )
    assert {row[:3] for row in ledger_rows} <= set(positions)
    assert list_data_files(out, f"daily_stock_position/event_day={WEEK.last}")

    week_closing = rows(
        ledger_period_statement(spark, tiny_lake, period=WEEK),
        "sku_id",
        "closing_stock",
    )
    assert week_closing == rows(
        ledger_period_statement(spark, tiny_lake), "sku_id", "opening_stock"
    )
    assert week_closing == [
        (sku, closing) for sku, day, closing in positions if day == WEEK.last
    ]


def test_load_days_filter_on_load_date_not_event_date(spark, lake):
    source = lake(
        stock_usage_ro=[
            make_stock_event(1, timestamp_at(2), 9, 8, dt="2026-03-05"),
            make_stock_event(2, timestamp_at(5), 8, 7, dt="2026-03-06"),
        ]
    )
    ledger_df = ledger_first_last(spark, source, load_days=Period.parse("2026-03-05"))
    assert rows(ledger_df, "event_day", "closing_stock") == [(date(2026, 3, 2), 8)]


def test_period_includes_events_regardless_of_load_date(spark, lake):
    source = lake(
        stock_usage_ro=[
            make_stock_event(day, timestamp_at(16), 2, 1, dt=f"2026-03-{day}")
            for day in (14, 15, 28)
        ]
    )
    assert rows(read_stock_log(spark, source, WEEK), "id") == [(14,), (15,), (28,)]


def test_verified_ledger_writes_summary_and_validation_reports(spark, tiny_lake, out):
    ledger_rows = ledger_chain_report(spark, tiny_lake, out=out).collect()
    mismatch_count = ledger_reconciliation(spark, tiny_lake, out=out).count()

    summary = [
        tuple(row.values()) for row in read_stored_rows(out, "stock_ledger_daily")
    ]
    assert_same_rows(summary, ledger_daily_summary(spark, tiny_lake).collect())
    assert report(out, "stock_ledger") == {
        "rows": len(ledger_rows),
        "first_day": str(min(row.event_day for row in ledger_rows)),
        "last_day": str(max(row.event_day for row in ledger_rows)),
        "skus_per_bom_type": Counter(
            bom_type or "unknown"
            for bom_type, _ in {(row.bom_type, row.sku_id) for row in ledger_rows}
        ),
        "mismatches": mismatch_count,
    }
    checked_count = sum(row.bom_type != "BOM완제품" for row in ledger_rows)
    assert report(out, "ledger_reconciliation") == {
        "rows_checked": checked_count,
        "mismatches": mismatch_count,
    }


def test_late_event_corrects_subsequent_days_after_interrupted_batch(spark, lake, out):
    late_event = make_stock_event(4, timestamp_at(3), 9, 4, dt="2026-03-06")
    on_time_events = [
        make_stock_event(1, timestamp_at(2), 0, 10),
        make_stock_event(2, timestamp_at(3), 10, 9),
        make_stock_event(3, timestamp_at(4), 4, 3),
        make_stock_event(5, timestamp_at(7), 3, 2),
    ]
    source = lake(stock_usage_ro=[*on_time_events, late_event, late_event])
    ledger_incremental_merge(
        spark, source, out=out, batches=[Period.parse("..2026-03-05")]
    )
    unaffected_files = list_data_files(out, "running_ledger/event_day=2026-03-02")
    with stopping_at("replace_partitions", call=2):
        ledger_incremental_merge(
            spark, source, out=out, batches=[Period.parse("2026-03-06")]
        )

    ledger_df = ledger_incremental_merge(
        spark, source, out=out, batches=[Period.parse("2026-03-07")]
    )

    assert rows(ledger_df, "event_day", "event_cnt", "running_delta") == [
        (date(2026, 3, 2), 1, 10),
        (date(2026, 3, 3), 2, 4),
        (date(2026, 3, 4), 1, 3),
        (date(2026, 3, 7), 1, 2),
    ]
    assert (
        list_data_files(out, "running_ledger/event_day=2026-03-02") == unaffected_files
    )


def test_incremental_merge_does_not_read_unaffected_partitions(spark, lake, out):
    late_event = make_stock_event(9, timestamp_at(5), 0, 1, dt="2026-03-08")
    source = lake(
        stock_usage_ro=[
            *(make_stock_event(day, timestamp_at(day), 0, day) for day in (2, 3, 6, 7)),
            late_event,
        ]
    )
    ledger_incremental_merge(
        spark,
        source,
        out=out,
        batches=list(map(Period.parse, ("..2026-03-06", "2026-03-07"))),
    )
    unaffected_files = list_data_files(out, "running_ledger/event_day=2026-03-03")
    unaffected_files |= list_data_files(out, "running_ledger_loads/dt=2026-03-03")
    # Corrupt these files so that the job fails if it reads them.
    for file in unaffected_files:
        file.write_text("not parquet")

    ledger_df = ledger_incremental_merge(
        spark, source, out=out, batches=[Period.parse("2026-03-08")]
    )

    assert len(unaffected_files) == 2
    assert rows(ledger_df.filter("event_day > '2026-03-03'"), "running_delta") == [
        (6,),
        (12,),
        (19,),
    ]


def test_chain_event_days_use_requested_time_zone(spark, lake):
    source = lake(
        stock_usage_ro=[
            make_stock_event(1, timestamp_at(10, 3), 0, 1),
            make_stock_event(2, timestamp_at(10, 16), 1, 2),
        ]
    )
    for zone, expected_days in {
        "UTC": [10],
        "Asia/Seoul": [10, 11],
        "America/New_York": [9, 10],
    }.items():
        assert [
            day.day
            for (day,) in rows(
                stock_chain_balances(spark, source, zone=zone), "event_day"
            )
        ] == expected_days


def test_chain_plan_has_single_scan_and_no_joins(spark, tiny_lake):
    plan = get_physical_plan(
        compute_daily_sku_balances(read_stock_log(spark, tiny_lake))
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_latest_sku_event_is_selected_by_microsecond_timestamp_then_id(strained):
    # The session time zone skips 02:00-03:00 on this date (DST transition).
    early_ts, late_ts, latest_ts = (
        datetime(2026, 3, 8, *time) for time in ((2, 45), (3, 15), (3, 15, 0, 1))
    )
    events = [
        (1, 1, late_ts),
        (1, 2, early_ts),
        (2, 2**63 - 1, late_ts),
        (2, -(2**63), latest_ts),
        (3, 4, late_ts),
        (3, 3, late_ts),
    ]
    log_df = strained.createDataFrame(
        [
            (*event, stock_id, 0, stock_id, stock_id, "INCOMING_COMPLETED")
            for stock_id, event in enumerate(events, 1)
        ],
        "sku_id long, id long, updated_at timestamp_ntz, "
        "stock_id long, before_quantity long, after_quantity long, delta long, type string",
    )
    assert rows(
        compute_daily_sku_balances(log_df), "sku_id", "last_balance", "net_delta"
    ) == [(1, 1, 3), (2, 4, 7), (3, 5, 11)]


def test_stockout_episode_spans_multiple_hot_key_slices(strained, lake):
    stockout_events = [
        make_stock_event(i, timestamp_at(2), 2 - i, 1 - i) for i in range(1, 101)
    ]
    source = lake(
        stock_usage_ro=[
            *stockout_events,
            make_stock_event(101, timestamp_at(3), -99, 1),
            make_stock_event(102, timestamp_at(4), 1, 0),
        ]
    )

    assert rows(
        stockout_episodes(strained, source),
        "start_id",
        "ended_at",
        "event_cnt",
        "lowest_qty",
    ) == [
        (1, datetime(2026, 3, 3, 3), 100, -99),
        (102, None, 1, 0),
    ]


def test_stock_at_order_includes_events_with_same_timestamp(spark, lake):
    source = lake(
        stock_ro=[dict(physical_quantity=8)],
        stock_usage_ro=[
            make_stock_event(1, timestamp_at(3), 5, -2),
            make_stock_event(2, timestamp_at(5), -2, 8),
        ],
        order_line_ro=[
            dict(
                id=day,
                created_at=timestamp_at(day),
                sku_id=1,
                quantity=6,
                status="CONFIRMED",
            )
            for day in (2, 3, 5)
        ],
    )
    oversold_df = oversold_order_lines(spark, source)
    assert rows(oversold_df, "order_line_id", "stock_at_order", "short_qty") == [
        (2, 5, 1),
        (3, -2, 6),
    ]


def test_fifo_aging_allocates_on_hand_units_to_latest_receipts(spark, lake):
    receipts = [
        make_stock_event(day, timestamp_at(day), 0, quantity)
        for day, quantity in {1: 50, 23: 3, 24: 2}.items()
    ]
    receipts.append(make_stock_event(30, timestamp_at(30), 0, 1, stock_id=2))
    source = lake(
        stock_usage_ro=receipts,
        stock_ro=[dict(physical_quantity=9), dict(physical_quantity=4)],
    )
    assert [row[2:] for row in rows(stock_age_fifo(spark, source))] == [
        (9, 2, 3, 4, 0),
        (4, 1, 0, 0, 3),
    ]


def test_abc_classification_breaks_ties_by_sku_id(spark, lake):
    source = lake(
        sku_ro=[dict(price_amount="1100")] * 1000 + [dict(price_amount="TBD")],
        stock_ro=[dict(sku_id=sku_id) for sku_id in range(1, 1002)],
    )
    classes = [
        value_class
        for _, value_class in rows(
            stock_cover_and_value(spark, source), "sku_id", "value_class"
        )
    ]
    assert classes == ["A"] * 800 + ["B"] * 150 + ["C"] * 50 + [None]


def test_adjustment_load_handles_out_of_order_and_duplicate_files(spark, lake, out):
    def make_csv_file(file_id, *lines):
        return dict(
            file_id=file_id,
            kind="adjustment_csv",
            body="\r\n".join(["\ufeff" + ",".join(COLUMNS), *lines]),
        )

    completed_file = make_csv_file(
        1, "7,1,1,COMPLETED,EXTERNAL,,36,-5,2026-03-23 02:00:00.000"
    )
    # All lines except the first are intentionally malformed.
    requested_file = make_csv_file(
        2,
        "7,1,1,REQUESTED,EXTERNAL,,,-5,2026-03-23 01:00:00.000",
        "",
        "8,1,2.7E+14,COMPLETED,EXTERNAL,ETC,1,1,2026-03-23 01:00:00.000",
        "9,1,1,COMPLETED,EXTERNAL,ETC,1,1,2026-02-30 01:00:00.000",
        ",1,1,COMPLETED,EXTERNAL,ETC,1,1,2026-03-23 01:00:00.000",
        "10,1,1",
    )
    for batch in ([completed_file], [requested_file, requested_file], [requested_file]):
        adjustments_df = adjustment_csv_load(spark, lake(landed_files=batch), out=out)

    assert rows(adjustments_df, "id", "status", "reason", "adjusted_quantity") == [
        (7, "COMPLETED", None, 36)
    ]
    assert sorted(
        (row["line_no"], row["reason"])
        for row in read_stored_rows(out, "adjustments_quarantine")
    ) == [
        (3, "sku_id is unreadable"),
        (4, "updated_at is unreadable"),
        (5, "id is empty"),
        (6, "wrong number of cells"),
    ]

"""Tests for stock log reconciliation checks, using datasets small enough to verify by hand."""

from datetime import date

from merchlake.plans.stock.adjustments import COLUMNS, adjustment_reconciliation
from merchlake.plans.stock.audits import (
    balance_chain_breaks,
    ledger_method_comparison,
    shipped_vs_ledger,
    snapshot_drift,
)
from merchlake.plans.stock.journals import ledger_relative
from tests.lakes import NOON, make_stock_event, make_bom_entry
from tests.results import rows

LATER = "2026-03-24 04:00"
NEXT_DAY = "2026-03-24 15:00"


def test_chain_break_detection_orders_by_timestamp_then_id(spark, lake):
    first_event = make_stock_event(9, NOON, 50, 10)
    events = [
        first_event,
        first_event,
        make_stock_event(3, LATER, 7, 5),
        make_stock_event(2, LATER, 10, 8),
        make_stock_event(1, NEXT_DAY, 5, 9, delta=1),
    ]
    source = lake(
        stock_usage_ro=[*events, make_stock_event(4, LATER, 0, 3, stock_id=2, delta=5)]
    )
    actual = rows(balance_chain_breaks(spark, source))
    assert actual == [(1, 1, 1, 3, 0, 3), (3, 1, 1, 2, -1, 0), (4, 2, 1, None, 0, -2)]


def test_snapshot_is_compared_with_latest_event_per_stock(spark, lake):
    source = lake(
        stock_ro=[
            dict(sku_id=7, physical_quantity=quantity) for quantity in (5, 4, 6, 0)
        ],
        stock_usage_ro=[
            make_stock_event(2, NOON, 0, 5),
            make_stock_event(1, LATER, 5, 8),
            make_stock_event(3, NOON, 0, 4, stock_id=2),
            make_stock_event(4, NOON, 0, 2, stock_id=5),
        ],
    )
    assert rows(snapshot_drift(spark, source)) == [
        (1, 7, "differs", 5, 8, -3),
        (3, 7, "no_events", 6, None, None),
        (5, 1, "no_snapshot", None, 2, None),
    ]


def test_last_event_method_misses_second_warehouse_and_chain_method_misses_idle_warehouse(
    spark, lake
):
    source = lake(
        stock_ro=[
            dict(physical_quantity=7),
            dict(physical_quantity=4),
            dict(sku_id=2, physical_quantity=6),
        ],
        stock_usage_ro=[
            make_stock_event(1, NOON, 0, 10),
            make_stock_event(2, LATER, 0, 4, stock_id=2),
            make_stock_event(3, NEXT_DAY, 10, 7),
            make_stock_event(4, NOON, 0, 6, stock_id=3, sku_id=2),
            make_stock_event(5, NOON, 0, 1, stock_id=9, sku_id=9),
        ],
    )
    assert rows(ledger_method_comparison(spark, source)) == [
        (date(2026, 3, 24), False, 1, 0, 0, 0, 0),
        (date(2026, 3, 24), True, 1, 1, 0, 10, 0),
        (date(2026, 3, 25), True, 1, 1, 1, 4, 4),
    ]


def test_unbooked_kit_shipments_account_for_component_outflow(spark, lake):
    shipped_by_sku = {1: 5, 2: 1, 10: 3, 11: None}
    source = lake(
        bundled_sku_ro=[make_bom_entry(1, 10, 2), make_bom_entry(2, 10, 7)],
        warehouse_item_ro=[
            dict(kind="OUTGOING", sku_id=sku, outgoing_quantity=shipped_by_sku[sku])
            for sku in shipped_by_sku
        ],
        stock_usage_ro=[
            make_stock_event(1, NOON, 1, 0),
            make_stock_event(2, NOON, 4, 0, sku_id=2),
            *[make_stock_event(3, NOON, 20, 8, sku_id=10)] * 2,
        ],
    )
    assert rows(shipped_vs_ledger(spark, source)) == [(10, 3, 8, 12, 1)]


def test_relative_ledger_uses_stock_sku_and_excludes_shipments(spark, lake):
    source = lake(
        stock_ro=[dict(id=1, sku_id=5)],
        sku_ro=[dict(id=5, name="Cap", sku_code="C", barcode="05", deleted_at=NOON)],
        stock_usage_ro=[
            *[make_stock_event(1, NOON, 90, 100)] * 2,
            make_stock_event(2, NOON, 100, 97, type="OUTGOING_REQUESTED"),
            make_stock_event(3, NEXT_DAY, 97, 98, type="OUTGOING_CANCELLED"),
            make_stock_event(4, NEXT_DAY, 98, 50),
            make_stock_event(5, NOON, 0, -2, stock_id=9, type="ADJUSTMENT_COMPLETED"),
        ],
    )
    assert rows(ledger_relative(spark, source)) == [
        (date(2026, 3, 24), 5, "Cap", "C", "05", 0, 10, 0, -3, 0, 7, 7),
        (date(2026, 3, 24), None, None, None, None, 0, 0, -2, 0, 0, -2, -2),
        (date(2026, 3, 25), 5, "Cap", "C", "05", 7, 0, 0, 0, 1, 1, 8),
    ]


def test_adjustment_reconciliation_uses_latest_state(spark, lake):
    def make_adjustment_event(event_id, adjustment_id, quantity):
        return make_stock_event(
            event_id,
            NOON,
            0,
            quantity,
            ref_type="ADJUSTMENT",
            ref_id=adjustment_id,
            sku_id=8,
        )

    completed = "COMPLETED"
    states = [
        (1, completed, 2),
        (1, "WAIT", 1),
        (2, completed, 1),
        (3, "WAIT", 1),
        (4, completed, 1),
        (5, "WAIT", 1),
    ]
    lines = (
        f"{adjustment_id},1,7,{status},,,0,5,2026-03-24 0{hour}:00:00.000"
        for adjustment_id, status, hour in states
    )
    source = lake(
        landed_files=[
            dict(kind="adjustment_csv", body="\n".join([",".join(COLUMNS), *lines]))
        ],
        stock_usage_ro=[
            *[make_adjustment_event(1, 1, 2)] * 2,
            make_adjustment_event(2, 1, 3),
            make_adjustment_event(3, 2, 4),
            make_adjustment_event(4, 3, 5),
            make_adjustment_event(5, 6, 1),
        ],
    )
    assert rows(adjustment_reconciliation(spark, source)) == [
        (2, 7, "differs", 5, 4),
        (3, 7, "not_completed", 5, 5),
        (4, 7, "not_booked", 5, None),
        (6, 8, "not_reported", None, 1),
    ]

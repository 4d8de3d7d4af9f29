"""Tests for warehouse orders, deliveries and the SKU dashboard, using inputs small enough to verify by hand."""

from datetime import date

from merchlake.plans.extract.jobs import period_order_chain
from merchlake.plans.fulfilment.backlog import warehouse_backlog_history
from merchlake.plans.fulfilment.dashboard import sku_dashboard
from merchlake.plans.fulfilment.deliveries import delivered_quantities
from merchlake.plans.fulfilment.trace import order_to_delivery_trace
from merchlake.plans.fulfilment.warehouse import (
    inbound_receipt_accuracy,
    sku_fulfilment,
)
from merchlake.plans.stock.skus import sku_directory
from tests.lakes import NOON, make_stock_event, make_bom_entry, make_order_line, order
from tests.results import rows


def make_outgoing_item(requested=1, shipped=None, **overrides):
    return (
        dict(kind="OUTGOING", quantity=requested, outgoing_quantity=shipped) | overrides
    )


def test_fulfilment_lists_unshipped_reasons_and_rounds_rate_half_even(spark, lake):
    items = [
        make_outgoing_item(4, 1, status="COMPLETED"),
        make_outgoing_item(4, 0, status="WAIT"),
        make_outgoing_item(4, status="CANCELED"),
    ]
    items += [
        make_outgoing_item(2, status="WAIT"),
        make_outgoing_item(2),
        make_outgoing_item(0, sku_id=2),
        dict(kind="INCOMING", sku_id=3),
    ]
    actual = rows(sku_fulfilment(spark, lake(warehouse_item_ro=items)))
    assert actual == [(1, 16, 1, 15, 6.2, "CANCELED / WAIT"), (2, 0, 0, 0, 0, "")]


def test_inbound_order_is_exact_only_if_all_item_quantities_match(spark, lake):
    def make_incoming_item(header_id, requested, received, **overrides):
        defaults = dict(kind="INCOMING", status="COMPLETED", warehouse_id=1)
        return (
            defaults
            | dict(header_id=header_id, quantity=requested, incoming_quantity=received)
            | overrides
        )

    items = [
        make_incoming_item(1, 5, 5),
        make_incoming_item(2, 5, 6),
        make_incoming_item(2, 5, 4, damaged_quantity=1),
        make_incoming_item(3, 5, None, missing_quantity=5),
    ]
    items += [
        make_incoming_item(4, 9, 9, status="WAIT"),
        make_incoming_item(5, 0, None, warehouse_id=None),
    ]
    actual = rows(inbound_receipt_accuracy(spark, lake(warehouse_item_ro=items)))
    assert actual == [
        (None, 1, 3, 4, 20, 15, 1, 5, 1, 0.75),
        (None, None, 1, 1, 0, 0, 0, 0, 1, None),
    ]


def test_redeliveries_count_as_delivered_but_are_excluded_from_trace(spark, lake):
    def make_delivery_item(line_id, completed_at, **overrides):
        return (
            dict(
                order_line_id=line_id,
                type="NORMAL",
                status="COMPLETED",
                completed_at=completed_at,
            )
            | overrides
        )

    source = lake(
        order_line_ro=[
            make_order_line(
                n, 9, quantity=2, status="FAILED" if n == 6 else "CONFIRMED"
            )
            for n in range(1, 7)
        ],
        warehouse_item_ro=[make_outgoing_item(1, 1, order_line_id=n) for n in (1, 1, 2)]
        + [make_outgoing_item(2, order_line_id=n) for n in (3, 4)],
        delivery_item_ro=[
            make_delivery_item(1, "2026-03-25 15:00"),
            make_delivery_item(1, "2026-03-28 00:00"),
            make_delivery_item(2, NOON, type="REDELIVERY", quantity=5),
            make_delivery_item(2, None, status="IN_PROGRESS", sku_id=2),
        ],
        claim_line_ro=[
            dict(order_line_id=n, type="REWARD" if n == 5 else "PURCHASED")
            for n in (1, 3, 5)
        ],
    )
    assert rows(delivered_quantities(spark, source)) == [(1, 7)]
    assert rows(order_to_delivery_trace(spark, source)) == [
        (1, 9, 2, 2, 2, 2, 1, date(2026, 3, 26), "delivered"),
        (2, 9, 2, 1, 1, 0, 0, None, "shipped"),
        (3, 9, 2, 2, 0, 0, 1, None, "claimed"),
        (4, 9, 2, 2, 0, 0, 0, None, "requested"),
        (5, 9, 2, 0, 0, 0, 0, None, "ordered"),
    ]


def test_missing_sku_name_falls_back_to_first_named_delivery(spark, lake):
    owner_fields = dict(sku_group_id=1, biz_partner_id=4)
    item_infos = [(1, '{"name":"No"}'), (3, '{"name":" Old"}')]
    item_infos += [
        (2, '{"name":{}}'),
        (2, '{"name":"Pin","optionName":1}'),
        (2, '{"name":"No"}'),
    ]
    source = lake(
        sku_ro=[
            dict(name="Cap", sku_code="C", composition_type="BOM", **owner_fields),
            dict(group_deleted_at=NOON, **owner_fields),
            dict(name="Gone", deleted_at=NOON, **owner_fields),
            dict(biz_partner_id=4),
            dict(deleted_at=NOON),
        ],
        bundled_sku_ro=[make_bom_entry(1, 2), make_bom_entry(9, 1)],
        delivery_item_ro=[
            dict(sku_id=sku_id, item_info=item_info) for sku_id, item_info in item_infos
        ],
    )
    assert rows(sku_directory(spark, source)) == [
        (1, "Cap", "master", "C", 4, "BOM", "BOM완제품"),
        (2, "Pin [1]", "delivery", None, None, None, "BOM구성요소"),
        (3, " Old", "delivery", None, None, None, None),
        (4, None, None, None, None, None, "SINGLE"),
    ]


def test_dashboard_metrics_and_flags(spark, lake):
    stock = dict(physical_quantity=5, available_quantity=1, reserved_quantity=4)
    source = lake(
        sku_ro=[{}, {}, {}, {}, dict(deleted_at=NOON)],
        bundled_sku_ro=[make_bom_entry(2, 1)],
        stock_ro=[stock, stock, stock | dict(sku_id=2)],
        warehouse_item_ro=[
            make_outgoing_item(4, 1),
            make_outgoing_item(sku_id=2, status="HOLD"),
            make_outgoing_item(2, 2, sku_id=3),
        ],
        stock_usage_ro=[
            make_stock_event(1, NOON, 0, 9),
            *[make_stock_event(2, NOON, 9, 6)] * 2,
            make_stock_event(3, NOON, 6, 4, type="ADJUSTMENT_COMPLETED"),
            make_stock_event(4, NOON, 8, 0, sku_id=3),
        ],
        order_line_ro=[
            dict(sku_id=1, quantity=3, base_currency_amount="50.25", status="FAILED")
        ]
        * 2,
        delivery_item_ro=[dict(status="COMPLETED", quantity=7), dict(status="WAITING")],
    )
    assert [(row[0], *row[6:]) for row in rows(sku_dashboard(spark, source))] == [
        (1, "⚠️ 재고부족", 10, 2, 8, 4, 1, 3, 25, "", 9, -3, -2, 6, 100, 7, 3),
        (2, "🔴 미처리", 5, 1, 4, 1, 0, 1, 0, "HOLD", 0, 0, 0, 0, 0, 0, 0),
        (3, "✅ 이행완료", 0, 0, 0, 2, 2, 0, 100, "", 0, -8, 0, 0, 0, 0, 0),
        (4, "", 0, 0, 0, 0, 0, 0, 0, "", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_order_chain_excludes_out_of_period_bundle_line_but_keeps_its_order(
    spark, lake
):
    before_period = "2026-03-22 14:59"
    source = lake(
        warehouse_item_ro=[
            make_outgoing_item(ref_type="ORDER_BUNDLE", ref_id=ref_id)
            for ref_id in ("1", "1", "2", "3", "x4")
        ]
        + [
            make_outgoing_item(ref_type="MANUAL", ref_id="4"),
            make_outgoing_item(
                ref_type="ORDER_BUNDLE", ref_id="4", created_at=before_period
            ),
        ],
        order_line_ro=[
            make_order_line(10, 1),
            make_order_line(11, 1, log_date="20260331"),
            make_order_line(20, 2, before_period),
            make_order_line(30, 3),
            make_order_line(40, 4),
        ],
        orders_ro=[
            order(1),
            order(2, before_period),
            order(3, log_date="20260321"),
            order(4),
        ],
    )
    assert rows(period_order_chain(spark, source)) == [
        *[("order_bundle", 1), ("order_bundle", 3)],
        *[("order_line", 10), ("order_line", 30)],
        *[("orders", 1), ("orders", 2)],
    ]


def test_backlog_fills_date_gaps_and_reports_oldest_open_order_age(spark, lake):
    def make_backlog_item(
        header_id, created_day, status, updated_day, quantity=1, warehouse=1
    ):
        timestamps = dict(
            created_at=f"2026-03-0{created_day} 03:00",
            updated_at=f"2026-03-0{updated_day} 03:00",
        )
        return make_outgoing_item(
            quantity,
            header_id=header_id,
            status=status,
            warehouse_id=warehouse,
            **timestamps,
        )

    items = [
        make_backlog_item(1, 1, "COMPLETED", 4, 2),
        make_backlog_item(1, 9, "WAIT", 9, 3),
        make_backlog_item(2, 3, "HOLD", 9),
        make_backlog_item(3, 3, "CANCELED", 2),
    ]
    items += [
        make_backlog_item(4, 5, "COMPLETED", 5, warehouse=None),
        make_backlog_item(5, 8, None, 8),
    ]

    actual = rows(warehouse_backlog_history(spark, lake(warehouse_item_ro=items)))

    assert [(warehouse, day.day, *metrics) for warehouse, day, *metrics in actual] == [
        (1, 1, 1, 0, 0, 1, 5, 0),
        (1, 2, 0, 0, 0, 1, 5, 1),
        (1, 3, 2, 0, 1, 2, 6, 2),
        (1, 4, 0, 1, 0, 1, 1, 1),
        (1, 5, 0, 0, 0, 1, 1, 2),
        (None, 5, 1, 1, 0, 0, 0, None),
    ]
    assert warehouse_backlog_history(spark, lake()).isEmpty()

"""Tests for work orders and kit lookups on a small bill of materials (BOM)."""

import pytest

from merchlake.periods import Period
from merchlake.plans.kits.sales import bom_lookup, component_demand, kit_sales_backout
from merchlake.plans.kits.structure import (
    bom_multilevel_explosion,
    component_shortfall,
    kit_buildable_quantity,
)
from merchlake.plans.kits.work_orders import work_order_components, work_order_forms
from tests.lakes import NOON, make_stock_event, make_bom_entry
from tests.results import rows, read_stored_rows


@pytest.fixture
def shop(lake):
    """Build a lake with kit, cap and mug deliveries. Kit 1 has three caps (SKU 2, two BOM rows) and a badge (SKU 3)."""

    def make_sku(name, **overrides):
        return dict(name=name, sku_code=name.upper(), sku_group_id=1) | overrides

    def make_delivery_item(sku_id, quantity, **overrides):
        return (
            dict(
                sku_id=sku_id,
                quantity=quantity,
                biz_partner_id=1,
                warehouse_id=1,
                started_at=NOON,
            )
            | overrides
        )

    return lake(
        sku_ro=[
            make_sku("Set", composition_type="BOM"),
            make_sku("Cap", barcode="088"),
            make_sku("Badge"),
            make_sku("Mug", barcode="88"),
        ],
        bundled_sku_ro=[
            make_bom_entry(1, 2, 2),
            make_bom_entry(1, 2),
            make_bom_entry(1, 3),
        ],
        delivery_item_ro=[
            make_delivery_item(1, 10),
            make_delivery_item(2, 1),
            make_delivery_item(4, 1),
            make_delivery_item(1, 100, warehouse_id=2),
            make_delivery_item(1, 1000, started_at=None),
        ],
    )


def test_work_order_components_include_kit_and_direct_demand(spark, shop):
    components_df = work_order_components(spark, shop, partner_id=1, warehouse_id=1)
    assert rows(components_df, "sku_id", "quantity") == [(2, 31), (3, 10)]
    assert work_order_components(
        spark, shop, period=Period.parse("2026-03-25..")
    ).isEmpty()


def test_work_order_forms_writes_six_tables_sorted_by_sku_name(spark, shop, out):
    work_order_forms(spark, shop, out=out, warehouse_id=1)

    expected_by_tables = {
        ("work_order_shipped", "inbound_form"): [("Cap", 1), ("Set", 1010)],
        ("work_order_components", "adjustment_form"): [("Badge", 1010), ("Cap", 3031)],
        ("work_order_kits", "production_form"): [("Set", 1010)],
    }
    for tables, expected in expected_by_tables.items():
        for table in tables:
            assert [
                (row["sku_name"], row["quantity"])
                for row in read_stored_rows(out, table)
            ] == expected


def test_unknown_date_basis_raises(spark, shop):
    with pytest.raises(ValueError, match="date_basis"):
        work_order_forms(spark, shop, date_basis="log_date")


def test_bom_lookup_returns_full_kit_and_matches_barcode_as_string(spark, shop):
    assert rows(
        bom_lookup(spark, shop, barcode="088"),
        "parent_barcode",
        "component_barcode",
        "note",
    ) == [
        ("SET", "088", "★ 조회 SKU"),
        ("SET", "088", "★ 조회 SKU"),
        ("SET", "BADGE", ""),
    ]
    assert bom_lookup(spark, shop, barcode="88").isEmpty()


def test_kit_sales_use_exclusive_components_and_round_half_even(spark, lake):
    source = lake(
        bundled_sku_ro=[
            make_bom_entry(1, 10, 2),
            make_bom_entry(1, 11),
            make_bom_entry(1, 12),
            make_bom_entry(2, 12),
            make_bom_entry(2, 13, 0),
        ],
        stock_usage_ro=[
            make_stock_event(sku, NOON, units, 0, sku_id=sku)
            for sku, units in {10: 5, 11: 1, 12: 99, 13: 9}.items()
        ],
    )
    assert rows(kit_sales_backout(spark, source), "sku_id", "kit_sales") == [(1, 2)]


def test_buildable_quantity_is_zero_when_warehouse_lacks_a_component(spark, lake):
    stock_levels = [(10, 1, 7), (11, 1, 9), (10, 2, 50)]
    source = lake(
        bundled_sku_ro=[
            make_bom_entry(1, 10),
            make_bom_entry(1, 10),
            make_bom_entry(1, 11),
            make_bom_entry(1, 12, 0),
        ],
        stock_ro=[
            dict(sku_id=sku, warehouse_id=warehouse, available_quantity=units)
            for sku, warehouse, units in stock_levels
        ],
    )
    assert rows(kit_buildable_quantity(spark, source)) == [
        (1, 1, 3, 10, 2),
        (1, 2, 0, 11, 2),
    ]


def test_nested_kits_are_exploded_and_cyclic_kits_are_quarantined(spark, lake, out):
    source = lake(
        bundled_sku_ro=[
            make_bom_entry(1, 2, 2),
            make_bom_entry(2, 10, 3),
            make_bom_entry(1, 10),
            make_bom_entry(5, 5),
            make_bom_entry(5, 10),
        ],
        warehouse_item_ro=[
            dict(kind="OUTGOING", status="WAIT", warehouse_id=1, sku_id=sku)
            for sku in (1, 5, 10)
        ],
        stock_ro=[dict(sku_id=10, physical_quantity=5)],
    )

    assert rows(bom_multilevel_explosion(spark, source, out=out)) == [
        (1, 10, 7, 2, 2),
        (2, 10, 3, 1, 1),
    ]
    assert read_stored_rows(out, "cyclic_kits_quarantine") == [{"kit_id": 5}]
    assert rows(component_shortfall(spark, source)) == [
        (5, 1, 1, 0, 0, 1),
        (10, 1, 1, 7, 5, 3),
    ]


@pytest.mark.parametrize(
    ("kits", "sub_kits", "expected"),
    [(100, 0, []), (3, 1, [(10, 1, 0, 9, 2, 7)]), (-4, 10, [])],
)
def test_component_shortfall_nets_out_assembled_kits_on_hand(
    spark, lake, kits, sub_kits, expected
):
    on_hand = {1: kits, 2: sub_kits, 10: 2}
    source = lake(
        bundled_sku_ro=[make_bom_entry(1, 2, 2), make_bom_entry(2, 10, 3)],
        warehouse_item_ro=[
            dict(kind="OUTGOING", status="HOLD", warehouse_id=1, sku_id=1, quantity=5)
        ],
        stock_ro=[
            dict(sku_id=sku, physical_quantity=units) for sku, units in on_hand.items()
        ]
        + [dict(sku_id=1, warehouse_id=2, physical_quantity=50)],
    )
    assert rows(component_shortfall(spark, source)) == expected


def test_component_demand_counts_distinct_kits_and_separates_gross_from_net(
    spark, lake
):
    shipment = make_stock_event(1, NOON, 9, 4, sku_id=10)
    reversal = make_stock_event(2, NOON, 4, 6, sku_id=10, type="OUTGOING_COMPLETED")
    excluded_events = [
        make_stock_event(3, NOON, 6, 50, sku_id=10),
        make_stock_event(4, "2026-03-29 15:00", 50, 0, sku_id=10),
        make_stock_event(5, NOON, 3, 0),
    ]
    source = lake(
        bundled_sku_ro=[
            make_bom_entry(1, 10),
            make_bom_entry(1, 10),
            make_bom_entry(2, 10),
            make_bom_entry(2, 11),
        ],
        stock_usage_ro=[shipment, shipment, reversal, *excluded_events],
    )
    assert rows(component_demand(spark, source)) == [(10, 2, 7, 3), (11, 1, 0, 0)]

"""Test that non-broadcast joins distribute a hot key (a third of all rows) across multiple tasks."""

import pytest

from merchlake.operators.graphs import find_roots
from merchlake.plans.kits.structure import (
    bom_multilevel_explosion,
    kit_buildable_quantity,
)
from merchlake.plans.stock.skus import sku_directory
from merchlake.streaming.stock import stream_stockout_alerts
from tests.executions import tasks_per_join
from tests.lakes import NOON, make_stock_event, make_bom_entry
from tests.results import rows

HOT, HOT_ROWS = 7, 600
KEYS = [HOT if i % 3 == 0 else 1000 + i for i in range(3 * HOT_ROWS)]


@pytest.fixture
def uncoalesced(strained):
    strained.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield strained
    strained.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_no_join_skew(joins):
    large_joins = [
        rows_per_task for rows_per_task in joins if sum(rows_per_task) >= HOT_ROWS / 4
    ]
    assert large_joins
    assert all(
        max(rows_per_task) < sum(rows_per_task) / 2 for rows_per_task in large_joins
    ), large_joins


def test_bom_explosion_handles_skewed_sub_kit(uncoalesced, lake):
    source = lake(
        bundled_sku_ro=[
            make_bom_entry(HOT, 8, 5),
            *(make_bom_entry(10_000 + i, key, 2) for i, key in enumerate(KEYS)),
        ]
    )

    with tasks_per_join(uncoalesced, "child", HOT) as joins:
        sub_kit, *exploded_kits = rows(bom_multilevel_explosion(uncoalesced, source))

    assert_no_join_skew(joins)
    assert sub_kit == (HOT, 8, 5, 1, 1)
    assert exploded_kits == [
        (10_000 + i, *((8, 10, 1, 2) if key == HOT else (key, 2, 1, 1)))
        for i, key in enumerate(KEYS)
    ]


def test_buildable_quantity_handles_skewed_component(uncoalesced, lake):
    bom = [make_bom_entry(10_000 + i, key, 2) for i, key in enumerate(KEYS)]
    source = lake(bundled_sku_ro=bom, stock_ro=[dict(sku_id=HOT, available_quantity=9)])

    with tasks_per_join(uncoalesced, "component_id", HOT) as joins:
        buildable = rows(kit_buildable_quantity(uncoalesced, source))

    assert_no_join_skew(joins)
    assert buildable == [
        (10_000 + i, 1, 4, HOT, 1) for i, key in enumerate(KEYS) if key == HOT
    ]


def test_buildable_quantity_handles_skewed_kit(uncoalesced, lake):
    bom = [make_bom_entry(key, 10_000 + i) for i, key in enumerate(KEYS)]
    source = lake(
        bundled_sku_ro=bom, stock_ro=[dict(sku_id=10_000, available_quantity=9)]
    )

    with tasks_per_join(uncoalesced, "kit_id", HOT) as joins:
        buildable = rows(kit_buildable_quantity(uncoalesced, source))

    assert_no_join_skew(joins)
    assert buildable == [(HOT, 1, 0, 10_003, HOT_ROWS)]


def test_find_roots_handles_skewed_parent(uncoalesced):
    edges = [(HOT, 0), *((10_000 + i, key) for i, key in enumerate(KEYS))]

    with tasks_per_join(uncoalesced, "root", HOT) as joins:
        roots = rows(
            find_roots(uncoalesced.createDataFrame(edges, "node bigint, parent bigint"))
        )

    assert_no_join_skew(joins)
    assert roots == [
        (node, 0, 2) if parent == HOT else (node, parent, 1) for node, parent in edges
    ]


def test_sku_directory_handles_skewed_unnamed_sku(uncoalesced, lake):
    source = lake(
        delivery_item_ro=[
            dict(sku_id=key, item_info=f'{{"name":"n{i}"}}')
            for i, key in enumerate(KEYS)
        ]
    )

    with tasks_per_join(uncoalesced, "sku_id", HOT) as joins:
        sku_names = rows(sku_directory(uncoalesced, source), "sku_id", "sku_nm")

    assert_no_join_skew(joins)
    assert sku_names == [(key, f"n{KEYS.index(key)}") for key in sorted(set(KEYS))]


@pytest.mark.parametrize("key", ["sku_id", "stock_id"])
def test_stockout_alerts_handle_skewed_join_key(uncoalesced, lake, key):
    source = lake(
        stock_usage_ro=[
            make_stock_event(i, NOON, 1, 0, sku_id=value, stock_id=value)
            for i, value in enumerate(KEYS)
        ],
        sku_ro=[dict(id=HOT, sku_code="hot")],
        stock_ro=[dict(id=HOT, warehouse_id=3)],
    )

    with tasks_per_join(uncoalesced, key, HOT) as joins:
        alerts = rows(
            stream_stockout_alerts(uncoalesced, source),
            "event_id",
            "sku_code",
            "warehouse_id",
        )

    assert_no_join_skew(joins)
    assert alerts == [
        (i, "hot", 3) if value == HOT else (i, None, None)
        for i, value in enumerate(KEYS)
    ]

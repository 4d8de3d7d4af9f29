"""Tests for period extracts, their handling of corrupt tables, and the dashboard built from them."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from merchlake.periods import Period
from merchlake.plans.extract.jobs import (
    DASHBOARD_SHEETS,
    dashboard_from_extract,
    period_extract,
    period_extract_to_dashboard,
    refresh_extract_bom,
    row_count_audit,
)
from merchlake.plans.extract.sheets import SHEETS
from merchlake.specs import build_spec_sql
from tests.executions import plans_run, count_table_scans
from tests.lakes import NOON, make_stock_event, make_bom_entry
from tests.results import (
    assert_same_rows,
    list_data_files,
    report,
    rows,
    run_sql,
    read_stored_rows,
)


@pytest.fixture
def damaged_lake(lake):
    source = lake(
        stock_usage_ro=[make_stock_event(1, NOON, 1, 0)] * 2,
        warehouse_item_ro=[dict(kind="OUTGOING", header_id=5)],
        delivery_item_ro=[
            dict(outgoing_id=5, item_info='{"name":"Cap","optionName":95}')
        ],
    )
    # Intentionally corrupt the Parquet file.
    Path(source, "stock_ro.parquet").write_text("not parquet")
    return source


def test_corrupt_table_fails_only_its_own_sheet(spark, damaged_lake, out):
    ids = rows(period_extract(spark, damaged_lake, out=out))

    assert ids == [
        ("delivery", 1),
        ("delivery_item", 1),
        ("outgoing", 5),
        ("outgoing_item", 1),
        ("stock_usage", 1),
    ]
    assert list(report(out, "extract")["failed"]) == ["stock"]
    assert set(report(out, "extract")["finished"]) == set(SHEETS) - {"stock"}
    assert [
        (row["item_name"], row["option_name"])
        for row in read_stored_rows(out, "delivery_item")
    ] == [("Cap", "95")]
    with pytest.raises(RuntimeError, match="no finished extract"):
        dashboard_from_extract(spark, out)


def test_corrupt_table_fails_only_its_own_row_count(spark, damaged_lake):
    counts = {
        sheet: (count, ok)
        for sheet, count, ok in rows(row_count_audit(spark, damaged_lake))
    }

    assert counts.pop("stock") == (None, False)
    assert (counts["stock_usage"], counts["orders"]) == ((1, True), (0, True))
    assert [ok for _, ok in counts.values()] == [True] * 14


def test_extract_scans_each_large_table_once(spark, tiny_lake):
    with plans_run(spark) as plans:
        period_extract(spark, tiny_lake)
    assert len(count_table_scans(plans)) == 9
    assert {
        table: count for table, count in count_table_scans(plans).items() if count > 1
    } == {"sku_ro": 2, "bundled_sku_ro": 2}


def test_refresh_adds_or_replaces_only_the_bom(spark, lake, out):
    events = [
        make_stock_event(1, NOON, 1, 0, sku_id=1),
        make_stock_event(2, NOON, 1, 0, sku_id=2),
    ]
    source = lake(
        stock_usage_ro=events,
        bundled_sku_ro=[
            make_bom_entry(1, 2),
            make_bom_entry(3, 2),
            make_bom_entry(3, 4),
        ],
    )
    period_extract(spark, source, out=out, sheets=["stock_usage"])
    original_files = list_data_files(out, "stock_usage")

    assert rows(refresh_extract_bom(spark, source, out=out), "id") == [(1,), (2,)]
    assert refresh_extract_bom(
        spark, source, out=out, period=Period.parse("2026-01")
    ).isEmpty()
    assert list_data_files(out, "stock_usage") == original_files


@pytest.fixture(scope="module")
def review(spark, small_lake, tmp_path_factory):
    extract_dir = str(tmp_path_factory.mktemp("review"))
    return (
        extract_dir,
        period_extract_to_dashboard(spark, small_lake, out=extract_dir).collect(),
    )


def test_extract_dashboard_matches_spec_on_extracted_rows(small_lake, lake, review):
    extracted_keys = set(run_sql(small_lake, build_spec_sql("period_extract"))[1])
    filtered_tables = {
        table: [
            row
            for row in pq.read_table(f"{small_lake}/{table}.parquet").to_pylist()
            if (sheet, row["id"]) in extracted_keys
        ]
        for table, sheet in DASHBOARD_SHEETS.items()
    }
    _, dashboard = review
    assert_same_rows(
        dashboard, run_sql(lake(**filtered_tables), build_spec_sql("sku_dashboard"))[1]
    )


def test_rebuilds_dashboard_and_work_lists_from_extract(spark, review, out):
    extract_dir, dashboard = review
    assert_same_rows(
        dashboard_from_extract(spark, extract_dir, out=out).collect(), dashboard
    )

    sorted_skus = sorted(
        dashboard,
        key=lambda sku: (sku.biz_partner_id or math.inf, -sku.open_qty, sku.sku_id),
    )
    expected = {
        "sku_dashboard": [sku.sku_id for sku in sorted_skus],
        "sku_backlog": [sku.sku_id for sku in sorted_skus if sku.open_qty > 0],
        "sku_shortage": [
            sku.sku_id
            for sku in sorted_skus
            if sku.open_qty > max(sku.available_qty, 0)
        ],
        "sku_done": [
            sku.sku_id for sku in sorted_skus if sku.open_qty <= 0 < sku.requested_qty
        ],
    }
    assert {
        name: [sku["sku_id"] for sku in read_stored_rows(out, name)]
        for name in expected
    } == expected
    assert report(out, "sku_dashboard") == {
        "skus_per_output": {name: len(ids) for name, ids in expected.items()},
        "skus_per_bom_type": Counter(sku.bom_type for sku in dashboard),
    }

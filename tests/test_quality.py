"""Tests for the outputs and partition pruning of the lake's data quality checks."""

from datetime import date

from merchlake.periods import Period
from merchlake.plans.quality.integrity import referential_integrity_audit
from merchlake.plans.quality.landed_files import landed_file_audit
from merchlake.plans.quality.loads import latest_load_status_counts, load_day_row_counts
from tests.lakes import NOON, make_stock_event
from tests.results import list_data_files, rows, read_stored_rows


def test_only_latest_load_is_counted_and_previewed(spark, lake, out):
    orders = [dict(log_date="20260323", status="FAILED")] + [
        dict(log_date="20260324")
    ] * 150
    counts = latest_load_status_counts(spark, lake(orders_ro=orders), out=out)
    # Corrupted on purpose: reading the older partition would fail the count.
    for file in list_data_files(out, "orders_ro.parquet/log_date=20260323"):
        file.write_text("not parquet")

    assert rows(counts) == [("orders_ro", "20260324", None, 150)]
    assert len(read_stored_rows(out, "orders_ro_preview")) == 100


def test_load_day_filter_applies_to_both_partition_layouts(spark, lake):
    late_event = make_stock_event(1, NOON, 1, 0, dt="2026-03-25")
    source = lake(
        stock_usage_ro=[late_event, late_event, make_stock_event(2, NOON, 1, 0)],
        orders_ro=[dict(log_date="20260325"), {}],
    )

    assert rows(
        load_day_row_counts(spark, source, load_days=Period.parse("2026-03-25"))
    ) == [
        ("orders_ro", date(2026, 3, 25), 1, 1, 1),
        ("stock_usage_ro", date(2026, 3, 25), 2, 1, 2),
    ]


def test_integrity_audit_stores_orphan_ids_and_reports_empty_tables(spark, lake, out):
    source = lake(
        sku_ro=[dict(id=1, deleted_at=NOON)],
        stock_ro=[dict(sku_id=sku) for sku in (1, 9, 9)],
    )

    counts_by_relation = {
        relation: counts
        for relation, *counts in rows(
            referential_integrity_audit(spark, source, out=out)
        )
    }

    assert counts_by_relation.pop("stock_ro.sku_id") == [3, 0, 2, 1]
    assert list(counts_by_relation.values()) == [[0, 0, 0, 0]] * 9
    assert sorted(
        row["id"]
        for row in read_stored_rows(out, "orphan_rows/relation=stock_ro.sku_id")
    ) == [2, 3]


def test_landed_file_audit_reports_first_finding_per_file(spark, lake):
    header = "product_name,artist_name,visitor_cnt,buyer_cnt,order_cnt,gmv"
    # Synthetic files, most of them intentionally malformed.
    cases = [
        (dict(kind="news", body='{"items":[{},null]}'), ("ok", 2, 4)),
        (dict(kind="news", body='{"items":['), ("invalid_json", None, 4)),
        (dict(kind="news", body='{"items":"[1]"}'), ("no_list", None, 4)),
        (dict(kind="news", body=""), ("empty", None, None)),
        (
            dict(kind="news", body='{"items":[]}', week_start=None),
            ("no_key", None, None),
        ),
        (dict(kind="trend", body='{"results":[{"data":[]}]}'), ("ok", 0, None)),
        (dict(kind="board", body="[]"), ("no_list", None, None)),
        (dict(kind="fax", subject=None), ("unknown_kind", None, None)),
        (
            dict(
                kind="product_csv",
                body=f"\ufeff{header}\r\na\r\n \r\n\n b",
                subject=None,
            ),
            ("ok", 2, None),
        ),
        (
            dict(kind="product_csv", body=f"{header},extra"),
            ("header_differs", None, None),
        ),
        (
            dict(kind="adjustment_csv", body=header, week_start=None),
            ("column_missing", None, None),
        ),
        (
            dict(kind="schema_doc", body="| `a` |\n| b |\n| `c` |", week_start=None),
            ("ok", 2, None),
        ),
    ]
    landed_files = [
        dict(file_id=file_id, subject="Cap", week_start="2026-03-23") | overrides
        for file_id, (overrides, _) in enumerate(cases, 1)
    ]

    actual = rows(
        landed_file_audit(spark, lake(landed_files=[*landed_files, landed_files[0]]))
    )

    assert [row[3:] for row in actual] == [expected for _, expected in cases]
    assert [row[2] for row in actual] == [2] + [1] * 11

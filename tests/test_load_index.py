"""Tests for the load index: incremental refresh, pruning by period, and identical results with or without it."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from merchlake.jobs import JOBS
from merchlake.operators.steps import run_all
from merchlake.periods import Period
from merchlake.plans.lake.indexing import index_loads
from merchlake.plans.lake.publishing import publish_lake
from merchlake.plans.lake.totals import read_indexed_outflow, sum_sales_until
from merchlake.plans.stock.backcalc import ledger_backcalc_sku
from merchlake.plans.stock.events import (
    STOCK_LOG_TABLE,
    sum_outflow_per_sku,
    read_stock_log,
)
from merchlake.plans.stock.log_index import append_stock_events, stock_log_load_index
from merchlake.sources.load_index import INDEX_FOLDER_SETTING, LOAD_INDEX, read_period
from merchlake.specs import build_spec_sql
from tests.executions import count_files_read
from tests.lakes import (
    partition_lake_by_load_day,
    make_stock_event,
    write_dirty_lake,
    corrupt_files_preserving_metadata,
    write_load,
    write_rows,
)
from tests.results import assert_same_rows, list_data_files, report, rows, run_sql

WEEK = Period.parse("2026-03-23..2026-03-29")


def noon(day, **others):
    return make_stock_event(day, f"2026-03-{day:02} 03:00", 1, 0, **others)


@pytest.fixture
def month(tmp_path):
    """Create a lake whose stock log has one single-event load for each day of March."""
    for day in range(1, 32):
        write_load(tmp_path / "lake", STOCK_LOG_TABLE, f"2026-03-{day:02}", [noon(day)])
    return str(tmp_path / "lake")


def refresh(spark, lake, out=None):
    index_loads(spark, lake, out=out or lake, tables=[STOCK_LOG_TABLE])
    return report(out or lake, LOAD_INDEX)[STOCK_LOG_TABLE]


def refresh_published(spark, catalog_source):
    index_df = index_loads(
        spark, catalog_source, out=catalog_source, tables=[STOCK_LOG_TABLE]
    )
    return rows(index_df.filter("time_column = 'updated_at'"), "load_day", "row_cnt")


def ids(df):
    return [row[0] for row in rows(df, "id")]


def test_week_filter_reads_only_seven_load_partitions(spark, month):
    assert count_files_read(read_stock_log(spark, month, WEEK)) == 31
    refresh(spark, month)

    assert count_files_read(read_stock_log(spark, month, WEEK)) == 7
    assert (
        count_files_read(
            read_stock_log(spark, f"raw:{month}", Period(first=date(2026, 3, 30)))
        )
        == 2
    )
    assert count_files_read(read_stock_log(spark, month, Period.parse("2025-01"))) == 0
    assert ids(read_stock_log(spark, month, WEEK)) == list(range(23, 30))


def test_unindexed_and_changed_load_partitions_are_always_read(spark, month):
    refresh(spark, month)
    write_load(month, STOCK_LOG_TABLE, "2026-04-30", [noon(24) | dict(id=100)])
    write_load(
        month,
        STOCK_LOG_TABLE,
        "2026-03-01",
        [noon(25) | dict(id=101)],
        file="part-late",
    )
    write_load(month, STOCK_LOG_TABLE, "2026-03-02", [noon(26) | dict(id=102)])

    assert ids(read_stock_log(spark, month, WEEK)) == [*range(23, 30), 100, 101, 102]
    assert count_files_read(read_stock_log(spark, month, WEEK)) == 7 + 4


def test_incremental_refresh_reads_only_changed_loads_and_matches_full_rebuild(
    spark, month, out
):
    assert len(refresh(spark, month)["added"]) == 31
    write_load(month, STOCK_LOG_TABLE, "2026-04-30", [noon(24)])
    write_load(month, STOCK_LOG_TABLE, "2026-03-01", [noon(25)], file="part-late")
    write_load(month, STOCK_LOG_TABLE, "2026-03-02", [])
    Path(
        month, f"{STOCK_LOG_TABLE}.parquet", "dt=2026-03-03", "part-0.parquet"
    ).unlink()
    full_rebuild_rows = rows(
        index_loads(spark, month, out=out, tables=[STOCK_LOG_TABLE])
    )
    for day in range(4, 32):
        corrupt_files_preserving_metadata(
            list_data_files(month, f"{STOCK_LOG_TABLE}.parquet/dt=2026-03-{day:02}")
        )

    changes = refresh(spark, month)
    index_files = list_data_files(month, LOAD_INDEX)

    assert changes == dict(
        added=["2026-04-30"],
        replaced=["2026-03-01", "2026-03-02"],
        removed=["2026-03-03"],
    )
    assert (
        rows(index_loads(spark, month, out=month, tables=[STOCK_LOG_TABLE]))
        == full_rebuild_rows
    )
    assert not any(report(month, LOAD_INDEX)[STOCK_LOG_TABLE].values())
    assert list_data_files(month, LOAD_INDEX) == index_files


def test_period_filter_returns_all_matching_rows_regardless_of_load_day(
    strained, lake, out
):
    rng = random.Random(3)
    start = datetime(2026, 3, 1, 15)
    irregular_load_days = [
        "",
        "junk",
        "007",
        "7",
        "2026/03/05",
        "a b+c%41=:",
        "1999-01-01",
    ]
    events = []
    for event_id in range(120):
        event_time = start + timedelta(
            days=event_id // 6, microseconds=rng.choice([-1, 0, 10**9])
        )
        load_day = (
            rng.choice(irregular_load_days)
            if event_id % 8 == 0
            else str(event_time.date() + timedelta(rng.choice([0, 0, 6])))
        )
        events.append(
            make_stock_event(
                event_id,
                str(event_time),
                1,
                0,
                dt=load_day,
                created_at=str(event_time - timedelta(days=event_id % 3)),
            )
        )
    unpartitioned_lake = lake(stock_usage_ro=events)
    assert {
        row.load_day
        for row in append_stock_events(strained, unpartitioned_lake, out=out).collect()
    } == {event["dt"] for event in events}

    for period_text in (
        "2026-03-02",
        "2026-03-07..2026-03-09",
        "..2026-03-04",
        "2026-03-20..",
    ):
        for time_column in ("updated_at", "created_at"):
            indexed_df, unindexed_df = (
                read_stock_log(strained, source, Period.parse(period_text), time_column)
                for source in (out, unpartitioned_lake)
            )
            assert ids(indexed_df) == ids(unindexed_df) != []


def test_unpartitioned_table_is_pruned_by_file_using_external_index(
    spark, tmp_path, out
):
    lake = str(tmp_path / "a lake")
    session = spark.newSession()
    for day in (10, 24, 31):
        item = dict(id=day, created_at=f"2026-03-{day} 03:00")
        write_rows(
            Path(lake, "warehouse_item_ro.parquet", f"{day}.parquet"),
            "warehouse_item_ro",
            [item],
        )
    index_loads(session, lake, out=out, tables=["warehouse_item_ro"])
    session.conf.set(INDEX_FOLDER_SETTING, out)

    created_df = read_period(session, lake, "warehouse_item_ro", WEEK, "created_at")

    assert (ids(created_df), count_files_read(created_df)) == ([24], 1)
    assert (
        count_files_read(
            read_period(session, lake, "warehouse_item_ro", WEEK, "completed_at")
        )
        == 0
    )


def test_published_lake_is_pruned_and_reads_only_registered_partitions(
    spark, lake, tmp_path, database
):
    events = [
        *map(noon, range(20, 32)),
        noon(24, dt="") | dict(id=50),
        noon(1, dt="a b+c%41=:"),
    ]
    lake_dir = partition_lake_by_load_day(
        lake(stock_usage_ro=events), tmp_path / "a 100%41 lake"
    )
    catalog_source = f"catalog:{database}"
    publish_lake(spark, lake_dir, out=catalog_source, buckets=2)
    assert len(refresh_published(spark, catalog_source)) == 14
    assert count_files_read(read_stock_log(spark, catalog_source, WEEK)) == 8

    write_load(
        lake_dir,
        STOCK_LOG_TABLE,
        "2026-03-20",
        [noon(25) | dict(id=51)],
        file="part-late",
    )
    write_load(lake_dir, STOCK_LOG_TABLE, "2026-04-30", [noon(25) | dict(id=52)])
    assert ids(read_stock_log(spark, catalog_source, WEEK)) == [*range(23, 30), 50, 51]
    assert len(refresh_published(spark, catalog_source)) == 14
    spark.sql(f"REPAIR TABLE {database}.{STOCK_LOG_TABLE}")

    assert ids(read_stock_log(spark, catalog_source, WEEK)) == [
        *range(23, 30),
        50,
        51,
        52,
    ]


def test_published_file_is_pruned_but_externally_created_table_is_not(
    spark, lake, database
):
    catalog_source = f"catalog:{database}"
    publish_lake(spark, lake(stock_usage_ro=[noon(2)]), out=catalog_source, buckets=2)
    assert refresh_published(spark, catalog_source) == [("2026-03-02", 1)]
    assert count_files_read(read_stock_log(spark, catalog_source, WEEK)) == 0

    spark.sql(f"DROP TABLE {database}.{STOCK_LOG_TABLE}")
    read_stock_log(spark, lake(stock_usage_ro=[noon(2)])).write.saveAsTable(
        f"{database}.{STOCK_LOG_TABLE}"
    )
    refresh_published(spark, catalog_source)
    read_stock_log(spark, lake(stock_usage_ro=[noon(24)])).write.insertInto(
        f"{database}.{STOCK_LOG_TABLE}"
    )

    assert ids(read_stock_log(spark, catalog_source, WEEK)) == [24]


def test_all_time_outflow_is_correct_with_stale_index(spark, month):
    assert read_indexed_outflow(spark, month) is None
    write_load(
        month,
        STOCK_LOG_TABLE,
        "2026-03-04",
        [make_stock_event(4, "2026-03-04 03:00", 0, 9)],
    )
    refresh(spark, month)
    write_load(
        month,
        STOCK_LOG_TABLE,
        "2026-03-01",
        [noon(1), make_stock_event(40, "2026-03-01 03:00", 5, 0)],
        file="part-late",
    )
    write_load(
        month,
        STOCK_LOG_TABLE,
        "",
        [make_stock_event(41, "2026-03-01 03:00", 3, 0, sku_id=2)],
    )
    Path(
        month, f"{STOCK_LOG_TABLE}.parquet", "dt=2026-03-02", "part-0.parquet"
    ).unlink()
    full_scan_outflow = rows(sum_outflow_per_sku(read_stock_log(spark, month)))
    for day in range(3, 32):
        corrupt_files_preserving_metadata(
            list_data_files(month, f"{STOCK_LOG_TABLE}.parquet/dt=2026-03-{day:02}")
        )

    assert (
        rows(read_indexed_outflow(spark, month))
        == full_scan_outflow
        == [(1, 29 + 5), (2, 3)]
    )


def test_outflow_is_not_indexed_when_duplicates_can_span_loads(spark, tmp_path):
    for file_stem in "ab":
        write_rows(
            tmp_path / f"{STOCK_LOG_TABLE}.parquet" / f"{file_stem}.parquet",
            STOCK_LOG_TABLE,
            [noon(1)],
        )
    refresh(spark, str(tmp_path))

    assert read_indexed_outflow(spark, str(tmp_path)) is None


def test_cumulative_sales_read_only_changed_loads(spark, tmp_path):
    def make_sales_row(day_and_time, quantity, **others):
        return (
            dict(
                created_at=f"2026-03-{day_and_time}",
                sku_id=1,
                quantity=quantity,
                status="CONFIRMED",
            )
            | others
        )

    lake, table = str(tmp_path), "order_line_ro"
    write_load(
        lake,
        table,
        "20260301",
        [make_sales_row("01 14:59:59.999999", 1), make_sales_row("01 15:00", 2)],
    )
    write_load(lake, table, "20260302", [make_sales_row("02 03:00", 4)])
    write_load(
        lake, table, "20260303", [make_sales_row("03 03:00", 8, status="FAILED")]
    )
    write_load(
        lake,
        table,
        "junk",
        [make_sales_row("03 03:00", 16), make_sales_row("03 03:00", 5, sku_id=None)],
    )
    index_loads(spark, lake, out=lake, tables=[table])
    corrupt_files_preserving_metadata(list_data_files(lake, f"{table}.parquet"))
    write_load(
        lake,
        table,
        "20260302",
        [make_sales_row("02 03:00", 4, deleted_at="2026-03-09 03:00")],
    )
    write_load(lake, table, "20260307", [make_sales_row("01 03:00", 32)])

    assert rows(sum_sales_until(spark, lake, date(2026, 3, 1))) == [(1, 1 + 32)]
    assert rows(sum_sales_until(spark, lake, date(2026, 3, 2))) == [(1, 1 + 32 + 2)]
    assert rows(sum_sales_until(spark, lake, None)) == [(1, 1 + 32 + 2 + 16), (None, 5)]


def test_report_counts_duplicates_as_rows_but_not_as_events(spark, lake, out):
    surrounding_events = [noon(1, dt="around"), noon(31, dt="around")]
    append_stock_events(
        spark,
        lake(
            stock_usage_ro=[
                noon(2),
                noon(24, dt=""),
                noon(24, dt=""),
                surrounding_events[0],
            ]
        ),
        out=out,
    )
    append_stock_events(spark, lake(stock_usage_ro=surrounding_events[1:]), out=out)

    event_times = [datetime(2026, 3, day, 3) for day in (24, 2, 1, 31)]
    assert rows(stock_log_load_index(spark, out, out=out, period=WEEK)) == [
        ("", 2, event_times[0], event_times[0], True, 1, -1),
        ("2026-03-02", 1, event_times[1], event_times[1], False, 0, 0),
        ("around", 2, event_times[2], event_times[3], True, 0, 0),
    ]
    assert rows(stock_log_load_index(spark, lake())) == []


def test_period_jobs_return_same_rows_without_reading_earlier_load_partitions(
    spark, tiny_lake, tmp_path
):
    unpartitioned_lake = write_dirty_lake(tiny_lake, tmp_path / "flat")
    lake = partition_lake_by_load_day(unpartitioned_lake, tmp_path / "by_day")
    early_loads_df = index_loads(spark, lake, out=lake).filter(
        "table_name IN ('stock_usage_ro', 'delivery_item_ro')"
    )
    early_loads_df = (
        early_loads_df.groupBy("table_name", "load")
        .agg({"last_time": "max"})
        .filter("`max(last_time)` < '2026-03-22'")
    )
    assert early_loads_df.count() > 5
    for table, load, _ in early_loads_df.collect():
        corrupt_files_preserving_metadata(
            Path(lake, f"{table}.parquet").glob(f"*={load}/*")
        )
    job_names = "period_extract row_count_audit bom_lookup component_demand transfer_order_stock_check".split()

    for name, actual_rows in run_all(
        spark, lambda name: JOBS[name](spark, lake).collect(), job_names
    ).items():
        assert_same_rows(
            actual_rows, run_sql(unpartitioned_lake, build_spec_sql(name))[1]
        )
    assert_same_rows(
        *(
            JOBS["ledger_movement_detail"](spark, source, period=WEEK).collect()
            for source in (lake, unpartitioned_lake)
        )
    )
    ledger_rows = ledger_backcalc_sku(spark, lake, period=WEEK).collect()
    _, reference_rows = run_sql(
        unpartitioned_lake, build_spec_sql("ledger_backcalc_sku")
    )
    assert_same_rows(
        ledger_rows, (row for row in reference_rows if WEEK.includes(row[0]))
    )
    partner_id = next(
        row.biz_partner_id
        for row in ledger_rows
        if row.bom_req_qty and row.biz_partner_id
    )
    partner_rows = ledger_backcalc_sku(
        spark, lake, period=WEEK, partner_id=partner_id
    ).collect()
    assert_same_rows(
        partner_rows, (row for row in ledger_rows if row.biz_partner_id == partner_id)
    )

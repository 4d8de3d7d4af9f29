"""Tests for incremental mart refresh after source corrections, and for the resulting restatement report."""

import random
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import try_to_date

from merchlake.functions.days import load_day
from merchlake.functions.numbers import cast_decimals_to_double
from merchlake.periods import Period, ScatteredDays
from merchlake.plans.lake.publishing import publish_lake
from merchlake.plans.orders.mart_store import (
    MART_TABLE,
    order_mart,
    read_published_mart,
    refresh_order_mart,
    reload_mart_days,
    find_stale_days,
)
from merchlake.plans.orders.restatement import RESTATEMENT_TABLE, order_mart_restatement
from merchlake.sources.output import Output
from merchlake.sources.schemas import SCHEMAS
from merchlake.sources.tables import read_table
from merchlake.specs import build_spec_sql
from tests.executions import plans_run
from tests.failures import stopping_at
from tests.lakes import (
    partition_lake_by_load_day,
    make_order_line,
    order,
    payment,
    corrupt_files_preserving_metadata,
    write_lake,
    write_load,
    write_rows,
)
from tests.results import (
    assert_same_rows,
    list_data_files,
    report,
    rows,
    run_sql,
    read_stored_rows,
)

DAYS = (10, 11, 12, 20, 21)


def timestamp_at(day):
    return f"2026-03-{day} 03:00"


def make_sales_tables(days=DAYS):
    return dict(
        payment_ro=[payment(day, timestamp_at(day)) for day in days],
        orders_ro=[order(day, timestamp_at(day)) for day in days],
        order_line_ro=[
            make_order_line(
                day, day, timestamp_at(day), coupons=[dict(discount_rate=5)]
            )
            for day in days
        ],
    )


@pytest.fixture
def shop(spark, tmp_path, out):
    """Return a lake partitioned by load day, with one order on each of `DAYS` and an up-to-date mart."""
    source = partition_lake_by_load_day(
        write_lake(tmp_path / "flat", **make_sales_tables()), tmp_path / "lake"
    )
    refresh_order_mart(spark, source, out=out)
    return source


def get_stale_day_numbers(spark, source, out):
    return [int(day[-2:]) for day in find_stale_days(source, Output(spark, out))]


def test_scattered_days_preserve_gaps():
    days = ScatteredDays.of(date(2026, 3, day) for day in (20, 10, 11, 10))
    assert str(days) == "2026-03-10..2026-03-11, 2026-03-20..2026-03-20"
    assert [
        day for day in range(1, 32) if days.widened(1).includes(date(2026, 3, day))
    ] == [9, 10, 11, 12, 19, 20, 21]


def test_refresh_rebuilds_only_affected_days_and_prunes_unrelated_partitions(
    spark, shop, out
):
    files_before = list_data_files(out, MART_TABLE)
    write_load(
        shop,
        "orders_ro",
        "20260310",
        [order(10, timestamp_at(10), base_currency_payment_amount=250)],
    )
    write_load(
        shop,
        "orders_ro",
        "20260321",
        [order(21, timestamp_at(21), base_currency_payment_amount=300)],
    )
    corrupt_files_preserving_metadata(Path(shop).glob("*/log_date=20260312/*"))

    totals = refresh_order_mart(spark, shop, out=out)
    files_after = list_data_files(out, MART_TABLE)

    assert rows(totals, "completed_dt", "pay_amt") == [
        ("2026-03-10", 250),
        ("2026-03-21", 300),
    ]
    assert report(out, "order_mart_refresh") == {
        "rebuilt_days": ["2026-03-10", "2026-03-21"]
    }
    assert sorted(file.parent.name[-2:] for file in files_after - files_before) == [
        "10",
        "21",
    ]

    all_files = list_data_files(out, "")
    assert rows(refresh_order_mart(spark, shop, out=out)) == []
    assert list_data_files(out, "") == all_files


def test_only_changed_rows_make_a_day_stale(spark, shop, out):
    write_load(
        shop,
        "payment_ro",
        "20260310",
        [
            payment(10, timestamp_at(10)),
            payment(9, timestamp_at(10), status="REQUESTED"),
        ],
    )
    assert get_stale_day_numbers(spark, shop, out) == []
    assert (
        get_stale_day_numbers(
            spark, {table: read_table(spark, shop, table) for table in SCHEMAS}, out
        )
        == []
    )

    write_load(
        shop,
        "order_line_ro",
        "20260310",
        [make_order_line(10, 10, timestamp_at(10), coupons=[dict(discount_amount=5)])],
    )
    assert get_stale_day_numbers(spark, shop, out) == [10]

    write_load(
        shop, "order_line_ro", "20260313", [make_order_line(99, 12, timestamp_at(12))]
    )
    Path(shop, "payment_ro.parquet", "log_date=20260321", "part-0.parquet").unlink()
    assert get_stale_day_numbers(spark, shop, out) == [10, 12, 21]

    write_load(
        shop,
        "claim_line_ro",
        "20260319",
        [dict(order_id=20, updated_at=timestamp_at(18))],
    )
    assert get_stale_day_numbers(spark, shop, out) == [10, 12, 20, 21]


def test_digest_detects_value_swapped_with_adjacent_null_without_serializing_rows_to_json(
    spark, lake, out
):
    def compute_digests(**overrides):
        return find_stale_days(
            lake(payment_ro=[payment(10, timestamp_at(10), **overrides)]),
            Output(spark, out),
        )

    with plans_run(spark) as plans:
        assert compute_digests(amount=5, canceled_amount=None) != compute_digests(
            amount=None, canceled_amount=5
        )
    assert set(re.findall(r"StructsToJsonEvaluator\(Map\(.*?\),(\w+)", str(plans))) == {
        "ArrayType"
    }


def test_load_day_parsing_matches_try_to_date(spark):
    log_dates = [
        "20260310",
        "20240229",
        "20260229",
        "20261301",
        "20260100",
        "00010101",
        "15821010",
        "99991231",
        None,
    ]
    log_dates += [
        "",
        "2026031",
        "202603101",
        "2026031 ",
        " 2026031",
        "2026031T",
        "+2026031",
        "2026-3-1",
        "2026-03-10",
    ]
    df = spark.createDataFrame(
        [(log_date,) for log_date in log_dates], "log_date string"
    )

    actual, expected = zip(
        *df.select(load_day(), try_to_date("log_date", "yyyyMMdd")).collect()
    )

    assert actual == expected
    assert actual[:3] == (date(2026, 3, 10), date(2024, 2, 29), None)


def test_master_data_change_makes_only_referencing_days_stale(spark, lake, out):
    def make_mall(name):
        return dict(
            kind="mall",
            bizpartnerid=1,
            profile="prod",
            i18n=[f'{{"type": "EN", "text": "{name}"}}'],
        )

    master_records = {
        1: dict(kind="artist", name="Moon", bizpartnerid=1),
        2: make_mall("Old name"),
        3: dict(
            kind="contract_project", name="Tour", subprojects=['{"contractId": 4}']
        ),
        4: dict(kind="contract", businessmodeltype="CO"),
        5: dict(kind="country", code="KR", name="Korea"),
    }
    tables = make_sales_tables()
    foreign_keys = [
        dict(artist_id=1),
        dict(project_id=3),
        dict(receiver_country="KR"),
        dict(artist_id=3),
    ]
    for order_line, foreign_key in zip(tables["order_line_ro"], foreign_keys):
        order_line.update(foreign_key)
    tables["payment_ro"][-1]["user_country"] = "KR"
    source = lake(**tables)

    def get_stale_days_after(changes):
        records = [
            record | {"_id": key}
            for key, record in (master_records | changes).items()
            if record
        ]
        write_rows(Path(source, "master_ro.parquet"), "master_ro", records)
        return get_stale_day_numbers(spark, source, out)

    assert get_stale_days_after({}) == list(DAYS)
    refresh_order_mart(spark, source, out=out)

    assert (
        get_stale_days_after(
            {
                6: dict(kind="country", code="JP", name="Japan"),
                7: dict(kind="artist", name="New"),
            }
        )
        == []
    )
    assert get_stale_days_after({2: make_mall("New name")}) == [10]
    assert get_stale_days_after({4: dict(kind="contract", businessmodeltype="LI")}) == [
        11
    ]
    assert (
        get_stale_days_after({5: None})
        == get_stale_days_after({6: master_records[5]})
        == [12, 21]
    )
    assert get_stale_days_after(
        {2: make_mall("New name"), 3: dict(kind="artist", name="Late", bizpartnerid=1)}
    ) == [10, 11, 20]
    assert_same_rows(
        order_mart(spark, source, out=out).collect(),
        run_sql(source, build_spec_sql("order_mart"))[1],
    )


def test_refresh_from_published_lake_reads_only_republished_partitions(
    spark, tmp_path, out, database
):
    source = partition_lake_by_load_day(
        write_lake(tmp_path / "flat", **make_sales_tables()), tmp_path / "lake"
    )
    catalog_uri = f"catalog:{database}@{tmp_path}/the buckets"
    publish_lake(spark, source, out=catalog_uri, buckets=2)
    refresh_order_mart(spark, catalog_uri, out=out)
    write_load(
        source,
        "orders_ro",
        "20260321",
        [order(21, timestamp_at(21), base_currency_payment_amount=300)],
    )
    publish_lake(spark, source, out=catalog_uri, buckets=2)
    unrelated_files = list(tmp_path.glob("the buckets/*/log_date=2026031?/part-*"))
    corrupt_files_preserving_metadata(unrelated_files)

    totals = refresh_order_mart(spark, catalog_uri, out=out)

    assert len(unrelated_files) == 9
    assert rows(totals, "completed_dt", "pay_amt") == [("2026-03-21", 300)]


def test_single_file_table_is_compared_by_day(spark, lake, out):
    source = lake(**make_sales_tables())
    refresh_order_mart(spark, source, out=out)
    write_rows(
        Path(source, "payment_ro.parquet"),
        "payment_ro",
        make_sales_tables(DAYS[:-1])["payment_ro"],
    )

    assert get_stale_day_numbers(spark, source, out) == [21]


def test_reload_preserves_change_tracking_and_order_mart_rebuilds_stale_days(
    spark, shop, lake, out
):
    write_load(
        shop,
        "order_line_ro",
        "20260310",
        [make_order_line(10, 10, timestamp_at(10), quantity=7)],
    )
    reload_mart_days(spark, lake(), days=Period.parse("2026-03-11"), out=out)

    assert get_stale_day_numbers(spark, shop, out) == [10, 11]
    assert rows(order_mart(spark, shop, out=out), "order_id", "quantity")[:2] == [
        ("10", 7),
        ("11", 1),
    ]


def test_resumed_restatement_reports_all_changes(spark, shop, out, database):
    catalog_uri = f"catalog:{database}@{out}"
    write_load(
        shop,
        "order_line_ro",
        "20260310",
        [
            make_order_line(10, 10, timestamp_at(10), quantity=3),
            make_order_line(7, 7, timestamp_at(10)),
        ],
    )
    write_load(shop, "payment_ro", "20260311", [payment(7, timestamp_at(10))])
    write_load(
        shop, "orders_ro", "20260310", [order(7, timestamp_at(10))], file="part-late"
    )
    write_load(
        shop,
        "order_line_ro",
        "20260320",
        [make_order_line(20, 20, timestamp_at(20), option_name="no figure changes")],
    )
    claim = dict(
        order_id=21,
        order_line_id=21,
        updated_at=timestamp_at(21),
        type="PURCHASED",
        refund_amount=1,
    )
    write_load(shop, "claim_line_ro", "20260321", [claim])

    # The input digests, the previous metrics and the first two days are written before the interruption.
    with stopping_at("replace_partitions", 4):
        order_mart_restatement(spark, shop, out=catalog_uri, days_per_load=2)
    assert get_stale_day_numbers(spark, shop, out) == [20, 21]

    assert rows(order_mart_restatement(spark, shop, out=catalog_uri)) == [
        ("2026-03-10", "10", "changed", 1, 1, 1, 3, 0, 0, 100, 100),
        ("2026-03-10", "7", "added", 0, 1, 0, 1, 0, 0, 0, 100),
        ("2026-03-11", "11", "removed", 1, 0, 1, 0, 0, 0, 100, 0),
        ("2026-03-21", "21", "changed", 1, 1, 1, 1, 0, 1, 100, 100),
    ]
    assert [
        report(out, RESTATEMENT_TABLE)[change_type]
        for change_type in ("added", "removed", "changed")
    ] == [1, 1, 2]
    assert rows(order_mart_restatement(spark, shop, out=catalog_uri)) == []
    assert len(read_stored_rows(out, RESTATEMENT_TABLE)) == 4


def test_restatement_of_empty_lake_is_empty(spark, lake, out):
    assert rows(order_mart_restatement(spark, lake(), out=out)) == []


def test_incremental_refresh_matches_full_rebuild_after_random_corrections(
    spark, tiny_lake, tmp_path, out
):
    source = partition_lake_by_load_day(tiny_lake, tmp_path / "lake")
    rng = random.Random(5)
    refresh_order_mart(spark, source, out=out)
    columns_to_null = dict(
        payment_ro="user_id",
        orders_ro="status",
        order_line_ro="sku_id",
        claim_line_ro="refund_amount",
    )
    for table, column in columns_to_null.items():
        deleted_file, modified_file, moved_file, next_day_file = sorted(
            Path(source, f"{table}.parquet").glob("*/*")
        )[rng.randrange(20) :][:4]
        deleted_file.unlink()
        write_rows(
            modified_file,
            table,
            [
                row | {column: None}
                for row in pq.ParquetFile(modified_file).read().to_pylist()
            ],
        )
        moved_file.rename(next_day_file.with_name("part-moved.parquet"))

    refresh_order_mart(spark, source, out=out)

    assert 0 < len(report(out, "order_mart_refresh")["rebuilt_days"]) < 30
    assert_same_rows(
        cast_decimals_to_double(read_published_mart(Output(spark, out))).collect(),
        order_mart(spark, source).collect(),
    )

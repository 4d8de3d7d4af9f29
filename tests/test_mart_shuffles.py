"""Tests for shuffles in the order mart and its reports, and for the preservation of edge-case rows."""

import pytest
from pyspark.sql.functions import lit, nullif

from merchlake.operators import skew
from merchlake.plans.orders.book import SALES_TABLES, OrderMartInputs
from merchlake.plans.orders.mart import build_mart
from merchlake.plans.orders.mart_store import order_mart
from merchlake.plans.orders.paid_lines import build_paid_lines
from merchlake.sources.tables import read_table
from merchlake.specs import build_spec_sql
from tests.executions import plans_run, get_shuffled_columns
from tests.lakes import make_order_line, order, payment
from tests.results import assert_same_rows, list_data_files, rows, run_sql

REFUND = dict(type="PURCHASED", refund_amount=5, refund_currency="KRW")


def read_mart_sources(spark, lake_dir):
    return {
        name: read_table(spark, lake_dir, name)
        for name in (*SALES_TABLES, "claim_line_ro", "master_ro")
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_wide_order_line_columns_are_shuffled_once(spark, tiny_lake, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    shuffles = get_shuffled_columns(build_mart(OrderMartInputs(session, tiny_lake)))
    assert sum("option_name" in columns for columns in shuffles) == 1


def test_writes_one_file_per_small_partition_without_extra_shuffle(
    spark, tiny_lake, out
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    with plans_run(session) as plans:
        mart = order_mart(session, tiny_lake, out=out)

    files = list_data_files(out, "order_mart")
    assert not [plan for _, plan in plans if "REBALANCE" in plan]
    assert OrderMartInputs(session, tiny_lake).layout.tasks > 4
    assert len(files) == len({file.parent for file in files})
    assert_same_rows(
        mart.collect(), run_sql(tiny_lake, build_spec_sql("order_mart"))[1]
    )


def test_writes_one_file_per_small_partition_when_lookups_exceed_broadcast_limit(
    strained, tiny_lake, out, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    with plans_run(strained) as plans:
        mart = order_mart(strained, tiny_lake, out=out)

    files = list_data_files(out, "order_mart")
    assert not [plan for _, plan in plans if "BroadcastHashJoin [join_country" in plan]
    assert len(files) == len({file.parent for file in files})
    assert_same_rows(
        mart.collect(), run_sql(tiny_lake, build_spec_sql("order_mart"))[1]
    )


def test_products_and_claims_join_to_lines_across_orders(spark, lake):
    source = lake(
        payment_ro=[payment(1), payment(2)],
        orders_ro=[order(1), order(2)],
        order_line_ro=[
            make_order_line(1, 1, order_product_id=7, product_name="a"),
            make_order_line(2, 2, order_product_id=7, mall_name=None),
            make_order_line(3, 3, order_product_id=7, product_name="b"),
        ],
        claim_line_ro=[
            dict(order_id=9, order_line_id=2, **REFUND),
            dict(order_id=1, order_line_id=None, **REFUND),
        ],
    )
    actual = rows(
        order_mart(spark, source), "order_line_id", "product_name", "refund_krw_amount"
    )
    assert actual == [("1", "b", None), ("2", "b", 5)]


def test_lines_with_duplicate_or_null_id_are_preserved(spark, lake):
    lines = [
        make_order_line(line_id, 1, quantity=quantity)
        for line_id, quantity in ((1, 1), (1, 1), (1, 2), (2, 3), (2, 4))
    ]
    lake_dir = lake(
        payment_ro=[payment(1)],
        orders_ro=[order(1)],
        order_line_ro=[*lines, make_order_line(3, 1), make_order_line(4, 4)],
        claim_line_ro=[
            dict(order_id=1, order_line_id=1, order_bundle_id=bundle_id, **REFUND)
            for bundle_id in (1, None)
        ],
    )
    source = read_mart_sources(spark, lake_dir)
    null_sentinels = {"id": 2, "order_product_id": 3, "order_id": 4}
    source["order_line_ro"] = source["order_line_ro"].withColumns(
        {column: nullif(column, lit(value)) for column, value in null_sentinels.items()}
    )

    actual = rows(order_mart(spark, source), "order_line_id", "quantity", "cancel_yn")

    assert actual == [("1", 1, 1)] * 4 + [("1", 2, 1)] * 2 + [
        (None, 3, 0),
        (None, 4, 0),
    ]


def test_handles_line_and_payment_skew_on_different_orders(spark, lake):
    session = spark.newSession()
    session.conf.set(skew.SLICE_ROWS_SETTING, 10)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    payment_order_ids = [1] * 30 + [2] + [3] * 25 + [4]
    line_order_ids = [1] * 2 + [2] * 30 + [3] * 25 + [4]
    source = lake(
        payment_ro=[
            payment(order_id, id=payment_id)
            for payment_id, order_id in enumerate(payment_order_ids)
        ],
        orders_ro=[order(order_id) for order_id in (1, 2, 3, 4)],
        order_line_ro=[
            make_order_line(line_id, order_id)
            for line_id, order_id in enumerate(line_order_ids)
        ],
    )

    # Skewed keys account for 58 lines and 55 payments, at 16 rows per task.
    assert OrderMartInputs(session, source).layout.tasks == 8
    assert_same_rows(
        order_mart(session, source).collect(),
        run_sql(source, build_spec_sql("order_mart"))[1],
    )


@pytest.mark.parametrize("copies, expected", [(2, 1), (40, 2)])
def test_payments_join_to_orders_in_one_shuffle_unless_skewed(
    strained, lake, copies, expected
):
    source = lake(
        payment_ro=[payment(1)] * copies,
        orders_ro=[order(1)],
        order_line_ro=[make_order_line(1, 1)],
    )
    shuffles = get_shuffled_columns(build_paid_lines(OrderMartInputs(strained, source)))
    assert (
        sum(
            "member_key" in columns and "krw_amount" not in columns
            for columns in shuffles
        )
        == expected
    )


def test_payment_deduplication_compares_all_values_including_nulls(strained, lake):
    payments = [
        payment(1, id=payment_id, user_id=user_id)
        for payment_id, user_id in ((1, 7), (1, 8), (1, None), (2, 7), (3, 9))
    ]
    lake_dir = lake(
        payment_ro=[*payments, payment(4)] * 2,
        orders_ro=[order(1)],
        order_line_ro=[make_order_line(1, 1)],
    )
    source = read_mart_sources(strained, lake_dir)
    nullif_exprs = {
        column: nullif(column, lit(value))
        for column, value in {"id": 3, "ref_id": 4}.items()
    }
    source["payment_ro"] = source["payment_ro"].withColumns(nullif_exprs)

    assert rows(build_mart(OrderMartInputs(strained, source)), "user_id") == [
        ("7",),
        ("7",),
        ("8",),
        ("9",),
        (None,),
    ]

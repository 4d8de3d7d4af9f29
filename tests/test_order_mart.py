"""Tests for the order mart, its reports and its daily loads, using small hand-calculated examples."""

import json
from datetime import date
from pathlib import Path

import pytest

from merchlake.functions.numbers import cast_decimals_to_double
from merchlake.periods import Period
from merchlake.plans.orders.audits import double_payments, mart_leakage_audit
from merchlake.plans.orders.book import OrderMartInputs, get_last_closed_day
from merchlake.plans.orders.fx import order_fx_rates
from merchlake.plans.orders.kpi import daily_kpi_excluding_partner, daily_kpi_report
from merchlake.plans.orders.mart import build_mart
from merchlake.plans.orders.mart_store import (
    compute_control_totals,
    order_mart,
    reload_mart_days,
)
from merchlake.plans.orders.paid_lines import paid_order_lines
from merchlake.plans.weekly.products import top_products_by_buyers
from merchlake.sources.output import Output
from merchlake.specs import build_spec_sql
from tests.executions import plans_run, count_table_scans
from tests.failures import stopping_at
from tests.lakes import NOON, make_order_line, order, payment, write_lake, write_rows
from tests.results import (
    assert_same_rows,
    list_data_files,
    explain_plan,
    report,
    rows,
    run_sql,
    read_stored_rows,
)


def make_coupon(policy_id, discount_krw):
    localized_names = {
        "results": [
            {"lang": [{"type": "EN", "text": "Sale"}, {"type": "KO", "text": "할인"}]}
        ]
    }
    return dict(
        coupon_policy_id=policy_id,
        base_currency_applied_discount_amount=discount_krw,
        i18n=json.dumps(localized_names),
    )


def make_daily_orders(*days):
    timestamps = {day: f"2026-03-{day} 03:00" for day in days}
    return dict(
        payment_ro=[payment(day, ts) for day, ts in timestamps.items()],
        orders_ro=[order(day, ts) for day, ts in timestamps.items()],
        order_line_ro=[make_order_line(day, day, ts) for day, ts in timestamps.items()],
    )


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory):
    """Create a lake with one JPY order: a line with two coupons, and another partner's line cancelled the same day."""
    base_dir = tmp_path_factory.mktemp("example")
    jpy_fields = dict(payment_currency="JPY", exchange_rates="100JPY/KRW=931.5")
    delivery_fee = dict(base_currency_delivery_fee=3000)
    coupons = [make_coupon(1, "500.50"), make_coupon(2, 1000)]
    refund = dict(refund_amount=2000, refund_currency="JPY", type="PURCHASED")
    claim_fee = dict(
        updated_at=NOON, refunded_delivery_fee=-100, return_delivery_fee=50
    )
    source = write_lake(
        base_dir / "lake",
        payment_ro=[payment(1), payment(1), payment(1, id=2, status="REQUESTED")],
        orders_ro=[order(1, base_currency_payment_amount=31500, **jpy_fields)],
        order_line_ro=[
            make_order_line(
                9,
                1,
                quantity=2,
                base_currency_amount=10001,
                coupons=coupons,
                **delivery_fee,
            ),
            make_order_line(
                10, 1, base_currency_amount=20000, biz_partner_id=6, **delivery_fee
            ),
        ],
        claim_line_ro=[
            dict(order_id=1, order_line_id=10, delivery_fees=[claim_fee], **refund)
        ],
    )
    return source, str(base_dir / "out")


def test_coupons_fan_out_lines_and_ranks_count_each_order_once(spark, worked_example):
    source, out = worked_example
    mart = order_mart(spark, source, out=out)

    assert rows(
        mart,
        "amt_rk",
        "net_amt_rk",
        "order_line_id",
        "cancel_yn",
        "real_discount_amount",
        "unit_price",
    ) == [
        (1, 1, "9", 0, 501.0, 5001.0),
        (2, 2, "9", 0, 1000.0, 5001.0),
        (3, 1, "10", 1, None, 20000.0),
    ]
    assert set(rows(mart, "refund_krw_amount", "total_claim_delivery_fee")) == {
        (18630.0, 1397.25)
    }


def test_gross_and_net_kpis(spark, worked_example):
    source, out = worked_example
    kpis = daily_kpi_report(spark, source, out=out)

    gross = rows(kpis, "ord_prd_cnt", "quantity", "pay_amt", "list_amt", "fee_share")
    net = rows(kpis, "net_ord_prd_cnt", "net_quantity", "net_pay_amt", "net_fee")
    assert gross == [(2, 5, 31500, 43002, "9.5%")]
    assert net == [(1, 4, 12870, 4397.25)]
    assert daily_kpi_report(
        spark, source, out=out, month=Period.parse("2026-04")
    ).isEmpty()


def test_bundle_adds_no_fee_when_first_line_is_excluded(spark, worked_example):
    source, out = worked_example
    kpis = daily_kpi_excluding_partner(spark, source, out=out, partner_id=1)
    actual = rows(
        kpis, "pay_amt", "fee", "net_pay_amt", "net_fee_share", "net_amt_per_order"
    )
    assert actual == [(20000, 0, 0, None, None)]


def test_order_with_skewed_payments_and_lines_is_ranked_across_slices(strained, lake):
    source = lake(
        payment_ro=[
            payment(1, id=payment_id, user_id=payment_id % 3 or None)
            for payment_id in range(40)
        ],
        orders_ro=[order(1)],
        order_line_ro=[
            make_order_line(line_id, 1, order_bundle_id=line_id % 2)
            for line_id in range(40)
        ],
        claim_line_ro=[
            dict(
                order_line_id=7,
                type="PURCHASED",
                refund_amount=5,
                refund_currency="KRW",
            )
        ],
    )
    inputs = OrderMartInputs(strained, source)

    assert (
        inputs.orders_with_many_lines.values.keys()
        == inputs.orders_with_many_payments.values.keys()
        == {1}
    )
    assert_same_rows(
        cast_decimals_to_double(build_mart(inputs)).collect(),
        run_sql(source, build_spec_sql("order_mart"))[1],
    )


@pytest.mark.parametrize(("second_bundle", "ranks"), [(2, [1, 1]), (1, [1, 2])])
def test_shuffles_by_bundle_only_when_a_bundle_spans_orders(
    spark, lake, second_bundle, ranks
):
    source = lake(
        payment_ro=[payment(1), payment(2)],
        orders_ro=[order(1), order(2)],
        order_line_ro=[
            make_order_line(1, 1),
            make_order_line(2, 2, order_bundle_id=second_bundle),
        ],
    )
    mart = build_mart(OrderMartInputs(spark, source))

    assert ("hashpartitioning(order_bundle_id" in explain_plan(mart)) == (
        second_bundle == 1
    )
    assert [rank for _, rank in rows(mart, "order_id", "delivery_rk")] == ranks


def test_plan_has_no_redundant_product_shuffle_or_tie_breaker_sort(spark, lake):
    mart = build_mart(OrderMartInputs(spark, lake(**make_daily_orders(23, 24))))
    plan_nodes = mart._jdf.queryExecution().executedPlan().toString().splitlines()

    assert not [
        node
        for node in plan_nodes
        if "Exchange hashpartitioning" in node and "mall_name" in node
    ]
    assert (
        len(
            [node for node in plan_nodes if "- Sort [" in node and "no_partner" in node]
        )
        == 1
    )


def test_skewed_product_is_aggregated_before_shuffle(strained, lake):
    source = lake(
        payment_ro=[payment(order_id) for order_id in range(40)],
        orders_ro=[order(order_id) for order_id in range(40)],
        order_line_ro=[
            make_order_line(
                order_id, order_id, order_product_id=1, product_name=f"n{order_id}"
            )
            for order_id in range(40)
        ],
    )
    mart = build_mart(OrderMartInputs(strained, source))

    assert "REPARTITION_BY_COL" not in explain_plan(mart)
    assert_same_rows(
        cast_decimals_to_double(mart).collect(),
        run_sql(source, build_spec_sql("order_mart"))[1],
    )


def test_interrupted_backfill_resumes_with_missing_days(spark, lake, out):
    source = lake(**make_daily_orders(23, 24, 26))
    with stopping_at("replace_partitions", call=2):
        order_mart(spark, source, out=out, days_per_load=2)
    first_batch_files = list_data_files(out, "order_mart")
    assert report(out, "order_mart") == {
        "last_load": "2026-03-23..2026-03-24",
        "finished_days": 2,
    }

    daily_kpi_report(spark, source, out=out)

    assert first_batch_files < list_data_files(out, "order_mart")
    assert [
        (row["결제일"], row["총상품 구매수량"])
        for row in read_stored_rows(out, "daily_kpi")
    ] == [
        ("2026-03-26", 1),
        ("2026-03-24", 1),
        ("2026-03-23", 1),
    ]


def test_day_is_rebuilt_until_late_arrival_window_closes(spark, lake, out):
    daily_kpi_report(spark, lake(**make_daily_orders(21, 24)), out=out)
    closed_day_files = list_data_files(out, "order_mart/completed_dt=2026-03-21")
    updated_tables = make_daily_orders(21, 24, 25)
    next_load = dict(log_date="20260325")
    for order_id in (1, 2):
        updated_tables["payment_ro"].append(payment(order_id, **next_load))
        updated_tables["orders_ro"].append(order(order_id))
        updated_tables["order_line_ro"].append(make_order_line(order_id, order_id))

    kpis = daily_kpi_report(spark, lake(**updated_tables), out=out)

    assert [count for _, count in rows(kpis, kpis.columns[0], "ord_cnt")] == [1, 3, 1]
    assert_same_rows(
        kpis.collect(), daily_kpi_report(spark, lake(**updated_tables)).collect()
    )
    assert (
        list_data_files(out, "order_mart/completed_dt=2026-03-21") == closed_day_files
    )


def test_most_delayed_table_determines_last_closed_day(spark, lake):
    def get_closed_day_number(**table_overrides):
        return get_last_closed_day(
            spark,
            lake(**make_daily_orders(20, 28) | table_overrides),
            since=date(2026, 3, 20),
        ).day

    assert get_closed_day_number() == 26
    assert get_closed_day_number(orders_ro=[order(1), order(2, log_date="junk")]) == 22
    assert get_closed_day_number(claim_line_ro=[dict(log_date="20260325")]) == 23


def test_top_products_does_not_scan_claims(spark, worked_example):
    with plans_run(spark) as plans:
        top_products_by_buyers(spark, worked_example[0]).collect()
    assert count_table_scans(plans).keys() == {
        "payment_ro",
        "orders_ro",
        "order_line_ro",
        "master_ro",
    }


def test_fx_rates_of_any_precision_are_parsed_and_applied(spark, lake):
    currencies = ["USD", "JPY", "USD", "NaN"]
    rates = ["USD/KRW=12345678.5", "100JPY/KRW=931.123456789012", "USD/KRW=1.2.3", ""]
    orders = [
        order(
            i, payment_amount=2, payment_currency=currencies[i], exchange_rates=rates[i]
        )
        for i in range(4)
    ]
    refund = dict(
        order_id=0,
        order_line_id=1,
        type="PURCHASED",
        refund_amount=4,
        refund_currency="USD",
    )
    source = lake(
        orders_ro=orders,
        payment_ro=[payment(0)],
        order_line_ro=[make_order_line(1, 0)],
        claim_line_ro=[refund],
    )

    actual = rows(
        order_fx_rates(spark, source), "order_id", "krw_per_unit", "converted_amount"
    )

    assert actual[:2] == [
        (0, 12345678.5, 24691357),
        (1, 9.31123456789012, 18.62246913578024),
    ]
    assert actual[2:] == [(2, None, None), (3, None, None)]
    assert rows(order_mart(spark, source), "refund_krw_amount") == [(49382714,)]


@pytest.mark.parametrize("remaining", [(25,), ()])
def test_reload_overwrites_only_requested_partitions_even_with_empty_input(
    spark, lake, out, remaining
):
    order_mart(spark, lake(**make_daily_orders(23, 24, 25)), out=out)
    unchanged_files = list_data_files(out, "order_mart/completed_dt=2026-03-23")

    totals = reload_mart_days(
        spark,
        lake(**make_daily_orders(*remaining)),
        days=Period.parse("2026-03-24.."),
        out=out,
    )

    mart_totals = rows(
        compute_control_totals(Output(spark, out)), "completed_dt", "row_cnt"
    )
    assert mart_totals == [(f"2026-03-{day}", 1) for day in (23, *remaining)]
    assert rows(totals, "completed_dt", "row_cnt") == mart_totals[1:]
    assert list_data_files(out, "order_mart/completed_dt=2026-03-23") == unchanged_files


def test_single_day_build_prunes_out_of_range_load_partitions(spark, tmp_path):
    write_rows(tmp_path / "master_ro.parquet", "master_ro", [])
    for table, table_rows in make_daily_orders(24).items():
        write_rows(
            tmp_path / f"{table}.parquet/log_date=20260325/part-0.parquet",
            table,
            table_rows,
        )
        # Corrupted on purpose: reading it would fail the job.
        corrupt_file = Path(
            tmp_path, f"{table}.parquet/log_date=20260326/part-0.parquet"
        )
        corrupt_file.parent.mkdir()
        corrupt_file.write_text("not parquet")

    assert rows(
        paid_order_lines(spark, str(tmp_path), period=Period.parse("2026-03-24")),
        "order_id",
    ) == [(24,)]


def test_leakage_audit_reports_reason_for_each_excluded_payment(spark, lake):
    late_load = dict(log_date="20260326")
    source = lake(
        payment_ro=[
            payment(1, completed_at=None),
            payment(2, **late_load),
            *map(payment, range(3, 10)),
        ],
        orders_ro=[
            order(4, status=None),
            order(5, "2026-03-24 15:00"),
            order(6, **late_load),
            *map(order, (7, 8, 9)),
        ],
        order_line_ro=[
            make_order_line(7, 7, **late_load),
            make_order_line(8, 8, artist_name="Contest"),
            make_order_line(9, 9, product_type="General"),
        ],
    )

    assert [
        reason
        for _, reason in rows(mart_leakage_audit(spark, source), "payment_id", "reason")
    ] == [
        "NO_COMPLETION_TIME",
        "PAYMENT_LOAD_DAY",
        "NO_ORDER",
        "ORDER_NOT_COMPLETED",
        "ORDER_OTHER_DAY",
        "ORDER_LOAD_DAY",
        "NO_LINE_THAT_DAY",
        "PRODUCT_EXCLUDED",
    ]
    assert rows(paid_order_lines(spark, source), "order_id") == [(9,)]


def test_second_payment_is_surplus_unless_cancelled(spark, lake):
    krw_fields = dict(amount=100, requested_currency="KRW")
    second_payments = [
        payment(1, id=11, **krw_fields),
        payment(2, id=12, canceled_amount=100, **krw_fields),
        payment(3, **krw_fields),
    ]
    source = lake(
        payment_ro=[payment(order_id, **krw_fields) for order_id in (1, 2, 3)]
        + second_payments,
        orders_ro=[
            order(order_id, payment_amount=100, payment_currency="KRW")
            for order_id in (1, 2, 3)
        ],
    )
    assert rows(double_payments(spark, source), "order_id", "surplus") == [
        (1, 100),
        (2, 0),
    ]

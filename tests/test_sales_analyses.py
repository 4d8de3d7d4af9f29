"""Tests for master data and sales analyses, using datasets small enough to verify by hand."""

from datetime import date

from merchlake.plans.orders.audits import order_amount_reconciliation
from merchlake.plans.orders.buyers import buyer_cohort_retention
from merchlake.plans.orders.cash import daily_cash_statement
from merchlake.plans.orders.claims import product_claim_rates
from merchlake.plans.orders.coupons import coupon_policy_performance
from merchlake.plans.orders.master_data import (
    artist_partner_names,
    project_business_models,
)
from merchlake.plans.orders.sales import partner_sales_rollup
from tests.lakes import NOON, make_order_line, order, payment
from tests.results import rows

MONDAY = date(2026, 3, 23)


def make_coupon(policy_id, discount_krw):
    return dict(
        coupon_policy_id=policy_id, base_currency_applied_discount_amount=discount_krw
    )


def test_artists_join_to_english_names_of_active_prod_partner_malls(spark, lake):
    def make_mall(partner_id, *names, **overrides):
        return (
            dict(kind="mall", bizpartnerid=partner_id, profile="prod", i18n=list(names))
            | overrides
        )

    english_name = '{"type":"EN","text":"Moon Inc"}'
    source = lake(
        master_ro=[
            dict(kind="artist", name="Moon", bizpartnerid=1, deletedat=NOON),
            dict(kind="artist", name="Sun", bizpartnerid=2),
            dict(kind="artist", name="Star"),
            make_mall(
                1,
                english_name,
                english_name,
                '{"type":"EN"}',
                '{"type":"en","text":"x"}',
                "{",
                None,
            ),
            make_mall(2, english_name, profile="cbt"),
            make_mall(2, english_name, deletedat=NOON),
            make_mall(None, english_name),
        ]
    )
    assert rows(artist_partner_names(spark, source)) == [
        *[(1, "Moon", 1, "Moon Inc")] * 2,
        (1, "Moon", 1, None),
        (2, "Sun", 2, None),
        (3, "Star", None, None),
    ]


def test_deduplicates_contracts_per_project(spark, lake):
    subprojects = [
        '{"contractId":1}',
        '{"contractId":1}',
        '{"contractId":2}',
        '{"contractId":9}',
        '{"contractId":"1"}',
        None,
    ]
    source = lake(
        master_ro=[
            dict(kind="contract", businessmodeltype="DP", deletedat=NOON),
            dict(kind="contract", businessmodeltype="ZZ"),
            dict(
                kind="contract_project",
                name="Tour",
                bizpartnerid=5,
                subprojects=subprojects,
            ),
            dict(kind="contract_project", subprojects=[]),
        ]
    )
    contracts = [
        (1, "DP", "사입"),
        (2, "ZZ", "ZZ"),
        (9, None, None),
        (None, None, None),
    ]
    assert rows(project_business_models(spark, source)) == [
        (3, "Tour", 5, *contract) for contract in contracts
    ]


def test_cohorts_are_grouped_by_business_week(spark, lake):
    monday_in_seoul = "2026-04-05 15:00"
    orders = [
        order(1, user_id=1),
        order(2, user_id=1),
        order(3, user_id=2, base_currency_payment_amount=None),
    ]
    orders += [
        order(4),
        order(5, monday_in_seoul, user_id=1),
        order(6, "2026-03-01 00:00", user_id=2, status="FAILED"),
    ]
    actual = rows(buyer_cohort_retention(spark, lake(orders_ro=orders)))
    assert actual == [(MONDAY, 0, 2, 3, 200, 1), (MONDAY, 2, 1, 1, 100, 0.5)]


def test_order_line_is_counted_once_per_coupon_policy(spark, lake):
    sale_fields = dict(status="COMPLETED", base_currency_amount=1000)
    source = lake(
        orders_ro=[order(1, user_id=7), order(2, user_id=7)],
        order_line_ro=[
            make_order_line(
                1, 1, coupons=[make_coupon(5, 100), make_coupon(5, 50)], **sale_fields
            ),
            make_order_line(2, 2, coupons=[make_coupon(5, None)], **sale_fields),
            make_order_line(
                3, 2, coupons=[make_coupon(5, 999)], deleted_at=NOON, **sale_fields
            ),
            make_order_line(4, 9, coupons=[make_coupon(None, 30)], status="CONFIRMED"),
        ],
    )
    actual = rows(coupon_policy_performance(spark, source))
    assert actual == [
        (5, 3, 2, 2, 1, 1, 150, 2000, 0.075),
        (None, 1, 1, 1, 0, 0, 30, 0, None),
    ]


def test_order_reconciliation_counts_one_delivery_fee_per_bundle(spark, lake):
    def make_lines(order_id):
        first = dict(
            base_currency_amount=60,
            base_currency_delivery_fee=10,
            coupons=[make_coupon(1, 15), make_coupon(2, 5)],
        )
        second = dict(
            base_currency_amount=50, base_currency_delivery_fee=8, status="FAILED"
        )
        return [
            make_order_line(10 * order_id, order_id, **first),
            make_order_line(10 * order_id + 1, order_id, **second),
        ]

    source = lake(
        orders_ro=[
            order(1),
            order(2, base_currency_payment_amount="100.01"),
            order(3),
            order(4, status="FAILED"),
        ],
        order_line_ro=make_lines(1) + make_lines(2),
    )
    assert rows(order_amount_reconciliation(spark, source)) == [
        (2, 100.01, 110, 10, 20, 0.01),
        (3, 100, 0, 0, 0, 100),
    ]


def test_rollup_counts_distinct_buyers_per_level_without_payment_fanout(spark, lake):
    source = lake(
        payment_ro=[payment(1), payment(1, id=9), payment(2)],
        orders_ro=[order(1), order(2)],
        order_line_ro=[
            make_order_line(1, 1, quantity=2, base_currency_amount=70),
            make_order_line(2, 2, biz_partner_id=None),
        ],
    )
    assert rows(partner_sales_rollup(spark, source)) == [
        ("model", "2026-03", 1, "NONE", 1, 1, 1, 2, 70),
        ("model", "2026-03", None, "NONE", 1, 1, 1, 1, 0),
        ("month", "2026-03", None, None, 1, 2, 2, 3, 70),
        ("partner", "2026-03", 1, None, 1, 1, 1, 2, 70),
        ("partner", "2026-03", None, None, 1, 1, 1, 1, 0),
    ]


def test_claims_are_attributed_to_sale_week_without_duplicating_sales(spark, lake):
    def make_claim(claim_type, quantity, **overrides):
        late_claim_fields = dict(
            order_line_id=1, type="PURCHASED", created_at="2026-04-15 00:00"
        )
        return (
            late_claim_fields
            | dict(claim_type=claim_type, quantity=quantity)
            | overrides
        )

    source = lake(
        order_line_ro=[
            make_order_line(
                n, 1, product_id=5, quantity=4, status="CONFIRMED" if n else "FAILED"
            )
            for n in range(3)
        ]
        + [make_order_line(4, 1, quantity=0, status="COMPLETED")],
        claim_line_ro=[
            make_claim("CANCEL", 1),
            make_claim("RETURN", 2),
            make_claim("EXCHANGE", 3),
            make_claim("CANCEL", 9, type="REWARD"),
        ],
    )
    actual = rows(product_claim_rates(spark, source))
    assert actual == [
        (5, MONDAY, 2, 8, 1, 1, 2, 3, 0.75),
        (None, MONDAY, 1, 0, 0, 0, 0, 0, None),
    ]


def test_refunds_are_booked_on_refund_date_at_order_exchange_rate(spark, lake):
    jpy_fields = dict(amount=1000, requested_currency="JPY")
    refund = dict(
        order_id=1, status="REFUNDED", refund_amount=300, refund_currency="JPY"
    )
    refund |= dict(claim_updated_at="2026-03-27 15:00")
    source = lake(
        orders_ro=[
            order(1, payment_currency="JPY", exchange_rates="100JPY/KRW=931.5"),
            order(
                2,
                payment_currency="USD",
                exchange_rates="USD/KRW=1400;100JPY/KRW=931.5",
            ),
        ],
        payment_ro=[
            *[payment(1, **jpy_fields)] * 2,
            payment(1, id=11, status="CANCELED", **jpy_fields),
            payment(2, **jpy_fields),
            payment(3, amount=500, requested_currency="KRW"),
            payment(4, status="REQUESTED", **jpy_fields),
            payment(5, requested_currency="EUR"),
        ],
        claim_line_ro=[
            refund,
            refund,
            refund | dict(claim_id=2, status="OPEN"),
            refund | dict(claim_id=2),
        ],
    )
    assert rows(daily_cash_statement(spark, source)) == [
        (date(2026, 3, 24), "JPY", 3, 3000, 0, 0, 3000, 18630, 0, 1),
        (date(2026, 3, 24), "KRW", 1, 500, 0, 0, 500, 500, 0, 0),
        (date(2026, 3, 28), "JPY", 0, 0, 1, 300, -300, 0, 2794.5, 0),
    ]

"""The precomputed lookup of frequent coupon name payloads must return the same names as per-row parsing."""

import json

from merchlake.plans.orders import coupons
from merchlake.plans.orders.coupons import build_coupon_name_lookup, explode_coupons
from merchlake.sources.tables import read_table
from tests.lakes import make_order_line
from tests.results import assert_same_rows, rows


def make_names_json(*names):
    return json.dumps(
        {"results": [{"lang": [{"type": "KO", "text": name} for name in names]}]},
        ensure_ascii=False,
    )


def test_frequent_payloads_use_lookup_and_others_are_parsed_per_row(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(coupons, "COMMON_TEXTS", 2)
    payloads = (
        [make_names_json("할인", None)] * 2
        + ["{broken"] * 2
        + [make_names_json("rare"), make_names_json(), None]
    )
    order_lines = [
        make_order_line(line_id, 1, coupons=[dict(i18n=payload)])
        for line_id, payload in enumerate(payloads)
    ]
    lines_df = read_table(spark, lake(order_line_ro=order_lines), "order_line_ro")

    name_lookup = build_coupon_name_lookup(lines_df)
    actual = rows(
        explode_coupons(lines_df, keep_lines_without=False, known=name_lookup),
        "id",
        "coupon_name",
    )

    assert lines_df.select(name_lookup).first()[0] == {
        payloads[0]: ["할인", None],
        "{broken": None,
    }
    assert_same_rows(
        actual, [(0, "할인"), (0, None), (1, "할인"), (1, None), (4, "rare")]
    )

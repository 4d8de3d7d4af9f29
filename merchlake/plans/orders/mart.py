"""Build the order mart.

The mart has one row per paid order line, coupon and refund currency. Order amounts and delivery fees are
repeated on every row of their order or bundle; filter on the rank columns to avoid double counting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, try_divide
from pyspark.sql.types import StructType

from merchlake.functions.numbers import or_zero
from merchlake.operators.layout import TASK_COLUMN
from merchlake.operators.skew import HotKeys, find_hot_keys
from merchlake.operators.windows import (
    WindowMeasure,
    distinct_for_join,
    group_max,
    with_group_windows,
    running_sum,
)
from merchlake.plans.orders.book import MART_PROBES, MATCHING_PROBES, OrderMartInputs
from merchlake.plans.orders.claims import aggregate_daily_claims
from merchlake.plans.orders.coupons import (
    COUPON_COLUMNS,
    build_coupon_name_lookup,
    explode_coupons,
)
from merchlake.plans.orders.fx import CONVERTED_AMOUNT_TYPE, convert_to_krw
from merchlake.plans.orders.paid_lines import (
    LINE_KEYS,
    match_payments,
    select_order_lines,
)
from merchlake.sources.schemas import MONEY_TYPE
from merchlake.sources.scratch import materialize

# IDs are strings because some exceed the numeric precision of spreadsheets and dashboards.
MART_SCHEMA = f"""
    completed_dt string, claim_dt string, cancel_yn int, user_id string, member_key string, order_id string,
    order_line_id string, order_bundle_id string, order_product_id string, product_item_id string, sku_id string,
    product_id string, product_name string, option_name string, product_item_type string, krw_amount {MONEY_TYPE},
    quantity bigint, line_krw_amount {MONEY_TYPE}, krw_delivery_fee {MONEY_TYPE}, unit_price {MONEY_TYPE},
    refund_krw_amount {CONVERTED_AMOUNT_TYPE}, total_claim_delivery_fee {CONVERTED_AMOUNT_TYPE}, refund_amount {MONEY_TYPE},
    cancel_quantity bigint, currency string, amount {MONEY_TYPE}, line_amount {MONEY_TYPE}, delivery_fee {MONEY_TYPE},
    exchange_rate string, project_id string, project_name string, bm_type string, bm_type_nm string,
    receiver_country string, receiver_country_nm string, receiving_type string, product_type string,
    partner_id bigint, partner_nm string, artist_id string, artist_name string, mall_id string, mall_name string,
    join_country string, join_country_nm string, coupon_policy_id string, coupon_discount_type string,
    coupon_scope_type string, real_discount_amount {MONEY_TYPE}, coupon_discount_amount {MONEY_TYPE},
    coupon_discount_rate {MONEY_TYPE}, max_discount_amount {MONEY_TYPE}, min_applicable_price {MONEY_TYPE}, coupon_name string,
    amt_rk int, delivery_rk int, net_amt_rk int, net_delivery_rk int"""

DAY = ["completed_dt"]
LINE_DAY_KEYS = ["order_line_id", "dt"]

# Null flags that precede their column in the sort order, giving NULLS LAST ordering.
NULLS_LAST = {
    "no_partner": "partner_id",
    "no_product": "product_name",
    "no_artist": "artist_name",
}
RANK_ORDER = "order_line_id no_partner partner_id no_product product_name no_artist artist_name payment_id".split()

# Remaining columns that can differ between rows of the same line. Sorting by them makes the ranks deterministic.
TIE_BREAKERS = [
    "partner_nm",
    "artist_id",
    "mall_id",
    "mall_name",
    "product_id",
    "product_type",
    "project_id",
    "bm_type",
    "bm_type_nm",
    "join_country_nm",
    "receiver_country_nm",
    "claim_dt",
    "refund_amount",
    "cancel_quantity",
    *COUPON_COLUMNS,
]


def build_mart(inputs: OrderMartInputs, scratch_dir: str | None = None) -> DataFrame:
    """Build the mart for the input period using `MART_SCHEMA`. Any intermediate table is written to ``scratch_dir``.

    A line is marked as cancelled only by claims handled on the payment day. ``refund_krw_amount`` and
    ``total_claim_delivery_fee`` are order-level amounts in KRW. ``amt_rk`` is the row number within an order and
    ``delivery_rk`` within a bundle; their ``net_`` variants number cancelled and non-cancelled rows separately.

    The result is clustered by day into evenly sized partitions, so it can be written without another shuffle.
    """
    inputs.probe(MART_PROBES)
    hot_claimed_line_ids = inputs.hot_in_claims["order_line_id"].values.keys() - {None}
    has_hot_keys = _has_hot_orders(inputs) or bool(
        inputs.hot_in_lines["order_bundle_id"].values or hot_claimed_line_ids
    )
    group_keys = ["order_id", "order_bundle_id"]
    rows, (order_hot_keys, bundle_hot_keys) = _prepare_for_ranking(
        _build_unranked_rows(inputs), group_keys, has_hot_keys, scratch_dir
    )
    claim_measures = {
        "refund_krw_amount": group_max(
            convert_to_krw("final_refund_amount", "refund_currency")
        ),
        "total_claim_delivery_fee": group_max(
            convert_to_krw("claim_fee", "refund_currency")
        ),
    }
    preserves_partitioning = (
        inputs.has_few_names and inputs.bundles_stay_in_orders and not has_hot_keys
    )
    task_keys = [TASK_COLUMN] if preserves_partitioning else []
    ranked = _with_ranks(
        rows,
        order_hot_keys,
        [*DAY, *task_keys],
        TIE_BREAKERS,
        "amt_rk",
        **claim_measures,
    )
    if inputs.bundles_stay_in_orders and not bundle_hot_keys.values:
        # Rows are already partitioned and ranked by order, so ranking bundles needs no shuffle or extra sort key.
        # Sorting by day first also satisfies the writer's required ordering.
        ranked = _with_ranks(
            ranked,
            HotKeys("completed_dt", ["amt_rk"]),
            [*group_keys, *task_keys],
            [],
            "delivery_rk",
        )
    else:
        ranked = _with_ranks(ranked, bundle_hot_keys, DAY, TIE_BREAKERS, "delivery_rk")
    if not preserves_partitioning:
        ranked = ranked.hint("rebalance", *DAY)
    schema = StructType.fromDDL(MART_SCHEMA)
    return ranked.selectExpr(
        *(f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}" for c in schema)
    )


def build_ranked_paid_lines(inputs: OrderMartInputs) -> DataFrame:
    """Build paid lines ranked by ``amt_rk`` only. Much cheaper than the mart, as it skips the claim and coupon fan-out."""
    inputs.probe(MATCHING_PROBES)
    paid_lines = match_payments(inputs, select_order_lines(inputs).drop("coupons"))
    rows, (order_hot_keys,) = _prepare_for_ranking(
        paid_lines, ["order_id"], _has_hot_orders(inputs)
    )
    return with_group_windows(
        rows, order_hot_keys, {"amt_rk": running_sum(lit(1))}, within=DAY
    )


def _build_unranked_rows(inputs: OrderMartInputs) -> DataFrame:
    claims = aggregate_daily_claims(inputs).selectExpr(
        "order_line_id",
        "dt",
        "claim_dt",
        "quantity AS cancel_quantity",
        "refund_currency",
        "refund_amount",
        "final_refund_amount",
        "total_claim_delivery_fee AS claim_fee",
    )
    lines = select_order_lines(inputs)
    line_keys = distinct_for_join(lines.select(*LINE_KEYS), LINE_DAY_KEYS)
    paid_lines = match_payments(
        inputs, line_keys.join(claims, LINE_DAY_KEYS, "left"), wide_lines=lines
    )
    derived_columns = {
        "completed_dt": col("completed_dt").cast("string"),
        "cancel_yn": col("claim_dt").isNotNull().cast("int"),
        "cancel_quantity": or_zero("cancel_quantity"),
        "unit_price": F.round(try_divide("line_krw_amount", "quantity")),
    }
    coupon_names = build_coupon_name_lookup(inputs.loaded("order_line_ro"))
    return explode_coupons(
        paid_lines, keep_lines_without=True, known=coupon_names
    ).withColumns(derived_columns)


def _has_hot_orders(inputs: OrderMartInputs) -> bool:
    return bool(
        inputs.orders_with_many_lines.values or inputs.orders_with_many_payments.values
    )


def _prepare_for_ranking(
    rows: DataFrame,
    keys: Sequence[str],
    has_hot_keys: bool,
    scratch_dir: str | None = None,
) -> tuple[DataFrame, list[HotKeys]]:
    """Add the null-ordering flags and return the rows with the hot keys of each key column.

    The sources usually show no skew, so the joins feed directly into the ranking. Otherwise the joined rows
    are materialized and sampled, since the split points for a hot key can only be determined after the joins.
    """
    rows = rows.withColumns(
        {flag: isnull(column) for flag, column in NULLS_LAST.items()}
    )
    if not has_hot_keys:
        return rows, [HotKeys(key, RANK_ORDER) for key in keys]
    rows = materialize(rows, scratch_dir)
    return rows, [find_hot_keys(rows, key, RANK_ORDER) for key in keys]


def _with_ranks(
    rows: DataFrame,
    hot_keys: HotKeys,
    within: list[str],
    then_by: list[str],
    rank_column: str,
    **extra_measures: WindowMeasure,
) -> DataFrame:
    # Both ranks share one sort: the net rank is the running count of rows with the same cancellation status.
    counts = {
        rank_column: running_sum(lit(1)),
        "cancelled_so_far": running_sum(col("cancel_yn")),
    }
    return (
        with_group_windows(
            rows, hot_keys, counts | extra_measures, within=within, then_by=then_by
        )
        .withColumn(
            f"net_{rank_column}",
            expr(
                f"if(cancel_yn = 1, cancelled_so_far, {rank_column} - cancelled_so_far)"
            ),
        )
        .drop("cancelled_so_far")
    )

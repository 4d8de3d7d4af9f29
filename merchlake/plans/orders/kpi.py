"""Daily sales KPIs from the stored order mart.

Gross metrics include every mart row. Net metrics exclude lines that were claimed on the day of payment.
Lines duplicated in the mart are counted once per row, except in distinct counts and rank-filtered amounts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, desc, expr, posexplode

from merchlake.defaults import SEPARATE_PARTNER
from merchlake.functions.numbers import (
    format_percent,
    rounded_ratio,
    cast_decimals_to_double,
)
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.orders.mart_store import load_mart_incrementally
from merchlake.sources.output import Output
from merchlake.sources.tables import Source

# Report columns in output order, mapped to their published Korean headers.
HEADINGS = {
    "completed_dt": "결제일",
    "user_cnt": "결제고객수",
    "ord_cnt": "결제주문수",
    "ord_prd_cnt": "결제주문상품수",
    "quantity": "총상품 구매수량",
    "pay_amt": "결제거래액(배송비포함,쿠폰할인적용)",
    "fee": "배송비",
    "discount": "쿠폰할인액",
    "list_amt": "결제거래액(배송비포함,쿠폰할인미적용)",
    "fee_share": "거래액 대비 배송비 구성비",
    "discount_share": "거래액 대비 쿠폰할인 구성비",
    "orders_per_user": "인당주문수",
    "lines_per_order": "주문당 상품수",
    "amt_per_order": "주문당거래액",
    "amt_per_user": "인당거래액",
    "net_user_cnt": "순_결제고객수",
    "net_ord_cnt": "순_결제주문수",
    "net_ord_prd_cnt": "순_결제주문상품수",
    "net_quantity": "순_총상품 구매수량",
    "net_pay_amt": "순_결제거래액(배송비포함,쿠폰적용)",
    "net_fee": "순_배송비",
    "net_discount": "순_쿠폰할인액",
    "net_list_amt": "순_결제거래액(배송비포함,쿠폰미적용)",
    "net_fee_share": "순_거래액 대비 배송비 구성비",
    "net_discount_share": "순_거래액 대비 쿠폰할인 구성비",
    "net_orders_per_user": "순_인당주문수",
    "net_lines_per_order": "순_주문당 상품수",
    "net_amt_per_order": "순_주문당거래액",
    "net_amt_per_user": "순_인당거래액",
}

DISTINCT_COUNTS = {
    "user_cnt": "user_id",
    "ord_cnt": "order_id",
    "ord_prd_cnt": "order_line_id",
}

# Summed metrics: output column -> (value expression, row filter).
SUMS = {
    "quantity": ("quantity", "true"),
    "order_amt": ("krw_amount", "amt_rk = 1"),
    "goods_amt": ("line_krw_amount", "true"),
    "fee": ("krw_delivery_fee", "delivery_rk = 1"),
    "discount": ("real_discount_amount", "true"),
    "net_quantity": ("quantity - cancel_quantity", "true"),
    "net_order_amt": (
        "zeroifnull(krw_amount) - zeroifnull(round(refund_krw_amount))",
        "kept AND net_amt_rk = 1",
    ),
    "net_goods_amt": ("line_krw_amount", "kept"),
    "net_fee": (
        "zeroifnull(krw_delivery_fee) + zeroifnull(total_claim_delivery_fee)",
        "kept AND net_delivery_rk = 1",
    ),
    "net_discount": ("real_discount_amount", "kept"),
}


def compute_daily_kpis(mart: DataFrame, *, paid_from_lines: bool = False) -> DataFrame:
    """Compute daily KPIs from the given mart rows, sorted by day descending.

    The paid amount is the order amount, or line amounts plus fees minus discounts if ``paid_from_lines`` is set.
    """
    flagged_mart = mart.withColumn("kept", col("cancel_yn") == 0)
    # Compute sums and distinct counts separately. A single aggregation would shuffle all sum buffers with every id.
    sum_exprs = [
        f"zeroifnull(sum({value}) FILTER (WHERE {condition})) AS {name}"
        for name, (value, condition) in SUMS.items()
    ]
    sums = flagged_mart.groupBy("completed_dt").agg(*map(expr, sum_exprs))
    counts = _compute_distinct_counts(flagged_mart).withColumnRenamed(
        "completed_dt", "counted_dt"
    )
    daily_totals = sums.join(counts, col("completed_dt").eqNullSafe(col("counted_dt")))
    derived_cols = _build_amounts_and_ratios(
        "", paid_from_lines
    ) | _build_amounts_and_ratios("net_", paid_from_lines)
    return cast_decimals_to_double(
        daily_totals.orderBy(desc("completed_dt"))
        .withColumns(derived_cols)
        .select(*HEADINGS)
    )


def _compute_distinct_counts(flagged_mart: DataFrame) -> DataFrame:
    """Compute gross and net `DISTINCT_COUNTS` per day. An id counts as net if any of its rows is ``kept``."""
    distinct_ids = (
        flagged_mart.select(
            "completed_dt",
            "kept",
            posexplode(array(*DISTINCT_COUNTS.values())).alias("kind", "id"),
        )
        .groupBy("completed_dt", "kind", "id")
        .agg(bool_or("kept").alias("kept"))
    )
    count_exprs = []
    for position, name in enumerate(DISTINCT_COUNTS):
        count_exprs.append(f"count(id) FILTER (WHERE kind = {position}) AS {name}")
        count_exprs.append(
            f"count(id) FILTER (WHERE kind = {position} AND kept) AS net_{name}"
        )
    return distinct_ids.groupBy("completed_dt").agg(*map(expr, count_exprs))


def _build_amounts_and_ratios(prefix: str, paid_from_lines: bool) -> dict[str, Column]:
    user_cnt, order_cnt, line_cnt, order_amt, goods_amt, fee, discount = (
        col(prefix + name)
        for name in (*DISTINCT_COUNTS, "order_amt", "goods_amt", "fee", "discount")
    )
    list_amt = goods_amt + fee
    pay_amt = list_amt - discount if paid_from_lines else order_amt
    metrics = {
        "pay_amt": pay_amt,
        "list_amt": list_amt,
        "fee_share": format_percent(fee, pay_amt),
        "discount_share": format_percent(discount, list_amt),
        "orders_per_user": rounded_ratio(order_cnt, user_cnt, 1),
        "lines_per_order": rounded_ratio(line_cnt, order_cnt, 2),
        "amt_per_order": rounded_ratio(pay_amt, order_cnt),
        "amt_per_user": rounded_ratio(pay_amt, user_cnt),
    }
    return {prefix + name: metric for name, metric in metrics.items()}


def _publish(output: Output, name: str, kpis: DataFrame) -> DataFrame:
    return output.write(name, kpis.toDF(*HEADINGS.values())).toDF(*HEADINGS)


def daily_kpi_report(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    month: Period = ALL_DAYS,
) -> DataFrame:
    """Report daily gross and net sales KPIs across all partners.

    Reads the mart stored in ``out``, loading any missing days, and writes the report alongside it, sorted by
    day descending with Korean headers. ``month`` is a period such as ``Period.parse("2026-03")``.
    """
    output = Output(spark, out)
    return _publish(
        output,
        "daily_kpi",
        compute_daily_kpis(load_mart_incrementally(source, output, month)),
    )


def daily_kpi_excluding_partner(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    month: Period = ALL_DAYS,
    partner_id: int = SEPARATE_PARTNER,
) -> DataFrame:
    """Report daily sales KPIs, excluding the given partner and lines with a null partner.

    An order can span multiple partners, so paid amounts are derived from the remaining lines. Mart ranks are not
    recomputed, so a bundle whose first line is excluded contributes no delivery fee.
    """
    output = Output(spark, out)
    filtered_mart = load_mart_incrementally(source, output, month).filter(
        col("partner_id") != partner_id
    )
    return _publish(
        output,
        f"daily_kpi_without_{partner_id}",
        compute_daily_kpis(filtered_mart, paid_from_lines=True),
    )

"""Coupon discounts and performance. Coupons are stored as an array on each order line, so they need no join."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    flatten,
    from_json,
    inline,
    inline_outer,
    is_valid_utf8,
    lit,
    octet_length,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from merchlake.functions.json_text import (
    get_array_elements,
    field,
    parse_object,
    scalar_to_string,
)
from merchlake.functions.numbers import or_zero, sums, total, cast_decimals_to_double
from merchlake.functions.text import map_code_to_label
from merchlake.plans.orders.book import sold_lines
from merchlake.sources.schemas import MONEY_TYPE
from merchlake.sources.tables import Source, read_table

# Source coupon codes mapped to the abbreviations used in reports.
DISCOUNT_TYPES = {"FIXED_AMOUNT_DISCOUNT": "AMT", "FIXED_RATE_DISCOUNT": "RATE"}
SCOPE_TYPES = {"PRODUCT_COUPON": "PRODUCT", "CHECKOUT_COUPON": "CHECKOUT"}

# Rounded output columns mapped to their source coupon fields.
AMOUNT_FIELDS = {
    "real_discount_amount": "base_currency_applied_discount_amount",
    "coupon_discount_amount": "discount_amount",
    "coupon_discount_rate": "discount_rate",
    "max_discount_amount": "max_discount_amount",
    "min_applicable_price": "min_applicable_price",
}
COUPON_COLUMNS = (
    "coupon_policy_id",
    "coupon_discount_type",
    "coupon_scope_type",
    *AMOUNT_FIELDS,
    "coupon_name",
)

# Count and size limits for the i18n strings pre-parsed into the name lookup. All others are parsed per row.
COMMON_TEXTS, COMMON_TEXT_BYTES = 256, 2048


def explode_coupons(
    lines: DataFrame, *, keep_lines_without: bool, known: Column | None = None
) -> DataFrame:
    """Explode ``coupons`` into `COUPON_COLUMNS`, with one row per coupon and Korean name.

    ``known`` is an optional lookup from `build_coupon_name_lookup`. It reduces parsing without changing the result.
    """
    named_coupons = flatten(
        array_compact(
            transform("coupons", lambda coupon: _pair_with_korean_names(coupon, known))
        )
    )
    return (
        lines.select(
            "*",
            (
                inline_outer(named_coupons)
                if keep_lines_without
                else inline(named_coupons)
            ),
        )
        .withColumns(
            {
                "coupon_policy_id": col("coupon.coupon_policy_id"),
                "coupon_discount_type": map_code_to_label(
                    "coupon.benefit_type", DISCOUNT_TYPES
                ),
                "coupon_scope_type": map_code_to_label(
                    "coupon.coupon_type", SCOPE_TYPES
                ),
                **{
                    name: F.round(f"coupon.{source_field}")
                    for name, source_field in AMOUNT_FIELDS.items()
                },
            }
        )
        .drop("coupons", "coupon")
    )


def build_coupon_name_lookup(lines: DataFrame) -> Column:
    """Build a literal map from the most frequent coupon ``i18n`` strings to their Korean names."""
    parsed_names = (
        lines.select(explode("coupons.i18n").alias("i18n"))
        .filter(is_valid_utf8("i18n") & (octet_length("i18n") <= COMMON_TEXT_BYTES))
        .groupBy("i18n")
        .count()
        .orderBy(desc("count"))
        .limit(COMMON_TEXTS)
        .select("i18n", _extract_korean_names(col("i18n")))
        .collect()
    )
    return from_json(lit(json.dumps(dict(parsed_names))), "map<string, array<string>>")


def _pair_with_korean_names(coupon: Column, known: Column | None) -> Column:
    names = _extract_korean_names(coupon["i18n"])
    if known is not None:
        names = coalesce(try_element_at(known, coupon["i18n"]), names)
    return transform(
        names, lambda name: struct(coupon.alias("coupon"), name.alias("coupon_name"))
    )


def _extract_korean_names(i18n: Column) -> Column:
    names = get_array_elements(
        parse_object(i18n, "results variant")["results"], "$[0].lang"
    )
    return transform(
        F.filter(names, lambda name: field(name, "$.type").try_cast("string") == "KO"),
        lambda name: scalar_to_string(field(name, "$.text")),
    )


def sum_applied_discounts(coupons: Column | str) -> Column:
    """Sum the applied KRW discounts in a coupon array, returning 0 for a null array."""

    def add_discount(acc: Column, coupon: Column) -> Column:
        return (acc + or_zero(coupon["base_currency_applied_discount_amount"])).cast(
            MONEY_TYPE
        )

    return or_zero(aggregate(coupons, lit(0).cast(MONEY_TYPE), add_discount))


def coupon_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the coupons applied to order lines, with abbreviated type codes, rounded amounts and Korean names.

    Each coupon produces one row per Korean name, so coupons with malformed name JSON are dropped.
    """
    lines = read_table(spark, source, "order_line_ro").selectExpr(
        "id AS order_line_id", "coupons"
    )
    return cast_decimals_to_double(
        explode_coupons(lines, keep_lines_without=False).select(
            "order_line_id", *COUPON_COLUMNS
        )
    )


def coupon_policy_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage, discount cost and discounted sales per coupon policy over sold lines.

    A line's amount is counted once per policy, even if the policy is applied to it twice. A stacked line
    has multiple coupons, regardless of policy.
    """
    policy_coupons = F.filter(
        "coupons",
        lambda coupon: coupon["coupon_policy_id"].eqNullSafe(col("coupon_policy_id")),
    )
    order_totals = (
        sold_lines(spark, source)
        .withColumn(
            "coupon_policy_id", explode(array_distinct("coupons.coupon_policy_id"))
        )
        .withColumn("uses", policy_coupons)
        .groupBy("order_id", "coupon_policy_id")
        .agg(
            F.sum(size("uses")).alias("use_cnt"),
            count("*").alias("line_cnt"),
            count_if(size("coupons") > 1).alias("stacked_line_cnt"),
            F.sum(sum_applied_discounts("uses")).alias("discount_amount"),
            total("base_currency_amount").alias("line_amount"),
        )
    )
    buyers = read_table(spark, source, "orders_ro").selectExpr(
        "id AS order_id", "user_id"
    )
    policy_totals = (
        order_totals.join(buyers, "order_id", "left")
        .groupBy("coupon_policy_id")
        .agg(
            *sums("use_cnt", "line_cnt"),
            count("*").alias("order_cnt"),
            countDistinct("user_id").alias("buyer_cnt"),
            *sums("stacked_line_cnt", "discount_amount", "line_amount"),
        )
    )
    return cast_decimals_to_double(policy_totals).withColumn(
        "discount_share", try_divide("discount_amount", "line_amount")
    )

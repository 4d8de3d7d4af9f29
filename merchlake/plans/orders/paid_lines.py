"""Join each day's payments to their orders, lines and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from merchlake.functions.numbers import cast_decimals_to_double
from merchlake.operators.layout import TASK_COLUMN
from merchlake.operators.skew import HotKeys
from merchlake.operators.windows import distinct_for_join
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.orders.book import OrderMartInputs
from merchlake.plans.orders.fx import extract_exchange_rate
from merchlake.plans.orders.products import build_reportable_products
from merchlake.sources.tables import Source

PAID_LINE_COLUMNS = """
    completed_dt order_id order_line_id order_bundle_id order_product_id product_item_id sku_id user_id member_key
    currency amount krw_amount exchange_rate option_name product_item_type quantity line_amount line_krw_amount
    delivery_fee krw_delivery_fee receiver_country receiver_country_nm receiving_type join_country join_country_nm
    product_id product_name product_type partner_id partner_nm artist_id artist_name mall_id mall_name project_id
    project_name bm_type bm_type_nm
""".split()

PRODUCT_DAY_KEYS = ["order_product_id", "dt"]

# Keys needed to join a line to its order, product and claims.
LINE_KEYS = ["order_id", "dt", "order_product_id", "order_line_id"]


def select_order_lines(inputs: OrderMartInputs) -> DataFrame:
    """Select the line-level columns, renamed to match the mart schema."""
    return inputs.lines.selectExpr(
        "dt",
        "order_id",
        "id AS order_line_id",
        "order_bundle_id",
        "order_product_id",
        "product_item_id",
        "sku_id",
        "option_name",
        "product_item_type",
        "quantity",
        "amount AS line_amount",
        "base_currency_amount AS line_krw_amount",
        "delivery_fee",
        "base_currency_delivery_fee AS krw_delivery_fee",
        "receiver_country",
        "receiving_type",
        "coupons",
    )


def match_payments(
    inputs: OrderMartInputs, lines: DataFrame, wide_lines: DataFrame | None = None
) -> DataFrame:
    """Inner join the lines from `select_order_lines` to their same-day product, order and payment.

    Orders are joined last, so the result stays partitioned by order and day for ranking.
    Name lookups come afterwards to keep those columns out of the shuffles.

    A job that needs most columns can pass them as ``wide_lines`` and derive ``lines`` from their distinct `LINE_KEYS`.
    The wide lines are then shuffled only once, into ``inputs.layout``, and the result includes `TASK_COLUMN`.
    """
    payments = inputs.payments.selectExpr(
        "id AS payment_id",
        "ref_id AS order_id",
        "dt",
        "user_id",
        "member_key",
        "amount",
        "requested_currency AS currency",
        "user_country AS join_country",
    )
    # Reuse the order join's shuffle to deduplicate payments, unless a hot order would overload a single task.
    has_payment_skew = bool(inputs.orders_with_many_payments.values)
    payments = (
        payments.distinct()
        if has_payment_skew
        else distinct_for_join(payments, ["order_id"])
    )
    orders = inputs.orders.withColumn(
        "exchange_rate", extract_exchange_rate()
    ).selectExpr(
        "id AS order_id",
        "dt",
        "base_currency_payment_amount AS krw_amount",
        "exchange_rate",
    )
    partition_keys = (
        [] if inputs.hot_in_lines["order_product_id"].values else PRODUCT_DAY_KEYS
    )
    products = build_reportable_products(inputs, partition_keys).drop(
        "partner_nm", "artist_name"
    )
    matched_lines = lines.join(products, PRODUCT_DAY_KEYS)
    paid_orders = _join_on_order_day(payments, orders, inputs.orders_with_many_payments)
    countries = inputs.countries
    if wide_lines is None:
        paid_lines = _join_on_order_day(
            matched_lines,
            paid_orders,
            inputs.orders_with_many_lines,
            inputs.orders_with_many_payments,
        )
    else:
        paid_lines = _join_copartitioned(inputs, wide_lines, matched_lines, paid_orders)
        countries = broadcast(countries) if inputs.has_few_names else countries
    return (
        paid_lines.join(inputs.artist_names, ["partner_id", "artist_id"], "left")
        .join(countries.toDF("join_country", "join_country_nm"), "join_country", "left")
        .join(
            countries.toDF("receiver_country", "receiver_country_nm"),
            "receiver_country",
            "left",
        )
        .withColumnRenamed("dt", "completed_dt")
    )


def _join_copartitioned(
    inputs: OrderMartInputs,
    lines: DataFrame,
    matched_lines: DataFrame,
    paid_orders: DataFrame,
) -> DataFrame:
    """Join ``lines`` to ``matched_lines`` on `LINE_KEYS` and then to their paid orders, shuffling each input once."""
    line_hot_keys = inputs.orders_with_many_lines
    payment_hot_keys = inputs.orders_with_many_payments.without(line_hot_keys)
    lines, matched_lines = (
        inputs.layout.deal(df, spread=line_hot_keys, copied=payment_hot_keys)
        for df in (lines, matched_lines)
    )
    paid_orders = inputs.layout.deal(
        paid_orders, spread=payment_hot_keys, copied=line_hot_keys
    )
    # Both joins have the same key prefix, so they share one sort.
    order_keys = ["order_id", "dt", TASK_COLUMN]
    key_aliases = {
        key: f"matched_{key}"
        for key in (*order_keys, "order_product_id", "order_line_id")
    }
    join_conditions = [
        col(key) == col(key_aliases[key]) for key in (*order_keys, "order_product_id")
    ]
    join_conditions.append(
        col("order_line_id").eqNullSafe(col(key_aliases["order_line_id"]))
    )
    enriched_lines = lines.join(
        matched_lines.withColumnsRenamed(key_aliases), join_conditions
    ).drop(*key_aliases.values())
    return enriched_lines.join(paid_orders, order_keys)


def _join_on_order_day(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    lookup_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Inner join on ``order_id`` and ``dt`` without shuffling tables that are bucketed by order.

    Spark uses bucketing only if it covers every join key, so the dates are compared with a predicate that is not
    treated as a join key. Hot orders still need a shuffle and are salted as usual.
    """
    if hot_keys.values or lookup_hot_keys and lookup_hot_keys.values:
        return hot_keys.join(df, lookup, also_on=["dt"], hot_in_lookup=lookup_hot_keys)
    joined = df.join(lookup.withColumnRenamed("dt", "lookup_dt"), "order_id")
    return joined.filter("datediff(dt, lookup_dt) = 0").drop("lookup_dt")


def build_paid_lines(inputs: OrderMartInputs) -> DataFrame:
    """Build the `paid_order_lines` rows for the input period, keeping amounts as exact decimals."""
    return match_payments(inputs, select_order_lines(inputs)).select(*PAID_LINE_COLUMNS)


def paid_order_lines(
    spark: SparkSession, source: Source, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Return payments joined to their order lines, products, partners and countries.

    The payment, order and line must share a business day and have been loaded within one day of it.
    Lines of an order that was paid twice appear twice. See `mart_leakage_audit` for why payments were excluded.
    """
    return cast_decimals_to_double(
        build_paid_lines(OrderMartInputs(spark, source, period))
    )
